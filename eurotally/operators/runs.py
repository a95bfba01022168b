"""Aggregate runs: consecutive lines of a group up to and including a closing line.

Round trips and the lines covered by a printed total are both runs. They are aggregated
hierarchically: within each block of lines, then within each span, then across spans. Each block or
span passes at most two partial runs to the next level, its first and its last, so no task has to
process a whole group and a run can be of any length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eurotally.operators.grouping import summarize
from eurotally.operators.ordered import BLOCK_BITS, SPAN_BITS, Aggregation


@dataclass(frozen=True)
class RunSpec:
    """Specification for splitting groups into runs and aggregating each run.

    Attributes:
        keys: The grouping columns. ``line_no`` must be unique within each group.
        closes: A non-null SQL condition that marks the last line of a run.
        folds: The aggregations to compute per run, keyed by output column name.
    """

    keys: Sequence[str]
    closes: str
    folds: Mapping[str, Aggregation]

    def collapse(self, df: DataFrame) -> DataFrame:
        """Return one row per run: keys, aggregates, last ``line_no``, and ``closed`` (false for trailing lines)."""
        return self.stitch(self.within_blocks(df)).drop("whole")

    def within_blocks(self, df: DataFrame) -> DataFrame:
        """Aggregate partial runs within each block. ``whole`` flags those that no other block can extend."""
        lines_df = df.selectExpr(
            *self.keys,
            "line_no",
            f"{self.closes} AS closed",
            "false AS whole",
            *(f"{agg.value} AS {name}" for name, agg in self.folds.items()),
        )
        return self._join_neighbours(lines_df, f"shiftright(line_no, {BLOCK_BITS})")

    def stitch(self, partial_runs_df: DataFrame) -> DataFrame:
        """Merge the partial runs from ``within_blocks`` into full runs."""
        return self._join_neighbours(
            self._join_neighbours(partial_runs_df, f"shiftright(line_no, {SPAN_BITS})"),
            "0",
        )

    def _join_neighbours(
        self, partial_runs_df: DataFrame, bucket_expr: str
    ) -> DataFrame:
        # Give each complete run its own bucket, so completed runs are distributed across all tasks.
        partition_by = [*self.keys, "was_whole", "stretch"]
        bucketed_df = partial_runs_df.selectExpr(
            "*", "whole AS was_whole", f"if(whole, line_no, {bucket_expr}) AS stretch"
        )
        numbered_df = bucketed_df.selectExpr(
            "*",
            f"""count_if(closed) OVER (PARTITION BY {", ".join(partition_by)} ORDER BY line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run""",
        )
        return summarize(
            numbered_df,
            [*partition_by, "run"],
            "max(line_no) AS line_no",
            "max(closed) AS closed",
            "was_whole OR (run > 0 AND max(closed)) AS whole",
            *(f"{agg.function}({name}) AS {name}" for name, agg in self.folds.items()),
        ).drop("was_whole", "stretch", "run")
