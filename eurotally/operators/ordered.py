"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. To avoid that, this module splits a group
into slices of consecutive rows. The window runs per slice, and the carry-over from preceding
slices is computed from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.lookup import KeySet
from eurotally.session import get_shuffle_partitions
from eurotally.sources.scratch import checkpoint, stage_to_parquet

# Lines are bucketed into blocks of 2^12 lines, and blocks into spans of 2^36 lines, so that neither
# a high line count nor sparse line numbers can overload one task.
BLOCK_BITS = 12
SPAN_BITS = 36

MAX_GROUP_ROWS_SETTING = "spark.eurotally.maxGroupRows"
_MAX_GROUP_ROWS = 100_000
_RANGES_PER_TASK = 4

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class Aggregation:
    """The ``sum``, ``min`` or ``max`` of an expression. Nulls are ignored; empty input yields null."""

    function: str
    value: str
    excludes_row: bool = False

    def aggregate(self) -> str:
        """Return the SQL aggregate expression."""
        return f"{self.function}({self.value})"

    def before(self) -> Aggregation:
        """Return a copy that aggregates only the preceding rows, excluding the current row."""
        return replace(self, excludes_row=True)


def total(value: str) -> Aggregation:
    """Build a ``sum`` aggregation of ``value``."""
    return Aggregation("sum", value)


def lowest(value: str) -> Aggregation:
    """Build a ``min`` aggregation of ``value``."""
    return Aggregation("min", value)


def highest(value: str) -> Aggregation:
    """Build a ``max`` aggregation of ``value``. For a struct starting with the order columns, this gives the latest."""
    return Aggregation("max", value)


class SlicedGroups(NamedTuple):
    """A set of complete groups. ``slices`` lists columns, coarse to fine, that are non-decreasing in a group's order."""

    rows: DataFrame
    slices: tuple[str, ...] = ()


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by non-null ``keys`` and ordered, without ties, by ``order``."""

    parts: Sequence[SlicedGroups]
    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = False

    @property
    def rows(self) -> DataFrame:
        """All rows with the columns added so far."""
        return union_by_name(*(rows.drop(*slices) for rows, slices in self.parts))

    def running(self, **aggs: Aggregation) -> OrderedRows:
        """Add one column per aggregation, accumulated from the start of the row's group."""
        return self._each_part(lambda part: self._scan(part, self.order, aggs))

    def adding(self, *exprs: str) -> OrderedRows:
        """Add non-aggregate columns, given as SQL expressions as in ``selectExpr``."""
        return self._each_part(lambda part: part.rows.selectExpr("*", *exprs))

    def grouped_by(self, *keys: str) -> OrderedRows:
        """Regroup by ``keys``, keeping the order. Each new group must be a subset of an original group."""
        return replace(self, keys=keys)

    def backwards(self) -> OrderedRows:
        """Reverse the sort direction."""
        return replace(self, descending=not self.descending)

    def reordered(self, order: Sequence[str], *exprs: str) -> OrderedRows:
        """Select the keys and ``exprs``, and reorder each group by ``order``. Small groups need no shuffle."""

        def reorder_part(part: SlicedGroups) -> SlicedGroups:
            projected_df = part.rows.selectExpr(*self.keys, *exprs)
            return (
                _range_partition(projected_df, self.keys, order)
                if part.slices
                else SlicedGroups(projected_df)
            )

        return OrderedRows(
            [reorder_part(part) for part in self.parts], self.keys, order
        )

    def _each_part(self, transform: Callable[[SlicedGroups], DataFrame]) -> OrderedRows:
        return replace(
            self,
            parts=[SlicedGroups(transform(part), part.slices) for part in self.parts],
        )

    def _scan(
        self, part: SlicedGroups, order: Sequence[str], aggs: Mapping[str, Aggregation]
    ) -> DataFrame:
        slice_key = [*self.keys, *part.slices]
        window_exprs = [
            f"{self._window(agg, slice_key, order)} AS {name}"
            for name, agg in aggs.items()
        ]
        if not part.slices:
            return part.rows.selectExpr("*", *window_exprs)

        # Spark infers this filter only for the join's right side. Applying it to both lets them reuse shuffles.
        df = part.rows.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in slice_key)
        )
        slice_aggs_df = summarize(
            df,
            slice_key,
            *(f"{agg.aggregate()} AS {name}" for name, agg in aggs.items()),
        )
        preceding_aggs = {
            f"{name}_earlier": Aggregation(agg.function, name).before()
            for name, agg in aggs.items()
        }
        carry_df = (
            self._scan(
                SlicedGroups(slice_aggs_df, part.slices[:-1]),
                part.slices[-1:],
                preceding_aggs,
            )
            .filter(" OR ".join(f"{name} IS NOT NULL" for name in preceding_aggs))
            .selectExpr(*slice_key, *preceding_aggs)
        )
        combined_exprs = (
            _COMBINE_TEMPLATES[agg.function].format(f"{name}_earlier", name)
            + f" AS {name}"
            for name, agg in aggs.items()
        )
        return (
            df.selectExpr("*", *window_exprs)
            .join(carry_df, slice_key, "left")
            .selectExpr(*df.columns, *combined_exprs)
        )

    def _window(
        self, agg: Aggregation, partition_by: Sequence[str], order: Sequence[str]
    ) -> str:
        direction = "DESC" if self.descending else "ASC"
        return f"""{agg.aggregate()} OVER (
            PARTITION BY {", ".join(partition_by)} ORDER BY {", ".join(f"{column} {direction}" for column in order)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND {"1 PRECEDING" if agg.excludes_row else "CURRENT ROW"})"""


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_MAX_GROUP_ROWS)))


class LargeGroups:
    """The groups in ``rows`` that exceed the per-task row limit, ``spark.eurotally.maxGroupRows``."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        max_rows = get_max_group_rows(rows.sparkSession)
        large_groups_df = checkpoint(
            summarize(rows, keys, "count(*) AS group_rows").filter(
                f"group_rows > {max_rows}"
            )
        )
        self._keys = (
            None if large_groups_df.isEmpty() else KeySet(large_groups_df, keys)
        )

    def in_order(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        """Order the original rows, or derived rows whose groups are subsets of the original groups."""
        small_groups_df = rows if self._keys is None else self._keys.omit(rows)
        large_parts = (
            []
            if self._keys is None
            else [_range_partition(self._keys.pick(rows), keys, order)]
        )
        return OrderedRows(
            [SlicedGroups(small_groups_df.repartition(*keys)), *large_parts],
            keys,
            order,
        )


def in_order(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> OrderedRows:
    """Order groups by arbitrary columns, counting their rows first so that only large groups are sliced."""
    return LargeGroups(rows, keys).in_order(rows, keys, order)


def order_large_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedRows:
    """Order groups that are expected to be few and large, slicing all of them without counting rows."""
    return OrderedRows([_range_partition(rows, keys, order)], keys, order)


def in_line_order(rows: DataFrame, keys: Sequence[str]) -> OrderedRows:
    """Order groups by ``line_no``. It is unique within a group, which bounds slice sizes without counting rows."""
    sliced_df = rows.selectExpr(
        "*",
        f"shiftright(line_no, {SPAN_BITS}) AS _span",
        f"shiftright(line_no, {BLOCK_BITS}) AS _block",
    )
    return OrderedRows(
        [SlicedGroups(sliced_df, ("_span", "_block"))], keys, ["line_no"]
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicedGroups:
    """Range-partition rows into slices. Sampled boundaries keep the slices balanced even for skewed values.

    Staging makes the ranges stable for all downstream reads. The explicit partition count prevents
    AQE from coalescing them when the rows compress well.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned_df = rows.repartitionByRange(
        num_partitions * _RANGES_PER_TASK, *keys, *order
    )
    staged_df = stage_to_parquet(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _range"), "ranges"
    )
    return SlicedGroups(
        staged_df.repartition(num_partitions, *keys, "_range"), ("_range",)
    )
