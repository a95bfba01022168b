"""Helpers for aggregation, total rows, and salted joins of group aggregates back to their rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eurotally.functions.text import literal

SALT_COLUMN = "_salt"
_NUM_SALTS = 4096
_LINES_PER_SALT = 4096


def summarize(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Group by ``keys`` and aggregate ``measures``, both given as SQL expressions as in ``selectExpr``."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, measures))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_total_row(
    summary_df: DataFrame,
    scope_keys: Sequence[str],
    keys: Sequence[str],
    measures: Sequence[str],
    label: str = "Sum",
) -> DataFrame:
    """Sum ``measures`` by ``scope_keys`` and ``keys``, and add one total row per ``scope_keys`` group.

    The total row has ``is_total`` set to true, ``label`` in its string ``keys`` and null in the rest.
    No intermediate subtotals are produced.
    """
    # Unlike grouping sets, this preserves the partitioning, so a summary by statement isn't shuffled again.
    exploded_df = summary_df.selectExpr("*", "explode(array(false, true)) AS is_total")
    dtypes = dict(summary_df.dtypes)
    key_exprs = (
        f"if(is_total, {literal(label) if dtypes[key] == 'string' else 'NULL'}, {key}) AS {key}"
        for key in keys
    )
    sum_exprs = (
        f"CAST(sum({measure}) AS {dtypes[measure]}) AS {measure}"
        for measure in measures
    )
    return summarize(exploded_df, [*scope_keys, "is_total", *key_exprs], *sum_exprs)


def sort_for_report(report_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a report by statement and sort each statement's rows by ``keys``, ready for writing."""
    return report_df.repartition("statement_id").sortWithinPartitions(
        "statement_id", *keys
    )


def with_salt(df: DataFrame) -> DataFrame:
    """Add a salt column shared by adjacent lines: a small statement gets one value, a large one up to 4,096."""
    return df.selectExpr(
        "*", f"pmod(hash(line_no DIV {_LINES_PER_SALT}), {_NUM_SALTS}) AS {SALT_COLUMN}"
    )


def replicate_aggregates_per_salt(
    df: DataFrame, keys: Sequence[str], agg_func: str, **exprs: str
) -> DataFrame:
    """Compute the ``min``, ``max`` or ``sum`` of ``exprs`` per group, replicated for each salt the group uses.

    Joining the result back to the output of ``with_salt`` on ``keys`` and the salt distributes a
    skewed group over many tasks. Adaptive query execution (AQE) cannot do this, because it does not
    split a join whose other side is an aggregate on the join keys.
    """
    partial_df = summarize(
        df,
        [*keys, SALT_COLUMN],
        *(f"{agg_func}({expr}) AS {name}" for name, expr in exprs.items()),
    )
    group_window = f"OVER (PARTITION BY {', '.join(keys)})"
    return partial_df.selectExpr(
        *keys,
        SALT_COLUMN,
        *(f"{agg_func}({name}) {group_window} AS {name}" for name in exprs),
    )
