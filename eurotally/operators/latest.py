"""Select the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eurotally.operators.grouping import summarize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls rank lowest.

    Uses an aggregate instead of a window, so a hot key's versions are reduced before the shuffle.
    """
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    latest_df = summarize(
        df,
        keys,
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS winner",
    )
    return latest_df.selectExpr(*keys, "winner.*")


def filter_new_or_newer(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the source rows that have a new key or are newer, by ``order_by``, than the matching target row."""
    rank_expr = f"struct({', '.join(order_by)}) AS _rank"
    stale_conditions = [f"new.{column} = old.{column}" for column in keys] + [
        "new._rank <= old._rank"
    ]
    incoming_df = source_df.selectExpr("*", rank_expr).alias("new")
    existing_df = target_df.selectExpr(*keys, rank_expr).alias("old")
    return incoming_df.join(
        existing_df, expr(" AND ".join(stale_conditions)), "left_anti"
    ).drop("_rank")
