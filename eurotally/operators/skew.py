"""Operators that mitigate data skew from hot keys, whether or not adaptive query execution is enabled."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, struct

from eurotally.operators.grouping import summarize
from eurotally.operators.lookup import fits_broadcast
from eurotally.operators.ordered import get_max_group_rows
from eurotally.sources.scratch import stage_to_parquet

MAX_HOT_KEYS = 4096


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    size: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key, using an inner or any left join.

    A small lookup table is broadcast. Otherwise rows are counted by key, and any key (including null)
    that exceeds ``spark.eurotally.maxGroupRows`` is salted across as many tasks as it needs.
    The salt comes from the source partition id, so even identical rows are distributed. Only the
    list of the 4,096 hottest keys is broadcast; any other key has less than 1/4,096 of the rows.

    Args:
        size: An upper bound on the size of ``lookup_df`` in bytes, which avoids measuring it.
        stored: Whether ``df`` is cheap to read twice. If not, it is staged before it is counted.
    """
    if fits_broadcast(lookup_df, size):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    df = df if stored else stage_to_parquet(df, "spread")
    hot_keys_df = broadcast(stage_to_parquet(_find_hot_keys(df, join_keys), "hot-keys"))
    join_condition = expr(" AND ".join(f"{key} <=> _hot.{key}" for key in join_keys))

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return input_df.join(hot_keys_df, join_condition, "left").selectExpr(
            "* EXCEPT (_hot, _tasks)", f"{salt_expr} AS _share"
        )

    salted_df = add_salt(df, "spark_partition_id() % coalesce(_tasks, 1)")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_tasks, 1) - 1))")
    return salted_df.join(replicated_df, [*join_keys, "_share"], how).drop("_share")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle. All columns must be scalar.

    A streaming ``dropDuplicates`` shuffles every copy of a row to one task. After this step, that
    task receives at most one copy per batch of 10,000 rows.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    task_counts_df = summarize(
        df,
        keys,
        f"int(ceil(count(*) / {get_max_group_rows(df.sparkSession)})) AS _tasks",
    )
    hot_keys_df = (
        task_counts_df.filter("_tasks > 1").orderBy(desc("_tasks")).limit(MAX_HOT_KEYS)
    )
    return hot_keys_df.select(struct(*keys).alias("_hot"), "_tasks")
