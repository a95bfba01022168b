"""Range partitioning and range filters that enable data skipping on read."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from eurotally.operators.grouping import summarize

_HISTOGRAM_BUCKETS = 4096
_MAX_RANGES = 32


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` by ``columns``, so each partition can be written as one non-overlapping file.

    Range boundaries are sampled, so partitions stay balanced on skewed data, and a very large group is split
    on its later columns. Adaptive query execution coalesces small partitions, so small inputs produce few files.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def build_range_filter(
    keys_df: DataFrame, column: str, min_value: int, max_value: int
) -> Column:
    """Build a predicate of at most 32 ranges covering every integer key, from ``min_value`` to ``max_value``.

    The ranges exclude the widest gaps between keys. Parquet checks the pushed-down predicate against the
    min/max statistics of each row group and page, and skips those that fall within a gap.
    """
    bucket_expr = f"width_bucket(double({column}), {min_value}D, {max_value}D, {_HISTOGRAM_BUCKETS})"
    histogram_df = summarize(
        keys_df.dropna(subset=column),
        [bucket_expr],
        f"min({column}) AS first",
        f"max({column}) AS last",
    )
    bucket_mins, bucket_maxes = zip(
        *sorted((row["first"], row["last"]) for row in histogram_df.collect())
    )
    indices_by_gap = sorted(
        range(1, len(bucket_mins)),
        key=lambda i: bucket_mins[i] - bucket_maxes[i - 1],
        reverse=True,
    )
    split_indices = sorted(indices_by_gap[: _MAX_RANGES - 1])
    ranges = zip([0, *split_indices], [*split_indices, len(bucket_mins)])
    return reduce(
        or_,
        (
            col(column).between(bucket_mins[start], bucket_maxes[end - 1])
            for start, end in ranges
        ),
    )
