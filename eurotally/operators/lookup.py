"""Joins to lookup tables that are usually small. Sizes are always checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from eurotally.operators.clustering import build_range_filter

MAX_BROADCAST_BYTES_SETTING = "spark.eurotally.maxBroadcastBytes"
ROW_OVERHEAD_BYTES = 48

_MAX_BROADCAST_BYTES = 64 * 2**20
# With fewer unused ids in the key range, no gap is large enough to justify an extra pass to find it.
_MIN_UNUSED_IDS = 10_000


def measure_size_bytes(df: DataFrame) -> int:
    """Return the approximate in-memory size of a DataFrame of scalars and numeric arrays."""
    return df.selectExpr(total_bytes_sql(df)).first()[0]


def fits_broadcast(df: DataFrame, size_bytes: float | None = None) -> bool:
    """Check whether ``df`` fits ``spark.eurotally.maxBroadcastBytes``, measuring it unless ``size_bytes`` gives a bound."""
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_SETTING, str(_MAX_BROADCAST_BYTES))
    )
    return (measure_size_bytes(df) if size_bytes is None else size_bytes) <= max_bytes


def broadcast_if_small(df: DataFrame, size_bytes: float | None = None) -> DataFrame:
    """Mark ``df`` for a broadcast join if it fits; see ``fits_broadcast``.

    A larger DataFrame is rebalanced before a sort-merge join. The extra shuffle produces a plan
    in which AQE can split the other side's hot keys.
    """
    return (
        broadcast(df)
        if fits_broadcast(df, size_bytes)
        else df.hint("rebalance").hint("merge")
    )


class KeySet:
    """The distinct keys of a DataFrame, such as a batch of changes, used to filter much larger tables."""

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        keys_df = rows.selectExpr(*key).distinct()
        stats_exprs = (
            total_bytes_sql(keys_df),
            f"min({key[0]})",
            f"max({key[0]})",
            f"approx_count_distinct({key[0]})",
        )
        size_bytes, self._low, self._high, self._n_ids = keys_df.selectExpr(
            *stats_exprs
        ).first()
        self._key = list(key)
        self._distinct = keys_df
        self._keys = broadcast_if_small(keys_df, size_bytes)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Semi-join ``rows`` to the keys. A small key set needs no shuffle, and its ranges enable data skipping."""
        return (
            rows.filter(self._in_range)
            .join(self._keys, self._key, "left_semi")
            .selectExpr(*rows.columns)
        )

    def omit(self, rows: DataFrame) -> DataFrame:
        """Anti-join ``rows`` to the keys, keeping the rows whose key is not in the set."""
        return rows.join(self._keys, self._key, "left_anti").selectExpr(*rows.columns)

    @cached_property
    def _in_range(self) -> Column:
        if (
            isinstance(self._low, int)
            and self._high - self._low - self._n_ids >= _MIN_UNUSED_IDS
        ):
            return build_range_filter(
                self._distinct, self._key[0], self._low, self._high
            )
        return col(self._key[0]).between(self._low, self._high)


def total_bytes_sql(df: DataFrame) -> str:
    """Build the SQL aggregate used by ``measure_size_bytes``, so callers can compute other metrics in the same pass."""
    size_exprs = (_column_bytes_sql(name, dtype) for name, dtype in df.dtypes)
    return f"coalesce(sum({ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)}), 0)"


def _column_bytes_sql(column: str, dtype: str) -> str:
    if dtype in ("string", "binary"):
        return f"coalesce(octet_length({column}), 0) + 8"
    return (
        f"8L * coalesce(array_size({column}), 0) + 16"
        if dtype.startswith("array")
        else "16"
    )
