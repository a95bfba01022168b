"""Shared DataFrame helpers for limiting Arrow batch size and passing input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from eurotally.llm.words import SLICE_BYTES

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already has a batch size configured.

    Several copies of each batch are held off-heap, and Spark's default is 32 times as large. The setting
    persists for the whole session, so applications should call this; operators never do.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def pack_row_struct(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct to avoid name collisions with the added ``working_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_row_struct(df: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the columns packed by ``pack_row_struct`` and append ``added_columns``, replacing same-named ones."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *added_columns
    )
