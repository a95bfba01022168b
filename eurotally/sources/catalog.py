"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.schemas import INPUT_SCHEMAS

_BYTES_PER_BATCH = 8 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Rate bulletin schemas are inferred because their columns vary."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, in micro-batches of bounded size."""
    limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", _BYTES_PER_BATCH)
    )
    # A file stream accepts a single file only through a glob, so wrap the name in braces.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option(*limit)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
