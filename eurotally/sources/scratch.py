"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eurotally.sources.files import ScratchFolder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = ScratchFolder(spark, tempfile.gettempdir(), "eurotally").path
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder that exists for the lifetime of the application."""
    return ScratchFolder(spark, get_shared_folder(spark), purpose).path


def stage_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, for multiple consumers that each read a subset of the data."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def briefly_staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage_to_parquet``, but clean up on exit so that files don't accumulate across micro-batches."""
    folder = ScratchFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "batch"
    )
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, for consumers that read all of the data."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
