"""Read and write binary shard files directly from tasks, on any file system that PyArrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from eurotally.sources.files import Folder

_BUFFER_BYTES = 2**20


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create the output directory and return its URI. It must be empty: existing output is never overwritten."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    folder.create()
    return folder.arrow_uri()


def shard_path(folder: str, shard_index: int, suffix: str) -> str:
    """Return the URI of a shard for the current task. File names sort by partition id, then by shard index."""
    return f"{folder}/shard-{TaskContext.get().partitionId():07d}-{shard_index:05d}{suffix}"


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    file_system, final_path = FileSystem.from_uri(path)
    folder, name = posixpath.split(final_path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    file_system.move(temp_path, final_path)


def open_shard(path: str) -> pa.NativeFile:
    """Open the file at the given URI as a raw byte stream."""
    file_system, file_path = FileSystem.from_uri(path)
    return file_system.open_input_stream(
        file_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def list_shards(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the URI (``path``) of each file in ``folder`` ending in ``suffix``, partitioned by size like any scan."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
    )
    return files.selectExpr("_metadata.file_path AS path")
