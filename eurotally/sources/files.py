"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system available to the session. Names are relative paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the directory's URI in the form that PyArrow file systems expect."""
        return re.sub(r"\As3[an]:", "s3:", self.uri()).rstrip("/")

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._file_system.mkdirs(self._path)

    def names(self) -> list[str]:
        """List entry names, or none if the directory is missing. Calls the JVM per entry, so avoid large listings."""
        entries = (
            self._file_system.listStatus(self._path)
            if self._file_system.exists(self._path)
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists."""
        return self._file_system.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the recursive size of ``name`` in bytes."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> bytes:
        """Read the contents of a small file."""
        with closing(self._file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        """Atomically write ``content`` to a small file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._file_system.create(self._child(temp_name))) as stream:
            stream.write(content)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, atomically overwriting the target if it exists."""
        source = self._child(name)
        target = self._child(new_name)
        if self.has(new_name):
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            rename_enum = getattr(hadoop, "Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._file_system.getUri(), self._file_system.getConf()
            )
            context.rename(source, target, options)
        elif not (
            self._file_system.mkdirs(target.getParent())
            and self._file_system.rename(source, target)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.uri()}.")

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()
        self._file_system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete this instance's temporary directory now instead of on exit."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file listed for ``df``, including empty files that the scan skips.

    The list is sent directly from the JVM to the executors. ``inputFiles`` would make one Py4J call per file.
    """
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri").repartition("uri")
