"""A set of CSV tables for downstream tools, replaced and validated as a unit."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eurotally.functions.text import literal
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.session import run_concurrently
from eurotally.sources.files import Folder, ScratchFolder

STATUS_FILE = "_STATUS.json"

_PARTS = "part-*.csv"
_PART_NAME = re.compile(r"part-[0-9]{5,}\.csv")
# By default Spark would trim whitespace and escape quotes with a backslash.
_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {**_OPTIONS, "multiLine": "true", "pathGlobFilter": _PARTS}


class IncompleteCsvSetError(OSError):
    """Raised when a directory's contents do not exactly match a single completed write."""


class CsvSet:
    """One folder per table of ``schemas``, with files ``part-00000.csv`` and so on that start with column names.

    ``_STATUS.json`` beside the folders says whether the set is ``complete``, and if so gives the number
    and a checksum of each table's lines and of its rows. Other tools should read it before and after the parts.
    """

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._folder = Folder(spark, self._path)
        self._schemas = {
            name: StructType.fromDDL(schema) for name, schema in schemas.items()
        }

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the part files with ``tables``, writing one file per partition.

        All tables are staged first, so a failure during staging leaves the previous set intact. The set
        is marked incomplete while the part files are swapped in. Leftover part files from a previous,
        larger set are truncated to their header. No other files are modified.
        """
        staging = ScratchFolder(self._spark, self._path, "_draft")
        try:
            run_concurrently(
                self._spark,
                *(
                    partial(self._write, tables[name], name, staging)
                    for name in self._schemas
                ),
            )
            fingerprints = self._fingerprints(staging.path)
            self._mark(complete=False)
            for name in self._schemas:
                self._swap_in(name, staging)
            self._mark(complete=True, tables=fingerprints)
        finally:
            staging.discard()

    def read(self) -> dict[str, DataFrame]:
        """Return a DataFrame per table after validating all lines against the status file on the executors.

        Raises:
            IncompleteCsvSetError: No write has completed, the last write was interrupted, or a part file
                has since been deleted, modified, added or restored from another set.
        """
        status = (
            json.loads(self._folder.read(STATUS_FILE))
            if self._folder.has(STATUS_FILE)
            else {}
        )
        if not status.get("complete") or not all(map(self._folder.has, self._schemas)):
            raise IncompleteCsvSetError(
                f"{self._path} holds no complete set; write it again."
            )
        fingerprints = self._fingerprints(self._path)
        if mismatched := [
            name
            for name in self._schemas
            if fingerprints[name] != status["tables"].get(name)
        ]:
            raise IncompleteCsvSetError(
                f"The parts of {', '.join(mismatched)} in {self._path} are not those of one write."
            )
        return {
            name: self._spark.read.load(
                f"{self._path}/{name}", "csv", schema, **_READ_OPTIONS
            )
            for name, schema in self._schemas.items()
        }

    def _write(self, df: DataFrame, name: str, staging: ScratchFolder) -> None:
        columns = (df[field.name].cast(field.dataType) for field in self._schemas[name])
        df.select(*columns).write.save(f"{staging.path}/{name}", "csv", **_OPTIONS)

    def _swap_in(self, name: str, staging: ScratchFolder) -> None:
        staged_files = (
            file
            for file in Folder(self._spark, f"{staging.path}/{name}").names()
            if file.endswith(".csv")
        )
        sorted_files = sorted(staged_files, key=lambda file: (len(file), file))
        parts = {
            f"part-{index:05d}.csv": file for index, file in enumerate(sorted_files)
        }
        for part, file in parts.items():
            self._folder.rename(
                f"{staging.path.rpartition('/')[2]}/{name}/{file}", f"{name}/{part}"
            )
        for part in Folder(self._spark, f"{self._path}/{name}").names():
            if _PART_NAME.fullmatch(part) and part not in parts:
                self._folder.write(f"{name}/{part}", f"{self._header(name)}\n".encode())

    def _fingerprints(self, path: str) -> dict[str, dict[str, int]]:
        """Return each table's line count (excluding headers), row count and checksum of line and row hashes.

        Line hashes detect any change to the text. Row hashes also detect reordered lines that parse
        differently, such as when a part file no longer starts with its header and so loses its first row.
        """
        hashes = union_by_name(*(self._hashes(path, name) for name in self._schemas))
        totals = summarize(
            hashes, ["name", "unit"], "count(*)", "sum(CAST(hash AS decimal(28,0)))"
        ).collect()
        fingerprints = {
            name: {"lines": 0, "rows": 0, "checksum": 0} for name in self._schemas
        }
        for name, unit, count, hash_sum in totals:
            fingerprints[name] |= {
                unit: count,
                "checksum": (fingerprints[name]["checksum"] + int(hash_sum)) % 2**64,
            }
        return fingerprints

    def _hashes(self, path: str, name: str) -> DataFrame:
        # Ignore corrupt files so that a file system checksum failure shows up as missing lines.
        load = partial(
            self._spark.read.option("ignoreCorruptFiles", True).load, f"{path}/{name}"
        )
        lines = load("text", lineSep="\n", pathGlobFilter=_PARTS).filter(
            f"value != {literal(self._header(name))}"
        )
        columns = self._schemas[name].names
        rows = load(
            "csv", ", ".join(f"{column} string" for column in columns), **_READ_OPTIONS
        )
        hash_args = ", ".join(f"coalesce({column}, '')" for column in columns)
        return union_by_name(
            lines.selectExpr(
                f"{literal(name)} AS name", "'lines' AS unit", "xxhash64(value) AS hash"
            ),
            rows.selectExpr(
                f"{literal(name)} AS name",
                "'rows' AS unit",
                f"xxhash64({hash_args}) AS hash",
            ),
        )

    def _header(self, name: str) -> str:
        return ",".join(self._schemas[name].names)

    def _mark(self, **status: object) -> None:
        self._folder.write(STATUS_FILE, json.dumps(status, indent=2).encode())
