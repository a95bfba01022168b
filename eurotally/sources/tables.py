"""Output tables that tolerate job failures and retries, with merge cost proportional to the affected data.

A table is a folder with one subfolder of Parquet files per write: ``000001-full`` holds a full snapshot,
``000002-delta`` the rows of the changed keys. Keyed writes are range-partitioned and sorted by key, so
the file count scales with data size and key lookups can skip data using Parquet statistics.
A write is committed by storing its manifest, which makes it atomic for readers.
Files are never overwritten or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from eurotally.operators.clustering import cluster_by_range
from eurotally.operators.latest import latest_per_key, filter_new_or_newer
from eurotally.operators.lookup import KeySet
from eurotally.sources.files import Folder
from eurotally.sources.manifests import Delta, Manifest, ManifestLog

_MAX_DELTAS = 8
_DELTA_FIELDS = [
    StructField("_version", IntegerType()),
    StructField("_removed", BooleanType()),
]


class Table:
    """A Parquet-backed table that supports full overwrites and upserts by key.

    Args:
        key: The upsert key columns. A key may match one row or many, such as a whole statement.
            Its rows are sorted by ``line_no``, if the table has that column, and may span several files.
        schema: DDL schema that every write is cast to. Defaults to the schema of the written data.
        partition_by: Partition columns for full writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("statement_id",),
        schema: str | None = None,
        *,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._schema = StructType.fromDDL(schema) if schema else None
        self._partition_by = list(partition_by)
        self._folder = Folder(spark, self.path)
        self._log = ManifestLog(self._folder)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._log.latest() is not None

    @property
    def tag(self) -> str | None:
        """The tag of the latest commit."""
        return self._log.latest().tags[-1] if self.exists() else None

    def has(self, tag: str | None) -> bool:
        """Return whether any of the last 64 commits has this tag."""
        return tag is not None and self.exists() and tag in self._log.latest().tags

    def is_at(self, tag: str | None) -> bool:
        """Return whether the latest commit has this tag."""
        return tag is not None and self.tag == tag

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, which is empty before the first write and unaffected by later writes.

        If ``keys`` is given, return only the rows that match it on the key columns it contains.
        """
        if self._schema is None and not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        manifest = self._log.latest() or Manifest(self._schema.json())
        schema = self._schema or _parse_manifest_schema(manifest)
        if manifest.base is None and not manifest.deltas:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

        key_filter = (
            None
            if keys is None
            else KeySet(keys, [column for column in self.key if column in keys.columns])
        )
        if not manifest.deltas:
            return self._load([manifest.base], schema, key_filter)
        rows = changes = self._load_deltas(manifest.deltas, schema, key_filter)
        if manifest.base:
            base = self._load([manifest.base], schema, key_filter)
            rows = base.selectExpr(
                "*", "0 AS _version", "false AS _removed"
            ).unionByName(changes)
        if manifest.base or len(manifest.deltas) > 1:
            rows = _drop_superseded_rows(rows, changes, manifest.key)
        return rows.filter("NOT _removed").drop("_version", "_removed")

    def replace_all(
        self, rows: DataFrame, tag: str | None = None, *, in_key_order: bool = False
    ) -> Table:
        """Overwrite the table with ``rows``. ``in_key_order`` speeds up key lookups at the cost of a shuffle."""
        rows = _cast_to_schema(rows, self._schema) if self._schema else rows
        folder = self._write(
            self._in_key_order(rows) if in_key_order else rows,
            "full",
            self._partition_by,
        )
        self._log.commit(Manifest(rows.schema.json(), folder), tag)
        return self

    def replace(
        self, rows: DataFrame, keys: DataFrame | None = None, tag: str | None = None
    ) -> Table:
        """Upsert ``rows``, replacing all existing rows with the same keys. Only the changes are written.

        Existing rows that match ``keys`` are deleted even if ``rows`` has no replacement for them.
        This is a no-op if the table already ``has`` this ``tag``.
        """
        if self.has(tag):
            return self
        manifest = self._keyed_state(rows)
        changes = _cast_to_schema(rows, _parse_manifest_schema(manifest)).selectExpr(
            "*", "false AS _removed"
        )
        if keys is not None and self.exists():
            changes = changes.unionByName(
                keys.selectExpr(*self.key, "true AS _removed"), allowMissingColumns=True
            )
        new_delta = self._write_delta(
            changes.selectExpr("*", f"{self._log.next_number()} AS _version"), "delta"
        )
        self._log.commit(
            self._folded(replace(manifest, deltas=[*manifest.deltas, new_delta])), tag
        )
        return self

    def newer(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the latest of ``rows`` per key by ``order_by``, if the key is new or the stored row is older."""
        latest_rows = latest_per_key(rows, self.key, order_by)
        return (
            filter_new_or_newer(latest_rows, self.read(rows), self.key, order_by)
            if self.exists()
            else latest_rows
        )

    def merge(self, rows: DataFrame, order_by: Sequence[str]) -> Table:
        """Upsert the latest row per key by ``order_by``. Merges are idempotent and order-independent."""
        return self.replace(self.newer(rows, order_by))

    def compact(self) -> Table:
        """Rewrite the current rows as a single full snapshot that any Parquet reader can use."""
        return self.replace_all(self.read(), self.tag, in_key_order=True)

    def superseded(self) -> list[str]:
        """List the unreferenced folders of completed or failed writes, for a retention job to expire."""
        manifest = self._log.latest()
        pending_prefix = f"{self._log.next_number():06d}"
        referenced = (
            {manifest.base, *(delta.folder for delta in manifest.deltas)}
            if manifest
            else ()
        )
        names = (
            name
            for name in sorted(self._folder.names())
            if name[0].isdigit() and not name.startswith(pending_prefix)
        )
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def _keyed_state(self, rows: DataFrame) -> Manifest:
        """Return the manifest keyed by ``self.key``, compacting first if existing deltas use a different key."""
        manifest = self._log.latest() or Manifest((self._schema or rows.schema).json())
        if manifest.deltas and manifest.key != self.key:
            manifest = self.compact()._log.latest()
        return replace(manifest, key=self.key)

    def _folded(self, manifest: Manifest) -> Manifest:
        """Compact the most recent deltas into one if there are more than ``_MAX_DELTAS``."""
        if len(manifest.deltas) <= _MAX_DELTAS:
            return manifest
        recent_deltas = _select_deltas_to_compact(manifest.deltas)
        changes = self._load_deltas(recent_deltas, _parse_manifest_schema(manifest))
        compacted_delta = self._write_delta(
            _drop_superseded_rows(changes, changes, manifest.key), "fold"
        )
        return replace(
            manifest, deltas=[*manifest.deltas[: -len(recent_deltas)], compacted_delta]
        )

    def _write_delta(self, changes: DataFrame, write_type: str) -> Delta:
        name = self._write(self._in_key_order(changes), write_type)
        return Delta(name, self._folder.size(name))

    def _in_key_order(self, rows: DataFrame) -> DataFrame:
        sort_columns = dict.fromkeys([*self._partition_by, *self.key, "line_no"])
        return cluster_by_range(
            rows,
            [column for column in sort_columns if column in rows.columns]
            or rows.columns[:1],
        )

    def _write(
        self, rows: DataFrame, write_type: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Write to a folder that no earlier attempt has used, and return its name."""
        base_name = f"{self._log.next_number():06d}-{write_type}"
        candidate_names = chain(
            [base_name], (f"{base_name}-attempt{attempt}" for attempt in count(2))
        )
        name = next(name for name in candidate_names if not self._folder.has(name))
        rows.write.save(
            f"{self.path}/{name}", "parquet", partitionBy=list(partition_by) or None
        )
        return name

    def _load_deltas(
        self,
        deltas: Iterable[Delta],
        schema: StructType,
        key_filter: KeySet | None = None,
    ) -> DataFrame:
        return self._load(
            [delta.folder for delta in deltas],
            StructType([*schema, *_DELTA_FIELDS]),
            key_filter,
        )

    def _load(
        self, folders: Sequence[str], schema: StructType, key_filter: KeySet | None
    ) -> DataFrame:
        rows = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
        return rows if key_filter is None else key_filter.pick(rows)


def _parse_manifest_schema(manifest: Manifest) -> StructType:
    return StructType.fromJson(json.loads(manifest.schema))


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def _select_deltas_to_compact(deltas: Sequence[Delta]) -> Sequence[Delta]:
    """Select the two latest deltas, then older ones while each is at most twice the total size selected so far.

    This limits write amplification: a few late rows never cause a large delta to be rewritten.
    """
    num_selected = 2
    while num_selected < len(deltas) and deltas[-num_selected - 1].size <= 2 * sum(
        delta.size for delta in deltas[-num_selected:]
    ):
        num_selected += 1
    return deltas[-num_selected:]


def _drop_superseded_rows(
    rows: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop the ``rows`` whose key has a later version in ``changes``."""
    key_versions = changes.select(*key, "_version").distinct()
    is_superseded = " AND ".join(
        [
            *(f"old.{column} = new.{column}" for column in key),
            "old._version < new._version",
        ]
    )
    return rows.alias("old").join(
        key_versions.alias("new"), expr(is_superseded), "left_anti"
    )
