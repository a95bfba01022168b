"""Manifests that track which directories make up a stored table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from eurotally.sources.files import Folder

_MAX_RETAINED_TAGS = 64


class Delta(NamedTuple):
    """The directory holding one write's changes, and its size in bytes."""

    folder: str
    size: int


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a table's metadata after a write.

    Attributes:
        schema: The table schema in Spark's JSON format.
        base: The directory of the last full write, if any.
        key: The key columns used to upsert delta rows.
        deltas: The changes since the base, oldest first.
        tags: The tags of the most recent writes, oldest first.
    """

    schema: str
    base: str | None = None
    key: list[str] = field(default_factory=list)
    deltas: list[Delta] = field(default_factory=list)
    tags: list[str | None] = field(default_factory=list)


class ManifestLog:
    """One manifest per commit, versioned consecutively from 1 so the latest is found without a directory listing."""

    def __init__(self, table: Folder) -> None:
        self._table = table
        self._number = 0
        self._latest: Manifest | None = None

    def latest(self) -> Manifest | None:
        """Return the latest manifest, or None if nothing has been committed."""
        version, stride = self._number, 1
        while stride:
            if self._table.has(_manifest_path(version + stride)):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        if version > self._number:
            payload = json.loads(self._table.read(_manifest_path(version)))
            deltas = [Delta(*delta) for delta in payload.pop("deltas")]
            self._number, self._latest = version, Manifest(**payload, deltas=deltas)
        return self._latest

    def next_number(self) -> int:
        """Return the version number of the next manifest."""
        self.latest()
        return self._number + 1

    def commit(self, manifest: Manifest, tag: str | None) -> None:
        """Commit ``manifest`` as the latest version. Until this returns, readers see the previous version."""
        previous = self.latest()
        tags = [*(previous.tags if previous else []), tag][-_MAX_RETAINED_TAGS:]
        self._table.write(
            _manifest_path(self._number + 1),
            json.dumps(asdict(replace(manifest, tags=tags))).encode(),
        )


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:06d}.json"
