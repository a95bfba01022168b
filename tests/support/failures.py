"""Fault injection for simulating a job that fails mid-run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from eurotally.sources.files import Folder


@contextmanager
def stopped_at(table_name: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the write to ``table_name`` and assert that the enclosed job raises it."""
    writer_class, method_name = (
        (Folder, "write") if after_writing else (DataFrameWriter, "save")
    )
    original_write = getattr(writer_class, method_name)

    def write_or_fail(
        writer: Folder | DataFrameWriter, name: str, *args, **kwargs
    ) -> None:
        should_fail = f"/{table_name}/" in (
            f"{writer.uri()}/" if after_writing else name
        )
        if after_writing or not should_fail:
            original_write(writer, name, *args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(writer_class, method_name, write_or_fail)
        yield
