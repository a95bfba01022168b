"""Helpers for comparing Spark results with the reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from eurotally.plans.definitions import build_reference_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def expected_rows(name: str, data_dir: str) -> pa.Table:
    """Return the result of the reference SQL for ``name``."""
    return run_sql(build_reference_sql(name), data_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_sorted = _sorted_rows(actual)
    expected_sorted = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_sorted, expected_sorted, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{len(actual_sorted)} rows instead of {len(expected_sorted)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{format_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [repr(row[i]) for i in non_float_indices])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
