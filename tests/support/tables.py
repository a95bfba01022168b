"""Helpers for building input tables and DataFrames from test rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eurotally.schemas import INPUT_SCHEMAS, MONEY

_SCHEMAS = {
    **INPUT_SCHEMAS,
    "fx_bulletins": (
        "bulletin_id bigint, published_at timestamp_ntz, rate_date date, usd string, gbp string, isk string"
    ),
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(20, 6),
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of input table ``name``. Missing columns are null."""
    fields = (column.split(" ") for column in _SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(field, _ARROW_TYPES[ddl_type]) for field, ddl_type in fields]),
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables not provided are written empty."""
    for name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only ``columns`` if given, as sorted tuples with doubles rounded to six decimal places."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    rounded_rows = [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    ]
    return sorted(
        rounded_rows, key=lambda row: [(value is None, value) for value in row]
    )
