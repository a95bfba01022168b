"""Helpers for generating synthetic text and converting between DataFrames and tuples in the corpus tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOC_SCHEMA = "doc_id bigint, text string"

# Syllables for three synthetic languages, two in Latin script and one in Cyrillic.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "na", "tu", "ke", "po"),
    "bb": ("str", "ech", "ung", "wer", "ist", "ört", "sch"),
    "cc": ("да", "но", "ри", "сту", "же", "мы"),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words in the given synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return in_order(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def in_order(rows) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
