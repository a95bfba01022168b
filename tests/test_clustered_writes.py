"""Tests for clustered writes: file counts, sort order, non-overlapping key ranges and data skipping."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eurotally import Table
from eurotally.plans.statements.queries import (
    cash_ledger_load,
    rejected_lines,
    trade_ledger_load,
)
from tests.support.metrics import count_scanned_rows
from tests.support.tables import collect_sorted_tuples

N_ROWS = 200_000


@pytest.fixture(scope="module")
def small_files(spark):
    """Return a session that writes files and row groups a few hundred times smaller than usual."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("parquet.block.size", "65536")
    return session


def make_ledger(spark, n_rows, statement_id_expr="xxhash64(id DIV 10)"):
    """Build an unsorted synthetic ledger. By default, each statement has ten lines and a hashed ID."""
    df = spark.range(n_rows).selectExpr(
        f"{statement_id_expr} AS statement_id",
        "id AS line_no",
        "md5(string(id)) AS text",
    )
    return df.repartition(8)


def read_keys_by_file(folder):
    tables = (
        pq.read_table(file, columns=["statement_id", "line_no"])
        for file in Path(folder).rglob("*.parquet")
    )
    return sorted(
        list(zip(*table.to_pydict().values())) for table in tables if table.num_rows
    )


def assert_clustered(keys_by_file):
    assert all(keys == sorted(keys) for keys in keys_by_file)
    assert all(
        prev_keys[-1] < next_keys[0] for prev_keys, next_keys in pairwise(keys_by_file)
    )


def test_small_write_with_scattered_ids_produces_one_file(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(make_ledger(spark, 400, "xxhash64(id)"))
    assert [len(keys) for keys in read_keys_by_file(tmp_path)] == [400]


def test_file_count_scales_with_data_size(small_files, tmp_path):
    file_counts = []
    for n_rows in (N_ROWS // 50, N_ROWS // 4, N_ROWS):
        Table(small_files, f"{tmp_path}/{n_rows}").replace(
            make_ledger(small_files, n_rows)
        )
        keys_by_file = read_keys_by_file(f"{tmp_path}/{n_rows}")
        assert_clustered(keys_by_file)
        file_counts.append(len(keys_by_file))
    assert 1 == file_counts[0] < file_counts[1] < file_counts[2] <= 16


def test_skewed_statement_is_split_across_files(small_files, tmp_path):
    Table(small_files, str(tmp_path)).replace(
        make_ledger(small_files, N_ROWS, "if(id % 2 = 0, 7, id)")
    )
    keys_by_file = read_keys_by_file(tmp_path)
    assert_clustered(keys_by_file)
    assert max(map(len, keys_by_file)) < N_ROWS / 5


@pytest.mark.parametrize("statement_id", ["xxhash64(id DIV 10)", "id DIV 10"])
@pytest.mark.parametrize("compacted", [False, True])
def test_sparse_key_lookup_skips_row_groups(
    small_files, tmp_path, statement_id, compacted
):
    table = Table(small_files, str(tmp_path)).replace(
        make_ledger(small_files, N_ROWS, statement_id)
    )
    if compacted:
        table.compact()
    read_session = small_files.newSession()
    read_session.conf.set("spark.sql.adaptive.enabled", "false")
    start_line_nos = (0, 50_000, 120_000, N_ROWS - 10)
    keys_df = (
        read_session.range(N_ROWS)
        .filter(f"id IN {start_line_nos}")
        .selectExpr(f"{statement_id} AS statement_id")
    )
    result_df = Table(read_session, table.path).read(keys_df)
    assert collect_sorted_tuples(result_df, "line_no") == [
        (start + i,) for start in start_line_nos for i in range(10)
    ]
    assert 40 <= count_scanned_rows(result_df, table.path) < N_ROWS / 20


@pytest.mark.parametrize(
    ("load", "name"),
    [
        (trade_ledger_load, "trade_ledger"),
        (cash_ledger_load, "cash_ledger"),
        (rejected_lines, "rejected_lines"),
    ],
)
def test_loaded_ledgers_are_sorted_by_statement_and_line(
    spark, sample_dir, tmp_path, load, name
):
    n_rows = load(spark, sample_dir, str(tmp_path)).count()
    keys_by_file = read_keys_by_file(tmp_path / name)
    assert_clustered(keys_by_file)
    assert [len(keys) for keys in keys_by_file] == [n_rows]
