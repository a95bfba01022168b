"""Tests for tables, statement folders, rate files and scratch space."""

from __future__ import annotations

import gzip
import os
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from eurotally import StatementFolder, Table
from eurotally.sources.catalog import read_table
from eurotally.sources.rate_files import read_rates
from eurotally.sources.scratch import create_scratch_folder, get_shared_folder
from eurotally.sources.statement_folder import (
    get_latest_uploads,
    write_statement_folder,
)
from tests.support.tables import make_arrow_table, make_df, collect_sorted_tuples
from tests.support.worked_example import STATEMENT

ROW_SCHEMA = "statement_id bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), schema=ROW_SCHEMA).replace_all(
        make_df(spark, ROW_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
    )


def test_replace_leaves_other_keys_unchanged(spark, table):
    snapshot_df = table.read()
    table.replace(
        make_df(spark, ROW_SCHEMA, [(1, "x"), (4, "y")]),
        keys=make_df(spark, ROW_SCHEMA, [(2, None)]),
    )
    table.replace(make_df(spark, ROW_SCHEMA, [(4, "z")]))
    assert collect_sorted_tuples(Table(spark, table.path).read()) == [
        (1, "x"),
        (3, "d"),
        (4, "z"),
    ]
    assert snapshot_df.count() == 4


def test_writer_can_change_key_columns_without_reconfiguring_readers(spark, table):
    Table(spark, table.path, ["statement_id", "value"]).replace(
        make_df(spark, ROW_SCHEMA, [(1, "x")])
    )
    assert collect_sorted_tuples(table.read()) == [
        (1, "a"),
        (1, "b"),
        (1, "x"),
        (2, "c"),
        (3, "d"),
    ]
    assert collect_sorted_tuples(
        table.replace(make_df(spark, ROW_SCHEMA, [(2, "y")])).read()
    ) == [
        (1, "a"),
        (1, "b"),
        (1, "x"),
        (2, "y"),
        (3, "d"),
    ]


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id AS statement_id", "if(id = 99, raise_error('stop'), 'x') AS value"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, tag="attempt")
    assert table.read().count() == 4
    assert not table.has("attempt")


def test_write_without_manifest_is_ignored(spark, table):
    for kind in ("full", "delta"):
        make_df(spark, ROW_SCHEMA, [(9, "half")]).write.parquet(
            f"{table.path}/000002-{kind}"
        )
    assert table.read().count() == 4
    assert table.replace(make_df(spark, ROW_SCHEMA, [(5, "e")])).read().count() == 5


def test_tagged_write_is_idempotent(spark, table):
    table.replace(make_df(spark, ROW_SCHEMA, [(3, "first")]), tag="batch_1")
    table.replace(make_df(spark, ROW_SCHEMA, [(3, "second")]), tag="batch_2")
    table.replace(make_df(spark, ROW_SCHEMA, [(3, "first")]), tag="batch_1")
    assert (3, "second") in collect_sorted_tuples(table.read())


def test_tag_is_not_used_in_paths(spark, table):
    assert table.replace_all(table.read(), tag="../elsewhere").is_at("../elsewhere")
    assert sorted(os.listdir(table.path)) == [
        "000001-full",
        "000002-full",
        "_manifests",
    ]


def test_small_batches_are_compacted_without_rewriting_large_batch(
    strained_spark, tmp_path
):
    rows = {key: random.Random(key).randbytes(1000).hex() for key in range(64)}
    table = Table(strained_spark, str(tmp_path), schema=ROW_SCHEMA)
    table.replace(make_df(strained_spark, ROW_SCHEMA, rows.items()).repartition(8))
    for batch in range(20):
        deleted_key, updates = batch % 5, {5 + batch % 7: str(batch)}
        table.replace(
            make_df(strained_spark, ROW_SCHEMA, updates.items()),
            keys=make_df(strained_spark, ROW_SCHEMA, [(deleted_key, None)]),
        )
        rows = {
            key: value for key, value in rows.items() if key != deleted_key
        } | updates

    assert collect_sorted_tuples(Table(strained_spark, table.path).read()) == sorted(
        rows.items()
    )
    assert [
        path.parent.name
        for path in tmp_path.glob("*/*.parquet")
        if path.stat().st_size > 10_000
    ] == ["000001-delta"]
    for key in (40, 6):
        result_df = table.read(make_df(strained_spark, ROW_SCHEMA, [(key, None)]))
        assert len(result_df.inputFiles()) <= 8
        assert collect_sorted_tuples(result_df) == [(key, rows[key])]


def test_compaction_preserves_rows_and_superseded_files(spark, table):
    rows = collect_sorted_tuples(
        table.replace(make_df(spark, ROW_SCHEMA, [(2, "x")])).read()
    )
    assert collect_sorted_tuples(table.compact().read()) == rows
    assert [Path(path).name for path in table.superseded()] == [
        "000001-full",
        "000002-delta",
    ]
    assert all(os.path.isdir(path) for path in table.superseded())


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), schema=ROW_SCHEMA).read().dtypes == [
        ("statement_id", "bigint"),
        ("value", "string"),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_uploads_are_written_byte_for_byte(spark, awkward_dir, tmp_path):
    files = read_table(spark, awkward_dir, "statement_files")
    folder = Path(write_statement_folder(files, str(tmp_path / "my uploads ü")))
    assert {path.name: path.read_bytes() for path in folder.glob("*.csv")} == {
        f"statement-{row.statement_id}-upload-{row.file_id}.csv": (
            row.file_text or ""
        ).encode()
        for row in files.collect()
    }
    assert StatementFolder(spark, str(folder)).uploads().count() == files.count()


def test_reading_large_file_in_splits_preserves_line_numbers(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    folder = write_statement_folder(
        read_table(spark, awkward_dir, "statement_files"), str(tmp_path)
    )
    split_read_df = StatementFolder(session, folder, whole_file_bytes=1000).lines()
    assert collect_sorted_tuples(split_read_df) == collect_sorted_tuples(
        StatementFolder(spark, folder).lines()
    )


def test_arbitrarily_named_files_are_separate_statements(spark, tmp_path):
    for age, name in enumerate(
        [
            "mine 2020 + 5%.csv",
            "theirs.csv",
            "statement-7-upload-1.csv",
            "statement-7-upload-2.csv",
        ]
    ):
        (tmp_path / name).write_text(STATEMENT)
        os.utime(tmp_path / name, (0, 1_000_000 - age))
    folder = StatementFolder(spark, str(tmp_path))
    latest = get_latest_uploads(folder.uploads())
    assert collect_sorted_tuples(latest, "file_name") == [
        ("mine 2020 + 5%.csv",),
        ("statement-7-upload-1.csv",),
        ("theirs.csv",),
    ]
    assert collect_sorted_tuples(latest.filter("statement_id = 7"), "file_id") == [(1,)]
    assert folder.lines(latest).count() == 3 * len(STATEMENT.splitlines())


def test_latest_uploads_support_per_statement_ids_and_empty_files(spark, tmp_path):
    uploads = {
        (1, 1): STATEMENT,
        (2, 1): STATEMENT,
        (2, 2): "only line",
        (3, 1): STATEMENT,
        (3, 2): "",
    }
    for (statement_id, file_id), text in uploads.items():
        (tmp_path / f"statement-{statement_id}-upload-{file_id}.csv").write_text(text)
    (tmp_path / "_SUCCESS").touch()
    folder = StatementFolder(spark, str(tmp_path))
    assert collect_sorted_tuples(
        get_latest_uploads(folder.uploads()), "statement_id", "file_id"
    ) == [(1, 1), (2, 2), (3, 2)]
    assert collect_sorted_tuples(
        folder.latest_lines().groupBy("statement_id").count()
    ) == [(1, len(STATEMENT.splitlines())), (2, 1)]


@pytest.mark.parametrize("whole_file_bytes", [10, 10**6])
def test_gzip_lines_match_uncompressed_lines_at_any_size(
    spark, tmp_path, whole_file_bytes
):
    content = STATEMENT.replace("\n", "\r\n").encode()
    (tmp_path / "statement-1-upload-1.csv.gz").write_bytes(gzip.compress(content))
    lines = StatementFolder(spark, str(tmp_path), whole_file_bytes).latest_lines()
    assert collect_sorted_tuples(lines, "statement_id", "line_no", "line_text") == [
        (1, *line) for line in enumerate(STATEMENT.splitlines(), 1)
    ]


def test_unregistered_files_are_included(spark, tmp_path):
    rows = [
        {
            "file_id": n,
            "statement_id": n,
            "uploaded_at": datetime(2021, 1, 1),
            "file_text": "old",
        }
        for n in (1, 2)
    ]
    folder = write_statement_folder(
        spark.createDataFrame(make_arrow_table("statement_files", rows)), str(tmp_path)
    )
    (tmp_path / "statement-2-upload-5.csv").touch()
    (tmp_path / "statement-3-upload-6.csv").write_text("new")
    assert collect_sorted_tuples(
        StatementFolder(spark, folder).latest_lines(), "statement_id", "line_text"
    ) == [(1, "old"), (3, "new")]


def test_conflicting_rates_raise_error(spark, tmp_path):
    (tmp_path / "rates.csv").write_text("Date,USD\n2020-01-02,1.5\n2020-01-02,1.6\n")
    with pytest.raises(SparkRuntimeException, match="USD on 2020-01-02"):
        read_rates(spark, str(tmp_path / "rates.csv")).collect()


def test_rates_are_read_from_long_and_wide_files(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        "Date, USD,JPY,\n2020-01-03,1.5,N/A,\n2020-01-02,1.25,120,\n"
    )
    (tmp_path / "long.csv").write_text(
        "currency,rate_date,rate\nUSD,2020-01-03,1.5\nUSD,2020-01-02,1.25\nJPY,2020-01-02,120\n"
    )
    expected = [
        ("JPY", date(2020, 1, 2), 120),
        ("USD", date(2020, 1, 2), 1.25),
        ("USD", date(2020, 1, 3), 1.5),
    ]
    assert (
        collect_sorted_tuples(read_rates(spark, str(tmp_path / "wide.csv"))) == expected
    )
    assert (
        collect_sorted_tuples(read_rates(spark, str(tmp_path / "long.csv"))) == expected
    )


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    assert Path(create_scratch_folder(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
