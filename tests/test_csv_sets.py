"""Tests that a set of CSV tables can be read only when every table is complete and intact."""

from __future__ import annotations

import json
from itertools import count

import pytest
from pyspark.errors import SparkRuntimeException

from eurotally import export_reports
from eurotally.functions.cells import BYTE_ORDER_MARK
from eurotally.jobs.export import read_exported_reports
from eurotally.sources.csv_set import STATUS_FILE, CsvSet, IncompleteCsvSetError
from eurotally.sources.files import Folder
from tests.support.tables import make_df, collect_sorted_tuples
from tests.support.worked_example import STATEMENT, quotes

SCHEMA = "id bigint, text string"


def tables(spark, text_expr, n_parts=2):
    df = spark.range(0, 4, 1, n_parts).selectExpr("id", f"{text_expr} AS text")
    return {"a": df, "b": df}


def read_texts_by_table(csv_set):
    return {
        name: [text for (text,) in collect_sorted_tuples(df, "text")]
        for name, df in csv_set.read().items()
    }


def fail_before_part(monkeypatch, part_index):
    """Inject a failure just before the part file at ``part_index`` is renamed to its final path."""
    original_rename = Folder.rename
    part_counter = count()

    def rename_or_fail(folder, name, new_name):
        if new_name.endswith(".csv") and next(part_counter) == part_index:
            raise RuntimeError("stopped by the test")
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", rename_or_fail)
    return pytest.raises(RuntimeError, match="stopped by the test")


@pytest.fixture
def written(spark, tmp_path):
    csv_set = CsvSet(spark, str(tmp_path), {"a": SCHEMA, "b": SCHEMA})
    csv_set.replace(tables(spark, "'old'"))
    return csv_set


@pytest.mark.parametrize("number", [1, 2])
def test_write_interrupted_within_or_between_tables_is_rejected_until_rerun(
    spark, written, monkeypatch, number
):
    with fail_before_part(monkeypatch, number):
        written.replace(tables(spark, "'new'"))
    with pytest.raises(IncompleteCsvSetError, match="no complete set"):
        written.read()
    written.replace(tables(spark, "'newer'", n_parts=1))
    assert read_texts_by_table(written) == {"a": ["newer"] * 4, "b": ["newer"] * 4}


def test_query_failure_in_any_table_preserves_previous_set(spark, written):
    failing_df = tables(spark, "if(id = 3, raise_error('stop'), 'new')")["b"]
    with pytest.raises(SparkRuntimeException):
        written.replace(tables(spark, "'new'") | {"b": failing_df})
    assert read_texts_by_table(written) == {"a": ["old"] * 4, "b": ["old"] * 4}


def test_rejects_stale_truncated_or_extra_part_file(spark, written, tmp_path):
    part_path = tmp_path / "b" / "part-00001.csv"
    old_bytes = part_path.read_bytes()
    written.replace(tables(spark, "'new'"))
    new_bytes = part_path.read_bytes()
    for invalid_bytes in (old_bytes, new_bytes[:-2], b""):
        part_path.write_bytes(invalid_bytes)
        with pytest.raises(IncompleteCsvSetError, match="parts of b"):
            written.read()
    part_path.write_bytes(new_bytes)
    assert read_texts_by_table(written)["b"] == ["new"] * 4
    part_path.with_name("part-00002.csv").write_bytes(new_bytes)
    with pytest.raises(IncompleteCsvSetError, match="parts of b"):
        written.read()


@pytest.mark.parametrize(
    "content",
    [
        pytest.param('0,"a\nb"\n1,"c\nd"\n', id="names lost"),
        pytest.param('0,"a\nb"\n1,"c\nd"\nid,text\n', id="names sorted to the end"),
        pytest.param('id,text\n0,"a\nb"\nid,text\n1,"c\nd"\n', id="parts joined"),
        pytest.param('id,text\n0,"a\nd"\n1,"c\nb"\n', id="lines of cells exchanged"),
        pytest.param('text,id\n0,"a\nb"\n1,"c\nd"\n', id="names exchanged"),
        pytest.param('id,text\n0,"a\nb",9\n1,"c\nd"\n', id="cell added"),
        pytest.param('id,text\n0,"a\nb"\n1,"c\nd"\n2\n', id="short row added"),
    ],
)
def test_rejects_externally_modified_part_file(spark, tmp_path, content):
    csv_set = CsvSet(spark, str(tmp_path), {"a": SCHEMA})
    csv_set.replace(
        {"a": make_df(spark, SCHEMA, [(0, "a\nb"), (1, "c\nd")]).coalesce(1)}
    )
    # Corrupt the file through the file system API so the file system's own checksum still matches.
    Folder(spark, str(tmp_path)).write("a/part-00000.csv", content.encode())
    with pytest.raises(IncompleteCsvSetError, match="parts of a"):
        csv_set.read()


def test_round_trips_arbitrary_text_and_empty_table(spark, tmp_path):
    texts = [
        "a\nb",
        "a\r\nb",
        "\r",
        "a\r",
        "\nid,text\n",
        '"',
        '\\"',
        " a ",
        "\0",
        "#",
        BYTE_ORDER_MARK,
        "é😀" * 99_999,
    ]
    df = make_df(spark, SCHEMA, enumerate(texts))
    csv_set = CsvSet(spark, str(tmp_path), {"a": SCHEMA, "b": SCHEMA})
    with pytest.raises(IncompleteCsvSetError):
        csv_set.read()
    csv_set.replace({"a": df, "b": df.limit(0)})
    assert read_texts_by_table(csv_set) == {"a": sorted(texts), "b": []}
    assert json.loads((tmp_path / STATUS_FILE).read_text())["tables"]["b"] == {
        "lines": 0,
        "rows": 0,
        "checksum": 0,
    }


def test_rejects_export_interrupted_between_reports(
    spark, tmp_path_factory, monkeypatch
):
    input_dir = tmp_path_factory.mktemp("in")
    output_dir = str(tmp_path_factory.mktemp("out"))
    (input_dir / "first.csv").write_text(STATEMENT)
    export_reports(spark, str(input_dir), quotes(spark), output_dir)
    (input_dir / "second.csv").write_text(STATEMENT)
    with fail_before_part(monkeypatch, 2):
        export_reports(spark, str(input_dir), quotes(spark), output_dir)
    with pytest.raises(IncompleteCsvSetError):
        read_exported_reports(spark, output_dir)
