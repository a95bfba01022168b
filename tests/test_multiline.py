"""Tests for CSV records with line breaks in quoted cells. All files are synthetic, and many deliberately malformed."""

from __future__ import annotations

import gzip
import random

import pytest

from eurotally import (
    DailyRates,
    Reading,
    StatementFolder,
    Table,
    export_reports,
    run_tax_year,
)
from eurotally.functions.cells import BYTE_ORDER_MARK
from eurotally.jobs.export import read_exported_reports
from eurotally.sources.records import with_record_cells
from tests.support.plain_csv import csv_records
from tests.support.tables import collect_sorted_tuples
from tests.support.worked_example import EXPECTED_FORM, STATEMENT, quotes

EXPECTED_RECORDS = {
    'a,"b\nc",d\n\ne': [(1, 2, ["a", "b\nc", "d"], False), (4, 4, ["e"], False)],
    '"a\r\n\r\n""b""\r"\rc\r\n': [
        (1, 4, ['a\r\n\r\n"b"\r'], False),
        (5, 5, ["c"], False),
    ],
    '5" disk,"x"y"z,,\n,"",\n': [(1, 1, ['5" disk', 'xy"z'], False), (2, 2, [], False)],
    'a\nb,"c\nd\n': [(1, 1, ["a"], False), (2, 3, None, True)],
    f'{BYTE_ORDER_MARK}"a\n",{BYTE_ORDER_MARK}"\n': [
        (1, 2, ["a\n", f'{BYTE_ORDER_MARK}"'], False)
    ],
    "\r\n\n\r": [],
    "": [],
}


def write_text_files(folder, texts):
    for file_id, text in enumerate(texts):
        (folder / f"statement-{file_id}-upload-{file_id}.csv").write_bytes(
            text.encode()
        )
    return str(folder)


def read_records_by_file(folder, n_files):
    records_by_file = [[] for _ in range(n_files)]
    for row in (
        with_record_cells(folder.records()).orderBy("line_no").toArrow().to_pylist()
    ):
        records_by_file[row["file_id"]].append(
            (row["line_no"], row["last_line_no"], row["cells"], row["unclosed"])
        )
    return records_by_file


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.files.maxPartitionNum", "24")
    return session


def test_csv_module_matches_expected_records():
    assert {text: csv_records(text) for text in EXPECTED_RECORDS} == EXPECTED_RECORDS


@pytest.mark.parametrize(
    ("whole_file_bytes", "split_bytes"), [(10**6, 10**6), (0, 1), (0, 7), (60, 64)]
)
def test_records_match_csv_module_at_any_split_size(
    spark, tmp_path, whole_file_bytes, split_bytes
):
    rng = random.Random(split_bytes)
    tokens = ['"', '"', '""', ",", ',"', '",', "\n", "\n", "\r\n", "\r", "a", "é😀"]
    texts = [
        *EXPECTED_RECORDS,
        *("".join(rng.choices(tokens, k=rng.randint(1, 60))) for _ in range(40)),
    ]
    folder = StatementFolder(
        session_with_split_size(spark, split_bytes),
        write_text_files(tmp_path, texts),
        whole_file_bytes,
    )
    assert read_records_by_file(folder, len(texts)) == list(map(csv_records, texts))


def test_reads_multiline_cells_across_splits_and_blocks_and_from_gzip(spark, tmp_path):
    body = 'x,""y""\n\n' * 5000
    texts = [f'a,"{body}",b\nc\n', f'a\nb,"{body}', 'a,"b\n' * 9001]
    write_text_files(tmp_path, texts)
    (tmp_path / "statement-3-upload-3.csv.gz").write_bytes(
        gzip.compress(texts[0].encode())
    )
    expected = list(map(csv_records, [*texts, texts[0]]))
    assert (
        read_records_by_file(
            StatementFolder(session_with_split_size(spark, 3000), str(tmp_path), 0), 4
        )
        == expected
    )
    assert read_records_by_file(StatementFolder(spark, str(tmp_path)), 4) == expected


def test_multiline_statements_require_multiline_option(spark, tmp_path_factory):
    multiline_text = STATEMENT.replace(", ", ",\r\n").replace(
        "Credit interest", '"Credit\nInterest,Data,EUR,2020-01-03,,9"'
    )
    texts = [
        STATEMENT,
        multiline_text,
        STATEMENT.replace("Credit interest", '5" of interest'),
        'Notes,"cut\nNotes,more\n',
    ]
    source = write_text_files(tmp_path_factory.mktemp("in"), texts)
    output = str(tmp_path_factory.mktemp("out"))
    summary = run_tax_year(spark, source, quotes(spark), output, multiline=True)
    assert collect_sorted_tuples(
        summary, "statement_id", "status", "cash_rows", "line_18", "line_19"
    )[:3] == [
        (statement_id, "ok", 8, EXPECTED_FORM["Line 18"], EXPECTED_FORM["Line 19"])
        for statement_id in range(3)
    ]
    assert collect_sorted_tuples(Table(spark, f"{output}/rejected_lines").read()) == [
        (3, 1, None, "malformed", 'Notes,"cut')
    ]

    def export_and_read_stock_pl(**options):
        export_reports(spark, source, quotes(spark), f"{output}/export", **options)
        stocks = read_exported_reports(spark, f"{output}/export").filter(
            "report = 'pl_summary' AND asset = 'Stocks'"
        )
        return collect_sorted_tuples(stocks, "statement_id", "amount_eur")

    assert export_and_read_stock_pl() == [(0, 238), (2, 238)]
    assert export_and_read_stock_pl(multiline=True) == [(0, 238), (1, 238), (2, 238)]


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0])
def test_unclosed_quote_is_rejected_without_losing_later_records(
    spark, tmp_path, whole_file_bytes
):
    lines = (
        STATEMENT.replace("Credit interest", '"Credit\ninterest"')
        .replace("Ordinary", '5"')
        .split("\n")
    )
    texts = [
        newline.join([*lines[:5], 'Notes,"cut', *lines[5:]])
        for newline in ("\n", "\r\n")
    ]
    folder = StatementFolder(
        session_with_split_size(spark, 500),
        write_text_files(tmp_path, texts),
        whole_file_bytes,
    )
    read_options = Reading(multiline=True)
    parsed = read_options.parse(
        read_options.text(folder), DailyRates.from_quotes(quotes(spark))
    ).staged()
    assert collect_sorted_tuples(parsed.rejected) == [
        (i, 6, None, "malformed", 'Notes,"cut') for i in range(2)
    ]
    assert collect_sorted_tuples(
        parsed.trades.legs().filter("line_no < 10"), "line_no"
    ) == sorted([(4,), (5,), (8,), (9,)] * 2)
    assert (parsed.trades.legs().count(), parsed.cash.entries().count()) == (
        2 * 19,
        2 * 8,
    )
