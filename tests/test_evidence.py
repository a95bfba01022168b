"""Tests for the tax form's supporting schedules, using the hand-calculated example statement."""

from __future__ import annotations

import csv
from collections import Counter

import pytest

from eurotally import DailyRates, write_evidence
from eurotally.cli import main
from eurotally.jobs.evidence import EvidenceMismatchError, read_evidence
from eurotally.ledgers.sections import StatementText
from eurotally.reports import evidence
from eurotally.sources.csv_set import IncompleteCsvSetError
from tests.support.tables import collect_sorted_tuples
from tests.support.worked_example import (
    EXPECTED_FORM,
    EXPECTED_FORM_WITH_CFD,
    STATEMENT,
    make_lines_df,
    quotes,
)

# Columns: form line, term, statement line number, round trip, amount.
EXPECTED_SCHEDULE = [
    ("Line 18", "interest", 39, None, 10),
    ("Line 18", "options", 11, 0, 198),
    ("Line 19", "dividends", 29, None, 40),
    ("Line 19", "dividends", 30, None, 8),
    ("Line 19", "futures", 18, None, -40),
    ("Line 19", "options", 13, 1, 80),
    ("Line 19", "options", 14, 1, -150),
    ("Line 19", "options", 15, 2, 300),
    ("Line 19", "options", 16, 2, -50),
    ("Line 19", "stock", 5, None, 298),
    ("Line 19", "stock", 8, None, -60),
    ("Line 20", "stock", 5, None, 298),
    ("Line 22", "futures", 18, None, -40),
    ("Line 22", "options", 13, 1, 80),
    ("Line 22", "options", 14, 1, -150),
    ("Line 23", "stock", 8, None, -60),
]


def write(spark, texts, folder):
    write_evidence(
        StatementText(make_lines_df(spark, texts)),
        DailyRates.from_quotes(quotes(spark)),
        str(folder),
    )


def test_schedules_list_all_source_lines_in_key_order_across_part_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Statement 2 is deliberately truncated inside a quoted field, so it produces no form.
    write(session, {10: STATEMENT, 2: STATEMENT + 'Notes,"cut', 9: STATEMENT}, tmp_path)
    evidence_tables = read_evidence(spark, str(tmp_path))
    lines = STATEMENT.splitlines()
    expected = [
        (statement_id, *row, lines[row[2] - 1])
        for statement_id in (9, 10)
        for row in EXPECTED_SCHEDULE
    ]
    assert collect_sorted_tuples(evidence_tables["schedules"]) == expected
    entry_counts = Counter(name for name, *_ in EXPECTED_SCHEDULE)
    assert collect_sorted_tuples(evidence_tables["totals"])[:5] == [
        (9, name, value, entry_counts[name], value)
        for name, value in EXPECTED_FORM.items()
    ]

    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(tmp_path.glob("schedules/*.csv"))
    ]
    assert len(parts) > 1
    assert [row[:4] for part in parts for row in part[1:]] == [
        list(map(str, row[:4])) for row in expected
    ]


def test_schedules_are_not_written_when_reconciliation_fails(
    spark, tmp_path, monkeypatch
):
    original_feeds = evidence.feeds
    monkeypatch.setattr(
        evidence,
        "feeds",
        lambda rules: [
            feed for feed in original_feeds(rules) if feed.term != "interest"
        ],
    )
    with pytest.raises(
        EvidenceMismatchError,
        match="Line 18 of statement 1 is 208.0, but its lines add up to 198.0",
    ):
        write(spark, {1: STATEMENT}, tmp_path)
    with pytest.raises(IncompleteCsvSetError):
        read_evidence(spark, str(tmp_path))


def test_cli_writes_evidence_with_cfds_from_input_directory(spark, tmp_path):
    (tmp_path / "rates.csv").write_text(
        "Date,USD\n2020-01-02,1.25\n2020-01-03,1\n2020-01-06,1.75\n2020-01-07,2\n"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "mine.csv").write_text(STATEMENT)
    path_args = [
        f"--input={tmp_path}/in",
        f"--rates={tmp_path}/rates.csv",
        f"--output={tmp_path}/out",
    ]
    main(["evidence", *path_args, "--include-cfd"], spark)
    evidence_tables = read_evidence(spark, f"{tmp_path}/out")
    assert (
        dict(collect_sorted_tuples(evidence_tables["totals"], "name", "entries_eur"))
        == EXPECTED_FORM_WITH_CFD
    )
    assert collect_sorted_tuples(
        evidence_tables["schedules"].filter("term = 'cfd'"),
        "name",
        "line_no",
        "amount_eur",
    ) == [("Line 19", 22, 30), ("Line 19", 30, 8), ("Line 22", 24, -10)]
