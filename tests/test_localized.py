"""Tests that a statement parses to the same ledgers in every dialect. The translations are synthetic."""

from __future__ import annotations

import csv
import io
import re

import pytest

from eurotally import DailyRates, StatementReports
from eurotally.ledgers.localized import GLOSSARY, parse_localized
from eurotally.ledgers.sections import StatementText
from eurotally.plans.inputs import Inputs
from eurotally.plans.uploads.queries import localized_statement_import
from tests.support.comparison import expected_rows
from tests.support.tables import collect_sorted_tuples
from tests.support.worked_example import EXPECTED_FORM, STATEMENT, make_lines_df, quotes

# Includes a quantity and a price whose format can only be inferred from the statement's other numbers.
ENGLISH_STATEMENT = STATEMENT.replace('16:45:00",2,7,', '16:45:00","2,000",7.125,')


def localize(
    delimiter: str, language_index: int | None, number_separators: str, date: str
) -> str:
    """Render the statement with the given delimiter, language, thousands and decimal separators, and date format."""

    def localize_cell(text: str) -> str:
        if language_index is not None and text in GLOSSARY:
            return GLOSSARY[text][language_index]
        if re.fullmatch(r"-?[0-9.,]+", text):
            return text.translate(str.maketrans(",.", number_separators))
        return re.sub(r"(\d{4})-(\d\d)-(\d\d)", date, text)

    buffer = io.StringIO()
    rows = (
        map(localize_cell, row) for row in csv.reader(ENGLISH_STATEMENT.splitlines())
    )
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(rows)
    return buffer.getvalue()


DIALECTS = {
    1: ENGLISH_STATEMENT,
    2: localize(";", 0, ".,", r"\3.\2.\1"),
    3: localize(",", 0, ".,", r"\1/\2/\3"),
    4: localize("\t", -1, " ,", r"\3/\2/\1") + "Intereses\tDatos\tTotal\t31/12/2020",
    5: localize("|", None, "'.", r"\2/\3/\1") + "Interest|Data|Total|12/31/2020",
    6: ENGLISH_STATEMENT.replace(",", ";"),
}
AMBIGUOUS_STATEMENT_ID = 7


@pytest.fixture(scope="module")
def parsed(spark):
    lines_df = make_lines_df(
        spark,
        DIALECTS | {AMBIGUOUS_STATEMENT_ID: localize(",", None, ",.", r"\3/\2/\1")},
    )
    return parse_localized(
        StatementText(lines_df), DailyRates.from_quotes(quotes(spark))
    ).staged()


def test_all_dialects_match_english_ledgers(spark, parsed):
    baseline = StatementReports.from_lines(
        make_lines_df(spark, dict.fromkeys(DIALECTS, ENGLISH_STATEMENT)), quotes(spark)
    ).parsed.staged()
    assert collect_sorted_tuples(parsed.trades.legs()) == collect_sorted_tuples(
        baseline.trades.legs()
    )
    assert collect_sorted_tuples(parsed.cash.described()) == collect_sorted_tuples(
        baseline.cash.described()
    )


def test_all_dialects_produce_same_tax_form(parsed):
    assert collect_sorted_tuples(StatementReports(parsed).tax_form()) == [
        (statement_id, *line)
        for statement_id in DIALECTS
        for line in EXPECTED_FORM.items()
    ]


def test_rejects_ambiguous_dates(parsed):
    assert set(collect_sorted_tuples(parsed.rejected, "statement_id", "reason")) == {
        (AMBIGUOUS_STATEMENT_ID, "date")
    }


def test_localized_parser_books_superset_of_default_parser_entries(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    baseline_df = inputs.parsed().entries.filter("verdict = 'booked'")
    assert set(collect_sorted_tuples(baseline_df)) < set(
        collect_sorted_tuples(
            parse_localized(inputs.text, inputs.rates).entries.filter(
                "verdict = 'booked'"
            )
        )
    )


def test_import_recovers_german_and_semicolon_delimited_statements(spark, sample_dir):
    imported_keys = collect_sorted_tuples(
        localized_statement_import(spark, sample_dir), "statement_id", "line_no"
    )
    assert len(imported_keys) == len(set(imported_keys))
    for query_name, prefix in (
        ("line_cells", "Geschäfte,Data"),
        ("statement_store_upsert", "Trades;Data"),
    ):
        lines = expected_rows(query_name, sample_dir).drop_null().to_pylist()
        localized_keys = {
            (line["statement_id"], line["line_no"])
            for line in lines
            if line["line_text"].startswith(prefix)
        }
        assert len(localized_keys & set(imported_keys)) > 0.9 * len(localized_keys) > 0
