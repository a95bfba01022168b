"""Tests that every error in a rejected line is reported. The statements are synthetic and deliberately corrupted."""

from __future__ import annotations

from datetime import date

import pytest

from eurotally import DailyRates
from eurotally.audits.rejections import (
    CAUSES,
    summarize_rejection_causes,
    find_invalid_cells,
)
from eurotally.ledgers.sections import StatementText
from eurotally.plans.inputs import Inputs
from tests.support.tables import make_df, collect_sorted_tuples
from tests.support.worked_example import make_lines_df

TRADES_CSV = """\
Trades,Header,Realized P/L,Asset Category,Currency,Date/Time,Quantity
Trades,Data,1,Stocks,USD,"2020-01-06, 23:59:59",5
Trades,Data,"1,5",,usd,2020-02-30,five
Trades,Data,2,Stocks,USD
Trades,Total,oops,,,,
Notes,"cut
Notes,a "quoted" word"""
INTEREST_CSV = """\
Interest,Header,Currency,Date,Amount
Interest,Data,USD,2020-01-07,1
Interest,Data,USD,2020-01-08,1
Interest,Data,EUR,2031-01-01,1"""
MIXED_CSV = f"""\
{INTEREST_CSV}
Interest,Data,USD,2020-01-01,1
Dividends,Header,Date,Amount
Dividends,Data,2020-01-03,4"""


@pytest.fixture(params=["spark", "strained_spark"])
def cells_of(request):
    spark = request.getfixturevalue(request.param)
    quotes = [("USD", date(2020, 1, 2), 1.25), ("USD", date(2020, 1, 6), 1.0)]
    rates = DailyRates.from_quotes(
        make_df(spark, "currency string, rate_date date, rate double", quotes)
    )

    def validate_with_duplicate_lines(statements):
        lines = make_lines_df(spark, statements)
        return find_invalid_cells(StatementText(lines.union(lines)), rates)

    return validate_with_duplicate_lines


def test_reports_all_errors_per_line_and_none_for_valid_or_skipped_lines(cells_of):
    assert collect_sorted_tuples(
        cells_of({1: TRADES_CSV}),
        "line_no",
        "position",
        "field",
        "cell",
        "reason",
        "cause",
    ) == [
        (3, 2, "Realized P/L", "1,5", "number", "not_a_number"),
        (3, 3, "Asset Category", None, "missing", "empty_cell"),
        (3, 4, "Currency", "usd", "rate", "never_quoted"),
        (3, 5, "Date/Time", "2020-02-30", "date", "not_a_date"),
        (3, 6, "Quantity", "five", "number", "not_a_number"),
        (4, 5, "Date/Time", None, "missing", "line_too_short"),
        (6, None, None, None, "malformed", "unpaired_quote"),
        (7, None, None, None, "malformed", "stray_quotes"),
    ]


def test_fixing_a_cause_unblocks_only_statements_with_no_other_cause(cells_of):
    assert collect_sorted_tuples(
        summarize_rejection_causes(
            cells_of({4: INTEREST_CSV, 5: INTEREST_CSV, 6: MIXED_CSV})
        )
    ) == [
        ("Dividends", "Currency", "missing", "not_in_header", 1, 1, 0, 6, 7),
        ("Interest", "Date", "rate", "after_last_quote", 6, 3, 2, 4, 2),
        ("Interest", "Date", "rate", "before_first_quote", 1, 1, 0, 6, 5),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_highest_priority_error_matches_quarantine_reason(request, spark, tables):
    inputs = Inputs(spark, request.getfixturevalue(tables))
    errors = collect_sorted_tuples(
        find_invalid_cells(inputs.text, inputs.rates),
        "statement_id",
        "line_no",
        "reason",
    )
    primary_errors = {
        row[:2]: row
        for row in sorted(errors, key=lambda row: -list(CAUSES).index(row[2]))
    }
    assert (
        sorted(primary_errors.values())
        == collect_sorted_tuples(
            inputs.parsed().rejected, "statement_id", "line_no", "reason"
        )
        != []
    )
