"""Tests for reports against a hand-calculated example statement and variants that each exercise one rule."""

from __future__ import annotations

import csv
import io
import re
from decimal import Decimal

import pytest

from eurotally import StatementReports, TaxRules
from eurotally.functions.cells import BYTE_ORDER_MARK
from tests.support.tables import collect_sorted_tuples
from tests.support.worked_example import (
    EXPECTED_FORM,
    EXPECTED_FORM_WITH_CFD,
    STATEMENT,
    make_lines_df,
    quotes,
)


def without_matching_lines(pattern: str) -> str:
    return "\n".join(
        line for line in STATEMENT.split("\n") if not re.match(pattern, line)
    )


def with_fields_reversed() -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [row[0], *row[:0:-1]] for row in csv.reader(STATEMENT.splitlines())
    )
    return buffer.getvalue()


def with_second_header_swapped() -> str:
    before, _, after = STATEMENT.rpartition("Quantity,T. Price,Comm/Fee,Basis")
    return f"{before}Basis,T. Price,Comm/Fee,Quantity{after}"


def with_futures_interleaved() -> str:
    lines = STATEMENT.split("\n")
    close_index = next(
        i for i, line in enumerate(lines) if "FUT1" in line and line.endswith(",C")
    )
    lines[close_index], lines[close_index + 1] = (
        lines[close_index + 1],
        lines[close_index],
    )
    return "\n".join(lines)


STATEMENT_WITH_REMARK = STATEMENT.replace("Data,Stocks,USD", "Data,Stocks - X,USD")

# Some of these statements are deliberately malformed.
VARIANTS = {
    "plain": STATEMENT,
    "fields reversed": with_fields_reversed(),
    "second header swapped": with_second_header_swapped(),
    "marks and blanks": BYTE_ORDER_MARK
    + STATEMENT.replace("\nDividends", f"\n\n,,\n{BYTE_ORDER_MARK}Dividends"),
    "no withholding": without_matching_lines("Withholding|871"),
    "no 871(m)": without_matching_lines("871"),
    "remarked category": STATEMENT_WITH_REMARK,
    "two hyphens": STATEMENT_WITH_REMARK + "Trades,Total,A-B-C",
    "options on futures": STATEMENT.replace(
        "Data,Futures,EUR", "Data,Options On Futures,EUR"
    ),
    "long country": STATEMENT.replace("US0000000002", "BMG123"),
    "no interest": without_matching_lines("Interest"),
    "no trades": without_matching_lines("Trades"),
    "no options": without_matching_lines("Trades,Data,Equity Options"),
    "interleaved": with_futures_interleaved(),
    "assigned close": STATEMENT.replace("-50,C", "-50,A;C"),
    "cancel code": STATEMENT.replace("-50,C", "-50,Ca"),
    "no code": STATEMENT.replace("-50,C", "-50,"),
    "lookalike symbol": STATEMENT.replace("BBB C60", "FREQ C60"),
    "no domestic symbol": STATEMENT.replace("SAP P100", ""),
    "grouped quantity": STATEMENT.replace('16:45:00",2,', '16:45:00","1,000",'),
    "fractional quantity": STATEMENT.replace('16:45:00",2,', '16:45:00",0.5,'),
    "unreadable quantity": STATEMENT.replace('16:45:00",2,', '16:45:00",abc,'),
    "unknown currency": STATEMENT.replace("CFDs,USD", "CFDs,XXX"),
    "after the last quote": STATEMENT.replace("2020-01-06,Debit", "2020-01-08,Debit"),
    "impossible date": STATEMENT.replace("2020-01-06,Debit", "2020-02-30,Debit"),
    "no currency": STATEMENT.replace("Interest,Data,EUR", "Interest,Data,"),
    "cut line": STATEMENT + 'Notes,Data,"cut off',
}
VARIANT_IDS = {name: statement_id for statement_id, name in enumerate(VARIANTS)}


@pytest.fixture(scope="module")
def reports(spark):
    lines_df = make_lines_df(
        spark, {VARIANT_IDS[name]: text for name, text in VARIANTS.items()}
    )
    return StatementReports(
        StatementReports.from_lines(
            lines_df.union(lines_df), quotes(spark)
        ).parsed.staged()
    )


def group_by_variant(report_df):
    rows = collect_sorted_tuples(report_df)
    return {
        name: [row[1:] for row in rows if row[0] == statement_id]
        for name, statement_id in VARIANT_IDS.items()
    }


@pytest.fixture(scope="module")
def forms(reports):
    return {
        name: dict(rows) for name, rows in group_by_variant(reports.tax_form()).items()
    }


@pytest.fixture(scope="module")
def results(reports):
    return group_by_variant(reports.profit_and_loss())


@pytest.fixture(scope="module")
def payouts(reports):
    return group_by_variant(reports.payouts())


@pytest.fixture(scope="module")
def trips(reports):
    return group_by_variant(reports.round_trips())


@pytest.fixture(scope="module")
def rejected(reports):
    return group_by_variant(
        reports.rejected().select("statement_id", "section", "reason")
    )


def test_profit_and_loss(results):
    assert results["plain"] == [
        ("detail", False, "EUR", "CFDs", 20, 20, 30, -10),
        ("detail", False, "EUR", "Equity Options", 198, 198, 198, 0),
        ("detail", False, "EUR", "Futures", 25, 25, 25, 0),
        ("detail", False, "EUR", "Stocks", 298, 298, 298, 0),
        ("detail", False, "USD", "CFDs", 0, 0, 0, 0),
        ("detail", False, "USD", "Equity Options", 150, 50, 100, -50),
        ("detail", False, "USD", "Futures", -40, -40, 0, -40),
        ("detail", False, "USD", "Stocks", -120, -60, 0, -60),
        ("detail", True, "Sum", "Sum", 531, 491, 651, -160),
        ("summary", False, "All", "CFDs", 20, 20, 30, -10),
        ("summary", False, "All", "Equity Options", 348, 248, 298, -50),
        ("summary", False, "All", "Futures", -15, -15, 25, -40),
        ("summary", False, "All", "Stocks", 178, 238, 298, -60),
        ("summary", True, "Sum", "Sum", 531, 491, 651, -160),
    ]


def test_dividends_and_withholding(payouts):
    assert payouts["plain"] == [
        ("dividends", False, "EUR", "Stocks", "DE", 20, 20),
        ("dividends", False, "USD", "CFDs", "CFD", 16, 8),
        ("dividends", False, "USD", "Stocks", "US", 50, 40),
        ("dividends", True, "Sum", "Sum", "Sum", 86, 68),
        ("withholding", False, "USD", "CFDs", "US", -4, -2),
        ("withholding", False, "USD", "Stocks", "US", Decimal("-7.5"), -6),
        ("withholding", True, "Sum", "Sum", "Sum", Decimal("-11.5"), -8),
    ]


def test_interest(reports):
    interest = group_by_variant(reports.interest())
    assert interest["plain"] == [
        (False, "EUR", 0, -3, 0, -3),
        (False, "USD", 15, -7, 10, -4),
        (True, "Sum", 15, -10, 10, -7),
    ]
    assert interest["no interest"] == []


def test_round_trips_convert_each_leg_at_its_trade_date_rate(trips):
    assert trips["plain"] == [
        ("cfd", 0, "DDDn", 2, 30),
        ("cfd", 1, "EEEn", 2, -10),
        ("cfd", 2, "FFFn", 1, -7),
        ("futures", 0, "FUT1", 2, 160),
        ("futures", 1, "FUT2", 2, 25),
        ("options", 0, "SAP P100", 2, 198),
        ("options", 1, "BBB C60", 2, -70),
        ("options", 2, "CCC P20", 2, 250),
    ]


def test_round_trip_totals(reports):
    totals = group_by_variant(reports.round_trip_totals())["plain"]
    assert totals == [
        ("cfd", 3, 30, -17, 13),
        ("futures", 2, 185, 0, 185),
        ("options", 3, 448, -70, 378),
    ]


def test_fx_effect(reports):
    assert [row[2:] for row in group_by_variant(reports.fx_effect())["plain"]] == [
        ("Stocks", "EUR", 0.825, 0, 0, 0),
        ("Stocks", "USD", 0.825, 150, 0, 150),
        ("Equity Options", "EUR", 0.883333, 0, 0, 0),
        ("Equity Options", "USD", 0.883333, -130, 0, -130),
        ("Futures", "USD", 0.95, -200, 0, -200),
        ("Futures", "EUR", 0.95, 0, 0, 0),
        ("CFDs", "EUR", 0.9, 0, 0, 0),
        ("CFDs", "USD", 0.9, 7, 14, -7),
        ("Column_Total", "Column_Total", 7.116667, -173, 14, -187),
    ]


@pytest.mark.parametrize(
    ("variant", "changes"),
    [
        ("plain", {}),
        ("fields reversed", {}),
        ("second header swapped", {}),
        ("marks and blanks", {}),
        ("no withholding", {}),
        ("grouped quantity", {}),
        ("fractional quantity", {}),
        ("remarked category", {"Line 19": 486, "Line 23": 0}),
        ("no interest", {"Line 18": 198}),
        ("no options", {"Line 18": 10, "Line 19": 286, "Line 22": 0}),
        (
            "no trades",
            {"Line 18": 10, "Line 19": 48, "Line 20": 0, "Line 22": 0, "Line 23": 0},
        ),
        ("lookalike symbol", {"Line 18": 138, "Line 19": 496}),
        ("no domestic symbol", {"Line 18": 10, "Line 19": 624}),
    ],
)
def test_tax_form(forms, variant, changes):
    assert forms[variant] == EXPECTED_FORM | changes


def test_tax_form_with_cfd(reports):
    reports_with_cfd = StatementReports(reports.parsed, TaxRules(include_cfd=True))
    assert (
        dict(group_by_variant(reports_with_cfd.tax_form())["plain"])
        == EXPECTED_FORM_WITH_CFD
    )


def test_domestic_symbols_and_country_are_configurable(reports):
    rules = TaxRules(domestic_symbols=("CCC", "it's"), domestic_country="US")
    form = dict(
        group_by_variant(StatementReports(reports.parsed, rules).tax_form())["plain"]
    )
    assert form == EXPECTED_FORM | {"Line 18": 260, "Line 19": 354}


@pytest.mark.parametrize(
    ("variant", "section", "reason"),
    [
        ("unreadable quantity", "Trades", "number"),
        ("unknown currency", "Trades", "rate"),
        ("after the last quote", "Interest", "rate"),
        ("impossible date", "Interest", "date"),
        ("no currency", "Interest", "missing"),
        ("cut line", None, "malformed"),
    ],
)
def test_rejected_line_suppresses_tax_form_but_not_other_reports(
    rejected, forms, results, variant, section, reason
):
    assert rejected[variant] == [(section, reason)]
    assert forms[variant] == {}
    assert results[variant] != []


def test_category_suffix_is_stripped_only_if_no_category_has_two_hyphens(results):
    assert "Stocks " in {row[3] for row in results["remarked category"]}
    assert "Stocks - X" in {row[3] for row in results["two hyphens"]}


def test_category_can_match_two_asset_classes(trips):
    assert {("futures", 1, "FUT2", 2, 25), ("options", 3, "FUT2", 2, 100 * 25)} <= set(
        trips["options on futures"]
    )


def test_round_trips_ignore_symbols(trips):
    assert [row[2:4] for row in trips["interleaved"] if row[0] == "futures"] == [
        ("FUT1", 3),
        ("FUT2", 1),
    ]


@pytest.mark.parametrize("variant", ["assigned close", "cancel code", "no code"])
def test_round_trip_closes_only_on_exact_close_code(trips, variant):
    assert trips[variant][-1] == ("options", 1, "CCC P20", 4, 180)


def test_parses_quantities_with_thousands_separators_or_decimals(trips):
    assert ("cfd", 2, "FFFn", 1, -3500) in trips["grouped quantity"]
    assert ("cfd", 2, "FFFn", 1, -1.75) in trips["fractional quantity"]


def test_country_is_full_non_digit_prefix_of_isin(payouts):
    assert ("dividends", False, "USD", "Stocks", "BMG", 50, 40) in payouts[
        "long country"
    ]


def test_withholding_is_reported_without_an_871m_section(payouts):
    assert ("withholding", True, "Sum", "Sum", "Sum", Decimal("-7.5"), -6) in payouts[
        "no 871(m)"
    ]
