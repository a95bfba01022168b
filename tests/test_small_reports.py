"""Tests for the leg ledger, class labels, crosstab and statement profiles, using synthetic rows and literal results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from eurotally.plans.registry import named_queries
from tests.support.tables import collect_sorted_tuples, write_tables

# On January 7, 1 USD = 0.50 EUR.
RATES = [{"currency": "USD", "rate_date": date(2020, 1, 7), "rate": 2.0}]
OPTIONS = "Equity Options"


@pytest.fixture(params=["spark", "strained_spark"])
def run(request, tmp_path):
    """Return a function that runs a query on the given tables with their rows reversed and duplicated."""

    def run_query(name, **tables):
        data_dir = write_tables(
            tmp_path,
            fx_rates=RATES,
            **{table: 2 * rows[::-1] for table, rows in tables.items()},
        )
        return collect_sorted_tuples(
            named_queries()[name](request.getfixturevalue(request.param), data_dir)
        )

    return run_query


def leg(statement_id, line_no, category, currency="EUR", code=None, **amounts):
    row = {
        "statement_id": statement_id,
        "line_no": line_no,
        "asset_category": category,
        "currency": currency,
    }
    numeric_fields = {"quantity": -1, "price": 0, "fee": 0, "realized_pl": 0} | amounts
    decimal_fields = {
        name: None if value is None else Decimal(str(value))
        for name, value in numeric_fields.items()
    }
    return (
        row
        | decimal_fields
        | {"symbol": "X", "code": code, "trade_ts": datetime(2020, 1, 7)}
    )


def entry(statement_id, line_no, section, currency, amount):
    row = {
        "statement_id": statement_id,
        "line_no": line_no,
        "section": section,
        "currency": currency,
    }
    return row | {
        "cash_date": date(2020, 1, 7),
        "amount": None if amount is None else Decimal(amount),
    }


def lines(statement_id, *texts):
    return [
        {"statement_id": statement_id, "line_no": 10 * n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]


def test_running_totals_carry_across_null_cash_flows_and_block_and_span_boundaries(run):
    legs = [
        leg(1, 4094, "Futures", code="O", fee=None),
        leg(1, 4095, "Futures", code="C", quantity=2, price=10, fee=-1),
        leg(1, 4096, "Futures", code="C;Ep", price=None),
        leg(1, 4097, "Options On Futures", "USD", code="A;C", price=3),
        leg(1, 9000, "Futures", code="Ca", quantity=None),
        leg(1, 2**36, "Futures", code="C", price=30),
        leg(1, 2**36 + 1, "Futures", price=1),
        leg(1, 5000, "Stocks", code="C", price=99),
        leg(2, 4096, "CFDs", code="C", price=7),
    ]
    assert run("derivative_leg_ledger", trade_legs=legs) == [
        (1, "futures", 4094, "X", None, None, False, 0, 0),
        (1, "futures", 4095, "X", -21, -21, True, 1, 0),
        (1, "futures", 4096, "X", None, None, True, 2, 1),
        (1, "futures", 4097, "X", 1.5, -19.5, False, 2, 2),
        (1, "futures", 9000, "X", None, None, False, 2, 2),
        (1, "futures", 2**36, "X", 30, 10.5, True, 3, 2),
        (1, "futures", 2**36 + 1, "X", 1, 11.5, False, 3, 3),
        (1, "options", 4097, "X", 150, 150, False, 0, 0),
        (2, "cfd", 4096, "X", 7, 7, True, 1, 0),
    ]


def test_sums_at_most_first_three_option_round_trips(run):
    # The round trip totals are 100, -300, 500 and 700; the last one is still open.
    trips = [[("O", 4), ("C", -3)], [("O", None), ("C", -3)], [("C", 5)], [("O", 7)]]
    legs = [
        leg(n_trips, 5000 * trip_index + leg_index, OPTIONS, code=code, price=price)
        for n_trips in (2, 3, 4)
        for trip_index, trip in enumerate(trips[:n_trips])
        for leg_index, (code, price) in enumerate(trip)
    ]
    legs += [
        leg(1, 1, OPTIONS, code="O", price=None),
        leg(5, 1, "Futures", code="C", price=1),
    ]
    assert run("first_option_round_trips", trade_legs=legs) == [
        (1, 1, 0, 0),
        (2, 2, -200, 0),
        (3, 3, 300, 0),
        (4, 3, 300, 700),
    ]


def test_class_label_is_first_asset_alphabetically_or_empty_if_absent(run):
    legs = [
        leg(1, 1, "Stocks - lent", "USD", realized_pl=30),
        leg(1, 2, "Stocks - pledged", realized_pl=-4),
        leg(1, 3, "Stocks", realized_pl=100),
        leg(1, 4, "Options On Futures", realized_pl=8),
        leg(1, 5, "Futures", realized_pl=1),
        leg(1, 6, "CFDs", "CNH", realized_pl=1),
        leg(2, 1, "Warrants-CFD", realized_pl=5),
    ]
    assert run("asset_class_labels", trade_legs=legs) == [
        (1, "CFD", False, "", 0, 0),
        (1, "Futures", True, "Futures", 1, 8),
        (1, "Option", True, "Options On Futures", 0, 0),
        (1, "Stock", True, "Stocks", 1, 11),
        (2, "CFD", True, "", 0, 0),
        (2, "Futures", False, "", 0, 0),
        (2, "Option", False, "", 0, 0),
        (2, "Stock", False, "", 0, 0),
    ]


def test_option_profit_by_currency_uses_only_first_option_label(run):
    legs = [
        leg(1, 1, OPTIONS, realized_pl=10),
        leg(1, 2, OPTIONS, realized_pl=-7),
        leg(1, 3, OPTIONS, "USD", realized_pl=50),
        leg(1, 4, "Options On Futures", realized_pl=1000),
        leg(2, 1, "Options On Futures", "USD", realized_pl=6),
        leg(3, 1, OPTIONS, realized_pl=-1),
        leg(4, 1, "Stocks", realized_pl=9),
    ]
    assert run("option_profit_by_currency", trade_legs=legs) == [
        (1, OPTIONS, 10, 25),
        (2, "Options On Futures", 0, 3),
        (3, OPTIONS, 0, 0),
    ]


def test_statement_width_counts_quoted_commas(run):
    rows = [*lines(1, "a,b,c", 'a,"b,c",d', "", "a,,,", None), *lines(2, None)]
    assert run("statement_width", statement_lines=rows) == [
        (1, 5, 4, 20),
        (2, 1, 1, 10),
    ]


def test_column_profile_keeps_empty_columns_only_if_named(run):
    # Deliberately malformed: the last line of the first section has an unclosed quote.
    rows = lines(
        1,
        "Fees,Amount,,Code",
        'Fees,"1,000",,',
        "Fees, ,,,extra",
        'Fees,,"",',
        'Fees,1,2,"3',
        "Notes",
    )
    assert run("section_column_profile", statement_lines=rows) == [
        (1, "Fees", 0, "Fees", 3),
        (1, "Fees", 1, "Amount", 2),
        (1, "Fees", 3, "Code", 0),
        (1, "Fees", 4, None, 1),
        (1, "Notes", 0, "Notes", 0),
    ]


def test_crosstab_totals_ignore_nulls(run):
    legs = [
        leg(1, 1, "Stocks", realized_pl=10),
        leg(1, 2, "Stocks", "USD"),
        leg(2, 1, "Futures", realized_pl=-3),
    ]
    entries = [
        entry(1, 3, "Dividends", "USD", 40),
        entry(1, 4, "Withholding Tax", "USD", -6),
        entry(1, 5, "871(m) Withholding", "USD", -2),
        entry(1, 6, "Interest", "EUR", None),
    ]
    assert run("income_crosstab", trade_legs=legs, cash_entries=entries) == [
        (1, False, "EUR", 10, None, None, None, 10),
        (1, False, "USD", 0, 20, -4, None, 16),
        (1, True, "Sum", 10, 20, -4, 0, 26),
        (2, False, "EUR", -3, None, None, None, -3),
        (2, True, "Sum", -3, 0, 0, 0, -3),
    ]
