"""Tests for option strategy classification and taxation, using synthetic trade histories."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from eurotally.plans.positions.queries import (
    option_strategy_form_lines,
    option_strategy_taxation,
)
from eurotally.positions.strategies import STRATEGY_LINES
from tests.support.comparison import assert_same_rows, expected_rows
from tests.support.tables import write_tables

# Columns: trade date, symbol, quantity, price and code. Symbols without spaces are stocks.
TRADE_HISTORY = """
2019-12-02 | ROLL JAN 10 P | -1 | 2 | O
2020-01-10 | ROLL JAN 10 P | 1 | 3 | C
2020-01-10 | ROLL FEB 9 P | -1 | 4 | O
2020-02-21 | ROLL FEB 9 P | 1 | 0 | C;Ep
2020-03-02 | ROLL APR 9 P | -1 | 1 | O
2020-01-02 | VERT FEB 10 P | -1 | 2 | O
2020-01-02 | VERT FEB 8 P | 1 | 1 | O
2020-02-03 | VERT FEB 10 P | 1 | 5 | C
2020-02-03 | VERT FEB 8 P | -1 | 2.5 | C
2020-01-02 | CAL FEB 10 C | -1 | 1 | O
2020-01-02 | CAL MAR 10 C | 1 | 2 | O
2020-01-02 | BOTH FEB 10 C | -1 | 1 | O
2020-01-02 | BOTH FEB 10 P | -1 | 1 | O
2020-01-02 | WIDE FEB 12 C | 1 | 1 | O
2020-01-02 | WIDE FEB 8 P | 1 | 1 | O
2019-06-03 | COVER | 100 | 10 | O
2020-01-02 | COVER FEB 12 C | -1 | 0.5 | O
2020-02-21 | COVER | -100 | 12 | A;C
2020-02-21 | COVER FEB 12 C | 1 | 0 | A;C
2020-02-21 | COVER | -5000 | 12 | C
2020-02-21 | COVER | 100 | 12 | A;O
2020-02-24 | COVER | 50 | 11 | O
2020-01-02 | PART FEB 10 P | 1 | 1 | O
2020-02-21 | PART FEB 10 P | -1 | 0 | C;Ex
2020-02-21 | PART | -400 | 10 | C;Ex
2019-11-04 | HALF 20MAR20 10 P | -1 | 5 | O
2019-11-04 | HALF 20MAR20 8 P | 1 | 0.5 | O
2019-12-02 | HALF 20MAR20 10 P | 1 | 1 | C
2020-11-02 | LIVE 15JAN21 8 P | -1 | 1 | O
2020-01-02 | HOPE FEB 99 C | 2 | 0.25 | O
2020-02-21 | HOPE FEB 99 C | -2 | 0 | C;Ep
2020-01-02 | FREQ FEB 5 C | -1 | 1 | O
2020-02-21 | FREQ FEB 5 C | 1 | 0 | C;Ep
2020-01-02 | LOST 17JAN20 5 P | -1 | 1 | O
2020-01-20 | LOST 21FEB20 5 P | -1 | 3 | O
2020-01-21 | LOST 21FEB20 5 P | 1 | 2 | C
2020-01-21 | LOST 20MAR20 5 P | -1 | 4 | O
2020-01-22 | LOST 20MAR20 5 P | 1 | 3 | C
"""


def leg(line_no: int, line: str) -> dict:
    trade_date, symbol, quantity, price, code = line.split(" | ")
    return {
        "statement_id": int(trade_date[:4]),
        "line_no": line_no,
        "asset_category": "Equity Options" if " " in symbol else "Stocks",
        "currency": "EUR",
        "symbol": symbol,
        "trade_ts": datetime.fromisoformat(trade_date),
        "quantity": Decimal(quantity),
        "price": Decimal(price),
        "realized_pl": 0 if " " in symbol else max(-2 * int(quantity), 0),
        "code": code,
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("strategies"),
        trade_legs=[
            leg(*numbered_line)
            for numbered_line in enumerate(TRADE_HISTORY.strip().splitlines())
        ]
        * 2,
        statements=[{"statement_id": year, "account_id": 1} for year in (2019, 2020)],
        instruments=[
            {"symbol": "COVER", "issuer_country": "DE"},
            {"symbol": "FREQ", "issuer_country": "US"},
        ],
    )


@pytest.fixture(scope="module")
def strategies(spark, data_dir):
    return {
        (row.underlying, row.strategy_no): row
        for row in option_strategy_taxation(spark, data_dir).collect()
    }


def lines(row):
    return {line: row[line] for line in STRATEGY_LINES if row[line]}


def test_classifies_strategies(strategies):
    assert {key: strategy.kind for key, strategy in strategies.items()} == {
        ("ROLL", 1): "roll",
        ("ROLL", 2): "short_put",
        ("VERT", 1): "vertical_spread",
        ("CAL", 1): "calendar_spread",
        ("BOTH", 1): "straddle",
        ("WIDE", 1): "strangle",
        ("COVER", 1): "covered_call",
        ("PART", 1): "long_put",
        ("HALF", 1): "vertical_spread",
        ("LIVE", 1): "short_put",
        ("HOPE", 1): "long_call",
        ("FREQ", 1): "short_call",
        ("LOST", 1): "short_put",
        ("LOST", 2): "roll",
    }


def test_roll_across_year_end_is_taxed_in_closing_year(strategies):
    roll = strategies["ROLL", 1]
    assert (roll.tax_year, roll.option_legs, roll.deferred_eur, lines(roll)) == (
        2020,
        4,
        200,
        {"line_19": 300},
    )


def test_open_strategy_is_not_taxed(strategies):
    put = strategies["ROLL", 2]
    assert (put.tax_year, put.closed_on, put.deferred_eur, lines(put)) == (
        None,
        None,
        100,
        {},
    )


def test_missing_closing_leg_does_not_block_strategies_opened_after_expiry(strategies):
    assert lines(strategies["LOST", 1]) == {"line_19": 100}
    assert lines(strategies["LOST", 2]) == {"line_19": 200}


def test_lapsed_leg_closes_strategy_only_if_data_covers_expiry_year(strategies):
    spread = strategies["HALF", 1]
    assert (spread.closed_on, spread.option_legs, spread.lapsed_positions) == (
        date(2020, 3, 20),
        3,
        1,
    )
    assert (spread.tax_year, spread.deferred_eur, lines(spread)) == (
        2020,
        350,
        {"line_19": 350},
    )
    assert (strategies["LIVE", 1].tax_year, strategies["LIVE", 1].lapsed_positions) == (
        None,
        0,
    )


def test_form_lines_sum_closed_strategies_per_holder(spark, data_dir):
    (form,) = option_strategy_form_lines(spark, data_dir).collect()
    assert (form.holder, form.tax_year, form.strategies, form.deferred_eur) == (
        "account 1",
        2020,
        9,
        550,
    )
    assert lines(form) == {
        "line_18": 50,
        "line_19": 1200,
        "line_20": 400,
        "line_22": -250,
        "line_25": -50,
    }


def test_spread_is_taxed_on_net_result(strategies):
    assert lines(strategies["VERT", 1]) == {"line_19": -150, "line_22": -150}


def test_assignment_includes_only_same_day_stock_delivery(strategies):
    call = strategies["COVER", 1]
    assert (call.is_assigned, call.stock_legs, call.delivered_shares) == (True, 1, 100)
    assert lines(call) == {"line_18": 50, "line_19": 200, "line_20": 200}


def test_one_contract_is_allocated_100_shares_of_larger_stock_leg(strategies):
    put = strategies["PART", 1]
    assert (put.delivered_shares, lines(put)) == (
        100,
        {"line_19": 100, "line_20": 200, "line_22": -100},
    )


def test_worthless_long_options_are_reported_on_line_25(strategies):
    assert lines(strategies["HOPE", 1]) == {"line_25": -50}


def test_known_issuer_country_overrides_symbol_pattern(strategies):
    assert lines(strategies["FREQ", 1]) == {"line_19": 100}


def test_each_option_leg_belongs_to_one_strategy_regardless_of_batching(
    spark, strained_spark, awkward_dir
):
    result = option_strategy_taxation(spark, awkward_dir).toArrow()
    option_legs = [
        row
        for row in expected_rows("trade_legs_in_eur", awkward_dir).to_pylist()
        if "Options" in row["asset_category"]
        and row["symbol"] is not None
        and row["quantity"]
    ]
    priced_legs = (row for row in option_legs if row["price"] is not None)
    expected_eur = sum(
        float((row["fee"] or 0) - 100 * row["price"] * row["quantity"]) / row["rate"]
        for row in priced_legs
    )
    assert sum(result["option_legs"].to_pylist()) == len(option_legs)
    assert sum(result["option_eur"].to_pylist()) == pytest.approx(expected_eur)
    assert_same_rows(
        option_strategy_taxation(strained_spark, awkward_dir).toArrow(), result
    )
