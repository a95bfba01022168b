"""Queries that track positions over time, across an account's statements where needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.ledgers.trades import deduplicate_legs
from eurotally.operators.ordered import OrderedRows
from eurotally.plans.inputs import Inputs
from eurotally.positions import currencies, lots, stocks
from eurotally.positions.derivatives import build_ordered_contracts, split_round_trips
from eurotally.positions.funds import compute_fund_income
from eurotally.positions.returns import compute_position_returns
from eurotally.positions.stocks import STOCK_COLUMNS
from eurotally.positions.strategies import (
    build_option_strategies,
    compute_strategy_form_lines,
)
from eurotally.positions.valuation import value_at_year_ends
from eurotally.reports.dividends import filter_stock_dividends
from eurotally.reports.round_trips import DERIVATIVE_COLUMNS


def fifo_stock_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stock sales to purchases in FIFO order, converting each side at its own trade date's rate."""
    return lots.compute_fifo_gains(_load_stock_holdings(spark, data_dir))


def open_stock_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock lots still open after all sales, with the EUR cost basis carried into the next year."""
    return lots.compute_open_lots(_load_stock_holdings(spark, data_dir))


def stock_currency_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each statement's realized stock gains into price and FX components."""
    return lots.compute_currency_effect(_load_stock_holdings(spark, data_dir))


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock holding's remaining cost basis and realized gain using moving average cost."""
    return stocks.compute_average_cost(_load_stock_holdings(spark, data_dir))


def dividend_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stock dividend to the shares held, to find payments that no known trades explain."""
    inputs = Inputs(spark, data_dir)
    legs = deduplicate_legs(
        inputs.table("trade_legs"), "asset_category", "symbol", "trade_ts", "quantity"
    )
    return stocks.dividend_holdings(
        filter_stock_dividends(inputs.cash()), legs, inputs.table("statements")
    )


def position_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized money-weighted return of each stock position that was accumulated and then fully sold."""
    return compute_position_returns(
        Inputs(spark, data_dir).trades(*STOCK_COLUMNS).legs()
    )


def position_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's derivative trades into round trips that start and end at a zero position."""
    return split_round_trips(Inputs(spark, data_dir).derivatives())


def carried_derivative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gains on derivatives held over a year end, whose legs would otherwise fall into separate round trips."""
    inputs = Inputs(spark, data_dir)
    feeds = [inputs.table("trade_legs"), inputs.table("carryover_legs")]
    return lots.compute_cross_year_gains(
        build_ordered_contracts(feeds, inputs.table("statements"), inputs.rates)
    )


def currency_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running cash balance per statement and currency, and its value in EUR."""
    inputs = Inputs(spark, data_dir)
    return currencies.compute_running_balances(
        currencies.compute_daily_flows(
            inputs.trades("basis").legs(), inputs.cash_amounts()
        )
    )


def currency_lot_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized FX gains on foreign cash using FIFO matching."""
    inputs = Inputs(spark, data_dir)
    return currencies.compute_lot_gains(
        currencies.compute_daily_flows(
            inputs.trades("basis").legs(), inputs.cash_amounts()
        )
    )


def option_strategy_taxation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group option and stock legs into strategies across years, with each one's contribution to the tax form lines."""
    inputs = Inputs(spark, data_dir)
    legs = inputs.trades(*DERIVATIVE_COLUMNS).legs()
    return build_option_strategies(
        legs, inputs.table("statements"), inputs.table("instruments")
    )


def option_strategy_form_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contribution of the option strategies closed in each year to their holder's tax form lines."""
    return compute_strategy_form_lines(option_strategy_taxation(spark, data_dir))


def year_end_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each account's stock holdings at every year end using the last traded price, with unrealized P&L."""
    inputs = Inputs(spark, data_dir)
    return value_at_year_ends(
        _load_stock_holdings(spark, data_dir), inputs.table("statements"), inputs.rates
    )


def fund_income_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund holding's annual distributions, advance lump sum and sale gains for the fund tax form."""
    inputs = Inputs(spark, data_dir)
    legs = inputs.trades(*STOCK_COLUMNS).legs()
    return compute_fund_income(
        legs,
        inputs.cash(),
        inputs.table("statements"),
        inputs.table("instruments"),
        inputs.rates,
    )


def _load_stock_holdings(spark: SparkSession, data_dir: str) -> OrderedRows:
    inputs = Inputs(spark, data_dir)
    return stocks.build_ordered_holdings(
        inputs.trades(*STOCK_COLUMNS).legs(), inputs.table("statements")
    )
