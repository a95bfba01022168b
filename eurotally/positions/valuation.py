"""Valuation of each account's stock holdings at the end of each tax year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eurotally.functions.money import to_wide_decimal
from eurotally.ledgers.rates import DailyRates, interpolate_daily_rates
from eurotally.operators.grouping import summarize
from eurotally.operators.lookup import broadcast_if_small
from eurotally.operators.ordered import OrderedRows
from eurotally.positions.lots import get_lots_open_at_year_end
from eurotally.sources.scratch import stage_to_parquet
from eurotally.vocabulary import BASE_CURRENCY

_YEAR_END_RATE = f"if(currency = '{BASE_CURRENCY}', 1, rate)"


def value_at_year_ends(
    holdings: OrderedRows, statements: DataFrame, rates: DailyRates
) -> DataFrame:
    """Compute units, cost basis, market value and unrealized P&L per account, tax year and open holding.

    The cost basis comes from the lots open at year end. Valuation uses the latest exchange rate and the
    last traded price in any account as of that date, however stale. Later legs do not affect the result.
    """
    tax_years = summarize(
        statements, ["account_id"], "collect_set(tax_year) AS tax_years"
    )
    lots = get_lots_open_at_year_end(holdings).join(tax_years, "account_id")
    open_years_expr = "filter(tax_years, one -> one >= opened_year AND coalesce(one < closed_year, true))"
    positions = summarize(
        lots.selectExpr("*", f"explode({open_years_expr}) AS tax_year"),
        ["account_id", "tax_year", "symbol", "currency"],
        f"{to_wide_decimal('sum(units)')} AS held",
        "sum(cost_eur) AS cost_eur",
    )
    value_expr = f"double(held) * double(price) / {_YEAR_END_RATE}"
    return _with_price_and_rate(positions, holdings, rates).selectExpr(
        "account_id",
        "tax_year",
        "symbol",
        "currency",
        "held",
        "price AS mark_price",
        "date(trade_ts) AS mark_date",
        "cost_eur",
        f"{value_expr} AS value_eur",
        f"{value_expr} - cost_eur AS unrealized_eur",
    )


def compute_unit_values(
    holdings: OrderedRows, rates: DailyRates, years: Sequence[int]
) -> DataFrame:
    """Compute year-end ``unit_eur`` per symbol and currency for the given years; null before the first trade."""
    securities = holdings.rows.select("symbol", "currency").distinct()
    security_years = securities.selectExpr(
        "*", f"explode(array({', '.join(map(str, years))})) AS tax_year"
    )
    return _with_price_and_rate(security_years, holdings, rates).selectExpr(
        *security_years.columns, f"double(price) / {_YEAR_END_RATE} AS unit_eur"
    )


def _with_price_and_rate(
    df: DataFrame, holdings: OrderedRows, rates: DailyRates
) -> DataFrame:
    prices = _latest_per_year(
        holdings.rows, ["symbol", "currency"], holdings.order, "price"
    )
    year_end_rates = _latest_per_year(
        interpolate_daily_rates(rates.quotes), ["currency"], ["rate_date"], "rate"
    )
    with_prices = _join_as_of_tax_year(
        df,
        broadcast_if_small(stage_to_parquet(prices, "prices")),
        ["symbol", "currency"],
    )
    return _join_as_of_tax_year(
        with_prices, broadcast_if_small(year_end_rates, rates.size), ["currency"]
    )


def _latest_per_year(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return the latest ``value_col`` per key and year, with its validity range ``[from_year, until_year)``.

    The first column in ``order`` must be a date or timestamp.
    """
    time_col = order[0]
    yearly = summarize(
        df,
        [*keys, f"year({time_col}) AS from_year"],
        f"max(struct({', '.join(order)}, {value_col})) AS last",
    )
    until_year_expr = f"lead(from_year) OVER (PARTITION BY {', '.join(keys)} ORDER BY from_year) AS until_year"
    return yearly.selectExpr(
        *keys, "from_year", until_year_expr, f"last.{time_col}", f"last.{value_col}"
    )


def _join_as_of_tax_year(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    keys_match = " AND ".join(f"held.{key} = yearly.{key}" for key in keys)
    join_condition = expr(
        f"{keys_match} AND from_year <= tax_year AND coalesce(tax_year < until_year, true)"
    )
    value_cols = (
        column
        for column in lookup.columns
        if column not in (*keys, "from_year", "until_year")
    )
    return (
        df.alias("held")
        .join(lookup.alias("yearly"), join_condition, "left")
        .select("held.*", *value_cols)
    )
