"""Money-weighted returns of stock positions that were accumulated and then fully sold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.operators.grouping import summarize
from eurotally.positions.stocks import get_stock_trades

_POSITION_KEY = ("statement_id", "symbol", "currency")
_DAYS_PER_YEAR = 365
_TOLERANCE = 1e-11


def compute_position_returns(legs: DataFrame) -> DataFrame:
    """Compute ``log_return``, the continuously compounded annual internal rate of return of each position's EUR flows.

    Only positions whose purchases all precede their sales qualify, as their rate is unique. Flows
    are netted per day before ``collect_list``, which limits each array to one element per day.
    """
    daily_flows = summarize(
        get_stock_trades(legs),
        [*_POSITION_KEY, "unix_date(date(trade_ts)) AS day"],
        "sum(quantity) AS quantity",
        "sum(flow_eur) AS flow",
        "bool_or(quantity > 0) AS buys",
        "bool_or(quantity < 0) AS sells",
        "bool_and(sign(flow_eur) = -sign(quantity)) AS is_regular",
    )
    closed_positions = summarize(
        daily_flows,
        _POSITION_KEY,
        "sum(quantity) = 0 AND bool_and(is_regular) AS is_sold_off",
        "max(day) - min(day) AS days",
        "max(if(buys, day, NULL)) AS last_buy",
        "min(if(sells, day, NULL)) AS first_sale",
        "ln(sum(if(sells, flow, 0))) - ln(-sum(if(buys, flow, 0))) AS log_growth",
        "collect_list(struct(day, flow)) AS flows",
    ).filter("is_sold_off AND last_buy < first_sale")
    # Bracket the rate: the holding period is at most the full span and at least the gap from last purchase to first sale.
    longest_period_rate_sql, shortest_period_rate_sql = (
        f"log_growth * {_DAYS_PER_YEAR} / ({period})"
        for period in ("days", "first_sale - last_buy")
    )
    bracketed_positions = closed_positions.selectExpr(
        "*",
        f"least({longest_period_rate_sql}, {shortest_period_rate_sql}) AS low",
        f"abs({shortest_period_rate_sql} - {longest_period_rate_sql}) AS width",
    )
    return bracketed_positions.selectExpr(
        *_POSITION_KEY,
        "days",
        f"if(width <= {_TOLERANCE}, low, {_bisection_sql()}) AS log_return",
    )


def _bisection_sql() -> str:
    """Build a SQL expression that solves for the rate by bisection, to within ``_TOLERANCE``.

    Discounting to the last purchase date means only one side can overflow, so the sign stays correct.
    """
    midpoint_sql = "(rate + width / pow(2, step))"
    discounted_flow_sql = (
        f"paid.flow * exp({midpoint_sql} * (last_buy - paid.day) / {_DAYS_PER_YEAR})"
    )
    present_value_sql = (
        f"aggregate(flows, 0D, (value, paid) -> value + {discounted_flow_sql})"
    )
    steps_sql = f"sequence(1, int(ceil(log2(width / {_TOLERANCE}))))"
    return f"aggregate({steps_sql}, low, (rate, step) -> if({present_value_sql} > 0, {midpoint_sql}, rate))"
