"""Cash balances per currency and their realized FX gains."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net, to_wide_decimal
from eurotally.operators.grouping import summarize
from eurotally.vocabulary import BASE_CURRENCY

_BALANCE_KEY = ("statement_id", "currency")
# These windows run over the output of ``compute_daily_flows``, so each partition has at most one row per day.
_FULL_WINDOW = "OVER (PARTITION BY statement_id, currency)"
_RUNNING_WINDOW = "OVER (PARTITION BY statement_id, currency ORDER BY flow_date)"


def compute_daily_flows(legs: DataFrame, cash_entries: DataFrame) -> DataFrame:
    """Compute ``net_flow`` per statement, currency and day with a cash flow, along with that day's ``rate``."""
    trade_flows = legs.filter("basis IS NOT NULL").selectExpr(
        *_BALANCE_KEY,
        "date(trade_ts) AS flow_date",
        "realized_pl - basis AS amount",
        "rate",
    )
    all_flows = trade_flows.unionByName(
        cash_entries.selectExpr(
            *_BALANCE_KEY, "cash_date AS flow_date", "amount", "rate"
        )
    )
    return summarize(
        all_flows,
        [*_BALANCE_KEY, "flow_date"],
        f"{to_wide_decimal('sum(amount)')} AS net_flow",
        "max(rate) AS rate",
    )


def compute_running_balances(daily_flows: DataFrame) -> DataFrame:
    """Compute the running balance of ``daily_flows``, starting from zero, and its value in EUR."""
    return daily_flows.selectExpr(
        "*", f"sum(net_flow) {_RUNNING_WINDOW} AS balance"
    ).selectExpr(
        *_BALANCE_KEY,
        "flow_date",
        "net_flow",
        "balance",
        "balance / rate AS balance_eur",
    )


def compute_lot_gains(daily_flows: DataFrame) -> DataFrame:
    """Compute the EUR cost and proceeds of foreign cash inflows and outflows matched in FIFO order.

    The matched units are the earliest on each side, so individual lots don't need to be paired.
    """
    inflow_sql = "greatest(net_flow, 0)"
    outflow_sql = "greatest(-net_flow, 0)"
    flows_with_offsets = daily_flows.filter(
        f"currency != '{BASE_CURRENCY}'"
    ).selectExpr(
        "*",
        f"least(sum({inflow_sql}) {_FULL_WINDOW}, sum({outflow_sql}) {_FULL_WINDOW}) AS matched",
        f"if(net_flow > 0, sum({inflow_sql}) {_RUNNING_WINDOW}, sum({outflow_sql}) {_RUNNING_WINDOW}) - abs(net_flow) AS units_before",
    )
    matched_eur_sql = "least(abs(net_flow), greatest(matched - units_before, 0)) / rate"
    return summarize(
        flows_with_offsets,
        _BALANCE_KEY,
        "max(matched) AS matched",
        "sum(net_flow) AS unmatched",
        f"{sum_net(matched_eur_sql, 'net_flow > 0')} AS cost_eur",
        f"{sum_net(matched_eur_sql, 'net_flow < 0')} AS proceeds_eur",
    )
