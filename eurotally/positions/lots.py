"""FIFO lot matching across all statements of an account, with each side converted at its own exchange rate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net, to_wide_decimal
from eurotally.operators.grouping import summarize
from eurotally.operators.matching import match_fifo, with_unmatched_units
from eurotally.operators.ordered import OrderedRows
from eurotally.schemas import LINE_KEY, MONEY

_SPANS_YEAR_END = "year(opening.trade_ts) < year(closing.trade_ts)"


def compute_fifo_gains(holdings: OrderedRows) -> DataFrame:
    """Compute the gain of each matched purchase and sale pair. ``days_held`` is negative for a short sale."""
    return _match_lots(holdings).selectExpr(
        "inflow.statement_id AS buy_statement_id",
        "inflow.line_no AS buy_line_no",
        "outflow.statement_id AS sell_statement_id",
        "outflow.line_no AS sell_line_no",
        *holdings.keys,
        f"CAST(matched AS {MONEY}) AS quantity",
        "0 - matched * inflow.unit_eur AS cost_eur",
        "matched * outflow.unit_eur AS proceeds_eur",
        "matched * (outflow.unit_eur + inflow.unit_eur) AS gain_eur",
        "datediff(date(outflow.trade_ts), date(inflow.trade_ts)) AS days_held",
    )


def compute_open_lots(holdings: OrderedRows) -> DataFrame:
    """Compute each leg's unmatched quantity and its EUR cost, which form the next year's opening balance.

    Both are negative for a short sale.
    """
    return (
        with_unmatched_units(holdings, "quantity")
        .filter("unmatched != 0")
        .selectExpr(
            *LINE_KEY,
            *holdings.keys,
            "trade_ts",
            f"CAST(unmatched AS {MONEY}) AS open_quantity",
            "0 - flow_eur * double(unmatched) / double(quantity) AS cost_eur",
        )
    )


def compute_currency_effect(holdings: OrderedRows) -> DataFrame:
    """Split realized gains into price and FX components per closing statement and currency.

    ``price_gain_eur`` converts the trade-currency gain at the closing rate, as the tax form does with the
    broker's P&L. ``fx_gain_eur`` is the additional gain from converting the opening leg at its own rate.
    """
    opening_at_closing_rate_sql = "opening.unit_eur * (opening.rate / closing.rate)"
    return summarize(
        _match_opening_and_closing_legs(holdings, "rate"),
        ["closing.statement_id AS statement_id", "currency"],
        "count(*) AS lots",
        f"sum(matched * (closing.unit_eur + {opening_at_closing_rate_sql})) AS price_gain_eur",
        f"sum(matched * (opening.unit_eur - {opening_at_closing_rate_sql})) AS fx_gain_eur",
    )


def compute_cross_year_gains(holdings: OrderedRows) -> DataFrame:
    """Compute gains on units opened in one calendar year and closed in a later one, with each side's EUR cash flow.

    The amounts exclude ``unvalued_quantity``, for which the cash flow of at least one side is unknown.
    """
    is_valued = "opening.unit_eur + closing.unit_eur IS NOT NULL"
    return summarize(
        _match_opening_and_closing_legs(holdings, "currency").filter(_SPANS_YEAR_END),
        [
            *holdings.keys,
            "opening.statement_id AS opened_in",
            "closing.statement_id AS closed_in",
        ],
        "min(coalesce(opening.currency, closing.currency)) AS currency",
        f"{to_wide_decimal('sum(matched)')} AS quantity",
        f"{to_wide_decimal(sum_net('matched', f'NOT ({is_valued})'))} AS unvalued_quantity",
        f"{sum_net('matched * opening.unit_eur', is_valued)} AS opening_eur",
        f"{sum_net('matched * closing.unit_eur', is_valued)} AS closing_eur",
    ).selectExpr("*", "opening_eur + closing_eur AS gain_eur")


def get_lots_open_at_year_end(holdings: OrderedRows) -> DataFrame:
    """Return the ``units`` and ``cost_eur`` of lots that are still open or were closed after their opening year.

    Both are negative for short sales.
    """
    cross_year_matches = _match_opening_and_closing_legs(holdings, "quantity").filter(
        _SPANS_YEAR_END
    )
    lots = cross_year_matches.selectExpr(
        *holdings.keys,
        "year(opening.trade_ts) AS opened_year",
        "year(closing.trade_ts) AS closed_year",
        "if(opening.quantity > 0, matched, -matched) AS units",
        "0 - matched * opening.unit_eur AS cost_eur",
    ).union(
        compute_open_lots(holdings).selectExpr(
            *holdings.keys, "year(trade_ts)", "NULL", "open_quantity", "cost_eur"
        )
    )
    return summarize(
        lots,
        [*holdings.keys, "opened_year", "closed_year"],
        "sum(units) AS units",
        "sum(cost_eur) AS cost_eur",
    )


def aggregate_purchases_by_month(holdings: OrderedRows) -> DataFrame:
    """Aggregate purchased ``units`` and their ``gain_eur`` by holding, purchase month and ``closed_year``.

    Open units have a null ``closed_year`` and ``gain_eur``. Units that cover a short sale close in their purchase year.
    """
    closed_lots = _match_lots(holdings).selectExpr(
        *holdings.keys,
        "inflow.trade_ts",
        "year(greatest(inflow.trade_ts, outflow.trade_ts)) AS closed_year",
        "matched AS units",
        "matched * (outflow.unit_eur + inflow.unit_eur) AS gain_eur",
    )
    open_long_lots = compute_open_lots(holdings).filter("open_quantity > 0")
    return summarize(
        closed_lots.union(
            open_long_lots.selectExpr(
                *holdings.keys, "trade_ts", "NULL", "open_quantity", "NULL"
            )
        ),
        [
            *holdings.keys,
            "year(trade_ts) AS bought_year",
            "month(trade_ts) AS bought_month",
            "closed_year",
        ],
        "sum(units) AS units",
        "sum(gain_eur) AS gain_eur",
    )


def _match_lots(holdings: OrderedRows, *extra_columns: str) -> DataFrame:
    flows = holdings.adding("flow_eur / abs(quantity) AS unit_eur")
    return match_fifo(flows, "quantity", [*holdings.order, "unit_eur", *extra_columns])


def _match_opening_and_closing_legs(
    holdings: OrderedRows, *extra_columns: str
) -> DataFrame:
    """Match lots and label the ``opening`` and ``closing`` leg of each pair.

    Each leg's struct starts with the ordering columns, so ``least`` returns the earlier leg.
    """
    return _match_lots(holdings, *extra_columns).selectExpr(
        "*", "least(inflow, outflow) AS opening", "greatest(inflow, outflow) AS closing"
    )
