"""The effect of exchange rates on the cost basis of each asset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net, round_to_cents
from eurotally.ledgers.trades import TradeLedger
from eurotally.operators.grouping import summarize, with_total_row


def fx_effect_report(trades: TradeLedger) -> DataFrame:
    """Report the open cost basis per statement, asset and currency, and its EUR value at each leg's rate.

    When all positions are closed, ``open_position`` is 0 and ``fx_pl_eur`` is the pure FX effect.
    Otherwise interpret with care: ``fx_pl_adj_eur`` subtracts a trade-currency amount from a EUR
    amount, and ``avg_rate`` spans all of the asset's currencies and is summed in the total row.
    Rows are numbered in order of first appearance, with the total last.
    """
    category_totals = trades.by_category(
        "min(line_no) AS first_line",
        "count(*) AS legs",
        "sum(1 / rate) AS unit_values",
        f"{sum_net(round_to_cents('basis / rate'))} AS fx_pl_eur",
        f"{sum_net(round_to_cents('basis'))} AS open_position",
    )
    by_currency = summarize(
        category_totals,
        ["statement_id", "asset", "currency"],
        "min(first_line) AS first_line",
        *(
            f"sum({column}) AS {column}"
            for column in ("legs", "unit_values", "fx_pl_eur", "open_position")
        ),
    )
    asset_window = "OVER (PARTITION BY statement_id, asset)"
    numbered = by_currency.selectExpr(
        "*",
        f"sum(unit_values) {asset_window} / sum(legs) {asset_window} AS avg_rate",
        f"min(first_line) {asset_window} AS first_asset_line",
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY statement_id ORDER BY first_asset_line, first_line) - 1L AS row_no",
        "count(*) OVER (PARTITION BY statement_id) AS total_row_no",
    )
    measures = ["avg_rate", "fx_pl_eur", "open_position"]
    report = with_total_row(
        numbered,
        ["statement_id", "total_row_no"],
        ["row_no", "asset", "currency"],
        measures,
        label="Column_Total",
    )
    return report.selectExpr(
        "statement_id",
        "coalesce(row_no, total_row_no) AS row_no",
        "is_total",
        "asset",
        "currency",
        *measures,
        "fx_pl_eur - open_position AS fx_pl_adj_eur",
    )
