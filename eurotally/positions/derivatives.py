"""Derivative positions tracked by symbol and time, handling partial closes, interleaved trades and year boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net, to_wide_decimal
from eurotally.functions.securities import has_flag
from eurotally.functions.text import contains_any
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.trades import deduplicate_legs
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.ordered import OrderedRows, in_order, total
from eurotally.positions.stocks import with_account
from eurotally.reports.round_trips import (
    CLASS_KEY,
    DERIVATIVE_COLUMNS,
    get_derivative_legs,
)
from eurotally.schemas import LINE_KEY
from eurotally.sources.scratch import stage_to_parquet
from eurotally.vocabulary import DERIVATIVE_CLASSES


def split_round_trips(derivatives: DataFrame) -> DataFrame:
    """Split each symbol's time-ordered legs into round trips wherever the position is exactly zero.

    Trailing legs form an open round trip, whose ``closed_ts`` is null.
    """
    position_key = [*CLASS_KEY, "symbol"]
    valid_legs = derivatives.filter("symbol IS NOT NULL AND quantity != 0").selectExpr(
        *position_key, "trade_ts", "line_no", "quantity", "cash_flow_eur"
    )
    ordered_legs = (
        in_order(
            stage_to_parquet(valid_legs, "derivative-moves"),
            position_key,
            ["trade_ts", "line_no"],
        )
        .running(held=total("quantity"))
        .running(trips_begun=total("int(held = quantity)"))
    )
    return summarize(
        ordered_legs.rows,
        [*position_key, "trips_begun - 1 AS trip_no"],
        "count(*) AS legs",
        "min(trade_ts) AS opened_ts",
        "max(if(held = 0, trade_ts, NULL)) AS closed_ts",
        f"{to_wide_decimal('max(abs(held))')} AS peak_quantity",
        f"{sum_net('cash_flow_eur')} AS pnl_eur",
    )


def build_ordered_contracts(
    feeds: Sequence[DataFrame], statements: DataFrame, rates: DailyRates
) -> OrderedRows:
    """Order the derivative legs of ``feeds`` within each account, asset class and symbol for lot matching.

    Dropping a leg would shift every later match, so incomplete legs are kept if they have a symbol and a
    quantity. A null fee defaults to 0, and a null category is filled from other legs of the same account
    and symbol. A null timestamp defaults to the end of the statement's tax year for closing legs and to
    its start otherwise. ``flow_eur`` is null if the price or rate is missing.
    """
    columns = ("asset_category", "currency", "trade_ts", *DERIVATIVE_COLUMNS)
    legs = union_by_name(
        *(
            deduplicate_legs(feed, *columns).selectExpr("*", f"{index} AS feed")
            for index, feed in enumerate(feeds)
        )
    )
    is_derivative = contains_any(
        "asset_category", (derivative.token for derivative in DERIVATIVE_CLASSES)
    )
    candidate_legs = legs.filter(
        f"symbol IS NOT NULL AND quantity != 0 AND {is_derivative} IS NOT FALSE"
    )
    enriched_legs = stage_to_parquet(
        with_account(rates.attach(candidate_legs, "trade_ts"), statements, "tax_year"),
        "derivative-moves",
    )

    categories = summarize(
        enriched_legs, ["account_id", "symbol"], "max(asset_category) AS asset_category"
    )
    category_filled_legs = (
        enriched_legs.filter("asset_category IS NULL")
        .drop("asset_category")
        .join(categories, ["account_id", "symbol"])
    )
    year_start_sql = "try_make_timestamp_ntz(tax_year, 1, 1, 0, 0, 0)"
    year_end_sql = "try_make_timestamp_ntz(tax_year, 12, 31, 23, 59, 59)"
    imputed_legs = union_by_name(
        enriched_legs.filter("asset_category IS NOT NULL"), category_filled_legs
    ).selectExpr(
        "* EXCEPT (fee, trade_ts)",
        "coalesce(fee, 0) AS fee",
        f"coalesce(trade_ts, if({has_flag('code', 'C')}, {year_end_sql}, {year_start_sql})) AS trade_ts",
    )
    contract_key = ["account_id", "asset_class", "symbol"]
    order_columns = ["trade_ts", *LINE_KEY, "feed"]
    flows = get_derivative_legs(imputed_legs.filter("trade_ts IS NOT NULL")).selectExpr(
        *contract_key,
        *order_columns,
        "currency",
        "quantity",
        "cash_flow_eur AS flow_eur",
    )
    return in_order(
        stage_to_parquet(flows, "derivative-flows"), contract_key, order_columns
    )
