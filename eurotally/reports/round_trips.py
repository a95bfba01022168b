"""Derivative P&L from cash flows, with each leg converted at the exchange rate for its date.

Within a statement and asset class, a round trip (or segment) is a sequence of legs in line order up to and
including a closing leg; any trailing legs also form one. Symbol, time and position size are
ignored, so the method suits single positions that are closed within the year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eurotally.functions.money import cash_flow, sum_gains, sum_losses, sum_net
from eurotally.functions.securities import is_closing
from eurotally.functions.text import contains_any, literal
from eurotally.operators.grouping import summarize, with_total_row
from eurotally.operators.ordered import highest, in_line_order, lowest, total
from eurotally.operators.runs import RunSpec
from eurotally.vocabulary import DERIVATIVE_CLASSES, DerivativeClass

# Leg columns required for round trips, in addition to the common ledger columns.
DERIVATIVE_COLUMNS = ("symbol", "quantity", "price", "fee", "code")
CLASS_KEY = ("statement_id", "asset_class")
SEGMENT_KEY = (*CLASS_KEY, "segment_id")

_SYMBOL_WITH_LINE_NO = "if(symbol IS NULL, NULL, struct(line_no, symbol))"

ROUND_TRIPS = RunSpec(
    CLASS_KEY,
    closes="is_close",
    folds={
        "first_line_no": lowest("line_no"),
        "legs": total("1L"),
        "last_named": highest(_SYMBOL_WITH_LINE_NO),
        "pnl_eur": total("coalesce(cash_flow_eur, 0)"),
    },
)


def get_derivative_legs(
    legs: DataFrame, classes: Sequence[DerivativeClass] = DERIVATIVE_CLASSES
) -> DataFrame:
    """Return one row per leg and matching ``asset_class``, with ``cash_flow_eur`` and ``is_close``."""
    class_structs = ", ".join(
        f"({literal(name)}, {literal(token)}, {multiplier})"
        for name, token, multiplier in classes
    )
    return (
        legs.filter(
            contains_any("asset_category", (derivative.token for derivative in classes))
        )
        .selectExpr(
            "*", f"inline(array({class_structs})) AS (asset_class, token, multiplier)"
        )
        .filter("contains(asset_category, token)")
        .selectExpr(
            "* EXCEPT (token)",
            f"{cash_flow('price', 'quantity', 'fee', 'multiplier')} / rate AS cash_flow_eur",
            f"{is_closing('code')} AS is_close",
        )
    )


def round_trips(derivative_legs: DataFrame) -> DataFrame:
    """Aggregate ``get_derivative_legs`` output in one scan to one row per round trip, identified by its line range."""
    return runs_to_round_trips(ROUND_TRIPS.collapse(derivative_legs))


def runs_to_round_trips(runs: DataFrame) -> DataFrame:
    """Project the runs produced by ``ROUND_TRIPS`` onto the round trip schema."""
    return runs.selectExpr(
        *CLASS_KEY,
        "line_no AS last_line_no",
        "first_line_no",
        "legs",
        "last_named.symbol",
        "pnl_eur",
        "closed",
    )


def round_trip_totals(trips: DataFrame) -> DataFrame:
    """Sum profits and losses per statement and asset class, classifying each round trip by its net P&L."""
    return summarize(
        trips,
        CLASS_KEY,
        "count(*) AS segments",
        f"{sum_gains('pnl_eur')} AS profit_eur",
        f"{sum_losses('pnl_eur')} AS loss_eur",
        "sum(pnl_eur) AS pnl_eur",
    )


def build_leg_ledger(derivative_legs: DataFrame) -> DataFrame:
    """Add running P&L, a running ``closes`` count and a zero-based ``segment_id`` to ``get_derivative_legs`` output."""
    running_totals = in_line_order(derivative_legs, CLASS_KEY).running(
        so_far=total("cash_flow_eur"), closes=total("int(is_close)")
    )
    return running_totals.rows.selectExpr(
        *derivative_legs.columns,
        "if(cash_flow_eur IS NULL, NULL, so_far) AS running_eur",
        "closes",
        "closes - int(is_close) AS segment_id",
    )


def number_round_trips(trips: DataFrame) -> DataFrame:
    """Assign a zero-based ``segment_id`` to stored ``round_trips``, keeping the last symbol, leg count and P&L."""
    ordered_trips = in_line_order(
        trips.withColumnRenamed("last_line_no", "line_no"), CLASS_KEY
    )
    return ordered_trips.running(so_far=total("1")).rows.selectExpr(
        *CLASS_KEY, "so_far - 1 AS segment_id", "symbol", "legs", "pnl_eur"
    )


def with_class_totals(numbered_trips: DataFrame) -> DataFrame:
    """Add a total row per statement and asset class to ``number_round_trips`` output."""
    return with_total_row(
        numbered_trips, CLASS_KEY, ["segment_id", "symbol"], ["legs", "pnl_eur"]
    )


def summarize_leading_round_trips(
    derivative_legs: DataFrame, num_trips: int = 3
) -> DataFrame:
    """Sum P&L separately for the first ``num_trips`` round trips and the rest, per statement and asset class."""
    is_leading = f"segment_id < {num_trips}"
    return summarize(
        build_leg_ledger(derivative_legs),
        CLASS_KEY,
        f"least(max(segment_id) + 1, {num_trips}) AS segments",
        f"{sum_net('cash_flow_eur', is_leading)} AS leading_eur",
        f"{sum_net('cash_flow_eur', f'NOT {is_leading}')} AS other_eur",
    )
