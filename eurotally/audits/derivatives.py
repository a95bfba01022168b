"""Checks for derivative trades that violate the assumptions of the round-trip method and the tax form."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import (
    exact_cash_flow,
    sum_net,
    to_wide_decimal,
    is_within_one_cent,
)
from eurotally.functions.securities import has_flag, extract_underlying
from eurotally.functions.text import contains_any
from eurotally.ledgers.trades import deduplicate_legs
from eurotally.operators.grouping import summarize
from eurotally.operators.lookup import broadcast_if_small
from eurotally.operators.ordered import LargeGroups, highest, in_line_order, total
from eurotally.reports.round_trips import (
    CLASS_KEY,
    SEGMENT_KEY,
    get_derivative_legs,
    round_trips,
)
from eurotally.schemas import LINE_KEY
from eurotally.vocabulary import DEFAULT_RULES, DERIVATIVE_CLASSES, OPTIONS, TaxRules

# Relative tolerance between implied contract size and multiplier, since the cost basis is rounded to cents.
_SIZE_TOLERANCE = 0.01


def reconcile_pl_methods(derivatives: DataFrame) -> DataFrame:
    """Reconcile the broker's realized P/L with the sum of cash flows per statement, class and currency.

    If the totals match in the original currency, any difference in EUR comes from converting each
    leg at its own date's rate.
    """
    totals = summarize(
        derivatives.selectExpr(
            "*",
            f"{exact_cash_flow('price', 'quantity', 'fee', 'multiplier')} AS cash_flow",
        ),
        [*CLASS_KEY, "currency"],
        f"{to_wide_decimal('sum(realized_pl)')} AS realized_pl",
        f"{to_wide_decimal(sum_net('cash_flow'))} AS cash_flow",
        "sum(pl_eur) AS realized_eur",
        f"{sum_net('cash_flow_eur')} AS cash_flow_eur",
        "count_if(cash_flow_eur IS NULL) AS incomplete_legs",
    )
    return totals.selectExpr(
        "*", f"{is_within_one_cent('realized_pl', 'cash_flow')} AS agrees"
    )


def find_multiplier_mismatches(derivatives: DataFrame) -> DataFrame:
    """Return contracts whose implied size differs from the class multiplier, with the round-trip P/L correction.

    The size is inferred from opening legs, where ``basis = price * quantity * size - fee``.
    It may be fractional.
    """
    is_valid_open = f"{has_flag('code', 'O')} AND NOT {has_flag('code', 'C')} AND basis + cash_flow_eur IS NOT NULL"
    value = "double(price) * double(quantity)"
    size = f"try_divide({sum_net('abs(double(basis + fee))', is_valid_open)}, {sum_net(f'abs({value})', is_valid_open)})"
    contracts = summarize(
        derivatives.filter("symbol IS NOT NULL"),
        [*CLASS_KEY, "symbol", "multiplier AS assumed"],
        f"{size} AS implied",
        "count(*) AS legs",
        f"{sum_net(f'-{value} / rate', 'fee IS NOT NULL')} AS eur_per_unit",
    )
    return contracts.filter(
        f"abs(implied - assumed) > assumed * {_SIZE_TOLERANCE}"
    ).selectExpr(
        "* EXCEPT (eur_per_unit)",
        "eur_per_unit * (implied - assumed) AS correction_eur",
    )


def find_open_positions(feed: DataFrame) -> DataFrame:
    """Return futures, options and CFDs whose quantities don't net to zero within their statement."""
    is_derivative = contains_any(
        "asset_category", (derivative.token for derivative in DERIVATIVE_CLASSES)
    )
    legs = deduplicate_legs(feed, "asset_category", "symbol", "trade_ts", "quantity")
    return summarize(
        legs.filter(f"{is_derivative} AND symbol IS NOT NULL AND quantity IS NOT NULL"),
        ["statement_id", "asset_category", "symbol"],
        f"{to_wide_decimal('sum(quantity)')} AS open_quantity",
        "count(*) AS legs",
        "max(trade_ts) AS last_trade_ts",
    ).filter("open_quantity != 0")


def find_unsupported_option_positions(feed: DataFrame) -> DataFrame:
    """Return option positions that were ever long, or that overlap in time with another on the same underlying.

    Overlaps are counted with a sweep line instead of pairwise comparison: the positions opened by the
    time a position closes, minus those closed before it opens, minus the position itself.
    """
    group_key = ["statement_id", "underlying"]
    option_legs = (
        feed.filter(contains_any("asset_category", [OPTIONS.token]))
        .selectExpr(
            *LINE_KEY,
            "symbol",
            "trade_ts",
            "quantity",
            f"{extract_underlying('symbol')} AS underlying",
        )
        .dropna()
    )
    large_groups = LargeGroups(option_legs, group_key)
    ordered_legs = large_groups.in_order(
        option_legs.distinct(), [*group_key, "symbol"], ["trade_ts", "line_no"]
    )
    positions = summarize(
        ordered_legs.running(held=total("quantity")).rows,
        ["statement_id", "symbol", "underlying"],
        "min(trade_ts) AS opened_ts",
        "if(sum(quantity) = 0, max(trade_ts), NULL) AS closed_ts",
        "max(held) > 0 AS was_long",
    )
    events = positions.selectExpr(
        "*", "stack(2, false, opened_ts, true, closed_ts) AS (is_end, moment)"
    ).selectExpr("*", "moment IS NULL AS is_never")
    running_counts = large_groups.in_order(
        events, group_key, ["is_never", "moment", "is_end", "symbol"]
    ).running(started=total("int(NOT is_end)"), ended=total("int(is_end)"))
    overlaps = summarize(
        running_counts.rows,
        positions.columns,
        "sum(if(is_end, started, -ended)) - 1 AS overlapping",
    )
    return overlaps.filter("was_long OR overlapping > 0")


def unsound_round_trips(derivatives: DataFrame) -> DataFrame:
    """Return round trips with mixed symbols, nonzero net quantity, no closing leg, or out-of-order timestamps."""
    ordered_legs = in_line_order(derivatives, CLASS_KEY).running(
        closes=total("int(is_close)").before(),
        previous=highest("struct(line_no, trade_ts, is_close)").before(),
    )
    return summarize(
        ordered_legs.rows.selectExpr("*", "coalesce(closes, 0) AS segment_id"),
        SEGMENT_KEY,
        "count(DISTINCT symbol) AS symbols",
        f"{to_wide_decimal(sum_net('quantity'))} AS net_quantity",
        "bool_or(is_close) AS closed",
        "count_if(NOT previous.is_close AND trade_ts < previous.trade_ts) AS backward_steps",
        f"{sum_net('cash_flow_eur')} AS pnl_eur",
    ).filter("symbols > 1 OR net_quantity != 0 OR NOT closed OR backward_steps > 0")


def domestic_option_check(
    legs: DataFrame, instruments: DataFrame, rules: TaxRules = DEFAULT_RULES
) -> DataFrame:
    """Compare domestic option income classified by the form's symbol pattern and by the underlying's issuer country."""
    issuers = broadcast_if_small(
        instruments.selectExpr("symbol AS underlying", "issuer_country")
    )
    option_round_trips = (
        round_trips(get_derivative_legs(legs, [rules.options]))
        .selectExpr(
            "*",
            f"{extract_underlying('symbol')} AS underlying",
            f"coalesce({contains_any('symbol', rules.domestic_symbols)}, false) AS by_pattern",
        )
        .join(issuers, "underlying", "left")
    )
    return summarize(
        option_round_trips.withColumn(
            "by_issuer",
            option_round_trips.issuer_country.eqNullSafe(rules.domestic_country),
        ),
        ["statement_id"],
        f"{sum_net('pnl_eur', 'by_pattern')} AS pattern_eur",
        f"{sum_net('pnl_eur', 'by_issuer')} AS issuer_eur",
        "count_if(by_pattern != by_issuer) AS disagreeing",
        "count_if(issuer_country IS NULL) AS unknown_issuer",
    )
