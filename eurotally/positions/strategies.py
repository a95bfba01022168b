"""Option strategies: spreads, rolls and assignments, tracked across statements and years.

The tax form's round trips assume single short options that close within the year. This module
instead groups option positions with the same holder, underlying and currency into a strategy when
their date ranges overlap, so closing and reopening on the same day counts as a roll. A position that
is never closed lapses at expiry, once the holder's data reaches that year. Assignments and exercises
include the shares they deliver. A strategy is taxed on its net P&L in the year its last position closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import cash_flow
from eurotally.functions.securities import extract_expiry, has_flag, extract_underlying
from eurotally.functions.text import contains_any, literal
from eurotally.ledgers.trades import IS_STOCK
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.lookup import broadcast_if_small
from eurotally.operators.ordered import OrderedRows, highest, in_order, lowest, total
from eurotally.operators.skew import skew_join
from eurotally.schemas import LINE_KEY, MONEY
from eurotally.sources.scratch import stage_to_parquet
from eurotally.vocabulary import DEFAULT_RULES, TaxRules

STRATEGY_LINES = ("line_18", "line_19", "line_20", "line_22", "line_23", "line_25")

_BOOK_KEY = ("holder", "underlying", "currency")
_STRATEGY_KEY = (*_BOOK_KEY, "strategy_no")
_HOLDER_EXPR = "coalesce(concat('account ', account_id), concat('statement ', statement_id)) AS holder"

# Aggregations over a strategy's legs, keyed by output column.
_STRATEGY_AGGREGATIONS = {
    "account_id": highest("account_id"),
    "opened_on": lowest("day"),
    "last_day": highest("day"),
    "option_legs": total("int(NOT is_stock AND NOT is_lapse)"),
    "lapsed_positions": total("int(is_lapse)"),
    "stock_legs": total("int(is_stock)"),
    "delivered_shares": total("delivered"),
    "option_eur": total("if(is_stock, 0, coalesce(flow_eur, 0))"),
    "stock_profit": total("if(is_stock, greatest(delivered_eur, 0), 0)"),
    "stock_loss": total("if(is_stock, least(delivered_eur, 0), 0)"),
    "still_open": total("opens"),
    "open_before": lowest("open_in_book - opens"),
    "open_at_most": highest("open_in_book"),
    "has_long": highest("NOT is_stock AND held > 0"),
    "has_short": highest("NOT is_stock AND held < 0"),
    "is_assigned": highest("is_assigned"),
    "is_covered": lowest("is_stock OR held >= 0 OR shares >= -held * multiplier"),
    "all_expired": lowest("is_stock OR quantity > 0 OR is_expired"),
}
# Contract terms parsed from the option symbol. A term is constant within a strategy if its min equals its max.
_CONTRACT_TERMS = {
    "contract": "symbol",
    "expiry": "split_part(symbol, ' ', 2)",
    "strike": "split_part(symbol, ' ', 3)",
    "right": "split_part(symbol, ' ', 4)",
}
_CONTRACT_TERM_RANGES = {
    f"{bound}_{name}": agg_fn(f"if(is_stock, NULL, {term_expr})")
    for name, term_expr in _CONTRACT_TERMS.items()
    for bound, agg_fn in (("least", lowest), ("greatest", highest))
}

_STRATEGY_KIND_EXPR = """CASE WHEN open_at_most - open_before = 1 AND NOT one_contract THEN 'roll'
                WHEN one_contract AND has_long AND has_short THEN 'reversal'
                WHEN one_contract AND has_short AND least_right = 'C' AND is_covered THEN 'covered_call'
                WHEN one_contract THEN concat(if(has_long, 'long_', 'short_'),
                                              decode(least_right, 'P', 'put', 'C', 'call', 'option'))
                WHEN has_long AND has_short AND one_right THEN if(one_expiry, 'vertical_spread', 'calendar_spread')
                WHEN has_long != has_short AND one_expiry AND NOT one_right THEN if(one_strike, 'straddle', 'strangle')
                WHEN has_long != has_short AND one_right THEN 'ladder'
                ELSE 'combination' END"""


def build_option_strategies(
    legs: DataFrame,
    statements: DataFrame,
    instruments: DataFrame,
    rules: TaxRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per strategy with its ``kind``, P&L and contribution to each tax form line.

    ``holder`` is the account, or the statement if the account is unknown. ``deferred_eur`` is the
    option cash flow from before the ``tax_year``, which is null while any position is open.
    ``lapsed_positions`` had no closing leg and are assumed to have expired worthless; review them.
    Option P&L goes to line 18 or 19 based on the issuer country, falling back to the symbol
    pattern, and losses also go to line 22. Long-only strategies whose options all expired go to
    line 25 instead. Deliveries go to lines 19, 20 and 23, like all stock P&L.
    """
    issuers = broadcast_if_small(
        instruments.selectExpr("symbol AS underlying", "issuer_country")
    )
    is_domestic_issuer = f"issuer_country = {literal(rules.domestic_country)}"
    book_legs = stage_to_parquet(
        _get_book_legs(legs, statements, rules), "strategy-legs"
    )
    expiry_legs = stage_to_parquet(
        _build_expiry_legs(book_legs, _get_last_year_per_holder(legs, statements)),
        "lapses",
    )
    strategies = (
        _summarize_strategies(
            _assign_strategy_numbers(union_by_name(book_legs, expiry_legs))
        )
        .join(issuers, "underlying", "left")
        .selectExpr(
            "*",
            f"coalesce({is_domestic_issuer}, {contains_any('underlying', rules.domestic_symbols)}) AS is_domestic",
            "if(is_closed AND NOT has_short AND all_expired, least(option_eur, 0), 0) AS line_25",
        )
        .selectExpr("*", "if(is_closed, option_eur - line_25, 0) AS option_income")
    )
    return strategies.selectExpr(
        *_STRATEGY_KEY,
        "account_id",
        f"{_STRATEGY_KIND_EXPR} AS kind",
        "is_assigned",
        "is_domestic",
        "opened_on",
        "if(is_closed, last_day, NULL) AS closed_on",
        "if(is_closed, year(last_day), NULL) AS tax_year",
        "option_legs",
        "lapsed_positions",
        "stock_legs",
        "delivered_shares",
        "option_eur",
        "if(is_closed, option_eur - last_year_eur, option_eur) AS deferred_eur",
        "if(is_domestic, option_income, 0) AS line_18",
        "if(is_domestic, 0, option_income) + if(is_closed, stock_profit + stock_loss, 0) AS line_19",
        "if(is_closed, stock_profit, 0) AS line_20",
        "least(option_income, 0) AS line_22",
        "if(is_closed, stock_loss, 0) AS line_23",
        "line_25",
    )


def compute_strategy_form_lines(strategies: DataFrame) -> DataFrame:
    """Sum the tax form contributions of closed strategies per holder and tax year."""
    return summarize(
        strategies.filter("tax_year IS NOT NULL"),
        ["holder", "tax_year", "account_id"],
        "count(*) AS strategies",
        *(f"sum({column}) AS {column}" for column in ("deferred_eur", *STRATEGY_LINES)),
    )


def _get_book_legs(
    legs: DataFrame, statements: DataFrame, rules: TaxRules
) -> DataFrame:
    """Return the option and stock legs that change a position, with their book key columns.

    ``direction`` is 1 if the leg or its assignment adds shares and -1 if it removes them.
    """
    is_option = contains_any("asset_category", [rules.options.token])
    is_assigned_or_exercised = f"({has_flag('code', 'A')} OR {has_flag('code', 'Ex')})"
    put_call_sign = f"decode({_CONTRACT_TERMS['right']}, 'P', 1, 'C', -1, 0)"
    position_legs = legs.filter(
        f"({is_option} OR {IS_STOCK}) AND symbol IS NOT NULL AND quantity != 0"
    )
    return (
        skew_join(
            position_legs,
            statements.select("statement_id", "account_id"),
            ["statement_id"],
            "left",
        )
        .selectExpr("*", f"{rules.options.multiplier} AS multiplier")
        .selectExpr(
            _HOLDER_EXPR,
            f"{extract_underlying('symbol')} AS underlying",
            "date(trade_ts) AS day",
            f"NOT {is_option} AS is_stock",
            f"{is_option} AND {is_assigned_or_exercised} AS is_assigned",
            f"NOT {is_option} AND NOT {is_assigned_or_exercised} AS is_plain_trade",
            f"int(sign(quantity)) * if({is_option}, {put_call_sign}, 1) AS direction",
            "false AS is_lapse",
            f"{has_flag('code', 'Ep')} AS is_expired",
            f"{cash_flow('price', 'quantity', 'coalesce(fee, 0)', 'multiplier')} / rate AS flow_eur",
            *LINE_KEY,
            "account_id",
            "currency",
            "symbol",
            "trade_ts",
            "quantity",
            "multiplier",
            "pl_eur",
        )
    )


def _get_last_year_per_holder(legs: DataFrame, statements: DataFrame) -> DataFrame:
    """Return each holder's ``last_year`` with a statement or leg. Statements are assumed to run to year end."""
    last_trade_years = summarize(
        legs, ["statement_id"], "max(year(trade_ts)) AS traded_in"
    )
    return summarize(
        last_trade_years.join(statements, "statement_id", "full"),
        [_HOLDER_EXPR],
        "max(greatest(traded_in, tax_year)) AS last_year",
    )


def _build_expiry_legs(legs: DataFrame, last_years: DataFrame) -> DataFrame:
    """Build a synthetic closing leg with no cash flow for each option position still open after expiry."""
    open_positions = summarize(
        legs.filter("NOT is_stock"),
        [*_BOOK_KEY, "symbol", "account_id", "multiplier"],
        f"CAST(-sum(quantity) AS {MONEY}) AS quantity",
        f"max(struct(day, {', '.join(LINE_KEY)})) AS last_leg",
    ).filter("quantity != 0")
    with_expiry = open_positions.selectExpr(
        "*", f"{extract_expiry('symbol')} AS expiry"
    ).join(last_years, "holder")
    return with_expiry.filter("year(expiry) <= last_year").selectExpr(
        "* EXCEPT (last_leg, expiry, last_year)",
        "greatest(expiry, last_leg.day) AS day",
        "timestamp_ntz'9999-12-31 23:59:59.999999' AS trade_ts",
        *(f"last_leg.{column}" for column in LINE_KEY),
        *(f"false AS {flag}" for flag in ("is_stock", "is_assigned", "is_plain_trade")),
        *(f"true AS {flag}" for flag in ("is_lapse", "is_expired")),
        "0 AS direction",
    )


def _with_deliveries(books: OrderedRows) -> OrderedRows:
    """Add the shares ``delivered`` by each stock leg and their pro rata P&L.

    Assignments require contracts * multiplier shares per day and direction. These are allocated first
    from that day's legs with an assignment or exercise code, then from a regular trade of exactly that size.
    """
    return (
        books.grouped_by(*_BOOK_KEY, "day", "direction")
        .running(due=total("if(is_assigned, abs(quantity) * multiplier, 0)"))
        .adding(
            "if(is_stock AND (NOT is_plain_trade OR abs(quantity) = due), abs(quantity), 0) AS offer"
        )
        .running(offered=total("offer"))
        .adding("greatest(least(offer, due - offered + offer), 0) AS delivered")
        .adding("pl_eur * double(delivered) / double(abs(quantity)) AS delivered_eur")
    )


def _assign_strategy_numbers(legs: DataFrame) -> DataFrame:
    """Return the option and delivery legs with a sequential ``strategy_no`` within each book."""
    # Sort stock legs after option legs within a day so that a delivery follows its assignment.
    books = _with_deliveries(
        in_order(
            legs,
            _BOOK_KEY,
            ["day", "is_stock", "is_plain_trade", "trade_ts", *LINE_KEY],
        )
    )
    next_event_date = (
        f"coalesce(next_day, {extract_expiry('symbol')}, date'9999-12-31')"
    )
    positions = (
        books.grouped_by(*_BOOK_KEY, "is_stock", "symbol")
        .backwards()
        .running(next_day=lowest("day").before())
        .backwards()
        .running(held=total("quantity"))
        .adding(
            "if(is_stock, 0, int(held != 0) - int(held != quantity)) AS opens",
            f"if(is_stock, NULL, if(held = 0, day, greatest(day, {next_event_date}))) AS held_until",
        )
    )
    numbered = (
        positions.grouped_by(*_BOOK_KEY)
        .running(
            busy_until=highest("held_until").before(),
            open_in_book=total("opens"),
            shares=total("if(is_stock, quantity, 0)"),
        )
        .running(
            strategy_no=total("int(NOT is_stock AND coalesce(day > busy_until, true))")
        )
    )
    return numbered.rows.filter("NOT is_stock OR delivered > 0")


def _summarize_strategies(legs: DataFrame) -> DataFrame:
    """Aggregate legs to one row per strategy, grouping by year first to retain the final year's option cash flow."""
    aggregations = _STRATEGY_AGGREGATIONS | _CONTRACT_TERM_RANGES
    by_year = summarize(
        legs,
        [*_STRATEGY_KEY, "year(day) AS year"],
        *(f"{agg.aggregate()} AS {name}" for name, agg in aggregations.items()),
    )
    strategies = summarize(
        by_year,
        _STRATEGY_KEY,
        "max_by(option_eur, year) AS last_year_eur",
        *(f"{agg.function}({name}) AS {name}" for name, agg in aggregations.items()),
    )
    return strategies.selectExpr(
        "*",
        "still_open = 0 AS is_closed",
        *(f"least_{name} = greatest_{name} AS one_{name}" for name in _CONTRACT_TERMS),
    )
