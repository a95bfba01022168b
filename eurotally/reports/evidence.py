"""Lineage from statement lines to tax form values, and reconciliation between the two."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net
from eurotally.functions.text import contains_any, literal
from eurotally.ledgers.cash import IS_DIVIDEND, IS_INTEREST
from eurotally.ledgers.statements import ParsedStatements
from eurotally.ledgers.trades import TradeLedger
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.skew import skew_join
from eurotally.reports.round_trips import (
    SEGMENT_KEY,
    get_derivative_legs,
    build_leg_ledger,
)
from eurotally.reports.tax_form import unpivot_form_lines
from eurotally.schemas import LINE_KEY
from eurotally.sources.scratch import stage_to_parquet
from eurotally.vocabulary import DEFAULT_RULES, TaxRules

_CENT = 0.01
# Prevents floating-point error from classifying a break-even round trip as a loss.
_MIN_LOSS = 1e-8
# Floating-point tolerance relative to the amounts summed. Exceeds one cent only above ten billion EUR.
_FLOAT_TOLERANCE = 1e-12


class ContributionRule(NamedTuple):
    """A rule that adds ``amount`` to a tax form ``line``, under ``term``, for rows matching ``condition``."""

    term: str
    line: int
    amount: str
    condition: str


def feeds(rules: TaxRules) -> list[ContributionRule]:
    """Return the row-level contribution rules equivalent to the tax form's aggregate formulas."""
    is_stock = "asset = stock_label"
    is_futures = "has_options AND asset = futures_label"
    cfd_rules = [
        ContributionRule("cfd", 19, "profit_eur", "asset = cfd_label"),
        ContributionRule("cfd", 22, "loss_eur", "asset = cfd_label"),
        ContributionRule("cfd", 19, "cash_eur", f"{IS_DIVIDEND} AND asset = cfd_label"),
    ]
    return [
        ContributionRule("stock", 19, "pl_eur", is_stock),
        ContributionRule("stock", 20, "profit_eur", is_stock),
        ContributionRule("stock", 23, "loss_eur", is_stock),
        ContributionRule("futures", 19, "loss_eur", is_futures),
        ContributionRule("futures", 22, "loss_eur", is_futures),
        ContributionRule("options", 18, "cash_flow_eur", "is_domestic"),
        ContributionRule("options", 19, "cash_flow_eur", "NOT is_domestic"),
        ContributionRule("options", 22, "cash_flow_eur", "is_loss"),
        ContributionRule("interest", 18, "cash_eur", f"{IS_INTEREST} AND cash_eur > 0"),
        ContributionRule(
            "dividends",
            19,
            "cash_eur",
            f"{IS_DIVIDEND} AND country != {literal(rules.domestic_country)}",
        ),
        *(cfd_rules if rules.include_cfd else []),
    ]


def compute_contributions(
    parsed: ParsedStatements, forms: DataFrame, rules: TaxRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per ledger entry, ``term`` and form line ``name`` with a non-zero ``amount_eur``.

    ``forms`` holds the assessment rows that have a tax form; other statements are excluded. Option legs
    also carry the ``segment_id`` of their round trip, whose symbol and P&L determine the form lines.
    """
    entries = union_by_name(
        parsed.trades.with_assets()
        .filter("pl_eur != 0")
        .select(*LINE_KEY, "asset", "pl_eur", "profit_eur", "loss_eur"),
        _classify_option_legs(parsed.trades, rules),
        parsed.cash.described().selectExpr(
            *LINE_KEY, "section", "asset", "country", "amount_eur AS cash_eur"
        ),
    )
    statement_attrs = forms.select("statement_id", "has_options").join(
        _get_category_labels(parsed.trades), "statement_id", "left"
    )
    rule_exprs = (
        f"('Line {line}', '{term}', if({condition}, {amount}, NULL))"
        for term, line, amount, condition in feeds(rules)
    )
    return (
        skew_join(
            entries, stage_to_parquet(statement_attrs, "labels"), ["statement_id"]
        )
        .selectExpr(
            *LINE_KEY,
            "segment_id",
            f"inline(array({', '.join(rule_exprs)})) AS (name, term, amount_eur)",
        )
        .filter("amount_eur != 0")
    )


def reconcile(contributions: DataFrame, forms: DataFrame) -> DataFrame:
    """Return each form ``value`` with the count and sum of its ``contributions``.

    ``agrees`` is true if the sum matches within one cent or the floating-point tolerance, whichever is larger.
    """
    totals = summarize(
        union_by_name(unpivot_form_lines(forms), contributions),
        ["statement_id", "name"],
        "max(value) AS value",
        "count(amount_eur) AS entries",
        f"{sum_net('amount_eur')} AS entries_eur",
        f"{sum_net('abs(amount_eur)')} AS gross_eur",
    )
    tolerance = f"greatest({_CENT}, {_FLOAT_TOLERANCE} * sum(gross_eur) OVER (PARTITION BY statement_id))"
    return totals.selectExpr(
        "* EXCEPT (gross_eur)",
        f"(abs(value - entries_eur) <= {tolerance}) IS TRUE AS agrees",
    )


def _get_category_labels(trades: TradeLedger) -> DataFrame:
    tokens = ("Stock", "Futures", "CFD")
    label_exprs = (
        f"min(if(contains(asset, '{token}'), asset, NULL)) AS {token.lower()}_label"
        for token in tokens
    )
    return summarize(
        trades.by_category("count(*) AS legs"), ["statement_id"], *label_exprs
    )


def _classify_option_legs(trades: TradeLedger, rules: TaxRules) -> DataFrame:
    """Return each option leg's cash flow with its round trip's ``is_domestic`` and ``is_loss`` flags.

    Uses a skew join because a single round trip may contain most of a statement's legs.
    """
    ledger = build_leg_ledger(get_derivative_legs(trades.legs(), [rules.options]))
    legs = stage_to_parquet(
        ledger.select(*SEGMENT_KEY, "line_no", "symbol", "cash_flow_eur"), "option-legs"
    )
    last_symbol_expr = "max_by(symbol, if(symbol IS NULL, NULL, line_no))"
    trip_flags = summarize(
        legs,
        SEGMENT_KEY,
        f"{contains_any(last_symbol_expr, rules.domestic_symbols)} IS TRUE AS is_domestic",
        f"{sum_net('cash_flow_eur')} < -{_MIN_LOSS} AS is_loss",
    )
    return skew_join(
        legs, stage_to_parquet(trip_flags, "option-trips"), SEGMENT_KEY, stored=True
    ).drop("asset_class", "symbol")
