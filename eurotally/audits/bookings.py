"""Duplicate detection, reversal matching, and sampling of trade legs for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import to_wide_decimal
from eurotally.functions.text import is_one_of
from eurotally.ledgers.cash import AMOUNT_COLUMNS, IS_DIVIDEND
from eurotally.ledgers.trades import deduplicate_legs
from eurotally.operators.grouping import summarize
from eurotally.operators.ordered import LargeGroups, highest, total
from eurotally.schemas import LEG_COLUMNS, LINE_KEY
from eurotally.vocabulary import PAYOUT_SECTIONS


def find_duplicate_legs(feed: DataFrame) -> DataFrame:
    """Return legs that appear under multiple line numbers, with the amount by which they may overstate P/L."""
    leg_counts = summarize(
        deduplicate_legs(feed, *LEG_COLUMNS),
        ["statement_id", *LEG_COLUMNS],
        "min(line_no) AS first_line_no",
        "max(line_no) AS last_line_no",
        "count(*) AS bookings",
    )
    return leg_counts.filter("bookings > 1").selectExpr(
        "statement_id",
        "first_line_no",
        "last_line_no",
        "bookings",
        "symbol",
        "currency",
        f"{to_wide_decimal('realized_pl * (bookings - 1)')} AS excess_pl",
    )


def match_reversals(feed: DataFrame) -> DataFrame:
    """Match each dividend reversal or tax refund to the latest equivalent booking not yet reversed.

    This is bracket matching. Originals increment a running depth and reversals decrement it. A reversal
    matches the last original that opened the level it closes, so no explicit stack is needed.
    """
    match_key = ["statement_id", "section", "currency", "description", "size"]
    entries = (
        feed.selectExpr(*AMOUNT_COLUMNS, "description", "abs(amount) AS size")
        .filter(f"{is_one_of('section', PAYOUT_SECTIONS)} AND amount != 0")
        .dropna()
    )
    matched = (
        LargeGroups(entries, match_key)
        .in_order(entries.distinct(), match_key, ["cash_date", "line_no"])
        .adding(f"(amount > 0) = ({IS_DIVIDEND}) AS is_original")
        .running(depth=total("if(is_original, 1, -1)"))
        .adding("if(is_original, depth, depth + 1) AS level")
        .grouped_by(*match_key, "level")
        .running(original=highest("if(is_original, struct(cash_date, line_no), NULL)"))
    )
    return matched.rows.filter("NOT is_original").selectExpr(
        *LINE_KEY,
        "section",
        "amount",
        "original.line_no AS original_line_no",
        "datediff(cash_date, original.cash_date) AS days_later",
    )


def draw_audit_sample(
    legs: DataFrame, certainty_threshold_eur: float = 5000.0, seed: int = 0
) -> DataFrame:
    """Sample legs with probability proportional to their absolute P/L.

    Legs at or above ``certainty_threshold_eur`` are always included. Sampling hashes the leg's key, so
    it is deterministic across row orders and retries. ``weight`` is the inverse inclusion probability:
    the number of legs that a sampled leg represents.
    """
    uniform_hash = (
        f"shiftrightunsigned(xxhash64(statement_id, line_no, {seed}L), 11) / pow(2, 53)"
    )
    return (
        legs.selectExpr(
            "*", f"least(abs(pl_eur) / {certainty_threshold_eur}, 1) AS chance"
        )
        .filter(f"{uniform_hash} < chance")
        .selectExpr(*LINE_KEY, "pl_eur", "1 / chance AS weight")
    )
