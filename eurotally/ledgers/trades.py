"""The trade ledger: validated trade legs with their realized P&L in EUR."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eurotally.functions.securities import extract_asset
from eurotally.functions.text import count_occurrences
from eurotally.ledgers.rates import DailyRates
from eurotally.operators.grouping import (
    SALT_COLUMN,
    replicate_aggregates_per_salt,
    with_salt,
    summarize,
)
from eurotally.schemas import LEG_COLUMNS, LINE_KEY

IS_STOCK = "contains(asset_category, 'Stock')"

_REQUIRED_COLUMNS = ("asset_category", "currency", "trade_ts", "realized_pl")
_HYPHEN_COUNT = count_occurrences("asset_category", "-")


@dataclass(frozen=True)
class TradeLedger:
    """Trade records for multiple statements, parsed from text or read from the typed feed.

    ``records`` also includes invalid records (``usable`` is false), because a statement's
    category-to-asset mapping depends on every category that appears in it.
    """

    records: DataFrame

    @classmethod
    def from_rated(cls, records_df: DataFrame, usable: str) -> TradeLedger:
        """Convert realized P&L to EUR using each record's ``rate`` and split it into profit and loss."""
        return cls(
            records_df.selectExpr(
                "*", f"{usable} AS usable", "realized_pl / rate AS pl_eur"
            ).selectExpr(
                "*",
                "if(pl_eur > 0, pl_eur, 0) AS profit_eur",
                "if(pl_eur < 0, pl_eur, 0) AS loss_eur",
            )
        )

    @classmethod
    def from_feed(
        cls, legs_df: DataFrame, rates: DailyRates, columns: Sequence[str] = LEG_COLUMNS
    ) -> TradeLedger:
        """Deduplicate and validate typed legs. A usable leg has a category, timestamp, P&L and exchange rate.

        Only the required columns and ``columns`` are read, which keeps the deduplication shuffle small.
        """
        return cls.from_unique(
            deduplicate_legs(legs_df, *_REQUIRED_COLUMNS, *columns), rates
        )

    @classmethod
    def from_unique(cls, legs_df: DataFrame, rates: DailyRates) -> TradeLedger:
        """Validate legs that are already unique, skipping the deduplication in ``from_feed``."""
        is_usable = " AND ".join(
            f"{column} IS NOT NULL" for column in (*_REQUIRED_COLUMNS, "rate")
        )
        return cls.from_rated(rates.attach(legs_df, "trade_ts"), is_usable)

    def legs(self) -> DataFrame:
        """Return the usable legs."""
        return self.records.filter("usable").drop("usable")

    def unusable(self) -> DataFrame:
        """Return feed legs that have a realized P&L but failed validation, with the ``reason``."""
        return self.records.filter("realized_pl IS NOT NULL AND NOT usable").selectExpr(
            "* EXCEPT (usable, rate, pl_eur, profit_eur, loss_eur)",
            "if(asset_category IS NULL OR currency IS NULL OR trade_ts IS NULL, 'missing', 'rate') AS reason",
        )

    def with_assets(self) -> DataFrame:
        """Return the usable legs with an ``asset`` column. Only the few with a hyphenated category need a join."""
        has_hyphen = "contains(asset_category, '-')"
        hyphenated_df = with_salt(self.records.filter(has_hyphen))
        max_hyphens_df = replicate_aggregates_per_salt(
            hyphenated_df, ["statement_id"], "max", most_hyphens=_HYPHEN_COUNT
        )
        legs_df = self.legs()
        resolved_df = (
            hyphenated_df.filter("usable")
            .join(max_hyphens_df, ["statement_id", SALT_COLUMN], "left")
            .selectExpr(
                *legs_df.columns,
                f"{extract_asset('asset_category', 'most_hyphens')} AS asset",
            )
        )
        return (
            legs_df.filter(f"NOT {has_hyphen}")
            .selectExpr("*", "asset_category AS asset")
            .unionByName(resolved_df)
        )

    def by_category(self, *agg_exprs: str) -> DataFrame:
        """Aggregate the usable legs by statement, category and currency, and add ``asset``.

        This is the basis for per-asset reports: legs are partially aggregated before the shuffle and never joined.
        """
        aggregated_df = summarize(
            self.records,
            ["statement_id", "asset_category", "currency", "usable"],
            *agg_exprs,
        )
        asset_expr = extract_asset(
            "asset_category", f"max({_HYPHEN_COUNT}) OVER (PARTITION BY statement_id)"
        )
        return (
            aggregated_df.selectExpr("*", f"{asset_expr} AS asset")
            .filter("usable")
            .drop("usable")
        )


def deduplicate_legs(legs_df: DataFrame, *columns: str) -> DataFrame:
    """Select the line key and ``columns`` and drop duplicates, with map-side deduplication before the shuffle."""
    return legs_df.selectExpr(
        *LINE_KEY, *(column for column in LEG_COLUMNS if column in columns)
    ).distinct()
