"""Compute tax forms from the typed feed and restate them after trade corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.ledgers.cash import CashLedger
from eurotally.ledgers.corrections import apply_corrections, corrections_to_versions
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.trades import TradeLedger
from eurotally.operators.lookup import KeySet
from eurotally.reports.round_trips import DERIVATIVE_COLUMNS
from eurotally.reports.tax_form import LINE_NAMES, compute_form_terms, with_form_lines
from eurotally.sources.scratch import checkpoint, stage_to_parquet
from eurotally.sources.tables import Table
from eurotally.vocabulary import DEFAULT_RULES, TaxRules


class FeedFormStore:
    """A table of tax forms, one row per feed statement. Invalid feed rows are skipped, but their statements are kept."""

    def __init__(
        self,
        legs: DataFrame,
        cash_entries: DataFrame,
        rates: DailyRates,
        output_dir: str,
        rules: TaxRules = DEFAULT_RULES,
    ) -> None:
        self._legs = legs
        self._entries = cash_entries
        self._rates = rates
        self._rules = rules
        self.table = Table(legs.sparkSession, f"{output_dir}/feed_tax_forms")

    def store_all(self) -> FeedFormStore:
        """Overwrite the table with the tax form of every statement in the uncorrected feed."""
        statement_ids = self._legs.select("statement_id").unionByName(
            self._entries.select("statement_id")
        )
        trades = TradeLedger.from_feed(self._legs, self._rates, DERIVATIVE_COLUMNS)
        self.table.replace_all(self._forms(trades, self._entries, statement_ids))
        return self

    def recompute(self, corrections: DataFrame) -> DataFrame:
        """Apply all valid ``corrections`` and return the recomputed forms of the affected statements.

        Assets, labels and round trips are recomputed too, because a single cancelled leg can change them all.
        """
        statement_ids = corrections_to_versions(corrections).select("statement_id")
        affected_keys = KeySet(statement_ids, ["statement_id"])
        legs = stage_to_parquet(
            apply_corrections(affected_keys.pick(self._legs), corrections),
            "corrected-legs",
        )
        trades = TradeLedger.from_unique(legs, self._rates)
        return checkpoint(
            self._forms(trades, affected_keys.pick(self._entries), statement_ids)
        )

    def restate(self, forms: DataFrame) -> DataFrame:
        """Upsert the recomputed ``forms`` and return the old and new value of each form line."""
        old_forms = self.table.read(forms)
        self.table.replace(forms)
        stack_args = ", ".join(
            f"'{name}', coalesce(old.{column}, 0), new.{column}"
            for column, name in LINE_NAMES.items()
        )
        return (
            forms.alias("new")
            .join(old_forms.alias("old"), "statement_id", "left")
            .selectExpr(
                "statement_id",
                f"stack({len(LINE_NAMES)}, {stack_args}) AS (name, old_value, new_value)",
            )
        )

    def _forms(
        self, trades: TradeLedger, cash_entries: DataFrame, statement_ids: DataFrame
    ) -> DataFrame:
        terms = compute_form_terms(
            trades,
            CashLedger.from_feed(cash_entries, self._rates),
            self._rules,
            statement_ids,
        )
        return with_form_lines(terms, self._rules).selectExpr(
            "statement_id", *LINE_NAMES
        )
