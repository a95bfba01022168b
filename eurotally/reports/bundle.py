"""All reports for a set of statements, along with the rejected lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.sections import StatementText
from eurotally.ledgers.statements import ParsedStatements, parse_statements
from eurotally.reports.fx_effect import fx_effect_report
from eurotally.reports.income import interest_report, build_payout_report
from eurotally.reports.profit_loss import build_pl_report
from eurotally.reports.round_trips import (
    get_derivative_legs,
    number_round_trips,
    round_trip_totals,
    round_trips,
)
from eurotally.reports.tax_form import HAS_FORM, assess_statements, unpivot_form_lines
from eurotally.sources.scratch import stage_to_parquet
from eurotally.vocabulary import DEFAULT_RULES, LEDGER_SECTIONS, TaxRules


@dataclass(frozen=True)
class StatementReports:
    """Reports built from parsed statements.

    Statements with ``rejected`` lines appear in every report except the tax form, so check the
    rejected lines alongside the results. Multi-pass reports share one staged copy of the parsed lines.

    Attributes:
        trips: Round trips precomputed by ``staged``, or None if not yet staged.
    """

    parsed: ParsedStatements
    rules: TaxRules = DEFAULT_RULES
    trips: DataFrame | None = None

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        quotes: DataFrame,
        rules: TaxRules = DEFAULT_RULES,
        sections: Sequence[str] = LEDGER_SECTIONS,
    ) -> StatementReports:
        """Build reports from ``statement_id``, ``line_no`` and ``line_text`` rows.

        Restrict ``sections`` to speed up parsing.
        """
        return cls(
            parse_statements(
                StatementText(lines), DailyRates.from_quotes(quotes), sections
            ),
            rules,
        )

    def staged(self) -> StatementReports:
        """Materialize the parsed lines and round trips for reuse by the round-trip reports and the tax form."""
        if self.trips is not None:
            return self
        return replace(
            self,
            parsed=self._staged,
            trips=stage_to_parquet(self._cut_trips(self._staged), "round-trips"),
        )

    def rejected(self) -> DataFrame:
        """Return the lines excluded from all reports, with their rejection reasons."""
        return self.parsed.rejected

    def profit_and_loss(self) -> DataFrame:
        """Return realized P&L by currency and asset, and by asset alone."""
        return build_pl_report(self.parsed.trades)

    def payouts(self) -> DataFrame:
        """Return dividends and withholding tax by currency, asset and issuer country."""
        return build_payout_report(self.parsed.cash)

    def interest(self) -> DataFrame:
        """Return interest received and paid per currency."""
        return interest_report(self.parsed.cash)

    def round_trips(self) -> DataFrame:
        """Return the P&L of each futures, options and CFD round trip."""
        return number_round_trips(self.staged().trips)

    def round_trip_totals(self) -> DataFrame:
        """Return totals for winning and losing round trips per asset class."""
        return round_trip_totals(
            self._cut_trips(self.parsed) if self.trips is None else self.trips
        )

    def fx_effect(self) -> DataFrame:
        """Return the effect of exchange rates on cost basis."""
        return fx_effect_report(self.parsed.trades)

    def assessment(self, statements: DataFrame | None = None) -> DataFrame:
        """Return one row per statement with its status, the five tax form lines and their components."""
        return assess_statements(self._staged, self.rules, statements, self.trips)

    def tax_form(self) -> DataFrame:
        """Return five rows of ``name`` and ``value`` for each statement with no rejected lines."""
        return unpivot_form_lines(self.assessment().filter(HAS_FORM))

    def _cut_trips(self, parsed: ParsedStatements) -> DataFrame:
        return round_trips(
            get_derivative_legs(parsed.trades.legs(), self.rules.derivatives)
        )

    @cached_property
    def _staged(self) -> ParsedStatements:
        return self.parsed.staged()
