"""The cash ledger: dividends, withholding tax and interest in EUR."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eurotally.functions.securities import (
    extract_security_id,
    extract_symbol,
    is_cfd_symbol,
    issuer_country,
)
from eurotally.functions.text import is_one_of
from eurotally.ledgers.rates import DailyRates
from eurotally.schemas import LINE_KEY
from eurotally.vocabulary import (
    CASH_SECTIONS,
    DIVIDENDS,
    INTEREST,
    WITHHOLDING_871M,
    WITHHOLDING_SECTIONS,
)

IS_DIVIDEND = f"section = '{DIVIDENDS}'"
IS_WITHHOLDING = is_one_of("section", WITHHOLDING_SECTIONS)
IS_INTEREST = f"section = '{INTEREST}'"

AMOUNT_COLUMNS = (*LINE_KEY, "section", "currency", "cash_date", "amount")


@dataclass(frozen=True)
class CashLedger:
    """Cash records with a non-null amount across statements, each with its exchange ``rate`` if available."""

    records: DataFrame

    @classmethod
    def from_feed(
        cls, entries: DataFrame, rates: DailyRates, descriptions: bool = True
    ) -> CashLedger:
        """Deduplicate and validate typed entries. Pass ``descriptions=False`` if only amounts are needed."""
        columns = (*AMOUNT_COLUMNS, "description") if descriptions else AMOUNT_COLUMNS
        return cls.from_unique(entries.selectExpr(*columns).distinct(), rates)

    @classmethod
    def from_unique(cls, entries: DataFrame, rates: DailyRates) -> CashLedger:
        """Like ``from_feed``, but for entries that are already deduplicated."""
        cash_entries = entries.filter(
            f"{is_one_of('section', CASH_SECTIONS)} AND amount IS NOT NULL"
        )
        return cls(rates.attach(cash_entries, "cash_date"))

    def entries(self) -> DataFrame:
        """Return the valid entries (those with a date and a rate), adding ``amount_eur``."""
        valid_entries = self.records.filter(
            "cash_date IS NOT NULL AND rate IS NOT NULL"
        )
        return valid_entries.selectExpr("*", "amount / rate AS amount_eur")

    def described(self) -> DataFrame:
        """Return the valid entries enriched with ``symbol``, ``security_id``, ``country`` and ``asset``.

        All four are null for interest entries, which do not reference a security.
        """
        with_securities = self.entries().selectExpr(
            *AMOUNT_COLUMNS,
            "amount_eur",
            f"if({IS_INTEREST}, NULL, {extract_symbol('description')}) AS symbol",
            f"{extract_security_id(f'if({IS_INTEREST}, NULL, description)')} AS security_id",
        )
        return with_securities.selectExpr(
            "*",
            f"if({IS_INTEREST}, NULL, {issuer_country('security_id')}) AS country",
            f"""CASE WHEN {IS_INTEREST} THEN NULL
                     WHEN section = '{WITHHOLDING_871M}' OR {is_cfd_symbol("symbol")} THEN 'CFDs'
                     ELSE 'Stocks' END AS asset""",
        )

    def unusable(self) -> DataFrame:
        """Return the feed entries whose amount cannot be converted to EUR, with the ``reason``."""
        return self.records.filter("cash_date IS NULL OR rate IS NULL").selectExpr(
            "* EXCEPT (rate)",
            "if(currency IS NULL OR cash_date IS NULL, 'missing', 'rate') AS reason",
        )
