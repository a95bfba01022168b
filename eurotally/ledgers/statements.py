"""Parse statement text into the trade ledger, cash ledger and rejected lines in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eurotally.functions.parsing import is_number, cast_to_decimal, read_timestamp
from eurotally.functions.text import literal
from eurotally.ledgers.cash import CashLedger
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.sections import FieldLayout, StatementText
from eurotally.ledgers.trades import TradeLedger
from eurotally.schemas import LINE_KEY
from eurotally.sources.scratch import stage_to_parquet
from eurotally.vocabulary import (
    LEDGER_SECTIONS,
    PAYOUT_FIELDS,
    SECTION_FIELDS,
    TRADES,
    TRADE_FIELDS,
)

NUMBER_FIELDS = ("quantity", "price", "fee", "basis", "amount")
_TEXT_FIELDS = ("asset_category", "currency", "symbol", "code", "description")
_IS_TRADE = f"section = '{TRADES}'"

# Total rows are marked in row_kind for trades but in currency for cash lines. A repeated header
# contains the amount field's name instead of a value.
_AMOUNT_FIELD_NAME = f"if({_IS_TRADE}, {literal(TRADE_FIELDS['amount'])}, {literal(PAYOUT_FIELDS['amount'])})"
_IS_TOTAL = f"coalesce(contains(if({_IS_TRADE}, row_kind, currency), 'Total'), false)"
_IS_BOOKING = (
    f"amount IS NOT NULL AND amount != {_AMOUNT_FIELD_NAME} AND NOT {_IS_TOTAL}"
)
IS_REJECTED = "verdict NOT IN ('booked', 'skipped')"
# Why a record was skipped rather than booked.
SKIP_REASON = f"if(amount = {_AMOUNT_FIELD_NAME}, 'repeated_header', if({_IS_TOTAL}, 'total', 'no_amount'))"


@dataclass(frozen=True)
class ParsedStatements:
    """Typed statement lines. ``verdict`` is 'booked', 'skipped' (e.g. totals) or a rejection reason."""

    entries: DataFrame
    is_staged: bool = False

    def staged(self) -> ParsedStatements:
        """Materialize the entries to Parquet so that multiple reports can reuse them without reparsing."""
        if self.is_staged:
            return self
        return ParsedStatements(
            stage_to_parquet(self.relevant_entries(), "parsed-statements"),
            is_staged=True,
        )

    def relevant_entries(self) -> DataFrame:
        """Drop skipped entries unless their category contains a hyphen, which affects asset extraction."""
        return self.entries.filter(
            "verdict != 'skipped' OR contains(asset_category, '-')"
        )

    @property
    def trades(self) -> TradeLedger:
        """The trade ledger."""
        trades_df = self.entries.filter(_IS_TRADE).selectExpr(
            *LINE_KEY,
            "asset_category",
            "currency",
            "symbol",
            "booked_at AS trade_ts",
            "quantity",
            "price",
            "fee",
            "basis",
            "amount AS realized_pl",
            "code",
            "rate",
            "verdict",
        )
        return TradeLedger.from_rated(trades_df, usable="verdict = 'booked'")

    @property
    def cash(self) -> CashLedger:
        """The cash ledger."""
        booked_df = self.entries.filter(f"NOT {_IS_TRADE} AND verdict = 'booked'")
        return CashLedger(
            booked_df.selectExpr(
                *LINE_KEY,
                "section",
                "currency",
                "date(booked_at) AS cash_date",
                "amount",
                "description",
                "rate",
            )
        )

    @property
    def rejected(self) -> DataFrame:
        """The lines that failed validation, each with the first applicable ``reason``.

        The reasons are 'malformed' (invalid quoting), 'missing' (no currency, date or category),
        'number' or 'date' (unparseable value), 'rate' (no exchange rate for that currency and day)
        and, for translated statements, 'category' (unknown category).
        """
        return self.entries.filter(IS_REJECTED).selectExpr(
            *LINE_KEY, "section", "verdict AS reason", "line_text"
        )

    @property
    def recovered(self) -> DataFrame:
        """The booked lines that strict parsing would have rejected, with their original text."""
        return self.entries.filter(
            "verdict = 'booked' AND line_text IS NOT NULL"
        ).selectExpr(*LINE_KEY, "section", "line_text", "amount / rate AS amount_eur")


def ledger_layout(sections: Sequence[str] = LEDGER_SECTIONS) -> FieldLayout:
    """Return the layout of the fields that the ledgers read from ``sections``."""
    return FieldLayout({section: SECTION_FIELDS[section] for section in sections})


def parse_statements(
    text: StatementText,
    rates: DailyRates,
    sections: Sequence[str] = LEDGER_SECTIONS,
    **options,
) -> ParsedStatements:
    """Parse ``sections``, forwarding ``options`` to ``parse_fields``. The result is lazy; see ``staged``."""
    return parse_fields(
        text.fields(ledger_layout(sections), keep_malformed=True), rates, **options
    )


def parse_fields(
    records_df: DataFrame,
    rates: DailyRates,
    is_recovered: str = "false",
    has_unknown_category: str = "false",
    *,
    timestamp_parser: Callable[[str], str] = read_timestamp,
    carried: Sequence[str] = (),
) -> ParsedStatements:
    """Cast and validate records whose fields were extracted with a ``ledger_layout``.

    Args:
        is_recovered: SQL predicate on the records. Matching booked lines retain their original text.
        has_unknown_category: SQL predicate on the records. Matching lines are rejected.
        timestamp_parser: Builds the SQL expression that parses dates and times.
        carried: Extra columns for the entries, as ``selectExpr`` expressions over the raw text fields.
    """
    missing_columns = [
        f"string(NULL) AS {column}"
        for column in ledger_layout().columns
        if column not in records_df.columns
    ]
    validation_expr = f"""CASE WHEN section IS NULL THEN 'malformed'
                    WHEN NOT ({_IS_BOOKING}) THEN 'skipped'
                    WHEN currency IS NULL OR booked_at IS NULL THEN 'missing'
                    WHEN {_IS_TRADE} AND asset_category IS NULL THEN 'missing'
                    WHEN NOT ({" AND ".join(map(is_number, NUMBER_FIELDS))}) THEN 'number'
                    WHEN {has_unknown_category} THEN 'category' END"""
    typed_df = (
        records_df.selectExpr("*", *missing_columns)
        .selectExpr("*", f"{validation_expr} AS flaw")
        .selectExpr(
            *LINE_KEY,
            "section",
            "line_text",
            "flaw",
            f"{is_recovered} AS is_recovered",
            *_TEXT_FIELDS,
            *(
                f"if(flaw IS NULL, {cast_to_decimal(column)}, NULL) AS {column}"
                for column in NUMBER_FIELDS
            ),
            f"{timestamp_parser('booked_at')} AS booked_at",
            *carried,
        )
    )
    validated_df = rates.attach(typed_df, "booked_at").selectExpr(
        "* EXCEPT (flaw)",
        """CASE WHEN flaw IS NOT NULL THEN flaw
                WHEN booked_at IS NULL THEN 'date'
                WHEN rate IS NULL THEN 'rate'
                ELSE 'booked' END AS verdict""",
    )
    should_drop_text = (
        "verdict = 'skipped' OR (verdict = 'booked' AND NOT is_recovered)"
    )
    return ParsedStatements(
        validated_df.selectExpr(
            "* EXCEPT (line_text, is_recovered)",
            f"if({should_drop_text}, NULL, line_text) AS line_text",
        )
    )
