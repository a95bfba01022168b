"""The input tables of a query, and the ledgers that most queries start from."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eurotally.ledgers.cash import CashLedger
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.sections import StatementText
from eurotally.ledgers.statements import ParsedStatements, parse_statements
from eurotally.ledgers.trades import TradeLedger
from eurotally.reports.round_trips import DERIVATIVE_COLUMNS, get_derivative_legs
from eurotally.sources.catalog import read_table, stream_table
from eurotally.sources.scratch import create_scratch_folder
from eurotally.sources.statement_folder import write_statement_folder
from eurotally.vocabulary import DERIVATIVE_CLASSES, LEDGER_SECTIONS, DerivativeClass


@dataclass(frozen=True)
class Inputs:
    """Access to the tables in ``data_dir``, scoped to a single query."""

    spark: SparkSession
    data_dir: str
    keep_in: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, self.data_dir, name)

    @cached_property
    def rates(self) -> DailyRates:
        """The daily exchange rates."""
        return DailyRates.from_quotes(self.table("fx_rates"))

    @cached_property
    def output_dir(self) -> str:
        """The folder for the query's output tables: ``keep_in`` if set, otherwise a scratch folder."""
        return self.keep_in or create_scratch_folder(self.spark, "output")

    @cached_property
    def upload_dir(self) -> str:
        """A scratch folder containing the uploaded statement files, written on first access."""
        return write_statement_folder(
            self.table("statement_files"), create_scratch_folder(self.spark, "uploads")
        )

    @cached_property
    def text(self) -> StatementText:
        """The statements ingested as raw text lines."""
        return StatementText(self.table("statement_lines"))

    def parsed(self, sections: Sequence[str] = LEDGER_SECTIONS) -> ParsedStatements:
        """Parse the given ``sections`` of the statement text into typed records."""
        return parse_statements(self.text, self.rates, sections)

    def trades(self, *extra_columns: str) -> TradeLedger:
        """Build the trade feed's ledger, with ``extra_columns`` in addition to its base columns."""
        return TradeLedger.from_feed(
            self.table("trade_legs"), self.rates, extra_columns
        )

    def derivatives(
        self, asset_classes: Sequence[DerivativeClass] = DERIVATIVE_CLASSES
    ) -> DataFrame:
        """Return the trade feed's derivative legs with their cash flows."""
        return get_derivative_legs(
            self.trades(*DERIVATIVE_COLUMNS).legs(), asset_classes
        )

    def cash(self) -> CashLedger:
        """Build the cash feed's ledger."""
        return CashLedger.from_feed(self.table("cash_entries"), self.rates)

    def cash_amounts(self) -> DataFrame:
        """Return the cash feed's valid entries, without descriptions."""
        return CashLedger.from_feed(
            self.table("cash_entries"), self.rates, descriptions=False
        ).entries()
