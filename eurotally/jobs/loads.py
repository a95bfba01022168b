"""Load statement text and exchange rate bulletins into tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eurotally.functions.text import is_one_of, literal
from eurotally.ledgers.rates import QUOTE_KEY, parse_bulletins
from eurotally.ledgers.sections import StatementText
from eurotally.ledgers.statements import ParsedStatements
from eurotally.operators.ordered import in_line_order, total
from eurotally.schemas import LEG_SCHEMA, MONEY
from eurotally.session import run_concurrently
from eurotally.sources.tables import Table
from eurotally.vocabulary import LEDGER_SECTIONS

_OTHER_SECTIONS = "other"


@dataclass(frozen=True)
class LedgerTable:
    """A ledger table definition: directory name, fixed schema, row-building function and EUR amount expression."""

    name: str
    schema: str
    rows: Callable[[ParsedStatements], DataFrame]
    eur: str = "0D"

    def open(self, spark: SparkSession, output_dir: str) -> Table:
        """Return this ledger's table under ``output_dir``."""
        return Table(spark, f"{output_dir}/{self.name}", schema=self.schema)


def _with_trade_numbers(parsed: ParsedStatements) -> DataFrame:
    numbered = in_line_order(parsed.trades.with_assets(), ["statement_id"]).running(
        trades_so_far=total("1")
    )
    return numbered.adding("trades_so_far - 1 AS trade_no").rows


TRADE_LEDGER = LedgerTable(
    "trade_ledger",
    f"statement_id bigint, line_no bigint, trade_no bigint, {LEG_SCHEMA}, asset string, rate double, pl_eur double",
    _with_trade_numbers,
    "pl_eur",
)
CASH_LEDGER = LedgerTable(
    "cash_ledger",
    "statement_id bigint, line_no bigint, section string, currency string, cash_date date, "
    f"amount {MONEY}, amount_eur double, symbol string, country string, asset string",
    lambda parsed: parsed.cash.described(),
    "amount_eur",
)
REJECTED_LINES = LedgerTable(
    "rejected_lines",
    "statement_id bigint, line_no bigint, section string, reason string, line_text string",
    lambda parsed: parsed.rejected,
)
# Loading a single ledger validates only that ledger's sections, so each has its own quarantine table.
REJECTED_TRADE_LINES = replace(REJECTED_LINES, name="rejected_trade_lines")
REJECTED_CASH_LINES = replace(REJECTED_LINES, name="rejected_cash_lines")


def load_ledgers(
    parsed: ParsedStatements,
    statements: DataFrame,
    output_dir: str,
    *ledgers: LedgerTable,
) -> list[Table]:
    """Write the parsed ``statements`` to ``ledgers``, replacing any existing rows for those statements."""
    spark = statements.sparkSession
    source = parsed.staged() if len(ledgers) > 1 else parsed
    return run_concurrently(
        spark,
        *(
            partial(
                ledger.open(spark, output_dir).replace, ledger.rows(source), statements
            )
            for ledger in ledgers
        ),
    )


class RecordStore:
    """Section records, partitioned so that a single section can be read on its own.

    Each ledger section has its own partition. All other sections share one, because their names are free text.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._table = Table(
            spark, f"{output_dir}/section_records", partition_by=["shelf"]
        )

    def write(self, text: StatementText) -> RecordStore:
        """Overwrite the table with the records of ``text``."""
        self._table.replace_all(
            text.records().selectExpr("*", f"{_section_partition('section')} AS shelf")
        )
        return self

    def read(self, section: str | None = None) -> DataFrame:
        """Read the records, optionally filtered to one ``section``."""
        records = self._table.read()
        if section is not None:
            records = records.filter(
                f"shelf = {_section_partition(literal(section))} AND section = {literal(section)}"
            )
        return records.drop("shelf")


def load_bulletins(bulletins: DataFrame, output_dir: str) -> DataFrame:
    """Write the bulletins' quotes, quarantine their invalid cells, and return the quotes."""
    spark = bulletins.sparkSession
    parsed = parse_bulletins(bulletins)
    quotes_table, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/quotes", QUOTE_KEY).replace_all(
            parsed.quotes
        ),
        lambda: Table(spark, f"{output_dir}/bad_rate_cells", QUOTE_KEY).replace_all(
            parsed.bad_cells
        ),
    )
    return quotes_table.read()


def quarantine(invalid_df: DataFrame, output_dir: str, table_name: str) -> None:
    """Overwrite the quarantine table ``table_name`` with the deduplicated invalid feed rows."""
    Table(invalid_df.sparkSession, f"{output_dir}/{table_name}").replace_all(
        invalid_df.distinct()
    )


def _section_partition(section: str) -> str:
    return f"if({is_one_of(section, LEDGER_SECTIONS)}, {section}, '{_OTHER_SECTIONS}')"
