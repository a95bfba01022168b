"""Ledgers and tax forms built from streams of statement lines or files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.jobs.loads import REJECTED_LINES
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.sections import SECTION_KEY, StatementText
from eurotally.ledgers.statements import ParsedStatements, parse_statements
from eurotally.operators.grouping import union_by_name
from eurotally.reports.tax_form import (
    HAS_FORM,
    LINE_NAMES,
    assess_statements,
    unpivot_form_lines,
)
from eurotally.schemas import LINE_KEY, MONEY
from eurotally.sources.scratch import briefly_staged
from eurotally.sources.statement_folder import (
    UPLOAD_ORDER_COLUMNS,
    split_files_into_lines,
)
from eurotally.sources.tables import Table
from eurotally.streaming.live import LiveResult
from eurotally.vocabulary import CASH_SECTIONS, DEFAULT_RULES, TaxRules

# Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
_LOWEST_LINE_PRIORITY = ["~line_no"]

_LINE_SCHEMA = "statement_id bigint, line_no bigint, section string, line_text string"
_CASH_SCHEMA = (
    "statement_id bigint, line_no bigint, section string, currency string, cash_date date, "
    f"amount {MONEY}, amount_eur double"
)
_FORM_SCHEMA = (
    "statement_id bigint, file_id bigint, uploaded_at timestamp_ntz, status string, "
    + ", ".join(f"{line} double" for line in LINE_NAMES)
)


def live_tax_forms(
    files: DataFrame,
    rates: DailyRates,
    output_dir: str,
    rules: TaxRules = DEFAULT_RULES,
) -> LiveResult:
    """Maintain the five tax form rows of each statement's latest upload, unless it is empty or has a rejected line.

    Superseded uploads are never parsed. Rejected lines from the latest uploads are written to
    a separate table in ``output_dir``.
    """
    spark = files.sparkSession
    forms = Table(spark, f"{output_dir}/tax_forms", schema=_FORM_SCHEMA)
    rejected_lines = REJECTED_LINES.open(spark, output_dir)

    def write_batch(batch: DataFrame, tag: str) -> None:
        with briefly_staged(
            forms.newer(
                batch.selectExpr("statement_id", *UPLOAD_ORDER_COLUMNS),
                UPLOAD_ORDER_COLUMNS,
            )
        ) as uploads:
            text = StatementText(
                split_files_into_lines(batch.join(uploads, "file_id", "left_semi")),
                has_repeats=False,
            )
            with briefly_staged(
                parse_statements(text, rates).relevant_entries()
            ) as entries:
                parsed = ParsedStatements(entries, is_staged=True)
                rejected_lines.replace(parsed.rejected, keys=uploads, tag=tag)
                # Write forms last so that these uploads still count as newer after a failure between the writes.
                forms.replace(
                    assess_statements(parsed, rules, uploads).join(
                        uploads, "statement_id"
                    ),
                    tag=tag,
                )

    def read_forms() -> DataFrame:
        return unpivot_form_lines(forms.read().filter(HAS_FORM), "file_id").select(
            "statement_id", "name", "file_id", "value"
        )

    return LiveResult(files, write_batch, read_forms, output_dir)


def live_cash_ledger(
    lines: DataFrame, rates: DailyRates, output_dir: str
) -> LiveResult:
    """Maintain the typed cash ledger from lines that may be late, duplicated, or arrive before their header.

    The lowest-numbered line seen in a section is treated as its header and used to parse new lines.
    The section's stored lines are reparsed only when a lower-numbered line arrives.
    """
    spark = lines.sparkSession
    stored_lines = Table(
        spark, f"{output_dir}/cash_lines", [*SECTION_KEY, "line_no"], _LINE_SCHEMA
    )
    headers = Table(spark, f"{output_dir}/headers", SECTION_KEY, _LINE_SCHEMA)
    ledger = Table(spark, f"{output_dir}/cash_ledger", LINE_KEY, _CASH_SCHEMA)
    cash_lines = (
        StatementText(lines, has_repeats=False).sectioned(CASH_SECTIONS).drop("text")
    )

    def write_batch(batch: DataFrame, tag: str) -> None:
        with (
            briefly_staged(batch.distinct()) as new_lines,
            briefly_staged(
                headers.newer(new_lines, _LOWEST_LINE_PRIORITY)
            ) as new_headers,
        ):
            lines_to_reparse = stored_lines.read(new_headers.select(*SECTION_KEY))
            existing_lines = (
                union_by_name(lines_to_reparse, headers.read(new_lines))
                .distinct()
                .join(new_lines, list(LINE_KEY), "left_anti")
            )
            text = StatementText(
                union_by_name(new_lines, existing_lines), has_repeats=False
            )
            ledger.replace(
                parse_statements(text, rates, CASH_SECTIONS).cash.entries(),
                keys=lines_to_reparse,
                tag=tag,
            )
            stored_lines.replace(new_lines, tag=tag)
            # Write headers last so that the same sections are reparsed after a failure between the writes.
            headers.replace(new_headers, tag=tag)

    return LiveResult(cash_lines, write_batch, ledger.read, output_dir)
