"""Annual tax job: parse statements and write ledgers, reports and tax forms."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eurotally.jobs.loads import CASH_LEDGER, REJECTED_LINES, TRADE_LEDGER, LedgerTable
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.reading import STRICT, Reading
from eurotally.ledgers.sections import StatementText
from eurotally.ledgers.statements import ParsedStatements, parse_statements
from eurotally.reports.bundle import StatementReports
from eurotally.reports.round_trips import with_class_totals
from eurotally.reports.tax_form import (
    HAS_FORM,
    LINE_NAMES,
    ROW_COUNT_COLUMNS,
    assess_statements,
    unpivot_form_lines,
    left_off,
)
from eurotally.schemas import LINE_KEY
from eurotally.session import run_concurrently
from eurotally.sources.scratch import stage_to_parquet
from eurotally.sources.statement_folder import StatementFolder, get_latest_uploads
from eurotally.sources.tables import Table
from eurotally.vocabulary import DEFAULT_RULES, TaxRules


def run_tax_year(
    spark: SparkSession,
    input_dir: str,
    quotes: DataFrame,
    output_dir: str,
    include_cfd: bool = False,
    run_id: str | None = None,
    rules: TaxRules = DEFAULT_RULES,
    formats: str = STRICT,
    multiline: bool = False,
    free_form_dates: bool = False,
) -> DataFrame:
    """Build ledgers, reports and a tax form from each statement's latest file in ``input_dir``.

    Each output is a table in ``output_dir`` that overwrites the previous run's. An interrupted run
    resumes when restarted with the same ``run_id`` and options: completed tables, including the
    parsed statements, are not recomputed. For new input, pass a new ``run_id`` or omit it.

    ``rules`` apply to both the round trips and the tax form; ``include_cfd`` enables the CFD rule.
    For ``formats``, ``multiline`` and ``free_form_dates``, see ``Reading``.

    Returns one row per statement with its upload, status, row counts and five form lines.
    """
    rules = replace(rules, include_cfd=include_cfd or rules.include_cfd)
    reader = Reading(formats, multiline, free_form_dates)
    writer = _RunOutputWriter(
        spark, output_dir, run_id and f"{run_id}: {reader}, {rules}"
    )
    folder = StatementFolder(spark, input_dir)
    uploads = writer.write(
        "latest_uploads", lambda: get_latest_uploads(folder.uploads())
    )

    def parse_uploads() -> DataFrame:
        return reader.parse(
            reader.text(folder, uploads), DailyRates.from_quotes(quotes)
        ).relevant_entries()

    parsed = ParsedStatements(
        writer.write("parsed_statements", parse_uploads, partition_by=["section"]),
        is_staged=True,
    )
    reports = StatementReports(parsed, rules)
    assessment, *_ = run_concurrently(
        spark,
        lambda: _write_round_trips_and_forms(writer, reports.staged(), uploads),
        *(
            partial(writer.write_ledger, ledger, parsed)
            for ledger in (TRADE_LEDGER, CASH_LEDGER, REJECTED_LINES)
        ),
        lambda: writer.write("profit_and_loss", reports.profit_and_loss),
        lambda: _write_payouts(writer, stage_to_parquet(reports.payouts(), "payouts")),
        lambda: writer.write("interest", reports.interest),
        lambda: writer.write("fx_effect", reports.fx_effect),
    )
    return assessment.join(uploads, "statement_id").selectExpr(
        "statement_id", "file_id", "status", *ROW_COUNT_COLUMNS, *LINE_NAMES
    )


def write_tax_forms(
    text: StatementText,
    quotes: DataFrame,
    output_dir: str,
    rules: TaxRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the tax forms, rejected lines and excluded statements for ``text``, and return the forms."""
    parsed = parse_statements(text, DailyRates.from_quotes(quotes)).staged()
    return _write_forms_and_rejects(parsed, text.statements(), output_dir, rules)


def import_free_form_dates(
    text: StatementText,
    rates: DailyRates,
    output_dir: str,
    rules: TaxRules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``write_tax_forms``, but also accept dates with month names, fractional seconds or no seconds.

    Returns each booked entry's raw ``date_text``, parsed ``booked_ts`` and ``amount_eur``.
    """
    parsed = (
        Reading(free_form_dates=True)
        .parse(text, rates, carried=["booked_at AS date_text"])
        .staged()
    )
    _write_forms_and_rejects(parsed, text.statements(), output_dir, rules)
    return parsed.entries.filter("verdict = 'booked'").selectExpr(
        *LINE_KEY,
        "section",
        "date_text",
        "booked_at AS booked_ts",
        "amount / rate AS amount_eur",
    )


def write_report(
    parsed: ParsedStatements,
    build_report: Callable[[StatementReports], DataFrame],
    output_dir: str,
    name: str,
) -> DataFrame:
    """Write a report to table ``name`` and return it. Rejected lines are written to ``<name>_rejected_lines``."""
    writer = _RunOutputWriter(parsed.entries.sparkSession, output_dir)
    reports = StatementReports(parsed.staged())
    report, _ = run_concurrently(
        writer.spark,
        lambda: writer.write(name, lambda: build_report(reports)),
        lambda: writer.write(
            f"{name}_{REJECTED_LINES.name}", reports.rejected, REJECTED_LINES.schema
        ),
    )
    return report


class _RunOutputWriter:
    """Writer for a run's output tables. Tables the run has already completed are read instead of recomputed."""

    def __init__(
        self, spark: SparkSession, folder: str, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.written: dict[str, DataFrame] = {}
        self._folder = folder
        self._run_id = run_id

    def write(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        schema: str | None = None,
        *,
        in_key_order: bool = False,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        table = Table(
            self.spark,
            f"{self._folder}/{name}",
            schema=schema,
            partition_by=partition_by,
        )
        if not table.is_at(self._run_id):
            table.replace_all(build_df(), self._run_id, in_key_order=in_key_order)
        self.written[name] = table.read()
        return self.written[name]

    def write_ledger(self, ledger: LedgerTable, parsed: ParsedStatements) -> DataFrame:
        return self.write(
            ledger.name, partial(ledger.rows, parsed), ledger.schema, in_key_order=True
        )


def _write_forms_and_rejects(
    parsed: ParsedStatements, statements: DataFrame, output_dir: str, rules: TaxRules
) -> DataFrame:
    writer = _RunOutputWriter(statements.sparkSession, output_dir)
    run_concurrently(
        writer.spark,
        lambda: _write_forms(
            writer, lambda: assess_statements(parsed, rules, statements)
        ),
        lambda: writer.write_ledger(REJECTED_LINES, parsed),
    )
    return writer.written["tax_form"]


def _write_payouts(writer: _RunOutputWriter, payouts: DataFrame) -> None:
    for report_name in ("dividends", "withholding"):
        writer.write(
            report_name,
            partial(payouts.filter(payouts.report == report_name).drop, "report"),
        )


def _write_round_trips_and_forms(
    writer: _RunOutputWriter, reports: StatementReports, statements: DataFrame
) -> DataFrame:
    assessment, *_ = run_concurrently(
        writer.spark,
        lambda: _write_forms(writer, lambda: reports.assessment(statements)),
        lambda: writer.write(
            "round_trips", lambda: with_class_totals(reports.round_trips())
        ),
        lambda: writer.write("round_trip_totals", reports.round_trip_totals),
    )
    return assessment


def _write_forms(
    writer: _RunOutputWriter, build_assessment: Callable[[], DataFrame]
) -> DataFrame:
    assessment = writer.write("assessment", build_assessment)
    run_concurrently(
        writer.spark,
        lambda: writer.write(
            "tax_form", lambda: unpivot_form_lines(assessment.filter(HAS_FORM))
        ),
        lambda: writer.write("left_off", lambda: left_off(assessment)),
    )
    return assessment
