"""Queries that process uploaded statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.audits.uploads import validate_uploads, diff_uploads
from eurotally.jobs.export import export_reports, read_exported_reports
from eurotally.jobs.loads import CASH_LEDGER, REJECTED_LINES, TRADE_LEDGER, load_ledgers
from eurotally.jobs.merges import StatementStore
from eurotally.jobs.recovery import recover_statements
from eurotally.jobs.tax_run import run_tax_year
from eurotally.ledgers.localized import HAS_KNOWN_CATEGORY, parse_localized
from eurotally.ledgers.sections import StatementText, with_cells
from eurotally.operators.grouping import union_by_name
from eurotally.operators.lookup import KeySet
from eurotally.plans.inputs import Inputs
from eurotally.schemas import LINE_KEY
from eurotally.session import run_concurrently
from eurotally.sources.scratch import checkpoint
from eurotally.sources.statement_folder import (
    StatementFolder,
    split_files_into_lines,
    get_latest_uploads,
)
from eurotally.sources.tables import Table
from eurotally.vocabulary import TRADES


def annual_tax_run(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Run the main job: build all ledgers, reports and tax forms from the upload folder; return one row per statement."""
    inputs = Inputs(spark, data_dir, keep_in)
    return run_tax_year(
        spark, inputs.upload_dir, inputs.table("fx_rates"), inputs.output_dir
    )


def report_export(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Build four reports from the upload folder, export them as CSV and read them back."""
    inputs = Inputs(spark, data_dir, keep_in)
    export_reports(
        spark, inputs.upload_dir, inputs.table("fx_rates"), inputs.output_dir
    )
    return read_exported_reports(spark, inputs.output_dir)


def statement_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of CSV files with varying column counts as numbered lines split into cells."""
    lines = StatementFolder(spark, Inputs(spark, data_dir).upload_dir).lines()
    return with_cells(lines.select("file_id", "line_no", "statement_id", "line_text"))


def upload_acceptance(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Return the validation status of each uploaded file and write the rejected uploads to a table."""
    inputs = Inputs(spark, data_dir, keep_in)
    folder = StatementFolder(spark, inputs.upload_dir)
    validation_results = checkpoint(validate_uploads(folder.uploads(), folder.lines()))
    Table(spark, f"{inputs.output_dir}/refused_uploads", ["file_id"]).replace_all(
        validation_results.filter("status != 'accepted'")
    )
    return validation_results


def statement_store_upsert(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Upsert all uploads into the statement store in batches and return the stored lines."""
    inputs = Inputs(spark, data_dir, keep_in)
    return (
        StatementStore(spark, inputs.output_dir)
        .apply_in_batches(inputs.table("statement_files"))
        .lines()
    )


def upload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed lines of each re-upload."""
    return diff_uploads(Inputs(spark, data_dir).table("statement_files"))


def localized_statement_import(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Import entries from all statement text and the latest uploads, regardless of language, delimiter and formats.

    Load them into the trade and cash ledgers and return the union of both. An upload replaces any
    text lines of the same statement. ``known_category`` is false for trades whose asset category
    the import doesn't recognize.
    """
    inputs = Inputs(spark, data_dir, keep_in)
    files = inputs.table("statement_files")
    lines = union_by_name(
        _get_latest_upload_lines(files),
        KeySet(files, ["statement_id"]).omit(inputs.table("statement_lines")),
    )
    statements = union_by_name(inputs.text.statements(), files.select("statement_id"))
    parsed = parse_localized(StatementText(lines), inputs.rates)
    trade_ledger, cash_ledger, _ = load_ledgers(
        parsed, statements, inputs.output_dir, TRADE_LEDGER, CASH_LEDGER, REJECTED_LINES
    )
    common_columns = [*LINE_KEY, "currency", "symbol", "asset"]
    return union_by_name(
        cash_ledger.read().selectExpr(
            *common_columns, "section", "cash_date AS booked_on", "amount", "amount_eur"
        ),
        trade_ledger.read().selectExpr(
            *common_columns,
            f"'{TRADES}' AS section",
            "date(trade_ts) AS booked_on",
            "realized_pl AS amount",
            "pl_eur AS amount_eur",
            "quantity",
            "price",
            "fee",
            f"{HAS_KNOWN_CATEGORY} AS known_category",
        ),
    )


def rejected_statement_recovery(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Reparse rejected lines from statement text and the latest uploads with additional formats to recover tax forms."""
    inputs = Inputs(spark, data_dir, keep_in)
    rates = inputs.rates
    output_dir = inputs.output_dir
    upload_text = StatementText(
        _get_latest_upload_lines(inputs.table("statement_files")), has_repeats=False
    )

    def recover_channel(channel: str, text: StatementText) -> DataFrame:
        return recover_statements(text, rates, f"{output_dir}/{channel}").selectExpr(
            f"'{channel}' AS channel", "*"
        )

    return union_by_name(
        *run_concurrently(
            spark,
            lambda: recover_channel("lines", inputs.text),
            lambda: recover_channel("upload", upload_text),
        )
    )


def _get_latest_upload_lines(files: DataFrame) -> DataFrame:
    return split_files_into_lines(
        files.join(get_latest_uploads(files), "file_id", "left_semi")
    )
