"""Export four summary reports as spreadsheet-compatible CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.reading import STRICT, Reading
from eurotally.operators.grouping import sort_for_report, union_by_name
from eurotally.reports.income import PAYOUT_KEYS, aggregate_payouts_by_country
from eurotally.reports.profit_loss import (
    aggregate_pl_by_asset,
    aggregate_pl_by_currency_asset,
)
from eurotally.schemas import MONEY_SUM
from eurotally.sources.csv_set import CsvSet
from eurotally.sources.statement_folder import StatementFolder
from eurotally.vocabulary import PAYOUT_SECTIONS, TRADES

_PL_MEASURES = (
    f"realized_pl {MONEY_SUM}, pl_eur double, profit_eur double, loss_eur double"
)
_PAYOUT_MEASURES = f"amount {MONEY_SUM}, amount_eur double"

# The grouping keys and measures of each exported report.
_REPORTS = {
    "pl_detail": (("currency", "asset"), _PL_MEASURES),
    "pl_summary": (("asset",), _PL_MEASURES),
    "dividends": (PAYOUT_KEYS, _PAYOUT_MEASURES),
    "withholding": (PAYOUT_KEYS, _PAYOUT_MEASURES),
}


def export_reports(
    spark: SparkSession,
    input_dir: str,
    quotes: DataFrame,
    output_dir: str,
    formats: str = STRICT,
    multiline: bool = False,
    free_form_dates: bool = False,
) -> None:
    """Write the P/L detail, P/L summary, dividend and withholding reports for each statement's latest file.

    Each report is written to a subdirectory of ``output_dir``, and together they overwrite any previous
    export; see ``CsvSet``. There are no total rows. Rejected lines are excluded, but the rest of their
    statements are included. For ``formats``, ``multiline`` and ``free_form_dates``, see ``Reading``.
    """
    read_options = Reading(formats, multiline, free_form_dates)
    text = read_options.text(StatementFolder(spark, input_dir))
    parsed = read_options.parse(
        text, DailyRates.from_quotes(quotes), [TRADES, *PAYOUT_SECTIONS]
    ).staged()
    pl_detail = aggregate_pl_by_currency_asset(parsed.trades)
    payouts = aggregate_payouts_by_country(parsed.cash)
    reports = {
        "pl_detail": pl_detail,
        "pl_summary": aggregate_pl_by_asset(pl_detail),
        "dividends": payouts.filter("report = 'dividends'"),
        "withholding": payouts.filter("report = 'withholding'"),
    }
    _build_report_csv_set(spark, output_dir).replace(
        {
            name: sort_for_report(reports[name], *keys)
            for name, (keys, _) in _REPORTS.items()
        }
    )


def read_exported_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the four exported reports into one DataFrame, filling missing key columns with 'All'.

    Raises ``IncompleteCsvSetError`` if the export was interrupted or its part files were modified afterwards.
    """

    def to_common_schema(name: str, report_df: DataFrame) -> DataFrame:
        df = report_df.withColumnsRenamed(
            {"realized_pl": "amount", "pl_eur": "amount_eur"}
        )
        # The CSV reader turns empty strings into nulls. Keys are never null, so restore the empty strings.
        keys = (
            f"coalesce({key}, '') AS {key}" if key in df.columns else f"'All' AS {key}"
            for key in PAYOUT_KEYS
        )
        measures = (
            column
            for column in df.columns
            if column not in ("statement_id", *PAYOUT_KEYS)
        )
        return df.selectExpr("statement_id", f"'{name}' AS report", *keys, *measures)

    return union_by_name(
        *(
            to_common_schema(*report)
            for report in _build_report_csv_set(spark, output_dir).read().items()
        )
    )


def _build_report_csv_set(spark: SparkSession, output_dir: str) -> CsvSet:
    schemas = {
        name: ", ".join(
            ["statement_id bigint", *(f"{key} string" for key in keys), measures]
        )
        for name, (keys, measures) in _REPORTS.items()
    }
    return CsvSet(spark, output_dir, schemas)
