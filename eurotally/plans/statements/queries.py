"""Queries that build ledgers, reports and tax forms from statement text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.jobs.evidence import read_evidence, write_evidence
from eurotally.jobs.loads import (
    CASH_LEDGER,
    REJECTED_CASH_LINES,
    REJECTED_LINES,
    REJECTED_TRADE_LINES,
    TRADE_LEDGER,
    RecordStore,
    load_ledgers,
)
from eurotally.jobs.scenarios import run_scenarios
from eurotally.jobs.tax_run import write_report, write_tax_forms
from eurotally.plans.inputs import Inputs
from eurotally.reports import profit_loss
from eurotally.reports.accounts import resolve_account_roots, consolidate_forms
from eurotally.reports.bundle import StatementReports
from eurotally.reports.tax_form import HAS_FORM, TERM_COLUMNS, find_form_omissions
from eurotally.session import run_concurrently
from eurotally.vocabulary import (
    CASH_SECTIONS,
    DIVIDENDS,
    INTEREST,
    PAYOUT_SECTIONS,
    TRADES,
    TaxRules,
)

SCENARIOS = {
    "standard": TaxRules(),
    "resized": TaxRules().with_multipliers(futures=5, options=10, cfd=0.5),
    "custom": TaxRules(
        include_cfd=True, domestic_symbols=("SAP", "ZUV")
    ).with_multipliers(futures=20, options=50),
}


def section_records(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Store records by section and return them with the field names from their section header."""
    inputs = Inputs(spark, data_dir, keep_in)
    return RecordStore(spark, inputs.output_dir).write(inputs.text).read()


def trade_ledger_load(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Store and return the typed trade ledger with P&L in EUR, quarantining rejected lines."""
    inputs = Inputs(spark, data_dir, keep_in)
    parsed = inputs.parsed([TRADES])
    ledger, _ = load_ledgers(
        parsed,
        inputs.text.statements(),
        inputs.output_dir,
        TRADE_LEDGER,
        REJECTED_TRADE_LINES,
    )
    return ledger.read()


def cash_ledger_load(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Store and return the typed ledger of dividends, withholding tax and interest, quarantining rejected lines."""
    inputs = Inputs(spark, data_dir, keep_in)
    parsed = inputs.parsed(CASH_SECTIONS)
    ledger, _ = load_ledgers(
        parsed,
        inputs.text.statements(),
        inputs.output_dir,
        CASH_LEDGER,
        REJECTED_CASH_LINES,
    )
    return ledger.read()


def rejected_lines(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Store and return the quarantine table of rejected lines and their rejection reasons."""
    inputs = Inputs(spark, data_dir, keep_in)
    (quarantine,) = load_ledgers(
        inputs.parsed(), inputs.text.statements(), inputs.output_dir, REJECTED_LINES
    )
    return quarantine.read()


def trade_report(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Report realized P&L by currency and asset, and by asset alone, with totals; also write rejected lines."""
    inputs = Inputs(spark, data_dir, keep_in)
    return write_report(
        inputs.parsed([TRADES]),
        StatementReports.profit_and_loss,
        inputs.output_dir,
        "trade_report",
    )


def dividend_report(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Report dividends and withholding tax by currency, asset and issuer country, with totals; also write rejected lines."""
    inputs = Inputs(spark, data_dir, keep_in)
    return write_report(
        inputs.parsed(PAYOUT_SECTIONS),
        StatementReports.payouts,
        inputs.output_dir,
        "dividend_report",
    )


def interest_report(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Report interest received and paid per currency, with totals; also write rejected lines."""
    inputs = Inputs(spark, data_dir, keep_in)
    return write_report(
        inputs.parsed([INTEREST]),
        StatementReports.interest,
        inputs.output_dir,
        "interest_report",
    )


def round_trip_report(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Report the EUR P&L of each futures, options and CFD round trip; also write rejected lines."""
    inputs = Inputs(spark, data_dir, keep_in)
    return write_report(
        inputs.parsed([TRADES]),
        StatementReports.round_trips,
        inputs.output_dir,
        "round_trip_report",
    )


def round_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of winning and losing round trips per derivative class."""
    return StatementReports(
        Inputs(spark, data_dir).parsed([TRADES])
    ).round_trip_totals()


def fx_effect_report(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Report the FX effect on cost basis per asset and currency, with totals; also write rejected lines."""
    inputs = Inputs(spark, data_dir, keep_in)
    return write_report(
        inputs.parsed([TRADES]),
        StatementReports.fx_effect,
        inputs.output_dir,
        "fx_effect_report",
    )


def tax_form_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component amounts of each statement's tax form."""
    assessment = StatementReports(Inputs(spark, data_dir).parsed()).assessment()
    return assessment.filter(HAS_FORM).selectExpr("statement_id", *TERM_COLUMNS)


def statement_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's tax form eligibility, row counts and, if eligible, the five form lines as columns."""
    inputs = Inputs(spark, data_dir)
    return (
        StatementReports(inputs.parsed())
        .assessment(inputs.text.statements())
        .drop(*TERM_COLUMNS)
    )


def tax_form_omissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts omitted from the five tax form lines, such as futures profit, which must be declared manually."""
    parsed = Inputs(spark, data_dir).parsed([TRADES, DIVIDENDS]).staged()
    return find_form_omissions(parsed.trades, parsed.cash)


def tax_form(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Store and return the five tax form lines of each valid statement, excluding CFD trades."""
    inputs = Inputs(spark, data_dir, keep_in)
    return write_tax_forms(inputs.text, inputs.table("fx_rates"), inputs.output_dir)


def tax_form_with_cfd(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Store and return the five tax form lines of each valid statement, including CFD profit, loss and dividends."""
    inputs = Inputs(spark, data_dir, keep_in)
    return write_tax_forms(
        inputs.text,
        inputs.table("fx_rates"),
        inputs.output_dir,
        TaxRules(include_cfd=True),
    )


def tax_form_evidence(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Reconcile each tax form value with its source lines, write them as one evidence set and read them back."""
    inputs = Inputs(spark, data_dir, keep_in)
    write_evidence(inputs.text, inputs.rates, f"{inputs.output_dir}/evidence")
    return read_evidence(spark, f"{inputs.output_dir}/evidence")["schedules"]


def consolidated_tax_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tax forms of all accounts by root account and tax year."""
    inputs = Inputs(spark, data_dir)
    forms, account_roots = run_concurrently(
        spark,
        lambda: StatementReports(inputs.parsed()).tax_form(),
        lambda: resolve_account_roots(inputs.table("accounts")),
    )
    return consolidate_forms(forms, inputs.table("statements"), account_roots)


def tax_rule_scenarios(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Compute each valid statement's round-trip totals and tax form under three sets of multipliers and rules."""
    inputs = Inputs(spark, data_dir, keep_in)
    return run_scenarios(inputs.parsed(), SCENARIOS, inputs.output_dir)


def category_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the remarks that follow hyphens in asset categories, such as custody notes, with the P&L for each."""
    return profit_loss.category_remarks(Inputs(spark, data_dir).parsed([TRADES]).trades)
