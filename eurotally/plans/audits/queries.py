"""Data quality checks of the statements' internal consistency and of the assumptions the reports make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.audits import (
    bookings,
    completeness,
    derivatives,
    printed_totals,
    rejections,
    structure,
)
from eurotally.plans.inputs import Inputs
from eurotally.reports.accounts import find_filing_gaps
from eurotally.reports.round_trips import DERIVATIVE_COLUMNS, get_derivative_legs


def statement_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of columns needed to read each ragged statement."""
    return structure.statement_width(Inputs(spark, data_dir).table("statement_lines"))


def section_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the populated columns of each statement section."""
    return structure.profile_columns(Inputs(spark, data_dir).text)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect headers that differ from the first header of their section."""
    return structure.detect_header_drift(Inputs(spark, data_dir).text)


def line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each statement's lines by outcome: booked, rejected, or skipped (with the reason)."""
    inputs = Inputs(spark, data_dir)
    return completeness.count_lines_by_outcome(inputs.text, inputs.rates)


def rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid cell in the rejected lines, with its field, raw text and rejection cause."""
    inputs = Inputs(spark, data_dir)
    return rejections.find_invalid_cells(inputs.text, inputs.rates)


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statements excluded from the tax form per rejection cause, and those for which it is the only cause."""
    return rejections.summarize_rejection_causes(rejected_cells(spark, data_dir))


def cash_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the printed currency totals of the cash sections with the lines above them."""
    return printed_totals.reconcile_cash_totals(Inputs(spark, data_dir).text)


def trade_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the printed subtotals and totals of realized P/L with the legs they cover."""
    return printed_totals.reconcile_trade_totals(Inputs(spark, data_dir).text)


def pl_method_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the broker's realized derivative P/L with the P/L computed from cash flows."""
    return derivatives.reconcile_pl_methods(Inputs(spark, data_dir).derivatives())


def contract_multiplier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose actual multiplier differs from the one assumed for round trips, with the error in EUR."""
    legs_df = Inputs(spark, data_dir).trades(*DERIVATIVE_COLUMNS, "basis").legs()
    return derivatives.find_multiplier_mismatches(get_derivative_legs(legs_df))


def open_derivative_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the futures, options and CFDs that are still open at the end of their statement."""
    return derivatives.find_open_positions(Inputs(spark, data_dir).table("trade_legs"))


def unsupported_option_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long or overlapping option positions; only single short puts and calls are supported."""
    return derivatives.find_unsupported_option_positions(
        Inputs(spark, data_dir).table("trade_legs")
    )


def unsound_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find round trips with mixed symbols, residual quantity, no closing leg, or out-of-order timestamps."""
    return derivatives.unsound_round_trips(Inputs(spark, data_dir).derivatives())


def domestic_option_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile domestic option income as classified by symbol pattern and by the underlying's issuer country."""
    inputs = Inputs(spark, data_dir)
    return derivatives.domestic_option_check(
        inputs.trades(*DERIVATIVE_COLUMNS).legs(), inputs.table("instruments")
    )


def cash_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each dividend reversal or tax refund to the booking it cancels."""
    return bookings.match_reversals(Inputs(spark, data_dir).table("cash_entries"))


def double_booked_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate legs booked under different line numbers, with the P/L they may overstate."""
    return bookings.find_duplicate_legs(Inputs(spark, data_dir).table("trade_legs"))


def account_filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years for which an account has no statement, or more than one."""
    return find_filing_gaps(Inputs(spark, data_dir).table("statements"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of legs for manual review, with probability proportional to the size of their P/L."""
    return bookings.draw_audit_sample(Inputs(spark, data_dir).trades().legs())
