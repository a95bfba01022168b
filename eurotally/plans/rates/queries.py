"""Queries for exchange rate interpolation, revisions and their impact on results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.audits import conversion
from eurotally.jobs.loads import (
    CASH_LEDGER,
    REJECTED_LINES,
    TRADE_LEDGER,
    load_bulletins,
    load_ledgers,
)
from eurotally.jobs.merges import RateStore
from eurotally.jobs.refresh import refresh_ledgers
from eurotally.ledgers.rates import (
    DailyRates,
    interpolate_daily_rates,
    apply_rate_revisions,
    filter_valid_quotes,
)
from eurotally.ledgers.statements import parse_statements
from eurotally.plans.inputs import Inputs
from eurotally.sources.scratch import checkpoint


def fx_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate per currency and calendar day, used for all conversions to EUR."""
    return interpolate_daily_rates(
        filter_valid_quotes(Inputs(spark, data_dir).table("fx_rates"))
    ).drop("last_quote")


def fx_bulletin_load(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Store and return the valid quotes from the rate bulletins, quarantining invalid cells."""
    inputs = Inputs(spark, data_dir, keep_in)
    return load_bulletins(inputs.table("fx_bulletins"), inputs.output_dir)


def fx_rate_upsert(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Upsert the bulletins into the stored rate table and return it with each row's change type."""
    inputs = Inputs(spark, data_dir, keep_in)
    rates = inputs.table("fx_rates")
    return (
        RateStore(spark, inputs.output_dir)
        .load(rates)
        .merge(inputs.table("fx_bulletins"))
        .changes_since(rates)
    )


def fx_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows with a quoted, filled or missing rate."""
    inputs = Inputs(spark, data_dir)
    return conversion.rate_coverage(
        inputs.table("trade_legs"), inputs.table("cash_entries"), inputs.rates
    )


def fx_fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the error of filled rates per currency and year."""
    return conversion.fill_accuracy(
        filter_valid_quotes(Inputs(spark, data_dir).table("fx_rates"))
    )


def rate_method_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each statement's EUR income using daily rates, last quotes and monthly averages."""
    inputs = Inputs(spark, data_dir)
    return conversion.compare_conversion_methods(
        inputs.trades().legs(), inputs.cash_amounts(), inputs.rates
    )


def rate_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the statements whose EUR trading P&L changes with the bulletins' new and revised rates."""
    inputs = Inputs(spark, data_dir)
    revised_quotes = checkpoint(
        apply_rate_revisions(inputs.table("fx_rates"), inputs.table("fx_bulletins"))
    )
    return conversion.revision_impact(
        inputs.table("trade_legs"), inputs.rates, DailyRates.from_quotes(revised_quotes)
    )


def ledger_refresh(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Load the ledgers from statement text, refresh them with the bulletins' rates and return the changes."""
    inputs = Inputs(spark, data_dir, keep_in)
    statements = inputs.text.statements()
    load_ledgers(
        inputs.parsed(),
        statements,
        inputs.output_dir,
        TRADE_LEDGER,
        CASH_LEDGER,
        REJECTED_LINES,
    )
    revised_rates = DailyRates.from_quotes(
        checkpoint(
            apply_rate_revisions(inputs.table("fx_rates"), inputs.table("fx_bulletins"))
        )
    )
    return refresh_ledgers(
        parse_statements(inputs.text, revised_rates), statements, inputs.output_dir
    )
