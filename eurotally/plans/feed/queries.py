"""Ledgers and reports built from the typed feed of trade legs and cash entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.jobs.loads import quarantine
from eurotally.ledgers.cash import CashLedger
from eurotally.ledgers.trades import TradeLedger
from eurotally.plans.inputs import Inputs
from eurotally.reports import (
    dividends,
    income,
    profit_loss,
    round_trips,
    tax_due,
    tax_form,
)
from eurotally.schemas import LEG_COLUMNS, LINE_KEY
from eurotally.vocabulary import OPTIONS


def trade_legs_in_eur(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Return each valid leg with its asset and P/L in EUR, and quarantine invalid legs."""
    inputs = Inputs(spark, data_dir, keep_in)
    invalid_df = TradeLedger.from_unique(
        inputs.table("trade_legs"), inputs.rates
    ).unusable()
    quarantine(invalid_df, inputs.output_dir, "unusable_legs")
    legs_df = inputs.trades(*LEG_COLUMNS).with_assets()
    return legs_df.selectExpr(
        *LINE_KEY, *LEG_COLUMNS, "asset", "rate", "pl_eur", "profit_eur", "loss_eur"
    )


def cash_entries_in_eur(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Return each valid cash entry in EUR with the security it references, and quarantine invalid entries."""
    inputs = Inputs(spark, data_dir, keep_in)
    invalid_df = CashLedger.from_unique(
        inputs.table("cash_entries"), inputs.rates
    ).unusable()
    quarantine(invalid_df, inputs.output_dir, "unusable_entries")
    return inputs.cash().described()


def derivative_leg_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each derivative leg with its EUR cash flow, running P/L, close count and round-trip number."""
    return round_trips.build_leg_ledger(
        Inputs(spark, data_dir).derivatives()
    ).selectExpr(
        *round_trips.CLASS_KEY,
        "line_no",
        "symbol",
        "cash_flow_eur",
        "running_eur",
        "is_close",
        "closes",
        "segment_id",
    )


def first_option_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each statement's first three option round trips, used as domestic option income if symbols are unusable."""
    return round_trips.summarize_leading_round_trips(
        Inputs(spark, data_dir).derivatives([OPTIONS])
    ).drop("asset_class")


def option_profit_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate realized option profit separately for EUR and non-EUR trades."""
    return profit_loss.option_profit_by_currency(Inputs(spark, data_dir).trades())


def asset_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset label that represents each class in a statement, and the P/L under additional labels."""
    return profit_loss.asset_class_labels(Inputs(spark, data_dir).trades())


def income_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each statement's income by currency and income type, with row and column totals."""
    inputs = Inputs(spark, data_dir)
    return income.income_crosstab(inputs.trades().legs(), inputs.cash_amounts())


def monthly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's monthly income and year-to-date total."""
    inputs = Inputs(spark, data_dir)
    return income.compute_monthly_income(
        inputs.trades().legs(), inputs.cash_amounts(), inputs.table("statements")
    )


def top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's top five symbols by gain and top five by loss."""
    return profit_loss.top_symbols(Inputs(spark, data_dir).trades("symbol").legs())


def book_pl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate P/L across all statements per tax year: by currency, by asset, by both and overall."""
    inputs = Inputs(spark, data_dir)
    return profit_loss.compute_book_totals(inputs.trades(), inputs.table("statements"))


def withholding_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the creditable foreign withholding tax for each dividend payment."""
    return dividends.withholding_credit(Inputs(spark, data_dir).cash())


def withholding_reclaims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute withholding tax in excess of the creditable amount, by the country it can be reclaimed from."""
    inputs = Inputs(spark, data_dir)
    return dividends.withholding_reclaims(inputs.cash(), inputs.table("instruments"))


def stock_loss_carryforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry each account's net stock losses forward by year and offset them against later gains."""
    inputs = Inputs(spark, data_dir)
    return tax_due.compute_stock_loss_carryforward(
        inputs.trades().legs(), inputs.table("statements")
    )


def flat_tax_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tax due per private account and year, after losses, allowance and withholding credit."""
    inputs = Inputs(spark, data_dir)
    legs_df = inputs.trades().legs()
    return tax_due.estimate_tax(
        legs_df, inputs.cash(), inputs.table("statements"), inputs.table("accounts")
    )


def worthless_option_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute losses from long options that expired worthless, for line 25 of the tax form."""
    return tax_form.worthless_option_losses(
        Inputs(spark, data_dir).trades("quantity", "code").legs()
    )


def dividends_by_instrument_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each statement's dividends by instrument kind: stocks, REITs and funds."""
    inputs = Inputs(spark, data_dir)
    return dividends.aggregate_by_instrument_kind(
        inputs.cash(), inputs.table("instruments")
    )


def dividends_by_current_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dividends by year and each security's current symbol, after all renames and mergers."""
    inputs = Inputs(spark, data_dir)
    return dividends.aggregate_by_current_symbol(
        inputs.cash(), inputs.table("instruments")
    )


def derivative_income_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split derivative income into option premiums, buy-backs and other P/L, which are taxed separately after 2020."""
    return tax_form.compute_derivative_income(
        Inputs(spark, data_dir).trades("quantity", "basis", "code").legs()
    )
