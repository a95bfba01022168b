"""Statistics and models over all statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.jobs import training
from eurotally.models.anomalies import (
    SIGNAL_COLUMNS,
    build_review_queue,
    compute_statement_signals,
)
from eurotally.plans.inputs import Inputs
from eurotally.reports import activity


def pl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of realized P/L per leg, by year and category."""
    return activity.estimate_pl_quantiles(Inputs(spark, data_dir).trades().legs())


def active_statement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active statements and traded symbols, per month and per year."""
    return activity.estimate_active_counts(Inputs(spark, data_dir).table("trade_legs"))


def heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter symbols, which account for at least one percent of a year's legs."""
    return activity.heavy_symbols(Inputs(spark, data_dir).table("trade_legs"))


def fee_model(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Compare each leg's fee with the learned fee schedule, to impute missing fees and detect overcharges."""
    inputs = Inputs(spark, data_dir, keep_in)
    return training.score_fees(
        inputs.trades("quantity", "price", "fee").legs(), inputs.output_dir
    )


def withholding_model(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Compare each security's dividend withholding rate with the expected rate, to find missing or excessive tax."""
    inputs = Inputs(spark, data_dir, keep_in)
    return training.score_withholding(inputs.cash(), inputs.output_dir)


def asset_category_model(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Return each leg's actual and predicted category, so that uncategorized legs can still be reported."""
    inputs = Inputs(spark, data_dir, keep_in)
    return training.score_categories(inputs.table("trade_legs"), inputs.output_dir)


def trading_style_clusters(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Assign statements to five clusters by asset class mix, to route each to the right specialist."""
    inputs = Inputs(spark, data_dir, keep_in)
    return training.cluster_statements(inputs.table("trade_legs"), inputs.output_dir)


def statement_anomaly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tax year's statements by how anomalous their P/L, fees, tax and corrections are among peers."""
    inputs = Inputs(spark, data_dir)
    legs_df = inputs.trades(*SIGNAL_COLUMNS).legs()
    signals_df = compute_statement_signals(
        legs_df, inputs.cash_amounts(), inputs.table("trade_corrections")
    )
    return build_review_queue(
        signals_df, inputs.table("statements"), inputs.table("accounts")
    )
