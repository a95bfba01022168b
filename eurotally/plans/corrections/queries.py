"""The broker's corrections to the trade feed, and their effect on the tax form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.jobs.merges import CorrectedLedger
from eurotally.jobs.restatement import FeedFormStore
from eurotally.ledgers.corrections import build_version_history
from eurotally.plans.inputs import Inputs
from eurotally.schemas import LINE_KEY
from eurotally.session import run_concurrently
from eurotally.sources.tables import Table


def trade_correction_merge(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Merge all inserts, updates and deletes into the stored trade feed, batch by batch, and return its legs."""
    inputs = Inputs(spark, data_dir, keep_in)
    ledger = CorrectedLedger(spark, inputs.output_dir).load(inputs.table("trade_legs"))
    return ledger.merge(inputs.table("trade_corrections")).legs()


def leg_version_history(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write and return the version history of every corrected leg, with each version's validity period."""
    inputs = Inputs(spark, data_dir, keep_in)
    history_df = build_version_history(
        inputs.table("trade_legs"), inputs.table("trade_corrections")
    )
    return (
        Table(spark, f"{inputs.output_dir}/leg_history", LINE_KEY)
        .replace_all(history_df)
        .read()
    )


def tax_form_restatement(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Return each tax form line of the corrected statements, before and after their corrections."""
    inputs = Inputs(spark, data_dir, keep_in)
    form_store = FeedFormStore(
        inputs.table("trade_legs"),
        inputs.table("cash_entries"),
        inputs.rates,
        inputs.output_dir,
    )
    _, corrected = run_concurrently(
        spark,
        form_store.store_all,
        lambda: form_store.recompute(inputs.table("trade_corrections")),
    )
    return form_store.restate(corrected)
