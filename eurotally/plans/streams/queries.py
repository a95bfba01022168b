"""Streaming queries. Each processes all available input and returns the output stored so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.plans.inputs import Inputs
from eurotally.streaming.positions import live_positions
from eurotally.streaming.round_trips import live_round_trips
from eurotally.streaming.statements import live_cash_ledger, live_tax_forms
from eurotally.streaming.totals import (
    live_cash_by_week,
    live_trade_pl,
    live_withholding_matches,
)


def stream_upload_tax_forms(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Update each statement's tax form as uploads and re-uploads arrive."""
    inputs = Inputs(spark, data_dir, keep_in)
    return live_tax_forms(
        inputs.stream("statement_files"), inputs.rates, inputs.output_dir
    ).catch_up()


def stream_cash_line_ingest(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Build the typed cash ledger, handling late lines, duplicates and lines that arrive before their header."""
    inputs = Inputs(spark, data_dir, keep_in)
    return live_cash_ledger(
        inputs.stream("statement_lines"), inputs.rates, inputs.output_dir
    ).catch_up()


def stream_trade_pl(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Update each statement's realized P&L as trade legs arrive."""
    inputs = Inputs(spark, data_dir, keep_in)
    return live_trade_pl(
        inputs.stream("trade_legs"), inputs.rates, inputs.output_dir
    ).catch_up()


def stream_cash_by_week(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Aggregate dividends, withholding tax and interest by booking week, including late-arriving entries."""
    inputs = Inputs(spark, data_dir, keep_in)
    return live_cash_by_week(
        inputs.stream("cash_entries"), inputs.rates, inputs.output_dir
    ).catch_up()


def stream_round_trips(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Emit derivative round trips as they close and revise them when earlier legs arrive late."""
    inputs = Inputs(spark, data_dir, keep_in)
    return live_round_trips(
        inputs.stream("trade_legs"), inputs.rates, inputs.output_dir
    ).catch_up()


def stream_withholding_match(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Match dividends to withholding tax booked in the following ten days, keeping unmatched dividends."""
    inputs = Inputs(spark, data_dir, keep_in)
    return live_withholding_matches(
        inputs.stream("cash_entries"), inputs.output_dir
    ).catch_up()


def stream_corrected_positions(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Update each statement's open positions as trade legs and their corrections arrive."""
    inputs = Inputs(spark, data_dir, keep_in)
    return live_positions(
        inputs.stream("trade_legs"),
        inputs.stream("trade_corrections"),
        inputs.output_dir,
    ).catch_up()
