"""Running totals of the typed feeds, kept in Spark's state store. Each micro-batch upserts the changed totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_gains, sum_losses, sum_net, to_wide_decimal
from eurotally.functions.securities import extract_symbol
from eurotally.ledgers.cash import IS_DIVIDEND, IS_WITHHOLDING, CashLedger
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.trades import TradeLedger
from eurotally.operators.grouping import summarize
from eurotally.operators.skew import deduplicate_within_batches
from eurotally.schemas import LINE_KEY
from eurotally.sources.scratch import briefly_staged
from eurotally.sources.tables import Table
from eurotally.streaming.live import LiveResult


def live_trade_pl(feed: DataFrame, rates: DailyRates, output_dir: str) -> LiveResult:
    """Maintain realized profit and loss per statement, currency and category."""
    key = ["statement_id", "currency", "asset_category"]
    legs = _deduplicate_lines(
        TradeLedger.from_unique(feed, rates).legs(),
        "currency",
        "asset_category",
        "realized_pl",
        "pl_eur",
    )
    totals = summarize(
        legs,
        key,
        "count(*) AS legs",
        f"{to_wide_decimal('sum(realized_pl)')} AS realized_pl",
        f"{sum_gains('pl_eur')} AS profit_eur",
        f"{sum_losses('pl_eur')} AS loss_eur",
    )
    return _build_upsert_result(totals, key, output_dir, "trade_pl")


def live_cash_by_week(
    feed: DataFrame, rates: DailyRates, output_dir: str, late_after_days: int = 7
) -> LiveResult:
    """Maintain cash received and paid per booking week (starting Monday), with a count of entries sent late."""
    key = ["week_start", "section", "currency"]
    entries = _deduplicate_lines(
        CashLedger.from_unique(feed, rates).entries(),
        "date_sub(cash_date, weekday(cash_date)) AS week_start",
        "section",
        "currency",
        "amount_eur",
        f"datediff(date(sent_at), cash_date) > {late_after_days} AS is_late",
    )
    weekly_totals = summarize(
        entries,
        key,
        "count(*) AS entries",
        "count_if(is_late) AS late_entries",
        f"{sum_gains('amount_eur')} AS received_eur",
        f"{sum_losses('amount_eur')} AS paid_eur",
    )
    return _build_upsert_result(weekly_totals, key, output_dir, "cash_by_week")


def live_withholding_matches(
    feed: DataFrame, output_dir: str, reach_days: int = 10
) -> LiveResult:
    """Match each dividend payment to the withholding tax booked on its symbol up to ``reach_days`` days later.

    Each tax entry is exploded into all candidate payment dates, and a date is emitted once it has
    a dividend. Either side may therefore arrive first, and unlike in a stream-stream outer join,
    no watermark is needed to emit a payment without matching tax.
    """
    key = ["statement_id", "currency", "symbol", "cash_date"]
    valid_entries = feed.filter(f"{IS_DIVIDEND} OR {IS_WITHHOLDING}").dropna(
        subset=["currency", "cash_date", "description", "amount"]
    )
    entries = _deduplicate_lines(
        valid_entries,
        "currency",
        f"{extract_symbol('description')} AS symbol",
        "cash_date",
        "amount",
        f"{IS_DIVIDEND} AS is_dividend",
    )
    daily_totals = summarize(
        entries.selectExpr(
            "*", f"explode(sequence(0, if(is_dividend, 0, {reach_days}))) AS delay"
        ),
        [*key[:-1], "date_sub(cash_date, delay) AS cash_date"],
        "bool_or(is_dividend) AS is_payday",
        f"{to_wide_decimal(sum_net('amount', 'is_dividend'))} AS gross",
        "count_if(NOT is_dividend) AS tax_entries",
        f"{to_wide_decimal(sum_net('amount', 'NOT is_dividend'))} AS tax",
    )
    return _build_upsert_result(
        daily_totals.filter("is_payday").drop("is_payday"),
        key,
        output_dir,
        "withholding_matches",
    )


def _deduplicate_lines(rows: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_within_batches(
        rows.selectExpr(*LINE_KEY, *columns)
    ).dropDuplicates(list(LINE_KEY))


def _build_upsert_result(
    totals: DataFrame, key: Sequence[str], output_dir: str, table_name: str
) -> LiveResult:
    table = Table(
        totals.sparkSession,
        f"{output_dir}/{table_name}",
        key,
        totals.schema.simpleString(),
    )

    def write_batch(batch: DataFrame, _tag: str) -> None:
        # A replayed batch rewrites the same totals. Skipping it would leave Spark's state uncommitted.
        # Stage the batch so that the state is updated only once, even though the table write scans the rows twice.
        with briefly_staged(batch) as staged:
            table.replace(staged)

    return LiveResult(totals, write_batch, table.read, output_dir)
