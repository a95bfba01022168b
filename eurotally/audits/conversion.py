"""Sensitivity of results to interpolated, missing and revised exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.trades import deduplicate_legs
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.lookup import broadcast_if_small
from eurotally.schemas import LINE_KEY
from eurotally.vocabulary import BASE_CURRENCY, TRADES

# A rate within this tolerance, relative to the old rate, is treated as unchanged.
REVISION_TOLERANCE = 1e-9


def rate_coverage(
    leg_feed: DataFrame, cash_feed: DataFrame, rates: DailyRates
) -> DataFrame:
    """Count feed rows per currency and year by whether their rate is quoted, interpolated or unavailable."""
    legs = leg_feed.selectExpr(
        "true AS is_leg", *LINE_KEY, "currency", "date(trade_ts) AS day"
    )
    entries = cash_feed.selectExpr(
        "false AS is_leg", *LINE_KEY, "currency", "cash_date AS day"
    )
    records = (
        legs.unionByName(entries)
        .filter("currency IS NOT NULL AND day IS NOT NULL")
        .distinct()
    )
    known_currencies = broadcast_if_small(
        summarize(rates.quotes, ["currency"], "true AS is_known"), rates.size
    )
    coverage = f"""CASE WHEN currency = '{BASE_CURRENCY}' THEN 'base'
                        WHEN quoted THEN 'quoted'
                        WHEN NOT quoted THEN 'filled'
                        WHEN is_known THEN 'out_of_range'
                        ELSE 'unknown_currency' END AS coverage"""
    return summarize(
        rates.lookup(records, "day", "quoted").join(
            known_currencies, "currency", "left"
        ),
        ["currency", "year(day) AS year", coverage],
        "count(*) AS row_count",
        "count(DISTINCT statement_id) AS statement_count",
        "min(day) AS first_date",
        "max(day) AS last_date",
    )


def fill_accuracy(quotes: DataFrame) -> DataFrame:
    """Estimate how accurately missing rates can be filled, using leave-one-out validation.

    Returns the relative errors of linear interpolation and forward fill per currency and year.
    """
    window = "OVER (PARTITION BY currency ORDER BY rate_date)"
    quote = "struct(rate_date, rate)"
    with_neighbors = quotes.selectExpr(
        "*", f"lag({quote}) {window} AS earlier", f"lead({quote}) {window} AS later"
    )
    gap_fraction = "datediff(rate_date, earlier.rate_date) / datediff(later.rate_date, earlier.rate_date)"
    relative_error = (
        f"abs((earlier.rate + (later.rate - earlier.rate) * {gap_fraction}) / rate - 1)"
    )
    return summarize(
        with_neighbors.filter("earlier IS NOT NULL AND later IS NOT NULL"),
        ["currency", "year(rate_date) AS year"],
        "count(*) AS quotes",
        f"avg({relative_error}) AS mean_error",
        f"max({relative_error}) AS worst_error",
        "avg(abs(earlier.rate / rate - 1)) AS last_quote_mean_error",
    )


def compare_conversion_methods(
    legs: DataFrame, entries: DataFrame, rates: DailyRates
) -> DataFrame:
    """Compare each section's EUR income at daily rates, forward-filled quotes and monthly average quotes."""
    common_columns = ["statement_id", "currency", "rate"]
    records = union_by_name(
        legs.selectExpr(
            *common_columns,
            f"'{TRADES}' AS section",
            "date(trade_ts) AS day",
            "realized_pl AS amount",
        ),
        entries.selectExpr(*common_columns, "section", "cash_date AS day", "amount"),
    )
    means = summarize(
        rates.quotes,
        ["currency", "trunc(rate_date, 'month') AS month"],
        "avg(rate) AS monthly_mean",
    )
    with_rates = (
        rates.lookup(records, "day", "last_quote")
        .selectExpr("*", "trunc(day, 'month') AS month")
        .join(broadcast_if_small(means, rates.size), ["currency", "month"], "left")
    )
    return summarize(
        with_rates,
        ["statement_id", "section"],
        "sum(amount / rate) AS daily_eur",
        "sum(amount / coalesce(last_quote, rate)) AS last_quote_eur",
        "sum(amount / coalesce(monthly_mean, last_quote, rate)) AS monthly_mean_eur",
    )


def revision_impact(
    feed: DataFrame, old_rates: DailyRates, new_rates: DailyRates
) -> DataFrame:
    """Return the old and new P/L of statements with legs whose rate was revised or is newly available."""
    legs = deduplicate_legs(
        feed.filter("asset_category IS NOT NULL"), "currency", "trade_ts", "realized_pl"
    ).dropna()
    return summarize(
        new_rates.attach(
            old_rates.attach(legs, "trade_ts", "old_rate"), "trade_ts", "new_rate"
        ),
        ["statement_id"],
        f"count_if(abs(new_rate - old_rate) > old_rate * {REVISION_TOLERANCE}) AS revised_legs",
        "count_if(old_rate IS NULL AND new_rate IS NOT NULL) AS recovered_legs",
        f"{sum_net('realized_pl / old_rate')} AS old_pl_eur",
        f"{sum_net('realized_pl / new_rate')} AS new_pl_eur",
    ).filter("revised_legs + recovered_legs > 0")
