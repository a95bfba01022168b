"""Trading statistics across all statements, computed from bounded-size aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.ledgers.trades import deduplicate_legs
from eurotally.operators.grouping import summarize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_pl_quantiles(legs: DataFrame) -> DataFrame:
    """Estimate quantiles of non-zero EUR P&L per leg, by year and asset category."""
    quantiles_expr = f"percentile_approx(pl_eur, array{tuple(QUANTILES.values())}, {_QUANTILE_ACCURACY})"
    return summarize(
        legs.filter("realized_pl != 0"),
        ["year(trade_ts) AS year", "asset_category"],
        "count(*) AS legs",
        *(
            f"{quantiles_expr}[{index}] AS {name}"
            for index, name in enumerate(QUANTILES)
        ),
    )


def estimate_active_counts(feed: DataFrame) -> DataFrame:
    """Estimate distinct statement and symbol counts per month and asset category; month 0 is the whole year.

    HyperLogLog sketches ignore duplicates, so legs are never shuffled. Yearly counts merge the monthly sketches.
    """
    monthly_sketches = summarize(
        feed.filter("trade_ts IS NOT NULL AND asset_category IS NOT NULL"),
        ["year(trade_ts) AS year", "month(trade_ts) AS own_month", "asset_category"],
        f"hll_sketch_agg(statement_id, {_SKETCH_BITS}) AS statements",
        f"hll_sketch_agg(if(symbol IS NULL, NULL, xxhash64(symbol)), {_SKETCH_BITS}) AS symbols",
    )
    return summarize(
        monthly_sketches.selectExpr("*", "explode(array(0, own_month)) AS month"),
        ["year", "month", "asset_category"],
        "hll_sketch_estimate(hll_union_agg(statements)) AS statement_count",
        "hll_sketch_estimate(hll_union_agg(symbols)) AS symbol_count",
    )


def heavy_symbols(feed: DataFrame, k: int = 100) -> DataFrame:
    """Find symbols that account for at least ``1 / k`` of a year's legs, using exact counts.

    At most ``k`` symbols can qualify, so each task shuffles only its top ``k + 1`` rows per year
    to the final stage. The extra row allows for the yearly total, which sorts first.
    """
    legs = deduplicate_legs(feed, "symbol", "trade_ts").dropna()
    counts = summarize(
        legs.selectExpr(
            "year(trade_ts) AS year", "explode(array(symbol, NULL)) AS symbol"
        ),
        ["year", "symbol"],
        "count(*) AS legs",
    )
    ranked = counts.selectExpr(
        "*", "row_number() OVER (PARTITION BY year ORDER BY legs DESC, symbol) AS place"
    )
    return (
        ranked.filter(f"place <= {k + 1}")
        .selectExpr(
            "year", "symbol", "max(legs) OVER (PARTITION BY year) AS year_legs", "legs"
        )
        .filter(f"symbol IS NOT NULL AND legs * {k} >= year_legs")
    )
