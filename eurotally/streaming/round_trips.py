"""Closed derivative round trips, updated when earlier legs arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.trades import TradeLedger
from eurotally.operators.ordered import BLOCK_BITS
from eurotally.reports.round_trips import (
    CLASS_KEY,
    ROUND_TRIPS,
    runs_to_round_trips,
    get_derivative_legs,
)
from eurotally.sources.scratch import briefly_staged
from eurotally.sources.tables import Table
from eurotally.streaming.live import LiveResult

_BLOCK_EXPR = f"shiftright(line_no, {BLOCK_BITS}) AS block"
_BLOCK_KEY = (*CLASS_KEY, "block")
# Round trips that may span blocks are stored together under a sentinel ID that no real block uses.
_CROSS_BLOCK_ID = 2**62
_TRIP_SCHEMA = (
    "statement_id bigint, asset_class string, block bigint, close_line_no bigint, first_line_no bigint, "
    "legs bigint, symbol string, pnl_eur double"
)


def live_round_trips(feed: DataFrame, rates: DailyRates, output_dir: str) -> LiveResult:
    """Maintain one row per closed round trip.

    Legs are stored in blocks of 4,096 lines, and the streaming query itself is stateless. A new leg
    causes only its own block to be recomputed. The boundary segments of the statement's blocks,
    at most two per block, are then merged again.
    """
    spark = feed.sparkSession
    derivative_legs = get_derivative_legs(
        TradeLedger.from_unique(feed, rates).legs()
    ).selectExpr(
        *CLASS_KEY, _BLOCK_EXPR, "line_no", "symbol", "cash_flow_eur", "is_close"
    )
    legs = Table(spark, f"{output_dir}/legs", [*_BLOCK_KEY, "line_no"])
    boundaries = Table(spark, f"{output_dir}/block_edges", _BLOCK_KEY)
    round_trips = Table(spark, f"{output_dir}/round_trips", _BLOCK_KEY, _TRIP_SCHEMA)

    def write_batch(batch: DataFrame, tag: str) -> None:
        changed_blocks = legs.replace(batch.distinct(), tag=tag).read(
            batch.select(*_BLOCK_KEY)
        )
        with briefly_staged(
            ROUND_TRIPS.within_blocks(changed_blocks).selectExpr("*", _BLOCK_EXPR)
        ) as segments:
            new_boundaries = segments.filter("NOT whole")
            all_boundaries = boundaries.replace(new_boundaries, tag=tag).read(
                new_boundaries.select(*CLASS_KEY)
            )
            in_block_trips = _get_closed_round_trips(
                segments.filter("whole"), f"shiftright(last_line_no, {BLOCK_BITS})"
            )
            round_trips.replace(
                in_block_trips.unionByName(
                    _get_closed_round_trips(
                        ROUND_TRIPS.stitch(all_boundaries), f"{_CROSS_BLOCK_ID}L"
                    )
                ),
                tag=tag,
            )

    return LiveResult(
        derivative_legs,
        write_batch,
        lambda: round_trips.read().drop("block"),
        output_dir,
    )


def _get_closed_round_trips(runs: DataFrame, block_expr: str) -> DataFrame:
    return (
        runs_to_round_trips(runs)
        .filter("closed")
        .selectExpr("*", "last_line_no AS close_line_no", f"{block_expr} AS block")
    )
