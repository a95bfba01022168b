"""Open positions from two streams: trade legs and their corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.ledgers.corrections import (
    IS_ACTIVE,
    VERSION_ORDER_COLUMNS,
    corrections_to_versions,
    legs_to_versions,
)
from eurotally.operators.grouping import summarize
from eurotally.schemas import LINE_KEY, MONEY_SUM
from eurotally.sources.scratch import briefly_staged
from eurotally.sources.tables import Table
from eurotally.streaming.live import LiveResult

_LEG_COLUMNS = ("asset_category", "symbol", "quantity")
_POSITION_KEY = ["statement_id", "asset_category", "symbol"]
_POSITION_SCHEMA = f"statement_id bigint, asset_category string, symbol string, open_quantity {MONEY_SUM}, legs bigint"


def live_positions(
    feed: DataFrame, corrections: DataFrame, output_dir: str
) -> LiveResult:
    """Maintain the ``open_quantity`` and ``legs`` count of open positions per statement, category and symbol.

    A leg and its corrections are treated as versions, and the latest applies regardless of arrival order.
    Positions are updated incrementally by retracting the old version and adding the new one. A flat
    position is excluded from the result, but its leg count is stored until its last leg is cancelled.
    """
    spark = feed.sparkSession
    versions = legs_to_versions(feed, _LEG_COLUMNS).unionByName(
        corrections_to_versions(corrections, _LEG_COLUMNS)
    )
    legs = Table(spark, f"{output_dir}/legs", LINE_KEY, versions.schema.simpleString())
    positions = Table(spark, f"{output_dir}/positions", _POSITION_KEY, _POSITION_SCHEMA)

    def write_batch(batch: DataFrame, tag: str) -> None:
        if positions.tag not in (legs.tag, tag):
            # An earlier batch failed between its two writes and won't be replayed, so rebuild positions from the legs.
            rebuilt_positions = _compute_position_deltas(
                legs.read().limit(0), legs.read()
            )
            positions.replace_all(
                rebuilt_positions.toDF(*_POSITION_KEY, "open_quantity", "legs"),
                legs.tag,
            )
        with (
            briefly_staged(legs.newer(batch, VERSION_ORDER_COLUMNS)) as new_versions,
            briefly_staged(
                _compute_position_deltas(legs.read(new_versions), new_versions)
            ) as deltas,
        ):
            updated_positions = deltas.join(
                positions.read(deltas), _POSITION_KEY, "left"
            ).selectExpr(
                *_POSITION_KEY,
                "coalesce(open_quantity, 0) + more_quantity AS open_quantity",
                "coalesce(legs, 0) + more_legs AS legs",
            )
            # Write positions first: a replay either skips this write by its tag or still sees the old legs.
            positions.replace(
                updated_positions.filter("legs > 0"),
                keys=updated_positions.filter("legs = 0"),
                tag=tag,
            )
            legs.replace(new_versions, tag=tag)

    return LiveResult(
        versions,
        write_batch,
        lambda: positions.read().filter("open_quantity != 0"),
        output_dir,
    )


def _compute_position_deltas(
    old_versions: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Compute each position's change in quantity and leg count when ``new_versions`` replace ``old_versions``."""
    signed_legs = old_versions.selectExpr("*", "-1 AS sign").unionByName(
        new_versions.selectExpr("*", "1 AS sign")
    )
    return summarize(
        signed_legs.filter(IS_ACTIVE).dropna(subset=list(_LEG_COLUMNS)),
        _POSITION_KEY,
        "sum(sign * quantity) AS more_quantity",
        "sum(sign) AS more_legs",
    )
