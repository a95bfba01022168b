"""Apply broker corrections (additions, amendments and cancellations) to trade legs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eurotally.ledgers.trades import deduplicate_legs
from eurotally.operators.latest import latest_per_key
from eurotally.operators.lookup import KeySet
from eurotally.operators.ordered import LargeGroups, lowest, total
from eurotally.schemas import LEG_COLUMNS, LINE_KEY

# These columns determine a leg's latest version. They are null for the original, which sorts first.
VERSION_ORDER_COLUMNS = ("issued_at", "correction_id")
IS_ACTIVE = "change_type != 'cancel'"

_IS_VALID = "coalesce(change_type IN ('add', 'amend', 'cancel'), false)"
_TRACKED_COLUMNS = ("quantity", "price", "fee", "realized_pl")


def find_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the distinct corrections with an unknown change type. These are never applied."""
    return corrections.filter(f"NOT {_IS_VALID}").distinct()


def corrections_to_versions(
    corrections: DataFrame, columns: Sequence[str] = LEG_COLUMNS
) -> DataFrame:
    """Convert valid corrections to leg versions."""
    return corrections.filter(_IS_VALID).selectExpr(
        *LINE_KEY, *columns, "change_type", *VERSION_ORDER_COLUMNS
    )


def legs_to_versions(
    legs: DataFrame, columns: Sequence[str] = LEG_COLUMNS
) -> DataFrame:
    """Convert legs to original versions, which any correction supersedes."""
    return legs.selectExpr(
        *LINE_KEY,
        *columns,
        "'original' AS change_type",
        "CAST(NULL AS timestamp_ntz) AS issued_at",
        "CAST(NULL AS bigint) AS correction_id",
    )


def apply_corrections(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply each leg's latest valid correction. A single aggregation deduplicates and picks the latest version."""
    versions = legs_to_versions(feed).unionByName(corrections_to_versions(corrections))
    current_versions = latest_per_key(versions, LINE_KEY, VERSION_ORDER_COLUMNS).filter(
        IS_ACTIVE
    )
    return current_versions.selectExpr(*LINE_KEY, *LEG_COLUMNS, "correction_id")


def build_version_history(legs: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each corrected leg's versions and validity periods (SCD Type 2). The original is version 0."""
    changes = corrections_to_versions(corrections, _TRACKED_COLUMNS)
    originals = deduplicate_legs(
        KeySet(changes, LINE_KEY).pick(legs), *_TRACKED_COLUMNS
    )
    versions = legs_to_versions(originals, _TRACKED_COLUMNS).unionByName(
        changes.distinct()
    )
    history = (
        LargeGroups(changes, LINE_KEY)
        .in_order(versions, LINE_KEY, VERSION_ORDER_COLUMNS)
        .running(version=total("int(correction_id IS NOT NULL)"))
        .backwards()
        .running(valid_to=lowest("issued_at").before())
    )
    return history.rows.selectExpr(
        *LINE_KEY,
        "int(version) AS version",
        "change_type",
        "issued_at AS valid_from",
        "valid_to",
        *(
            f"if({IS_ACTIVE}, {column}, NULL) AS {column}"
            for column in _TRACKED_COLUMNS
        ),
    )
