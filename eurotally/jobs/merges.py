"""Incremental upserts of exchange rates, uploaded statement lines and corrected trade legs.

Each merge writes only what it changes. Merges are idempotent, and the result does not depend on
the order of the batches.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from eurotally.ledgers.corrections import (
    IS_ACTIVE,
    VERSION_ORDER_COLUMNS,
    corrections_to_versions,
    find_invalid_corrections,
    legs_to_versions,
)
from eurotally.ledgers.rates import (
    QUOTE_KEY,
    QUOTE_ORDER_COLUMNS,
    as_unpublished_quotes,
    parse_bulletins,
)
from eurotally.ledgers.trades import deduplicate_legs
from eurotally.operators.latest import filter_new_or_newer
from eurotally.schemas import LEG_COLUMNS, LINE_KEY
from eurotally.session import run_concurrently
from eurotally.sources.scratch import checkpoint
from eurotally.sources.statement_folder import (
    UPLOAD_KEY,
    UPLOAD_ORDER_COLUMNS,
    split_files_into_lines,
    get_latest_uploads,
)
from eurotally.sources.tables import Table


class RateStore:
    """The exchange rate table. Each row tracks its source bulletin, so an older bulletin cannot overwrite it."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._table = Table(spark, f"{output_dir}/rates", QUOTE_KEY)

    def load(self, rates: DataFrame) -> RateStore:
        """Insert rows of ``currency``, ``rate_date`` and ``rate`` whose keys are not yet in the table."""
        self._table.merge(as_unpublished_quotes(rates), QUOTE_ORDER_COLUMNS)
        return self

    def merge(self, bulletins: DataFrame) -> RateStore:
        """Upsert the quotes from ``bulletins``. A missing quote never deletes an existing rate."""
        self._table.merge(parse_bulletins(bulletins).quotes, QUOTE_ORDER_COLUMNS)
        return self

    def rates(self) -> DataFrame:
        """Return the current rates with their source ``bulletin_id``, if any."""
        return self._table.read().selectExpr(*QUOTE_KEY, "rate", "bulletin_id")

    def changes_since(self, snapshot: DataFrame) -> DataFrame:
        """Return the current rates, marked 'inserted', 'updated' or 'kept' relative to an earlier ``snapshot``."""
        old_rates = snapshot.selectExpr(
            *QUOTE_KEY, "rate AS old_rate", "true AS was_there"
        )
        change_type = "CASE WHEN was_there IS NULL THEN 'inserted' WHEN rate <=> old_rate THEN 'kept' ELSE 'updated' END"
        joined_df = self.rates().join(old_rates, list(QUOTE_KEY), "left")
        return joined_df.selectExpr(
            *QUOTE_KEY, "rate", "bulletin_id", f"{change_type} AS change"
        )


class StatementStore:
    """The lines of each statement's latest upload, along with a log of applied uploads."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._lines = Table(
            spark,
            f"{output_dir}/lines",
            schema="statement_id bigint, line_no bigint, file_id bigint, line_text string",
        )
        self._applied = Table(
            spark,
            f"{output_dir}/applied_uploads",
            UPLOAD_KEY,
            "file_id bigint, statement_id bigint, uploaded_at timestamp_ntz",
        )

    def apply(self, files: DataFrame) -> None:
        """Replace each statement's lines with its latest upload, if that is newer than all uploads already applied."""
        applied = self._applied.read(files.select("statement_id"))
        newer_uploads = checkpoint(
            filter_new_or_newer(
                get_latest_uploads(files),
                applied,
                ["statement_id"],
                UPLOAD_ORDER_COLUMNS,
            )
        )
        self._lines.replace(
            split_files_into_lines(files.join(newer_uploads, UPLOAD_KEY, "left_semi")),
            keys=newer_uploads,
        )
        # Update the log last: if the job fails between the two writes, a rerun reprocesses the same uploads.
        self._applied.replace(files)

    def apply_in_batches(self, files: DataFrame, batches: int = 3) -> StatementStore:
        """Process a backlog of uploads in ``file_id`` order. A rerun does not reparse uploads already applied."""
        for batch in _split_by_id_range(files, "file_id", batches):
            self.apply(batch)
        return self

    def lines(self) -> DataFrame:
        """Return the current non-empty lines with their source ``file_id``."""
        return self._lines.read()

    def applied_uploads(self) -> DataFrame:
        """Return all applied uploads, including those that changed nothing."""
        return self._applied.read()


class CorrectedLedger:
    """The trade feed with the broker's corrections merged in.

    A cancelled leg is kept as a tombstone, so a late-arriving older amendment cannot restore it.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._versions = Table(spark, f"{output_dir}/legs", LINE_KEY)
        self._quarantine = Table(
            spark, f"{output_dir}/invalid_corrections", ["correction_id"]
        )

    def load(self, feed: DataFrame) -> CorrectedLedger:
        """Insert the legs from ``feed`` that are not yet in the ledger."""
        initial_versions = legs_to_versions(deduplicate_legs(feed, *LEG_COLUMNS))
        if self._versions.exists():
            initial_versions = initial_versions.join(
                self._versions.read(feed), list(LINE_KEY), "left_anti"
            )
        self._versions.replace(initial_versions)
        return self

    def merge(self, corrections: DataFrame, batches: int = 3) -> CorrectedLedger:
        """Apply ``corrections`` in arrival order and quarantine those of unknown type.

        A correction that was already applied never supersedes the stored version, so a rerun writes only what is missing.
        """

        def merge_valid_corrections() -> None:
            for batch in _split_by_id_range(corrections, "correction_id", batches):
                self._versions.merge(
                    corrections_to_versions(batch), VERSION_ORDER_COLUMNS
                )

        run_concurrently(
            corrections.sparkSession,
            merge_valid_corrections,
            lambda: self._quarantine.replace(find_invalid_corrections(corrections)),
        )
        return self

    def legs(self) -> DataFrame:
        """Return the active legs with the ``correction_id`` of their current version, if any."""
        return (
            self._versions.read()
            .filter(IS_ACTIVE)
            .selectExpr(*LINE_KEY, *LEG_COLUMNS, "correction_id")
        )

    def quarantined(self) -> DataFrame:
        """Return the corrections quarantined for having an unknown type."""
        return self._quarantine.read()


def _split_by_id_range(
    df: DataFrame, id_column: str, max_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` into at most ``max_batches`` batches by ascending ID range."""
    min_id, max_id = df.selectExpr(f"min({id_column})", f"max({id_column})").first()
    if min_id is None:
        return
    range_size = (max_id - min_id) // max_batches + 1
    for start_id in range(min_id, max_id + 1, range_size):
        yield df.filter(
            df[id_column].between(start_id, min(start_id + range_size - 1, max_id))
        )
