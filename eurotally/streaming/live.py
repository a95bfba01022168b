"""Start a streaming query and read its stored output."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eurotally.session import STATE_STORE_SETTINGS
from eurotally.sources.files import Folder


@dataclass(frozen=True)
class LiveResult:
    """A materialized result and the stream that updates it.

    Attributes:
        changes: The streaming DataFrame. For an aggregation, it emits the updated groups.
        store: Writes one micro-batch, given a unique tag that stays the same when the batch is replayed.
        read: Reads the result as of the last completed micro-batch.
    """

    changes: DataFrame
    store: Callable[[DataFrame, str], object]
    read: Callable[[], DataFrame]
    output_dir: str

    def start(
        self, interval: str | None = None, checkpoint: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. '5 minutes'), or if unset, process available input and stop.

        State is kept on disk unless the session configures its own state store. Progress is tracked
        in ``checkpoint``, under ``output_dir`` by default. If the checkpoint is lost, the query reprocesses
        all input, which must still be available, and produces the same result.
        """
        spark, checkpoint = (
            self.changes.sparkSession,
            checkpoint or f"{self.output_dir}/_checkpoint",
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs start at 0 in every checkpoint, so the query ID is needed to make the tag unique.
            query_id = json.loads(Folder(spark, checkpoint).read("metadata"))["id"]
            self.store(batch, f"{query_id}/{batch_id}")

        for name, value in STATE_STORE_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start().awaitTermination()
        return self.read()
