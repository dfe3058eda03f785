"""Continuous ingest of usage pings into the event table.

Each micro-batch goes through the same classification and append as the batch
ingest: copies of an event are dropped against the ids already stored, so
copies arriving days apart count once, a replayed batch adds nothing, and no
row is dropped for arriving late.  Progress is recorded in the checkpoint
folder, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seatwise.sources.ingest import append_new_events, compact_event_table


def start_usage_ingest(
    stream: DataFrame,
    subscriptions: DataFrame,
    users: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start the ingest. After every `compact_every` micro-batches the small batches are merged."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_events(batch, subscriptions, users, table_path)
        if (batch_id + 1) % compact_every == 0:
            compact_event_table(batch.sparkSession, table_path)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now
    )
    return writer.start()
