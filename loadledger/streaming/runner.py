"""Start a streaming query that merges its micro-batches into the store's tables.

Corrections can arrive months late, so a watermark could never safely expire state. State is therefore
kept in date-partitioned tables, and each batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadledger.sources.store import Store
from loadledger.sources.versioned import StreamBatch


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, StreamBatch], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, every ``interval`` or, if unset, until the backlog is processed.

    After a restart, Spark replays the unfinished batch with the same ID, so ``process_batch`` must be
    idempotent. The tables guarantee this for writes that are passed the ``StreamBatch``.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch_df, StreamBatch(f"{name}:{query_id}", batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", store.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )
