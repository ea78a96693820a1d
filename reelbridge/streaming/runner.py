"""Helpers for running micro-batch queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelbridge.sources.scratch import short_lived
from reelbridge.sources.versioned import MicroBatch


def build_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer with trigger interval `every`, such as `1 minute`, or `availableNow` if unset."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` for each micro-batch.

    A batch is committed only after `handler` returns. A failed batch is retried with the same
    `MicroBatch`, which tables and topics use to make their writes idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "micro-batches need PySpark's pinned thread mode to know their stream"
            )
        with short_lived():
            handler(batch_df, MicroBatch(query_id, batch_id))

    return (
        build_stream_writer(stream, checkpoint, every)
        .foreachBatch(process_batch)
        .start()
    )


def drain(*queries: StreamingQuery) -> None:
    """Block until the running queries, ordered from upstream to downstream, have processed all available data."""
    for query in queries:
        # The first call may return based on a file listing that began before the upstream query finished.
        query.processAllAvailable()
        query.processAllAvailable()
