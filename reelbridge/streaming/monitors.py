"""Change feed monitoring: event volume per minute and edit sessions per document.

Both jobs deduplicate events against the sequence numbers in `<table>_seen`. That table is written
last, so a retried batch treats the same events as new.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbridge.functions.scalars import MINUTE_MICROS, period_number
from reelbridge.operators.joins import union_by_name
from reelbridge.sources.channels import Landing
from reelbridge.sources.scratch import materialize
from reelbridge.sources.versioned import (
    MicroBatch,
    VersionedTable,
    partition_by_day,
    partition_by_hash,
)
from reelbridge.streaming.runner import start_foreach_batch

_WINDOWS_SCHEMA = (
    "window_start timestamp, operation_type string, n_deliveries bigint, n_events bigint, n_late bigint, "
    "last_landed_at timestamp"
)
_SESSIONS_SCHEMA = (
    "doc_key string, first_time timestamp, last_time timestamp, n_events bigint, last_seq bigint, "
    "last_operation string"
)


def count_changes(
    feed: Landing, windows: VersionedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Count deliveries, distinct events and events over a minute late, per minute and operation type."""
    dedup_table = _ensure_dedup_table(
        windows.ensure(
            _WINDOWS_SCHEMA,
            partition_by_day("window_start"),
            key=["window_start", "operation_type"],
        )
    )

    def aggregate_metrics(*dfs: DataFrame) -> DataFrame:
        counts = [
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("n_deliveries", "n_events", "n_late")
        ]
        grouped = union_by_name(*dfs).groupBy("window_start", "operation_type")
        return grouped.agg(*counts, F.max("last_landed_at").alias("last_landed_at"))

    def process_batch(events: DataFrame, batch: MicroBatch) -> None:
        window_start = F.timestamp_micros(
            period_number(F.col("cluster_time"), MINUTE_MICROS) * MINUTE_MICROS
        )
        is_late = (
            F.unix_micros("landed_at") - F.unix_micros("cluster_time") > MINUTE_MICROS
        )
        windowed_events = events.withColumns(
            {"window_start": window_start, "n_late": is_late.cast("int")}
        )
        deliveries = windowed_events.selectExpr(
            "window_start",
            "operation_type",
            "1 AS n_deliveries",
            "landed_at AS last_landed_at",
        )
        new_events = materialize(dedup_table.unseen(windowed_events, "seq"))
        windows.merge(
            aggregate_metrics(deliveries, new_events.withColumn("n_events", F.lit(1))),
            aggregate_metrics,
            batch,
        )
        dedup_table.write(new_events.select("seq", "cluster_time"), batch=batch)

    event_stream = feed.stream().select(
        "seq", "operation_type", "cluster_time", "landed_at"
    )
    return start_foreach_batch(event_stream, checkpoint, process_batch, every)


def track_sessions(
    feed: Landing,
    sessions: VersionedTable,
    checkpoint: str,
    gap_minutes: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each document's events, starting a new session after more than `gap_minutes` of inactivity."""
    dedup_table = _ensure_dedup_table(
        sessions.ensure(
            _SESSIONS_SCHEMA, partition_by_hash(feed.spark, "doc_key"), key=["doc_key"]
        )
    )
    gap_micros = gap_minutes * MINUTE_MICROS

    def sessionize(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        # A document has at most one stored and one incoming row per gap interval, regardless of event count.
        doc_window = Window.partitionBy("doc_key").orderBy("first_time", "last_seq")
        previous_end = F.max("last_time").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals = union_by_name(stored, incoming).withColumn(
            "opens",
            F.unix_micros("first_time") - F.unix_micros(previous_end) > gap_micros,
        )
        return _merge_sessions(
            intervals.withColumn("session", F.count_if("opens").over(doc_window))
        )

    def process_batch(events: DataFrame, batch: MicroBatch) -> None:
        new_events = materialize(dedup_table.unseen(events, "seq"))
        event_intervals = new_events.selectExpr(
            "doc_key",
            "cluster_time AS first_time",
            "cluster_time AS last_time",
            "1 AS n_events",
            "seq AS last_seq",
            "operation_type AS last_operation",
        )
        # Events in the same gap interval always share a session, so pre-aggregate them before the shuffle.
        partial_sessions = _merge_sessions(
            event_intervals.withColumn(
                "session", period_number(F.col("first_time"), gap_micros)
            )
        )
        sessions.merge(partial_sessions, sessionize, batch)
        dedup_table.write(new_events.select("seq", "cluster_time"), batch=batch)

    event_stream = (
        feed.stream()
        .where("doc_key IS NOT NULL")
        .select("seq", "operation_type", "doc_key", "cluster_time")
    )
    return start_foreach_batch(event_stream, checkpoint, process_batch, every)


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    sessions = intervals.groupBy("doc_key", "session").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("n_events").alias("n_events"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_operation", "last_seq").alias("last_operation"),
    )
    return sessions.drop("session")


def _ensure_dedup_table(table: VersionedTable) -> VersionedTable:
    return table.companion("seen").ensure(
        "seq bigint, cluster_time timestamp", partition_by_day("cluster_time")
    )
