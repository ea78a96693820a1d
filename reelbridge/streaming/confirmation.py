"""Use the change feed to confirm that write-back messages were applied to their documents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbridge.functions.scalars import DAY_MICROS, MINUTE_MICROS
from reelbridge.operators.documents import parse_payload, typed_columns
from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.operators.ordered import min_within_range
from reelbridge.schemas import INSIGHT_MOVIE_ID, NUM_LOC
from reelbridge.sources.channels import Landing
from reelbridge.sources.scratch import materialize
from reelbridge.sources.versioned import MicroBatch, VersionedTable, partition_by_day
from reelbridge.streaming.runner import start_foreach_batch
from reelbridge.sync.events import IS_UPDATE, with_body

_JOIN_KEYS = ["movie_id", "numLoc"]
_CONFIRMATION_TYPE = "struct<confirmed_seq: bigint, confirmed_at: timestamp>"
_MESSAGES_SCHEMA = f"message_id bigint, movie_id string, numLoc double, time timestamp, confirmation {_CONFIRMATION_TYPE}"
_UPDATES_SCHEMA = "seq bigint, movie_id string, numLoc double, time timestamp"


def confirmations(table: VersionedTable) -> DataFrame:
    """Read each message with the first update that confirms it, if any has arrived."""
    return table.read().select("message_id", *_JOIN_KEYS, "confirmation.*")


def confirm_writebacks(
    deliveries: Landing,
    feed: Landing,
    table: VersionedTable,
    checkpoint: str,
    within_minutes: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Match each message to the first update that set the same count on its movie within the time limit.

    Either side may arrive arbitrarily late, so both are stored, partitioned by day: messages in `table`,
    where they appear immediately even if unconfirmed, and updates in `<table>_updates`.
    """
    span = within_minutes * MINUTE_MICROS
    if not 0 < span <= DAY_MICROS:
        raise ValueError("the time allowed must be between a minute and a day")
    table.ensure(_MESSAGES_SCHEMA, partition_by_day("time"), key=["message_id", "time"])
    updates = table.companion("updates").ensure(
        _UPDATES_SCHEMA, partition_by_day("time")
    )
    message_stream = parse_payload(deliveries.stream()).select(
        "message_id",
        *typed_columns(INSIGHT_MOVIE_ID, NUM_LOC),
        F.col("publish_time").alias("time"),
    )
    update_stream = with_body(feed.stream().where(IS_UPDATE)).select(
        "seq",
        F.col("doc_key").alias("movie_id"),
        *typed_columns(NUM_LOC),
        F.col("cluster_time").alias("time"),
    )
    combined_stream = union_by_name(message_stream, update_stream).dropna(
        subset=_JOIN_KEYS
    )
    return start_foreach_batch(
        combined_stream,
        checkpoint,
        partial(_update_confirmations, table, updates, span),
        every,
    )


def _update_confirmations(
    table: VersionedTable,
    updates: VersionedTable,
    span: int,
    arrivals: DataFrame,
    batch: MicroBatch,
) -> None:
    """Store a micro-batch and recompute confirmations for its join keys in the affected day partitions."""
    deduplicated = materialize(arrivals.distinct())
    new_updates = deduplicated.where("seq IS NOT NULL").drop("message_id")
    updates.write(new_updates, batch=batch)
    lookback_starts = new_updates.select(
        F.timestamp_micros(F.unix_micros("time") - span).alias("time")
    )
    days = table.partitions_of(
        union_by_name(deduplicated.select("time"), lookback_starts)
    )
    stored = table.read(days)
    new_messages = (
        deduplicated.where("seq IS NULL")
        .drop("seq")
        .join(stored, "message_id", "left_anti")
    )

    def filter_by_batch_keys(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, deduplicated.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_semi"
        )

    candidates = filter_by_batch_keys(updates.read({*days, *[day + 1 for day in days]}))
    messages = materialize(
        union_by_name(filter_by_batch_keys(stored).drop("confirmation"), new_messages)
    )
    table.upsert(_with_confirmation(messages, candidates, span), messages, batch)


def _with_confirmation(messages: DataFrame, updates: DataFrame, span: int) -> DataFrame:
    epoch_micros = F.unix_micros("time").alias("instant")
    candidates = updates.select(
        *_JOIN_KEYS,
        epoch_micros,
        F.struct("seq", "time").cast(_CONFIRMATION_TYPE).alias("confirmation"),
    )
    return min_within_range(
        messages.select("*", epoch_micros),
        candidates,
        _JOIN_KEYS,
        "instant",
        span,
        "confirmation",
    ).drop("instant")
