"""Archive the document topic's messages and record rejected ones in a dead-letter table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbridge.functions.scalars import utc_date
from reelbridge.operators.joins import union_by_name
from reelbridge.sources.channels import Landing
from reelbridge.sources.versioned import (
    MicroBatch,
    VersionedTable,
    partition_by_day,
    partition_by_hash,
)
from reelbridge.streaming.runner import start_foreach_batch
from reelbridge.sync.flatten import explode_reject_reasons, flatten_messages

_ARCHIVE_SCHEMA = (
    "message_id bigint, publish_time timestamp, publish_day date, payload string"
)
_DEAD_LETTERS_SCHEMA = (
    "message_id bigint, fault string, deliveries bigint, payload string"
)


def archive_messages(
    deliveries: Landing,
    archive: VersionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Archive messages, deduplicated by id and partitioned by publish day.

    A redelivery keeps its publish time, so only that day's ids need checking, however late it arrives.
    """
    archive.ensure(_ARCHIVE_SCHEMA, partition_by_day("publish_time"))

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        new_messages = archive.unseen(messages, "message_id")
        archive.write(
            new_messages.withColumn("publish_day", utc_date(F.col("publish_time"))),
            batch=batch,
        )

    return start_foreach_batch(deliveries.stream(), checkpoint, process_batch, every)


def collect_dead_letters(
    deliveries: Landing,
    dead_letters: VersionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per rejected message and `fault`, with its payload and delivery count."""
    dead_letters.ensure(
        _DEAD_LETTERS_SCHEMA,
        partition_by_hash(deliveries.spark, "message_id"),
        key=["message_id"],
    )

    def sum_deliveries(*dfs: DataFrame) -> DataFrame:
        return (
            union_by_name(*dfs)
            .groupBy("message_id", "fault", "payload")
            .agg(F.sum("deliveries").alias("deliveries"))
        )

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        rejected = explode_reject_reasons(flatten_messages(messages)).withColumn(
            "deliveries", F.lit(1)
        )
        dead_letters.merge(sum_deliveries(rejected), sum_deliveries, batch)

    return start_foreach_batch(deliveries.stream(), checkpoint, process_batch, every)
