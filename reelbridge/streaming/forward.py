"""The append-only pipeline from the change feed, through a topic, into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbridge.insights.counts import shoot_counts
from reelbridge.operators.documents import parse_payload, typed_columns
from reelbridge.operators.joins import lookup_join
from reelbridge.schemas import MOVIE_COLUMNS, MOVIE_ID, TITLE
from reelbridge.sources.channels import Landing, Subscription, Topic
from reelbridge.sources.scratch import cached, materialize
from reelbridge.sources.tables import Table
from reelbridge.sources.versioned import MicroBatch
from reelbridge.streaming.runner import build_stream_writer, start_foreach_batch
from reelbridge.sync.events import filter_full_document_events, drop_writeback_echoes
from reelbridge.sync.flatten import flatten_messages


def relay_changes(
    feed: Landing, topic: Topic, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish the full document of each change event; events without one are skipped."""
    messages = filter_full_document_events(feed.stream()).selectExpr(
        "full_document AS payload"
    )
    return start_foreach_batch(
        messages,
        checkpoint,
        lambda batch_df, batch: topic.publish(batch_df, batch.token),
        every,
    )


def read_relayed_documents(topic: Topic) -> DataFrame:
    """Read each document's `movie_id`, `title` and raw `message` from the topic."""
    return parse_payload(topic.read()).select(
        *typed_columns(MOVIE_ID, TITLE), F.col("payload").alias("message")
    )


def ingest_changes(
    topic: Subscription, movies: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append valid messages to the existing table and rejected ones to `<movies>_message_rejects`."""
    movies.require()
    rejects = movies.companion("message_rejects")

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        with cached(flatten_messages(messages)) as validated:
            rejects.append(
                validated.where("reason IS NOT NULL").drop(*MOVIE_COLUMNS),
                batch.token,
                create=True,
            )
            movies.append(validated.where("reason IS NULL"), batch.token)

    return start_foreach_batch(topic.stream(), checkpoint, process_batch, every)


def filter_echoes(
    feed: Landing, sink: Landing, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Copy the feed to `sink`, dropping updates caused by the write-back. This query must be the only writer."""
    filtered = drop_writeback_echoes(feed.stream())
    return (
        build_stream_writer(filtered, checkpoint, every)
        .format(sink.file_format)
        .start(sink.path)
    )


def enrich_movies(
    deliveries: Landing,
    locations: DataFrame,
    enriched: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each incoming movie with its title's shoot count, computed once when the query starts."""
    enriched.ensure("message_id bigint, movie_id string, title string, numLoc bigint")
    counts = materialize(shoot_counts(locations))

    def process_batch(movies: DataFrame, batch: MicroBatch) -> None:
        with cached(movies):
            # Prefilter the counts to avoid shuffling them when the batch is small.
            batch_counts = counts.join(
                movies.select("title").distinct(), "title", "left_semi"
            )
            enriched.append(
                lookup_join(movies, batch_counts, "title", "left").fillna(0, "numLoc"),
                batch.token,
            )

    movie_stream = (
        parse_payload(deliveries.stream())
        .select("message_id", *typed_columns(MOVIE_ID, TITLE))
        .dropna()
    )
    return start_foreach_batch(movie_stream, checkpoint, process_batch, every)
