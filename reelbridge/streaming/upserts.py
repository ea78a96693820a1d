"""Upsert the change feed into a movie table, as an alternative to the append-only sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbridge.operators.documents import typed_columns
from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.schemas import (
    LEAD_ACTOR,
    MOVIE_COLUMNS,
    MOVIES_SCHEMA,
    PLOT,
    TITLE,
    YEAR,
)
from reelbridge.sources.channels import Landing
from reelbridge.sources.versioned import MicroBatch, VersionedTable, partition_by_hash
from reelbridge.streaming.runner import start_foreach_batch
from reelbridge.sync.events import filter_writes_and_deletes


def create_merged_movies(table: VersionedTable, movies: DataFrame) -> VersionedTable:
    """Create the table from movie rows if it does not exist.

    Each row stores the `seq` that wrote it, and deletes leave a `deleted` tombstone, so that stale events
    can be detected when they arrive late.
    """
    initial_rows = movies.selectExpr(
        *MOVIE_COLUMNS, "bigint(NULL) AS seq", "false AS deleted"
    )
    return table.ensure(
        f"{MOVIES_SCHEMA}, seq bigint, deleted boolean",
        partition_by_hash(table.spark, "movie_id"),
        initial_rows,
        ["movie_id"],
    )


def read_merged_movies(table: VersionedTable) -> DataFrame:
    """Read the current movies, excluding tombstones."""
    return table.read().where("NOT deleted").select(*MOVIE_COLUMNS)


def upsert_movies(
    feed: Landing, table: VersionedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each document's latest full write or delete by `seq`, regardless of arrival order."""

    def process_batch(events: DataFrame, batch: MicroBatch) -> None:
        row = F.struct(
            "seq", "deleted", *typed_columns(TITLE, LEAD_ACTOR, YEAR, PLOT)
        ).alias("row")
        changes = filter_writes_and_deletes(events).select(
            F.col("doc_key").alias("movie_id"), row
        )
        table.merge(
            changes.groupBy("movie_id")
            .agg(F.max("row").alias("row"))
            .select("movie_id", "row.*"),
            _merge_latest_changes,
            batch,
        )

    return start_foreach_batch(feed.stream(), checkpoint, process_batch, every)


def _merge_latest_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the stored rows, keeping the highest `seq` per movie and the stored row on a tie."""
    stored_joined = lookup_join(
        stored, changes.selectExpr("movie_id", "seq AS rival"), "movie_id", "left"
    )
    # An id written by an event has exactly one row, so the join below cannot fan out.
    stored_seqs = stored.where("seq IS NOT NULL").selectExpr("movie_id", "seq AS rival")
    changes_joined = changes.join(stored_seqs, "movie_id", "left")
    latest = union_by_name(
        stored_joined.where("rival IS NULL OR seq >= rival"),
        changes_joined.where("rival IS NULL OR seq > rival"),
    )
    return latest.drop("rival")
