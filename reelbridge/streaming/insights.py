"""Incrementally update the insights table from the movie and shoot streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbridge.insights.counts import movie_insights, shoot_counts
from reelbridge.operators.joins import union_by_name
from reelbridge.sources.channels import Landing
from reelbridge.sources.scratch import materialize
from reelbridge.sources.versioned import MicroBatch, VersionedTable, partition_by_hash
from reelbridge.streaming.runner import start_foreach_batch

INSIGHTS_SCHEMA = "movie_id string, title string, numLoc bigint, plot string"
COUNTS_SCHEMA = "title string, numLoc bigint"


def add_counts(
    counts: VersionedTable, increments: DataFrame, batch: MicroBatch
) -> None:
    """Increment each title's shoot count in a table with `COUNTS_SCHEMA`."""

    def sum_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            union_by_name(stored, incoming)
            .groupBy("title")
            .agg(F.sum("numLoc").alias("numLoc"))
        )

    counts.merge(increments, sum_counts, batch)


def maintain_insights(
    movies: Landing,
    locations: Landing,
    insights: VersionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Recompute insights for each title with a new movie or shoot.

    All movies, including those without shoots yet, are stored in `<insights>_movies`. Shoots are stored
    only as counts, in `<insights>_counts`. All three tables use the same hash partitioning.
    """
    partitioning = insights.ensure(
        INSIGHTS_SCHEMA, partition_by_hash(movies.spark, "title"), key=["title"]
    ).partitioning
    stored_movies = insights.companion("movies").ensure(
        "movie_id string, title string, plot string", partitioning
    )
    counts = insights.companion("counts").ensure(
        COUNTS_SCHEMA, partitioning, key=["title"]
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        titles = materialize(batch_df.select("title").distinct())
        stored_movies.write(batch_df.where("is_movie").drop("is_movie"), batch=batch)
        add_counts(counts, shoot_counts(batch_df.where("NOT is_movie")), batch)
        recomputed = movie_insights(
            stored_movies.matching(titles, ["title"]),
            counts.matching(titles, ["title"]),
        )
        insights.upsert(recomputed, titles, batch)

    combined_stream = union_by_name(
        movies.stream().selectExpr("true AS is_movie", "movie_id", "title", "plot"),
        locations.stream().selectExpr("false AS is_movie", "title"),
    )
    return start_foreach_batch(
        combined_stream.where("title IS NOT NULL"), checkpoint, process_batch, every
    )
