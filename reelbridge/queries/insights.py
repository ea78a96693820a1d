"""Queries that join movies with their filming locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbridge.insights import counts, locations, titles
from reelbridge.operators.joins import union_by_name
from reelbridge.sources.workspace import DataFolder, Workspace
from reelbridge.streaming.forward import enrich_movies
from reelbridge.streaming.insights import maintain_insights


def _read_movies_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return data.read("warehouse_movies"), data.read("film_locations")


def location_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouse movies by their number of filming locations."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    return counts.ranked_insights(
        data.attach("warehouse_movies", ws), data.attach("film_locations", ws)
    )


def store_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the insights to a `new` table, and show that an `existing` table is not overwritten."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    inputs = data.attach("warehouse_movies", ws), data.attach("film_locations", ws)
    targets = {
        "new": ws.table("insights"),
        "existing": data.attach("stored_insights", ws),
    }
    results = {
        label: counts.store_insights(*inputs, target)
        for label, target in targets.items()
    }
    return union_by_name(
        *[df.select(F.lit(label).alias("target"), "*") for label, df in results.items()]
    )


def refresh_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recomputed counts into the stored insights table."""
    target = DataFolder(spark, data_dir).copy(
        "stored_insights", Workspace.scratch(spark)
    )
    return counts.refresh_insights(*_read_movies_and_locations(spark, data_dir), target)


def stream_enrich_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed movie with its location count on arrival."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    source = data.landing("movie_messages")
    table = ws.table("enriched_movies")
    enrich_movies(
        source, data.read("film_locations"), table, ws.checkpoint("enrich")
    ).awaitTermination()
    return table.read()


def stream_maintain_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the insights table from the movie and location streams."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    inputs = (data.landing("warehouse_movies"), data.landing("film_locations"))
    table = ws.versioned("insights")
    maintain_insights(*inputs, table, ws.checkpoint("insights")).awaitTermination()
    return table.read()


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched titles on either side of the join."""
    return titles.unmatched_titles(*_read_movies_and_locations(spark, data_dir))


def normalized_title_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shoots, joining on titles normalized for case, whitespace and Unicode form."""
    return titles.normalized_insights(*_read_movies_and_locations(spark, data_dir))


def fuzzy_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled titles in the location data to warehouse titles."""
    return titles.fuzzy_matches(*_read_movies_and_locations(spark, data_dir))


def insights_by_nearest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate shoots among movies with the same title by nearest release year."""
    return titles.insights_by_nearest_year(*_read_movies_and_locations(spark, data_dir))


def linked_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of movie ids linked by shared or changed titles."""
    return titles.linked_clusters(DataFolder(spark, data_dir).read("warehouse_movies"))


def top_movies_per_location(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the warehouse titles filmed most often at each location."""
    return locations.top_titles(*_read_movies_and_locations(spark, data_dir), places)


def location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of locations that co-occur in the same productions."""
    return locations.location_pairs(DataFolder(spark, data_dir).read("film_locations"))
