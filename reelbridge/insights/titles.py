"""Jobs that measure and improve matching on title, the only join key between movies and shoots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.functions.scalars import match_key
from reelbridge.insights.counts import shoot_counts
from reelbridge.operators.edit_distance import edit_distance_join
from reelbridge.operators.graph import connected_components
from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.operators.ordered import MAX, MIN, Sequences
from reelbridge.sources.scratch import materialize


def unmatched_titles(movies: DataFrame, locations: DataFrame) -> DataFrame:
    """List unmatched titles on either side of the join, including null, with their `share` of that side's rows."""
    combined = union_by_name(
        movies.select("title", F.lit(1).alias("movie")),
        locations.select("title", F.lit(1).alias("shoot")),
    )
    title_counts = combined.groupBy("title").agg(
        F.count("movie").alias("movies"), F.count("shoot").alias("locations")
    )
    unmatched = title_counts.where("title IS NULL OR movies = 0 OR locations = 0")
    unmatched_by_side = unmatched.unpivot(
        "title", ["movies", "locations"], "side", "n_rows"
    ).where("n_rows > 0")
    movie_total, location_total = (
        df.groupBy().count().scalar() for df in (movies, locations)
    )
    side_total = F.when(F.col("side") == "movies", movie_total).otherwise(
        location_total
    )
    return unmatched_by_side.select(
        "side", "title", "n_rows", (F.col("n_rows") / side_total).alias("share")
    )


def normalized_insights(movies: DataFrame, locations: DataFrame) -> DataFrame:
    """Count each movie's shoots by normalized title (`match_key`), alongside the exact-match count."""
    join_key = match_key(F.col("title")).alias("match_key")
    exact_counts = shoot_counts(locations).toDF("title", "exact_numloc")
    normalized_counts = (
        exact_counts.select(join_key, "exact_numloc")
        .groupBy("match_key")
        .agg(F.sum("exact_numloc").alias("numLoc"))
    )
    keyed_movies = (
        movies.select("movie_id", "title")
        .distinct()
        .select("*", join_key)
        .where("match_key != ''")
    )
    joined = lookup_join(
        lookup_join(keyed_movies, normalized_counts, "match_key"),
        exact_counts,
        "title",
        "left",
    )
    return joined.fillna({"exact_numloc": 0}).select(
        "movie_id", "title", "match_key", "numLoc", "exact_numloc"
    )


def fuzzy_matches(movies: DataFrame, locations: DataFrame) -> DataFrame:
    """Suggest the closest warehouse title within edit distance 2 for each unmatched title in `locations`."""
    movie_titles = movies.select("title").where("title != ''").distinct()
    unmatched = materialize(
        shoot_counts(locations)
        .where("title != ''")
        .join(movie_titles, "title", "left_anti")
    )
    candidates = edit_distance_join(
        unmatched.selectExpr("title AS query"), movie_titles.toDF("entry")
    )
    best_matches = candidates.groupBy(F.col("query").alias("title")).agg(
        F.min(F.struct("distance", "entry")).alias("best"),
        F.count("*").alias("n_candidates"),
    )
    return unmatched.join(best_matches, "title", "left").selectExpr(
        "title",
        "numLoc AS n_rows",
        "best.entry AS matched_title",
        "best.distance",
        "zeroifnull(n_candidates) AS n_candidates",
    )


def insights_by_nearest_year(movies: DataFrame, locations: DataFrame) -> DataFrame:
    """Assign each shoot to the movie with the same title and nearest year, breaking ties by smallest id.

    Years are sorted within each title, so a shoot is compared only with the preceding and following movies.
    """
    combined = union_by_name(
        movies.select("title", "year", "movie_id"),
        locations.selectExpr("title", "release_year AS year", "1 AS shoot"),
    )
    title_years = (
        combined.where("title IS NOT NULL")
        .groupBy("title", "year")
        .agg(F.min("movie_id").alias("movie_id"), F.count("shoot").alias("shoots"))
    )
    title_years = materialize(title_years)
    movie = F.when(F.col("movie_id").isNotNull(), F.struct("year", "movie_id"))
    dated = Sequences.of(title_years.where("year IS NOT NULL"), ["title"], "year")
    dated = (
        dated.running(MAX, {"before": movie})
        .running(MIN, {"after": movie}, reverse=True)
        .rows
    )
    nearest_id = F.least(
        _neighbour_with_distance("before"), _neighbour_with_distance("after")
    )["movie_id"].alias("movie_id")
    dated_counts = dated.groupBy(nearest_id, "title").agg(
        F.sum("shoots").alias("dated_shoots")
    )

    # When a shoot's year difference is unknown, all movies with that title tie.
    has_dated_movie = F.bool_or(
        F.col("movie_id").isNotNull() & F.col("year").isNotNull()
    )
    undated_count = F.sum(F.when(F.col("year").isNull(), F.col("shoots")).otherwise(0))
    title_stats = title_years.groupBy("title").agg(
        F.min("movie_id").alias("first_id"),
        F.sum("shoots").alias("title_numloc"),
        F.when(has_dated_movie, undated_count)
        .otherwise(F.sum("shoots"))
        .alias("tied_shoots"),
    )
    matched = lookup_join(
        movies.select("movie_id", "title"),
        title_stats.where("title_numloc > 0"),
        "title",
    ).distinct()
    count_expr = (
        "zeroifnull(dated_shoots) + if(movie_id = first_id, tied_shoots, 0) AS numLoc"
    )
    return matched.join(dated_counts, ["movie_id", "title"], "left").selectExpr(
        "movie_id", "title", count_expr, "title_numloc"
    )


def _neighbour_with_distance(neighbour_column: str) -> Column:
    year_diff = F.abs(
        F.col("year").cast("decimal(20,0)") - F.col(f"{neighbour_column}.year")
    )
    return F.when(
        F.col(neighbour_column).isNotNull(),
        F.struct(year_diff.alias("gap"), f"{neighbour_column}.movie_id"),
    )


def linked_clusters(movies: DataFrame) -> DataFrame:
    """Cluster movie ids transitively connected by shared titles, using the smallest id as `cluster_id`."""
    movie_titles = movies.select("movie_id", "title").distinct()
    min_ids = (
        movie_titles.where("title IS NOT NULL")
        .groupBy("title")
        .agg(F.min("movie_id").alias("owner"))
    )
    # Link each id to its title's smallest id, which connects movies sharing a title without generating all pairs.
    edges = materialize(
        lookup_join(movie_titles, min_ids, "title", "left").drop("title")
    )
    components = connected_components(
        edges.where("movie_id != owner").toDF("a", "b")
    ).toDF("movie_id", "component")
    nodes = edges.groupBy("movie_id").agg(
        F.count_if(F.col("owner") == F.col("movie_id")).alias("owned_titles")
    )
    labelled = nodes.join(components, "movie_id", "left").withColumn(
        "component", F.coalesce("component", "movie_id")
    )
    labelled = materialize(labelled)
    clusters = labelled.groupBy("component").agg(
        F.min("movie_id").alias("cluster_id"),
        F.count("*").alias("cluster_movies"),
        F.sum("owned_titles").alias("cluster_titles"),
    )
    return lookup_join(labelled, clusters, "component").drop(
        "component", "owned_titles"
    )
