"""Build and query the insights table: warehouse movies with the number of shoots listed for their title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.operators.joins import lookup_join
from reelbridge.schemas import INSIGHT_COLUMNS
from reelbridge.sources.scratch import materialize
from reelbridge.sources.tables import Table

DESCRIPTION = "Warehouse movies with the number of shoots that the location list has for their title"

# The join conditions also compare a hash of the join key; see `lookup_join` for the reason.
_INSIGHTS_SQL = """
SELECT m.movie_id, m.title, c.numLoc, m.plot
FROM {movies} AS m
JOIN (SELECT title, count(*) AS numLoc FROM {locations} GROUP BY title) AS c
  ON xxhash64(m.title) = xxhash64(c.title) AND m.title = c.title
"""

# The unpartitioned window stays small: one row per distinct count, or fewer than sqrt(2n) rows for n shoots.
_RANKS_SQL = """
SELECT numLoc, sum(count(*)) OVER (ORDER BY numLoc DESC) - count(*) + 1 AS movie_rank
FROM {insights}
GROUP BY numLoc
"""

# Break ties on movie_id so the sort can spread rows with the same count across partitions, avoiding skew.
_RANKED_SQL = """
SELECT i.movie_id, i.title, i.numLoc, i.plot, r.movie_rank
FROM {insights} AS i
JOIN {ranks} AS r ON xxhash64(i.numLoc) = xxhash64(r.numLoc) AND i.numLoc = r.numLoc
ORDER BY i.numLoc DESC, i.movie_id
"""


def ranked_insights_sql(movies: Table, locations: Table, use_ctes: bool = True) -> str:
    """Build the Spark SQL ranking query, using either CTEs or inline subqueries."""
    insights_sql = _INSIGHTS_SQL.format(movies=movies.name, locations=locations.name)
    if use_ctes:
        ranks_sql = _RANKS_SQL.format(insights="insights")
        ranked_sql = _RANKED_SQL.format(insights="insights", ranks="ranks")
        return f"WITH insights AS ({insights_sql}), ranks AS ({ranks_sql}){ranked_sql}"
    ranks_sql = _RANKS_SQL.format(insights=f"({insights_sql})")
    return _RANKED_SQL.format(insights=f"({insights_sql})", ranks=f"({ranks_sql})")


def ranked_insights(movies: Table, locations: Table) -> DataFrame:
    """Rank the insights by `numLoc` in descending order; ties get the same `movie_rank`."""
    return movies.spark.sql(ranked_insights_sql(movies, locations))


def shoot_counts(locations: DataFrame) -> DataFrame:
    """Count rows per non-null title as `numLoc`, including duplicates and rows with no location name."""
    return (
        locations.where("title IS NOT NULL")
        .groupBy("title")
        .agg(F.count("*").alias("numLoc"))
    )


def movie_insights(movies: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner join movies to shoot counts on title; movies that share a title each get the full count."""
    return lookup_join(movies, counts, "title").select(*INSIGHT_COLUMNS)


def store_insights(movies: Table, locations: Table, target: Table) -> DataFrame:
    """Create the insights table with its description if it does not exist, and return its contents."""
    target.create_if_absent(
        movie_insights(movies.read(), shoot_counts(locations.read())), DESCRIPTION
    )
    return target.read().select(
        [F.col(column).alias(column) for column in INSIGHT_COLUMNS]
    )


def refresh_insights(
    movies: DataFrame, locations: DataFrame, target: Table
) -> DataFrame:
    """Overwrite the table in one step with one current row per (`movie_id`, `title`); return each key's `action`."""
    key_columns = ["movie_id", "title"]
    incoming = (
        movie_insights(movies, shoot_counts(locations))
        .groupBy(*key_columns)
        .agg(F.max("numLoc").alias("numLoc"), F.min("plot").alias("plot"))
    )
    existing = (
        target.read()
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.max("numloc").alias("old_numloc"), F.count("*").alias("old_rows"))
    )
    action = """CASE WHEN old_rows IS NULL THEN 'insert'
                     WHEN numLoc IS NULL THEN 'delete'
                     WHEN numLoc = old_numloc THEN 'keep'
                     ELSE 'update' END"""
    merged = materialize(
        incoming.join(existing, key_columns, "full").withColumn(
            "action", F.expr(action)
        )
    )
    target.replace(merged.where("action != 'delete'").select(*INSIGHT_COLUMNS))
    return merged.select(*key_columns, "action", "old_numloc", "numLoc")
