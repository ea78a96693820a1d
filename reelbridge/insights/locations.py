"""Reports on shooting locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbridge.operators.cooccurrence import find_cooccurring_pairs
from reelbridge.operators.joins import lookup_join


def top_titles(movies: DataFrame, locations: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` warehouse titles per location by shoot count, breaking ties by ascending title."""
    shoots = locations.selectExpr("locations AS location", "title").where(
        "location IS NOT NULL"
    )
    counts = shoots.groupBy("location", "title").agg(F.count("*").alias("n_shoots"))
    matched_counts = lookup_join(counts, movies.select("title").distinct(), "title")
    # Spark also applies the row_number filter before the shuffle, so even a skewed location shuffles few rows.
    rank = F.row_number().over(
        Window.partitionBy("location").orderBy(F.desc("n_shoots"), "title")
    )
    top_ranked = matched_counts.withColumn("place", rank).where(F.col("place") <= top_n)
    # Referencing n_shoots keeps the counts subplan identical in both branches, so Spark reuses its shuffles.
    title_counts = matched_counts.groupBy("location").agg(
        F.count_if(F.col("n_shoots") > 0).alias("n_titles")
    )
    return top_ranked.join(title_counts, "location").select(
        "location", "place", "title", "n_shoots", "n_titles"
    )


def location_pairs(locations: DataFrame) -> DataFrame:
    """Find location pairs that share at least two titles, with their Jaccard similarity as `overlap`."""
    pairs = find_cooccurring_pairs(
        locations.select("title", "locations").toDF("group", "item")
    )
    return pairs.selectExpr(
        "item_a AS location_a",
        "item_b AS location_b",
        "shared AS shared_titles",
        "shared / (groups_a + groups_b - shared) AS overlap",
    )
