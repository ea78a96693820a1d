"""Training view statistics, computed from its factors without materialising the full join."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.features.view import (
    CREDIT_COLUMNS,
    LOCATION,
    MODEL_FEATURES,
    TARGET,
    TrainingView,
)
from reelbridge.functions.scalars import finite_or_null, weighted_mean
from reelbridge.operators.joins import (
    count_rows_per_key,
    labels,
    lookup_join,
    union_by_name,
)
from reelbridge.operators.sketches import estimate_join_sizes
from reelbridge.sources.scratch import materialize

_NUMERIC_COLUMNS = ("imdb_votes", "year", "imdb_rating")


def join_fanout(view: TrainingView) -> DataFrame:
    """Return the number of joined rows per title and each title's `share` of the view."""
    factors = view.factors(target=None)
    total_rows = factors.titles.agg(F.sum(F.col("n_rows").cast("double"))).scalar()
    return factors.titles.join(
        count_rows_per_key(factors.shoots, factors.credits, "title"), "title"
    ).select(
        "title",
        "movie_rows",
        "location_rows",
        "feature_rows",
        F.col("n_rows").alias("view_rows"),
        (F.col("left_rows") * F.col("right_rows")).alias("distinct_inputs"),
        (F.col("n_rows") / total_rows).alias("share"),
    )


def column_profile(view: TrainingView) -> DataFrame:
    """Profile each view column: null and distinct counts, top value frequency, min, max, mean and standard deviation."""
    factors = view.factors(CREDIT_COLUMNS, target=None)
    column_groups = (("title",), (LOCATION,), CREDIT_COLUMNS)
    unpivoted = union_by_name(
        labels(
            view.movies.sparkSession, "column_name", itertools.chain(*column_groups)
        ).withColumn("n_rows", F.lit(0)),
        *[
            factors.side_of(group[0]).select(
                F.inline(F.array(*map(_cell, group))), "n_rows"
            )
            for group in column_groups
        ],
    )
    value_counts = materialize(
        unpivoted.groupBy("column_name", "text", "number").agg(
            F.sum("n_rows").alias("weight")
        )
    )
    number, weight = F.col("number"), F.col("weight")
    means = value_counts.groupBy("column_name").agg(
        weighted_mean(number, weight).alias("mean")
    )
    non_null_weight = F.when(F.col("text").isNotNull(), weight).otherwise(0)
    # Safe to broadcast: `means` has only one row per column.
    return (
        value_counts.join(F.broadcast(means), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(weight).alias("n_rows"),
            F.sum(weight - non_null_weight).alias("n_null"),
            F.count("text").alias("n_distinct"),
            F.max(non_null_weight).alias("top_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.max("mean").alias("mean_value"),
            F.sqrt(weighted_mean((number - F.col("mean")) ** 2, weight)).alias(
                "stddev_value"
            ),
        )
    )


def _cell(column: str) -> Column:
    value, number = F.col(column), F.lit(None)
    if column in _NUMERIC_COLUMNS:
        # Adding zero normalises -0.0 to 0.0.
        value = number = finite_or_null(value) + 0
    return F.struct(
        F.lit(column).alias("column_name"),
        value.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )


def ratings_by_location(view: TrainingView) -> DataFrame:
    """Average the rating at each location over view rows (`row_mean`) and over titles (`title_mean`)."""
    factors = view.factors([LOCATION])
    ratings = factors.credits.groupBy("title").agg(
        weighted_mean(F.col(TARGET), F.col("copies")).alias("rating")
    )
    return (
        lookup_join(factors.shoots, ratings, "title")
        .groupBy(LOCATION)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            weighted_mean(F.col("rating"), F.col("n_rows")).alias("row_mean"),
            F.count("*").alias("n_titles"),
            F.avg("rating").alias("title_mean"),
        )
    )


def feature_cardinality(view: TrainingView) -> DataFrame:
    """For each feature subset, count the training rows with no nulls in it and estimate its cardinality."""
    factors = view.factors()
    feature_names = sorted(MODEL_FEATURES)
    subsets = [
        subset
        for size in range(len(feature_names))
        for subset in itertools.combinations(feature_names, size + 1)
    ]

    def project_subsets(df: DataFrame, count_expr: str) -> DataFrame:
        subset_structs = []
        for subset in subsets:
            value = F.array(*[name for name in subset if name in df.columns]).cast(
                "array<string>"
            )
            subset_structs.append(
                F.struct(
                    F.lit(",".join(subset)).alias("features"), value.alias("value")
                )
            )
        projected = df.select(
            "title",
            F.expr(count_expr).alias("copies"),
            F.inline(F.array(*subset_structs)),
        )
        return projected.where(F.forall("value", lambda value: value.isNotNull()))

    shoots = project_subsets(factors.shoots, "copies * movie_rows")
    credits = project_subsets(factors.credits, "copies")
    all_subsets = labels(view.movies.sparkSession, "features", map(",".join, subsets))
    return all_subsets.join(
        estimate_join_sizes(shoots, credits, "features", "title"), "features", "left"
    ).fillna(0)
