"""Feature table reports that count each movie once, regardless of how many rows it was exploded into."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.functions.scalars import finite_or_null
from reelbridge.operators.graph import hop_counts
from reelbridge.operators.joins import labels, lookup_join, union_by_name
from reelbridge.operators.ordered import SUM, Sequences
from reelbridge.schemas import DETAIL_FIELDS, IMDB_RATING, Field
from reelbridge.sources.scratch import materialize

# The table has no movie ID, so these columns serve as a composite key.
_MOVIE_KEY_COLUMNS = ("title", "year", "imdb_rating")
_NUMERIC_FIELDS = tuple(field for field in DETAIL_FIELDS if field.type != "string")


def director_cast_ratings(features: DataFrame, min_movies: int = 2) -> DataFrame:
    """Return the mean rating of each recurring director and cast member pair, with the director's overall mean."""
    rated = features.dropna(subset=["title", "director"]).where(
        finite_or_null(F.col("imdb_rating")).isNotNull()
    )
    credits = rated.select("director", "cast_member", *_MOVIE_KEY_COLUMNS).distinct()
    pair_stats = credits.groupBy("director", "cast_member").agg(
        F.count("cast_member").alias("n_movies"),
        F.avg("imdb_rating").alias("pair_mean"),
    )
    director_stats = (
        credits.drop("cast_member")
        .distinct()
        .groupBy("director")
        .agg(
            F.count("*").alias("director_movies"),
            F.avg("imdb_rating").alias("director_mean"),
        )
    )
    return lookup_join(
        pair_stats.where(F.col("n_movies") >= min_movies), director_stats, "director"
    )


def genre_country_decade_cube(features: DataFrame) -> DataFrame:
    """Aggregate movies by genre, country and decade with all subtotals; `rolled_up` is the grouping ID."""
    movie_dims = (
        features.where("title IS NOT NULL")
        .select(*_MOVIE_KEY_COLUMNS, "genre", "country")
        .distinct()
    )
    # A movie can have several genres and countries, so deduplicate it within each grouping set.
    grouping_sets = [
        [*_MOVIE_KEY_COLUMNS, *dims]
        for dims in (("genre", "country"), ("genre",), ("country",), ())
    ]
    level = (4 * F.grouping("genre").cast("int") + 2 * F.grouping("country")).alias(
        "level"
    )
    deduplicated = movie_dims.groupingSets(
        grouping_sets, *_MOVIE_KEY_COLUMNS, "genre", "country"
    ).agg(level)
    # A movie has only one decade, so that dimension rolls up without double counting.
    group_cols = ["level", "genre", "country"]
    rating = finite_or_null(F.col("imdb_rating"))
    with_decade = deduplicated.withColumn(
        "decade", F.expr("try_subtract(year, pmod(year, 10))")
    )
    summary = with_decade.groupingSets(
        [[*group_cols, "decade"], group_cols], *group_cols, "decade"
    ).agg(
        F.grouping("decade").alias("without_decade"),
        F.count("*").alias("n_movies"),
        F.count(rating).alias("n_rated"),
        F.avg(rating).alias("mean_rating"),
    )
    return summary.selectExpr(
        "level + without_decade AS rolled_up",
        "genre",
        "country",
        "decade",
        "n_movies",
        "n_rated",
        "mean_rating",
    )


def rating_correlations(features: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between the rating and every other numeric column."""
    feature_fields = [field for field in _NUMERIC_FIELDS if field != IMDB_RATING]
    movies = features.select(
        "title", *[field.column for field in _NUMERIC_FIELDS]
    ).distinct()
    feature_structs = [
        F.struct(
            F.lit(field.column).alias("feature"), _numeric_sort_key(field).alias("x")
        )
        for field in feature_fields
    ]
    pairs = movies.select(
        F.inline(F.array(*feature_structs)), _numeric_sort_key(IMDB_RATING).alias("y")
    )
    pairs = materialize(pairs.where("x.number IS NOT NULL AND y.number IS NOT NULL"))

    unpivoted = pairs.unpivot("feature", ["x", "y"], "axis", "value")
    value_counts = (
        unpivoted.groupBy("feature", "axis", "value").count().select("*", "value.*")
    )
    cumulative_counts = Sequences.of(
        value_counts, ["feature", "axis"], "number", "exact"
    ).running(SUM, {"up_to": F.col("count")})
    ranks = materialize(
        cumulative_counts.rows.selectExpr(
            "feature", "axis", "value", "up_to - (count - 1) / 2 AS rank"
        )
    )
    for axis in "xy":
        rank_lookup = ranks.where(F.col("axis") == axis).selectExpr(
            "feature", f"value AS {axis}", f"rank AS {axis}_rank"
        )
        pairs = lookup_join(pairs, rank_lookup, ["feature", axis])

    all_features = labels(
        features.sparkSession, "feature", [field.column for field in feature_fields]
    )
    return (
        union_by_name(pairs, all_features)
        .groupBy("feature")
        .agg(
            F.count("x").alias("n_pairs"),
            _safe_correlation("x.number", "y.number").alias("pearson"),
            _safe_correlation("x_rank", "y_rank").alias("spearman"),
        )
    )


def _numeric_sort_key(field: Field) -> Column:
    """Build a (double, exact integer) sort key; the integer breaks ties when large values round to the same double."""
    exact = F.col(field.column) if field.type == "bigint" else F.lit(0).cast("bigint")
    return F.struct(
        finite_or_null(F.col(field.column).cast("double")).alias("number"),
        exact.alias("exact"),
    )


def _safe_correlation(x: str, y: str) -> Column:
    """Return the correlation, or null if either column is constant, where `corr` would fail or give rounding noise."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def cast_degrees_of_separation(features: DataFrame) -> DataFrame:
    """Compute each cast member's shortest-path distance, via shared movies, to the member with the most movies."""
    credits = (
        features.dropna(subset=["title", "cast_member"])
        .select("cast_member", "title", "year")
        .distinct()
    )
    memberships = materialize(
        credits.selectExpr("cast_member AS member", "struct(title, year) AS `group`")
    )
    movie_counts = memberships.groupBy("member").agg(F.count("*").alias("n_movies"))
    hops = hop_counts(
        memberships, movie_counts.orderBy(F.desc("n_movies"), "member").limit(1)
    )
    return movie_counts.join(hops, "member", "left").withColumnRenamed(
        "member", "cast_member"
    )
