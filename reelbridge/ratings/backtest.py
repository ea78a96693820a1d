"""Backtest the rating model on titles newer than its training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.features.view import LOCATION, MODEL_FEATURES, TARGET, TrainingView
from reelbridge.operators.joins import lookup_join
from reelbridge.operators.ordered import SUM, aggregate_as_of
from reelbridge.ratings.fitting import fit_model
from reelbridge.ratings.model import RatingModel, total_effect
from reelbridge.sources.scratch import materialize

_SHOOT_GROUP_KEYS = ["title", "location_seen"]
_SEEN_FLAG_COLUMNS = ["location_seen", "director_seen", "cast_seen"]


def backtest(view: TrainingView, first_tested_year: int) -> DataFrame:
    """Report test errors, grouped by which feature values were seen in training.

    The test set contains every title with a row from `first_tested_year` or later.
    """
    factors = view.factors([*MODEL_FEATURES, "year"])
    test_titles = materialize(
        factors.credits.where(F.col("year") >= first_tested_year)
        .select("title")
        .distinct()
    )
    model = fit_model(factors.without(test_titles))
    test_titles = test_titles.where(F.lit(model.row_mean is not None))
    shoots, credits = (
        model.with_effects(lookup_join(factor, test_titles, "title", "left_semi"))
        for factor in (factors.shoots, factors.credits)
    )
    errors = _sum_errors_over_shoots(
        _credit_errors(credits, model), _shoot_effects(shoots)
    )
    error_sums = errors.groupBy(*_SEEN_FLAG_COLUMNS).agg(
        F.expr("sum(copies * all_weight) AS n_rows"),
        F.expr(
            "sum(baseline_error * baseline_error * copies * all_weight) AS baseline"
        ),
        F.expr("greatest(sum(copies * squared), 0D) AS squared"),
        F.expr("greatest(sum(copies * absolute), 0D) AS absolute"),
    )
    return error_sums.selectExpr(
        *_SEEN_FLAG_COLUMNS,
        "n_rows",
        "sqrt(baseline / n_rows) AS baseline_rmse",
        "sqrt(squared / n_rows) AS rmse",
        # MAE equals RMSE when all errors are equal; cap it so floating-point rounding cannot push it above RMSE.
        "least(absolute / n_rows, sqrt(squared / n_rows)) AS mae",
    )


def _shoot_effects(shoots: DataFrame) -> DataFrame:
    return shoots.select(
        "title",
        F.col("location_effect").isNotNull().alias("location_seen"),
        total_effect([LOCATION]).alias("effect"),
        F.expr("copies * movie_rows AS weight"),
    )


def _credit_errors(credits: DataFrame, model: RatingModel) -> DataFrame:
    return credits.select(
        "title",
        "copies",
        F.col("director_effect").isNotNull().alias("director_seen"),
        F.col("cast_member_effect").isNotNull().alias("cast_seen"),
        (
            model.intercept + total_effect(["director", "cast_member"]) - F.col(TARGET)
        ).alias("error"),
        (F.lit(model.row_mean) - F.col(TARGET)).alias("baseline_error"),
    )


def _sum_errors_over_shoots(credits: DataFrame, shoots: DataFrame) -> DataFrame:
    """Sum each credit's `squared` and `absolute` errors separately over its title's seen and unseen locations.

    A view row's error is its credit's `error` plus its shoot's `effect`. Squared errors are computed from
    weighted sums over the shoots. Absolute errors also need totals for the shoots with `effect <= -error`,
    where the row's error is non-positive. These come from a cumulative sum ordered by `effect`.
    """
    totals = shoots.groupBy(*_SHOOT_GROUP_KEYS).agg(
        F.expr("sum(weight) AS all_weight"),
        F.expr("sum(weight * effect) AS all_effect"),
        F.expr("sum(weight * effect * effect) AS all_square"),
    )
    thresholds = materialize(
        lookup_join(credits, totals, "title").withColumn("effect", -F.col("error"))
    )
    effects = shoots.selectExpr(
        *_SHOOT_GROUP_KEYS,
        "effect",
        "weight AS low_weight",
        "weight * effect AS low_effect",
    )
    return aggregate_as_of(
        thresholds,
        effects,
        _SHOOT_GROUP_KEYS,
        "effect",
        SUM,
        "low_weight",
        "low_effect",
    ).selectExpr(
        "*",
        "all_weight * error * error + 2 * error * all_effect + all_square AS squared",
        "all_weight * error + all_effect - 2 * zeroifnull(low_weight * error + low_effect) AS absolute",
    )
