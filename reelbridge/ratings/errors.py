"""Row-level error metrics for rating models, computed from the training view's factors.

A view row's error is the sum of a credit term and a shoot term, and credits and shoots are cross-joined
within a title. The row-level mean and variance are therefore the sums of those of the two terms.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.features.view import LOCATION, Factors
from reelbridge.functions.scalars import weighted_mean
from reelbridge.ratings.model import (
    RatingModel,
    join_effects,
    explode_by_model,
    lookup_by_model,
    union_model_effects,
    total_effect,
)

# Split by title only, so rows produced by join fan-out cannot leak across folds.
NUM_FOLDS = 5
FOLD_EXPR = f"pmod(xxhash64(title), {NUM_FOLDS})"
HELD_OUT = f"{FOLD_EXPR} = 0"
NOT_HELD_OUT = f"{FOLD_EXPR} != 0"


def compute_title_errors(
    factors: Factors,
    models: Mapping[str, RatingModel],
    title_filters: Mapping[str, str],
) -> DataFrame:
    """Evaluate each `model` on the titles matching its SQL predicate.

    Returns one row per model and title with `n_rows`, `mean_rating`, `mean_prediction`, the mean squared
    error `mse`, and `baseline_mse`. The baseline predicts the mean of the model's training rows.
    """
    effects = union_model_effects(models)
    credit_features = list(
        dict.fromkeys(
            name
            for model in models.values()
            for name in model.features
            if name != LOCATION
        )
    )
    rating = F.col(factors.target)
    share = F.col("share")
    error = (
        lookup_by_model({name: model.intercept for name, model in models.items()})
        + total_effect(credit_features)
        - rating
    )
    baseline_error = (
        lookup_by_model({name: model.row_mean for name, model in models.items()})
        - rating
    )
    credits = join_effects(
        explode_by_model(factors.credits, title_filters),
        effects,
        credit_features,
        ["model"],
    )
    credit_moments = credits.groupBy("model", "title_id", "title").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(share * rating).alias("mean_rating"),
        F.sum(share * baseline_error**2).alias("baseline_mse"),
        F.sum(share * error).alias("credit_mean"),
        F.sum(share * error**2).alias("credit_square"),
    )
    shoots = join_effects(
        explode_by_model(factors.shoots, title_filters), effects, [LOCATION], ["model"]
    )
    shoot_moments = shoots.groupBy("model", "title_id").agg(
        F.sum(share * total_effect([LOCATION])).alias("shoot_mean"),
        F.sum(share * total_effect([LOCATION]) ** 2).alias("shoot_square"),
    )
    return credit_moments.join(shoot_moments, ["model", "title_id"]).selectExpr(
        "model",
        "title",
        "n_rows",
        "mean_rating",
        "mean_rating + credit_mean + shoot_mean AS mean_prediction",
        "greatest(credit_square + 2 * credit_mean * shoot_mean + shoot_square, 0D) AS mse",
        "baseline_mse",
    )


def aggregate_errors(errors: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `compute_title_errors` output into `n_rows`, `rmse` and `baseline_rmse`, weighted by view row count."""
    return errors.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sqrt(weighted_mean(F.col("mse"), F.col("n_rows"))).alias("rmse"),
        F.sqrt(weighted_mean(F.col("baseline_mse"), F.col("n_rows"))).alias(
            "baseline_rmse"
        ),
    )


def evaluate_models(
    factors: Factors, models: Mapping[str, RatingModel], title_filter: str = HELD_OUT
) -> dict[str, dict]:
    """Return each model's aggregate errors on the same titles. The errors are None if no titles match."""
    metrics = aggregate_errors(
        compute_title_errors(factors, models, dict.fromkeys(models, title_filter)),
        "model",
    )
    report = {
        name: {"n_rows": 0, "rmse": None, "baseline_rmse": None} for name in models
    }
    for row in metrics.collect():
        report[row.model].update(
            n_rows=row.n_rows, rmse=row.rmse, baseline_rmse=row.baseline_rmse
        )
    return report
