"""Jobs that train, compare and validate rating models."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.features.view import MODEL_FEATURES, TARGET, Factors, TrainingView
from reelbridge.functions.scalars import weighted_mean
from reelbridge.operators.joins import labels, union_by_name, tiled_join
from reelbridge.ratings.errors import (
    FOLD_EXPR,
    NUM_FOLDS,
    HELD_OUT,
    NOT_HELD_OUT,
    evaluate_models,
    aggregate_errors,
    compute_title_errors,
)
from reelbridge.ratings.fitting import (
    ModelSpec,
    build_baseline_model,
    fit_model,
    fit_models,
)
from reelbridge.ratings.model import RatingModel, lookup_by_model
from reelbridge.ratings.registry import ModelRegistry
from reelbridge.sources.scratch import materialize
from reelbridge.sources.tables import Table

_log = logging.getLogger(__name__)

SEARCH_TRAIN_FILTER = f"{FOLD_EXPR} >= 2"
SEARCH_VALIDATION_FILTER = f"{FOLD_EXPR} = 1"


def train_model(
    view: TrainingView,
    registry: ModelRegistry,
    name: str,
    features: Sequence[str] = MODEL_FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Fit a model on 80% of the titles, save it with its holdout metrics, and score the view.

    Returns one row per distinct combination of title and features, scored by the model reloaded from the registry.
    """
    factors = view.factors(features, target)
    model = fit_model(factors, ModelSpec(features, NOT_HELD_OUT))
    metrics = evaluate_models(factors, {name: model})[name]
    _log.info("model %s on held-out titles: %s", name, metrics)
    reloaded_model = registry.load(name, registry.save(name, model, metrics))
    if not reloaded_model.predicts_like(model):
        raise OSError(
            f"model {name} did not come back from the registry as it was saved"
        )
    return _score_distinct_inputs(reloaded_model, factors)


def _score_distinct_inputs(model: RatingModel, factors: Factors) -> DataFrame:
    """Score the distinct view rows. Each side is aggregated and scored first to avoid shuffling the join output."""

    def aggregate_and_score(df: DataFrame, *agg_exprs: Column) -> DataFrame:
        feature_columns = [name for name in model.features if name in df.columns]
        return materialize(
            model.with_effects(df.groupBy("title", *feature_columns).agg(*agg_exprs))
        )

    mean_rating = weighted_mean(F.col(factors.target), F.col("copies")).alias(
        "mean_rating"
    )
    shoots_df = aggregate_and_score(
        factors.shoots, F.expr("sum(copies * movie_rows) AS shoot_copies")
    )
    credits_df = aggregate_and_score(
        factors.credits, F.expr("sum(copies) AS credit_copies"), mean_rating
    )
    return tiled_join(shoots_df, credits_df, "title").select(
        "title",
        *model.features,
        F.expr("shoot_copies * credit_copies AS n_rows"),
        "mean_rating",
        F.expr(HELD_OUT).alias("held_out"),
        model.prediction(),
    )


def cross_validate(view: TrainingView, report_table: Table) -> DataFrame:
    """Return out-of-fold scores per title and write each fold's model and baseline errors to `report_table`."""
    factors = view.factors()
    fold_filters = {str(fold): f"{FOLD_EXPR} = {fold}" for fold in range(NUM_FOLDS)}
    models = fit_models(
        factors,
        {fold: ModelSpec(titles=f"NOT {expr}") for fold, expr in fold_filters.items()},
    )
    errors_df = materialize(
        compute_title_errors(factors, models, fold_filters).withColumn(
            "fold", F.col("model").cast("int")
        )
    )
    report_table.replace(aggregate_errors(errors_df, "fold"))
    # RMSE is at least the absolute difference of the means; clamp it so rounding cannot violate that bound.
    rmse_expr = "greatest(sqrt(mse), abs(mean_prediction - mean_rating)) AS rmse"
    return errors_df.selectExpr(
        "title", "fold", "n_rows", "mean_rating", "mean_prediction", rmse_expr
    )


def search_models(view: TrainingView, registry: ModelRegistry, name: str) -> DataFrame:
    """Fit candidates on 60% of the titles, validate on 20%, then test and save the best model."""
    factors = view.factors()
    specs = {
        "blended": ModelSpec(titles=SEARCH_TRAIN_FILTER),
        "blended_people": ModelSpec(("director", "cast_member"), SEARCH_TRAIN_FILTER),
        "stagewise_light": ModelSpec(titles=SEARCH_TRAIN_FILTER, penalty=1.0),
        "stagewise_heavy": ModelSpec(titles=SEARCH_TRAIN_FILTER, penalty=8.0),
    }
    models = fit_models(factors, specs)
    models["mean"] = build_baseline_model(registry.spark, models["blended"].row_mean)
    val_rmse = {
        n: metrics["rmse"]
        for n, metrics in evaluate_models(
            factors, models, SEARCH_VALIDATION_FILTER
        ).items()
    }
    best = min(models, key=lambda candidate: (val_rmse[candidate] or 0.0, candidate))
    test_metrics = evaluate_models(
        factors, {candidate: models[candidate] for candidate in (best, "mean")}
    )
    registry.save(
        name,
        models[best],
        {"candidate": best, "validation_rmse": val_rmse[best], **test_metrics[best]},
    )
    return labels(registry.spark, "model", models).select(
        F.col("model").alias("candidate"),
        factors.titles.agg(F.zeroifnull(F.sum("n_rows"))).scalar().alias("n_rows"),
        lookup_by_model(val_rmse).alias("validation_rmse"),
        (F.col("model") == best).alias("chosen"),
        lookup_by_model(
            {candidate: metrics["rmse"] for candidate, metrics in test_metrics.items()}
        ).alias("test_rmse"),
    )


def feature_importance(view: TrainingView) -> DataFrame:
    """Compute drop-column importance: the increase in holdout RMSE when refitting without each feature."""
    factors = view.factors()
    specs = {
        omitted: ModelSpec(
            [name for name in MODEL_FEATURES if name != omitted], NOT_HELD_OUT
        )
        for omitted in ("nothing", *MODEL_FEATURES)
    }
    rmse = {
        name: metrics["rmse"]
        for name, metrics in evaluate_models(
            factors, fit_models(factors, specs)
        ).items()
    }
    values_df = union_by_name(
        factors.values(), labels(view.movies.sparkSession, "feature", MODEL_FEATURES)
    )
    full_rmse = F.lit(rmse["nothing"]).cast("double")
    reduced_rmse = lookup_by_model(rmse)
    cardinality_df = values_df.groupBy(F.col("feature").alias("model")).agg(
        F.count_distinct("value").alias("n_values")
    )
    return cardinality_df.select(
        F.col("model").alias("feature"),
        "n_values",
        full_rmse.alias("full_rmse"),
        reduced_rmse.alias("reduced_rmse"),
        (reduced_rmse - full_rmse).alias("importance"),
    )
