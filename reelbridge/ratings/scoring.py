"""Score and explain prediction requests, and predict ratings for unrated titles."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.features.view import LOCATION, TARGET, Factors, TrainingView
from reelbridge.functions.scalars import finite_or_null, weighted_mean
from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.ratings.fitting import fit_model
from reelbridge.ratings.model import RatingModel, total_effect
from reelbridge.ratings.registry import ModelRegistry
from reelbridge.ratings.requests import (
    REQUEST_FEATURES,
    decode_requests,
    valid_requests,
)
from reelbridge.sources.scratch import materialize
from reelbridge.sources.tables import Table
from reelbridge.writeback.collection import Collection


def score_requests(
    registry: ModelRegistry, name: str, requests: DataFrame, output: Table
) -> DataFrame:
    """Overwrite `output` with the saved model's predictions, and `<output>_rejects` with the invalid requests."""
    model = registry.load(name)
    decoded = materialize(decode_requests(requests))
    output.companion("rejects").replace(
        decoded.where("reason IS NOT NULL").drop(*REQUEST_FEATURES)
    )
    output.replace(
        model.predict(
            decoded.where("reason IS NULL").select("request_id", *REQUEST_FEATURES)
        )
    )
    return output.read()


def explain_requests(
    model: RatingModel, factors: Factors, requests: DataFrame
) -> DataFrame:
    """Decompose each prediction's difference from the training row mean into per-feature contributions.

    A feature's contribution is its effect minus its mean effect over the training rows, which is its Shapley
    value in an additive model. The model's mean error on those rows is split equally across the features.
    """
    training_effects = lookup_join(
        factors.values(model.features), model.effects, ["feature", "value"], "left"
    )
    mean_effects = dict(
        training_effects.groupBy("feature")
        .agg(weighted_mean(F.zeroifnull("effect"), F.col("n_rows")))
        .collect()
    )
    baseline = model.intercept if model.row_mean is None else model.row_mean
    bias_per_feature = (model.intercept + sum(mean_effects.values()) - baseline) / len(
        model.features
    )
    effect_cols = {
        "cast_member": "cast_effect",
        "director": "director_effect",
        LOCATION: "location_effect",
    }
    return model.with_effects(valid_requests(requests)).select(
        "request_id",
        *REQUEST_FEATURES,
        F.lit(baseline).alias("baseline"),
        *[
            (
                total_effect([name]) - mean_effects.get(name, 0.0) + bias_per_feature
            ).alias(column)
            for name, column in effect_cols.items()
        ],
        model.prediction(),
    )


def rate_unrated_titles(view: TrainingView, collection: Collection) -> DataFrame:
    """Predict ratings for the view's unrated titles and write them back to their documents as `predicted_rating`."""
    model = fit_model(view.factors())
    rated_titles = (
        view.features.where(finite_or_null(F.col(TARGET)).isNotNull())
        .select("title")
        .distinct()
    )
    features = lookup_join(view.features, rated_titles, "title", "left_anti").where(
        F.lit(model.row_mean is not None)
    )
    unrated_factors = replace(view, features=features).factors(target=None)

    # Credits and shoots are cross-joined within a title, so their mean, min and max effects are additive.
    credit_stats = _effect_ranges(model, unrated_factors.credits)
    shoot_stats = _effect_ranges(model, unrated_factors.shoots)
    scores = (
        union_by_name(credit_stats, shoot_stats)
        .groupBy("title")
        .agg(
            *[
                (model.intercept + F.sum(stat)).alias(stat)
                for stat in ("mean", "low", "high")
            ],
            F.max("n_rows").alias("n_rows"),
        )
    )
    document_counts = collection.table.read().groupBy("title").count()
    predictions = materialize(
        scores.join(document_counts, "title", "left").selectExpr(
            "title",
            "n_rows",
            "least(greatest(mean, low), high) AS predicted_rating",
            "low AS min_prediction",
            "high AS max_prediction",
            "zeroifnull(count) AS n_documents",
        )
    )
    collection.set_by_title(predictions, "predicted_rating")
    return predictions


def _effect_ranges(model: RatingModel, factor_df: DataFrame) -> DataFrame:
    effect = total_effect(
        [name for name in model.features if name in factor_df.columns]
    )
    return (
        model.with_effects(factor_df)
        .groupBy("title")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("share") * effect).alias("mean"),
            F.min(effect).alias("low"),
            F.max(effect).alias("high"),
        )
    )
