"""Fit rating models to the factors of the training view.

A title is one observation of a rating regardless of join fan-out, so each title has weight 1.
An additional fixed weight is distributed in proportion to view row count. Titles that account for much of
the view are then fitted closely, without letting a long-running series dominate the fit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbridge.features.view import LOCATION, MODEL_FEATURES, Factors
from reelbridge.functions.scalars import weighted_mean
from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.ratings.blending import fit_blended_effects
from reelbridge.ratings.model import (
    EFFECTS_SCHEMA,
    RatingModel,
    explode_by_model,
    lookup_by_model,
)
from reelbridge.sources.scratch import materialize, empty_dataframe

# Total additional weight, in titles, distributed in proportion to view row count.
ROW_WEIGHT = 100


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration for one model, fitted to the titles matching the SQL predicate `titles`.

    Without a `penalty` the model is `blended`: each feature's shrinkage is learned from those titles.
    With one it is `stagewise`: features are ridge-fitted to the remaining residuals in order, with location last.
    """

    features: Sequence[str] = MODEL_FEATURES
    titles: str = "true"
    penalty: float | None = None

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError("a model needs at least one feature")

    @property
    def kind(self) -> str:
        return "blended" if self.penalty is None else "stagewise"


class _TrainingStats(NamedTuple):
    """Row count and target means of a model's training data. A model with no training rows predicts 0."""

    view_rows: float = 0.0
    intercept: float = 0.0
    row_mean: float | None = None


def fit_model(factors: Factors, spec: ModelSpec = ModelSpec()) -> RatingModel:
    """Fit a single model. Defaults to the standard blended model trained on all titles."""
    return fit_models(factors, {"only": spec})["only"]


def fit_models(
    factors: Factors, recipes: Mapping[str, ModelSpec]
) -> dict[str, RatingModel]:
    """Fit multiple named models, such as folds or candidates. Models of the same kind are batched to share shuffles."""
    totals = _compute_training_stats(factors, recipes)
    effects = {}
    for kind, fit in (("blended", _fit_blended), ("stagewise", _fit_stagewise)):
        if matching_specs := {
            name: spec for name, spec in recipes.items() if spec.kind == kind
        }:
            effects[kind] = fit(factors, matching_specs, totals)
    return {
        name: RatingModel(
            features=tuple(spec.features),
            intercept=totals[name].intercept,
            row_mean=totals[name].row_mean,
            effects=effects[spec.kind].where(F.col("model") == name).drop("model"),
            titles=factors.titles.where(spec.titles).select("title"),
            settings={"kind": spec.kind, **asdict(spec)},
        )
        for name, spec in recipes.items()
    }


def build_baseline_model(spark: SparkSession, row_mean: float | None) -> RatingModel:
    """Return a baseline model that always predicts the mean of the training rows."""
    empty_tables = empty_dataframe(spark, EFFECTS_SCHEMA), empty_dataframe(
        spark, "title string"
    )
    return RatingModel((), row_mean or 0.0, row_mean, *empty_tables, {"kind": "mean"})


def _compute_training_stats(
    factors: Factors, recipes: Mapping[str, ModelSpec]
) -> dict[str, _TrainingStats]:
    titles = explode_by_model(
        factors.titles, {name: spec.titles for name, spec in recipes.items()}
    )
    mean = F.col("title_mean")
    view_rows = F.col("n_rows").cast("double")
    aggregates = titles.groupBy("model").agg(
        F.count("*"), F.sum(mean), F.sum(view_rows), weighted_mean(mean, view_rows)
    )
    totals = dict.fromkeys(recipes, _TrainingStats())
    for name, n_titles, title_sum, n_rows, row_mean in aggregates.collect():
        totals[name] = _TrainingStats(
            n_rows,
            (title_sum + ROW_WEIGHT * row_mean) / (n_titles + ROW_WEIGHT),
            row_mean,
        )
    return totals


def _compute_residuals(
    factor_df: DataFrame,
    target: str,
    recipes: Mapping[str, ModelSpec],
    totals: Mapping[str, _TrainingStats],
) -> DataFrame:
    """Return each `model`'s training rows from a factor, with their `weight` and `residual` from its intercept."""
    df = explode_by_model(
        factor_df, {name: spec.titles for name, spec in recipes.items()}
    )
    row_share = F.col("n_rows") / lookup_by_model(
        {name: totals[name].view_rows for name in recipes}
    )
    residual = F.col(target) - lookup_by_model(
        {name: totals[name].intercept for name in recipes}
    )
    return df.withColumns(
        {"weight": F.col("share") + ROW_WEIGHT * row_share, "residual": residual}
    )


def _fit_blended(
    factors: Factors,
    recipes: Mapping[str, ModelSpec],
    totals: Mapping[str, _TrainingStats],
) -> DataFrame:
    row_dfs, title_dfs = [], []
    for feature in _ordered_features(recipes):
        matching_specs = {
            name: spec for name, spec in recipes.items() if feature in spec.features
        }
        if feature == LOCATION:
            row_residuals = title_residuals = _compute_residuals(
                factors.shoots, "title_mean", matching_specs, totals
            )
        else:
            row_residuals = _compute_residuals(
                factors.credits, factors.target, matching_specs, totals
            )
            title_residuals = _aggregate_credits(row_residuals, feature)
        row_dfs.append(
            _to_feature_value_rows(row_residuals, feature, "weight", "residual")
        )
        title_dfs.append(
            _to_feature_value_rows(
                title_residuals, feature, "title_id", "share", "weight", "residual"
            )
        )
    return fit_blended_effects(
        union_by_name(*title_dfs),
        union_by_name(*row_dfs),
        {name: spec.features for name, spec in recipes.items()},
    )


def _fit_stagewise(
    factors: Factors,
    recipes: Mapping[str, ModelSpec],
    totals: Mapping[str, _TrainingStats],
) -> DataFrame:
    residuals = _compute_residuals(factors.credits, factors.target, recipes, totals)
    stage_effects = []
    for feature in _ordered_features(recipes):
        if feature == LOCATION:
            # Without the merge hint, Spark would broadcast shoots: it has more rows than titles but compresses well.
            titles = _aggregate_credits(residuals).drop("share").hint("merge")
            residuals = lookup_join(factors.shoots, titles, "title_id").withColumn(
                "weight", F.expr("weight * share")
            )
        penalty = lookup_by_model(
            {
                name: spec.penalty if feature in spec.features else None
                for name, spec in recipes.items()
            }
        )
        ridge_effect = F.expr("sum(weight * residual)") / (F.sum("weight") + penalty)
        effects = (
            residuals.where(penalty.isNotNull())
            .groupBy("model", feature)
            .agg(ridge_effect.alias("effect"))
        )
        stage_effects.append(_to_feature_value_rows(effects, feature, "effect"))
        residuals = lookup_join(residuals, effects, ["model", feature], "left")
        residuals = residuals.withColumn(
            "residual", F.col("residual") - F.zeroifnull("effect")
        ).drop("effect")
    return materialize(union_by_name(*stage_effects))


def _ordered_features(recipes: Mapping[str, ModelSpec]) -> list[str]:
    features = dict.fromkeys(
        feature for spec in recipes.values() for feature in spec.features
    )
    return sorted(features, key=lambda name: name == LOCATION)


def _aggregate_credits(credits: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate credits by model, title and `group_cols`."""
    residual = weighted_mean(F.col("residual"), F.col("weight")).alias("residual")
    sums = [F.sum(name).alias(name) for name in ("share", "weight")]
    return credits.groupBy("model", "title_id", *group_cols).agg(*sums, residual)


def _to_feature_value_rows(df: DataFrame, feature: str, *columns: str) -> DataFrame:
    non_null = df.where(F.col(feature).isNotNull())
    return non_null.selectExpr(
        "model", f"'{feature}' AS feature", f"string({feature}) AS value", *columns
    )
