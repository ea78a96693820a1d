"""Additive rating model: an intercept plus one effect per categorical value.

The cardinality of people and addresses grows with the data, so effects are stored in a DataFrame and joined
at scoring time. Neither the vocabulary nor the coefficients need to fit on one machine.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.operators.joins import lookup_join, union_by_name

EFFECTS_SCHEMA = "feature string, value string, effect double"


@dataclass(frozen=True)
class RatingModel:
    """A model fitted to `titles`. `row_mean` is the mean target of their view rows, or None if there were none."""

    features: tuple[str, ...]
    intercept: float
    row_mean: float | None
    effects: DataFrame
    titles: DataFrame
    settings: dict = field(default_factory=dict)

    def with_effects(self, df: DataFrame) -> DataFrame:
        """Add `<feature>_effect` for each model feature in `df`. The effect is null for null or unseen values."""
        return join_effects(
            df, self.effects, [name for name in self.features if name in df.columns]
        )

    def prediction(self) -> Column:
        """Return the intercept plus the effect columns added by `with_effects`."""
        return (self.intercept + total_effect(self.features)).alias("prediction")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, resolving features by name. Null and unseen values contribute zero."""
        if missing := [name for name in self.features if name not in df.columns]:
            raise ValueError(f"cannot score rows without {missing}")
        return self.with_effects(df).select(*df.columns, self.prediction())

    def predicts_like(self, other: "RatingModel") -> bool:
        """Return whether both models produce identical predictions for every input."""
        if (self.features, self.intercept) != (other.features, other.intercept):
            return False
        combined_effects = union_by_name(self.effects, other.effects)
        return (
            combined_effects.groupBy(*combined_effects.columns)
            .count()
            .where("count != 2")
            .isEmpty()
        )


def join_effects(
    df: DataFrame,
    effects: DataFrame,
    features: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Left-join each feature's effect, using the feature value and `extra_keys` as join keys."""
    for name in features:
        lookup = effects.where(F.col("feature") == name).selectExpr(
            *extra_keys, "value AS _value", f"effect AS {name}_effect"
        )
        keyed = df.withColumn("_value", F.col(name).cast("string"))
        df = lookup_join(keyed, lookup, [*extra_keys, "_value"], "left").drop("_value")
    return df


def total_effect(features: Sequence[str]) -> Column:
    """Sum the `<feature>_effect` columns, treating nulls as zero."""
    return sum((F.zeroifnull(f"{name}_effect") for name in features), F.lit(0.0))


def union_model_effects(models: Mapping[str, RatingModel]) -> DataFrame:
    """Union the effects of multiple models, tagging each row with its `model` name."""
    return union_by_name(
        *[
            model.effects.withColumn("model", F.lit(name))
            for name, model in models.items()
        ]
    )


def lookup_by_model(values: Mapping[str, float | None]) -> Column:
    """Return an expression that looks up each row's `model` in `values`."""
    literals = F.array(*[F.lit(value).cast("double") for value in values.values()])
    return F.map_from_arrays(F.lit(list(values)), literals)[F.col("model")]


def explode_by_model(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Explode each row into one row per `model` whose SQL predicate it matches."""
    model_names = F.array(
        *[F.when(F.expr(condition), name) for name, condition in conditions.items()]
    )
    return df.withColumn("model", F.explode(model_names)).where("model IS NOT NULL")
