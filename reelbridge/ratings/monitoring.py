"""Monitor a saved model's accuracy against actual ratings from the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.features.view import LOCATION, MODEL_FEATURES, TARGET
from reelbridge.functions.scalars import finite_or_null, utc_date
from reelbridge.operators.documents import filter_json_objects, extract_typed_fields
from reelbridge.operators.joins import lookup_join
from reelbridge.ratings.model import RatingModel, total_effect
from reelbridge.ratings.registry import ModelRegistry
from reelbridge.schemas import ARRAY_FIELDS, IMDB_RATING, TITLE
from reelbridge.sources.scratch import materialize, short_lived
from reelbridge.sources.tables import Table

_PEOPLE_FIELDS = [field for field in ARRAY_FIELDS if field.column in MODEL_FEATURES]

# Multiples of this step sum exactly in floating point, so means are deterministic regardless of row order.
_EFFECT_STEP = 2.0**-36


def monitor_model(
    registry: ModelRegistry,
    name: str,
    events: DataFrame,
    locations: DataFrame,
    output: Table,
) -> DataFrame:
    """Overwrite `output` with a prediction per rated movie event, and `<output>_daily` with daily error metrics.

    An event's cases are the cross product of its distinct cast members, directors and title locations. The
    model is additive, so their mean prediction is computed from three per-feature means without a cross join.
    """
    model = registry.load(name)
    if set(model.features) != set(MODEL_FEATURES):
        raise ValueError(
            f"model {name} does not predict from {', '.join(MODEL_FEATURES)}"
        )
    documents = filter_json_objects(
        events.where(F.lit(model.row_mean is not None)), "full_document"
    )
    movies = extract_typed_fields(
        documents, _PEOPLE_FIELDS, (TITLE, IMDB_RATING), keep=["seq", "cluster_time"]
    )
    with short_lived():
        scored = rated = materialize(
            movies.where(
                F.isnotnull("title") & finite_or_null(F.col(TARGET)).isNotNull()
            ).distinct()
        )
        for field in _PEOPLE_FIELDS:
            people = rated.select(
                "seq", F.explode(F.array_distinct(field.column)).alias(field.column)
            )
            scored = scored.join(
                _mean_effects(model, people, "seq", field.column), "seq"
            )
        title_locations = locations.select(
            "title", F.col("locations").alias(LOCATION)
        ).distinct()
        scored = lookup_join(
            scored, _mean_effects(model, title_locations, "title", LOCATION), "title"
        )
        scored = lookup_join(
            scored, model.titles.withColumn("known", F.lit(True)), "title", "left"
        )
        output.replace(
            scored.select(
                "seq",
                "title",
                utc_date(F.col("cluster_time")).alias("event_day"),
                F.isnotnull("known").alias("known_title"),
                F.expr(" * ".join(f"n_{feature}" for feature in MODEL_FEATURES)).alias(
                    "n_cases"
                ),
                F.col(TARGET).alias("rating"),
                F.lit(model.row_mean).cast("double").alias("baseline"),
                sum(
                    (F.col(f"mean_{feature}") for feature in MODEL_FEATURES),
                    model.intercept,
                ).alias("prediction"),
            )
        )
    metrics = (
        F.count("*").alias("n_events"),
        _rmse("prediction").alias("rmse"),
        _rmse("baseline").alias("baseline_rmse"),
    )
    output.companion("daily").replace(output.read().groupBy("event_day").agg(*metrics))
    return output.read()


def _mean_effects(
    model: RatingModel, df: DataFrame, group_col: str, feature: str
) -> DataFrame:
    effect = F.rint(total_effect([feature]) / _EFFECT_STEP) * _EFFECT_STEP
    agg_exprs = F.count("*").alias(f"n_{feature}"), F.avg(effect).alias(
        f"mean_{feature}"
    )
    return model.with_effects(df).groupBy(group_col).agg(*agg_exprs)


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(F.avg((F.col(prediction_col) - F.col("rating")) ** 2))
