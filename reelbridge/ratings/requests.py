"""Parse prediction requests, `{"payload": {"row": {"values": [...]}}}`, and compare them with the training data."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.features.view import LOCATION, Factors
from reelbridge.functions import json_values as J
from reelbridge.functions.scalars import count_true, utc_date
from reelbridge.operators.documents import (
    with_column_computed_once,
    parse_json_objects,
    value_at,
)
from reelbridge.operators.joins import lookup_join

# Positional order of the feature values in a request.
REQUEST_FEATURES = ("cast_member", "director", LOCATION)
_VALUES_PATH = "payload.row.values"


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse requests into feature columns and deduplicate. Invalid ones get a `reason`: `json`, `shape` or `type`."""
    values = [
        value_at(f"{_VALUES_PATH}[{index}]") for index in range(len(REQUEST_FEATURES))
    ]
    reason = F.when(F.col("parsed").isNull(), "json")
    reason = reason.when(
        ~F.array_size(J.array_elements(value_at(_VALUES_PATH))).eqNullSafe(len(values)),
        "shape",
    )
    for value in values:
        reason = reason.when(~(J.is_string(value) | J.is_blank(value)), "type")
    is_valid = F.col("reason").isNull()
    feature_cols = [
        F.when(is_valid, J.as_string(value)).alias(name)
        for name, value in zip(REQUEST_FEATURES, values)
    ]
    validated = with_column_computed_once(
        parse_json_objects(requests, "body"), "reason", reason
    )
    rejected_body = F.when(~is_valid, F.col("body")).alias("body")
    return validated.select(
        "request_id", "requested_at", *feature_cols, "reason", rejected_body
    ).distinct()


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return the ID, timestamp and feature columns of each distinct valid request."""
    return decode_requests(requests).where("reason IS NULL").drop("reason", "body")


def compute_feature_drift(factors: Factors, requests: DataFrame) -> DataFrame:
    """Count requests whose value is null or unseen in training, per UTC day and feature."""
    dated_requests = valid_requests(requests).withColumn(
        "request_day", utc_date(F.col("requested_at"))
    )
    request_values = dated_requests.unpivot(
        "request_day", list(REQUEST_FEATURES), "feature", "value"
    )
    training_values = (
        factors.values()
        .select("feature", "value", F.lit(True).alias("seen"))
        .distinct()
    )
    value_counts = lookup_join(
        request_values.groupBy(*request_values.columns).count(),
        training_values,
        ["feature", "value"],
        "left",
    )
    is_unseen = "value IS NOT NULL AND seen IS NULL"
    return value_counts.groupBy("request_day", "feature").agg(
        F.expr("sum(count) AS n_requests"),
        F.expr("sum(if(value IS NULL, count, 0)) AS n_null"),
        F.expr(f"sum(if({is_unseen}, count, 0)) AS n_unseen"),
        F.expr(f"count_if({is_unseen}) AS n_unseen_values"),
    )


def find_misordered_requests(factors: Factors, requests: DataFrame) -> DataFrame:
    """Find requests that match more training values when reordered, and return the best permutation of each.

    Values are bound by position, so a client that swaps two of them silently gets an uninformative prediction.
    """
    # The collected set is bounded: a value appears in at most three features.
    features_by_value = factors.values().groupBy("value").agg(F.collect_set("feature"))
    df = valid_requests(requests)
    for name in REQUEST_FEATURES:
        df = lookup_join(
            df, features_by_value.toDF(name, f"{name}_roles"), name, "left"
        )

    def count_known_values(order: tuple[str, ...]) -> Column:
        return count_true(
            [
                F.array_contains(f"{source_col}_roles", feature)
                for feature, source_col in zip(REQUEST_FEATURES, order)
            ]
        )

    candidates = [
        F.struct(
            count_known_values(order).alias("n_known"),
            F.lit(-index).alias("preference"),
            *[
                F.col(source_col).alias(feature)
                for feature, source_col in zip(REQUEST_FEATURES, order)
            ],
        )
        for index, order in enumerate(itertools.permutations(REQUEST_FEATURES))
    ]
    n_known_as_sent = count_known_values(REQUEST_FEATURES).alias("n_known_as_sent")
    best_candidates = df.select(
        "request_id", n_known_as_sent, F.greatest(*candidates).alias("best")
    )
    misordered = best_candidates.select("*", "best.*").where(
        "n_known > n_known_as_sent"
    )
    return misordered.select(
        "request_id", *REQUEST_FEATURES, "n_known", "n_known_as_sent"
    )
