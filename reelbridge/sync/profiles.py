"""Profile the documents and the change feed to plan and monitor the sync."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbridge.functions.scalars import utc_date
from reelbridge.operators.documents import path_counts
from reelbridge.operators.joins import union_by_name
from reelbridge.operators.sketches import (
    distinct_sketch,
    frequent_values,
    merge_sketches,
)
from reelbridge.sync.events import IS_UPDATE, with_body, with_changed_paths

_LAG_PERCENTILES = (50, 95, 99)

# Accuracy for `percentile_approx`: the maximum relative rank error is 1 / accuracy.
_LAG_ACCURACY = 2000


def profile_schema(docs: DataFrame) -> DataFrame:
    """Count the values and documents for every path and JSON type in the collection."""
    return path_counts(docs).drop("mark")


def detect_schema_drift(messages: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the paths and types that appear in messages but not in any document."""
    incoming_paths = path_counts(
        messages.distinct().withColumnRenamed("payload", "doc"),
        F.unix_micros("publish_time"),
    )
    # A path has at most six JSON types, so the collected set stays small.
    known_paths = (
        path_counts(docs).groupBy("path").agg(F.collect_set("json_type").alias("types"))
    )
    drifted_paths = incoming_paths.join(known_paths, "path", "left").where(
        "types IS NULL OR NOT array_contains(types, json_type)"
    )
    return drifted_paths.selectExpr(
        "path",
        "json_type",
        "if(types IS NULL, 'new_path', 'new_type') AS kind",
        "n_docs AS n_messages",
        "timestamp_micros(mark) AS first_seen",
    )


def count_field_changes(events: DataFrame) -> DataFrame:
    """Count the events and documents in which partial updates set or removed each path."""
    updates = with_changed_paths(with_body(events.where(IS_UPDATE)))
    actions = updates.selectExpr(
        "seq",
        "doc_key",
        "cluster_time",
        "explode(map('set', assigned, 'remove', removed)) AS (action, paths)",
    )
    return (
        actions.withColumn("path", F.explode("paths"))
        .groupBy("path", "action")
        .agg(
            F.count_distinct("seq").alias("n_events"),
            F.count_distinct("doc_key").alias("n_documents"),
            F.min("cluster_time").alias("first_time"),
            F.max("cluster_time").alias("last_time"),
        )
    )


def estimate_lag_percentiles(events: DataFrame) -> DataFrame:
    """Estimate commit-to-ingestion lag percentiles per UTC day and overall (the row with a null day)."""
    lag = (F.unix_micros("landed_at") - F.unix_micros("cluster_time")).alias("lag")
    lags = events.select(
        "seq", utc_date(F.col("cluster_time")).alias("event_day"), lag
    ).distinct()
    lag_stats = lags.rollup("event_day").agg(
        F.count("*").alias("n_events"),
        F.percentile_approx(
            "lag", [p / 100 for p in _LAG_PERCENTILES], _LAG_ACCURACY
        ).alias("percentiles"),
        F.max("lag").alias("max_lag_us"),
    )
    percentiles = [
        F.col("percentiles")[i].alias(f"p{p}_lag_us")
        for i, p in enumerate(_LAG_PERCENTILES)
    ]
    return lag_stats.select("event_day", "n_events", *percentiles, "max_lag_us")


def estimate_changed_documents(events: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct counts of changed documents per UTC day."""
    keyed_events = events.where("doc_key IS NOT NULL")
    daily_sketches = keyed_events.groupBy(
        utc_date(F.col("cluster_time")).alias("event_day")
    ).agg(
        F.count("*").alias("n_deliveries"), distinct_sketch("doc_key").alias("sketch")
    )
    # These unpartitioned windows process only one fixed-size sketch per calendar day.
    date_window = Window.orderBy(F.unix_date("event_day"))
    week_window = date_window.rangeBetween(-6, 0)
    cumulative_window = date_window.rangeBetween(Window.unboundedPreceding, 0)
    return daily_sketches.select(
        "event_day",
        "n_deliveries",
        F.theta_sketch_estimate("sketch").alias("day_documents"),
        F.theta_sketch_estimate(merge_sketches("sketch").over(week_window)).alias(
            "week_documents"
        ),
        F.theta_sketch_estimate(merge_sketches("sketch").over(cumulative_window)).alias(
            "total_documents"
        ),
    )


def find_hot_keys(
    sources: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Report the values that make up at least `min_share` of each named single-column DataFrame."""
    reports = [
        frequent_values(df.toDF("value"), min_share).select(
            F.lit(source), "value", "count", "total"
        )
        for source, df in sources.items()
    ]
    return union_by_name(
        *[
            report.toDF("source", "hot_key", "approx_count", "n_values")
            for report in reports
        ]
    )
