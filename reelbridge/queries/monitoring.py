"""Queries that profile and monitor the documents and the change feed."""

from pyspark.sql import DataFrame, SparkSession

from reelbridge.sources.workspace import DataFolder, Workspace
from reelbridge.streaming import monitors
from reelbridge.sync import history, profiles

_KEY_COLUMNS = (
    ("film_locations", "title"),
    ("film_locations", "locations"),
    ("change_events", "doc_key"),
    ("movies_full", "cast_member"),
)


def document_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in the collection, with its types and counts."""
    return profiles.profile_schema(DataFolder(spark, data_dir).read("movie_docs"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields and types present in topic messages but absent from the dump."""
    data = DataFolder(spark, data_dir)
    return profiles.detect_schema_drift(
        data.read("movie_messages"), data.read("movie_docs")
    )


def field_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often partial updates set or remove each field."""
    return profiles.count_field_changes(
        DataFolder(spark, data_dir).read("change_events")
    )


def feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the change events that are inconsistent with their document's history."""
    data = DataFolder(spark, data_dir)
    return history.find_feed_anomalies(
        data.read("movie_docs"), data.read("change_events")
    )


def sync_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of change feed lag."""
    return profiles.estimate_lag_percentiles(
        DataFolder(spark, data_dir).read("change_events", spread=False)
    )


def approx_changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct documents changed per day, per week and overall."""
    return profiles.estimate_changed_documents(
        DataFolder(spark, data_dir).read("change_events", spread=False)
    )


def hot_keys(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Find hot keys in the title, location, document key and cast member columns."""
    data = DataFolder(spark, data_dir)
    columns = {
        f"{table}.{column}": data.read(table, spread=False).select(column)
        for table, column in _KEY_COLUMNS
    }
    return profiles.find_hot_keys(columns, min_share)


def stream_changes_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's deliveries, events and late arrivals per minute and operation."""
    feed = DataFolder(spark, data_dir).landing("change_events", spread=False)
    ws = Workspace.scratch(spark)
    table = ws.versioned("windows")
    monitors.count_changes(feed, table, ws.checkpoint("windows")).awaitTermination()
    return table.read()


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Group each document's change events into sessions by inactivity gap."""
    feed = DataFolder(spark, data_dir).landing("change_events", spread=False)
    ws = Workspace.scratch(spark)
    table = ws.versioned("sessions")
    monitors.track_sessions(
        feed, table, ws.checkpoint("sessions"), gap_minutes
    ).awaitTermination()
    return table.read()
