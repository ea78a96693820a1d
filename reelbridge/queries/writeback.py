"""Queries that write warehouse insights back to the documents."""

from pyspark.sql import DataFrame, SparkSession

from reelbridge.insights.counts import movie_insights, shoot_counts
from reelbridge.plans import sync as runbooks
from reelbridge.plans.two_way import TwoWaySync
from reelbridge.schemas import CHANGE_EVENTS_SCHEMA
from reelbridge.sources.channels import Landing
from reelbridge.sources.workspace import DataFolder, Workspace
from reelbridge.streaming.confirmation import confirm_writebacks, confirmations
from reelbridge.streaming.forward import filter_echoes
from reelbridge.streaming.patches import apply_patches
from reelbridge.writeback import audits, messages
from reelbridge.writeback.collection import Collection


def _load_collection(data: DataFolder, ws: Workspace) -> Collection:
    return Collection.from_dump(data.read("movie_docs"), ws.versioned("collection"))


def publish_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each stored insight as a message."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    insights = data.attach("stored_insights", ws)
    return messages.publish_insights(
        insights, ws.topic("insights"), ws.table("insight_rejects")
    )


def decode_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode write-back messages into patches, with a rejection reason for each invalid message."""
    decoded = messages.decode_insights(
        DataFolder(spark, data_dir).read("insight_messages")
    )
    return decoded.select("message_id", "status", "title", "numLoc").distinct()


def apply_patch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume write-back messages and set `numLoc` on the documents matched by title."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    collection = _load_collection(data, ws)
    rejects = ws.table("patch_rejects")
    apply_patches(
        data.landing("insight_messages"), collection, rejects, ws.checkpoint("patch")
    ).awaitTermination()
    return collection.read().select("doc_no", "patched", "numLoc", "doc")


def reverse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored insights back through a topic and list the documents that have `numLoc`."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    docs_with_counts = runbooks.reverse_sync(
        data.attach("stored_insights", ws), _load_collection(data, ws), ws
    )
    return docs_with_counts.select("doc_no", "title", "numLoc", "patched")


def repeat_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the write-back before and after recomputing the insights, logging each run's outcome per document."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    insights = data.copy("stored_insights", ws)
    collection = _load_collection(data, ws)
    patch_log = ws.table("patch_log")
    runbooks.reverse_sync(insights, collection, ws, patch_log)
    insights.replace(
        movie_insights(
            data.read("warehouse_movies"), shoot_counts(data.read("film_locations"))
        )
    )
    runbooks.reverse_sync(insights, collection, ws, patch_log)
    return patch_log.read()


def round_trip_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync end to end: load, change capture, insights, write-back and the existence check."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    inputs = (
        data.read("movie_docs"),
        data.landing("change_events"),
        data.attach("film_locations", ws),
    )
    return runbooks.round_trip_sync(*inputs, ws).select(
        "doc_no", "title", "numLoc", "insight_rows"
    )


def continuous_two_way_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run capture, insight maintenance and write-back concurrently until caught up, then report the sync status."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    sync = TwoWaySync(
        data.read("movie_docs"),
        data.landing("change_events"),
        data.landing("film_locations"),
        ws,
    )
    sync.catch_up()
    return sync.status()


def minimal_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write back only the counts that differ, and remove those that no longer apply."""
    data = DataFolder(spark, data_dir)
    return _load_collection(data, Workspace.scratch(spark)).align_counts(
        data.read("film_locations")
    )


def match_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a write-back: each title's candidate patches, the selected patch and the documents it would update."""
    data = DataFolder(spark, data_dir)
    return audits.preview_patches(
        data.read("insight_messages"), data.read("movie_docs")
    )


def namesake_patch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that would receive another movie's insight because of a title collision during write-back."""
    data = DataFolder(spark, data_dir)
    return audits.find_title_collision_patches(
        data.read("stored_insights"), data.read("movie_docs")
    )


def titles_as_of_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose movie had already been renamed or deleted at publish time."""
    data = DataFolder(spark, data_dir)
    return audits.titles_as_of_publish(
        *map(data.read, ("insight_messages", "change_events", "movie_docs"))
    )


def stream_echo_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the change feed, filtering out updates generated by the write-back."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    sink = Landing(spark, ws.folder("onward_feed"), CHANGE_EVENTS_SCHEMA)
    filter_echoes(
        data.landing("change_events"), sink, ws.checkpoint("echoes")
    ).awaitTermination()
    return sink.read().select("seq", "operation_type", "doc_key", "cluster_time")


def stream_writeback_confirmation(
    spark: SparkSession, data_dir: str, within_minutes: int = 10
) -> DataFrame:
    """Use the change feed to check that each message was applied to its document within the time limit."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    inputs = (data.landing("insight_messages"), data.landing("change_events"))
    table = ws.versioned("confirmations")
    confirm_writebacks(
        *inputs, table, ws.checkpoint("confirm"), within_minutes
    ).awaitTermination()
    return confirmations(table)
