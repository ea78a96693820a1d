"""Queries that sync documents to the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from reelbridge.operators.documents import existing_paths, filter_json_objects
from reelbridge.plans import sync as runbooks
from reelbridge.schemas import DETAIL_FIELDS, MOVIE_ID, TITLE
from reelbridge.sources.workspace import DataFolder, Workspace
from reelbridge.streaming import archive, forward, upserts
from reelbridge.sync import audits, flatten, history, load, purge


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the warehouse movie table with the dump."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    return load.initial_load(data.dump(ws), data.copy("warehouse_movies", ws))


def relay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each full document in the change feed as a message."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    topic = ws.topic("movies")
    forward.relay_changes(
        data.landing("change_events"), topic, ws.checkpoint("relay")
    ).awaitTermination()
    return forward.read_relayed_documents(topic)


def ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the document messages to the existing movie table."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    movies = data.copy("warehouse_movies", ws)
    forward.ingest_changes(
        data.landing("movie_messages"), movies, ws.checkpoint("ingest")
    ).awaitTermination()
    return movies.read()


def forward_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump, then stream the change feed through a topic into the same table."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    return runbooks.forward_sync(
        data.dump(ws), data.landing("change_events"), ws
    ).read()


def keep_sync_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync continuously while replaying the feed one day at a time, and report its progress."""
    data = DataFolder(spark, data_dir)
    events = data.read("change_events", spread=False)
    return runbooks.replay_days(
        data.read("movie_docs"), events, Workspace.scratch(spark)
    )


def stream_upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the movie table as upserts and deletes."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    table = upserts.create_merged_movies(
        ws.versioned("movies"), data.read("warehouse_movies")
    )
    upserts.upsert_movies(
        data.landing("change_events"), table, ws.checkpoint("upsert")
    ).awaitTermination()
    return upserts.read_merged_movies(table)


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the document messages and archive them by day."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    source = data.landing("movie_messages", spread=False)
    table = ws.versioned("archive")
    archive.archive_messages(source, table, ws.checkpoint("archive")).awaitTermination()
    return table.read()


def scan_documents_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into a typed table, counting type mismatches per document."""
    docs = DataFolder(spark, data_dir).read("movie_docs")
    table = Workspace.scratch(spark).table("documents")
    return load.scan_typed(docs, (MOVIE_ID, TITLE, *DETAIL_FIELDS), table)


def split_key_ranges(spark: SparkSession, data_dir: str, ranges: int = 8) -> DataFrame:
    """Write the collection partitioned into id ranges of similar size."""
    docs = DataFolder(spark, data_dir).read("movie_docs")
    folder = Workspace.scratch(spark).folder("ranges")
    return load.split_key_ranges(docs, ranges, folder).select(
        "doc_no", "movie_id", "range_no"
    )


def lookup_movie(
    spark: SparkSession, data_dir: str, title: str = "Night Ferry to Quorravel"
) -> DataFrame:
    """Look up one warehouse row by its exact title."""
    return audits.lookup_one(
        DataFolder(spark, data_dir).read("warehouse_movies"), "Title", title
    )


def lookup_published_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every published title in the warehouse."""
    data = DataFolder(spark, data_dir)
    return audits.lookup_published_titles(
        data.read("movie_messages"), data.read("warehouse_movies")
    )


def filter_exists(
    spark: SparkSession, data_dir: str, paths: str = "numLoc,plot,tomatoes.critic"
) -> DataFrame:
    """Find the documents containing each comma-separated path, distinguishing null values from missing fields."""
    docs = filter_json_objects(DataFolder(spark, data_dir).read("movie_docs"))
    return existing_paths(docs, paths.split(",")).select("doc_no", "path", "is_null")


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors for the documents rejected by the snapshot load."""
    docs = DataFolder(spark, data_dir).read("movie_docs")
    table = Workspace.scratch(spark).table("rejects")
    return load.list_snapshot_rejects(docs, table)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages rejected by change ingestion to a dead-letter table."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    table = ws.versioned("dead_letters")
    archive.collect_dead_letters(
        data.landing("movie_messages"), table, ws.checkpoint("rejects")
    ).awaitTermination()
    return table.read()


def flatten_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents accepted by either the snapshot load or change ingestion, but not both."""
    return flatten.find_rule_conflicts(DataFolder(spark, data_dir).read("movie_docs"))


def replay_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current collection from the dump and the change feed."""
    data = DataFolder(spark, data_dir)
    folder = Workspace.scratch(spark).folder("collection")
    return history.replay_collection(
        data.read("movie_docs"), data.read("change_events"), folder
    )


def update_post_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the full document (post-image) after each partial update."""
    data = DataFolder(spark, data_dir)
    return history.update_post_images(
        data.read("movie_docs"), data.read("change_events")
    )


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a version history with validity intervals (SCD Type 2) from the change feed."""
    events = DataFolder(spark, data_dir).read("change_events")
    table = Workspace.scratch(spark).table("history")
    return history.store_history(events, table)


def backfill_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish change feed documents that never reached the topic."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    events = data.read("change_events")
    messages = data.read("movie_messages")
    return audits.backfill(events, messages, ws.topic("movies"), ws.versioned("outbox"))


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the collection with the warehouse by movie id."""
    data = DataFolder(spark, data_dir)
    return audits.reconcile(data.read("movie_docs"), data.read("warehouse_movies"))


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the movie table and report which ids still have conflicting versions."""
    return audits.compact(
        DataFolder(spark, data_dir).copy("warehouse_movies", Workspace.scratch(spark))
    )


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the drifted movie table to match the current collection, listing every change."""
    data = DataFolder(spark, data_dir)
    current_docs = history.current_documents(
        data.read("movie_docs"), data.read("change_events")
    )
    return audits.repair(
        current_docs, data.copy("warehouse_movies", Workspace.scratch(spark))
    )


def purge_deleted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted movies from every table and topic, counting the rows removed from each."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    dataset_names = (
        "warehouse_movies",
        "stored_insights",
        "movies_full",
        "movie_messages",
        "insight_messages",
    )
    stores = purge.Stores(*[data.copy(name, ws) for name in dataset_names])
    return purge.purge_deleted(data.read("change_events"), stores, ws)
