"""Sync pipelines. Each can be rerun on the same workspace to resume or to catch up with the change feed."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbridge.functions.scalars import utc_date
from reelbridge.insights.counts import store_insights
from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.schemas import CHANGE_EVENTS_SCHEMA
from reelbridge.sources.channels import Landing, Topic
from reelbridge.sources.scratch import new_scratch_path
from reelbridge.sources.storage import (
    Location,
    VersionLog,
    append_id_column,
    list_append_ids,
)
from reelbridge.sources.tables import Table
from reelbridge.sources.workspace import JobRun, Workspace
from reelbridge.streaming.forward import ingest_changes, relay_changes
from reelbridge.streaming.patches import apply_patches
from reelbridge.streaming.runner import drain
from reelbridge.sync.flatten import flatten_messages
from reelbridge.sync.load import Dump, initial_load
from reelbridge.writeback.collection import Collection
from reelbridge.writeback.messages import decode_insights, publish_insights

_DAILY_PROGRESS_SCHEMA = (
    "landed_day date, n_landed bigint, n_relayed bigint, n_appended bigint, n_rejected bigint, table_rows bigint, "
    "n_new_titles bigint"
)


class SyncCheckError(RuntimeError):
    """A published movie cannot be found in the warehouse."""


def forward_sync(dump: Dump, feed: Landing, workspace: Workspace) -> Table:
    """Load the dump into `movies`, then stream the change feed through a topic into the same table."""
    movies = _ensure_movies_loaded(dump, workspace)
    topic = workspace.topic("movies")
    with workspace.run("forward_sync") as run:
        relay_changes(feed, topic, workspace.checkpoint("relay")).awaitTermination()
        ingest_changes(topic, movies, workspace.checkpoint("ingest")).awaitTermination()
        check_arrival(topic, movies, run.started)
    return movies


@contextmanager
def running_sync(
    dump: Dump, feed: Landing, workspace: Workspace, every: str
) -> Iterator[list[StreamingQuery]]:
    """Like `forward_sync`, but keep the relay and ingest queries running until the context exits."""
    movies = _ensure_movies_loaded(dump, workspace)
    topic = workspace.topic("movies")
    with ExitStack() as stack:
        relay_query = relay_changes(feed, topic, workspace.checkpoint("relay"), every)
        stack.callback(relay_query.stop)
        ingest_query = ingest_changes(
            topic, movies, workspace.checkpoint("ingest"), every
        )
        stack.callback(ingest_query.stop)
        yield [relay_query, ingest_query]


def replay_days(dump: Dump, events: DataFrame, workspace: Workspace) -> DataFrame:
    """Replay recorded events through a running sync, one landing date at a time, and report daily progress.

    The metrics are deltas between the stores' row counts after the initial load and after each day. New append IDs
    are logged at each of those points; their rows are counted once, before the sync stops.
    """
    spark = workspace.spark
    feed = workspace.landing("replayed_feed", CHANGE_EVENTS_SCHEMA)
    staging_path = new_scratch_path(spark)
    log = VersionLog(spark, workspace.folder("daily_sizes"))
    events.withColumn("day", utc_date(F.col("landed_at"))).write.partitionBy(
        "day"
    ).parquet(staging_path)
    day_entries = [log.read(version) for version in range(1, log.latest() + 1)]

    def commit_day(day: str) -> None:
        new_append_ids = _list_append_ids(_read_stores(feed, workspace)).difference(
            *[entry["appends"] for entry in day_entries]
        )
        day_entries.append({"day": day, "appends": sorted(new_append_ids)})
        log.commit(len(day_entries), day_entries[-1])

    with running_sync(dump, feed, workspace, "100 milliseconds") as queries:
        if not log.latest():
            commit_day("")
        for partition in Location(spark, staging_path).visible_names():
            if (day := partition.removeprefix("day=")) > log.read(log.latest())["day"]:
                feed.deliver(
                    spark.read.schema(CHANGE_EVENTS_SCHEMA)
                    .parquet(f"{staging_path}/{partition}")
                    .hint("rebalance"),
                    once=day,
                )
                drain(*queries)
                commit_day(day)
        daily_totals = _count_store_rows_by_day(
            _read_stores(feed, workspace), day_entries
        )

    def build_progress_row(before: dict, after: dict) -> tuple:
        deltas = [
            after[store] - before[store]
            for store in ("feed", "topic", "table", "quarantine")
        ]
        return (
            date.fromisoformat(after["day"]),
            *deltas,
            after["table"],
            after["titles"] - before["titles"],
        )

    return spark.createDataFrame(
        [build_progress_row(*pair) for pair in pairwise(daily_totals)],
        _DAILY_PROGRESS_SCHEMA,
    )


def check_arrival(topic: Topic, movies: Table, since: int = 0) -> None:
    """Raise unless `movies` has the title of every valid message published at or after `since` (epoch microseconds)."""
    titles = (
        flatten_messages(topic.read(since))
        .where("reason IS NULL")
        .select("title")
        .distinct()
    )
    if missing := titles.join(
        movies.read().select("title").distinct(), "title", "left_anti"
    ).first():
        raise SyncCheckError(
            f"{missing.title!r} was published but is not in {movies.name}"
        )


def reverse_sync(
    insights: Table,
    collection: Collection,
    workspace: Workspace,
    audit_log: Table | None = None,
) -> DataFrame:
    """Write the insights back to the collection through a topic; return the documents that have `numLoc`.

    Each call republishes the whole table, unless the previous run was interrupted, in which case it only resumes it.
    If given, `audit_log` gets a row for each document that the run matched, with its count before and after.
    """
    topic = workspace.topic("insights")
    with workspace.run(
        "reverse_sync", collection_version=collection.table.version()
    ) as run:
        publish_insights(
            insights, topic, workspace.table("insight_rejects"), once=run.token
        )
        rejects = workspace.table("patch_rejects")
        apply_patches(
            topic, collection, rejects, workspace.checkpoint("patch")
        ).awaitTermination()
        if audit_log:
            audit_log.append(
                _matched_documents(run, topic, collection), run.token, create=True
            )
    return collection.counted()


def round_trip_sync(
    docs: DataFrame, feed: Landing, locations: Table, workspace: Workspace
) -> DataFrame:
    """Run the forward sync, store insights and run the reverse sync; add each title's `insight_rows` to the result."""
    collection = Collection.from_dump(docs, workspace.versioned("collection"))
    insights = workspace.table("insights")
    stored_insights = store_insights(
        forward_sync(docs, feed, workspace), locations, insights
    )
    insight_counts = stored_insights.groupBy("title").agg(
        F.count("*").alias("insight_rows")
    )
    enriched = lookup_join(
        reverse_sync(insights, collection, workspace), insight_counts, "title", "left"
    )
    return enriched.select(
        "doc_no", "title", "numLoc", F.zeroifnull("insight_rows").alias("insight_rows")
    )


def _ensure_movies_loaded(dump: Dump, workspace: Workspace) -> Table:
    movies = workspace.table("movies")
    load_marker = Location(workspace.spark, workspace.checkpoint("snapshot_loaded"))
    # Reloading would overwrite rows that the streams have already appended and will not reprocess.
    if not load_marker.exists():
        initial_load(dump, movies)
        load_marker.create_text(movies.name)
    return movies


def _read_stores(feed: Landing, workspace: Workspace) -> dict[str, DataFrame]:
    movies = workspace.table("movies")
    stores = {
        "feed": feed.read(),
        "topic": workspace.topic("movies").read(),
        "table": movies.read(),
    }
    if (quarantine := movies.companion("message_rejects")).exists():
        stores["quarantine"] = quarantine.read()
    return stores


def _list_append_ids(stores: dict[str, DataFrame]) -> set[str]:
    return {append_id for df in stores.values() for append_id in list_append_ids(df)}


def _count_store_rows_by_day(
    stores: dict[str, DataFrame], day_entries: list[dict]
) -> list[dict]:
    """Count the rows of each store, and the table's distinct titles, as of the end of each logged day."""
    append_to_day = {
        append_id: day_index
        for day_index, entry in enumerate(day_entries)
        for append_id in entry["appends"]
    }
    if not append_to_day.keys() <= _list_append_ids(stores):
        raise RuntimeError(
            "a store was rewritten during the replay, so its rows cannot be traced to their days"
        )
    day_lookup = F.map_from_arrays(
        F.lit(list(append_to_day)), F.lit(list(append_to_day.values()))
    ).cast("map<string,int>")
    append_col = append_id_column().alias("append")
    day_index_col = day_lookup[F.col("append")]

    tagged_rows = union_by_name(
        *[
            df.select(F.lit(name).alias("store"), append_col)
            for name, df in stores.items()
        ]
    )
    new_row_counts = (
        tagged_rows.groupBy("store", "append")
        .count()
        .select("store", day_index_col.alias("number"), "count")
    )
    first_seen = (
        stores["table"]
        .select("title", append_col)
        .dropna()
        .groupBy("title")
        .agg(F.min(day_index_col).alias("number"))
    )
    new_title_counts = first_seen.groupBy(
        F.lit("titles").alias("store"), "number"
    ).count()

    daily_totals = [
        {"day": entry["day"], **dict.fromkeys([*stores, "quarantine", "titles"], 0)}
        for entry in day_entries
    ]
    for store, day_index, count in (
        union_by_name(new_row_counts, new_title_counts).dropna().collect()
    ):
        for totals in daily_totals[day_index:]:
            totals[store] += count
    return daily_totals


def _matched_documents(run: JobRun, topic: Topic, collection: Collection) -> DataFrame:
    message_counts = (
        decode_insights(topic.read(run.started))
        .groupBy("title")
        .agg(F.count("*").alias("n_messages"))
    )
    before = collection.read(run.notes["collection_version"]).selectExpr(
        "doc_no", "numLoc AS old_numloc"
    )
    matched = lookup_join(collection.read(), message_counts, "title").join(
        before, "doc_no"
    )
    count_exprs = "old_numloc", "numLoc", "NOT old_numloc <=> numLoc AS modified"
    return matched.selectExpr(
        f"{run.number} AS run_no", "doc_no", "title", "n_messages", *count_exprs
    )
