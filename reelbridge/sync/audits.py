"""Reconcile the warehouse with its sources and repair missing or duplicate data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.operators.documents import filter_json_objects, typed_columns
from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.schemas import MOVIE_COLUMNS, MOVIE_FIELDS, TITLE
from reelbridge.sources.channels import Topic
from reelbridge.sources.scratch import materialize
from reelbridge.sources.tables import Table
from reelbridge.sources.versioned import VersionedTable
from reelbridge.sync.events import filter_full_document_events
from reelbridge.sync.flatten import flatten_snapshot

_OUTBOX_SCHEMA = (
    "seq bigint, doc_key string, cluster_time timestamp, message string, run int"
)


def lookup_one(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return an arbitrary row where `column` equals `value`. The column name is case-insensitive."""
    columns_by_lower = {name.lower(): name for name in df.columns}
    if column.lower() not in columns_by_lower:
        raise ValueError(f"no column {column!r} among {df.columns}")
    return df.where(df[columns_by_lower[column.lower()]] == F.lit(value)).limit(1)


def lookup_published_titles(messages: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each published title with its message and match counts and one matching warehouse row, if any."""
    published = (
        filter_json_objects(messages, "payload")
        .select("message_id", *typed_columns(TITLE))
        .where("title IS NOT NULL")
    )
    titles = published.groupBy("title").agg(
        F.count_distinct("message_id").alias("n_messages")
    )
    matches = movies.groupBy("title").agg(
        F.count("*").alias("n_matches"),
        F.min(F.struct("movie_id", "lead_actor", "year", "plot")).alias("row"),
    )
    joined = titles.join(matches, "title", "left")
    return joined.select(
        "title", "n_messages", F.zeroifnull("n_matches").alias("n_matches"), "row.*"
    )


def reconcile(docs: DataFrame, movies: DataFrame) -> DataFrame:
    """Compare each id's latest document, by `doc_no`, with its warehouse rows.

    Both sides are unioned and grouped by value instead of joined, so duplicates are aggregated map-side.
    """
    documents = (
        filter_json_objects(docs)
        .select("doc_no", *typed_columns(*MOVIE_FIELDS))
        .where("movie_id IS NOT NULL")
    )
    versions = (
        union_by_name(documents, movies)
        .groupBy(*MOVIE_COLUMNS)
        .agg(
            F.max("doc_no").alias("doc_no"),
            F.count_if(F.col("doc_no").isNull()).alias("copies"),
        )
    )
    counts_by_id = versions.groupBy("movie_id").agg(
        F.max("doc_no").alias("doc_no"),
        F.sum("copies").alias("warehouse_rows"),
        F.zeroifnull(F.max_by("copies", "doc_no")).alias("equal_rows"),
    )
    status = """CASE WHEN warehouse_rows = 0 THEN 'missing'
                     WHEN doc_no IS NULL THEN 'orphan'
                     WHEN equal_rows = warehouse_rows THEN 'in_sync'
                     WHEN equal_rows = 0 THEN 'stale'
                     ELSE 'mixed' END AS status"""
    return counts_by_id.selectExpr("movie_id", status, "warehouse_rows", "equal_rows")


def compact(movies: Table) -> DataFrame:
    """Deduplicate the table and return each distinct row with its `copies` and its id's `versions` count."""
    distinct = materialize(
        movies.read().groupBy(*MOVIE_COLUMNS).agg(F.count("*").alias("copies"))
    )
    movies.replace(distinct.drop("copies"))
    return lookup_join(
        distinct,
        distinct.groupBy("movie_id").agg(F.count("*").alias("versions")),
        "movie_id",
    )


def repair(current_docs: DataFrame, movies: Table) -> DataFrame:
    """Overwrite the table with one row per current `doc` that passes the snapshot rules, and return the changes.

    The `action` is `insert` for a missing row, `delete` for a stale row and `deduplicate` for
    duplicates of a correct row; `n_rows` counts the rows added or removed.
    """
    expected = (
        flatten_snapshot(current_docs)
        .where("reason IS NULL")
        .select(*MOVIE_COLUMNS, F.lit(1).alias("wanted"))
    )
    grouped = union_by_name(
        expected, movies.read().withColumn("stored", F.lit(1))
    ).groupBy(*MOVIE_COLUMNS)
    row_counts = materialize(
        grouped.agg(
            F.zeroifnull(F.max("wanted")).alias("wanted"),
            F.count("stored").alias("stored"),
        )
    )
    movies.replace(row_counts.where("wanted = 1"))
    action = "CASE WHEN stored = 0 THEN 'insert' WHEN wanted = 0 THEN 'delete' ELSE 'deduplicate' END AS action"
    return row_counts.where("wanted != stored").selectExpr(
        *MOVIE_COLUMNS, action, "abs(stored - wanted) AS n_rows"
    )


def find_missing_messages(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Find documents in the feed with no matching message published at or after their commit time.

    The join key is the SHA-256 of the text, so message payloads are never shuffled.
    """
    hashed_messages = messages.withColumn("sha", F.unhex(F.sha2("payload", 256)))
    published = hashed_messages.groupBy("sha").agg(
        F.max("publish_time").alias("last_published")
    )
    hashed_events = events.where("full_document IS NOT NULL").withColumn(
        "sha", F.unhex(F.sha2("full_document", 256))
    )
    joined = lookup_join(hashed_events, published, "sha", "left")
    missing = filter_full_document_events(
        joined.where("last_published IS NULL OR last_published < cluster_time")
    )
    return missing.selectExpr(
        "seq", "doc_key", "cluster_time", "full_document AS message"
    ).distinct()


def backfill(
    events: DataFrame, messages: DataFrame, topic: Topic, outbox: VersionedTable
) -> DataFrame:
    """Publish each missing document exactly once across reruns and failures; return all backfilled so far.

    A run commits the missing documents to the outbox as one partition, then publishes it with the run number
    in the idempotency token. The next run first retries that publish in case it was interrupted.
    """

    def publish(run_number: int) -> None:
        topic.publish(
            outbox.read([run_number]).selectExpr("message AS payload"),
            once=f"{outbox.id}-{run_number}",
        )

    last_run = max(outbox.ensure(_OUTBOX_SCHEMA, "run").partitions(), default=0)
    if last_run:
        publish(last_run)
    new_messages = find_missing_messages(events, messages).join(
        outbox.read(), "seq", "left_anti"
    )
    outbox.write(new_messages.withColumn("run", F.lit(last_run + 1)))
    if last_run + 1 in outbox.partitions():
        publish(last_run + 1)
    return outbox.read().drop("run")
