"""Purge deleted movies from the downstream stores populated by the append-only sync."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.functions import json_values as J
from reelbridge.functions.scalars import decode_utf8
from reelbridge.operators.documents import parse_json_objects, value_at
from reelbridge.operators.joins import lookup_join
from reelbridge.sources.scratch import materialize, short_lived
from reelbridge.sources.tables import Table
from reelbridge.sources.workspace import JobRun, Workspace
from reelbridge.sync.events import filter_writes_and_deletes

_PURGE_LOG_SCHEMA = "run_no int, store string, doc_key string, n_rows bigint"


class PurgeCheckError(RuntimeError):
    """Raised when a store's retained and deleted row counts do not sum to its original row count."""


class Stores(NamedTuple):
    """The purge targets: three tables, plus the stored messages of the document and write-back topics."""

    movie: Table
    insight: Table
    feature: Table
    message: Table
    patch: Table


def find_deleted_keys(events: DataFrame) -> DataFrame:
    """Return each `doc_key` that was deleted with no later full write, along with its `deleted_seq`."""
    latest_events = (
        filter_writes_and_deletes(events)
        .groupBy("doc_key")
        .agg(F.max(F.struct("seq", "deleted")).alias("last"))
    )
    return latest_events.where("last.deleted").selectExpr(
        "doc_key", "last.seq AS deleted_seq"
    )


def purge_deleted(events: DataFrame, stores: Stores, workspace: Workspace) -> DataFrame:
    """Rewrite each store without the deleted movies and return the purged row counts per key as `<store>_rows`.

    Counts are appended to `purge_log` before a store is overwritten, so a run resumed after an interruption
    reports the full purge. As with any overwritten table, the superseded files remain until they are expired.
    """
    deleted_keys = materialize(find_deleted_keys(events))
    purge_log = workspace.table("purge_log").ensure(_PURGE_LOG_SCHEMA)
    deleted_ids = deleted_keys.selectExpr("doc_key AS _name", "doc_key")
    oid, plain_id, movie_id = (
        J.as_string(value_at(path)) for path in ("_id.$oid", "_id", "movie_id")
    )
    with workspace.run("purge") as run:
        # Purge the movie table last, because feature rows can only be matched through its titles.
        for store_name, purge_keys, join_key in (
            (
                "feature",
                _find_orphaned_titles(stores.movie.read(), deleted_ids),
                F.col("title"),
            ),
            ("insight", deleted_ids, F.col("movie_id")),
            ("message", deleted_ids, F.coalesce(oid, plain_id)),
            ("patch", deleted_ids, movie_id),
            ("movie", deleted_ids, F.col("movie_id")),
        ):
            _purge_store(
                store_name,
                getattr(stores, store_name),
                purge_keys,
                join_key,
                purge_log,
                run,
            )
    keys_with_counts = deleted_keys.join(
        purge_log.read().where(F.col("run_no") == run.number), "doc_key", "left"
    )
    count_exprs = [
        F.expr(f"sum(if(store = '{store_name}', n_rows, 0)) AS {store_name}_rows")
        for store_name in Stores._fields
    ]
    return keys_with_counts.groupBy("doc_key", "deleted_seq").agg(*count_exprs)


def _find_orphaned_titles(movies: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Return the titles used only by deleted movies, each with the smallest `doc_key` among those movies."""
    movie_titles = lookup_join(
        movies.selectExpr("title", "movie_id AS _name").distinct(),
        deleted_ids,
        "_name",
        "left",
    )
    titles = movie_titles.groupBy("title").agg(
        F.min("doc_key").alias("least"), F.bool_or(F.isnull("doc_key")).alias("live")
    )
    return titles.where("NOT live").selectExpr("title AS _name", "least AS doc_key")


def _purge_store(
    store_name: str,
    store: Table,
    purge_keys: DataFrame,
    join_key: Column,
    purge_log: Table,
    run: JobRun,
) -> None:
    """Delete the rows whose `join_key` matches a `_name` in `purge_keys`."""
    original_df = store.read()
    parsed_df = (
        parse_json_objects(original_df, decode_utf8(F.col("payload")))
        if "payload" in original_df.columns
        else original_df
    )
    with short_lived():
        joined_df = materialize(
            lookup_join(
                parsed_df.select(*original_df.columns, join_key.alias("_name")),
                purge_keys,
                "_name",
                "left",
            )
        )
        rows_to_delete = joined_df.where("doc_key IS NOT NULL")
        if not (deleted_count := rows_to_delete.count()):
            return
        counts_by_key = rows_to_delete.groupBy("doc_key").agg(
            F.count("*").alias("n_rows")
        )
        purge_log.append(
            counts_by_key.withColumns(
                {"run_no": F.lit(run.number), "store": F.lit(store_name)}
            ),
            f"{run.token}-{store_name}",
        )
        store.replace(joined_df.where("doc_key IS NULL"))
    if (retained_count := store.read().count()) + deleted_count != (
        original_count := original_df.count()
    ):
        raise PurgeCheckError(
            f"{store.name} held {original_count} rows, but {retained_count} were kept and {deleted_count} removed"
        )
