"""Change event transformations for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.functions import json_values as J
from reelbridge.operators.documents import (
    filter_json_objects,
    parse_json_objects,
    value_at,
)
from reelbridge.operators.joins import lookup_join

# SQL predicates on the output of `with_body`.
IS_WRITE = "operation_type IN ('insert', 'replace') AND parsed IS NOT NULL"
IS_UPDATE = "operation_type = 'update'"
IS_DELETE = "operation_type = 'delete'"


def with_body(events: DataFrame) -> DataFrame:
    """Add `body` and `parsed` columns holding each event's full document or updated fields."""
    body = F.expr(
        """CASE WHEN operation_type IN ('insert', 'replace') THEN full_document
                WHEN operation_type = 'update' THEN update_description.updated_fields END"""
    )
    return parse_json_objects(events.withColumn("body", body), "body")


def filter_full_document_events(events: DataFrame) -> DataFrame:
    """Keep events that contain a full document, regardless of operation type."""
    return filter_json_objects(events, "full_document").drop("parsed")


def filter_effective_events(events: DataFrame) -> DataFrame:
    """Keep full writes, updates and deletes that have a `doc_key`, adding the `with_body` columns."""
    return with_body(events.where("doc_key IS NOT NULL")).where(
        f"{IS_WRITE} OR {IS_UPDATE} OR {IS_DELETE}"
    )


def filter_writes_and_deletes(events: DataFrame) -> DataFrame:
    """Keep full writes, with the document in `parsed`, and deletes, flagged as `deleted`."""
    return filter_effective_events(events.where(f"NOT {IS_UPDATE}")).withColumn(
        "deleted", F.expr(IS_DELETE)
    )


def drop_writeback_echoes(events: DataFrame) -> DataFrame:
    """Drop updates that only set `numLoc` to a number, like those produced by the write-back."""
    updated_fields = F.when(
        F.expr(IS_UPDATE), F.col("update_description.updated_fields")
    )
    is_echo = (
        J.as_double(value_at("numLoc")).isNotNull()
        & (F.size(J.members(F.col("parsed"))) == 1)
        & (F.zeroifnull(F.array_size("update_description.removed_fields")) == 0)
    )
    return parse_json_objects(events, updated_fields).where(~is_echo).drop("parsed")


def dump_to_replay_steps(docs: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Convert a dump to one initial replay step per document, optionally limited to the keys in `only`.

    For duplicate ids, the document with the highest `doc_no` is kept.
    """
    doc_key = F.coalesce(
        J.as_string(value_at("_id.$oid")), J.as_string(value_at("_id"))
    ).alias("doc_key")
    keyed = (
        filter_json_objects(docs)
        .select(doc_key, "doc_no", "doc")
        .where("doc_key IS NOT NULL")
    )
    if only is not None:
        keyed = lookup_join(keyed, only, "doc_key", "left_semi")
    latest = keyed.groupBy("doc_key").agg(F.max_by("doc", "doc_no").alias("body"))
    null_paths = "CAST(NULL AS array<string>)"
    return latest.selectExpr(
        "doc_key",
        "bigint(NULL) AS seq",
        "false AS is_update",
        "body",
        f"{null_paths} AS assigned",
        f"{null_paths} AS removed",
    )


def events_to_replay_steps(events: DataFrame) -> DataFrame:
    """Convert events to replay steps, skipping those that have no key or no effect."""
    return with_changed_paths(filter_effective_events(events)).select(
        "doc_key",
        "seq",
        F.expr(IS_UPDATE).alias("is_update"),
        F.when(F.col("parsed").isNotNull(), F.col("body")).alias("body"),
        "assigned",
        "removed",
    )


def with_changed_paths(events: DataFrame) -> DataFrame:
    """Add each update's `assigned` and `removed` dotted paths to the output of `with_body`."""
    is_update = F.expr(IS_UPDATE)
    return events.withColumns(
        {
            "assigned": F.when(is_update, F.map_keys(J.members(F.col("parsed")))),
            "removed": F.when(
                is_update, F.array_compact("update_description.removed_fields")
            ),
        }
    )
