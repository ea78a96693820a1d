"""Previews and audits for write-backs that match documents by title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.operators.documents import (
    filter_json_objects,
    parse_payload,
    typed_columns,
    value_at,
)
from reelbridge.operators.joins import lookup_join
from reelbridge.operators.ordered import MAX, aggregate_as_of
from reelbridge.schemas import INSIGHT_MOVIE_ID, MOVIE_ID, NUM_LOC, TITLE
from reelbridge.sync.events import IS_DELETE, IS_WRITE, with_body
from reelbridge.writeback.messages import decode_insights, latest_patch


def preview_patches(messages: DataFrame, docs: DataFrame) -> DataFrame:
    """Summarize each title's candidate patches, the latest one, and how many documents it would match and modify."""
    patches = (
        decode_insights(messages)
        .where("status = 'ok'")
        .select("title", "numLoc", "message_id", "publish_time")
    )
    value_stats = (
        patches.distinct()
        .groupBy("title", "numLoc")
        .agg(
            F.count("*").alias("messages"), F.max("publish_time").alias("publish_time")
        )
    )
    title_stats = value_stats.groupBy("title").agg(
        F.sum("messages").alias("n_messages"),
        F.count("*").alias("n_values"),
        latest_patch(),
    )
    doc_counts = (
        filter_json_objects(docs)
        .select(*typed_columns(TITLE, NUM_LOC))
        .groupBy("title", "numLoc")
        .count()
    )
    is_changed = ~F.col("numLoc").eqNullSafe(F.col("patch.numLoc"))
    match_counts = (
        lookup_join(doc_counts, title_stats, "title")
        .groupBy("title")
        .agg(
            F.sum("count").alias("n_matched"),
            F.sum(F.when(is_changed, F.col("count"))).alias("n_modified"),
        )
    )
    preview = title_stats.join(match_counts, "title", "left").fillna(
        0, ["n_matched", "n_modified"]
    )
    return preview.select(
        "title", "n_messages", "n_values", "patch.numLoc", "n_matched", "n_modified"
    )


def find_title_collision_patches(insights: DataFrame, docs: DataFrame) -> DataFrame:
    """Find the documents that would be patched only by insights about other movies with the same title."""
    insight_keys = (
        insights.where("movie_id IS NOT NULL")
        .fillna("", "title")
        .select("title", "movie_id")
        .distinct()
    )
    title_stats = insight_keys.groupBy("title").agg(
        F.count("*").alias("n_insight_ids"), F.min("movie_id").alias("first_insight_id")
    )
    matched_docs = lookup_join(
        filter_json_objects(docs).select("doc_no", *typed_columns(MOVIE_ID, TITLE)),
        title_stats,
        "title",
    )
    collisions = lookup_join(
        matched_docs, insight_keys, ["title", "movie_id"], "left_anti"
    )
    return collisions.select(
        "doc_no", "movie_id", "title", "n_insight_ids", "first_insight_id"
    )


def titles_as_of_publish(
    messages: DataFrame, events: DataFrame, docs: DataFrame
) -> DataFrame:
    """Classify each message as `current`, `renamed` or `absent` based on its movie's title at publish time."""
    parsed_messages = parse_payload(messages).select(
        "message_id",
        *typed_columns(INSIGHT_MOVIE_ID, TITLE),
        F.unix_micros("publish_time").alias("instant"),
    )
    affects_title = F.expr(f"{IS_WRITE} OR {IS_DELETE}") | value_at("title").isNotNull()
    title_changes = (
        with_body(events)
        .where(affects_title)
        .select(
            F.col("doc_key").alias("movie_id"),
            F.unix_micros("cluster_time").alias("instant"),
            F.struct(
                "seq", F.expr(IS_DELETE).alias("deleted"), *typed_columns(TITLE)
            ).alias("changed"),
        )
    )
    dump_state = F.struct(
        F.col("doc_no").alias("seq"), F.lit(False).alias("deleted"), "title"
    )
    initial_states = (
        filter_json_objects(docs)
        .select("doc_no", *typed_columns(MOVIE_ID, TITLE))
        .groupBy("movie_id")
        .agg(F.max(dump_state).alias("dumped"))
    )
    states = aggregate_as_of(
        parsed_messages.dropna().distinct(),
        title_changes,
        ["movie_id"],
        "instant",
        MAX,
        "changed",
    )
    states = lookup_join(states, initial_states, "movie_id", "left").withColumn(
        "state", F.coalesce("changed", "dumped")
    )
    status = """CASE WHEN state IS NULL OR state.deleted THEN 'absent'
                     WHEN state.title = title THEN 'current'
                     ELSE 'renamed' END AS status"""
    return states.selectExpr(
        "message_id", "movie_id", "title", "state.title AS title_then", status
    )
