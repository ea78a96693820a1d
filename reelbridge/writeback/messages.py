"""Insight messages: `{"movie_id": ..., "title": ..., "numLoc": ..., "plot": ...}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.functions import json_values as J
from reelbridge.functions.scalars import decode_utf8
from reelbridge.operators.documents import (
    with_column_computed_once,
    parse_json_objects,
    value_at,
)
from reelbridge.sources.channels import Topic
from reelbridge.sources.tables import Table

MESSAGE_SCHEMA = "movie_id string, title string, numLoc int, plot string"


def encode_insights(insights: DataFrame) -> DataFrame:
    """Add a JSON `payload`, defaulting nulls to empty strings or zero, and a reject `reason` for invalid rows."""
    count = F.zeroifnull("numLoc").try_cast("int")
    title, plot = (
        F.coalesce(column, F.lit("")).alias(column) for column in ("title", "plot")
    )
    return insights.withColumns(
        {
            "payload": J.json_object("movie_id", title, count.alias("numLoc"), plot),
            "reason": F.when(F.col("movie_id").isNull(), "movie_id").when(
                count.isNull(), "count"
            ),
        }
    )


def publish_insights(
    insights: Table, topic: Topic, rejects: Table, once: str | None = None
) -> DataFrame:
    """Publish one message per valid row, using `once` as an idempotency token, and return the topic's messages."""
    encoded_df = encode_insights(insights.read())
    rejects.append(
        encoded_df.where("reason IS NOT NULL").drop("payload"), once, create=True
    )
    topic.publish(encoded_df.where("reason IS NULL"), once)
    fields = F.from_json("payload", MESSAGE_SCHEMA).alias("fields")
    return (
        topic.read()
        .select(fields, F.col("payload").alias("message"))
        .select("fields.*", "message")
    )


def decode_insights(messages: DataFrame) -> DataFrame:
    """Add `title`, `numLoc` and a `status`: `ok`, or the first failed check among `json`, `count` and `title`."""
    parsed_df = parse_json_objects(
        messages.withColumn("text", decode_utf8(F.col("payload"))), "text"
    )
    content = F.struct(
        J.coerce_text(F.col("parsed"), F.col("text"), "title").alias("title"),
        J.coerce_number(value_at("numLoc")).alias("numLoc"),
    )
    status = """CASE WHEN parsed IS NULL THEN 'json'
                     WHEN content.numLoc IS NULL THEN 'count'
                     WHEN content.title IS NULL THEN 'title'
                     ELSE 'ok' END"""
    validated_df = with_column_computed_once(parsed_df, "content", content).withColumn(
        "status", F.expr(status)
    )
    decoded_columns = [
        F.expr(f"if(status = 'ok', content.{name}, NULL) AS {name}")
        for name in ("title", "numLoc")
    ]
    return validated_df.select(*messages.columns, "status", *decoded_columns)


def latest_patch() -> Column:
    """Aggregate a title's decoded messages into its latest `patch`, breaking ties by the highest `numLoc`."""
    return F.max(F.struct("publish_time", "numLoc")).alias("patch")
