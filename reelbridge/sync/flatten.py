"""The two rule sets for validating and flattening movie documents into warehouse rows.

The snapshot rules allow missing fields but reject wrong types. The message rules coerce types but require
every field. Both produce the five movie columns and a `reason`, which lists the invalid fields or is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.functions import json_values as J
from reelbridge.operators.documents import (
    with_column_computed_once,
    filter_json_objects,
    parse_json_objects,
    parse_payload,
    typed_columns,
    value_at,
)
from reelbridge.schemas import LEAD_ACTOR, MOVIE_FIELDS, MOVIE_ID


def snapshot_reject_reason() -> Column:
    """List the fields of `parsed` that fail the snapshot rules."""
    cast, plot, title, year = (
        value_at(path) for path in ("cast", "plot", "title", "year")
    )
    return _invalid_fields(
        cast=J.is_blank(cast)
        | (J.array_elements(cast).isNotNull() & _is_text_or_blank(value_at("cast[0]"))),
        plot=_is_text_or_blank(plot),
        title=_is_text_or_blank(title),
        year=J.is_blank(year) | J.as_int(year).isNotNull(),
    )


def message_reject_reason() -> Column:
    """List the fields of `parsed` that fail the message rules."""
    lead_actor = value_at("cast[0]")
    return _invalid_fields(
        cast=lead_actor.isNotNull() & _is_text_or_blank(lead_actor),
        plot=~J.is_blank(value_at("plot")),
        title=~J.is_blank(value_at("title")),
        year=_truncated_year().isNotNull(),
    )


def flatten_snapshot(docs: DataFrame) -> DataFrame:
    """Validate and flatten each `doc`, keeping the raw text only for rejected rows."""
    return flatten_parsed_snapshot(parse_json_objects(docs, "doc"))


def flatten_parsed_snapshot(docs: DataFrame) -> DataFrame:
    """Like `flatten_snapshot`, for documents that already have a `parsed` column."""
    validated = with_column_computed_once(docs, "reason", snapshot_reject_reason())
    return _with_rejected_text(
        validated.select("*", *typed_columns(*MOVIE_FIELDS)), "doc"
    )


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Validate and flatten each `payload`, keeping the raw text only for rejected rows."""
    validated = with_column_computed_once(
        parse_payload(messages), "reason", message_reject_reason()
    )
    title, plot = (
        J.coerce_text(F.col("parsed"), F.col("payload"), key).alias(key)
        for key in ("title", "plot")
    )
    year = _truncated_year().cast("bigint").alias("year")
    return _with_rejected_text(
        validated.select("*", *typed_columns(MOVIE_ID, LEAD_ACTOR), title, year, plot),
        "payload",
    )


def explode_reject_reasons(validated: DataFrame) -> DataFrame:
    """Explode each rejected row's `reason` into one row per `fault`."""
    return validated.withColumn("fault", F.explode(F.split("reason", ",")))


def find_rule_conflicts(docs: DataFrame) -> DataFrame:
    """List the documents that exactly one rule set accepts, with the `fields` that the other rejects."""
    reject_reasons = F.struct(
        snapshot_reject_reason().alias("snapshot"),
        message_reject_reason().alias("stream"),
    )
    validated = with_column_computed_once(
        filter_json_objects(docs), "refused", reject_reasons
    )
    return validated.where(
        "(refused.snapshot IS NULL) != (refused.stream IS NULL)"
    ).select(
        "doc_no",
        *typed_columns(MOVIE_ID),
        F.when(F.col("refused.snapshot").isNull(), "snapshot")
        .otherwise("stream")
        .alias("accepted_by"),
        F.coalesce("refused.snapshot", "refused.stream").alias("fields"),
    )


def _invalid_fields(**checks: Column) -> Column:
    checks["id"] = J.object_id(F.col("parsed")).isNotNull()
    failed_fields = F.concat_ws(
        ",", *[F.when(~checks[field], field) for field in sorted(checks)]
    )
    return F.nullif(
        F.when(F.col("parsed").isNull(), "json").otherwise(failed_fields), F.lit("")
    )


def _is_text_or_blank(value: Column) -> Column:
    return J.is_string(value) | J.is_blank(value)


def _truncated_year() -> Column:
    return J.coerce_number(value_at("year")).try_cast("int")


def _with_rejected_text(validated: DataFrame, text_col: str) -> DataFrame:
    return validated.withColumn(
        text_col, F.when(F.col("reason").isNotNull(), F.col(text_col))
    ).drop("parsed")
