"""Parse, project, explode and patch schemaless JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.functions import json_values as J
from reelbridge.functions.scalars import decode_utf8
from reelbridge.operators import json_trees
from reelbridge.operators.joins import lookup_join
from reelbridge.schemas import Field


def parse_json_objects(
    df: DataFrame, text: Column | str, output_col: str = "parsed"
) -> DataFrame:
    """Add a variant column that is null unless the entire text is a single, strictly valid JSON object.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore parsed as
    `[text,<its hash>]`: the hash is a sentinel that is the second element only if nothing follows the object.
    """
    text = F.col(text) if isinstance(text, str) else text
    sentinel = F.xxhash64(text)
    wrapped_text = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    starts_with_brace = text.startswith("{") | text.rlike(r"^\s+\{")
    is_fully_parsed = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    document = F.when(is_fully_parsed, F.try_variant_get("_sealed", "$[0]", "variant"))
    with_wrapper = df.withColumn(
        "_sealed", F.when(starts_with_brace, F.try_parse_json(wrapped_text))
    )
    return with_column_computed_once(with_wrapper, output_col, document).drop("_sealed")


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so that downstream filters do not each recompute it."""
    return df.withColumn(name, F.explode(F.array(value)))


def filter_json_objects(df: DataFrame, text: Column | str = "doc") -> DataFrame:
    """Keep the rows whose text is a JSON object, and add that object as `parsed`."""
    return parse_json_objects(df, text).where(F.col("parsed").isNotNull())


def parse_payload(messages: DataFrame) -> DataFrame:
    """Decode each message's `payload` to text and parse it into `parsed`."""
    return parse_json_objects(
        messages.withColumn("payload", decode_utf8(F.col("payload"))), "payload"
    )


def value_at(path: str) -> Column:
    """Return the value at a path of the `parsed` document."""
    return J.at(F.col("parsed"), path)


def typed_columns(*fields: Field) -> list[Column]:
    """Extract fields of the `parsed` document as typed columns; type mismatches become null."""
    return [
        J.as_type(value_at(field.path), field.type).alias(field.column)
        for field in fields
    ]


def with_variant_fields(docs: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add each field as a variant column; for many fields this is much faster than `typed_columns`."""
    values = F.struct(*[value_at(field.path).alias(field.column) for field in fields])
    return docs.select("*", F.inline(F.array(values)))


def explodable_elements(value: Column) -> Column:
    """Return the elements to explode: none for a blank value, one for any other non-array value."""
    return F.coalesce(
        J.array_elements(value), F.when(~J.is_blank(value), F.array(value))
    )


def explode_documents(
    docs: DataFrame,
    arrays: Sequence[Field],
    scalars: Sequence[Field],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each parsed document into one row per combination of its array elements.

    All fields are cast before exploding, so the variant is read once per document.
    """
    return explode_arrays(extract_typed_fields(docs, arrays, scalars, keep), arrays)


def extract_typed_fields(
    docs: DataFrame,
    arrays: Sequence[Field],
    scalars: Sequence[Field],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract the fields of each parsed document into typed columns, without exploding arrays."""
    return with_variant_fields(docs, (*scalars, *arrays)).select(
        *keep,
        *[
            J.as_type(F.col(field.column), field.type).alias(field.column)
            for field in scalars
        ],
        *[_typed_elements(field) for field in arrays],
    )


def explode_arrays(df: DataFrame, arrays: Sequence[Field]) -> DataFrame:
    """Explode each row from `extract_typed_fields` into one row per combination of its array elements."""
    for field in arrays:
        df = df.withColumn(field.column, F.explode(field.column))
    return df


def _typed_elements(field: Field) -> Column:
    elements = explodable_elements(F.col(field.column))
    return F.transform(elements, lambda element: J.as_type(element, field.type)).alias(
        field.column
    )


def path_counts(docs: DataFrame, marker: Column | None = None) -> DataFrame:
    """Count `n_values` and `n_docs` per `path` and `json_type`, at any depth, across the JSON objects in `doc`.

    Paths use dot notation, with `[]` for array elements. `marker` is a non-null bigint per document, such as a
    timestamp; its minimum for each path and type is returned as `mark`.
    """
    valid_docs = filter_json_objects(docs).select(
        F.lit(0) if marker is None else marker, "doc"
    )
    schema = (
        "path string, json_type string, n_values bigint, n_docs bigint, mark bigint"
    )
    partial_counts = valid_docs.mapInArrow(json_trees.tally_paths, schema).groupBy(
        "path", "json_type"
    )
    return partial_counts.agg(
        *[F.sum(name).alias(name) for name in ("n_values", "n_docs")],
        F.min("mark").alias("mark"),
    )


def filter_exists(docs: DataFrame, path: str) -> DataFrame:
    """Keep the parsed documents in which `path` exists, even if its value is null."""
    return docs.where(value_at(path).isNotNull())


def existing_paths(docs: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return one row per parsed document and listed `path` that it contains; `is_null` flags JSON nulls."""
    checks = [
        F.struct(
            F.lit(path).alias("path"),
            F.when(value.isNotNull(), F.is_variant_null(value)).alias("is_null"),
        )
        for path, value in zip(paths, map(value_at, paths))
    ]
    return docs.select("*", F.inline(F.array(*checks))).where("is_null IS NOT NULL")


def set_field(docs: DataFrame, key: str, value: Column) -> DataFrame:
    """Set a top-level field in `doc` wherever `value` is not null; other documents are not parsed."""
    if not key.isidentifier():
        raise ValueError(f"{key!r} is not a plain top-level field name")
    text = F.col("doc")
    updated = J.with_member(F.col("_target"), text, key, value)
    parsed = parse_json_objects(docs, F.when(value.isNotNull(), text), "_target")
    return parsed.withColumn(
        "doc", F.when(F.col("_target").isNull(), text).otherwise(updated)
    ).drop("_target")


def patch_documents(
    docs: DataFrame, patches: DataFrame, on: Sequence[str], key: str
) -> DataFrame:
    """Set field `key` in each matching `doc` from that column of `patches` (one row per `on`); no rows are inserted."""
    joined = lookup_join(
        docs, patches.select(*on, F.col(key).alias("_patch")), on, "left"
    )
    return set_field(joined, key, F.col("_patch")).select(*docs.columns)
