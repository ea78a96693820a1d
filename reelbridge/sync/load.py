"""Batch jobs that read a full dump of the collection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.functions import json_values as J
from reelbridge.functions.scalars import count_true
from reelbridge.operators.documents import parse_json_objects, with_variant_fields
from reelbridge.schemas import MOVIE_COLUMNS, Field
from reelbridge.sources.files import read_json_lines
from reelbridge.sources.tables import Table
from reelbridge.sync.flatten import explode_reject_reasons, flatten_snapshot

# IDs sampled per range to estimate the boundaries. At this sample size, range sizes vary by about 3%.
_SAMPLES_PER_RANGE = 1000

# A directory of JSON Lines files, or a DataFrame with a `doc` column.
Dump = str | DataFrame


def initial_load(dump: Dump, movies: Table) -> DataFrame:
    """Overwrite the movie table from a dump, and `<movies>_snapshot_rejects` with the rejected documents."""
    docs = (
        read_json_lines(movies.spark, dump)
        if isinstance(dump, str)
        else dump.select("doc")
    )
    store_snapshot(flatten_snapshot(docs), movies)
    return movies.read()


def store_snapshot(validated_df: DataFrame, movies: Table) -> None:
    """Overwrite the movie table and its quarantine table with the output of `flatten_snapshot`."""
    movies.replace_and_quarantine(
        validated_df,
        MOVIE_COLUMNS,
        movies.companion("snapshot_rejects"),
        ["doc", "reason"],
    )


def list_snapshot_rejects(docs: DataFrame, rejects: Table) -> DataFrame:
    """Write one row per `doc_no` and validation error, so documents the load would reject can be repaired."""
    rejects.replace(
        explode_reject_reasons(flatten_snapshot(docs)).select("doc_no", "fault", "doc")
    )
    return rejects.read()


def scan_typed(docs: DataFrame, fields: Sequence[Field], target: Table) -> DataFrame:
    """Write each document's declared fields, quarantining lines that are not JSON objects in `<target>_rejects`.

    `n_mistyped` counts the fields with a type mismatch, which are stored as null.
    """
    columns = [field.column for field in fields]
    populated_count = count_true(
        [~J.is_blank(F.col(column)) for column in columns]
    ).alias("filled")
    typed_values = [
        J.as_type(F.col(field.column), field.type).alias(field.column)
        for field in fields
    ]
    malformed_doc = F.when(F.col("parsed").isNull(), F.col("doc")).alias("doc")
    typed_df = with_variant_fields(parse_json_objects(docs, "doc"), fields).select(
        "doc_no", malformed_doc, *typed_values, populated_count
    )
    non_null_count = count_true([F.col(column).isNotNull() for column in columns])
    validated_df = typed_df.withColumns(
        {
            "n_mistyped": F.col("filled") - non_null_count,
            "reason": F.when(F.isnotnull("doc"), "json"),
        }
    )
    output_columns = "doc_no", *columns, "n_mistyped"
    target.replace_and_quarantine(
        validated_df, output_columns, target.companion("rejects"), ["doc_no", "doc"]
    )
    return target.read()


def split_key_ranges(docs: DataFrame, num_ranges: int, output_dir: str) -> DataFrame:
    """Write the documents to a new directory, partitioned into similarly sized ID ranges (`range_no=<n>`).

    Documents without an object ID go to a separate partition. There is no shuffle: every scan task
    writes to all ranges, so a range is not limited to what one task can write.
    """
    sampled_ids = sorted(_sample_ids(docs, num_ranges * _SAMPLES_PER_RANGE))
    boundaries = (
        [sampled_ids[i * len(sampled_ids) // num_ranges] for i in range(1, num_ranges)]
        if sampled_ids
        else []
    )
    docs_with_range = _with_id(docs).withColumn(
        "range_no", F.when(F.col("movie_id").isNotNull(), _range_number(boundaries, 0))
    )
    docs_with_range.write.partitionBy("range_no").parquet(output_dir)
    return docs.sparkSession.read.schema(docs_with_range.schema).parquet(output_dir)


def _with_id(docs: DataFrame) -> DataFrame:
    return (
        parse_json_objects(docs, "doc")
        .withColumn("movie_id", J.object_id(F.col("parsed")))
        .drop("parsed")
    )


def _sample_ids(docs: DataFrame, target_size: int) -> list[str]:
    """Sample up to a few times `target_size` IDs, parsing only sampled lines; raise the fraction if IDs are sparse."""
    fraction = 2 * target_size / max(1, docs.count())
    while True:
        sampled_docs = docs.sample(min(1.0, fraction), seed=0)
        ids = [
            row.movie_id
            for row in _with_id(sampled_docs).select("movie_id").dropna().collect()
        ]
        if len(ids) >= target_size or fraction >= 1:
            return ids
        fraction *= 8


def _range_number(boundaries: list[str], first_range: int) -> Column:
    """Build a binary search for the range of `movie_id`, given the lower bounds of the ranges after `first_range`."""
    if not boundaries:
        return F.lit(first_range)
    mid = len(boundaries) // 2
    left = _range_number(boundaries[:mid], first_range)
    right = _range_number(boundaries[mid + 1 :], first_range + mid + 1)
    return F.when(F.col("movie_id") < boundaries[mid], left).otherwise(right)
