"""Rebuild nested documents from the flat feature table, reversing the explode step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.features.table import FEATURE_COLUMNS
from reelbridge.functions.scalars import count_true, finite_or_null
from reelbridge.schemas import ARRAY_FIELDS, DETAIL_FIELDS, FEATURE_FIELDS, TITLE, Field
from reelbridge.sources.files import write_json_lines
from reelbridge.sources.scratch import materialize


def write_nested_features(features: DataFrame, output_dir: str) -> DataFrame:
    """Write one document per movie to a new JSON Lines directory and return the documents.

    A movie is a distinct combination of the scalar columns, with non-finite numbers treated as null. It is
    `complete` if its rows cover all `n_combinations` of its arrays, so exploding it reproduces exactly those rows.
    """
    cleaned = features.withColumns(
        {
            f.column: finite_or_null(F.col(f.column))
            for f in DETAIL_FIELDS
            if f.type == "double"
        }
    )
    row_counts = cleaned.groupBy(*FEATURE_COLUMNS).count()
    movies = row_counts.groupBy(
        *[field.column for field in (TITLE, *DETAIL_FIELDS)]
    ).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        *[
            _collect_sorted_distinct(field.column).alias(field.column)
            for field in ARRAY_FIELDS
        ],
    )
    n_combinations = F.expr(
        " * ".join(f"bigint(size({field.column}))" for field in ARRAY_FIELDS)
    )
    nested = movies.select(
        "title",
        "year",
        "imdb_rating",
        "n_rows",
        n_combinations.alias("n_combinations"),
        (n_combinations == F.col("n_distinct")).alias("complete"),
        F.to_json(
            _build_nested_object(FEATURE_FIELDS), {"ignoreNullFields": "true"}
        ).alias("doc"),
    )
    nested = materialize(nested)
    write_json_lines(nested, output_dir)
    return nested


def _collect_sorted_distinct(column: str) -> Column:
    """Collect a column's distinct values in ascending order, with null last if present."""
    values = F.sort_array(F.collect_set(column))
    return F.when(
        F.bool_or(F.isnull(column)), F.array_append(values, F.lit(None).cast("string"))
    ).otherwise(values)


def _build_nested_object(fields: Sequence[Field]) -> Column:
    """Build a nested struct from the fields' dotted paths; a struct with only null values becomes null."""
    fields_by_key: dict[str, list[Field]] = {}
    for field in fields:
        key, _, subpath = field.path.partition(".")
        fields_by_key.setdefault(key, []).append(field._replace(path=subpath))
    values = [
        (
            _build_nested_object(children)
            if children[0].path
            else F.col(children[0].column)
        ).alias(key)
        for key, children in fields_by_key.items()
    ]
    return F.when(
        count_true([F.isnotnull(field.column) for field in fields]) > 0,
        F.struct(*values),
    )
