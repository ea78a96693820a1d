"""Build the feature table from documents, and export and import it as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.functions import csv_records
from reelbridge.functions import json_values as J
from reelbridge.functions.scalars import finite_or_null, weighted_mean
from reelbridge.operators.documents import (
    with_column_computed_once,
    filter_json_objects,
    typed_columns,
    explode_documents,
    explodable_elements,
    value_at,
)
from reelbridge.operators.joins import union_by_name
from reelbridge.schemas import (
    ARRAY_FIELDS,
    DETAIL_FIELDS,
    FEATURE_FIELDS,
    FEATURES_SCHEMA,
    MOVIE_ID,
    TITLE,
)
from reelbridge.sources.files import export_csv, import_csv
from reelbridge.sources.storage import unique_name
from reelbridge.sources.tables import Table, recreate_session_view

FEATURE_COLUMNS = tuple(field.column for field in FEATURE_FIELDS)

# Header for CSV exports. `cast` and `numReviews` match the field names in the source documents.
CSV_HEADER = (
    "title,cast,director,genre,language,country,rated,year,runtime,imdb_rating,imdb_votes,awards_wins,"
    "awards_nominations,tomatoes_fresh,tomatoes_rotten,tomatoes_viewer_rating,tomatoes_viewer_numReviews,"
    "tomatoes_viewer_meter,tomatoes_critic_rating,tomatoes_critic_numReviews,tomatoes_critic_meter"
).split(",")
_HEADER_START = ",".join(CSV_HEADER[:3]) + ","


def explode_features(docs: DataFrame) -> DataFrame:
    """Explode each document into one row per combination of cast member, director, genre, language and country."""
    return explode_documents(
        filter_json_objects(docs), ARRAY_FIELDS, (TITLE, *DETAIL_FIELDS)
    ).select(*FEATURE_COLUMNS)


def build_feature_table(docs: DataFrame, csv_dir: str, table: Table) -> DataFrame:
    """Export the exploded documents to a new subdirectory of `csv_dir`, then overwrite the table from that export.

    The exploded rows remain available as a session view, e.g. `db_features_unwound` for the table `db.features`.
    """
    return store_features_via_csv(explode_features(docs), csv_dir, table)


def store_features_via_csv(
    features: DataFrame, csv_dir: str, table: Table
) -> DataFrame:
    """Like `build_feature_table`, but for documents that are already exploded."""
    exploded = recreate_session_view(
        features, table.companion("unwound").name.replace(".", "_")
    )
    export_path = f"{csv_dir}/{unique_name()}"
    export_csv(exploded, CSV_HEADER, export_path)
    table.replace(import_csv(table.spark, export_path, FEATURES_SCHEMA))
    return table.read()


def check_feature_freshness(docs: DataFrame, features: DataFrame) -> DataFrame:
    """Compare each title's stored feature rows with rows recomputed from the current documents.

    The `status` is `missing` (no stored rows), `orphan` (only stored rows), `current` (rows match) or `changed`.
    The mean ratings of the two sides show how far the model's label has drifted.
    """
    combined = union_by_name(
        explode_features(docs).withColumn("fresh", F.lit(1)),
        features.withColumn("stored", F.lit(1)),
    )
    grouped = combined.where("title IS NOT NULL").groupBy(*FEATURE_COLUMNS)
    row_counts = grouped.agg(
        F.count("stored").alias("stored"), F.count("fresh").alias("fresh")
    )
    rating = finite_or_null(F.col("imdb_rating"))
    status = """CASE WHEN sum(stored) = 0 THEN 'missing'
                     WHEN sum(fresh) = 0 THEN 'orphan'
                     WHEN every(stored = fresh) THEN 'current'
                     ELSE 'changed' END"""
    return row_counts.groupBy("title").agg(
        F.expr(status).alias("status"),
        F.sum("stored").alias("stored_rows"),
        F.sum("fresh").alias("fresh_rows"),
        weighted_mean(rating, F.col("stored")).alias("stored_rating"),
        weighted_mean(rating, F.col("fresh")).alias("fresh_rating"),
    )


def import_csv_records(records: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table with the valid `csv_text` records.

    Invalid records are quarantined in `<table>_rejects` with a reason: `header`, `quotes`, `field_count`, or the
    name of the first numeric column that fails to parse as its type.
    """
    text, fields = F.col("csv_text"), F.col("fields")
    raw_values = {
        field: F.get(fields, index) for index, field in enumerate(FEATURE_FIELDS)
    }
    parsed_values = [
        csv_records.parse_field(raw_values[field], field.type).alias(field.column)
        for field in FEATURE_FIELDS
    ]
    reason = (
        F.when(text.startswith(_HEADER_START), "header")
        .when(~csv_records.is_fully_parsed(text, fields), "quotes")
        .when(F.size(fields) != len(FEATURE_FIELDS), "field_count")
    )
    for field in FEATURE_FIELDS:
        if field.type != "string":
            reason = reason.when(
                F.col(field.column).isNull() & ~csv_records.is_empty(raw_values[field]),
                field.column,
            )

    split_records = with_column_computed_once(
        records, "fields", csv_records.split_raw_fields(text)
    )
    validated = (
        split_records.select("*", *parsed_values)
        .withColumn("reason", reason)
        .drop("fields")
    )
    rows = validated.withColumn("csv_text", F.when(F.col("reason").isNotNull(), text))
    reject_cols = "record_no", "csv_text", "reason"
    table.replace_and_quarantine(
        rows, ["record_no", *FEATURE_COLUMNS], table.companion("rejects"), reject_cols
    )
    return table.read()


def write_bridge_tables(docs: DataFrame, output_dir: str) -> DataFrame:
    """Explode each array separately and write to a new directory, with one `field=<name>` partition per bridge table."""
    array_structs = [
        F.struct(
            F.lit(f.path).alias("field"),
            explodable_elements(value_at(f.path)).alias("items"),
        )
        for f in ARRAY_FIELDS
    ]
    arrays = (
        filter_json_objects(docs)
        .select("doc_no", *typed_columns(MOVIE_ID), "parsed")
        .select("*", F.inline(F.array(*array_structs)))
    )
    elements = arrays.select(
        "doc_no", "field", "movie_id", F.posexplode("items").alias("element_no", "item")
    )
    rows = elements.select(
        "doc_no",
        "field",
        "element_no",
        "movie_id",
        J.as_string(F.col("item")).alias("element"),
    )
    rows.write.partitionBy("field").parquet(output_dir)
    return (
        docs.sparkSession.read.schema(rows.schema)
        .parquet(output_dir)
        .select(*rows.columns)
    )
