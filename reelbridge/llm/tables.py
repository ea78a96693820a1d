"""Schemas and reader for the corpus tables, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema; the expected schema in `SCHEMAS` is not enforced."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
