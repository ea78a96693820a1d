"""Readers and writers for JSON Lines collection dumps and CSV table exports."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbridge.functions.json_values import to_single_line

# Standard CSV, with doubled quotes and no trimming or newline conversion. `charToEscapeQuoteEscaping` defaults
# to NUL, which would make the reader drop NUL characters.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the file size to limit the work per import task.
_CSV_ROWS_PER_FILE = 500_000


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as one unparsed `doc` per line, including malformed and empty lines."""
    return spark.read.text(path).toDF("doc")


def write_json_lines(docs_df: DataFrame, path: str) -> None:
    """Write the `doc` column to a new directory as JSON Lines."""
    docs_df.select(to_single_line(F.col("doc"))).write.text(path)


def export_csv(df: DataFrame, header: Sequence[str], path: str) -> None:
    """Write rows to a new directory as CSV; nulls become empty fields and empty strings become `""`."""
    df.toDF(*header).write.options(
        **_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path)


def import_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `export_csv`, matching columns by position and failing on malformed records."""
    # By default `""` is also read as null. A random `nullValue` sentinel keeps empty strings distinct from nulls.
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path)
