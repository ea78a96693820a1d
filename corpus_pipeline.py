"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed to
shared scratch storage, so losing an executor only requires recomputing the current stage.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbridge.llm import recipes
from reelbridge.llm.jaccard import drop_near_duplicates
from reelbridge.llm.pii import sanitize
from reelbridge.llm.steps import Steps, settle
from reelbridge.llm.tables import read_table
from reelbridge.session import build_session
from reelbridge.sources.scratch import short_lived
from reelbridge.sources.storage import Location, unique_name

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the classifier, including those with null or empty text."""
    assessed = recipes.fit_and_assess_quality(
        _select_document_columns(docs), read_table(spark, sf_dir, "labels")
    )
    return _select_document_columns(assessed.where("kept"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(_select_document_columns(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that reveal it. No rows are dropped, and rows without PII are unchanged."""
    n_chars = F.when(F.size("pii_spans") > 0, F.length("sanitized")).otherwise(
        F.col("n_chars")
    )
    return _select_document_columns(
        sanitize(_select_document_columns(docs)).withColumns(
            {"text": F.col("sanitized"), "n_chars": n_chars}
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, balanced by source, language and topic; null is its own category."""
    return _select_document_columns(
        recipes.balanced_sample(_select_document_columns(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return recipes.pack_sequences(_select_document_columns(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("pii_sanitization", redact_personal_data),
    ("raked_mixture", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each ignores extra columns and returns no rows for empty input."""
    docs = read_table(spark, sf_dir, "documents")
    with Steps() as steps:
        for _, stage in STAGES:
            with short_lived():
                docs = steps.settle(stage(spark, docs, sf_dir))
        return settle(docs)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, writing each stage's output to a directory named after it and packed tokens to `sequences`."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the results; stages that it already holds are not run again",
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    output = Location(spark, options.output)
    results = [read_table(spark, options.data_dir, "documents")]

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if not (output / name).exists():
            staging_dir = output / f"_{name}-{unique_name()}"
            with short_lived():
                compute().write.parquet(staging_dir.path)
            staging_dir.rename(output / name)
        return spark.read.parquet((output / name).path)

    for name, stage in STAGES:
        results.append(
            load_or_compute(name, partial(stage, spark, results[-1], options.data_dir))
        )
    *_, docs, packing_plan = results
    load_or_compute("sequences", partial(recipes.token_sequences, packing_plan, docs))


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
