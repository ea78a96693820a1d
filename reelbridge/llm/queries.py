"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbridge.llm import recipes
from reelbridge.llm.chat import render_perspectives
from reelbridge.llm.jaccard import cluster_near_duplicates
from reelbridge.llm.pii import DETECTORS, TERM_KIND, sanitize
from reelbridge.llm.repeats import remove_duplicate_substrings
from reelbridge.llm.secret_scan import BASE_RULES, scan_secrets
from reelbridge.llm.sharding import (
    assign_shards,
    build_uniform_tree,
    with_shard_location,
)
from reelbridge.llm.tables import read_table
from reelbridge.llm.tokens import Vocabulary
from reelbridge.llm.top_k import quantize, top_k_search


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return per-document statistics."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, separating documents with the same text or source."""
    return recipes.pack_sequences(read_table(spark, data_dir, "documents"))


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, balancing sources and smoothing the language and topic mix."""
    return recipes.balanced_sample(read_table(spark, data_dir, "documents"))


def hash_tree_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign each document to a shard, and report its assignment if one more shard were added."""
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"), build_uniform_tree(num_shards)
    )
    return with_shard_location(
        sharded, build_uniform_tree(num_shards + 1), prefix="grown_"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard threshold 0.8, five-word shingles)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality with the base rules and a classifier trained on the labelled documents."""
    assessed = recipes.fit_and_assess_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_probability"
    )


def perspective_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, as text and as tokens, with loss masks."""
    return render_perspectives(
        read_table(spark, data_dir, "conversations"), Vocabulary.load()
    )


def pii_sanitization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and identifying-term spans along with the sanitized text."""
    kinds = [detector.kind for detector in DETECTORS]
    spans_by_kind = [
        _filter_spans_by_kind("pii_spans", [kind]) for kind in [*kinds, TERM_KIND]
    ]
    return sanitize(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *_counts("pii_spans", kinds),
        F.sha2(_format_spans(F.concat(*spans_by_kind[:-1])), 256).alias("base_sha256"),
        _format_spans(F.concat(*spans_by_kind)).alias("spans"),
        "sanitized",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans and counts of credentials detected in each document."""
    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_counts("secrets", kinds),
        F.sha2(_format_spans(_filter_spans_by_kind("secrets", kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches by integer inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_search(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def reference_sql(query_name: str) -> str:
    """Return the DuckDB statement that produces the same rows as the named query."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _filter_spans_by_kind(spans_col: str, kinds: Sequence[str]) -> Column:
    return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))


def _counts(spans_col: str, kinds: Sequence[str]) -> list[Column]:
    return [
        F.size(_filter_spans_by_kind(spans_col, [kind])).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
