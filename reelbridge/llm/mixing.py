"""Corpus sampling that matches several target token distributions at once.

Targets for source, language and topic interact: downsampling one source also shifts the language distribution.
Raking (iterative proportional fitting) scales the token weights of the cells (one level of each dimension) to
each marginal in turn, until all of them are satisfied.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.llm.arrays import find_runs
from reelbridge.llm.columns import unique_column_name, deterministic_uniform
from reelbridge.llm.raking import rake, rake_table
from reelbridge.llm.steps import Steps, settle
from reelbridge.llm.words import tokenize_words
from reelbridge.operators.joins import lookup_join

# Maximum number of cells (a few 64-bit values each) to rake in memory and broadcast. Larger tables stay distributed.
MAX_BROADCAST_CELLS = 1_000_000


class Marginal(NamedTuple):
    """Relative target token weights for a column's values. `other` covers all unlisted values and null."""

    column: str
    weights: Mapping[str, float]
    other: float = 0.0

    def level(self) -> Column:
        """Encode the column value as its 1-based position in `weights`, or 0 if it is not listed."""
        if min([self.other, *self.weights.values()]) < 0:
            raise ValueError(f"a weight for {self.column} is negative")
        categories = F.lit(list(self.weights)).cast("array<string>")
        return F.zeroifnull(
            F.array_position(categories, F.col(self.column).cast("string"))
        )

    def weight(self, level: Column, token_count: Column) -> Column:
        """Return the target weight of a level."""
        return F.get(
            F.lit([float(weight) for weight in (self.other, *self.weights.values())]),
            level.cast("int"),
        )


class TemperedMarginal(NamedTuple):
    """Weights each column value, including null, by token count ** `exponent`: 1 keeps the mix, 0 makes it uniform."""

    column: str
    exponent: float

    def level(self) -> Column:
        """Encode the column value as its hash."""
        return F.xxhash64(F.col(self.column).cast("string"))

    def weight(self, level: Column, token_count: Column) -> Column:
        """Return the target weight of a level."""
        return F.pow(F.greatest(token_count, F.lit(1.0)), float(self.exponent))


def with_sample_probability(
    docs: DataFrame,
    tokens_col: str,
    marginals: Sequence[Marginal | TemperedMarginal],
    fraction: float,
) -> DataFrame:
    """Add the `sample_probability` that yields, in expectation, `fraction` of all tokens in the target distributions.

    Documents are never oversampled: a value with too few tokens for its target is included in full, and the
    shortfall is redistributed proportionally across the other values. Conflicting targets cause a warning, and
    the last one takes precedence. A single aggregation over all rows computes the cells, regardless of their
    cardinality, and every marginal is derived from them.

    Null or negative token counts are treated as 0. A cell with no tokens is sampled at rate `fraction`, unless one
    of its values has weight 0. An existing `sample_probability` is overwritten and other columns are preserved.
    Empty input produces empty output.
    """
    if not (marginals and 0 < fraction <= 1):
        raise ValueError(
            "give at least one marginal, and a share above 0 and at most 1"
        )
    levels = {
        f"level_{index}": marginal.level() for index, marginal in enumerate(marginals)
    }
    weight_cols = {level: f"{level}_weight" for level in levels}
    key = unique_column_name(docs, "cell")
    keyed_docs = docs.withColumn(key, F.xxhash64(*levels.values())).drop(
        "sample_probability"
    )
    with Steps() as steps:
        by_cell = docs.groupBy(*[level.alias(name) for name, level in levels.items()])
        cell_totals = steps.settle(
            by_cell.agg(
                F.sum(_token_count(tokens_col)).cast("double").alias("mass"),
                F.count("*").alias("docs"),
            )
        )
        cells = cell_totals.withColumn("cell", F.xxhash64(*levels))
        for (level, weight_col), marginal in zip(weight_cols.items(), marginals):
            weight = marginal.weight(F.col(level), F.sum("mass")).alias(weight_col)
            cells = lookup_join(cells, cell_totals.groupBy(level).agg(weight), level)
        n_cells, n_docs = cell_totals.agg(F.count("*"), F.sum("docs")).first()
        if n_cells <= MAX_BROADCAST_CELLS:
            rates = _rake_in_memory(cells, weight_cols, fraction).toDF(
                key, "sample_probability"
            )
            return keyed_docs.join(F.broadcast(rates), key).drop(key)
        cells = steps.settle(cells)
        rates = settle(
            rake_table(cells, weight_cols, fraction).join(
                cells.select("cell", "docs"), "cell"
            )
        )
    return _skew_join_rates(
        keyed_docs, rates.toDF(key, "sample_probability", "docs"), key, n_docs
    )


def sample_mixture(
    docs: DataFrame,
    tokens_col: str,
    marginals: Sequence[Marginal | TemperedMarginal],
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Sample each document with the probability computed by `with_sample_probability`.

    Sampling is deterministic given the seed, `doc_id` and `text` (both columns may be null), so reruns and retried
    tasks select the same documents, and duplicate rows are kept or dropped together.
    """
    weighted_docs = with_sample_probability(docs, tokens_col, marginals, fraction)
    return weighted_docs.where(
        deterministic_uniform(F.lit(seed), "doc_id", "text")
        < F.col("sample_probability")
    )


def _rake_in_memory(
    cells: DataFrame, weights: Mapping[str, str], fraction: float
) -> DataFrame:
    table = cells.toArrow().sort_by("cell")
    level_codes = []
    target_weights = []
    for level, weight_col in weights.items():
        _, first_indices, codes = np.unique(
            table[level].to_numpy(), return_index=True, return_inverse=True
        )
        level_codes.append(codes)
        target_weights.append(table[weight_col].to_numpy()[first_indices])
    rates = rake(table["mass"].to_numpy(), level_codes, target_weights, fraction)
    return cells.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"].to_numpy(), "rate": rates})
    )


def _skew_join_rates(
    docs: DataFrame, rates: DataFrame, key: str, n_docs: int
) -> DataFrame:
    """Broadcast the rates of the hot keys, whose number is bounded, and shuffle only the remaining documents."""
    is_hot_key = F.col("docs") > n_docs / MAX_BROADCAST_CELLS
    hot_rates = F.broadcast(rates.where(is_hot_key).drop("docs"))
    cold_rates = rates.where(~is_hot_key).drop("docs")
    return (
        docs.join(hot_rates, key)
        .unionByName(docs.join(hot_rates, key, "left_anti").join(cold_rates, key))
        .drop(key)
    )


def _token_count(tokens_col: str) -> Column:
    return F.greatest(F.col(tokens_col).cast("long"), F.lit(0))


def with_keyword_topics(
    docs: DataFrame, n_topics: int = 16, min_chars: int = 6
) -> DataFrame:
    """Add `n_words` and a coarse `topic`, for corpora without topic labels.

    A text's keyword is its most frequent word of at least `min_chars` characters, with ties broken by the smallest
    hash. Keywords are hashed into `n_topics` buckets. The topic is null if there is no such word, as in a null or
    empty text.
    """

    @F.arrow_udf("n_words long, topic int")
    def profile_texts(texts: pa.Array) -> pa.Array:
        rows = []
        for words in tokenize_words(texts.fill_null("")):
            long_words = np.sort(words.hashes[words.lengths >= min_chars])
            run_starts, counts = find_runs(long_words)
            topic = (
                int(long_words[run_starts[counts.argmax()]]) % n_topics
                if len(long_words)
                else None
            )
            rows.append((len(words.hashes), topic))
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "topic": pa.int32()}))

    temp_col = unique_column_name(docs, "profile")
    profiled = docs.withColumn(temp_col, profile_texts("text"))
    return profiled.withColumns(
        {field: F.col(temp_col)[field] for field in ("n_words", "topic")}
    ).drop(temp_col)
