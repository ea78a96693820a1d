"""Production settings for operators that need non-default configuration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.llm.columns import content_hash, text_or_empty
from reelbridge.llm.mixing import TemperedMarginal, sample_mixture, with_keyword_topics
from reelbridge.llm.packing import fill_bins, pack_documents
from reelbridge.llm.quality import assess_quality, fit_quality_model
from reelbridge.llm.steps import settle
from reelbridge.llm.tokens import Vocabulary

# Target weight is size ** exponent: sources are weighted equally, and rare languages and topics are upweighted.
MIX_EXPONENTS = {"topic": 0.5, "lang": 0.7, "source": 0.0}


def fit_and_assess_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on the labelled documents and use it to assess all documents."""
    return assess_quality(docs, fit_quality_model(docs, labels))


def balanced_sample(docs: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Sample a fraction of the word count using `MIX_EXPONENTS`, adding `n_words`, `topic` and `sample_probability`."""
    marginals = [
        TemperedMarginal(column, exponent) for column, exponent in MIX_EXPONENTS.items()
    ]
    return sample_mixture(
        settle(with_keyword_topics(docs)), "n_words", marginals, fraction
    )


def pack_sequences(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Pack documents by BPE token count, treating identical texts as one duplicate cluster."""
    token_count = Vocabulary.load(rank_file).count(F.col("text"))
    return pack_documents(docs, token_count, F.col("source"), _duplicate_cluster_key())


def token_sequences(
    plan: DataFrame, docs: DataFrame, rank_file: str | None = None
) -> DataFrame:
    """Build training sequences of token ids from a `pack_sequences` plan."""
    return fill_bins(
        plan,
        docs,
        Vocabulary.load(rank_file).encode(F.col("text")),
        _duplicate_cluster_key(),
    )


def _duplicate_cluster_key() -> Column:
    return F.hex(content_hash(text_or_empty()))
