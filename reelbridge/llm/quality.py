"""Quality filtering: heuristic rules on repetition and length, then a calibrated classifier on hashed n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from reelbridge.llm.arrays import ngram_hashes, to_record_batches, find_runs
from reelbridge.llm.columns import unique_column_name, text_or_empty
from reelbridge.llm.words import Words, tokenize_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

FEATURE_BITS = 18
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (1, 3)

_FOLDS = 4
_EPOCHS = 4
_LEARNING_RATE = 0.5
_BLOCK_CHARS = 1 << 20

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_ASSESSMENT_TYPE = pa.struct(
    {**dict.fromkeys(_METRIC_COLUMNS, pa.int64()), "quality_probability": pa.float64()}
)
_EXAMPLES_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "good": pa.bool_(),
        "buckets": pa.binary(),
        "values": pa.binary(),
    }
)
_MODEL_SCHEMA = pa.schema({"weights": pa.binary(), "intercept": pa.float64()})


class Features(NamedTuple):
    """An L2-normalized sparse feature vector."""

    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights for each hash bucket, with calibration already applied."""

    weights: np.ndarray
    intercept: float

    def probability(self, features: Features) -> float:
        """Return the probability that a text is of good quality."""
        return float(
            _sigmoid(
                (self.weights[features.buckets] * features.values).sum()
                + self.intercept
            )
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5000, max_bytes: int = 64 << 20
) -> QualityModel:
    """Train a quality classifier on the documents listed in `labels` (`doc_id`, `quality` 0 or 1).

    The training set is sampled by a hash of `doc_id` and capped at `max_rows` labels or `max_bytes` of features.
    Null labels and ids are ignored. Multiple labels for one id are resolved by majority vote, with ties counted as
    good, and multiple texts by taking the lexicographic maximum. Unless both classes are present, the model
    predicts a constant probability, which is 0.5 if there are no examples.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).alias("good"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    labeled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labeled_docs = labeled_docs.groupBy("draw", "good").agg(
        F.max(F.make_valid_utf8("text")).alias("text")
    )
    examples = labeled_docs.mapInArrow(_featurize, from_arrow_schema(_EXAMPLES_SCHEMA))
    # Train on the bounded sample in a single task, so only the weights are collected to the driver.
    sample = examples.repartition(1).sortWithinPartitions("draw")
    if model_row := sample.mapInArrow(
        partial(_fit_sample, max_bytes), from_arrow_schema(_MODEL_SCHEMA)
    ).first():
        return QualityModel(
            np.frombuffer(model_row.weights, np.float32), model_row.intercept
        )
    return _fit_calibrated_model([], np.empty(0))


def assess_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = 0.5
) -> DataFrame:
    """Add full-text quality metrics, `quality_probability`, and the `base_failed` and `kept` flags.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in five-word windows that occur more than once). A text
    fails the base rules if it has fewer than ten words or more than 20% of them are repeated. It is kept if it
    passes the rules and its probability is at least `min_probability`. No shuffle is required.

    Null and empty texts have all-zero metrics and fail. Rows are scored independently, so duplicates get the same
    result. Other columns are preserved unless they share a name with an added column. Empty input produces empty
    output.
    """

    @F.arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
    def assess(texts: pa.Array) -> pa.Array:
        rows = []
        for text_scalar, words in zip(texts, tokenize_words(texts)):
            text = text_scalar.as_py()
            rows.append(
                (
                    *_compute_metrics(text.encode(), words),
                    model.probability(_extract_features(text, words)),
                )
            )
        return pa.array(rows, _ASSESSMENT_TYPE)

    temp_col = unique_column_name(docs, "assessment")
    # Mark the UDF nondeterministic so the optimizer doesn't inline it into filters and score every text twice.
    assessed = docs.withColumn(
        temp_col, assess.asNondeterministic()(F.make_valid_utf8(text_or_empty()))
    )
    assessed = assessed.withColumns(
        {field: F.col(temp_col)[field] for field in _ASSESSMENT_TYPE.names}
    ).drop(temp_col)
    n_words = F.col("n_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    meets_threshold = F.col("quality_probability") >= min_probability
    return assessed.withColumns(
        {"base_failed": fails_rules, "kept": ~fails_rules & meets_threshold}
    )


def _compute_metrics(text: bytes, words: Words) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words.hashes),
        int(words.lengths.sum()),
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: Words) -> int:
    windows = ngram_hashes(words.hashes, REPEAT_WINDOW_WORDS)
    order = windows.argsort()
    _, counts = find_runs(windows[order])
    if len(counts) == len(windows):
        return 0
    starts = np.sort(order[(counts > 1).repeat(counts)])
    return (
        int(np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum())
        + REPEAT_WINDOW_WORDS
    )


def _extract_features(text: str, words: Words) -> Features:
    """Hash all n-grams into buckets, using the square root of relative frequency to dampen frequent n-grams."""
    shift = np.uint64(64 - FEATURE_BITS)
    ngrams = [
        (ngram_hashes(words.hashes, n) >> shift).astype(np.int32) for n in WORD_ORDERS
    ]
    for start in range(0, len(text), _BLOCK_CHARS):
        block = text[start : start + _BLOCK_CHARS + max(CHARACTER_ORDERS) - 1]
        code_points = np.frombuffer(block.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        ngrams += [
            (ngram_hashes(code_points, n)[:_BLOCK_CHARS] >> shift).astype(np.int32)
            for n in CHARACTER_ORDERS
        ]
    buckets = np.concatenate(ngrams)
    buckets.sort()
    run_starts, counts = find_runs(buckets)
    return Features(
        buckets[run_starts], np.sqrt(counts.astype(np.float32) / max(len(buckets), 1))
    )


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (
            sample_key.as_py(),
            label.as_py(),
            *[array.tobytes() for array in _extract_features(text.as_py(), words)],
        )
        for batch in batches
        for sample_key, label, text, words in zip(
            *batch.columns, tokenize_words(batch["text"])
        )
    )
    return to_record_batches(rows, _EXAMPLES_SCHEMA, lambda row: 2 * len(row[-1]))


def _fit_sample(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples, labels, total_bytes = [], [], 0
    for batch in batches:
        for _, label, buckets, values in zip(*batch.columns):
            features = Features(
                np.frombuffer(buckets.as_buffer(), "i4"),
                np.frombuffer(values.as_buffer(), "f4"),
            )
            total_bytes += features.buckets.nbytes + features.values.nbytes
            if total_bytes <= max_bytes:
                examples.append(features)
                labels.append(label.as_py())
    model = _fit_calibrated_model(examples, np.array(labels, float))
    yield pa.record_batch(
        [[model.weights.tobytes()], [model.intercept]], schema=_MODEL_SCHEMA
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _fit_calibrated_model(
    examples: Sequence[Features], labels: np.ndarray
) -> QualityModel:
    """Train all fold models together with AdaGrad, calibrate on out-of-fold margins, and average the weights."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    baseline_model = QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), prior)
    if labels.all() or not labels.any():
        return baseline_model

    weights = np.zeros((1 << FEATURE_BITS, _FOLDS), np.float32)
    # A nonzero initial sum of squared gradients keeps an n-gram seen once from overfitting to its document's label.
    accumulator = np.full_like(weights, 0.01)
    train_mask = 1 - np.eye(_FOLDS, dtype=np.float32)
    for _ in range(_EPOCHS):
        for i, ((buckets, values), label) in enumerate(zip(examples, labels.tolist())):
            active_weights = weights.take(buckets, axis=0)
            gradient = np.outer(
                values,
                (_sigmoid(values @ active_weights + prior) - label)
                * train_mask[i % _FOLDS],
            )
            accumulator[buckets] = sum_squares = (
                accumulator.take(buckets, axis=0) + gradient * gradient
            )
            weights[buckets] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                sum_squares
            )

    held_out_margins = [
        values @ weights[buckets, i % _FOLDS]
        for i, (buckets, values) in enumerate(examples)
    ]
    slope, intercept = _platt_scaling(np.array(held_out_margins, float), labels)
    return (
        QualityModel(weights.mean(axis=1) * slope, intercept)
        if slope > 0
        else baseline_model
    )


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept to smoothed labels (Platt, 1999), using a Hessian bound to keep updates stable."""
    n_positive = labels.sum()
    targets = np.where(
        labels > 0,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(500):
        coefficients += step_matrix @ (targets - _sigmoid(design_matrix @ coefficients))
    return float(coefficients[0]), float(coefficients[1])
