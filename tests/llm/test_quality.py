"""Test the base quality metrics against brute-force counts and evaluate the classifier on held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest

from reelbridge.llm import queries
from reelbridge.llm.quality import assess_quality, fit_quality_model
from reelbridge.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe, generate_text
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_records,
    collect_tuples,
)

_LABELS = "doc_id long, quality int"
_BASE = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    for doc_id, text in rows:
        words = _WORD.findall(text := text or "")
        lines = [line for line in text.split("\n") if _WORD.search(line)]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        n_repeat_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(5)
            }
        )
        n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
            words
        ) < 10 or 100 * n_repeat_words > 20 * len(words)
        yield doc_id, len(words), sum(map(len, words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeat_words, base_failed


def test_edge_case_rows_without_usable_labels(spark, odd_docs):
    unique_words = " ".join(f"u{i}" for i in range(40))
    rows = [
        (1, "a\na\n \n \n\n\na \na\r\na <b> & #"),
        (2, f"a b c d e {unique_words} a b c d e"),
        (3, f"a b c d e {unique_words[3:]} a b c d e"),
        (4, "x " * 6),
        (5, "y" * 1_100_000),
    ]
    docs = odd_docs(rows, "_assessment kept n_words draw good")
    assessed = assess_quality(
        docs,
        fit_quality_model(
            docs, make_dataframe(spark, [(None, 1), (1, None), (99, 0)], _LABELS)
        ),
    )
    assert_same_rows(
        collect_tuples(assessed.select(_BASE)), brute_force([*EDGE_CASE_ROWS, *rows])
    )
    assert all(
        row.kept != row.base_failed and vars(row)["_assessment"] == "extra"
        for row in collect_records(assessed)
    )
    assert get_executed_plan(assessed.where("kept")).count("ArrowEvalPython") == 1


def test_empty_input(spark):
    docs = make_dataframe(spark, [])
    assert assess_quality(
        docs, fit_quality_model(docs, make_dataframe(spark, [], _LABELS))
    ).isEmpty()


def test_predictions_follow_training_labels(spark):
    rows = [
        (n, generate_text(n, 40).replace(" ", " ~ " if n % 3 == 0 else " "))
        for n in range(300)
    ]
    docs = make_dataframe(spark, rows)
    for reject_tildes in (True, False):
        labels = [(n, int((n % 3 == 0) != reject_tildes)) for n in range(150)]
        model = fit_quality_model(
            docs, make_dataframe(spark, labels * 2, _LABELS), max_rows=100
        )
        assert all(
            row.kept == ((row.doc_id % 3 == 0) != reject_tildes)
            for row in collect_records(assess_quality(docs, model))
        )


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(
    spark, generated_data
):
    docs, labels = (
        read_table(spark, f"{generated_data}/sf0.1", name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id < 6000"))
    held_out = collect_records(
        assess_quality(docs.join(labels.where("doc_id >= 6000"), "doc_id"), model)
    )
    y_true, y_prob = np.array(
        [
            (row.quality, row.quality_probability)
            for row in held_out
            if not row.base_failed
        ]
    ).T
    assert ((y_prob >= 0.5) == y_true).mean() > 0.96
    assert (y_prob[y_true == 1] >= 0.5).mean() > 0.99
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_query_metrics_and_filter_decisions(spark, corpus_folder, corpus_texts):
    result = queries.quality_rules(spark, corpus_folder)
    assert_same_rows(
        collect_tuples(result.select(_BASE)), brute_force(corpus_texts.items())
    )
    decisions = Counter((row.base_failed, row.kept) for row in collect_records(result))
    assert (
        decisions[True, True]
        == 0
        < decisions[False, False]
        < decisions[False, True] / 5
    )
