"""Test that raking and sampling match their target marginals."""

import random
from collections import Counter

import numpy as np
import pytest

from reelbridge.llm import mixing, queries
from reelbridge.llm.mixing import (
    Marginal,
    TemperedMarginal,
    with_sample_probability,
    sample_mixture,
    with_keyword_topics,
)
from reelbridge.llm.raking import rake
from tests.llm.corpus import make_dataframe
from tests.support.compare import assert_same_rows, collect_records, collect_tuples

_SCHEMA = "doc_id long, text string, source string, lang string, topic int, tokens long"
_TARGETS = [
    Marginal("source", {"web": 2, "books": 1, "code": 1}),
    Marginal("lang", {"en": 0.6}, other=0.4),
    Marginal("topic", {"0": 1, "1": 1}),
]


def make_skewed_rows():
    rng = random.Random(0)
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code", "spam"], [6, 2, 2, 1])[0]
        lang = rng.choices(["en", "de", None], [8 if source == "web" else 3, 2, 1])[0]
        yield doc_id, "", source, lang, int(
            rng.random() < (0.3 if lang == "en" else 0.6)
        ), rng.randint(1, 99)


def weighted_totals(rows, column, weight_fn):
    totals = Counter()
    for row in rows:
        totals[getattr(row, column)] += weight_fn(row)
    return totals


def test_raking_matches_marginals_and_preserves_odds_ratio():
    masses = np.array([400.0, 100, 200, 300])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    table = (
        masses * rake(masses, levels, [np.array([1.0, 3]), np.array([1.0, 1])], 0.2)
    ).reshape(2, 2)
    assert table.sum(axis=1) == pytest.approx([50, 150]) and table.sum(
        axis=0
    ) == pytest.approx([100, 100])
    assert table[0, 0] * table[1, 1] / (table[0, 1] * table[1, 0]) == pytest.approx(6)


def test_raking_caps_rate_at_one_and_redistributes_shortfall():
    rates = rake(
        np.array([10.0, 490, 500]), [np.arange(3)], [np.array([1.0, 1, 1, 5])], 0.5
    )
    assert rates == pytest.approx([1, 0.5, 0.49])


def test_raking_warns_on_conflicting_targets():
    with pytest.warns(UserWarning, match="conflict"):
        rates = rake(
            np.array([100.0, 100]),
            [np.arange(2)] * 2,
            [np.array([1.0, 3]), np.array([3.0, 1])],
            0.2,
        )
    assert rates == pytest.approx([0.3, 0.1])


def test_expected_and_sampled_tokens_meet_all_targets(spark):
    rows = list(make_skewed_rows())
    docs = make_dataframe(spark, rows, _SCHEMA)
    token_budget = 0.3 * sum(row[-1] for row in rows)
    sample = sample_mixture(docs, "tokens", _TARGETS, 0.3)
    cases = [
        (
            collect_records(with_sample_probability(docs, "tokens", _TARGETS, 0.3)),
            lambda row: row.tokens * row.sample_probability,
            1e-6,
        ),
        (collect_records(sample), lambda row: row.tokens, 0.06),
    ]
    expected_shares = [
        ("source", "web", 0.5),
        ("source", "code", 0.25),
        ("source", "spam", 0),
        ("lang", "en", 0.6),
    ]
    for records, weight_fn, tolerance in cases:
        for column, value, share in [*expected_shares, ("topic", 1, 0.5)]:
            assert weighted_totals(records, column, weight_fn)[value] == pytest.approx(
                share * token_budget, rel=tolerance
            )
    assert_same_rows(
        collect_tuples(sample_mixture(docs.repartition(3), "tokens", _TARGETS, 0.3)),
        collect_tuples(sample),
    )


@pytest.mark.parametrize("exponent", [0, 0.5, 1])
def test_high_cardinality_column_meets_tempered_targets(spark, exponent):
    sizes = {None: 400, "": 300, "hot": 900_000} | {
        f"site{i}": 1000 + i for i in range(1000)
    }
    rows = [
        (source, lang, tokens)
        for source, tokens in sizes.items()
        for lang in ("en", None)
    ]
    docs = make_dataframe(spark, rows, "source string, lang string, tokens long")
    records = collect_records(
        with_sample_probability(
            docs,
            "tokens",
            [TemperedMarginal("lang", 1), TemperedMarginal("source", exponent)],
            0.01,
        )
    )
    scale = (
        0.01
        * 2
        * sum(sizes.values())
        / sum(tokens**exponent for tokens in sizes.values())
    )
    expected = {source: scale * tokens**exponent for source, tokens in sizes.items()}
    assert dict(
        weighted_totals(
            records, "source", lambda row: row.tokens * row.sample_probability
        )
    ) == pytest.approx(expected)


@pytest.mark.parametrize("share", [0.2, 1])
def test_rates_above_broadcast_limit_match_in_memory_rates(
    spark, monkeypatch, at_scale, share
):
    rows = [("web", "en", 10)] * 40 + [
        ("web", None, 390),
        ("books", "en", 300),
        ("books", None, 310),
    ]
    rows += [
        ("scarce", "en", 0),
        ("scarce", None, 2),
        ("spam", "en", 50),
        (None, "en", None),
        (None, None, -3),
    ]
    docs = make_dataframe(
        spark, rows, "source string, lang string, tokens long"
    ).selectExpr("*", "7 AS docs", "7 AS _digest")
    targets = [
        TemperedMarginal("lang", 0.5),
        Marginal("source", {"web": 2, "books": 1, "scarce": 1, "spam": 0}, other=1),
    ]

    def collect_rates():
        records = with_sample_probability(docs, "tokens", targets, share).collect()
        assert Counter(row[:-1] for row in records) == Counter(
            (*row, 7, 7) for row in rows
        )
        return {row[:2]: row.sample_probability for row in records}

    in_memory_rates = collect_rates()
    monkeypatch.setattr(mixing, "MAX_BROADCAST_CELLS", 2)
    monkeypatch.delattr(mixing, "rake")
    assert collect_rates() == pytest.approx(in_memory_rates)
    assert in_memory_rates["spam", "en"] == 0 and in_memory_rates[
        "scarce", None
    ] == pytest.approx(1)


def test_rejects_negative_weights(spark):
    docs = make_dataframe(
        spark, [("a", 1), ("b", 2), ("c", 3)], "source string, tokens long"
    )
    with pytest.raises(ValueError, match="negative"):
        with_sample_probability(docs, "tokens", [Marginal("source", {"a": -1})], 0.5)
    assert (
        with_sample_probability(
            docs, "tokens", [Marginal("source", {"c": 1}, other=1)], 0.5
        ).count()
        == 3
    )


def test_edge_case_rows(spark, odd_docs):
    rows = [(1, "marmalade toast marmalade biscuit"), (2, "marmalade")]
    docs = with_keyword_topics(
        odd_docs(rows, "_cell _profile topic sample_probability mass cell level_0")
    )
    sample = collect_records(
        sample_mixture(docs, "n_words", [TemperedMarginal("topic", 1)], 1)
    )
    assert len(sample) == docs.count() and all(
        vars(row)["_cell"] == row.mass == "extra" for row in sample
    )
    by_id = {row.doc_id: (row.n_words, row.topic) for row in sample}
    assert by_id[-1] == by_id[-2] == (0, None) and by_id[-7][0] == 60_000
    assert by_id[1][1] == by_id[2][1] is not None
    empty_df = make_dataframe(spark, [], _SCHEMA)
    assert sample_mixture(
        empty_df, "tokens", [TemperedMarginal("lang", 0.5), *_TARGETS], 0.5
    ).isEmpty()


def test_query_samples_half_of_words_and_upweights_rare_languages(
    spark, corpus_folder, corpus_texts
):
    sample = collect_records(queries.raked_mixture(spark, corpus_folder))
    assert all(row.text == corpus_texts[row.doc_id] for row in sample)
    words_by_lang = weighted_totals(sample, "lang", lambda row: row.n_words)
    assert words_by_lang.total() == pytest.approx(
        sum(len(text.split()) for text in corpus_texts.values()) / 2, rel=0.12
    )
    assert words_by_lang["en"] < 0.57 * words_by_lang.total()
