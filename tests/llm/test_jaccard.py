"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelbridge.llm import queries
from reelbridge.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from reelbridge.llm.minhash import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_dataframe,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_tuples


def brute_force(rows, shingle_size=5, threshold=0.8):
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    shingle_sets = [
        {
            hash(tuple(words[start : start + shingle_size]))
            for start in range(max(1, len(words) - shingle_size + 1))
        }
        for words in tokenized_docs
    ]
    neighbor_counts = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if (
            intersection_size
            / (len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size)
            >= threshold
        ):
            neighbor_counts.update((a, b))
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    for i, (doc_id, _) in enumerate(rows):
        yield doc_id, min(
            {rows[member][0] for member in clusters[i]} - {None}, default=None
        ), neighbor_counts[i]


def make_cluster_and_chain_rows():
    original = generate_text("original", 150)
    words = generate_text("chain", 400).split()
    rows = [(n, replace_random_words(original, n, n % 6)) for n in range(60)]
    rows += [(100 + n, " ".join(words[8 * n : 8 * n + 104])) for n in range(30)]
    return rows + [
        (200 + n, f"{generate_text('passage', 60)} {generate_text(n, 20)}")
        for n in range(30)
    ]


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches in (10, 24, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        expected = density[grid >= 0.8].sum() / density.sum()
        assert SimilarityConfig().posterior(matches, 32) == pytest.approx(
            expected, rel=1e-3
        )


@pytest.mark.parametrize(("shared", "surviving"), [(800, 300), (350, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    config = SimilarityConfig()
    unique_per_doc = (1000 - shared) // 2
    unions = np.random.default_rng(shared).integers(
        1 << 64, size=(300, 1000), dtype=np.uint64
    )
    signatures = np.array(
        [
            config.signature(shingles)
            for union in unions
            for shingles in (union[unique_per_doc:], union[:-unique_per_doc])
        ]
    )
    left, _ = config.survivors(signatures, np.arange(0, 600, 2), np.arange(1, 600, 2))
    assert len(left) == surviving


def test_handles_edge_case_rows_and_pairs_at_threshold(odd_docs):
    words = [f"w{i}" for i in range(104)]
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, " one "),
        (None, "one"),
    ]
    result = collect_tuples(
        cluster_near_duplicates(odd_docs(rows, "key sketch class_id tile"))
    )
    assert_same_rows(result, brute_force([*EDGE_CASE_ROWS, *rows]))
    assert {(1, 1, 1), (2, 1, 1), (3, 3, 0)} <= set(result)


@pytest.mark.parametrize(
    ("size", "threshold", "block_rows"), [(5, 0.8, 8), (3, 0.6, 1024)]
)
def test_large_clusters_and_long_chains_match_brute_force(
    spark, at_scale, configure, size, threshold, block_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = make_cluster_and_chain_rows()
    result = cluster_near_duplicates(
        make_dataframe(spark, rows), SimilarityConfig(size, threshold), block_rows
    )
    assert_same_rows(collect_tuples(result), brute_force(rows, size, threshold))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    rows = [*EDGE_CASE_ROWS, *make_cluster_and_chain_rows()]
    deduplicated_rows = collect_tuples(
        drop_near_duplicates(odd_docs(make_cluster_and_chain_rows(), "_row_key key"))
    )
    assert Counter(row[0] for row in deduplicated_rows) == Counter(
        [-6, *{cluster_id for _, cluster_id, _ in brute_force(rows)}]
    )
    assert all(
        row[:2] in rows and row[2:] == ("extra", "extra") for row in deduplicated_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_dataframe(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_folder, corpus_texts):
    assert_same_rows(
        collect_tuples(queries.ngram_jaccard_join(spark, corpus_folder)),
        brute_force(list(corpus_texts.items())),
    )
