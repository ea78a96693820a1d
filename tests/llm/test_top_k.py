"""Test top-k search against brute-force pairwise scoring."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from reelbridge.llm import queries
from reelbridge.llm.top_k import SortedLists, quantize, top_k_search
from tests.llm.corpus import make_dataframe
from tests.support.compare import assert_same_rows, collect_tuples

_SCHEMA = "vec_id long, vector array<long>"


def brute_force(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_scan_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-3, 4, (1000, 8)).astype(float)
    vectors[[5, 50]] = [[100] * 8, [-100] * 8]
    top_k_mask, scan_depths = SortedLists(vectors).best(
        np.array([[1.0] * 8, [-2.0] * 8]), np.ones((2, 1000), bool), 1
    )
    assert top_k_mask.nonzero()[1].tolist() == [5, 50] and scan_depths.max() <= 500


@pytest.mark.parametrize("largest", [1, 200, 10**9])
def test_tiled_search_matches_brute_force_with_ties_and_large_scores(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n * 7 % 300, [rng.randint(-largest, largest) for _ in range(6)])
        for n in range(300)
    ]
    result = top_k_search(
        make_dataframe(spark, rows[:40], _SCHEMA),
        make_dataframe(spark, rows, _SCHEMA),
        5,
        70,
        15,
    )
    assert_same_rows(collect_tuples(result), brute_force(rows[:40], rows, 5))


def test_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 0]), (4, [-1, 5, 9])]
    df = make_dataframe(
        spark,
        [*valid_rows, (1, [1, 2]), (None, [9, 9]), (5, None), (6, [1, None])],
        _SCHEMA,
    )
    df = df.selectExpr("*", "1 AS key", "2 AS shard", "3 AS score")
    empty_df = make_dataframe(spark, [], _SCHEMA)
    assert_same_rows(
        collect_tuples(top_k_search(df, df, 5, shard_rows=1)),
        brute_force(valid_rows, valid_rows, 5),
    )
    assert top_k_search(df, empty_df).isEmpty() and top_k_search(empty_df, df).isEmpty()


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([float("nan")],),
        ([1.0, float("-inf")],),
        ([None, 1.0],),
        (None,),
    ]
    quantized = make_dataframe(spark, rows, "embedding array<float>").select(
        quantize(F.col("embedding"))
    )
    assert collect_tuples(quantized) == [
        ([128, -1, 0],),
        (None,),
        (None,),
        (None,),
        (None,),
    ]


def test_query_matches_reference_sql(spark, corpus_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.reference_sql("exact_top_k")).fetchall()
    assert_same_rows(
        collect_tuples(queries.exact_top_k(spark, corpus_folder)), expected
    )
