"""Test bin packing against a brute-force search and check packing invariants."""

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelbridge.llm import queries, recipes
from reelbridge.llm.packing import pack_best_fit, pack_documents
from reelbridge.llm.tokens import Vocabulary
from tests.llm.corpus import make_dataframe, generate_text
from tests.support.compare import assert_same_rows, collect_records, collect_tuples
from tests.support.data import group_by

_SCHEMA = "doc_id long, n long, site string, family long"


def pack(docs, **options):
    return pack_documents(
        docs, F.col("n"), F.col("site"), F.col("family"), capacity=100, **options
    )


def assert_valid(pieces, capacity):
    bins = group_by(pieces, lambda piece: piece.bin_id)
    for bin_pieces in bins.values():
        offset = 0
        for piece in sorted(
            bin_pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)
        ):
            assert (
                piece.bin_offset == offset
                and piece.token_start == piece.piece * capacity
            )
            offset += piece.n_tokens
        assert offset <= capacity
        for column in ("source", "cluster"):
            values = [
                getattr(piece, column)
                for piece in bin_pieces
                if getattr(piece, column) is not None
            ]
            assert len(values) == len(set(values))
    return len(bins)


@given(
    st.lists(
        st.tuples(
            st.integers(0, 10),
            st.sampled_from([0, 1, 2, 4]),
            st.sampled_from([0, 1, 2, 1 << 70]),
        )
    )
)
def test_assigns_each_item_to_best_fit_compatible_bin(items):
    bins, expected = [], []
    for item in items:
        candidates = [
            (-sum(other[0] for other in bin_items), bin_id)
            for bin_id, bin_items in enumerate([*bins, []])
            if sum(other[0] for other in bin_items) + item[0] <= 10
            and not any(other[1] & item[1] or other[2] & item[2] for other in bin_items)
        ]
        neg_offset, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(item)
        expected.append((bin_id, -neg_offset))
    assert (
        list(pack_best_fit(*[[item[i] for item in items] for i in range(3)], 10))
        == expected
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, 0, "a", 1),
        (None, 30, None, None),
        (3, 100_001, "a", 2),
        *[(4, 50, "b", 3)] * 3,
    ]
    docs = make_dataframe(spark, rows, _SCHEMA).selectExpr(
        "*", "1 AS pool", "2 AS count", "3 AS source", "4 AS tokens"
    )
    pieces = collect_records(pack(docs))
    assert_valid(pieces, 100)
    assert Counter(piece.doc_id for piece in pieces) == {
        1: 1,
        2: 1,
        None: 1,
        3: 1001,
        4: 3,
    }
    assert sum(piece.n_tokens for piece in pieces) == 100_181
    assert pack(make_dataframe(spark, [], _SCHEMA)).isEmpty()


def test_hot_keys_are_spread_across_pools_regardless_of_input_order(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.randint(5, 70), f"s{rng.randrange(20)}", n) for n in range(2000)
    ] + [(-1, 10, "hot", -1)] * 1000
    packed = pack(make_dataframe(spark, rows, _SCHEMA), pool_pieces=300)
    pieces = collect_records(packed)
    assert assert_valid(pieces, 100) < 1100
    assert max(Counter(piece.bin_id >> 32 for piece in pieces).values()) < 400
    assert_same_rows(
        collect_tuples(
            pack(
                make_dataframe(spark, rows[::-1], _SCHEMA).repartition(3),
                pool_pieces=300,
            )
        ),
        collect_tuples(packed),
    )


def test_packed_sequences_decode_to_original_documents(spark, odd_docs):
    docs = odd_docs(
        [(n, generate_text(n, 30 * n)) for n in range(1, 20)],
        "ids owner piece cluster content",
    )
    docs = docs.withColumn("source", F.col("doc_id") % 7)
    plan = recipes.pack_sequences(docs)
    bins = {
        row.bin_id: row for row in collect_records(recipes.token_sequences(plan, docs))
    }
    pieces = collect_records(plan)
    assert sum(len(row.token_ids) for row in bins.values()) == sum(
        piece.n_tokens for piece in pieces
    )
    placements = [
        (row.bin_id, *piece)
        for row in bins.values()
        for piece in zip(row.doc_ids, row.offsets, strict=True)
    ]
    assert Counter(placements) == Counter(
        (piece.bin_id, piece.doc_id, piece.bin_offset) for piece in pieces
    )

    encoding = Vocabulary.load().encoding()
    decoded = set()
    for (doc_id, _), doc_pieces in group_by(
        pieces, lambda piece: (piece.doc_id, piece.cluster)
    ).items():
        chunks = {
            (p.piece, tuple(bins[p.bin_id].token_ids[p.bin_offset :][: p.n_tokens]))
            for p in doc_pieces
        }
        decoded.add(
            (
                doc_id,
                encoding.decode(
                    [token for _, chunk in sorted(chunks) for token in chunk]
                ),
            )
        )
    assert decoded == {(row.doc_id, row.text or "") for row in collect_records(docs)}
    assert recipes.token_sequences(plan.limit(0), docs.limit(0)).isEmpty()


def test_query_packs_all_tokens_with_high_bin_utilization(
    spark, corpus_folder, corpus_texts
):
    pieces = collect_records(queries.best_fit_packing(spark, corpus_folder))
    encoding = Vocabulary.load().encoding()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.n_tokens
    assert token_counts == {
        doc_id: len(encoding.encode_ordinary(text))
        for doc_id, text in corpus_texts.items()
    }
    assert token_counts.total() > 0.97 * 2048 * assert_valid(pieces, 2048)
