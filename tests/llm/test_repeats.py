"""Test suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbridge.llm import queries
from reelbridge.llm.repeats import remove_duplicate_substrings
from reelbridge.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_dataframe,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_records, collect_tuples


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(text[pos : pos + length])
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if hash_counts[hash(text[pos : pos + length])] > 1:
                duplicate_mask[pos : pos + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def collect_results(result):
    return [
        (r.doc_id, r.n_bytes, [tuple(span.values()) for span in r.removed], r.kept)
        for r in collect_records(result)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes) | st.binary(),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + pos
            for _, pos in sorted((text[pos:], pos) for pos in range(len(text)))
        ]
        offset += len(text)
    assert build_suffix_arrays(texts).tolist() == expected


def test_suffix_arrays_of_highly_repetitive_texts():
    fibonacci = [b"a", b"ab"]
    for _ in range(13):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for text in (fibonacci[-1], b"a" * 1000, b"abc" * 300 + b"ab"):
        assert build_suffix_arrays([text]).tolist() == [
            pos for _, pos in sorted((text[pos:], pos) for pos in range(len(text)))
        ]


def test_edge_case_rows_and_boundary_match_lengths(odd_docs):
    letters = "".join(random.Random(1).choices("abcdefghij", k=1000))
    long_text = EDGE_CASE_ROWS[-1][1].encode()
    rows = [
        (1, f"1{letters[:199]}1"),
        (2, f"2{letters[:199]}2"),
        (3, f"é{letters[200:400]}é"),
        (4, f"©{letters[200:400]}è"),
        (5, letters[500:600]),
        (6, letters[600:700]),
        (7, letters[500:700]),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, "la " * 5000),
        (11, long_text[(1 << 18) - 150 : (1 << 18) + 300].decode(errors="ignore")),
    ]
    result = remove_duplicate_substrings(odd_docs(rows, "owner count bounds kept key"))
    assert_same_rows(
        collect_results(result), brute_force([*EDGE_CASE_ROWS, *rows], 200)
    )


@pytest.mark.parametrize("length", [12, 200])
def test_splitting_skewed_buckets_preserves_results(spark, at_scale, length):
    passage = generate_text("passage", 60)
    original = generate_text("original", 200)
    rows = [
        (n, f"{generate_text(n, 40)} {passage} {generate_text(-n, 40)}")
        for n in range(1, 30)
    ]
    rows += [(n, replace_random_words(original, n, 4)) for n in range(30, 60)]
    result = remove_duplicate_substrings(
        make_dataframe(spark, rows), length, bucket_pieces=3
    )
    assert_same_rows(collect_results(result), brute_force(rows, length))


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_dataframe(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_folder, corpus_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force(
            list(corpus_texts.items()), 200
        )
    ]
    assert_same_rows(
        collect_tuples(queries.suffix_array_dedup(spark, corpus_folder)), expected
    )
