"""Test the indexed secret scan against a full regex scan. All credentials are synthetic."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelbridge.llm import queries
from reelbridge.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    Postings,
    Rule,
    build_index,
    scan_secrets,
    search_index,
)
from reelbridge.llm.trigram_query import MATCH_ALL, trigram_query
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe
from tests.support.compare import assert_same_rows, collect_records, collect_tuples

_PLAIN_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    ("access", "AKIA[A-Z0-9]+", 16, 0),
    ("hex", "[0-9a-f]+", 32, 0),
]

_PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "é",
            "ab",
            "abB",
            "[ab]",
            "[^a]",
            ".",
            r"\b",
            "(?=a)",
            "(?!ab)",
            "(?i:ab)",
        ]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}", "{0}"]),
    ),
    max_leaves=8,
)


def brute_force(text, rules):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_chars, group in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_results(result):
    return [
        (row.doc_id, [tuple(span.values()) for span in row.secrets])
        for row in collect_records(result)
    ]


@settings(deadline=None, max_examples=400)
@given(_PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = random.Random(0)
    regex = re.compile(pattern, re.ASCII)
    texts = [
        "".join(rng.choices(["a", "b", "B", "é", "ab", " "], k=rng.randint(0, 7)))
        for _ in range(150)
    ]
    candidates = Postings.of([text.encode() for text in texts]).candidates(
        trigram_query(regex)
    )
    assert {i for i, text in enumerate(texts) if regex.search(text)} <= set(
        candidates.tolist()
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    queries_by_kind = {
        rule.kind: trigram_query(re.compile(rule.pattern, re.ASCII))
        for rule in BASE_RULES + FORMAT_RULES
    }
    assert [kind for kind, query in queries_by_kind.items() if query == MATCH_ALL] == [
        "hex"
    ]
    postings = Postings.of([b"", b"my Api_Key", b"tok ken", b"a PASSWD b", b"akia"])
    assert postings.candidates(queries_by_kind["assign"]).tolist() == [1, 3]
    assert postings.candidates(queries_by_kind["access"]).tolist() == [4]


def test_fuzzed_and_edge_case_rows(spark, odd_docs):
    rng = random.Random(0)
    fragments = [
        *"=: '\"🙂\n",
        "Token",
        "apikey",
        "API_KEY",
        "AKIA",
        "ABC123",
        "0123456789abcdef",
    ]
    fragments += ["pas\N{LATIN SMALL LETTER LONG S}word", "to\N{KELVIN SIGN}en"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for n in range(3000)
    ]
    expected = [
        (doc_id, brute_force(text, _PLAIN_RULES))
        for doc_id, text in [*EDGE_CASE_ROWS, *rows]
    ]
    assert {span[0] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_same_rows(
        collect_results(scan_secrets(odd_docs(rows, "secrets texts"))), expected
    )
    assert scan_secrets(make_dataframe(spark, [])).isEmpty()


def test_persisted_index_supports_new_rules(spark, tmp_path):
    texts = [
        "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
        "ghp_" + "x" * 36,
        "xoxb-" + "x" * 12,
        "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "Bearer " + "x" * 24,
        "://user:xxxx@",
        "pin#1234",
    ]
    rules, index_path = [*FORMAT_RULES, Rule("pin", "pin#[0-9]{4}")], str(
        tmp_path / "index"
    )
    build_index(
        make_dataframe(spark, [(n, f"é {text}") for n, text in enumerate(texts)]), 64
    ).write.parquet(index_path)
    expected = [
        (n, [(rule.kind, 2, 2 + len(text))])
        for n, (rule, text) in enumerate(zip(rules, texts, strict=True))
    ]
    assert_same_rows(
        collect_results(search_index(spark.read.parquet(index_path), rules)), expected
    )


def test_query_matches_brute_force(spark, corpus_folder, corpus_texts):
    def format_matches(text, rules):
        return ",".join(":".join(map(str, span)) for span in brute_force(text, rules))

    expected = [
        (
            doc_id,
            *[len(brute_force(text, [rule])) for rule in _PLAIN_RULES],
            hashlib.sha256(format_matches(text, _PLAIN_RULES).encode()).hexdigest(),
            format_matches(text, [*_PLAIN_RULES, *FORMAT_RULES]),
        )
        for doc_id, text in corpus_texts.items()
    ]
    assert_same_rows(
        collect_tuples(queries.secret_scan(spark, corpus_folder)), expected
    )
