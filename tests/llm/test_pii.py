"""Test PII detection against reference regexes and term disclosure against brute-force counts. All PII is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from reelbridge.llm import queries
from reelbridge.llm.pii import sanitize
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_records,
    collect_tuples,
)
from tests.support.traffic import traffic


def _digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def _is_card(match):
    luhn_digits = [
        sum(divmod(digit * (i % 2 + 1), 10))
        for i, digit in enumerate(reversed(_digits(match)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_digits(match)) <= 15,
    ),
}


def entities(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _KINDS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def is_part_of(term, entity):
    words = re.findall("[a-z0-9]+", entity) + re.findall("[a-z]+", entity)
    return (
        term in words
        or len(term) >= 3
        and any(word.startswith(term) or word.endswith(term) for word in words)
    )


def revealing_terms(texts):
    """Map each text with entities to the spans of terms that disclose at least 90% of an entity's information content."""
    doc_freq = Counter(
        term for text in texts for term in set(re.findall(r"[^\W_]+", text.lower()))
    )
    texts_by_entity = defaultdict(list)
    terms_by_text = {}
    nearby_terms = defaultdict(set)
    spans = defaultdict(set)
    for text in filter(entities, texts):
        masked = list(text)
        for _, start, end in entities(text):
            masked[start:end] = " " * (end - start)
        terms_by_text[text] = [
            (match[0].lower(), match.span())
            for match in re.finditer(r"[^\W_]+", "".join(masked))
        ]
        for entity in {text[start:end].lower() for _, start, end in entities(text)}:
            texts_by_entity[entity].append(text)
        tokens = sorted(
            [(span, term) for term, span in terms_by_text[text]]
            + [(span[1:], "") for span in entities(text)]
        )
        for i, ((start, end), term) in enumerate(tokens):
            if not term:
                nearby_terms[text[start:end].lower()].update(
                    other for _, other in tokens[max(i - 3, 0) : i + 4]
                )
    for entity, entity_texts in texts_by_entity.items():
        information_content = math.log(len(texts) / len(entity_texts))
        joint_counts, support = (
            Counter(term for text in group for term in dict(terms_by_text[text]))
            for group in (entity_texts, set(entity_texts))
        )
        for text in entity_texts:
            for term, span in terms_by_text[text]:
                is_related = (
                    support[term] >= 2
                    or term in nearby_terms[entity]
                    or is_part_of(term, entity)
                )
                conditional_prob = joint_counts[term] / max(
                    doc_freq[term], joint_counts[term]
                )
                if (
                    is_related
                    and math.log(conditional_prob) + information_content
                    >= 0.9 * information_content
                ):
                    spans[text].add(("term", *span))
    return spans


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def found_spans(row):
    return sorted(
        (span["kind"], span["start"], span["end"])
        for span in row.pii_spans
        if span["kind"] != "term"
    )


def test_entities_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(0)
    fragments = [
        *"@.+- (a🙂\n0",
        "1.2",
        ".255",
        ".256",
        "007",
        "b@c.d",
        "4111111111111111",
        "4111 1111",
        "+49 30 123456",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for n in range(1500)
    ]
    result = collect_records(sanitize(make_dataframe(spark, rows)))
    assert (
        len(result) == len(rows)
        and {span[0] for row in result for span in found_spans(row)} == _KINDS.keys()
    )
    for row in result:
        assert found_spans(row) == sorted(entities(row.text)), row.text
        redacted_positions = {
            pos for span in row.pii_spans for pos in range(span["start"], span["end"])
        }
        remaining_text = "".join(
            char for pos, char in enumerate(row.text) if pos not in redacted_positions
        )
        assert (
            "*" in row.sanitized
            or re.sub(r"\[[A-Z]+]", "", row.sanitized) == remaining_text
        )


def test_identifying_terms_are_generalized_or_redacted(spark):
    rows = [
        (n, f"Note {n}: write to Zyxwell in Marlowby at z@example.org today")
        for n in range(3)
    ]
    rows += [(n, "Quillfeather is at q@example.org") for n in range(3, 8)]
    rows += [
        (n, f"Note {n}: write to the market in town at noon today, it is open")
        for n in range(10, 60)
    ]
    result = {
        row.doc_id: row.sanitized
        for row in collect_records(
            sanitize(make_dataframe(spark, [*rows, (9, "zyxwell")]))
        )
    }
    assert result[0] == "Note 0: write to [REDACTED] in mar* at [EMAIL] today"
    assert result[3] == "[REDACTED] is at [EMAIL]"
    assert result[9] == "zyxwell" and all(
        result[doc_id] == text for doc_id, text in rows[8:]
    )


def test_single_document_terms_are_masked_when_near_or_part_of_entity(spark):
    # The names, addresses and numbers are synthetic.
    filler = "we said that it is at the desk"
    cases = {
        f"Fluke {filler} a@example.org Vexley {filler} VEXLEY": f"Fluke {filler} [EMAIL] [REDACTED] {filler} [REDACTED]",
        f"Thornquist Oddity {filler} jthornquist7@example.org": f"tho* Oddity {filler} [EMAIL]",
        "Stray Brindlow is at +49 30 1234567": "Stray [REDACTED] is at [PHONE]",
        "Gorsefield4111111111111111": "[REDACTED][CARD]",
        "Ashgrove is at 10.0.0.1": "[REDACTED] is at [IP]",
        f"Chance {filler} 10.0.0.1": f"Chance {filler} [IP]",
    }
    cases |= {
        f"{filler} though, note {n}": f"{filler} though, note {n}" for n in range(40)
    }
    assert {
        row.text: row.sanitized
        for row in collect_records(sanitize(make_dataframe(spark, enumerate(cases))))
    } == cases


def test_edge_case_rows(spark, odd_docs):
    many_emails = " ".join(f"語{i}@example.org" for i in range(3000))
    long_runs = f"{'1' * 200_000} x {'a' * 200_000} @ {'1.' * 50_000}x +{'1 ' * 50_000}"
    rows = [
        (None, "+4222222222222 ok"),
        (1, many_emails),
        (2, long_runs),
        *[(3, "at 10.0.0.1")] * 2,
        (4, "a@" + "b." * 9000 + "c"),
    ]
    result = collect_records(
        sanitize(odd_docs(rows, "_key _terms key sanitized pii_spans"))
    )
    # In this small corpus, "ok", "at", "x" and the long runs each occur only next to one entity, so they are masked.
    expected = [
        (None, "[PHONE] o*"),
        (1, " ".join(["語[EMAIL]"] * 3000)),
        *[(3, "[REDACTED] [IP]")] * 2,
    ]
    expected += [
        (4, "[EMAIL]"),
        (2, f"[REDACTED] * [REDACTED] @ {'[IP].' * 12_500}* +{'1 ' * 50_000}"),
    ]
    assert Counter((row.doc_id, row.sanitized) for row in result) == Counter(
        [*EDGE_CASE_ROWS, *expected]
    )
    assert all(vars(row)["_key"] == row.key == "extra" for row in result)
    assert sanitize(make_dataframe(spark, [])).isEmpty()


def test_sanitizes_large_log_with_many_entities(spark):
    lines = [f"{i} from 10.1.{i % 256}.3 é" for i in range(1 << 16)]
    (row,) = collect_records(sanitize(make_dataframe(spark, [(1, "\n".join(lines))])))
    assert found_spans(row) == entities(row.text)
    assert row.sanitized.split("\n") == [f"{i} from [IP] é" for i in range(len(lines))]


def test_irrelevant_terms_are_not_shuffled(spark, at_scale):
    # The name and email address are synthetic.
    padding = "so it is 🙂 " * 3000
    clean_rows = [
        (n, "so it is " + " ".join(f"w{n}x{i}" for i in range(100))) for n in range(100)
    ]
    clean_rows += [(100, None), (None, ""), (100, " ")]
    pii_rows = [(101, f"{padding}Vexley a@example.org {padding}VEXLEY")] * 2
    with traffic(spark) as metrics:
        result = collect_records(sanitize(make_dataframe(spark, clean_rows + pii_rows)))
    masked_rows = [(101, f"{padding}[REDACTED] [EMAIL] {padding}[REDACTED]")] * 2
    assert Counter((row.doc_id, row.sanitized) for row in result) == Counter(
        clean_rows + masked_rows
    )
    assert 0 < metrics["shuffled_rows"] < 2000


def test_query_matches_brute_force(spark, corpus_folder, corpus_texts):
    term_spans = revealing_terms(list(corpus_texts.values()))
    expected = []
    for doc_id, text in corpus_texts.items():
        entity_spans = entities(text)
        counts = [sum(span[0] == kind for span in entity_spans) for kind in _KINDS]
        digest = hashlib.sha256(format_spans(entity_spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                format_spans(entity_spans + sorted(term_spans[text])),
            )
        )
    result = queries.pii_sanitization(spark, corpus_folder)
    assert_same_rows(collect_tuples(result.drop("sanitized")), expected)
    assert not re.search("Python|Arrow", get_executed_plan(result))
