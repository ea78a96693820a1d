"""Secret scanning with a trigram inverted index.

The index is partitioned by document: each row is a *segment* that holds a few megabytes of texts and their
posting lists. Building and searching it therefore need no shuffle, and posting lists are bounded by the segment size
even for frequent trigrams. The index is a plain DataFrame and is independent of the rules, so it can be stored once
and reused as rules change.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelbridge.llm.arrays import (
    SLICE_BYTES,
    as_bytes,
    to_record_batches,
    find_runs,
    slice_texts,
)
from reelbridge.llm.columns import text_or_empty
from reelbridge.llm.trigram_query import Query, trigram_query


class Rule(NamedTuple):
    """A secret detection rule. `group` must capture at least `min_chars`; classes and case folding are ASCII only."""

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f][0-9a-f]{31,}+"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer_token", r"(?i)\bbearer +[\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_SEGMENTS_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "texts": pa.list_(pa.string()),
        "trigrams": pa.binary(),
        "offsets": pa.binary(),
        "postings": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "secrets": pa.list_(_SPAN_TYPE)})

# Postings are 16-bit document positions within a segment.
_POSITION_BITS = 16
_TRIGRAM, _OFFSET, _POSTING = "<u4", "<u4", "<u2"


def build_index(docs: DataFrame, segment_bytes: int = 2 << 20) -> DataFrame:
    """Index whole texts as segments: `doc_ids`, `texts`, sorted `trigrams`, and `offsets` into the `postings`."""
    normalized_docs = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return normalized_docs.mapInArrow(
        partial(_index_batches, segment_bytes), from_arrow_schema(_SEGMENTS_SCHEMA)
    )


def search_index(index: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Run each rule on the documents matching its trigram query, or on all documents if it has no such query."""
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    searches = [
        (rule, pattern, trigram_query(pattern))
        for rule, pattern in zip(rules, patterns)
    ]
    return index.select(*_SEGMENTS_SCHEMA.names).mapInArrow(
        partial(_search_batches, searches), from_arrow_schema(_FINDINGS_SCHEMA)
    )


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return `doc_id` and `secrets` for every row: spans of `kind`, `start` and `end` (code points, end exclusive).

    Each rule finds its leftmost non-overlapping matches; matches from different rules may overlap. Spans are sorted
    by start, then by rule order. Null text is treated as empty and has no matches. Duplicate rows are preserved, and
    `doc_id` may be null. Other columns are ignored. Empty input returns an empty result.
    """
    return search_index(build_index(docs), rules)


class Postings(NamedTuple):
    """The inverted index of one segment of `size` documents."""

    size: int
    trigrams: np.ndarray
    offsets: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Postings":
        """Build an inverted index by sorting the texts' (trigram, document position) pairs."""
        entries = np.concatenate(
            [
                _extract_trigrams(text) << _POSITION_BITS | position
                for position, text in enumerate(texts)
            ]
        )
        entries.sort()
        trigrams = entries >> _POSITION_BITS
        run_starts, _ = find_runs(trigrams)
        offsets = np.append(run_starts, len(entries))
        return cls(
            len(texts),
            trigrams[run_starts].astype(_TRIGRAM),
            offsets.astype(_OFFSET),
            entries.astype(_POSTING),
        )

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the positions of the documents that match a query or contain a trigram."""
        if isinstance(query, bytes):
            trigram = np.uint32(int.from_bytes(query, "little"))
            start = self.trigrams.searchsorted(trigram)
            end = self.trigrams.searchsorted(trigram, "right")
            return self.positions[self.offsets[start] : self.offsets[end]]
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        if not posting_lists:
            return np.arange(self.size if query.needs_all else 0)
        return reduce(
            (
                partial(np.intersect1d, assume_unique=True)
                if query.needs_all
                else np.union1d
            ),
            posting_lists,
        )


def _extract_trigrams(text: bytes) -> np.ndarray:
    """Return distinct lowercased trigrams, read as overlapping little-endian words with the fourth byte masked out."""
    lowercased = text.lower() + b"\0"
    words = np.ndarray(max(len(text) - 2, 0), _TRIGRAM, lowercased, strides=1)
    distinct = np.empty(0, np.uint32)
    for start in range(0, len(words), SLICE_BYTES):
        merged = np.concatenate(
            [distinct, words[start : start + SLICE_BYTES] & 0xFFFFFF]
        )
        merged.sort()
        distinct = merged[find_runs(merged)[0]]
    return distinct.astype(np.int64)


def _index_batches(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"], segment_bytes):
            for start in range(chunk.start, chunk.stop, 1 << _POSITION_BITS):
                segment = batch[start : min(chunk.stop, start + (1 << _POSITION_BITS))]
                doc_columns = [
                    pa.ListArray.from_arrays([0, len(segment)], column)
                    for column in segment.columns
                ]
                _, *arrays = Postings.of(as_bytes(segment["text"]))
                yield pa.record_batch(
                    [*doc_columns, *[[array.tobytes()] for array in arrays]],
                    schema=_SEGMENTS_SCHEMA,
                )


def _search_batches(
    searches: Sequence[tuple[Rule, re.Pattern[str], Query]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, texts, *blobs in zip(*batch.columns):
            arrays = [
                np.frombuffer(blob.as_py(), dtype)
                for blob, dtype in zip(blobs, (_TRIGRAM, _OFFSET, _POSTING))
            ]
            postings, texts = Postings(len(texts), *arrays), texts.as_py()
            spans_by_doc = [[] for _ in texts]
            for rule, pattern, query in searches:
                for position in postings.candidates(query).tolist():
                    for match in pattern.finditer(texts[position]):
                        if len(match[rule.group] or "") >= rule.min_chars:
                            spans_by_doc[position].append((rule.kind, *match.span()))
            sorted_spans = (
                sorted(spans, key=lambda span: span[1]) for spans in spans_by_doc
            )
            yield from to_record_batches(
                zip(doc_ids.as_py(), sorted_spans), _FINDINGS_SCHEMA
            )
