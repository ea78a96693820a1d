"""JSON update replay and path profiling, in Python because built-in functions cannot handle arbitrary nesting.

Both run inside `mapInArrow` on text that Spark has already validated, partitioned and sorted.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
_STRING_OR_INFINITY = re.compile(r'("(?:[^"\\]|\\.)*")|Infinity')

# Flush an output batch once it exceeds this many characters, since small updates can yield large documents.
_BATCH_CHARACTERS = 1 << 24


def apply_update(
    document: dict, updated_fields: dict, removed_fields: list[str]
) -> None:
    """Set dotted paths in code-point order, creating parent objects as needed, then remove dotted paths."""
    for path in sorted(updated_fields):
        *parents, key = path.split(".")
        node = document
        for parent in parents:
            if not isinstance(node.get(parent), dict):
                node[parent] = {}
            node = node[parent]
        node[key] = updated_fields[path]
    for path in removed_fields:
        *parents, key = path.split(".")
        node = document
        for parent in parents:
            node = node.get(parent) if isinstance(node, dict) else None
        if isinstance(node, dict):
            node.pop(key, None)


def fold_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply sorted replay steps one document at a time, yielding the post-image of each update flagged `emit`."""
    current_group, document = None, None
    for batch in batches:
        post_images, buffered_chars = [], 0
        for doc_key, slice_id, seq, is_update, body, removed, emit in _rows(batch):
            if (doc_key, slice_id) != current_group:
                current_group = (doc_key, slice_id)
                document = None
            if not is_update:
                document = body
            elif document is not None:
                document = (
                    json.loads(document) if isinstance(document, str) else document
                )
                apply_update(document, json.loads(body or "{}"), removed or [])
                if emit:
                    post_images.append((doc_key, seq, _serialize_json(document)))
                    buffered_chars += len(post_images[-1][2])
            if buffered_chars > _BATCH_CHARACTERS:
                yield _to_record_batch(post_images, "doc_key", "seq", "doc")
                post_images, buffered_chars = [], 0
        if post_images:
            yield _to_record_batch(post_images, "doc_key", "seq", "doc")


def tally_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each batch's values and documents per path and JSON type, with the minimum `mark` of those documents."""
    for batch in batches:
        value_counts, doc_counts, min_marks = Counter(), Counter(), {}
        for mark, text in sorted(_rows(batch), key=lambda row: row[0], reverse=True):
            nodes = list(json.loads(text).items())
            for path, value in nodes:
                if isinstance(value, dict):
                    nodes += [
                        (f"{path}.{key}", member) for key, member in value.items()
                    ]
                elif isinstance(value, list):
                    nodes += [(f"{path}[]", element) for element in value]
            path_types = [
                (path, _JSON_TYPES.get(type(value), "number")) for path, value in nodes
            ]
            doc_marks = dict.fromkeys(path_types, mark)
            value_counts.update(path_types)
            doc_counts.update(doc_marks.keys())
            min_marks.update(doc_marks)
        # JSON escapes can produce unpaired surrogates. Encoding replaces them, matching Spark's parser.
        stats = [
            (
                k[0].encode(errors="replace").decode(),
                k[1],
                value_counts[k],
                doc_counts[k],
                min_marks[k],
            )
            for k in value_counts
        ]
        if stats:
            yield _to_record_batch(
                stats, "path", "json_type", "n_values", "n_docs", "mark"
            )


def _serialize_json(document: dict) -> str:
    text = json.dumps(document, separators=(",", ":"))
    # Numbers that overflow a double are parsed as infinity, but the literal `Infinity` is not valid JSON.
    return (
        _STRING_OR_INFINITY.sub(lambda match: match[1] or "1e999", text)
        if "Infinity" in text
        else text
    )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*[column.to_pylist() for column in batch.columns])


def _to_record_batch(rows: list[tuple], *names: str) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column) for column in zip(*rows)], names=names)
