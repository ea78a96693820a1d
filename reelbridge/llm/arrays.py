"""NumPy and Arrow helpers for processing data within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")

# An odd 64-bit constant with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bytes of text that a task expands into arrays at a time.
SLICE_BYTES = 1 << 20


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return offsets + np.arange(len(offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of 64-bit values; return an empty array if there are fewer than `n` values."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = np.full(count, n, np.uint64)
    for offset in range(n):
        ngrams += hashes[offset : offset + count]
        ngrams *= HASH_MULTIPLIER
    return ngrams


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds `limit` by at most one item."""
    starts, _ = find_runs((sizes.cumsum() - sizes) // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of non-null strings into slices of about `limit` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy().astype(np.int64) + 1, limit)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert non-null strings to a NumPy array of Python `bytes`."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_record_batches(
    rows: Iterable[Item],
    schema: pa.Schema,
    estimate_bytes: Callable[[Item], int] = lambda row: 64,
) -> Iterator[pa.RecordBatch]:
    """Group tuples into Arrow record batches of bounded size, using `estimate_bytes` to size each row."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += estimate_bytes(row) + 1
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
