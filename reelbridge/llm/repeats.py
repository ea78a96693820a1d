"""Exact-substring deduplication with suffix arrays (Lee et al., "Deduplicating training data", 2022).

A *window* is a byte string of the minimum match length. Equal windows are adjacent in a suffix array, but a single
array over the corpus is too large for one machine. Suffixes are therefore bucketed so that equal windows stay together:

1. A window's *anchor* is its minimizer (lowest-hash substring). Consecutive windows sharing an anchor form a *piece*.
2. Pieces are bucketed by anchor, skipping anchors that occur only once in the corpus.
3. Identical pieces are deduplicated and counted, and oversized buckets are split using longer anchors.
4. A suffix array is built for each bucket, and adjacent windows are compared byte by byte.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelbridge.llm.arrays import (
    HASH_MULTIPLIER,
    as_bytes,
    ranges,
    to_record_batches,
    find_runs,
    slice_by_size,
)
from reelbridge.llm.columns import content_hash, text_or_empty
from reelbridge.llm.steps import Steps, settle
from reelbridge.llm.suffix_array import build_suffix_arrays
from reelbridge.operators.joins import lookup_join, union_by_name

# Anchors of long texts are computed block by block, with the position in the block packed into the hash's low bits.
_BLOCK_WINDOWS = 1 << 18
_POSITION_MASK = np.uint64((1 << 24) - 1)

_SPLIT_FANOUT = 8
_SORT_BATCH_BYTES = 1 << 19

_ANCHORS_SCHEMA = pa.schema({"text_hash": pa.int64(), "anchors": pa.list_(pa.int64())})
_PIECES_SCHEMA = pa.schema(
    {
        "owner": pa.binary(),
        "starts": pa.list_(pa.int32()),
        "bucket": pa.int64(),
        "lead": pa.int32(),
        "piece": pa.binary(),
    }
)
_SPANS_SCHEMA = pa.schema(
    {"owner": pa.binary(), "start": pa.int32(), "end": pa.int32()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_pieces: int = 128
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` spans (UTF-8 byte offsets, end
    exclusive) and the `kept` bytes, which are binary because a span may split a character. All occurrences are
    removed, including the first; they may overlap or be in the same document, but never cross document boundaries.
    `bucket_pieces` limits the size of each suffix array and does not affect the result.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Repeated rows count as duplicates.
    `doc_id` is passed through, so it may be null or non-unique. Other columns are ignored. Empty input returns an
    empty result.
    """
    if not 1 <= min_bytes <= _BLOCK_WINDOWS:
        raise ValueError(f"min_bytes must be between 1 and {_BLOCK_WINDOWS}")
    binary_docs = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    owner = content_hash(F.col("text")).alias("owner")
    with Steps() as steps:
        with Steps() as prep_steps:
            text_counts = prep_steps.settle(
                binary_docs.where(F.length("text") >= min_bytes).groupBy("text").count()
            )
            full_text_spans = text_counts.where("count > 1").select(
                owner, F.lit(0).alias("start"), F.length("text").alias("end")
            )
            full_text_spans = steps.settle(full_text_spans)
            hashed = text_counts.select("text", F.xxhash64("text").alias("text_hash"))
            with_anchors = hashed.join(
                prep_steps.settle(_find_shared_anchors(hashed, min_bytes, prep_steps)),
                "text_hash",
            )
            candidates = with_anchors.select(owner, "text", "anchors")
            pieces = _with_content_key(
                candidates.mapInArrow(
                    partial(_extract_pieces, min_bytes),
                    from_arrow_schema(_PIECES_SCHEMA),
                ),
                steps,
            )
        substring_spans = _find_duplicate_spans(
            pieces,
            min_bytes,
            min_bytes - _anchor_bytes(min_bytes) + 1,
            bucket_pieces,
            steps,
        )
        bounds = F.flatten(F.collect_list(F.array("start", "end"))).alias("bounds")
        spans = settle(
            union_by_name(full_text_spans, substring_spans).groupBy("owner").agg(bounds)
        )
    with_spans = lookup_join(binary_docs.select("*", owner), spans, "owner", "left")
    return with_spans.select("doc_id", "text", "bounds").mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def _find_shared_anchors(texts: DataFrame, length: int, steps: Steps) -> DataFrame:
    """For each `text_hash`, return the text's `anchors` that occur more than once in the corpus."""
    anchor_lists = texts.mapInArrow(
        partial(_list_anchors, length), from_arrow_schema(_ANCHORS_SCHEMA)
    )
    anchors = steps.settle(
        anchor_lists.select("text_hash", F.explode("anchors").alias("anchor"))
    )
    shared_anchors = steps.settle(
        anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    candidates = anchors.join(shared_anchors, "anchor", "left_semi")
    return candidates.groupBy("text_hash").agg(F.collect_set("anchor").alias("anchors"))


def _with_content_key(pieces: DataFrame, steps: Steps) -> DataFrame:
    return steps.settle(pieces.withColumn("key", content_hash(F.col("piece"))))


def _find_duplicate_spans(
    pieces: DataFrame, length: int, band_width: int, bucket_pieces: int, steps: Steps
) -> DataFrame:
    """Find the spans covered by duplicate windows for each `owner`, given pieces of up to `band_width` windows."""
    # Deduplicate pieces before shuffling by bucket, or a frequent passage would skew a single task.
    copy_count = F.sum(F.size("starts")).alias("copies")
    distinct_pieces = steps.settle(
        pieces.groupBy("bucket", "key", "lead", "piece").agg(copy_count)
    )
    is_oversized = (F.col("count") > bucket_pieces) & F.lit(band_width > 1)
    oversized_buckets = steps.settle(
        distinct_pieces.groupBy("bucket").count().where(is_oversized).select("bucket")
    )

    sortable_pieces = lookup_join(
        distinct_pieces, oversized_buckets, "bucket", "left_anti"
    )
    buckets = sortable_pieces.groupBy("bucket").agg(
        F.collect_list(F.struct("key", "piece")).alias("pieces")
    )
    # Order by size so that buckets sorted in the same batch need a similar number of passes.
    buckets = (
        buckets.where("size(pieces) > 1")
        .select("pieces")
        .sortWithinPartitions(F.size("pieces"))
    )
    span_dfs = [
        steps.settle(
            buckets.mapInArrow(
                partial(_match_windows, length), from_arrow_schema(_SPANS_SCHEMA)
            )
        )
    ]
    if not oversized_buckets.isEmpty():
        band_width = -(-band_width // _SPLIT_FANOUT)
        subpieces = _with_content_key(
            _split_by_anchor_offset(
                lookup_join(distinct_pieces, oversized_buckets, "bucket", "left_semi"),
                length,
                band_width,
            ),
            steps,
        )
        span_dfs.append(
            _find_duplicate_spans(subpieces, length, band_width, bucket_pieces, steps)
        )

    full_matches = distinct_pieces.where("copies > 1").select(
        "key", F.lit(0).alias("start")
    )
    matches = union_by_name(
        union_by_name(*span_dfs)
        .withColumnRenamed("owner", "key")
        .join(full_matches, "key", "left_anti"),
        full_matches,
    )
    matched_pieces = pieces.select(
        "owner", "starts", "key", F.length("piece").alias("size")
    ).join(matches, "key")
    return matched_pieces.select("*", F.explode("starts").alias("at")).select(
        "owner",
        (F.col("at") + F.col("start")).alias("start"),
        (F.col("at") + F.coalesce("end", "size")).alias("end"),
    )


def _split_by_anchor_offset(
    pieces: DataFrame, length: int, band_width: int
) -> DataFrame:
    """Split pieces by the anchor's offset within each window, in bands of `band_width` offsets.

    The offset depends only on a window's bytes, so equal windows fall into the same band. All windows in a band
    share a substring longer than the anchor, which is hashed into the new bucket key. `lead` is the anchor's offset
    in the first window.
    """
    max_offset = F.col("lead")
    last_window = F.length("piece") - length
    min_offset = max_offset - last_window
    bands = pieces.withColumn(
        "distance",
        F.explode(
            F.sequence(
                min_offset - min_offset % band_width, max_offset, F.lit(band_width)
            )
        ),
    )
    shared_start = max_offset - F.col("distance")
    first = F.greatest(shared_start - band_width + 1, F.lit(0))
    last = F.least(shared_start, last_window)
    return bands.select(
        F.col("key").alias("owner"),
        F.array(first).alias("starts"),
        F.xxhash64(
            "bucket",
            "distance",
            F.substring("piece", shared_start + 1, length - band_width + 1),
        ).alias("bucket"),
        (max_offset - first).alias("lead"),
        F.substring("piece", first + 1, last - first + length).alias("piece"),
    )


def _anchor_bytes(length: int) -> int:
    """Return the anchor length. Longer anchors give fewer chance matches; shorter ones give fewer pieces."""
    return max(1, length * 2 // 5)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values


def _anchor_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Return arrays of the first window, window count, anchor offset and anchor hash of each piece in a text."""
    anchor_width, blocks = _anchor_bytes(length), []
    for block_start in range(0, len(text) - length + 1, _BLOCK_WINDOWS):
        block = (
            np.frombuffer(text, np.uint8)[
                block_start : block_start + _BLOCK_WINDOWS + length - 1
            ]
            * HASH_MULTIPLIER
        )
        hashes = _sliding_reduce(
            block,
            anchor_width,
            lambda a, b, step: a * np.uint64(pow(int(HASH_MULTIPLIER), step, 1 << 64))
            + b,
        )
        sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_reduce(
            sort_keys, length - anchor_width + 1, lambda a, b, _: np.minimum(a, b)
        )
        run_starts, run_lengths = find_runs(minimizers)
        positions = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        blocks.append(
            (
                run_starts + block_start,
                run_lengths,
                positions - run_starts,
                hashes[positions].view(np.int64),
            )
        )
    return tuple(map(np.concatenate, zip(*blocks)))


def _list_anchors(length: int, batches: Batches) -> Batches:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            for text, text_hash in zip(batch["text"], batch["text_hash"].to_pylist()):
                anchors = np.sort(_anchor_runs(text.as_py(), length)[-1])
                run_starts, run_lengths = find_runs(anchors)
                # Two occurrences are enough to detect an anchor that repeats within a text.
                yield text_hash, anchors[run_starts].repeat(np.minimum(run_lengths, 2))

    return to_record_batches(iter_rows(), _ANCHORS_SCHEMA, lambda row: row[1].nbytes)


def _extract_pieces(length: int, batches: Batches) -> Batches:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            for owner, text_scalar, anchor_list in zip(
                batch["owner"].to_pylist(), batch["text"], batch["anchors"]
            ):
                text, shared_anchors, starts_by_piece = (
                    text_scalar.as_py(),
                    set(anchor_list.values.to_numpy().tolist()),
                    defaultdict(list),
                )
                for start, n_windows, anchor_offset, anchor in zip(
                    *[array.tolist() for array in _anchor_runs(text, length)]
                ):
                    if anchor in shared_anchors:
                        starts_by_piece[
                            anchor,
                            anchor_offset,
                            text[start : start + n_windows + length - 1],
                        ].append(start)
                yield from (
                    (owner, starts, *piece) for piece, starts in starts_by_piece.items()
                )

    return to_record_batches(iter_rows(), _PIECES_SCHEMA, lambda row: len(row[-1]))


def _match_windows(length: int, batches: Batches) -> Batches:
    for batch in batches:
        bucket_offsets = np.append(
            0, pc.list_value_length(batch["pieces"]).to_numpy().cumsum()
        )
        keys, pieces = batch["pieces"].flatten().flatten()
        bucket_bytes = np.add.reduceat(
            pc.binary_length(pieces).to_numpy().astype(np.int64), bucket_offsets[:-1]
        )
        for chunk in slice_by_size(bucket_bytes, _SORT_BATCH_BYTES):
            offsets = bucket_offsets[chunk.start : chunk.stop + 1]
            piece_indices, starts, ends = _find_adjacent_matches(
                as_bytes(pieces[offsets[0] : offsets[-1]]), offsets - offsets[0], length
            )
            yield pa.record_batch(
                [keys.take(piece_indices + offsets[0]), starts, ends],
                schema=_SPANS_SCHEMA,
            )


def _find_adjacent_matches(
    pieces: np.ndarray, bucket_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the piece index, start and end of each run of windows that match an adjacent window in suffix order."""
    buckets = [b"".join(pieces[start:end]) for start, end in pairwise(bucket_offsets)]
    buffer = b"".join(buckets)
    sizes = np.fromiter(map(len, pieces), np.int64)
    offsets = sizes.cumsum() - sizes
    is_window_start = np.zeros(len(buffer), bool)
    is_window_start[ranges(offsets, sizes - length + 1)] = True

    suffix_order = build_suffix_arrays(buckets)
    suffix_order = suffix_order[is_window_start[suffix_order]]
    windows = np.ndarray(len(buffer) - length + 1, f"S{length}", buffer, strides=1)
    is_duplicate = np.zeros(len(buffer), bool)
    for chunk in slice_by_size(np.full(len(suffix_order), length)):
        positions = suffix_order[chunk.start : chunk.stop + 1]
        sorted_windows = windows[positions]
        matches_next = sorted_windows[1:] == sorted_windows[:-1]
        is_duplicate[positions[1:][matches_next]] = is_duplicate[
            positions[:-1][matches_next]
        ] = True

    piece_indices = np.where(is_duplicate, np.arange(len(pieces)).repeat(sizes), -1)
    run_starts, run_lengths = find_runs(piece_indices)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    starts = run_starts - offsets[piece_indices[run_starts]]
    return piece_indices[run_starts], starts, starts + run_lengths + length - 1


def _remove_spans(batches: Batches) -> Batches:
    def remove_doc_spans(
        doc_id: int | None, text: bytes, bounds: pa.Array | None
    ) -> tuple:
        if bounds is None:
            return doc_id, len(text), [], text
        # Merge spans: with starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
        starts, ends = np.sort(bounds.to_numpy().reshape(-1, 2), axis=0).T
        is_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, is_gap)].tolist(),
            ends[np.append(is_gap, True)].tolist(),
        )
        remaining_text = b"".join(
            text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
        )
        return doc_id, len(text), list(zip(starts, ends)), remaining_text

    rows = (
        remove_doc_spans(doc_id.as_py(), text.as_py(), bounds.values)
        for batch in batches
        for doc_id, text, bounds in zip(*batch.columns)
    )
    return to_record_batches(rows, _RESULT_SCHEMA, lambda row: row[1])
