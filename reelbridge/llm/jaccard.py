"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Identical texts are collapsed into one node, which gets a MinHash signature.
2. Nodes that share an LSH band are candidates. Large buckets are split into blocks, and each pair of blocks is a
   *tile*, so no task holds more than two blocks. Each candidate pair is assigned to its first matching band.
3. Bayesian pruning on the signatures drops nodes with no remaining candidates in a tile before texts are joined in.
4. The remaining pairs are verified against their full shingle sets.

Pairs are only generated within a task. Each tile emits a link count and one spanning edge per linked node.
Exact duplicates add no extra cost. Counting the links among n distinct near-duplicates still takes O(n^2)
comparisons, distributed across tiles, and shuffles each of those texts once per block.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelbridge.llm.arrays import as_bytes, ranges, to_record_batches, find_runs
from reelbridge.llm.columns import content_hash, unique_column_name, text_or_empty
from reelbridge.llm.minhash import SimilarityConfig
from reelbridge.llm.steps import Steps, settle
from reelbridge.llm.words import tokenize_words
from reelbridge.operators.graph import connected_components
from reelbridge.operators.joins import lookup_join
from reelbridge.sources.scratch import short_lived

# When sizing blocks, this many shingles count as one additional row.
_SHINGLES_PER_ROW = 1024
_PAIRS_PER_BATCH = 1 << 16

_SKETCH_TYPE = pa.struct({"n_shingles": pa.int32(), "signature": pa.list_(pa.int64())})
_LINKS_SCHEMA = pa.schema(
    {"key": pa.binary(), "n_links": pa.int64(), "leader": pa.binary()}
)

Batches = Iterator[pa.RecordBatch]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster documents that meet the similarity threshold; return `doc_id`, `class_id` and `n_links` per row.

    A cluster is a connected component of the similarity graph, and its `class_id` is its smallest `doc_id`. `n_links`
    counts the other rows directly linked to a row, including exact duplicates. `block_rows` does not affect the result.

    A text shorter than one shingle only matches texts with the same words, so null, empty and blank texts form one
    cluster. Repeated rows count as exact duplicates. `doc_id` may be null or non-unique, and `class_id` is null only if
    every id in the cluster is null. Other columns are ignored. Empty input produces empty output.
    """
    with Steps() as steps:
        doc_keys, clusters = _cluster_documents(docs, similarity, block_rows, steps)
        return settle(
            lookup_join(doc_keys, clusters, "key").select(
                "doc_id", "class_id", "n_links"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one full row per `cluster_near_duplicates` cluster, choosing the smallest `doc_id`."""
    key_column = unique_column_name(docs, "row_key")
    with Steps() as steps:
        _, clusters = _cluster_documents(docs, similarity, block_rows, steps)
        representatives = settle(
            clusters.where("leads").select(
                _row_key("class_id", F.col("key")).alias(key_column)
            )
        )
    deduplicated = docs.withColumn(
        key_column, _row_key("doc_id", content_hash(text_or_empty()))
    ).dropDuplicates([key_column])
    return deduplicated.join(representatives, key_column, "left_semi").drop(key_column)


def _row_key(id_column: str, text_hash: Column) -> Column:
    """Build a composite row key from the text hash and a nullable id."""
    return F.concat(
        text_hash, F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int, steps: Steps
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text hash (`key`), and each key's `class_id`, `n_links` and representative flag (`leads`)."""

    @F.arrow_udf("n_shingles int, signature array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_sets = map(similarity.shingles, tokenize_words(texts))
        return pa.array(
            [
                (len(shingles), similarity.signature(shingles))
                for shingles in shingle_sets
            ],
            _SKETCH_TYPE,
        )

    texts = docs.select(
        "doc_id",
        content_hash(text_or_empty()).alias("key"),
        text_or_empty().alias("text"),
    )
    sketches = steps.settle(
        texts.withColumn("sketch", sketch("text")).select("doc_id", "key", "sketch.*")
    )
    nodes = sketches.groupBy("key", *_SKETCH_TYPE.names).agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")
    )
    nodes = steps.settle(nodes)

    tiles = _partition_by_tile(_assign_tiles(nodes, block_rows, steps))
    candidates = tiles.mapInArrow(partial(_prune_tiles, similarity), tiles.schema)
    # Only the smallest id per text is needed; including the id in the join key avoids skew from exact duplicates.
    row_key = _row_key("doc_id", F.col("key")).alias("row")
    with_text = (
        steps.settle(candidates)
        .select("*", row_key)
        .join(texts.select(row_key, "text").dropDuplicates(["row"]), "row")
    )
    links = steps.settle(
        _partition_by_tile(with_text).mapInArrow(
            partial(_verify_tiles, similarity), from_arrow_schema(_LINKS_SCHEMA)
        )
    )
    return sketches.select("doc_id", "key"), _build_clusters(nodes, links, steps)


def _build_clusters(nodes: DataFrame, links: DataFrame, steps: Steps) -> DataFrame:
    """Compute connected components from the tiles' spanning edges and sum the link counts per node."""
    edges = (
        links.where("key != leader").selectExpr("key AS a", "leader AS b").distinct()
    )
    link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    with short_lived():
        components = connected_components(edges).withColumnRenamed("node", "key")
        joined = nodes.join(link_counts, "key", "left").join(components, "key", "left")
        output_exprs = (
            "coalesce(component, key) AS component",
            "zeroifnull(n_links) + copies - 1 AS n_links",
        )
        labelled = steps.settle(joined.selectExpr("key", "doc_id", *output_exprs))
    representatives = labelled.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first")
    )
    return lookup_join(labelled, representatives, "component").select(
        "key",
        F.col("first.doc_id").alias("class_id"),
        "n_links",
        (F.col("first.key") == F.col("key")).alias("leads"),
    )


def _assign_tiles(nodes: DataFrame, block_rows: int, steps: Steps) -> DataFrame:
    """Assign each node to the tiles of its shared buckets; `side` is 0 for a block paired with itself, else 1 or 2."""
    banded = nodes.select("*", F.posexplode("signature").alias("band", "value"))
    banded = banded.withColumn("bucket", F.xxhash64("band", "value"))
    weighted_rows = F.sum(
        F.least(1 + F.col("n_shingles") / _SHINGLES_PER_ROW, F.lit(block_rows))
    )
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), F.ceil(weighted_rows / block_rows).alias("blocks")
    )
    shared_buckets = steps.settle(buckets.where("size > 1").drop("size"))
    # Most buckets contain a single node, so filter those out before joining the signatures.
    memberships = banded.select("bucket", "band", F.xxhash64("key").alias("node")).join(
        shared_buckets, "bucket"
    )
    members = memberships.join(nodes.withColumn("node", F.xxhash64("key")), "node")
    members = members.where(
        F.xxhash64("band", F.get("signature", "band")) == F.col("bucket")
    )
    block = F.pmod("node", "blocks")
    other_block = F.col("other")
    return members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        F.struct(
            "bucket",
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
        ).alias("tile"),
        "band",
        F.when(block < other_block, 1)
        .when(block > other_block, 2)
        .otherwise(0)
        .alias("side"),
        *nodes.columns,
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile.bucket", "tile")


class _Tile(NamedTuple):
    """The rows of one tile within a batch of complete tiles."""

    rows: slice
    band: int
    sides: np.ndarray
    sizes: np.ndarray
    signatures: np.ndarray

    def surviving_pairs(
        self, similarity: SimilarityConfig
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs that are assigned to this tile and pass pruning."""
        indices = np.arange(len(self.sides))
        left_indices = indices[self.sides != 2]
        right_indices = indices[self.sides != 1]
        chunk_size = max(1, _PAIRS_PER_BATCH // len(indices))
        for start in range(0, len(left_indices), chunk_size):
            left = left_indices[start : start + chunk_size, None]
            left_sizes = self.sizes[left]
            right_sizes = self.sizes[right_indices]
            is_candidate = (
                np.minimum(left_sizes, right_sizes)
                / np.maximum(left_sizes, right_sizes)
                >= similarity.threshold
            )
            is_candidate &= (left < right_indices) | (self.sides[left] > 0)
            left_pos, right_pos = is_candidate.nonzero()
            pairs = self._first_meetings(left[left_pos, 0], right_indices[right_pos])
            if len(pairs[0]):
                yield similarity.survivors(self.signatures, *pairs)

    def _first_meetings(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop pairs that match in an earlier band; checking the first few bands eliminates most near-duplicates."""
        for start, end in pairwise(sorted({0, min(4, self.band), self.band})):
            earlier_bands = self.signatures[:, start:end]
            is_new = (earlier_bands[left] != earlier_bands[right]).all(axis=1)
            left, right = left[is_new], right[is_new]
        return left, right


def _rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by tile so no tile spans two batches; yield each batch with its tile start offsets."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        tile_keys = np.column_stack(
            [field.to_numpy() for field in buffer["tile"].flatten()]
        )
        starts = np.flatnonzero(
            np.append(True, (tile_keys[1:] != tile_keys[:-1]).any(axis=1))
        )
        if len(starts) > 1:
            yield buffer[: starts[-1]], starts[:-1]
        buffer = buffer[starts[-1] :]
    if buffer is not None:
        yield buffer, np.zeros(1, int)


def _iter_candidate_tiles(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[_Tile]:
    """Yield a batch's tiles, skipping those whose members all share a bucket in an earlier band."""
    signatures = batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
    bands, sides, sizes = (
        batch[name].to_numpy() for name in ("band", "side", "n_shingles")
    )
    all_match = np.minimum.reduceat(signatures, starts) == np.maximum.reduceat(
        signatures, starts
    )
    is_candidate = all_match.argmax(axis=1) == bands[starts]
    for start, end in zip(
        starts[is_candidate], np.append(starts[1:], len(batch))[is_candidate]
    ):
        rows = slice(start, end)
        yield _Tile(rows, int(bands[start]), sides[rows], sizes[rows], signatures[rows])


def _prune_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch, starts in _rebatch_by_tile(batches):
        is_candidate = np.zeros(len(batch), bool)
        for tile in _iter_candidate_tiles(batch, starts):
            for left, right in tile.surviving_pairs(similarity):
                is_candidate[tile.rows][left] = is_candidate[tile.rows][right] = True
        yield batch.filter(is_candidate)


def _verify_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    def iter_links() -> Iterator[tuple]:
        for batch, starts in _rebatch_by_tile(batches):
            keys = as_bytes(batch["key"])
            copies = batch["copies"].to_numpy()
            for tile in _iter_candidate_tiles(batch, starts):
                shingle_sets = _ShingleSets(
                    [
                        similarity.shingles(words)
                        for words in tokenize_words(batch["text"][tile.rows])
                    ]
                )
                tile_keys = keys[tile.rows]
                tile_copies = copies[tile.rows]
                link_counts = np.zeros(len(tile_keys), np.int64)
                roots = np.arange(len(tile_keys))
                for left, right in tile.surviving_pairs(similarity):
                    is_similar = (
                        shingle_sets.jaccard(left, right) >= similarity.threshold
                    )
                    left, right = left[is_similar], right[is_similar]
                    np.add.at(link_counts, left, tile_copies[right])
                    np.add.at(link_counts, right, tile_copies[left])
                    roots = _union_components(roots, left, right)
                has_links = link_counts > 0
                yield from zip(
                    tile_keys[has_links],
                    link_counts[has_links].tolist(),
                    tile_keys[roots[has_links]],
                )

    return to_record_batches(iter_links(), _LINKS_SCHEMA)


class _ShingleSets:
    """A tile's shingle sets, each stored as its symmetric difference from the shingles present in most sets.

    This delta encoding preserves pairwise symmetric differences, and the deltas are small for near-duplicates.
    """

    def __init__(self, shingle_sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, codes, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        majority_codes = np.flatnonzero(2 * doc_freqs > len(shingle_sets))
        deltas = [
            np.setxor1d(doc_codes, majority_codes, True)
            for doc_codes in np.split(codes, self._sizes.cumsum()[:-1])
        ]
        self._lengths = np.array([len(delta) for delta in deltas])
        self._starts = self._lengths.cumsum() - self._lengths
        self._codes = np.concatenate(deltas)
        self._marks = np.zeros(len(doc_freqs), bool)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's Jaccard similarity; for efficiency, pairs with the same left set should be adjacent."""
        diff_sizes = self._lengths[left] + self._lengths[right]
        for run_start, run_length in zip(*find_runs(left)):
            start = self._starts[left[run_start]]
            right_indices = right[run_start : run_start + run_length]
            left_codes = self._codes[start : start + self._lengths[left[run_start]]]
            self._marks[left_codes] = True
            lengths = self._lengths[right_indices]
            matches = np.flatnonzero(
                self._marks[self._codes[ranges(self._starts[right_indices], lengths)]]
            )
            diff_sizes[run_start : run_start + run_length] -= 2 * np.diff(
                matches.searchsorted(lengths.cumsum()), prepend=0
            )
            self._marks[left_codes] = False
        total_sizes = self._sizes[left] + self._sizes[right]
        return (total_sizes - diff_sizes) / (total_sizes + diff_sizes)


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge linked components using union-find, mapping each node to the smallest index in its component."""
    while (needs_merge := parents[left] != parents[right]).any():
        left = left[needs_merge]
        right = right[needs_merge]
        roots = parents[left], parents[right]
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
