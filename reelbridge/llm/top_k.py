"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

An inner product is a sum with one term per dimension. Each candidate shard keeps one list per dimension, sorted by
descending magnitude. Scanning the lists to a given depth yields a partial score for every candidate. No unread
entry in a list is larger than the entry at that depth, which gives each score a lower and an upper bound. Sorting
by magnitude lets one scan serve a whole block of queries, regardless of their signs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_QUERIES_PER_BATCH = 256
_MATCHES_SCHEMA = pa.schema(
    {
        "query_key": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x); return null if any component is null or non-finite."""
    values = embedding.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_rows: int = 4096,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. Ties go to the smaller `vec_id`, and a query never matches
    its own id. Each block of about `block_rows` queries is searched against each shard of about `shard_rows`
    candidates in a separate task, which emits up to `k` rows per query.

    Rows with a null id, vector or component are dropped, and identical rows are deduplicated. Different vectors with
    the same id are separate queries and candidates. Shorter vectors are zero-padded. A score that overflows 64 bits
    raises an error. Other columns are ignored, and empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_blocks = max(1, -(-queries.count() // block_rows))
    num_shards = max(1, -(-candidates.count() // shard_rows))

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        keyed = df.distinct().withColumn("key", F.xxhash64("vec_id", "vector"))
        keyed = keyed.withColumn(
            bucket_col, F.pmod("key", F.lit(num_buckets)).cast("int")
        )
        return keyed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(block, shard.sort_by("vec_id"), k), _MATCHES_SCHEMA
        )

    query_tiles = assign_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_tiles = assign_tiles(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, from_arrow_schema(_MATCHES_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


class SortedLists:
    """An index over a shard with one (candidate, value) list per dimension, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self._owners = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._owners, axis=0)

    def best(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of each query's top `k` allowed candidates and its scan depth; ties go to the lower index."""
        size, num_dims = self._values.shape
        top_k_mask = allowed.copy()
        depths = np.zeros(len(queries), int)
        active_queries = np.flatnonzero(allowed.sum(axis=1) > k)
        seen_values = np.zeros_like(self._values)
        unseen_mask = np.ones_like(self._values)
        depth = 0
        while len(active_queries):
            # Bounds only separate late in the scan, so read half of the remaining entries between checks.
            rows = slice(
                depth,
                depth := depth
                + max((size - depth + 1) // 2, min(size - depth, size // 64)),
            )
            seen_values[self._owners[rows], np.arange(num_dims)] = self._values[rows]
            unseen_mask[self._owners[rows], np.arange(num_dims)] = 0
            max_unseen = (
                np.abs(self._values[depth])
                if depth < size
                else np.zeros_like(self._values[0])
            )

            candidates = np.flatnonzero(top_k_mask[active_queries].any(axis=0))
            active_idx = np.ix_(active_queries, candidates)
            # Scale scores so the candidate index can act as a tie-breaker and no two bounds are equal.
            weights = queries[active_queries] * size
            partial_scores = np.where(
                top_k_mask[active_idx],
                weights @ seen_values[candidates].T - candidates,
                -np.inf,
            )
            max_error = (np.abs(weights) * max_unseen) @ unseen_mask[candidates].T
            kth_lower_bound = np.partition(partial_scores - max_error, -k, axis=1)[
                :, [-k]
            ]
            top_k_mask[active_idx] = can_qualify = (
                partial_scores + max_error >= kth_lower_bound
            )
            depths[active_queries] = depth
            active_queries = active_queries[can_qualify.sum(axis=1) > k]
        return top_k_mask, depths


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    if not (len(block) and len(shard)):
        return
    vectors = _to_exact_matrix(
        pa.concat_arrays([*block["vector"].chunks, *shard["vector"].chunks]), len(shard)
    )
    queries = vectors[: len(block)]
    candidates = vectors[len(block) :]
    query_keys = block["key"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    sorted_lists = SortedLists(candidates)
    for start in range(0, len(block), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        top_k_mask, _ = sorted_lists.best(
            queries[batch], query_ids[batch, None] != vec_ids, k
        )
        query_idx, match_idx = top_k_mask.nonzero()
        query_idx += start
        scores = (
            (queries[query_idx] * candidates[match_idx]).sum(axis=1).astype(np.int64)
        )
        yield pa.record_batch(
            [query_keys[query_idx], query_ids[query_idx], vec_ids[match_idx], scores],
            schema=_MATCHES_SCHEMA,
        )


def _to_exact_matrix(vectors: pa.Array, score_scale: int) -> np.ndarray:
    """Zero-pad vectors into a matrix, using doubles if all scaled bounds fit exactly and Python integers otherwise."""
    lengths = pc.list_value_length(vectors).to_numpy()
    num_dims = int(lengths.max())
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_abs = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    return matrix.astype(
        float if (max_abs**2 * num_dims + 1) * score_scale < 1 << 53 else object
    )
