"""Best-fit-decreasing packing of documents into training sequences (Ding et al., "Fewer truncations", 2024).

Pieces conflict if they share a source or a duplicate cluster, and conflicting pieces never share a bin: a model
should not see a duplicate of a text, or boilerplate from the same site, earlier in its context window.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.llm.steps import settle
from reelbridge.operators.joins import lookup_join

_PIECES_SCHEMA = "doc_id long, piece int, token_start long, n_tokens int, source string, cluster string"


@dataclass(slots=True)
class _Bin:
    """Bitmasks of the sources and clusters present in a bin."""

    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    token_count: Column,
    source: Column,
    cluster: Column,
    capacity: int = 2048,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Build a packing plan that assigns every token of every document to a bin of `capacity` tokens.

    Only documents longer than a bin are split, into full-size pieces and a remainder. Returns one row per piece:
    `doc_id`, `piece` (0-based), `token_start` and `n_tokens` within the document, `source` and `cluster` as strings,
    `bin_id` and `bin_offset`. Pieces are hash-partitioned into independently packed pools of about `pool_pieces`,
    which also spreads a skewed source or cluster across all tasks. The result does not depend on input order.

    A null source or cluster never conflicts, so `lit(None)` disables that constraint. A document with a null or
    zero token count yields one empty piece. Duplicate rows are each packed. Ties in length are broken by `doc_id`,
    nulls last, and ties in remaining capacity by bin creation order. Other columns are ignored. Empty input
    produces empty output.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("capacity and pool_pieces must be positive")
    metadata = docs.select(
        F.col("doc_id").cast("long"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
        source.cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
    )
    doc_counts = settle(metadata.groupBy(*metadata.columns).count())
    n_pieces = F.greatest(F.ceil(F.col("tokens") / capacity), F.lit(1))
    n_pools = max(
        1,
        -(
            -doc_counts.agg(F.zeroifnull(F.sum(n_pieces * F.col("count")))).first()[0]
            // pool_pieces
        ),
    )

    pieces = doc_counts.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    pieces = pieces.withColumn("piece", F.explode(F.sequence(F.lit(0), n_pieces - 1)))
    start = F.col("piece") * capacity
    pooled = pieces.select(
        "doc_id",
        F.col("piece").cast("int"),
        start.alias("token_start"),
        F.least(F.col("tokens") - start, F.lit(capacity)).cast("int").alias("n_tokens"),
        "source",
        "cluster",
        F.pmod(F.xxhash64(*pieces.columns), F.lit(n_pools)).alias("pool"),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
        ]
        pool = _largest_clique_first(
            pool.sort_by([("n_tokens", "descending"), *tie_breakers])
        )
        assignments = pack_best_fit(
            pool["n_tokens"].to_pylist(),
            _bits(pool["source"]),
            _bits(pool["cluster"]),
            capacity,
        )
        bin_indices, offsets = zip(*assignments)
        base_id = pool["pool"][0].as_py() << 32
        pool = pool.drop_columns("pool").append_column(
            "bin_id", pa.array([base_id + i for i in bin_indices], pa.int64())
        )
        return pool.append_column("bin_offset", pa.array(offsets, pa.int32()))

    return pooled.groupBy("pool").applyInArrow(
        pack_pool, f"{_PIECES_SCHEMA}, bin_id long, bin_offset int"
    )


def fill_bins(
    plan: DataFrame,
    docs: DataFrame,
    token_ids: Column,
    cluster: Column,
    capacity: int = 2048,
) -> DataFrame:
    """Assemble sequences from a `plan` built by `pack_documents` with the same documents, clusters and capacity.

    Returns one row per `bin_id` with its unpadded `token_ids` and the ordered `doc_ids` and `offsets` of its pieces,
    which a trainer can use to mask attention across pieces. Each group holds at most one bin's tokens.

    Pieces are joined to their tokens on `doc_id` and `cluster`. Either may be null and duplicate rows are allowed,
    but rows with the same join key must have the same tokens. Null token arrays are treated as empty. Other
    columns are ignored. Empty input produces empty output.
    """
    encoded = docs.select(
        F.col("doc_id").cast("long"),
        cluster.cast("string").alias("cluster"),
        F.coalesce(token_ids, F.array()).alias("ids"),
    )
    # A struct is never null, so this join key also matches documents with a null id or cluster.
    join_key = F.struct("doc_id", "cluster").alias("owner")
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("ids") - 1, F.lit(0)), F.lit(capacity)
    )
    slices = F.posexplode(
        F.transform(starts, lambda start: F.slice("ids", start + 1, capacity))
    ).alias("piece", "ids")
    pieces = encoded.select(join_key, slices).dropDuplicates(["owner", "piece"])
    assignments = plan.select(
        join_key, "piece", "doc_id", "n_tokens", "bin_id", "bin_offset"
    )
    joined = lookup_join(assignments, pieces, ["owner", "piece"])
    content = F.sort_array(
        F.collect_list(F.struct("bin_offset", "n_tokens", "doc_id", "ids"))
    )
    bins = joined.groupBy("bin_id").agg(content.alias("content"))
    return bins.selectExpr(
        "bin_id",
        "flatten(content.ids) AS token_ids",
        "content.doc_id AS doc_ids",
        "content.bin_offset AS offsets",
    )


def pack_best_fit(
    sizes: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Yield a bin index and offset for each item, given its size and its source and cluster bitmasks.

    Bins are kept sorted by residual capacity. The search starts at the first bin that fits the item and continues
    until it finds one with no source or cluster conflict.
    """
    bins: list[_Bin] = []
    by_residual: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in zip(sizes, source_masks, cluster_masks):
        start = bisect_left(by_residual, (size,))
        for position, (residual, bin_index) in enumerate(
            islice(by_residual, start, None), start
        ):
            if not (
                bins[bin_index].sources & source_mask
                or bins[bin_index].clusters & cluster_mask
            ):
                del by_residual[position]
                break
        else:
            residual, bin_index = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_index].sources |= source_mask
        bins[bin_index].clusters |= cluster_mask
        insort(by_residual, (residual - size, bin_index))
        yield bin_index, capacity - residual


def _largest_clique_first(pool: pa.Table) -> pa.Table:
    """Move the most frequent source or cluster first: each of its pieces opens a bin that others can then fill."""
    counts = Counter(
        (name, value)
        for name in ("source", "cluster")
        for value in pool[name].drop_null().to_pylist()
    )
    if not counts:
        return pool
    name, value = max(counts, key=counts.get)
    in_clique = pc.equal(pool[name], value).fill_null(False)
    return pa.concat_tables([pool.filter(in_clique), pool.filter(pc.invert(in_clique))])


def _bits(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in a pool as a one-hot bitmask, and null as 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
