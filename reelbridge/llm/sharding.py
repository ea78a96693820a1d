"""Stable sharding over a weighted tree of regions, racks and shards (Weil et al., "CRUSH", 2006).

Each level uses weighted rendezvous hashing: a document gets one score per child (a CRUSH "straw"), an exponential
variate divided by the child's weight, and is assigned to the child with the lowest score. A score depends only on the
document and that child, so changing a weight moves documents only into or out of the subtrees that contain it.
Only built-in column expressions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbridge.llm.columns import (
    unique_column_name,
    deterministic_uniform,
    text_or_empty,
)
from reelbridge.operators.documents import with_column_computed_once
from reelbridge.session import shuffle_partitions

LEVELS = ("region", "rack", "shard")

# A stored record is the text preceded by its 64-bit id.
RECORD_OVERHEAD_BYTES = 8

_SLICES_PER_PARTITION = 16


class Shard(NamedTuple):
    """A leaf of the tree. Racks are numbered within their region, shards across the whole tree.

    A shard that is not `active` gets no documents but keeps its weight in the tree. Activating or deactivating it
    therefore moves only its own documents.
    """

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    active: bool = True


def build_uniform_tree(
    num_shards: int, racks_per_region: int = 3, shards_per_rack: int = 4
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    The last region is padded with inactive shards, so adding a shard only moves documents to the new shard.
    """
    num_leaves = num_shards + -num_shards % (racks_per_region * shards_per_rack)
    return [
        Shard(*divmod(n // shards_per_rack, racks_per_region), n, active=n < num_shards)
        for n in range(num_leaves)
    ]


def with_shard_location(
    docs: DataFrame, tree: Sequence[Shard], prefix: str = ""
) -> DataFrame:
    """Add prefixed `region`, `rack` and `shard` columns based only on `doc_id` and the tree, without a shuffle."""
    leaves = [leaf for leaf in tree if leaf.weight > 0]
    if not any(leaf.active for leaf in leaves) or len(
        {leaf.shard for leaf in tree}
    ) < len(tree):
        raise ValueError(
            "the tree needs distinct shard numbers and an active shard of positive weight"
        )
    path: list[Column] = []
    for level in LEVELS:
        docs = with_column_computed_once(
            docs, prefix + level, _select_weighted_child(leaves, path)
        )
        path.append(F.col(prefix + level))
    return docs


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add each document's shard location, record `size`, `text_crc32` and `slot` within the shard.

    Slots are consecutive from 0, in pseudo-random order by id hash. Each shard is numbered in hash-range slices,
    each offset by the row count of the preceding slices, so no task has to process a whole shard.

    Null text is treated as empty. Rows with equal or null ids share a shard and get consecutive slots, ordered by
    checksum. Other columns are preserved unless an added column has the same name. Empty input returns an empty result.
    """
    slice_col = unique_column_name(docs, "slice")
    offset_col = unique_column_name(docs, "offset")
    id_hash = F.xxhash64("doc_id")
    slice_bits = max(
        1,
        (
            _SLICES_PER_PARTITION * shuffle_partitions(docs.sparkSession) // len(tree)
        ).bit_length(),
    )
    sharded = with_shard_location(docs, tree).withColumns(
        {
            "size": F.octet_length(text_or_empty()).cast("long")
            + RECORD_OVERHEAD_BYTES,
            "text_crc32": F.crc32(text_or_empty().cast("binary")),
            slice_col: F.shiftright(id_hash, 64 - slice_bits),
        }
    )
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy(slice_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_counts = sharded.groupBy("shard", slice_col).count()
    offsets = slice_counts.select(
        "shard",
        slice_col,
        F.zeroifnull(F.sum("count").over(preceding_window)).alias(offset_col),
    )
    slice_window = Window.partitionBy("shard", slice_col).orderBy(
        id_hash, "doc_id", "text_crc32", "size"
    )
    slot = F.col(offset_col) + F.row_number().over(slice_window) - 1
    return (
        sharded.join(offsets, ["shard", slice_col])
        .withColumn("slot", slot)
        .drop(slice_col, offset_col)
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory partitioned by region, rack and shard, sorting files by slot."""
    repartitioned = sharded.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions(*LEVELS, "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy(*LEVELS).parquet(output_dir)


def _select_weighted_child(leaves: Sequence[Shard], path: Sequence[Column]) -> Column:
    """Select a child of the node at `path`, weighting each child by the total weight of its shards."""
    depth = len(path)
    children_by_parent = {
        key: list(_group_by_subtree(shards, depth + 1).values())
        for key, shards in _group_by_subtree(leaves, depth).items()
    }
    parent_index = F.array_position(
        F.lit(list(children_by_parent)), F.concat_ws("/", *path)
    ).cast("int")
    child_ids = F.element_at(
        F.lit(
            [
                [child[0][depth] for child in children]
                for children in children_by_parent.values()
            ]
        ),
        parent_index,
    )
    weights = F.element_at(
        F.lit(
            [
                [_weight(child) for child in children]
                for children in children_by_parent.values()
            ]
        ),
        parent_index,
    )
    degraded_subtrees = {
        key: shards
        for key, shards in _group_by_subtree(leaves, depth + 1).items()
        if not all(s.active for s in shards)
    }

    def score_child(child: Column, weight: Column) -> Column:
        node_key = F.concat_ws("/", *path, child)
        penalties = [
            F.when(node_key == key, _inactive_shard_penalty(shards, depth + 1))
            for key, shards in degraded_subtrees.items()
        ]
        score = _rendezvous_score([*path, child], weight) + F.coalesce(
            *penalties, F.lit(0.0)
        )
        return F.struct(score.alias("length"), child.alias("child"))

    return F.array_min(F.zip_with(child_ids, weights, score_child))["child"]


def _inactive_shard_penalty(leaves: Sequence[Shard], depth: int) -> Column:
    """Return the score difference between a subtree's best active shard and its best shard overall.

    The exponential distribution is memoryless, so adding this penalty makes selection proportional to active weight.
    """
    if len({leaf.active for leaf in leaves}) == 1:
        return F.lit(0.0 if leaves[0].active else float("inf"))
    children = _group_by_subtree(leaves, depth + 1).values()
    scores = [
        _rendezvous_score(
            [F.lit(node_id) for node_id in child[0][: depth + 1]], F.lit(_weight(child))
        )
        for child in children
    ]
    active_scores = [
        score + _inactive_shard_penalty(child, depth + 1)
        for score, child in zip(scores, children)
    ]
    return F.array_min(F.array(*active_scores)) - F.array_min(F.array(*scores))


def _rendezvous_score(node_path: Sequence[Column], weight: Column) -> Column:
    return (
        -F.log(deterministic_uniform(F.col("doc_id").cast("long"), *node_path)) / weight
    )


def _group_by_subtree(leaves: Sequence[Shard], depth: int) -> dict[str, list[Shard]]:
    """Group shards by the first `depth` components of their path, with keys such as `1/2`."""
    subtrees: dict[str, list[Shard]] = {}
    for leaf in leaves:
        subtrees.setdefault("/".join(map(str, leaf[:depth])), []).append(leaf)
    return subtrees


def _weight(leaves: Sequence[Shard]) -> float:
    return float(sum(leaf.weight for leaf in leaves))
