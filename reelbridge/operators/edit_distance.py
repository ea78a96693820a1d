"""An exact similarity join for strings within an edit distance of two.

When a string is split into four segments, two edits leave at least two of them intact. Strings are therefore
assigned one blocking key for each way to mask two segments, and only strings that share a block are compared.
Strings in a block are identical outside the masked segments, so an oversized block is split again by applying
the same rule to those segments alone. Blocking never drops a true match.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.operators.joins import (
    count_rows_per_key,
    lookup_join,
    union_by_name,
    tiled_join,
)
from reelbridge.session import shuffle_partitions
from reelbridge.sources.scratch import materialize

MAX_DISTANCE = 2
_SEGMENTS = 4

# A block is split again if it contains more than this many strings on both sides of the join.
MAX_BLOCK_TEXTS = 256


class _Layout(NamedTuple):
    """Two gaps (ranges of masked segments) and each gap's length difference, query minus entry."""

    first_start: int
    first_end: int
    second_start: int
    second_end: int
    first_growth: int
    second_growth: int


def _generate_layouts() -> Iterator[_Layout]:
    for i, j in itertools.combinations(range(_SEGMENTS), 2):
        if j == i + 1:
            # Adjacent segments form one gap, which also covers two edits in a single segment.
            yield from (
                _Layout(i, j + 1, j + 1, j + 1, delta, 0) for delta in range(-2, 3)
            )
        else:
            length_deltas = itertools.product((-1, 0, 1), repeat=2)
            yield from (_Layout(i, i + 1, j, j + 1, *delta) for delta in length_deltas)


_QUERY_LAYOUTS = tuple(_generate_layouts())
_ENTRY_LAYOUTS = tuple(layout for layout in _QUERY_LAYOUTS if layout[-2:] == (0, 0))


def edit_distance_join(
    queries: DataFrame, entries: DataFrame, max_block_texts: int = MAX_BLOCK_TEXTS
) -> DataFrame:
    """Return the distinct `query` and `entry` pairs within two code point edits, with their Levenshtein `distance`."""
    num_partitions = shuffle_partitions(queries.sparkSession)
    queries = queries.repartition(num_partitions, "query").selectExpr(
        "query", "query AS rest", "0L AS block"
    )
    entries = entries.repartition(num_partitions, "entry").selectExpr(
        "entry", "entry AS rest", "0L AS block"
    )
    candidates = []
    while True:
        queries = _split_into_sub_blocks(queries, "query", _QUERY_LAYOUTS)
        entries = _split_into_sub_blocks(entries, "entry", _ENTRY_LAYOUTS)
        block_sizes = materialize(
            count_rows_per_key(queries, entries, ["block", "can_split"])
        )
        should_split = F.col("can_split") & (
            F.least("left_rows", "right_rows") > max_block_texts
        )
        join_sides = queries.select("block", "query"), entries.select("block", "entry")
        # Avoid a broadcast: there are about as many shared blocks as strings, far larger in memory than on disk.
        candidates.append(
            tiled_join(
                *join_sides, "block", block_sizes.where(~should_split).hint("merge")
            )
        )
        oversized_blocks = block_sizes.where(should_split).select("block")
        if oversized_blocks.isEmpty():
            break
        queries = materialize(
            lookup_join(queries, oversized_blocks, "block", "left_semi")
        )
        entries = materialize(
            lookup_join(entries, oversized_blocks, "block", "left_semi")
        )

    distance = F.levenshtein("query", "entry", MAX_DISTANCE).alias("distance")
    return (
        union_by_name(*candidates)
        .select("query", "entry", distance)
        .where("distance >= 0")
        .distinct()
    )


def _split_into_sub_blocks(
    df: DataFrame, text_col: str, layouts: tuple[_Layout, ...]
) -> DataFrame:
    """Assign each string to one sub-block per layout, keeping the masked segments as its new `rest`."""
    layouts_sql = ", ".join(f"struct{tuple(layout)}" for layout in layouts)
    with_layouts = df.select(
        "*", F.expr(f"inline(array({layouts_sql}))").alias(*_Layout._fields)
    )
    first_delta = F.col("first_growth")
    second_delta = F.col("second_growth")
    with_layouts = with_layouts.withColumn(
        "entry_length", F.length("rest") - first_delta - second_delta
    )
    a, b, c, d = (
        F.expr(f"int({boundary} * entry_length div {_SEGMENTS})")
        for boundary in _Layout._fields[:4]
    )
    first_gap_length = b - a + first_delta
    second_gap_length = d - c + second_delta
    unmasked = (
        F.substr("rest", F.lit(1), a),
        F.substr("rest", b + first_delta + 1, c - b),
        F.substr("rest", d + first_delta + second_delta + 1),
    )
    masked = F.substr("rest", a + 1, first_gap_length), F.substr(
        "rest", c + first_delta + 1, second_gap_length
    )
    return with_layouts.where(
        F.least("entry_length", first_gap_length, second_gap_length) >= 0
    ).select(
        text_col,
        F.xxhash64(
            "block", "entry_length", "first_start", "second_end", *unmasked
        ).alias("block"),
        F.concat(*masked).alias("rest"),
        (b - a + d - c > MAX_DISTANCE).alias("can_split"),
    )
