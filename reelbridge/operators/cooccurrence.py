"""Find pairs of items that co-occur in multiple groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.operators.joins import (
    TILE_ROWS,
    lookup_join,
    bloom_prefilter,
    tiled_join,
)
from reelbridge.session import shuffle_partitions
from reelbridge.sources.scratch import materialize


def find_cooccurring_pairs(
    memberships: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find every pair of items that share at least two groups, given rows of `group` and `item`.

    Returns `item_a` < `item_b`, their `shared` group count and the per-item group counts `groups_a` and `groups_b`.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). An item's largest group can be excluded from
    candidate generation, because two items that share two groups are still paired in the smaller one. A dominant
    group is thus never expanded into pairs, and one lookup per pair restores the exact count. Pairs are aggregated
    by numeric item id, and those seen only once are pruned unless one of the items has an excluded group.
    """
    memberships = _with_group_ids(memberships)
    items = _assign_item_ids(memberships, tile_rows)
    prefix_members = lookup_join(memberships, items, "item").where(
        "NOT group <=> sat_out"
    )
    pairs = (
        _pair_group_members(prefix_members, tile_rows)
        .groupBy("number_a", "number_b")
        .agg(F.count("*").alias("met"))
    )

    max_id_with_exclusion = (
        items.where("sat_out IS NOT NULL").agg(F.max("number")).scalar()
    )
    pairs = pairs.where(
        (F.col("met") >= 2) | (F.col("number_a") <= max_id_with_exclusion)
    )
    candidates = lookup_join(pairs, _suffixed_join_side(items, "a"), "number_a")

    # Of the two items' excluded groups, only the smaller can contain both items, and it belongs to the first item.
    prefiltered = bloom_prefilter(
        memberships, items.selectExpr("sat_out AS group"), "group"
    )
    corrections = lookup_join(prefiltered, items, "item").selectExpr(
        "group AS sat_out_a", "number AS number_b", "1 AS missed"
    )
    joined = lookup_join(candidates, corrections, ["sat_out_a", "number_b"], "left")
    cooccurring = joined.withColumn(
        "shared", F.col("met") + F.zeroifnull("missed")
    ).where("shared >= 2")
    return lookup_join(
        cooccurring, _suffixed_join_side(items, "b"), "number_b"
    ).selectExpr(
        "least(item_a, item_b) AS item_a",
        "greatest(item_a, item_b) AS item_b",
        "shared",
        "if(item_a < item_b, groups_a, groups_b) AS groups_a",
        "if(item_a < item_b, groups_b, groups_a) AS groups_b",
    )


def _with_group_ids(memberships: DataFrame) -> DataFrame:
    """Deduplicate memberships, add each group's `size` and replace `group` with an id that increases with size."""
    memberships = materialize(memberships.select("group", "item").dropna().distinct())
    groups = _with_ordered_id(
        memberships.groupBy("group").agg(F.count("*").alias("size")), "size", "group"
    )
    return materialize(
        lookup_join(memberships, groups, "group").selectExpr(
            "number AS group", "size", "item"
        )
    )


def _assign_item_ids(memberships: DataFrame, tile_rows: int) -> DataFrame:
    """Assign ids to items in at least two `groups`, ordered by their excluded group (`sat_out`), nulls last.

    Excluding a group means all of the item's pairs need verification, so the largest group is excluded only if it
    is larger than a tile or than the item's other groups combined.
    """
    should_exclude = F.max("size") > F.least(
        F.lit(tile_rows), F.sum("size") - F.max("size")
    )
    items = memberships.groupBy("item").agg(
        F.count("*").alias("groups"),
        F.when(should_exclude, F.max("group")).alias("sat_out"),
    )
    return _with_ordered_id(
        items.where("groups >= 2"), F.asc_nulls_last("sat_out"), "item"
    )


def _with_ordered_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a non-consecutive id, `number`, increasing in sort order; materialize it so it is stable across reads."""
    return materialize(
        df.orderBy(*order_by).withColumn("number", F.monotonically_increasing_id())
    )


def _pair_group_members(members: DataFrame, tile_rows: int) -> DataFrame:
    """Self-join each group's members into pairs. Groups that fit one tile skip tiling; both sides reuse one shuffle."""

    def self_join_sides(df: DataFrame) -> list[DataFrame]:
        return [df.selectExpr("group", f"number AS number_{suffix}") for suffix in "ab"]

    fits_tile = F.col("size") <= tile_rows
    left, right = self_join_sides(
        members.where(fits_tile).repartition(
            shuffle_partitions(members.sparkSession), "group"
        )
    )
    tiled_pairs = tiled_join(
        *self_join_sides(members.where(~fits_tile)), "group", tile_rows=tile_rows
    )
    return (
        left.join(right.hint("merge"), "group")
        .unionByName(tiled_pairs)
        .where("number_a < number_b")
    )


def _suffixed_join_side(items: DataFrame, suffix: str) -> DataFrame:
    # Force a sort-merge join: items grow with the data, and Spark would broadcast them based on compressed file size.
    return items.toDF(*[f"{column}_{suffix}" for column in items.columns]).hint("merge")
