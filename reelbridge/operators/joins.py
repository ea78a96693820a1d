"""Skew-tolerant equi-joins that stay distributed when a hot key holds a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbridge.session import shuffle_partitions

# Rows per join side in one tile, so a tile yields about a quarter of a million pairs.
TILE_ROWS = 512

# Number of 64-bit words in the Bloom filter bitmap. Only non-zero words are broadcast.
_BLOOM_FILTER_WORDS = 1 << 19


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def labels(spark: SparkSession, column: str, names: Iterable[str]) -> DataFrame:
    """Return one row per name; union it with a report's input to keep empty groups in the report."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(column)
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` table with one or a few rows per key. Null keys never match.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions, but only when
    both sides come directly from a shuffle. A lookup that was just aggregated by the join key does not.
    Adding a hash of the key to the join forces that shuffle on both sides and provides a cheap sort prefix.
    """
    join_keys = _as_list(on)
    for key in join_keys:
        left_type, right_type = (
            side.schema[key].dataType.simpleString() for side in (df, lookup)
        )
        if left_type != right_type:
            raise TypeError(
                f"join key {key} is {left_type} on one side and {right_type} on the other"
            )
    key_hash = F.xxhash64(*join_keys).alias("_digest")
    return (
        df.select("*", key_hash)
        .join(lookup.select("*", key_hash), ["_digest", *join_keys], how)
        .drop("_digest")
    )


def bloom_prefilter(df: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Keep every row whose key is in `build_side` and drop most others, without shuffling `df`.

    The build-side keys, which must have the same type, are hashed into a fixed-size Bloom filter. The false
    positive rate grows with the number of keys, so an exact join must follow. Rows with null keys are dropped.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    bitmap = build_side.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = (
        df.where(F.col(key).isNotNull())
        .select("*", word_index)
        .join(F.broadcast(bitmap), "_word")
    )
    return joined.where(F.col("_bits").bitwiseAND(bit_mask) != 0).drop("_word", "_bits")


def count_rows_per_key(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Count `left_rows` and `right_rows` for each join key present on both sides."""
    join_keys = _as_list(on)
    combined = union_by_name(
        left.select(*join_keys, F.lit(True).alias("_left")), right.select(*join_keys)
    )
    counts = combined.groupBy(*join_keys).agg(
        F.count("_left").alias("left_rows"),
        F.count_if(F.col("_left").isNull()).alias("right_rows"),
    )
    return counts.where("left_rows > 0 AND right_rows > 0")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    key_counts: DataFrame | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join of deduplicated inputs, splitting each key's Cartesian product into tiles.

    Adaptive query execution sees only input sizes, so a key with small inputs and a huge product would run in a
    single task. Here each left row is replicated across one row of the key's grid and each right row across one
    column, so every pair occurs in exactly one tile. If `key_counts` (from `count_rows_per_key`) is given, only
    its keys are joined.
    Rows are salted by their hash, so they must be identical on task retry: materialize floating-point sums first.
    """
    join_keys = _as_list(on)
    grid = (
        count_rows_per_key(left, right, join_keys) if key_counts is None else key_counts
    ).select(
        *join_keys,
        F.ceil(F.col("left_rows") / tile_rows).alias("_rows"),
        F.ceil(F.col("right_rows") / tile_rows).alias("_columns"),
    )
    tile_keys = [*join_keys, "_row", "_column"]
    num_partitions = shuffle_partitions(left.sparkSession)
    keys_not_null = reduce(
        lambda a, b: a & b, [F.col(key).isNotNull() for key in join_keys]
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # Replicate each row n times in two stages of about sqrt(n), so that no single task writes every copy.
        step = f"ceil(sqrt({replica_col}s))"
        # An inner join could broadcast `df`, whose size Spark underestimates if it was exploded or compresses well.
        # Keys missing from the grid get a salt but no replicas; otherwise Spark would rewrite this as an inner join.
        salted = lookup_join(df.where(keys_not_null), grid, join_keys, "left").select(
            *df.columns,
            f"{replica_col}s",
            F.pmod(F.xxhash64(*df.columns), F.ifnull(f"{salt_col}s", F.lit(1))).alias(
                salt_col
            ),
            F.expr(f"explode(sequence(0, {replica_col}s - 1, {step})) AS _first"),
        )
        replicas = F.expr(
            f"explode(sequence(_first, least(_first + {step}, {replica_col}s) - 1)) AS {replica_col}"
        )
        replicated = salted.repartition(
            num_partitions, *join_keys, salt_col, "_first"
        ).select(*df.columns, salt_col, replicas)
        return replicated.repartition(num_partitions, *tile_keys)

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row").hint("merge"), tile_keys
    )
    return joined.drop("_row", "_column")


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
