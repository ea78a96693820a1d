"""Bounded-memory sketches for frequent values and approximate distinct counts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.sources.scratch import materialize

# A theta sketch keeps the 2^14 smallest hashes, for a standard error of 0.8%.
_SKETCH_BITS = 14

# Minimum number of hashes fed to the sketch when sampling a join. Sampling adds 0.2% to the error above.
_MIN_JOIN_HASHES = 2**18


def distinct_sketch(*cols: Column | str) -> Column:
    """Aggregate values into a mergeable theta sketch that is unaffected by duplicates and row order."""
    # Hash the values first, because the sketch ignores empty strings.
    return F.theta_sketch_agg(F.xxhash64(*cols), _SKETCH_BITS)


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate theta sketches into their union."""
    return F.theta_union_agg(sketch, _SKETCH_BITS)


def frequent_values(df: DataFrame, min_support: float) -> DataFrame:
    """Return each non-null `value` with a relative frequency of at least `min_support`, its `count`, and the `total`.

    A Misra-Gries summary finds all candidates, and a second pass counts only those, so the full set of
    distinct values is never shuffled.
    """
    df = df.select("value").where(F.col("value").isNotNull())
    # The summary has a fixed number of counters, which bounds the data collected to the driver.
    num_counters = 2 * math.ceil(1 / min_support)
    candidates = df.freqItems(["value"], 1 / num_counters).first()[0]
    counts = df.groupBy(
        F.when(F.col("value").isin(candidates), F.col("value")).alias("value")
    ).count()
    summary = counts.agg(
        F.collect_list(F.struct("value", "count")).alias("all"),
        F.sum("count").alias("total"),
    )
    exploded = summary.select(F.inline("all"), "total")
    return exploded.where(
        F.col("value").isNotNull() & (F.col("count") / F.col("total") >= min_support)
    )


def estimate_join_sizes(
    left: DataFrame, right: DataFrame, group_col: str, join_key: str
) -> DataFrame:
    """Estimate the join size for each value of a low-cardinality `group_col`, without computing the full join.

    Both sides have `value` and `copies`. Returns the exact `n_rows` and the `approx_distinct` count of value pairs.

    A distinct-count sketch needs only the pairs whose hash is small. If a pair's hash is the difference
    of its two values' hashes, those pairs can be found by an equi-join, without generating the others
    (Amossen, Campagna and Pagh, "Better size estimation for sparse matrix products", 2010). The largest
    per-key pair count is a lower bound on the result and determines the sampling rate.
    """
    combined = union_by_name(
        left.withColumn("is_left", F.lit(True)),
        right.withColumn("is_left", F.lit(False)),
    )
    by_hash = combined.groupBy(
        group_col, join_key, "is_left", F.xxhash64("is_left", "value").alias("hash")
    )
    hash_counts = materialize(by_hash.agg(F.sum("copies").alias("copies")))
    key_stats = hash_counts.groupBy(group_col, join_key).agg(
        F.expr("sum(if(is_left, copies, 0)) * sum(if(is_left, 0, copies)) AS n_rows"),
        F.expr("double(count_if(is_left)) * count_if(NOT is_left) AS pairs"),
    )
    num_buckets = F.greatest(
        F.lit(1), F.floor(F.max("pairs") / _MIN_JOIN_HASHES)
    ).alias("classes")
    group_stats = materialize(
        key_stats.groupBy(group_col).agg(F.sum("n_rows").alias("n_rows"), num_buckets)
    )

    bucketed = lookup_join(hash_counts, group_stats, group_col).withColumn(
        "class", F.pmod("hash", "classes")
    )
    bucket_keys = [group_col, join_key, "class"]
    right_hashes = bucketed.where("NOT is_left").select(
        *bucket_keys, F.col("hash").alias("partner")
    )
    sampled_pairs = bucketed.where("is_left").join(right_hashes, bucket_keys)
    estimates = sampled_pairs.groupBy(group_col).agg(
        F.theta_sketch_estimate(distinct_sketch("hash", "partner")).alias("seen")
    )
    return group_stats.join(estimates, group_col, "left").selectExpr(
        group_col, "n_rows", "zeroifnull(seen) * classes AS approx_distinct"
    )
