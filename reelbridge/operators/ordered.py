"""Skew-tolerant running aggregates and as-of lookups per key.

A window partitioned by key sends all of a key's rows to a single task. Here the rows of a hot key are
split into consecutive slices. Running aggregates are computed within each slice and then combined
with the totals of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.session import shuffle_partitions
from reelbridge.sources.scratch import materialize

# Using several slices per partition reduces imbalance from hash partitioning.
_SLICES_PER_PARTITION = 4

# Positions sampled per slice to choose the slice boundaries. They affect only load balance, never the result.
_SAMPLES_PER_SLICE = 32

# A key is hot if its row count exceeds both this setting and the total row count divided by the number of slices.
MIN_HOT_ROWS_SETTING = "spark.reelbridge.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 10_000


class Aggregate(NamedTuple):
    """An aggregate function and a null-safe function that combines two of its partial results."""

    over: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


MIN = Aggregate(F.min, F.least)
MAX = Aggregate(F.max, F.greatest)
SUM = Aggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))


@dataclass(frozen=True)
class Sequences:
    """Rows ordered by `order` within each key, with a `_slice` column that is non-decreasing in that order."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_hot_keys: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], *order_cols: str) -> "Sequences":
        """Build sequences from a DataFrame, detecting hot keys and splitting them into slices.

        The first order column must be numeric and not null. Rows that tie on it share a slice, so
        pre-aggregate large groups of ties.
        """
        spark = df.sparkSession
        df = materialize(df)
        num_slices = _SLICES_PER_PARTITION * shuffle_partitions(spark)
        key_counts = df.groupBy(*keys).agg(F.count("*").alias("_size"))
        total_rows, max_key_rows = key_counts.agg(
            F.zeroifnull(F.sum("_size")), F.zeroifnull(F.max("_size"))
        ).first()
        threshold = max(
            int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))),
            total_rows // num_slices,
        )
        if max_key_rows <= threshold:
            return cls(
                df.withColumn("_slice", F.lit(0)), tuple(keys), order_cols, False
            )

        hot_keys = materialize(key_counts.where(F.col("_size") > threshold))
        return cls(
            _slice_hot_keys(df, hot_keys, keys, order_cols[0], num_slices),
            tuple(keys),
            order_cols,
            True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows without the `_slice` column."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> "Sequences":
        """Filter the rows, preserving their slice assignments."""
        return replace(self, sliced=self.sliced.where(condition))

    def running(
        self,
        aggregate: Aggregate,
        values: Mapping[str, Column],
        inclusive: bool = True,
        reverse: bool = False,
    ) -> "Sequences":
        """Add a per-key running aggregate column for each name and expression in `values`."""
        direction = F.desc if reverse else F.asc
        slice_keys = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_keys).orderBy(
            *map(direction, self.order)
        )
        slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        partials = self.sliced.withColumns(
            {n: aggregate.over(v).over(slice_window) for n, v in values.items()}
        )
        if not self.has_hot_keys:
            return replace(self, sliced=partials)

        carry_window = Window.partitionBy(*self.keys).orderBy(direction("_slice"))
        carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
        slice_totals = self.sliced.groupBy(*slice_keys).agg(
            *[aggregate.over(v).alias(n) for n, v in values.items()]
        )
        carries = slice_totals.select(
            *slice_keys,
            F.struct(
                *[
                    aggregate.over(name).over(carry_window).alias(name)
                    for name in values
                ]
            ).alias("_carry"),
            F.count("*").over(carry_window).alias("_earlier_slices"),
        ).where("_earlier_slices > 0")
        combined = partials.join(carries, slice_keys, "left").withColumns(
            {
                name: aggregate.combine(F.col("_carry")[name], F.col(name))
                for name in values
            }
        )
        return replace(
            self, sliced=materialize(combined.drop("_carry", "_earlier_slices"))
        )


def _slice_hot_keys(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    order_col: str,
    num_slices: int,
) -> DataFrame:
    """Bucket hot-key rows by `order_col` into slices of similar size; assign all other rows to slice 0."""
    # The hot-key threshold allows fewer than `num_slices` hot keys, which bounds the broadcast size.
    joined = df.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        "_position", F.col(order_col).cast("double")
    )
    is_hot = F.col("_size").isNotNull()
    fraction = min(
        1.0, _SAMPLES_PER_SLICE * num_slices / hot_keys.agg(F.sum("_size")).first()[0]
    )
    samples = (
        joined.where(is_hot).select("_position").sample(fraction, seed=0).collect()
    )
    boundaries = sorted(row[0] for row in samples)[
        :: max(1, len(samples) // num_slices)
    ]
    splits = [float("-inf"), *sorted({0.0, *boundaries}), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol="_position", outputCol="_bucket"
    ).transform(joined)
    return bucketed.select(
        *df.columns,
        F.when(is_hot, F.col("_bucket").cast("int")).otherwise(0).alias("_slice"),
    )


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregate: Aggregate,
    *value_cols: str,
) -> DataFrame:
    """For each probe row, aggregate `value_cols` over the facts with the same key at or before its `order_col`.

    Probes and facts are unioned into one sequence to avoid joining each probe to every fact of its key.
    """
    join_keys = [*keys, order_col]
    merged = union_by_name(
        facts.select(*join_keys, *value_cols), probes.select(*join_keys)
    ).dropna(subset=join_keys)
    partials = merged.groupBy(*join_keys).agg(
        *[aggregate.over(c).alias(f"_{c}") for c in value_cols]
    )
    cumulative = Sequences.of(partials, keys, order_col).running(
        aggregate, {c: F.col(f"_{c}") for c in value_cols}
    )
    return lookup_join(
        probes, cumulative.rows.select(*join_keys, *value_cols), join_keys, "left"
    )


def min_within_range(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    span: int,
    value_col: str,
) -> DataFrame:
    """For each probe row, find the minimum `value_col` of its key's facts in `[order_col, order_col + span]`.

    The order column is bucketed into cells of width `span`, so each range covers a suffix of one cell and a
    prefix of the next. These need only a backward and a forward running minimum, respectively.
    """
    join_keys = [*keys, order_col]

    def explode_into_cells(df: DataFrame, offset: int) -> DataFrame:
        positions = {-1: F.col(order_col), 1: F.col(order_col) + offset}
        cell_structs = [
            F.struct(
                F.lit(sign).alias("_direction"),
                (position - F.pmod(position, F.lit(span))).alias("_cell"),
                (position * sign).alias("_step"),
            )
            for sign, position in positions.items()
        ]
        return df.select("*", F.inline(F.array(*cell_structs)))

    ranges = explode_into_cells(probes.select(*join_keys).distinct(), span)
    cell_mins = aggregate_as_of(
        ranges,
        explode_into_cells(facts, 0),
        [*keys, "_direction", "_cell"],
        "_step",
        MIN,
        value_col,
    )
    return lookup_join(
        probes,
        cell_mins.groupBy(*join_keys).agg(F.min(value_col).alias(value_col)),
        join_keys,
        "left",
    )
