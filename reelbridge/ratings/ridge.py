"""Exact ridge regression for location, director and cast member effects.

Solves `(X'WX + penalty) effects = X'W (rating - mean)` by conjugate gradients, storing each vector as a
DataFrame. `X'WX` is never materialized: locations and people are coupled through shared titles, so each
matrix-vector product sums over a title's locations and people, then propagates each sum to the other group.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.features.view import LOCATION, TARGET, TrainingView
from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.session import shuffle_partitions
from reelbridge.sources.scratch import IterationState, cached, materialize

_MAX_ITERATIONS = 1000

# Cumulative limit on broadcast vector rows across iterations; later iterations fall back to shuffle joins.
MAX_BROADCAST_ROWS = 1_000_000

# Minimum number of matrix entries that justifies a separate task.
_MIN_TASK_ENTRIES = 50_000


class _SparseMatrix(NamedTuple):
    """A sparse matrix stored as cached `entries` with `source`, `target` and `weight` columns.

    Entries are partitioned by source, so multiplication shuffles only the vector and the products. The few
    skewed sources (`crowded`) are salted into `width` buckets, and their vector values are replicated to each.
    """

    entries: DataFrame
    crowded: list[int]
    width: int

    def products(self, vector: DataFrame, broadcast: bool = False) -> DataFrame:
        """Return each entry's `target` and the `product` of its weight and the vector's `value` at its `source`."""
        if self.crowded:
            max_salt = F.when(
                F.col("source").isin(self.crowded), self.width - 1
            ).otherwise(0)
            vector = vector.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), max_salt))
            )
        join_keys = vector.drop("value").columns
        # Co-partition the vector with the entries; otherwise Spark might shuffle the entries to match the vector.
        vector = (
            F.broadcast(vector)
            if broadcast
            else vector.repartition(self.width, *join_keys).hint("merge")
        )
        return self.entries.join(vector, join_keys).selectExpr(
            "target", "weight * value AS product"
        )


@contextmanager
def _cached_matrix(entries: DataFrame) -> Iterator[_SparseMatrix]:
    """Partition and sort (source, target, weight) rows, and cache them for the duration of the context."""
    entries = entries.toDF("source", "target", "weight")
    n_entries = entries.count()
    n_partitions = max(
        2, min(shuffle_partitions(entries.sparkSession), n_entries // _MIN_TASK_ENTRIES)
    )
    # A source is skewed if it exceeds half an average partition, so fewer than 2 * n_partitions are collected.
    skewed_counts = (
        entries.groupBy("source")
        .count()
        .where(F.col("count") > n_entries / (2 * n_partitions))
    )
    partition_keys = ["source"]
    if skewed_sources := [row.source for row in skewed_counts.collect()]:
        salt = F.when(
            F.col("source").isin(skewed_sources),
            F.pmod(F.hash("target"), F.lit(n_partitions)),
        ).otherwise(0)
        entries = entries.withColumn("slice", salt)
        partition_keys = ["source", "slice"]
    with cached(
        entries.repartition(n_partitions, *partition_keys).sortWithinPartitions(
            *partition_keys
        )
    ) as partitioned:
        # Spark only uses a cache's partitioning and sort order once it is materialized.
        partitioned.count()
        yield _SparseMatrix(partitioned, skewed_sources, n_partitions)


class _Coupling(NamedTuple):
    """The off-diagonal part of `X'WX`.

    Each title has two aggregation nodes, or hubs: 2n for its locations and 2n + 1 for its people. `to_hubs` holds
    each unknown's share of a hub. `from_hubs` maps each hub to the unknowns of the title's other hub. `pairs` holds
    co-occurrence weights for people in the same credit. `vector_rows` is the larger of the unknown and hub counts.
    """

    to_hubs: _SparseMatrix
    from_hubs: _SparseMatrix
    pairs: _SparseMatrix
    vector_rows: int

    def times(self, vector: DataFrame, iteration: int) -> DataFrame:
        """Multiply by column `u` of a vector keyed by `id`, and append the result as the `coupled` column."""
        broadcast = (iteration + 1) * self.vector_rows <= MAX_BROADCAST_ROWS
        operand = vector.selectExpr("id AS source", "u AS value")
        hub_sums = (
            self.to_hubs.products(operand, broadcast)
            .groupBy("target")
            .sum("product")
            .toDF("source", "value")
        )
        products = union_by_name(
            self.from_hubs.products(hub_sums, broadcast),
            self.pairs.products(operand, broadcast),
        )
        terms = union_by_name(products.toDF("id", "coupled"), vector)
        return terms.groupBy("id").agg(
            *[F.expr(f"sum({name}) AS {name}") for name in terms.columns[1:]]
        )


def fit_additive_effects(
    view: TrainingView, penalty: float = 1.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return each feature value's `weight` in titles and its `adjusted_rating` (the mean rating plus its effect)."""
    factors = view.factors()
    titles = factors.credits.groupBy("title").agg(
        F.sum(F.col("share") * F.col(TARGET)).alias("rating")
    )
    titles = materialize(titles.withColumn("hub", 2 * F.monotonically_increasing_id()))
    n_titles, mean = titles.agg(F.count("*"), F.zeroifnull(F.avg("rating"))).first()

    # Wrapping the value in a struct makes the join key null-safe.
    def build_key_expr(feature: str) -> str:
        return f"named_struct('feature', '{feature}', 'feature_value', {feature})"

    # Titles and names compress so well that, without merge hints, Spark would rebroadcast them on every use.
    shoots = lookup_join(factors.shoots, titles.hint("merge"), "title")
    credits = lookup_join(
        factors.credits, titles.select("title", "hub").hint("merge"), "title"
    )
    person_keys_expr = f"explode(array({build_key_expr('director')}, {build_key_expr('cast_member')})) AS key"
    entries = union_by_name(
        shoots.selectExpr(
            f"{build_key_expr(LOCATION)} AS key", "hub", "share", "rating"
        ),
        credits.selectExpr(
            person_keys_expr, "hub + 1 AS hub", "share", f"{TARGET} AS rating"
        ),
    )
    unknowns = entries.groupBy("key").agg(
        F.sum("share").alias("weight"),
        F.sum(F.col("share") * (F.col("rating") - mean)).alias("goal"),
    )
    unknowns = materialize(unknowns.withColumn("id", F.monotonically_increasing_id()))
    ids = unknowns.select("key", "id").hint("merge")

    hub_edges = materialize(
        lookup_join(entries, ids, "key")
        .groupBy("id", "hub")
        .agg(F.sum("share").alias("share"))
    )
    pairs = factors.credits.selectExpr(
        f"{build_key_expr('director')} AS key",
        f"{build_key_expr('cast_member')} AS other_key",
        "share",
    )
    pairs = lookup_join(
        lookup_join(pairs, ids, "key"), ids.toDF("other_key", "other"), "other_key"
    )
    pairs = pairs.groupBy("id", "other").agg(F.sum("share").alias("weight"))
    symmetric_pairs = pairs.selectExpr(
        "stack(2, id, other, other, id) AS (id, other)", "weight"
    )

    system = unknowns.select(
        "id", (F.col("weight") + penalty).alias("diagonal"), "goal"
    )
    with (
        _cached_matrix(hub_edges.select("id", "hub", "share")) as to_hubs,
        _cached_matrix(hub_edges.selectExpr("hub ^ 1", "id", "share")) as from_hubs,
        _cached_matrix(materialize(symmetric_pairs)) as pair_matrix,
    ):
        coupling = _Coupling(
            to_hubs, from_hubs, pair_matrix, max(unknowns.count(), 2 * n_titles)
        )
        solution = _solve_conjugate_gradient(system, coupling, tolerance).hint("merge")
    return unknowns.join(solution, "id").select(
        "key.*", "weight", (mean + F.col("x")).alias("adjusted_rating")
    )


def _solve_conjugate_gradient(
    system: DataFrame, coupling: _Coupling, tolerance: float
) -> DataFrame:
    """Solve for `x`, iterating until the largest absolute preconditioned residual is at most `tolerance`.

    Uses the Jacobi-preconditioned variant of Chronopoulos and Gear (1989), which computes both inner products
    in one pass, so each iteration needs only one write. For matrix A, the state is the residual `r`, the
    preconditioned residual `u`, the search direction `p`, and the products `w = A u` and `s = A p`.
    """
    state = system.selectExpr(
        "id",
        "diagonal",
        "goal AS r",
        "0D AS x",
        "0D AS p",
        "0D AS s",
        "0D AS u",
        "0D AS w",
    )
    alpha = beta = gamma = 0.0
    iteration_state = IterationState()
    for iteration in range(_MAX_ITERATIONS):
        updated = (
            state.selectExpr(
                "id",
                "diagonal",
                "x",
                "r",
                f"u + {beta!r}D * p AS p",
                f"w + {beta!r}D * s AS s",
            )
            .selectExpr(
                "id",
                "diagonal",
                "p",
                "s",
                f"x + {alpha!r}D * p AS x",
                f"r - {alpha!r}D * s AS r",
            )
            .selectExpr("*", "r / diagonal AS u")
        )
        state = iteration_state.advance(
            coupling.times(updated, iteration)
            .selectExpr("*", "r + coupled AS w")
            .drop("coupled")
        )
        stats = state.selectExpr(
            "sum(r * u) AS gamma", "sum(w * u) AS delta", "max(abs(u)) AS worst"
        ).first()
        if (stats.worst or 0.0) <= tolerance:
            return state.select("id", "x")
        beta = stats.gamma / gamma if iteration else 0.0
        gamma = stats.gamma
        alpha = gamma / (stats.delta - (beta * gamma / alpha if iteration else 0.0))
    raise ArithmeticError(
        f"the effects have not settled after {_MAX_ITERATIONS} iterations"
    )
