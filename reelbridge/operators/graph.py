"""Connected components and hop counts. Each iteration is materialized, so executor loss recomputes only one."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.sources.scratch import materialize, new_scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative node of its `component`.

    Each iteration contracts every node into its lowest-hash neighbour, then into that neighbour's representative.
    The graph shrinks by a constant factor in expectation, so even a chain takes a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    for iteration in itertools.count():
        mappings.append(materialize(_choose_representatives(edges, iteration)))
        contracted = _relabel(
            _relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        if edges.isEmpty():
            break

    # Resolve labels backwards from the last, smallest mapping so that each mapping is joined only once.
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *[
            F.struct(F.xxhash64(F.lit(seed), end).alias("rank"), F.col(end).alias("n"))
            for end in "ab"
        ]
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    representatives = candidates.groupBy("node").agg(
        F.min("offer")["n"].alias("component")
    )
    return _relabel(representatives, "component", representatives)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = lookup_join(df, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def hop_counts(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum `hops` from the sources to each reachable `member`, counting one hop per shared `group`.

    The breadth-first search alternates between members and groups, so groups are never expanded into pairs.
    Real-world graphs are mostly covered in a few hops, followed by a long tail of chains. Visited members are
    pruned whenever they make up half of the remaining members, so late iterations scan only those chains.
    """
    spark = memberships.sparkSession
    scratch_path = new_scratch_path(spark)
    level = sources.select("member")
    previous_frontier = None
    num_members = memberships.select("member").distinct().count()
    num_visited = 0

    def read_visited() -> DataFrame:
        return spark.read.parquet(scratch_path).select(
            "member", F.col("hops").cast("int")
        )

    for hops in itertools.count():
        level.write.parquet(f"{scratch_path}/hops={hops}")
        frontier = spark.read.schema(level.schema).parquet(
            f"{scratch_path}/hops={hops}"
        )
        if not (frontier_size := frontier.count()):
            return read_visited()
        if 2 * num_visited >= num_members:
            visited = read_visited().where(F.col("hops") < hops)
            memberships = materialize(
                lookup_join(memberships, visited, "member", "left_anti")
            )
            num_members = num_members - num_visited
            num_visited = 0
        num_visited += frontier_size
        groups = (
            lookup_join(memberships, frontier, "member", "left_semi")
            .select("group")
            .distinct()
        )
        neighbours = (
            lookup_join(memberships, groups, "group", "left_semi")
            .select("member")
            .distinct()
        )
        # In an undirected graph, already visited neighbours can only be in the current or previous level.
        recently_visited = (
            frontier
            if previous_frontier is None
            else union_by_name(frontier, previous_frontier)
        )
        level = neighbours.join(recently_visited, "member", "left_anti")
        previous_frontier = frontier
