"""The training view: movies, filming locations and feature rows joined on title.

A title with a, b and c rows in the three tables fans out to a * b * c rows in the view. `define_view` exposes
those rows to SQL users. Jobs in this package use `Factors` instead, which represents the same data in
a + b + c rows, and only compute the Cartesian product when it is the requested output.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbridge.functions.scalars import finite_or_null, weighted_mean
from reelbridge.operators.joins import (
    lookup_join,
    bloom_prefilter,
    union_by_name,
    tiled_join,
)
from reelbridge.session import shuffle_partitions
from reelbridge.sources.scratch import cached, materialize
from reelbridge.sources.tables import Table, replace_view
from reelbridge.sources.workspace import DataFolder

VIEW_DATASETS = ("warehouse_movies", "film_locations", "movies_full")
LOCATION = "location"
MODEL_FEATURES = ("director", "cast_member", LOCATION)
TARGET = "imdb_rating"
CREDIT_COLUMNS = (
    "director",
    "cast_member",
    "imdb_votes",
    "rated",
    "year",
    "imdb_rating",
)

# Target rows per table in each cell of the join grid; a full cell produces about two million rows.
CELL_ROWS = 128

_GRID_SQL = """
SELECT title,
       ceil(count_if(axis = 0) / {rows}) AS cells_0,
       ceil(count_if(axis = 1) / {rows}) AS cells_1,
       ceil(count_if(axis = 2) / {rows}) AS cells_2
FROM (SELECT title, 0 AS axis FROM {movies}
      UNION ALL SELECT title, 1 FROM {locations}
      UNION ALL SELECT title, 2 FROM {features})
GROUP BY title
HAVING least(cells_0, cells_1, cells_2) > 0
"""

# Each row is salted along its own table's axis and replicated across the other two. The salt is a hash of the
# file name and row index, which spreads out duplicate rows and is deterministic across task retries.
# The n replicas are generated in two steps of about sqrt(n), so a single task does not write them all for a hot title.
_AXIS_SQL = """
SELECT /*+ REPARTITION({width}, title, cell_0, cell_1, cell_2) */ title, {columns}
       cell_{own}, copy div cells_{third} AS cell_{second}, copy % cells_{third} AS cell_{third}
FROM (SELECT /*+ REPARTITION({width}, title, cell_{own}, first_copy) */ t.title, {columns}
             pmod(t.place, g.cells_{own}) AS cell_{own}, g.cells_{third}, g.copies, first_copy
      FROM (SELECT *, xxhash64(_metadata.file_name, _metadata.row_index) AS place FROM {table}) AS t
      JOIN (SELECT *, cells_{second} * cells_{third} AS copies FROM grid) AS g
        ON xxhash64(t.title) = xxhash64(g.title) AND t.title = g.title
      LATERAL VIEW explode(sequence(0, g.copies - 1, ceil(sqrt(g.copies)))) AS first_copy)
LATERAL VIEW explode(sequence(first_copy, least(first_copy + ceil(sqrt(copies)), copies) - 1)) AS copy
"""

_VIEW_SQL = """
WITH grid AS ({grid}), m AS ({movies}), l AS ({locations}), f AS ({features})
SELECT /*+ MERGE(l, f) */ title, l.locations AS location, {credits}
FROM m JOIN l USING (title, cell_0, cell_1, cell_2) JOIN f USING (title, cell_0, cell_1, cell_2)
"""


def define_view(
    name: str,
    movies: Table,
    locations: Table,
    features: Table,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Create or replace the view, splitting each title's Cartesian product into grid cells that run in parallel.

    The view pins the session's shuffle partition count, because adaptive query execution would otherwise coalesce
    the cells based on their small input size. Recreate the view when the partition count changes.
    """
    credit_columns = ", ".join(CREDIT_COLUMNS)
    num_partitions = shuffle_partitions(movies.spark)

    def build_axis_sql(axis: int, table: Table, columns: str = "") -> str:
        other_axes = {"second": (axis + 1) % 3, "third": (axis + 2) % 3}
        return _AXIS_SQL.format(
            table=table.name,
            columns=columns,
            width=num_partitions,
            own=axis,
            **other_axes,
        )

    query = _VIEW_SQL.format(
        grid=_GRID_SQL.format(
            movies=movies.name,
            locations=locations.name,
            features=features.name,
            rows=cell_rows,
        ),
        movies=build_axis_sql(0, movies),
        locations=build_axis_sql(1, locations, "locations,"),
        features=build_axis_sql(2, features, f"{credit_columns},"),
        credits=credit_columns,
    )
    return replace_view(movies.spark, name, query)


@dataclass(frozen=True)
class Factors:
    """Factorised form of the view: each title's rows are the cross join of its shoots and credits.

    `titles` has one row per title, `shoots` one per title and `location`, and `credits` one per title and
    distinct feature combination. All include the title's `movie_rows`, `location_rows` and `feature_rows`, plus
    `n_rows`, the number of view rows represented. Shoots and credits also include `copies`, their row count in the
    source table, and `share`, their fraction of the title's rows. If a target is set, all include its `title_mean`.
    `title_id` is a numeric surrogate key, valid only within these factors, that is cheaper to shuffle than the title.
    """

    titles: DataFrame
    shoots: DataFrame
    credits: DataFrame
    target: str | None

    def side_of(self, column: str) -> DataFrame:
        """Return the factor that contains the given view column."""
        return {"title": self.titles, LOCATION: self.shoots}.get(column, self.credits)

    def without(self, titles: DataFrame) -> "Factors":
        """Return new factors that exclude the given titles."""
        filtered = (
            lookup_join(factor, titles, "title", "left_anti")
            for factor in (self.titles, self.shoots, self.credits)
        )
        return Factors(*filtered, self.target)

    def values(self, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
        """Unpivot the given features into (`feature`, `value`, `n_rows`) rows."""
        feature_values = [
            self.side_of(name).selectExpr(
                f"'{name}' AS feature", f"string({name}) AS value", "n_rows"
            )
            for name in features
        ]
        return union_by_name(*feature_values)


def count_shoots(locations: DataFrame) -> DataFrame:
    """Count the rows per title and `location`, as `copies`."""
    return _count_copies(locations.withColumnRenamed("locations", LOCATION), LOCATION)


def _count_copies(df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        df.where("title IS NOT NULL")
        .groupBy("title", *group_cols)
        .agg(F.count("*").alias("copies"))
    )


@dataclass(frozen=True)
class TrainingView:
    """The view's three inputs. Views over the same locations can share a `count_shoots` result as `stored_shoots`."""

    movies: DataFrame
    locations: DataFrame
    features: DataFrame
    stored_shoots: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "TrainingView":
        """Load the inputs from a data directory."""
        return cls(*map(DataFolder(spark, data_dir).read, VIEW_DATASETS))

    def factors(
        self, columns: Sequence[str] = MODEL_FEATURES, target: str | None = TARGET
    ) -> Factors:
        """Factorise the given view columns. If `target` is set, keep only rows where it is finite."""
        credit_columns = tuple(
            dict.fromkeys(c for c in (*columns, target) if c not in (LOCATION, None))
        )
        features = (
            self.features.where(finite_or_null(F.col(target)).isNotNull())
            if target
            else self.features
        )
        if has_stored_shoots := self.stored_shoots is not None:
            # The precomputed shoot counts make it cheap to filter out titles that cannot match the join.
            features = bloom_prefilter(features, self.stored_shoots, "title")
        input_counts = {
            "movie_rows": _count_copies(self.movies),
            "location_rows": (
                self.stored_shoots
                if has_stored_shoots
                else count_shoots(self.locations)
            ),
            "feature_rows": _count_copies(features, *credit_columns),
        }
        agg_exprs = [F.sum(count_col).alias(count_col) for count_col in input_counts]
        if target:
            agg_exprs.append(
                weighted_mean(F.col(target), F.col("feature_rows")).alias("title_mean")
            )

        def build_factor(count_col: str) -> DataFrame:
            fanout_expr = " * ".join(
                other_col for other_col in input_counts if other_col != count_col
            )
            df = (
                bloom_prefilter(input_counts[count_col], titles, "title")
                if input_counts[count_col] is self.stored_shoots
                else input_counts[count_col]
            )
            joined = materialize(lookup_join(df, titles, "title"))
            return joined.selectExpr(
                "*",
                f"copies * {fanout_expr} AS n_rows",
                f"copies / {count_col} AS share",
            )

        # Derive the per-title totals from the aggregated counts so each input is scanned only once.
        with (
            nullcontext()
            if has_stored_shoots
            else cached(input_counts["location_rows"])
        ), cached(input_counts["feature_rows"]):
            combined_counts = union_by_name(
                *[
                    df.withColumnRenamed("copies", count_col)
                    for count_col, df in input_counts.items()
                ]
            )
            titles = (
                combined_counts.groupBy("title")
                .agg(*agg_exprs)
                .dropna(subset=list(input_counts))
            )
            titles = materialize(
                titles.withColumn("title_id", F.monotonically_increasing_id())
            )
            shoots = build_factor("location_rows")
            credits = build_factor("feature_rows")
        return Factors(
            titles.selectExpr("*", f"{' * '.join(input_counts)} AS n_rows"),
            shoots,
            credits,
            target,
        )


def store_training_dataset(view: TrainingView, table: Table) -> DataFrame:
    """Overwrite the table with the distinct feature and target combinations; `weight` is their view row count."""
    factors = view.factors()
    shoots = factors.shoots.selectExpr(
        "title", LOCATION, "copies * movie_rows AS shoot_copies"
    )
    credits = factors.credits.select(
        "title", "director", "cast_member", TARGET, "copies"
    )
    examples = tiled_join(shoots, credits, "title").groupBy(
        LOCATION, "director", "cast_member", TARGET
    )
    table.replace(examples.agg(F.expr("sum(shoot_copies * copies) AS weight")))
    return table.read()
