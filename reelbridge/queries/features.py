"""Queries for the feature table and the training view."""

from pyspark.sql import DataFrame, SparkSession

from reelbridge.features import credits, nesting, table, view_statistics
from reelbridge.features.view import (
    VIEW_DATASETS,
    TrainingView,
    define_view,
    store_training_dataset,
)
from reelbridge.sources.workspace import DataFolder, Workspace


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the documents into the feature table via a CSV export and import."""
    docs = DataFolder(spark, data_dir).read("movie_docs")
    ws = Workspace.scratch(spark)
    return table.build_feature_table(docs, ws.folder("exports"), ws.table("features"))


def stale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the titles whose stored features no longer match the documents."""
    data = DataFolder(spark, data_dir)
    return table.check_feature_freshness(
        data.read("movie_docs"), data.read("movies_full")
    )


def nest_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feature table back into one nested document per movie."""
    features = DataFolder(spark, data_dir).read("movies_full")
    return nesting.write_nested_features(
        features, Workspace.scratch(spark).folder("collection")
    )


def import_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import exported CSV records, separating out header rows and malformed records."""
    records = DataFolder(spark, data_dir).read("export_records")
    return table.import_csv_records(records, Workspace.scratch(spark).table("features"))


def unwind_bridge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each array field into its own bridge table."""
    docs = DataFolder(spark, data_dir).read("movie_docs")
    return table.write_bridge_tables(docs, Workspace.scratch(spark).folder("bridges"))


def training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the view that joins each movie's locations with its cast, directors and rating."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    return define_view(
        f"{ws.database}.training_view",
        *[data.attach(name, ws) for name in VIEW_DATASETS],
    )


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the model's features and target, using sample weights instead of duplicate rows."""
    return store_training_dataset(
        TrainingView.of(spark, data_dir), Workspace.scratch(spark).table("dataset")
    )


def training_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training view's join fan-out per title."""
    return view_statistics.join_fanout(TrainingView.of(spark, data_dir))


def training_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the training view."""
    return view_statistics.column_profile(TrainingView.of(spark, data_dir))


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each feature and feature combination."""
    return view_statistics.feature_cardinality(TrainingView.of(spark, data_dir))


def ratings_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's mean rating, with and without the view's join fan-out."""
    return view_statistics.ratings_by_location(TrainingView.of(spark, data_dir))


def director_cast_ratings(
    spark: SparkSession, data_dir: str, min_movies: int = 2
) -> DataFrame:
    """Aggregate ratings for recurring pairs of director and cast member."""
    return credits.director_cast_ratings(
        DataFolder(spark, data_dir).read("movies_full"), min_movies
    )


def genre_country_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise movies and ratings by genre, country and decade, with all subtotals."""
    return credits.genre_country_decade_cube(
        DataFolder(spark, data_dir).read("movies_full")
    )


def rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric column of the feature table with the rating."""
    return credits.rating_correlations(DataFolder(spark, data_dir).read("movies_full"))


def cast_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degrees of separation between each cast member and the most credited one."""
    return credits.cast_degrees_of_separation(
        DataFolder(spark, data_dir).read("movies_full")
    )
