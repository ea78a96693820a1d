"""Training pipeline: extract features from documents, fit a model and score prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.features.table import FEATURE_COLUMNS, store_features_via_csv
from reelbridge.features.view import TrainingView, define_view
from reelbridge.operators.documents import (
    explode_arrays,
    parse_json_objects,
    extract_typed_fields,
)
from reelbridge.operators.joins import lookup_join
from reelbridge.ratings.fitting import fit_model
from reelbridge.ratings.registry import ModelRegistry
from reelbridge.ratings.requests import REQUEST_FEATURES
from reelbridge.ratings.scoring import score_requests
from reelbridge.schemas import ARRAY_FIELDS, DETAIL_FIELDS, TITLE
from reelbridge.sources.files import read_json_lines
from reelbridge.sources.scratch import materialize
from reelbridge.sources.tables import Table
from reelbridge.sources.workspace import Workspace
from reelbridge.sync.flatten import flatten_parsed_snapshot
from reelbridge.sync.load import store_snapshot

MODEL_NAME = "ratings"


def get_model_registry(workspace: Workspace) -> ModelRegistry:
    """Return the workspace's model registry."""
    return ModelRegistry(workspace.spark, workspace.folder("models"))


def movies_with_features(docs: DataFrame) -> DataFrame:
    """Parse each `doc` once into the `flatten_snapshot` columns and a `features` struct with unexploded arrays."""
    fields = extract_typed_fields(
        parse_json_objects(docs, "doc"),
        ARRAY_FIELDS,
        (TITLE, *DETAIL_FIELDS),
        [*docs.columns, "parsed"],
    )
    return flatten_parsed_snapshot(
        fields.select(
            *docs.columns, "parsed", F.struct(*FEATURE_COLUMNS).alias("features")
        )
    )


def train_from_documents(
    dump_path: str, locations: Table, requests: DataFrame, workspace: Workspace
) -> DataFrame:
    """Load movies and features, define the training view, fit and save a model, and score the requests.

    Each prediction includes `director_rows`, the number of training rows for its director.
    """
    movies = workspace.table("movies")
    features = workspace.table("features")
    registry = get_model_registry(workspace)
    documents = materialize(
        movies_with_features(read_json_lines(workspace.spark, dump_path))
    )
    store_snapshot(documents, movies)
    store_features_via_csv(
        explode_arrays(documents.select("features.*"), ARRAY_FIELDS),
        workspace.folder("exports"),
        features,
    )
    define_view(f"{workspace.database}.training_view", movies, locations, features)
    factors = TrainingView(movies.read(), locations.read(), features.read()).factors()
    registry.save(MODEL_NAME, fit_model(factors))
    predictions = score_requests(
        registry, MODEL_NAME, requests, workspace.table("predictions")
    )
    director_counts = factors.credits.groupBy("director").agg(
        F.sum("n_rows").alias("director_rows")
    )
    enriched = lookup_join(predictions, director_counts, "director", "left").fillna(
        0, "director_rows"
    )
    return enriched.select(
        "request_id", *REQUEST_FEATURES, "director_rows", "prediction"
    )
