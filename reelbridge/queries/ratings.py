"""Queries that train, validate and serve the rating model."""

from pyspark.sql import DataFrame, SparkSession

from reelbridge.features.view import TrainingView
from reelbridge.plans.learning import (
    MODEL_NAME,
    train_from_documents,
    get_model_registry,
)
from reelbridge.plans.retraining import RetrainingPipeline
from reelbridge.ratings import requests, scoring, training
from reelbridge.ratings.backtest import backtest
from reelbridge.ratings.fitting import fit_model
from reelbridge.ratings.monitoring import monitor_model
from reelbridge.ratings.registry import ModelRegistry
from reelbridge.ratings.ridge import fit_additive_effects
from reelbridge.sources.workspace import DataFolder, Workspace
from reelbridge.streaming.scoring import serve_predictions
from reelbridge.writeback.collection import Collection


def _registry_with_model(data_dir: str, ws: Workspace) -> ModelRegistry:
    registry = get_model_registry(ws)
    registry.save(MODEL_NAME, fit_model(TrainingView.of(ws.spark, data_dir).factors()))
    return registry


def train_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the model, then score the view's distinct inputs."""
    predictions = training.train_model(
        TrainingView.of(spark, data_dir),
        get_model_registry(Workspace.scratch(spark)),
        MODEL_NAME,
    )
    input_columns = "title", "location", "director", "cast_member"
    return predictions.select(
        *input_columns, "n_rows", "mean_rating", "held_out", "prediction"
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prediction requests with a saved model."""
    requests_df = DataFolder(spark, data_dir).read("predict_requests")
    ws = Workspace.scratch(spark)
    registry = _registry_with_model(data_dir, ws)
    return scoring.score_requests(
        registry, MODEL_NAME, requests_df, ws.table("predictions")
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with a single saved model, returning error responses for invalid requests."""
    source = DataFolder(spark, data_dir).landing("predict_requests")
    ws = Workspace.scratch(spark)
    registry = _registry_with_model(data_dir, ws)
    responses = ws.versioned("answers")
    serve_predictions(
        source, registry, MODEL_NAME, responses, ws.checkpoint("scoring")
    ).awaitTermination()
    return responses.read().drop("requested_at", "model_version")


def monitor_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a saved model's predictions with actual ratings for the rated movies in the change feed."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    inputs = data.read("change_events"), data.read("film_locations")
    return monitor_model(
        _registry_with_model(data_dir, ws), MODEL_NAME, *inputs, ws.table("feed_scores")
    )


def rating_model_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ML pipeline end to end, from the document dump to scored requests."""
    data = DataFolder(spark, data_dir)
    ws = Workspace.scratch(spark)
    inputs = (
        data.dump(ws),
        data.attach("film_locations", ws),
        data.read("predict_requests"),
    )
    return train_from_documents(*inputs, ws)


def retrain_on_changes(
    spark: SparkSession, data_dir: str, periods: int = 2
) -> DataFrame:
    """Retrain after each period of changes, scoring requests with the best model version so far."""
    data = DataFolder(spark, data_dir)
    pipeline = RetrainingPipeline(
        data.read("movie_docs"), data.read("film_locations"), Workspace.scratch(spark)
    )
    pipeline.replay(data.read("change_events"), data.read("predict_requests"), periods)
    return pipeline.answers.read()


def cross_validate_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation, grouped by title."""
    return training.cross_validate(
        TrainingView.of(spark, data_dir), Workspace.scratch(spark).table("fold_errors")
    )


def backtest_rating_model(
    spark: SparkSession, data_dir: str, first_tested_year: int = 2020
) -> DataFrame:
    """Backtest the model on newer titles, grouping errors by which feature values were seen in training."""
    return backtest(TrainingView.of(spark, data_dir), first_tested_year)


def search_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search over model types and hyperparameters, and save the best model."""
    return training.search_models(
        TrainingView.of(spark, data_dir),
        get_model_registry(Workspace.scratch(spark)),
        MODEL_NAME,
    )


def rating_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's contribution to model accuracy."""
    return training.feature_importance(TrainingView.of(spark, data_dir))


def additive_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additive effect of each location, director and cast member, controlling for the others."""
    return fit_additive_effects(TrainingView.of(spark, data_dir))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each requested prediction into the contributions of its three features."""
    factors = TrainingView.of(spark, data_dir).factors()
    return scoring.explain_requests(
        fit_model(factors),
        factors,
        DataFolder(spark, data_dir).read("predict_requests"),
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many requests per day contain feature values not seen in training."""
    requests_df = DataFolder(spark, data_dir).read("predict_requests")
    return requests.compute_feature_drift(
        TrainingView.of(spark, data_dir).factors(), requests_df
    )


def misordered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose feature values appear to be out of order, and suggest the correct order."""
    requests_df = DataFolder(spark, data_dir).read("predict_requests")
    return requests.find_misordered_requests(
        TrainingView.of(spark, data_dir).factors(), requests_df
    )


def predict_unrated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for unrated titles and write them back to the documents."""
    docs = DataFolder(spark, data_dir).read("movie_docs")
    ws = Workspace.scratch(spark)
    collection = Collection.from_dump(docs, ws.versioned("collection"))
    return scoring.rate_unrated_titles(TrainingView.of(spark, data_dir), collection)
