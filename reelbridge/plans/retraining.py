"""Retrain the rating model as the collection changes, promoting only candidates that outperform the live model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbridge.features.view import TrainingView, count_shoots
from reelbridge.operators.documents import explode_arrays
from reelbridge.plans.learning import (
    MODEL_NAME,
    movies_with_features,
    get_model_registry,
)
from reelbridge.ratings.errors import NOT_HELD_OUT, evaluate_models
from reelbridge.ratings.fitting import ModelSpec, fit_model
from reelbridge.schemas import (
    ARRAY_FIELDS,
    CHANGE_EVENTS_SCHEMA,
    PREDICT_REQUESTS_SCHEMA,
)
from reelbridge.sources.channels import Landing
from reelbridge.sources.scratch import new_scratch_path
from reelbridge.sources.versioned import MicroBatch, partition_by_hash
from reelbridge.sources.workspace import Workspace
from reelbridge.streaming.change_log import ChangeLog
from reelbridge.streaming.runner import start_foreach_batch
from reelbridge.streaming.scoring import serve_predictions

_log = logging.getLogger(__name__)

_CREDITS_SCHEMA = "doc_key string, is_movie boolean, title string, cast_member string, director string, imdb_rating double"
_DECISIONS_SCHEMA = "feed_batch bigint, live_version int, live_rmse double, candidate_rmse double, promoted boolean"


class RetrainingPipeline:
    """Training and scoring streams that share a model registry. Recreate it on the same workspace to resume.

    Every version excludes the same held-out titles from training, so a candidate and the live model can be
    compared on those titles' current ratings. `decisions` logs each comparison.
    """

    def __init__(
        self,
        docs: DataFrame,
        locations: DataFrame,
        workspace: Workspace,
        min_gain: float = 1e-6,
    ):
        self._locations = locations
        self._workspace = workspace
        self._min_gain = min_gain
        self._location_files: set[str] = set()
        self._shoots: DataFrame | None = None
        self._changes = ChangeLog.from_dump(docs, workspace.versioned("training_log"))
        self.credits = workspace.versioned("credits").ensure(
            _CREDITS_SCHEMA,
            partition_by_hash(workspace.spark, "doc_key"),
            _extract_credits(self._changes.dumped()),
            key=["doc_key"],
        )
        self.registry = get_model_registry(workspace)
        self.decisions = workspace.table("retraining_decisions").ensure(
            _DECISIONS_SCHEMA
        )
        self.answers = workspace.versioned("answers")
        if not self.registry.latest(MODEL_NAME):
            self._challenge(MicroBatch("dump", -1))

    def start_training(
        self, feed: Landing, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a stream that upserts credits and evaluates a new candidate model for each micro-batch of changes."""

        def retrain(events: DataFrame, batch: MicroBatch) -> None:
            changed_docs = self._changes.record(events, batch)
            self.credits.upsert(_extract_credits(changed_docs), changed_docs, batch)
            self._challenge(batch)

        return start_foreach_batch(
            feed.stream(),
            self._workspace.checkpoint("training"),
            retrain,
            trigger_interval,
        )

    def start_scoring(
        self, requests: Landing, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a stream that scores each micro-batch of requests with the model version live at that time."""
        checkpoint = self._workspace.checkpoint("scoring")
        return serve_predictions(
            requests,
            self.registry,
            MODEL_NAME,
            self.answers,
            checkpoint,
            follow_live_version=True,
            every=trigger_interval,
        )

    def replay(self, events: DataFrame, requests: DataFrame, periods: int) -> None:
        """Replay recorded events and requests in equal time periods, retraining after each period.

        No request is scored by a model trained on changes that landed after the request.
        """
        spark = self._workspace.spark
        change_feed = Landing(
            spark, self._workspace.folder("replayed_feed"), CHANGE_EVENTS_SCHEMA
        )
        request_feed = Landing(
            spark, self._workspace.folder("replayed_requests"), PREDICT_REQUESTS_SCHEMA
        )
        start_micros, end_micros = events.agg(
            F.unix_micros(F.min("landed_at")), F.unix_micros(F.max("landed_at"))
        ).first()
        period_micros = ((end_micros or 0) - (start_micros or 0)) // periods + 1

        def filter_to_period(
            df: DataFrame, timestamp_col: str, period: int
        ) -> DataFrame:
            period_index = F.floor(
                (F.unix_micros(timestamp_col) - (start_micros or 0)) / period_micros
            )
            return df.where(
                F.least(F.greatest(period_index, F.lit(0)), F.lit(periods - 1))
                == period
            )

        for period in range(periods):
            request_feed.deliver(
                filter_to_period(requests, "requested_at", period),
                once=f"period-{period}",
            )
            self.start_scoring(request_feed).awaitTermination()
            change_feed.deliver(
                filter_to_period(events, "landed_at", period), once=f"period-{period}"
            )
            self.start_training(change_feed).awaitTermination()

    def view(self) -> TrainingView:
        """Return the training view that the `learning` pipeline would build from the current collection."""
        credits = self.credits.read()
        movies = credits.where("is_movie")
        features = credits.where("NOT is_movie")
        return TrainingView(movies, self._locations, features, self._stored_shoots())

    def _stored_shoots(self) -> DataFrame | None:
        """Return location counts, cached until the input files change. Without files, each view computes its own."""
        if not (input_files := set(self._locations.inputFiles())):
            return None
        if input_files != self._location_files:
            # The counts are reused across batches. Sorting by title also improves compression in later shuffles.
            spark = self._workspace.spark
            counts = count_shoots(self._locations)
            cache_path = new_scratch_path(spark)
            counts.hint("rebalance", "title").sortWithinPartitions(
                "title"
            ).write.parquet(cache_path)
            self._location_files, self._shoots = input_files, spark.read.schema(
                counts.schema
            ).parquet(cache_path)
        return self._shoots

    def _challenge(self, batch: MicroBatch) -> None:
        factors = self.view().factors()
        models = {"candidate": fit_model(factors, ModelSpec(titles=NOT_HELD_OUT))}
        if live_version := self.registry.latest(MODEL_NAME):
            models["live"] = self.registry.load(MODEL_NAME, live_version)
        metrics = evaluate_models(factors, models)
        candidate_rmse = metrics["candidate"]["rmse"]
        live_rmse = metrics.get("live", {}).get("rmse")
        promoted = not live_version or (
            candidate_rmse is not None and candidate_rmse < live_rmse - self._min_gain
        )
        _log.info(
            "candidate error %s against %s of version %s; promoted: %s",
            candidate_rmse,
            live_rmse,
            live_version,
            promoted,
        )
        decision_cols = map(
            F.lit,
            (batch.number, live_version or None, live_rmse, candidate_rmse, promoted),
        )
        decision = self._workspace.spark.range(1, numPartitions=1).select(
            *decision_cols
        )
        self.decisions.append(
            decision.toDF(*self.decisions.read().columns), batch.token
        )
        if promoted:
            self.registry.save(MODEL_NAME, models["candidate"], metrics["candidate"])


def _extract_credits(docs: DataFrame) -> DataFrame:
    """Return each document's feature rows, plus one `is_movie` row if it passes snapshot validation."""
    is_movie_flags = F.array(F.lit(False), F.when(F.col("reason").isNull(), True))
    flagged = movies_with_features(docs).select(
        "doc_key", "features.*", F.explode(is_movie_flags).alias("is_movie")
    )
    array_overrides = {
        f.column: F.expr(f"if(is_movie, array(string(NULL)), {f.column})")
        for f in ARRAY_FIELDS
    }
    exploded = explode_arrays(
        flagged.where("is_movie IS NOT NULL").withColumns(array_overrides), ARRAY_FIELDS
    )
    return exploded.select(
        "doc_key", "is_movie", "title", "cast_member", "director", "imdb_rating"
    )
