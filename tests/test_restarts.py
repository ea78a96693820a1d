"""Test that streaming jobs match their batch results with out-of-order input and a restart after each commit."""

import pytest

from reelbridge.features.table import explode_features
from reelbridge.features.view import TrainingView
from reelbridge.insights.counts import movie_insights, shoot_counts
from reelbridge.plans import sync as runbooks
from reelbridge.plans.learning import MODEL_NAME, get_model_registry
from reelbridge.plans.retraining import RetrainingPipeline
from reelbridge.plans.two_way import TwoWaySync
from reelbridge.ratings.fitting import fit_model
from reelbridge.schemas import CHANGE_EVENTS_SCHEMA
from reelbridge.sources.channels import Landing
from reelbridge.sources.workspace import DataFolder
from reelbridge.streaming import (
    archive,
    confirmation,
    forward,
    insights,
    monitors,
    patches,
    scoring,
    upserts,
)
from reelbridge.sync.audits import backfill
from reelbridge.sync.history import current_documents
from reelbridge.sync.load import initial_load
from reelbridge.sync.purge import Stores, purge_deleted
from reelbridge.writeback.collection import Collection
from tests.support.arrivals import NUM_BATCHES, ShuffledLandingZones
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.data import write_folder
from tests.support.verify import verify


def relay_changes(inputs, work):
    topic = work.topic("movies")
    forward.relay_changes(
        inputs.landing("change_events"), topic, work.checkpoint("job")
    ).awaitTermination()
    return forward.read_relayed_documents(topic)


def ingest_changes(inputs, work):
    movies = work.table("movies")
    movies.create_if_absent(inputs.whole.read("warehouse_movies"))
    forward.ingest_changes(
        inputs.landing("movie_messages"), movies, work.checkpoint("job")
    ).awaitTermination()
    return movies.read()


def forward_sync(inputs, work):
    return runbooks.forward_sync(
        inputs.whole.dump(work), inputs.landing("change_events"), work
    ).read()


def apply_patch_stream(inputs, work):
    collection = Collection.from_dump(
        inputs.whole.read("movie_docs"), work.versioned("collection")
    )
    messages = inputs.landing("insight_messages")
    rejects = work.table("rejects")
    patches.apply_patches(
        messages, collection, rejects, work.checkpoint("job")
    ).awaitTermination()
    return collection.read().select("doc_no", "patched", "numLoc", "doc")


def stream_upsert_movies(inputs, work):
    table = upserts.create_merged_movies(
        work.versioned("movies"), inputs.whole.read("warehouse_movies")
    )
    upserts.upsert_movies(
        inputs.landing("change_events"), table, work.checkpoint("job")
    ).awaitTermination()
    return upserts.read_merged_movies(table)


def _run_streaming_job(job, inputs, work, *datasets):
    table = work.versioned("result")
    job(
        *map(inputs.landing, datasets), table, work.checkpoint("job")
    ).awaitTermination()
    return table


def message_rejects(inputs, work):
    return _run_streaming_job(
        archive.collect_dead_letters, inputs, work, "movie_messages"
    ).read()


def stream_dedup_messages(inputs, work):
    return _run_streaming_job(
        archive.archive_messages, inputs, work, "movie_messages"
    ).read()


def stream_changes_per_minute(inputs, work):
    return _run_streaming_job(
        monitors.count_changes, inputs, work, "change_events"
    ).read()


def stream_edit_sessions(inputs, work):
    return _run_streaming_job(
        monitors.track_sessions, inputs, work, "change_events"
    ).read()


def stream_maintain_insights(inputs, work):
    return _run_streaming_job(
        insights.maintain_insights, inputs, work, "warehouse_movies", "film_locations"
    ).read()


def stream_writeback_confirmation(inputs, work):
    table = _run_streaming_job(
        confirmation.confirm_writebacks,
        inputs,
        work,
        "insight_messages",
        "change_events",
    )
    return confirmation.confirmations(table)


def stream_enrich_movies(inputs, work):
    sources = (inputs.landing("movie_messages"), inputs.whole.read("film_locations"))
    table = work.table("enriched")
    forward.enrich_movies(*sources, table, work.checkpoint("job")).awaitTermination()
    return table.read()


def stream_score_requests(inputs, work):
    requests = inputs.landing("predict_requests")
    registry = get_model_registry(work)
    responses = work.versioned("answers")
    if not registry.latest(MODEL_NAME):
        registry.save(
            MODEL_NAME,
            fit_model(TrainingView.of(work.spark, inputs.whole.root).factors()),
        )
    scoring.serve_predictions(
        requests, registry, MODEL_NAME, responses, work.checkpoint("job")
    ).awaitTermination()
    return responses.read()


def continuous_two_way_sync(inputs, work):
    landing_zones = map(inputs.landing, ("change_events", "film_locations"))
    sync = TwoWaySync(inputs.whole.read("movie_docs"), *landing_zones, work)
    sync.catch_up()
    return sync.status()


@pytest.fixture
def inputs(spark, awkward, tmp_path):
    return ShuffledLandingZones(spark, awkward, tmp_path)


def test_echo_filter_resumes_from_checkpoint(spark, inputs, work, awkward):
    sink = Landing(spark, work.folder("onward"), CHANGE_EVENTS_SCHEMA)
    for _ in range(NUM_BATCHES):
        inputs.advance()
        forward.filter_echoes(
            inputs.landing("change_events"), sink, work.checkpoint("job")
        ).awaitTermination()
    verify(
        "stream_echo_filter",
        sink.read().select("seq", "operation_type", "doc_key", "cluster_time"),
        awkward,
    )
    assert sink.read().exceptAll(inputs.whole.read("change_events")).isEmpty()


def test_round_trip_sync_resumes_from_any_stage(inputs, work, awkward, despite_outages):
    data = inputs.whole
    sources = (
        data.read("movie_docs"),
        data.landing("change_events"),
        data.attach("film_locations", work),
    )
    result = despite_outages(lambda: runbooks.round_trip_sync(*sources, work))
    verify(
        "round_trip_sync",
        result.select("doc_no", "title", "numLoc", "insight_rows"),
        awkward,
    )
    assert (
        work.topic("insights").read().count() == work.table("insights").read().count()
    )


def test_each_writeback_run_publishes_exactly_once(
    inputs, work, awkward, despite_outages
):
    data, log = inputs.whole, work.table("log")
    table = data.copy("stored_insights", work)
    collection = Collection.from_dump(
        data.read("movie_docs"), work.versioned("collection")
    )
    for _ in range(2):
        despite_outages(lambda: runbooks.reverse_sync(table, collection, work, log))
        table.replace(
            movie_insights(
                data.read("warehouse_movies"), shoot_counts(data.read("film_locations"))
            )
        )
    verify("repeat_writeback", log.read(), awkward)


def test_sync_replay_resumes_from_any_day(
    spark, awkward, work, tmp_path, despite_outages, configure
):
    configure({"spark.sql.files.minPartitionNum": "1"})
    days = sorted({event.landed_at.date() for event in awkward.change_events})[:2]
    events = [
        vars(event) for event in awkward.change_events if event.landed_at.date() in days
    ]
    data = write_folder(
        tmp_path, change_events=events, movie_docs=map(vars, awkward.movie_docs)
    )
    sources = [
        DataFolder(spark, data.folder).read(name)
        for name in ("movie_docs", "change_events")
    ]
    verify(
        "keep_sync_running",
        despite_outages(lambda: runbooks.replay_days(*sources, work)),
        data,
    )


def test_purge_resumes_after_interruption_and_is_idempotent(
    inputs, work, awkward, despite_outages
):
    names = (
        "warehouse_movies",
        "stored_insights",
        "movies_full",
        "movie_messages",
        "insight_messages",
    )
    events = inputs.whole.read("change_events")
    stores = Stores(*[inputs.whole.copy(name, work) for name in names])
    report = despite_outages(lambda: purge_deleted(events, stores, work))
    verify("purge_deleted_movies", report, awkward)
    deleted_counts = report.groupBy().sum(*report.columns[2:]).first()
    for name, store, count in zip(names, stores, deleted_counts):
        original_df = inputs.whole.read(name)
        assert (
            store.read().count() + count == original_df.count()
            and store.read().exceptAll(original_df).isEmpty()
        )
    assert not any(
        purge_deleted(events, stores, work).groupBy().sum(*report.columns[2:]).first()
    )


def test_retraining_resumes_with_one_promotion_decision_per_batch(
    inputs, work, awkward, despite_outages
):
    def run_retraining():
        retraining = RetrainingPipeline(
            *map(inputs.whole.read, ("movie_docs", "film_locations")), work
        )
        retraining.replay(
            *map(inputs.whole.read, ("change_events", "predict_requests")), periods=1
        )
        return retraining

    retraining = despite_outages(run_retraining)
    verify("retrain_on_changes", retraining.answers.read(), awkward)
    decisions = retraining.decisions.read().collect()
    assert sorted(row.feed_batch for row in decisions) == [-1, 0]
    assert retraining.registry.latest(MODEL_NAME) == sum(
        row.promoted for row in decisions
    )

    latest_docs = current_documents(
        *map(inputs.whole.read, ("movie_docs", "change_events"))
    )
    view = retraining.view()
    columns = "title", "cast_member", "director", "imdb_rating"
    assert_same_rows(
        *[
            collect_tuples(df.select(*columns))
            for df in (view.features, explode_features(latest_docs))
        ]
    )
    loaded_df = initial_load(latest_docs, work.table("movies"))
    assert_same_rows(
        *[collect_tuples(df.select("title")) for df in (view.movies, loaded_df)]
    )


def test_backfill_publishes_each_document_exactly_once(
    inputs, work, awkward, despite_outages
):
    topic = work.topic("movies")

    def run_backfill():
        return backfill(
            *map(inputs.whole.read, ("change_events", "movie_messages")),
            topic,
            work.versioned("outbox")
        )

    despite_outages(run_backfill)
    published_df = run_backfill()
    verify("backfill_lost_messages", published_df, awkward)
    assert topic.read().count() == published_df.count()
