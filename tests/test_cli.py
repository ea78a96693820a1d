"""Tests for the command-line interface."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelbridge.cli import main
from reelbridge.features.view import TrainingView
from reelbridge.plans.learning import get_model_registry
from reelbridge.queries import get_all_queries
from reelbridge.ratings.fitting import fit_model
from reelbridge.schemas import (
    CHANGE_EVENTS_SCHEMA,
    DUMP_RECORDS_SCHEMA,
    STORED_INSIGHTS_SCHEMA,
)
from reelbridge.sources.scratch import new_scratch_path
from reelbridge.sources.workspace import DataFolder
from reelbridge.streaming.runner import drain
from tests.support.verify import verify


def run(workspace, command, *options):
    output_path = new_scratch_path(workspace.spark)
    main(
        [
            command,
            f"--workspace={workspace.root}",
            f"--database={workspace.database}",
            f"--output={output_path}",
            *options,
        ]
    )
    return workspace.spark.read.parquet(output_path)


def test_list_prints_all_query_names(capsys):
    main(["list"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_query_accepts_known_parameters_and_rejects_unknown_ones(
    spark, awkward, tmp_path
):
    main(
        [
            "query",
            "top_movies_per_location",
            awkward.folder,
            "places=1",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1}
    with pytest.raises(SystemExit, match="it takes: places"):
        main(["query", "top_movies_per_location", awkward.folder, "place=1"])


@pytest.mark.parametrize(
    ("command", "inputs", "query"),
    [
        ("forward-sync", "dump feed", "forward_sync"),
        ("round-trip", "docs feed locations", "round_trip_sync"),
        ("two-way", "docs feed locations", "continuous_two_way_sync"),
        ("learn", "dump locations requests", "rating_model_from_documents"),
        ("retrain", "docs feed locations requests", "retrain_on_changes"),
    ],
)
def test_pipeline_commands_produce_expected_results(
    spark, awkward, work, command, inputs, query
):
    datasets = dict(
        docs="movie_docs",
        feed="change_events",
        locations="film_locations",
        requests="predict_requests",
    )
    paths = {
        option: f"{awkward.folder}/{name}.parquet" for option, name in datasets.items()
    }
    paths["dump"] = DataFolder(spark, awkward.folder).dump(work)
    verify(
        query,
        run(
            work, command, *[f"--{option}={paths[option]}" for option in inputs.split()]
        ),
        awkward,
    )


def test_forward_sync_runs_until_stopped(spark, awkward, work):
    data_folder = DataFolder(spark, awkward.folder)
    feed = work.landing("feed", CHANGE_EVENTS_SCHEMA)
    options = (
        f"--dump={data_folder.dump(work)}",
        f"--feed={feed.path}",
        "--every=100 milliseconds",
    )

    def deliver_after_startup_and_stop():
        deadline = time.monotonic() + 120
        while len(spark.streams.active) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
        try:
            feed.deliver(data_folder.read("change_events"))
            drain(*spark.streams.active * 2)
        finally:
            spark.streams.active[0].stop()

    spark.streams.resetTerminated()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(deliver_after_startup_and_stop)
        verify("forward_sync", run(work, "forward-sync", *options), awkward)
        future.result()


def test_reverse_sync_can_be_rerun_standalone(spark, work):
    spark.createDataFrame([(1, '{"title": "A"}')], DUMP_RECORDS_SCHEMA).write.parquet(
        work.folder("docs")
    )
    for count in (3, 9):
        work.table("insights").replace(
            spark.createDataFrame([("id", "A", count, None)], STORED_INSIGHTS_SCHEMA)
        )
        assert (
            run(work, "reverse-sync", f"--docs={work.folder('docs')}").first().numLoc
            == count
        )


def test_score_and_monitor_use_saved_model_without_training(spark, awkward, work):
    requests_option = f"--requests={awkward.folder}/predict_requests.parquet"
    with pytest.raises(LookupError, match="no model named ratings"):
        run(work, "score", requests_option)
    get_model_registry(work).save(
        "earlier", fit_model(TrainingView.of(spark, awkward.folder).factors())
    )
    verify(
        "score_requests",
        run(work, "score", requests_option, "--model=earlier"),
        awkward,
    )
    input_options = (
        f"--feed={awkward.folder}/change_events.parquet",
        f"--locations={awkward.folder}/film_locations.parquet",
    )
    daily_metrics = run(work, "monitor", *input_options, "--model=earlier").collect()
    assert (
        sum(row.n_events for row in daily_metrics)
        == work.table("feed_scores").read().count()
        > 0
    )
    assert (
        get_model_registry(work).latest("earlier"),
        get_model_registry(work).latest("ratings"),
    ) == (1, 0)
