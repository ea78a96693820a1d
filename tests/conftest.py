"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing the generated datasets."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from reelbridge.operators.ordered import MIN_HOT_ROWS_SETTING
from reelbridge.session import build_session
from reelbridge.sources.storage import Location
from reelbridge.sources.workspace import Workspace
from tests.support.awkward import make_edge_case_tables
from tests.support.data import DataFolder, write_folder


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="awkward,sf0.001",
        help="data folders to check every query on: awkward, awkward-<seed>, empty, or names in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("--data").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    name, _, seed = request.param.partition("-")
    if name in ("awkward", "empty"):
        tables = make_edge_case_tables(int(seed or 1)) if name == "awkward" else {}
        return write_folder(tmp_path_factory.mktemp(name), **tables)
    return DataFolder(
        os.path.join(request.getfixturevalue("generated_data"), request.param)
    )


@pytest.fixture
def work(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def configure(spark):
    """Return a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure):
    """Exercise large-data code paths on small inputs by disabling automatic broadcast joins and splitting hot keys."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_HOT_ROWS_SETTING: "2"})


@pytest.fixture
def despite_outages(monkeypatch):
    """Return a function that retries a job until it succeeds, injecting a failure after every file commit."""
    original_move_to = Location.move_to

    def move_and_fail(source, target):
        original_move_to(source, target)
        raise OSError("made-up outage")

    def run_with_retries(job):
        with monkeypatch.context() as patch:
            patch.setattr(Location, "move_to", move_and_fail)
            for failure_count in range(200):
                try:
                    result = job()
                except (OSError, StreamingQueryException) as error:
                    if "made-up outage" not in str(error):
                        raise
                else:
                    assert failure_count, "the job committed nothing"
                    return result
        pytest.fail("the job made no progress between outages")

    return run_with_retries
