"""Command-line interface for listing and running named queries, and for running sync and ML jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelbridge.plans.learning import (
    MODEL_NAME,
    train_from_documents,
    get_model_registry,
)
from reelbridge.plans.retraining import RetrainingPipeline
from reelbridge.plans.sync import (
    forward_sync,
    reverse_sync,
    round_trip_sync,
    running_sync,
)
from reelbridge.plans.two_way import TwoWaySync
from reelbridge.queries import AREAS, Query, get_all_queries, get_area_queries
from reelbridge.ratings.monitoring import monitor_model
from reelbridge.ratings.scoring import score_requests
from reelbridge.schemas import (
    CHANGE_EVENTS_SCHEMA,
    DUMP_RECORDS_SCHEMA,
    FILM_LOCATIONS_SCHEMA,
    PREDICT_REQUESTS_SCHEMA,
)
from reelbridge.session import build_session
from reelbridge.sources.channels import Landing
from reelbridge.sources.workspace import Workspace
from reelbridge.writeback.collection import Collection

_INPUT_HELP = {
    "dump": "folder of JSON Lines documents",
    "docs": "Parquet dump with doc_no and doc",
    "feed": "folder in which change events land as Parquet",
    "locations": "Parquet list of shooting locations",
    "requests": "Parquet log of prediction requests",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for area in AREAS:
            print(f"{area}:")
            for name, query in get_area_queries(area).items():
                print(f"  {name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig()
    logging.getLogger("reelbridge").setLevel(logging.INFO)
    result = options.job(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelbridge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default the launcher's"
    )
    common_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its first rows are shown",
    )

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help=_query.__doc__
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("parameters", nargs="*", metavar="parameter=value")
    query_parser.set_defaults(job=_query)

    jobs = {
        "forward-sync": (_forward_sync, "dump", "feed"),
        "reverse-sync": (_reverse_sync, "docs"),
        "round-trip": (_round_trip, "docs", "feed", "locations"),
        "two-way": (_two_way, "docs", "feed", "locations"),
        "learn": (_learn, "dump", "locations", "requests"),
        "score": (_score, "requests"),
        "monitor": (_monitor, "feed", "locations"),
        "retrain": (_retrain, "docs", "feed", "locations", "requests"),
    }
    for name, (job, *inputs) in jobs.items():
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=job.__doc__
        )
        job_parser.add_argument(
            "--workspace",
            required=True,
            help="shared folder for tables, topics and checkpoints",
        )
        job_parser.add_argument(
            "--database",
            required=True,
            help="catalog database for the workspace's tables",
        )
        for source in inputs:
            job_parser.add_argument(
                f"--{source}", required=True, help=_INPUT_HELP[source]
            )
        job_parser.set_defaults(job=job)
    for name in ("forward-sync", "two-way", "retrain"):
        subparsers.choices[name].add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    for name in ("score", "monitor"):
        subparsers.choices[name].add_argument(
            "--model", default=MODEL_NAME, help="name of a model in the workspace"
        )
    subparsers.choices["reverse-sync"].add_argument(
        "--insights", default="insights", help="table in the workspace"
    )
    return parser


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on a data directory."""
    query = get_all_queries()[options.name]
    return query(
        spark, options.data_dir, **_parse_query_parameters(query, options.parameters)
    )


def _parse_query_parameters(
    query: Query, assignments: Sequence[str]
) -> dict[str, object]:
    param_types = {
        p.name: p.annotation
        for p in inspect.signature(query).parameters.values()
        if p.default is not p.empty
    }
    raw_params = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := sorted(raw_params.keys() - param_types.keys()):
        raise SystemExit(
            f"{query.__name__} has no parameter {unknown[0]}; it takes: {', '.join(param_types) or 'none'}"
        )
    return {name: param_types[name](value) for name, value in raw_params.items()}


def _forward_sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a dump, then process the change feed once or continuously."""
    workspace = _workspace(spark, options)
    feed = Landing(spark, options.feed, CHANGE_EVENTS_SCHEMA)
    if not options.every:
        return forward_sync(options.dump, feed, workspace).read()
    with running_sync(options.dump, feed, workspace, options.every):
        spark.streams.awaitAnyTermination()
    return workspace.table("movies").read()


def _reverse_sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write an insights table back to the collection, which is initialised from the dump; every call republishes."""
    workspace = _workspace(spark, options)
    docs = spark.read.schema(DUMP_RECORDS_SCHEMA).parquet(options.docs)
    insights = workspace.table(options.insights)
    insights.require()
    collection = Collection.from_dump(docs, workspace.versioned("collection"))
    return reverse_sync(insights, collection, workspace, workspace.table("patch_log"))


def _round_trip(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a forward sync, store the insights and write them back."""
    workspace = _workspace(spark, options)
    feed = Landing(spark, options.feed, CHANGE_EVENTS_SCHEMA)
    locations = workspace.table("film_locations").attach(
        options.locations, FILM_LOCATIONS_SCHEMA
    )
    return round_trip_sync(
        spark.read.schema(DUMP_RECORDS_SCHEMA).parquet(options.docs),
        feed,
        locations,
        workspace,
    )


def _two_way(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run change data capture, insight updates and write-back together."""
    inputs = Landing(spark, options.feed, CHANGE_EVENTS_SCHEMA), Landing(
        spark, options.locations, FILM_LOCATIONS_SCHEMA
    )
    sync = TwoWaySync(
        spark.read.schema(DUMP_RECORDS_SCHEMA).parquet(options.docs),
        *inputs,
        _workspace(spark, options),
    )
    if options.every:
        with sync.running(options.every):
            spark.streams.awaitAnyTermination()
    else:
        sync.catch_up()
    return sync.status()


def _learn(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build features from a dump, train and save a rating model, and score prediction requests."""
    workspace = _workspace(spark, options)
    requests = spark.read.schema(PREDICT_REQUESTS_SCHEMA).parquet(options.requests)
    locations = workspace.table("film_locations").attach(
        options.locations, FILM_LOCATIONS_SCHEMA
    )
    return train_from_documents(options.dump, locations, requests, workspace)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score prediction requests with a saved model."""
    workspace = _workspace(spark, options)
    requests = spark.read.schema(PREDICT_REQUESTS_SCHEMA).parquet(options.requests)
    return score_requests(
        get_model_registry(workspace),
        options.model,
        requests,
        workspace.table("predictions"),
    )


def _monitor(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report a saved model's daily performance against the ratings in the change feed."""
    workspace = _workspace(spark, options)
    events = Landing(spark, options.feed, CHANGE_EVENTS_SCHEMA).read()
    locations = spark.read.schema(FILM_LOCATIONS_SCHEMA).parquet(options.locations)
    scores = workspace.table("feed_scores")
    monitor_model(
        get_model_registry(workspace), options.model, events, locations, scores
    )
    return scores.companion("daily").read().orderBy("event_day")


def _retrain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Retrain on the change feed while scoring requests with the current best model."""
    docs = spark.read.schema(DUMP_RECORDS_SCHEMA).parquet(options.docs)
    locations = spark.read.schema(FILM_LOCATIONS_SCHEMA).parquet(options.locations)
    pipeline = RetrainingPipeline(docs, locations, _workspace(spark, options))
    feed = Landing(spark, options.feed, CHANGE_EVENTS_SCHEMA)
    requests = Landing(spark, options.requests, PREDICT_REQUESTS_SCHEMA)
    if options.every:
        pipeline.start_training(feed, options.every)
        pipeline.start_scoring(requests, "1 second")
        spark.streams.awaitAnyTermination()
    else:
        pipeline.start_training(feed).awaitTermination()
        pipeline.start_scoring(requests).awaitTermination()
    return pipeline.answers.read()


def _workspace(spark: SparkSession, options: argparse.Namespace) -> Workspace:
    return Workspace(spark, options.workspace, options.database)
