"""Reconstruct the collection's current state and history from the dump and the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.operators.documents import parse_json_objects, typed_columns
from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.operators.ordered import MAX, MIN, SUM, Sequences
from reelbridge.operators.replay import final_documents, post_images
from reelbridge.schemas import IMDB_RATING, LEAD_ACTOR, NUM_LOC, PLOT, TITLE
from reelbridge.sources.files import write_json_lines
from reelbridge.sources.scratch import materialize
from reelbridge.sources.tables import Table
from reelbridge.sync.events import (
    IS_DELETE,
    IS_UPDATE,
    IS_WRITE,
    dump_to_replay_steps,
    filter_effective_events,
    events_to_replay_steps,
    filter_writes_and_deletes,
)


def current_documents(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the `doc_key` and `doc` of every document after applying all events."""
    return final_documents(
        union_by_name(dump_to_replay_steps(docs), events_to_replay_steps(events))
    )


def replay_collection(docs: DataFrame, events: DataFrame, output_dir: str) -> DataFrame:
    """Write the current documents to a new JSON Lines directory and return them."""
    current_docs = materialize(current_documents(docs, events))
    write_json_lines(current_docs, output_dir)
    return _with_summary_fields(current_docs, "doc_key")


def update_post_images(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Reconstruct the full post-image of each partial update, which the change feed does not include."""
    updated_keys = events.where(IS_UPDATE).select("doc_key").distinct()
    images = post_images(
        union_by_name(
            dump_to_replay_steps(docs, only=updated_keys),
            events_to_replay_steps(events),
        )
    )
    return _with_summary_fields(images, "seq", "doc_key")


def _with_summary_fields(docs: DataFrame, *key_columns: str) -> DataFrame:
    return parse_json_objects(docs, "doc").select(
        *key_columns, *typed_columns(TITLE, PLOT, IMDB_RATING, NUM_LOC), "doc"
    )


def movie_versions(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of title, lead actor and plot, with each version's sequence and time range."""
    state = F.struct("deleted", *typed_columns(TITLE, LEAD_ACTOR, PLOT)).alias("state")
    states = (
        filter_writes_and_deletes(events)
        .select("doc_key", "seq", "cluster_time", state)
        .distinct()
    )
    transitions = (
        Sequences.of(states, ["doc_key"], "seq")
        .running(MAX, {"previous": F.struct("seq", "state")}, inclusive=False)
        .where(~F.col("state").eqNullSafe(F.col("previous.state")))
        .running(SUM, {"version": (~F.col("state.deleted")).cast("int")})
        .running(
            MIN,
            {"next": F.struct("seq", "cluster_time")},
            inclusive=False,
            reverse=True,
        )
    )
    return transitions.rows.where("NOT state.deleted").selectExpr(
        "doc_key",
        "int(version) AS version",
        "state.title",
        "state.lead_actor",
        "state.plot",
        "seq AS from_seq",
        "next.seq AS to_seq",
        "cluster_time AS valid_from",
        "next.cluster_time AS valid_to",
    )


def store_history(events: DataFrame, history: Table) -> DataFrame:
    """Overwrite the history table with the output of `movie_versions`."""
    history.replace(movie_versions(events))
    return history.read()


def find_feed_anomalies(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Return events that are inconsistent with their document's history, which suggests lost events.

    The `anomaly` is `exists` for an insert of an existing document, `absent` for any other operation on a
    missing one, and `clock` for a commit time before that of an earlier event.
    """
    exists_after = (
        F.when(F.expr(IS_WRITE), True)
        .when(F.expr(IS_DELETE), False)
        .alias("exists_after")
    )
    distinct_events = (
        filter_effective_events(events)
        .select("seq", "doc_key", "operation_type", "cluster_time", exists_after)
        .distinct()
    )
    state = F.when(F.col("exists_after").isNotNull(), F.struct("seq", "exists_after"))
    histories = Sequences.of(distinct_events, ["doc_key"], "seq")
    with_prior_state = histories.running(
        MAX, {"state": state, "latest_time": F.col("cluster_time")}, inclusive=False
    ).rows
    dump_keys = dump_to_replay_steps(docs).select(
        "doc_key", F.lit(True).alias("dumped")
    )
    existed_before = F.coalesce("state.exists_after", "dumped", F.lit(False))
    is_insert = F.col("operation_type") == "insert"
    anomalies = F.array(
        F.when(is_insert & existed_before, "exists").when(
            ~is_insert & ~existed_before, "absent"
        ),
        F.when(F.col("cluster_time") < F.col("latest_time"), "clock"),
    )
    flagged_events = lookup_join(
        with_prior_state, dump_keys, "doc_key", "left"
    ).withColumn("anomaly", F.explode(anomalies))
    return flagged_events.where("anomaly IS NOT NULL").select(
        "seq", "anomaly", "doc_key", "operation_type", "cluster_time"
    )
