"""Two-way sync: change data capture, insight maintenance and write-back as three concurrent streams.

    feed --capture--> collection, movie changes --upkeep--> insights, topic --write-back--> collection

Like any document store, the collection emits change events for write-back updates, and the capture stream reads
them along with the feed. To prevent a feedback loop, it drops updates that only set `numLoc`. Any other change
rebuilds its document and propagates through all three streams. The write-back never removes a count, so a document
that arrives with `numLoc` for a title without shoots stays out of sync, which `status` reports.
"""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbridge.operators.documents import (
    parse_json_objects,
    parse_payload,
    set_field,
    typed_columns,
)
from reelbridge.operators.joins import lookup_join, union_by_name
from reelbridge.schemas import (
    CHANGE_EVENTS_SCHEMA,
    INSIGHT_COLUMNS,
    INSIGHT_MOVIE_ID,
    NUM_LOC,
    PLOT,
    TITLE,
)
from reelbridge.sources.channels import Landing
from reelbridge.sources.scratch import materialize
from reelbridge.sources.versioned import MicroBatch, partition_by_hash
from reelbridge.sources.workspace import Workspace
from reelbridge.streaming.change_log import ChangeLog
from reelbridge.streaming.insights import COUNTS_SCHEMA, INSIGHTS_SCHEMA, add_counts
from reelbridge.streaming.runner import drain, start_foreach_batch
from reelbridge.sync.events import drop_writeback_echoes
from reelbridge.writeback.messages import encode_insights

_DOCUMENTS_SCHEMA = "doc_key string, title string, doc string, written double"
_MOVIE_CHANGES_SCHEMA = (
    "movie_id string, revision bigint, deleted boolean, title string, plot string"
)


class TwoWaySync:
    """Manage the three streams and their tables. A new instance on the same workspace resumes from checkpoints."""

    def __init__(
        self, docs: DataFrame, feed: Landing, locations: Landing, workspace: Workspace
    ):
        spark = workspace.spark
        self._feed = feed
        self._locations = locations
        self._workspace = workspace
        self._log = ChangeLog.from_dump(docs, workspace.versioned("change_log"))
        self._movie_changes = workspace.landing("movie_changes", _MOVIE_CHANGES_SCHEMA)
        by_title = partition_by_hash(spark, "title")
        self._counts = workspace.versioned("shoot_counts").ensure(
            COUNTS_SCHEMA, by_title, key=["title"]
        )
        # The collection allows only one writer at a time, so serialize capture and write-back access.
        self._collection_lock = threading.Lock()
        self.topic = workspace.topic("insights")
        self.insights = workspace.versioned("insights").ensure(
            INSIGHTS_SCHEMA, by_title, key=["title", "movie_id"]
        )
        self.echoes = workspace.landing("echoes", CHANGE_EVENTS_SCHEMA)

        snapshot = _extract_title_and_plot(self._log.dumped())
        initial_docs = snapshot.selectExpr(
            "doc_key", "title", "doc", "double(NULL) AS written"
        )
        self.collection = workspace.versioned("documents")
        self.collection.ensure(
            _DOCUMENTS_SCHEMA,
            partition_by_hash(spark, "doc_key"),
            initial_docs,
            key=["doc_key"],
        )
        self._movie_changes.deliver(
            _as_movie_changes(snapshot, revision=-1), once="dump"
        )

    @contextmanager
    def running(
        self, trigger_interval: str = "1 minute"
    ) -> Iterator[list[StreamingQuery]]:
        """Start the streams, yield their queries in upstream-to-downstream order, and stop them on exit."""
        updates = union_by_name(
            self._movie_changes.stream(), self._locations.stream().select("title")
        )
        stages = (
            (
                "capture",
                drop_writeback_echoes(
                    union_by_name(self._feed.stream(), self.echoes.stream())
                ),
                self._capture,
            ),
            ("upkeep", updates, self._keep_insights),
            ("write_back", self.topic.stream(), self._write_back),
        )
        with ExitStack() as stack:
            queries = []
            for name, stream, handler in stages:
                queries.append(
                    start_foreach_batch(
                        stream,
                        self._workspace.checkpoint(name),
                        handler,
                        trigger_interval,
                    )
                )
                stack.callback(queries[-1].stop)
            yield queries

    def catch_up(self) -> None:
        """Run all three streams until the available input and the resulting write-back echoes are processed."""
        with self.running("100 milliseconds") as queries:
            drain(*queries, *queries)

    def status(self) -> DataFrame:
        """Return each document's `numLoc`, the warehouse's value, and whether the two records are in sync."""
        documents = parse_json_objects(self.collection.read(), "doc").select(
            "doc_key", "title", *typed_columns(PLOT, NUM_LOC), "doc"
        )
        insights = self.insights.read().selectExpr(
            "movie_id AS doc_key", "struct(title, plot, numLoc) AS insight"
        )
        in_sync = """doc IS NOT NULL AND insight IS NOT NULL AND title <=> insight.title AND plot <=> insight.plot
                     AND numLoc <=> insight.numLoc AS in_sync"""
        return documents.join(insights, "doc_key", "full").selectExpr(
            "doc_key",
            "title",
            "numLoc",
            "insight.numLoc AS warehouse_numloc",
            in_sync,
            "doc",
        )

    def _capture(self, events: DataFrame, batch: MicroBatch) -> None:
        def merge_documents(existing: DataFrame, changes: DataFrame) -> DataFrame:
            # Preserve a rebuilt document's written-back count unless its title has changed.
            rebuilt_docs = changes.where("doc IS NOT NULL").join(
                existing.drop("doc"), ["doc_key", "title"], "left"
            )
            return set_field(rebuilt_docs, "numLoc", F.col("written")).select(
                *existing.columns
            )

        # Even an empty file would trigger a downstream micro-batch, causing an infinite loop.
        if events.isEmpty():
            return
        changed_docs = _extract_title_and_plot(self._log.record(events, batch))
        # Insights are keyed by title, so a renamed movie also needs a tombstone for its old title.
        previous_titles = self.collection.matching(changed_docs, ["doc_key"]).select(
            "doc_key", "title"
        )
        tombstones = previous_titles.subtract(
            changed_docs.select(*previous_titles.columns)
        )
        movie_changes = _as_movie_changes(
            union_by_name(changed_docs, tombstones), batch.number
        )
        self._movie_changes.deliver(_rebalance_for_write(movie_changes), batch.token)
        with self._collection_lock:
            self.collection.merge(changed_docs, merge_documents, batch)

    def _keep_insights(self, updates: DataFrame, batch: MicroBatch) -> None:
        update_counts = materialize(updates.groupBy(*updates.columns).count())
        new_shoots = update_counts.where("movie_id IS NULL").selectExpr(
            "title", "count AS numLoc"
        )
        changes = update_counts.where("movie_id IS NOT NULL")
        if not new_shoots.isEmpty():
            add_counts(self._counts, new_shoots, batch)
            stale_insights = self.insights.matching(new_shoots, ["title"])
            changes = union_by_name(
                changes,
                stale_insights.selectExpr(
                    "movie_id", "false AS deleted", "title", "plot"
                ),
            )
        latest_revision = F.max(F.struct("revision", "deleted", "plot")).alias("movie")
        movies = (
            changes.groupBy("title", "movie_id")
            .agg(latest_revision)
            .select("title", "movie_id", "movie.*")
        )
        counts = self._counts.read(self._counts.partitions_of(update_counts))
        movies_with_counts = materialize(lookup_join(movies, counts, "title", "left"))
        upserts = movies_with_counts.where("NOT deleted").select(*INSIGHT_COLUMNS)
        self.topic.publish(
            _rebalance_for_write(encode_insights(upserts.where("numLoc IS NOT NULL"))),
            batch.token,
        )
        self.insights.upsert(upserts, movies_with_counts, batch)

    def _write_back(self, messages: DataFrame, batch: MicroBatch) -> None:
        payloads = parse_payload(messages).select(
            *typed_columns(INSIGHT_MOVIE_ID, TITLE, NUM_LOC)
        )
        # Shoots are append-only, so a title's maximum count is also its latest.
        latest_counts = payloads.groupBy(
            F.col("movie_id").alias("doc_key"), "title"
        ).agg(F.max("numLoc").alias("offer"))
        latest_counts = materialize(latest_counts)
        with self._collection_lock:
            matched = self.collection.matching(latest_counts, ["doc_key"]).join(
                latest_counts, ["doc_key", "title"]
            )
            updates = matched.where("written IS NULL OR offer > written").withColumn(
                "written", F.col("offer")
            )
            patched_docs = materialize(
                set_field(updates, "numLoc", F.col("written")).drop("offer")
            )
            self.echoes.deliver(
                _rebalance_for_write(_as_update_events(patched_docs)), batch.token
            )
            self.collection.upsert(patched_docs, patched_docs, batch)


def _rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance to avoid small files: the downstream query lists all files on every trigger and tracks each one."""
    return df.hint("rebalance")


def _extract_title_and_plot(docs: DataFrame) -> DataFrame:
    return parse_json_objects(docs, "doc").select(
        "doc_key", *typed_columns(TITLE, PLOT), "doc"
    )


def _as_update_events(patched_docs: DataFrame) -> DataFrame:
    description = "named_struct('updated_fields', to_json(named_struct('numLoc', written))) AS update_description"
    return patched_docs.selectExpr(
        "'update' AS operation_type", "doc_key", "now() AS cluster_time", description
    )


def _as_movie_changes(docs: DataFrame, revision: int) -> DataFrame:
    return docs.selectExpr(
        "doc_key AS movie_id",
        f"{revision}L AS revision",
        "doc IS NULL AS deleted",
        "title",
        "plot",
    )
