"""A persistent log of replay steps that streams use to rebuild the current state of changed documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelbridge.operators.joins import bloom_prefilter
from reelbridge.operators.replay import STEPS_SCHEMA, essential_steps, final_documents
from reelbridge.sources.scratch import cached, materialize
from reelbridge.sources.versioned import MicroBatch, VersionedTable, partition_by_hash
from reelbridge.sync.events import dump_to_replay_steps, events_to_replay_steps


@dataclass(frozen=True)
class ChangeLog:
    """A compacted log of replay steps from the dump and subsequent events, bucketed by document.

    Documents are rebuilt from the log rather than updated in place, so late events are applied in sequence
    order. A bucket that has doubled in size is compacted to each document's last full write and last
    update per path, so the log grows with the size of the collection, not the length of its history.
    """

    table: VersionedTable

    @classmethod
    def from_dump(cls, docs: DataFrame, table: VersionedTable) -> "ChangeLog":
        """Open the log, initializing it from the dump if it does not exist yet."""
        return cls(
            table.ensure(
                STEPS_SCHEMA,
                partition_by_hash(table.spark, "doc_key"),
                dump_to_replay_steps(docs),
            )
        )

    def dumped(self) -> DataFrame:
        """Return `doc_key` and `doc` from the initial dump; only valid before any event is recorded."""
        return (
            self.table.read().where("seq IS NULL").selectExpr("doc_key", "body AS doc")
        )

    def record(self, events: DataFrame, batch: MicroBatch) -> DataFrame:
        """Append the events and return each affected `doc_key` with its current `doc`, null if there is none."""
        with cached(events_to_replay_steps(events)) as steps:
            self.table.write(steps, batch, condense=essential_steps)
            keys = materialize(steps.select("doc_key").distinct())
        history = bloom_prefilter(
            self.table.read(self.table.partitions_of(keys)), keys, "doc_key"
        )
        return materialize(keys.join(final_documents(history), "doc_key", "left"))
