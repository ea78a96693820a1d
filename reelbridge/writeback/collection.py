"""The stored document collection that write-backs update."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbridge.functions import json_values as J
from reelbridge.insights.counts import shoot_counts
from reelbridge.operators.documents import (
    filter_exists,
    parse_json_objects,
    patch_documents,
    set_field,
    typed_columns,
    value_at,
)
from reelbridge.operators.joins import lookup_join
from reelbridge.schemas import NUM_LOC, TITLE
from reelbridge.sources.scratch import materialize
from reelbridge.sources.versioned import MicroBatch, VersionedTable, partition_by_hash

_PATCH_TYPE = "struct<publish_time: timestamp, numLoc: double>"
_SCHEMA = f"doc_no bigint, title string, has_count boolean, numLoc double, doc string, patch {_PATCH_TYPE}"


@dataclass(frozen=True)
class Collection:
    """Numbered documents, keyed by title so that a write-back rewrites only the documents it targets.

    Alongside the raw JSON, each row stores the last applied `patch`, which an incoming patch must supersede, and
    `numLoc`, so that counts can be checked without parsing JSON.
    """

    table: VersionedTable

    @classmethod
    def from_dump(cls, docs: DataFrame, table: VersionedTable) -> "Collection":
        """Open the collection, initializing it from `doc_no` and `doc` rows if it does not exist yet."""
        has_count = value_at("numLoc").isNotNull().alias("has_count")
        null_patch = F.lit(None).cast(_PATCH_TYPE).alias("patch")
        initial_rows = parse_json_objects(docs, "doc").select(
            "doc_no", *typed_columns(TITLE, NUM_LOC), has_count, "doc", null_patch
        )
        return cls(
            table.ensure(
                _SCHEMA,
                partition_by_hash(table.spark, "title"),
                initial_rows,
                key=["title"],
            )
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return each document's `doc_no`, `title`, `doc`, `numLoc` and `patched` flag."""
        return _select_public_columns(self.table.read(version=version))

    def having(self, path: str) -> DataFrame:
        """Return the rows of `read` whose document contains `path`, even if its value is null."""
        return filter_exists(parse_json_objects(self.read(), "doc"), path).drop(
            "parsed"
        )

    def counted(self) -> DataFrame:
        """Return the same rows as `having("numLoc")`, using predicate pushdown on the stored `has_count` flag."""
        return _select_public_columns(self.table.read().where("has_count"))

    def apply_patches(
        self, patches: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Set `numLoc` from one `patch` per `title`, skipping duplicate and superseded patches."""

        def merge_patches(docs: DataFrame, incoming_patches: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                docs,
                incoming_patches.selectExpr("title", "patch AS offer"),
                "title",
                "left",
            )
            new_count = F.expr("if(patch IS NULL OR offer > patch, offer.numLoc, NULL)")
            column_updates = {
                "has_count": F.col("has_count") | new_count.isNotNull(),
                "numLoc": F.coalesce(new_count, "numLoc"),
                "patch": F.greatest("patch", "offer"),
            }
            return (
                set_field(joined_df, "numLoc", new_count)
                .withColumns(column_updates)
                .drop("offer")
            )

        self.table.merge(patches, merge_patches, batch)

    def set_by_title(self, values: DataFrame, field_name: str) -> None:
        """Set `field_name` on every document with a matching title. `values` must have one row per `title`."""
        if field_name in ("title", "numLoc"):
            raise ValueError(
                f"{field_name} is also stored beside the text, and cannot be set like other fields"
            )
        self.table.merge(
            values,
            lambda docs, patches: patch_documents(docs, patches, ["title"], field_name),
        )

    def align_counts(self, locations: DataFrame) -> DataFrame:
        """Reconcile `numLoc` with each title's location count, unsetting it if there is none, and return the changes."""
        current_counts = self.table.read().selectExpr(
            "doc_no", "title", "has_count", "numLoc AS old_numloc"
        )
        action = """CASE WHEN numLoc IS NULL THEN if(has_count, 'unset', NULL)
                         WHEN NOT numLoc <=> old_numloc THEN 'set' END AS action"""
        joined_df = lookup_join(
            current_counts, shoot_counts(locations), "title", "left"
        )
        changes = joined_df.selectExpr(
            "doc_no", "title", action, "old_numloc", "double(numLoc) AS numLoc"
        )
        changes = materialize(changes.where("action IS NOT NULL"))
        self.table.merge(changes, _with_changes)
        return changes


def _select_public_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "doc_no", "title", "numLoc", "patch IS NOT NULL AS patched", "doc"
    )


def _with_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    action = F.col("action")
    parsed_doc = F.col("parsed")
    raw_doc = F.col("doc")
    joined_df = docs.join(
        changes.selectExpr("doc_no", "action", "numLoc AS wanted"), "doc_no", "left"
    )
    updated_doc = (
        F.when(
            action == "set",
            J.with_member(parsed_doc, raw_doc, "numLoc", F.col("wanted")),
        )
        .when(action == "unset", J.without_member(raw_doc, "numLoc"))
        .otherwise(raw_doc)
    )
    column_updates = {
        "doc": updated_doc,
        "has_count": F.coalesce(action == "set", "has_count"),
        "numLoc": F.expr("if(action IS NULL, numLoc, wanted)"),
    }
    return (
        parse_json_objects(joined_df, F.when(action.isNotNull(), raw_doc))
        .withColumns(column_updates)
        .select(*docs.columns)
    )
