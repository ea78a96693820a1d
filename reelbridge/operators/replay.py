"""Rebuild documents from a change log of full writes, deletes and partial updates.

Each step follows `STEPS_SCHEMA`. If `is_update` is false, it stores `body` as the document, or deletes the
document if `body` is null. If `is_update` is true, it sets the `assigned` paths to their values in `body`,
a JSON object, and then drops the `removed` paths. A null `seq` sorts first.

An update is superseded once later updates have repeated each of its actions on the same paths. Regardless
of history length, a document's state therefore depends only on its last full write and the latest update
per action and path, which a regular aggregation can find.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbridge.operators import json_trees
from reelbridge.operators.joins import union_by_name
from reelbridge.operators.ordered import Sequences
from reelbridge.session import shuffle_partitions
from reelbridge.sources.scratch import materialize

STEPS_SCHEMA = "doc_key string, seq bigint, is_update boolean, body string, assigned array<string>, removed array<string>"

_PAYLOAD_COLUMNS = ("seq", "is_update", "body", "removed")


def final_documents(steps: DataFrame) -> DataFrame:
    """Return the `doc_key` and `doc` of every document that exists after all steps. Duplicate steps are allowed."""
    steps = steps.withColumn("_slice", F.lit(0))
    updates = materialize(
        _latest_per_target(steps.where("is_update")).drop("target").distinct()
    )
    last_updates = updates.groupBy("doc_key").agg(F.max("seq").alias("last_update"))
    last_writes = (
        steps.where("NOT is_update")
        .groupBy("doc_key")
        .agg(F.max(F.struct(*_PAYLOAD_COLUMNS)).alias("step"))
    )
    base_docs = (
        last_writes.select("doc_key", "step.*")
        .join(last_updates, "doc_key", "left")
        .where("body IS NOT NULL")
    )
    needs_replay = F.expr(
        "last_update IS NOT NULL AND (seq IS NULL OR seq < last_update)"
    )
    replay_input = union_by_name(
        base_docs.where(needs_replay).withColumns(
            {"_slice": F.lit(0), "emit": F.lit(False)}
        ),
        updates.join(last_updates, "doc_key").withColumn(
            "emit", F.expr("seq = last_update")
        ),
    )
    # Most documents end with a full write. They are shuffled once and never leave the JVM.
    return union_by_name(
        base_docs.where(~needs_replay).selectExpr("doc_key", "body AS doc"),
        _replay_steps(replay_input).drop("seq"),
    )


def essential_steps(steps: DataFrame) -> DataFrame:
    """Compact the log by dropping steps that cannot affect a document's final state, regardless of future steps."""
    latest = _latest_per_target(
        steps.withColumn("_slice", F.lit(0)), (*_PAYLOAD_COLUMNS, "assigned")
    )
    return latest.select(*steps.columns).distinct()


def post_images(steps: DataFrame) -> DataFrame:
    """Return `doc_key`, `seq` and the post-image `doc` for each update of an existing document."""
    positioned = steps.distinct().withColumn(
        "position", F.ifnull("seq", F.lit(-(2**63)))
    )
    sequences = Sequences.of(positioned, ["doc_key"], "position")
    replay_input = sequences.sliced.withColumn("emit", F.col("is_update"))
    if sequences.has_hot_keys:
        replay_input = union_by_name(
            replay_input,
            _slice_seed_steps(sequences.sliced).withColumn("emit", F.lit(False)),
        )
    return _replay_steps(replay_input)


def _latest_per_target(
    steps: DataFrame, payload_cols: tuple[str, ...] = _PAYLOAD_COLUMNS
) -> DataFrame:
    """For each document slice, keep the latest full write and the latest update per action and path."""
    actions = [
        F.transform(
            F.ifnull(paths_col, F.array()), lambda path: F.concat(F.lit(prefix), path)
        )
        for prefix, paths_col in (("+", "assigned"), ("-", "removed"))
    ]
    targets = F.when(F.col("is_update"), F.concat(*actions)).otherwise(
        F.array(F.lit(""))
    )
    exploded = steps.select(
        "doc_key", "_slice", F.explode(targets).alias("target"), *payload_cols
    )
    latest = exploded.groupBy("doc_key", "_slice", "target").agg(
        F.max(F.struct(*payload_cols)).alias("step")
    )
    return latest.select("doc_key", "_slice", "target", "step.*")


def _slice_seed_steps(sliced_steps: DataFrame) -> DataFrame:
    """Replicate into each slice of a hot document the few earlier steps needed to rebuild its initial state."""
    last_slices = (
        sliced_steps.where("_slice > 0")
        .groupBy("doc_key")
        .agg(F.max("_slice").alias("last_slice"))
    )
    # Safe to broadcast: only hot documents have a `_slice` above 0, and there are fewer of them than slices.
    last_slices = F.broadcast(last_slices)
    latest = _latest_per_target(
        sliced_steps.join(last_slices, "doc_key", "left_semi")
    ).join(last_slices, "doc_key")
    superseded_in = F.lead("_slice").over(
        Window.partitionBy("doc_key", "target").orderBy("_slice")
    )
    slice_ranges = latest.withColumn(
        "until", F.coalesce(superseded_in, "last_slice")
    ).where("_slice < until")
    return slice_ranges.withColumn(
        "_slice", F.explode(F.sequence(F.col("_slice") + 1, "until"))
    )


def _replay_steps(steps: DataFrame) -> DataFrame:
    # Fix the partition count: steps are small but expensive to replay, and AQE would coalesce partitions by size.
    num_partitions = shuffle_partitions(steps.sparkSession)
    partitioned = steps.select(
        "doc_key", "_slice", *_PAYLOAD_COLUMNS, "emit"
    ).repartition(num_partitions, "doc_key", "_slice")
    sorted_steps = partitioned.sortWithinPartitions("doc_key", "_slice", "seq", "emit")
    return sorted_steps.mapInArrow(
        json_trees.fold_steps, "doc_key string, seq bigint, doc string"
    )
