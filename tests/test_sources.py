"""Tests for tables, topics, file import/export and scratch storage."""

import os
import random
import time
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelbridge.schemas import CHANGE_EVENTS_SCHEMA
from reelbridge.sources.channels import Landing
from reelbridge.sources.files import export_csv, import_csv
from reelbridge.sources.scratch import materialize, new_scratch_path, short_lived
from reelbridge.sources.storage import Location, VersionLog
from reelbridge.sources.tables import MissingTableError, Table
from reelbridge.sources.versioned import MicroBatch, partition_by_day
from reelbridge.sources.workspace import DataFolder, Workspace
from reelbridge.streaming.runner import start_foreach_batch
from tests.support.compare import assert_same_rows, collect_tuples


def ids(df):
    return sorted(row.id for row in df.collect())


def failing_df(spark):
    return spark.range(10).where(
        F.assert_true(F.col("id") < 9, "made-up failure").isNull()
    )


def test_replace_can_read_from_target_table(spark, work):
    table = work.table("numbers")
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert ids(table.read()) == [10, 11, 12]


def test_failed_write_preserves_existing_rows(spark, work):
    table = work.table("numbers")
    versioned_table = work.versioned("numbers")
    table.replace(spark.range(3))
    versioned_table.ensure("id bigint", "id % 2", spark.range(3), key=["id"])
    for write in (
        table.replace,
        table.append,
        lambda df: versioned_table.upsert(df, spark.range(3)),
    ):
        with pytest.raises(PySparkException, match="made-up failure"):
            write(failing_df(spark))
    assert ids(table.read()) == ids(versioned_table.read()) == [0, 1, 2]


def test_append_idempotency_key_survives_overwrite(spark, work):
    table = work.table("numbers")
    spark.sql(f"CREATE TABLE {table.name} (id bigint) USING parquet")
    table.append(spark.range(2), once="first")
    table.replace(table.read())
    table.append(spark.range(2), once="first")
    table.append(spark.range(1), once="second")
    assert ids(table.read()) == [0, 0, 1]


def test_workspace_recovers_tables_missing_from_catalog(spark, work):
    table = work.table("numbers")
    table.create_if_absent(spark.range(5), "some numbers")
    table.replace(spark.range(2))
    table.append(spark.range(1))
    table.companion("rejects").append(spark.range(3), create=True)
    with pytest.raises(PySparkException):
        table.replace(failing_df(spark))
    # Simulate a process exit: dropping external tables removes their catalog entries but keeps the files.
    for name in (table.name, table.companion("rejects").name):
        spark.sql(f"DROP TABLE {name}")
    assert not work.table("numbers").exists()

    reopened_table = Workspace(spark, work.root, f"{work.database}_later").table(
        "numbers"
    )
    assert ids(reopened_table.read()) == [0, 0, 1]
    assert ids(reopened_table.companion("rejects").read()) == [0, 1, 2]
    assert spark.catalog.getTable(reopened_table.name).description == "some numbers"


def test_table_and_quarantine_are_written_together_and_recoverable(spark, work):
    table = work.table("numbers")
    quarantine = work.table("refused")
    int_table = work.table("narrow").ensure("id int")
    for target, limit in ((int_table, 2), (table, 2), (table, 5)):
        df = spark.range(4).selectExpr(
            "id", f"if(id >= {limit}, 'large', NULL) AS reason"
        )
        target.replace_and_quarantine(df, ["id"], quarantine, ["id", "reason"])
        assert (ids(target.read()), ids(quarantine.read())) == (
            [0, 1, 2, 3][:limit],
            [0, 1, 2, 3][limit:],
        )
    table.append(spark.range(1))
    reopened_workspace = Workspace(spark, work.root, f"{work.database}_later")
    assert sorted(collect_tuples(reopened_workspace.table("numbers").read())) == [
        (0,),
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert reopened_workspace.table("refused").read().isEmpty()


def test_append_does_not_create_missing_table_by_default(spark, work):
    with pytest.raises(MissingTableError):
        work.table("absent").append(spark.range(1))
    assert not work.table("absent").exists()


@pytest.mark.parametrize(
    "kind",
    [
        "json",
        "parquet PARTITIONED BY (day)",
        "parquet CLUSTERED BY (id) INTO 2 BUCKETS",
    ],
)
def test_writes_reject_unsupported_table_layouts(spark, work, kind):
    table = work.table("foreign")
    spark.sql(f"CREATE TABLE {table.name} (id bigint, day int) USING {kind}")
    for write in (table.append, table.replace):
        with pytest.raises(ValueError, match="plain Parquet"):
            write(spark.range(1).withColumn("day", F.lit(1)))


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError):
        Table(spark, "movies; DROP TABLE movies")


def test_workspace_path_supports_special_characters(spark, tmp_path):
    table = Workspace(spark, str(tmp_path / "it's a folder"), "awkward_path").table(
        "numbers"
    )
    for size in (1, 2):
        table.replace(spark.range(size))
    table.append(spark.range(1))
    assert ids(table.read()) == [0, 0, 1]


def test_merge_preserves_unaffected_partitions_and_earlier_snapshots(spark, work):
    table = work.versioned("numbers").ensure(
        "id bigint", "id % 3", spark.range(9), key=["id"]
    )
    snapshot_df = table.read()
    unaffected_folders = table.live_folders([0, 2])
    table.merge(
        spark.range(1, 8, 3),
        lambda existing_df, changes_df: existing_df.subtract(changes_df),
    )
    assert table.live_folders([0, 2]) == unaffected_folders
    assert ids(table.read()) == [0, 2, 3, 5, 6, 8]
    assert ids(snapshot_df) == ids(table.read(version=1)) == list(range(9))


@pytest.mark.parametrize("seeded", [10, 20_000])
def test_upserts_are_correct_across_partition_rewrites_and_compaction(
    spark, work, monkeypatch, seeded
):
    monkeypatch.setattr("reelbridge.sources.versioned.MAX_FOLDERS", 3)
    schema = "id bigint, turn int"
    rng = random.Random(seeded)
    expected = [(key, -1) for key in (None, *range(seeded))]
    table = work.versioned("numbers")
    table.ensure(
        schema, "pmod(hash(id), 2)", spark.createDataFrame(expected, schema), key=["id"]
    )
    for iteration in range(7):
        keys = rng.sample([None, *range(6)], 3)
        rows = [(key, iteration) for key in keys for _ in range(rng.randrange(3))]
        table.upsert(
            spark.createDataFrame(rows, schema),
            spark.createDataFrame(zip(keys), "id bigint"),
        )
        expected = [row for row in expected if row[0] not in keys] + rows
        assert_same_rows(collect_tuples(table.read()), expected)


def test_writer_expires_only_its_own_superseded_folders(spark, work):
    preexisting = (
        work.versioned("numbers")
        .ensure("id bigint", "id % 1", spark.range(1), key=["id"])
        .live_folders()
    )
    table, written = work.versioned("numbers"), set()
    for _ in range(3):
        table.upsert(spark.range(1), spark.range(1))
        written.update(table.live_folders())
    assert all(Location(spark, folder).exists() for folder in written)
    table.expire()
    remaining = {
        folder
        for folder in (*written, *preexisting)
        if Location(spark, folder).exists()
    }
    assert remaining == {*table.live_folders(), *preexisting} and written - remaining
    assert ids(table.read()) == [0]


def test_stream_ingests_backdated_file_after_restart(spark, work):
    landing_zone = work.landing("landing", "payload string")
    topic = work.topic("topic")
    for channel, write in (
        (landing_zone, landing_zone.deliver),
        (topic, topic.publish),
    ):
        received, checkpoint = [], new_scratch_path(spark)
        for age_days in (0, 0, 30):
            existing_files = set(Path(channel.path).iterdir()) if received else set()
            write(
                spark.range(1, numPartitions=1).selectExpr(f"'{age_days}' AS payload")
            )
            for file in set(Path(channel.path).iterdir()) - existing_files:
                os.utime(file, (time.time() - age_days * 86_400,) * 2)
            query = start_foreach_batch(
                channel.stream(),
                checkpoint,
                lambda df, _: received.extend(df.collect()),
            )
            query.awaitTermination()
        assert [row.payload for row in received] == ["0", "0", "30"]


def test_versioned_table_deduplicates_batches_per_stream(spark, work):
    table = work.versioned("numbers").ensure("id bigint", "id % 2")
    for batch in (
        MicroBatch("a", 0),
        MicroBatch("a", 1),
        MicroBatch("a", 1),
        MicroBatch("b", 0),
    ):
        table.write(spark.range(1), batch=batch)
    assert ids(table.read()) == [0, 0, 0]


def test_repeated_appends_trigger_compaction(spark, work, monkeypatch):
    monkeypatch.setattr("reelbridge.sources.versioned.MAX_FOLDERS", 3)
    table = work.versioned("numbers").ensure("id bigint", "id % 2", spark.range(2))
    for batch_id in range(5):
        table.write(spark.range(1), batch=MicroBatch("a", batch_id))
    assert len(table.live_folders([0])) == 2
    assert ids(table.read()) == [0] * 6 + [1]


def test_version_log_rejects_conflicting_commit(spark, work):
    first_writer, second_writer = (
        VersionLog(spark, work.folder("log")) for _ in range(2)
    )
    first_writer.commit(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit(1, {"by": "second"})
    assert second_writer.read(second_writer.latest()) == {"by": "first"}


def test_reads_single_day_partition(spark, work):
    timestamps = [
        datetime(1970, 1, 2, 23, 59, 59, 999_999, UTC),
        datetime(1970, 1, 3, tzinfo=UTC),
    ]
    df = spark.createDataFrame(zip(timestamps), "time timestamp")
    table = work.versioned("times").ensure(
        "time timestamp", partition_by_day("time"), df
    )
    assert collect_tuples(table.read([1])) == [(timestamps[0],)]


def test_topic_retains_messages_and_sets_publish_time_per_batch(spark, work):
    topic = work.topic("numbers")
    for payload in ("early", "late"):
        topic.publish(
            spark.range(4, numPartitions=2).select(F.lit(payload).alias("payload"))
        )
    batch_counts = collect_tuples(
        topic.read().groupBy("publish_time", "payload").count().orderBy("publish_time")
    )
    assert [row[1:] for row in batch_counts] == [("early", 4), ("late", 4)]


def test_multi_file_publish_recovers_from_outages(spark, work, despite_outages):
    messages = spark.range(40, numPartitions=40).selectExpr("string(id) AS payload")
    despite_outages(lambda: work.topic("numbers").publish(messages, once="all"))
    assert_same_rows(
        collect_tuples(work.topic("numbers").read().select("payload")),
        collect_tuples(messages),
    )


def test_landing_zone_supports_json_change_feed(spark, work, awkward):
    events = DataFolder(spark, awkward.folder).read("change_events")
    landing_zone = Landing(spark, work.folder("feed"), CHANGE_EVENTS_SCHEMA, "json")
    landing_zone.deliver(events)
    assert (
        events.drop("landed_at")
        .exceptAll(landing_zone.read().drop("landed_at"))
        .isEmpty()
    )


_EDGE_CASE_STRINGS = [
    None,
    "",
    '""',
    '"',
    " ",
    "\\N",
    "null",
    "#",
    "\r",
    "\n",
    "\r\n",
    "a\\",
    '\\"',
    "\ufeff",
    "\0",
]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.text('",\\\r\n\t #a\0\x85\u2028\U0001f3ac', max_size=6),
        min_size=100,
        max_size=100,
        unique=True,
    )
)
def test_csv_round_trip_is_lossless(spark, texts):
    rows = [
        (left, 0.1 + 0.2, right)
        for left in (*texts, *_EDGE_CASE_STRINGS)
        for right in (left, None, "")
    ]
    rows += [(None, None, None), ("", 1e-300, "x" * 50_000)]
    schema = "a string, b double, c string"
    folder = new_scratch_path(spark)
    export_csv(spark.createDataFrame(rows, schema), ["x", "y", "z"], folder)
    assert_same_rows(collect_tuples(import_csv(spark, folder, schema)), rows)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with short_lived():
        inner_df = materialize(outer_df)
    assert not any(Location(spark, file).exists() for file in inner_df.inputFiles())
    assert ids(outer_df) == [0, 1, 2]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
