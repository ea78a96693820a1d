"""Tests for job side effects (quarantined records, tables and output files) and execution plans."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbridge.features import table as feature_jobs
from reelbridge.features.credits import rating_correlations
from reelbridge.features.nesting import write_nested_features
from reelbridge.features.view import VIEW_DATASETS, define_view
from reelbridge.insights import counts
from reelbridge.plans import sync as runbooks
from reelbridge.plans.two_way import TwoWaySync
from reelbridge.queries import get_all_queries
from reelbridge.schemas import (
    CHANGE_EVENTS_SCHEMA,
    DATASETS,
    DUMP_RECORDS_SCHEMA,
    FEATURES_SCHEMA,
    MOVIES_SCHEMA,
    STORED_INSIGHTS_SCHEMA,
    TITLE,
)
from reelbridge.sources.channels import Landing
from reelbridge.sources.files import read_json_lines
from reelbridge.sources.storage import Location
from reelbridge.sources.tables import MissingTableError
from reelbridge.sources.versioned import RETENTION_SETTING, MicroBatch
from reelbridge.sources.workspace import DataFolder
from reelbridge.streaming.change_log import ChangeLog
from reelbridge.streaming.forward import ingest_changes
from reelbridge.sync import audits, history, load, profiles
from reelbridge.writeback.collection import Collection
from reelbridge.writeback.messages import publish_insights
from tests.support.compare import (
    assert_same_rows,
    canonicalize_json,
    get_executed_plan,
    count_final_shuffle_input_rows,
    collect_tuples,
)
from tests.support.strict_json import load as load_object
from tests.support.traffic import traffic
from tests.support.verify import verify


@pytest.fixture
def folder(spark, awkward):
    return DataFolder(spark, awkward.folder)


def size(table):
    return table.read().count()


def test_initial_load_is_idempotent(folder, work, awkward):
    dump = folder.dump(work)
    movies_table = work.table("movies")
    for _ in range(2):
        verify("initial_load", load.initial_load(dump, movies_table), awkward)
        assert size(movies_table) + size(
            movies_table.companion("snapshot_rejects")
        ) == len(awkward.movie_docs)


def test_ingest_requires_target_table_and_loads_or_rejects_every_message(
    folder, work, awkward
):
    messages = folder.landing("movie_messages")
    movies_table = work.table("movies")
    with pytest.raises(MissingTableError):
        ingest_changes(messages, movies_table, work.checkpoint("ingest"))
    ingest_changes(
        messages, movies_table.ensure(MOVIES_SCHEMA), work.checkpoint("ingest")
    ).awaitTermination()
    assert size(movies_table) + size(movies_table.companion("message_rejects")) == len(
        awkward.movie_messages
    )


def test_check_arrival_fails_when_only_latest_movie_is_missing(spark, folder, work):
    movies = runbooks.forward_sync(
        folder.read("movie_docs"), folder.landing("change_events"), work
    )
    latest_movie = {
        "_id": {"$oid": "0" * 24},
        "title": "Newest",
        "plot": "",
        "year": 2025,
        "cast": ["Ann"],
    }
    work.topic("movies").publish(
        spark.createDataFrame([(json.dumps(latest_movie),)], "payload string")
    )
    with pytest.raises(runbooks.SyncCheckError, match="Newest"):
        runbooks.check_arrival(work.topic("movies"), movies)


def test_typed_scan_and_csv_import_load_or_reject_every_record(folder, work, awkward):
    docs_table = work.table("documents")
    features_table = work.table("features")
    load.scan_typed(folder.read("movie_docs"), [TITLE], docs_table)
    feature_jobs.import_csv_records(folder.read("export_records"), features_table)
    assert size(docs_table) + size(docs_table.companion("rejects")) == len(
        awkward.movie_docs
    )
    assert size(features_table) + size(features_table.companion("rejects")) == len(
        awkward.export_records
    )
    reasons = {
        row.reason for row in features_table.companion("rejects").read().collect()
    }
    assert reasons == {"header", "quotes", "field_count", "year", "imdb_rating"}


def test_publish_insights_accounts_for_every_row_and_preserves_key_order(
    folder, work, awkward
):
    rejects_table = work.table("rejects")
    messages = publish_insights(
        folder.attach("stored_insights", work), work.topic("insights"), rejects_table
    ).collect()
    assert len(messages) + size(rejects_table) == len(awkward.stored_insights)
    assert {tuple(json.loads(row.message)) for row in messages} == {
        ("movie_id", "title", "numLoc", "plot")
    }


def test_ranking_sql_variants_match_and_sort_descending(spark, folder, work, awkward):
    tables = folder.attach("warehouse_movies", work), folder.attach(
        "film_locations", work
    )
    for named_subqueries in (True, False):
        ranking_df = spark.sql(counts.ranked_insights_sql(*tables, named_subqueries))
        verify("location_insights", ranking_df, awkward)
        location_counts = [row.numLoc for row in ranking_df.collect()]
        assert location_counts == sorted(location_counts, reverse=True)


def test_store_insights_sets_description_and_does_not_rebuild_table(
    spark, folder, work
):
    movies_table = folder.copy("warehouse_movies", work)
    locations_table = folder.attach("film_locations", work)
    initial_rows = collect_tuples(
        counts.store_insights(movies_table, locations_table, work.table("insights"))
    )
    movies_table.replace(movies_table.read().limit(1))
    assert_same_rows(
        collect_tuples(
            counts.store_insights(movies_table, locations_table, work.table("insights"))
        ),
        initial_rows,
    )
    assert (
        spark.catalog.getTable(work.table("insights").name).description
        == counts.DESCRIPTION
    )


def test_refresh_insights_is_idempotent(folder, work):
    movies_df = folder.read("warehouse_movies")
    locations_df = folder.read("film_locations")
    target_table = folder.copy("stored_insights", work)
    counts.refresh_insights(movies_df, locations_df, target_table)
    rerun_df = counts.refresh_insights(movies_df, locations_df, target_table)
    assert collect_tuples(rerun_df.groupBy("action").count()) == [
        ("keep", size(target_table))
    ]
    assert (
        target_table.read()
        .drop("numloc")
        .subtract(movies_df.select("movie_id", "title", "plot"))
        .isEmpty()
    )


def test_compaction_removes_duplicate_rows(folder, work):
    movies_table = folder.copy("warehouse_movies", work)
    audits.compact(movies_table)
    assert_same_rows(
        collect_tuples(movies_table.read()),
        collect_tuples(folder.read("warehouse_movies").distinct()),
    )


def test_align_counts_is_idempotent_and_preserves_other_fields(folder, work, awkward):
    def drop_count_field(text):
        doc = load_object(text)
        return (
            text
            if doc is None
            else canonicalize_json(
                {key: value for key, value in doc.items() if key != "numLoc"}
            )
        )

    collection = Collection.from_dump(
        folder.read("movie_docs"), work.versioned("collection")
    )
    assert not collection.align_counts(folder.read("film_locations")).isEmpty()
    assert collection.align_counts(folder.read("film_locations")).isEmpty()
    assert_same_rows(
        collect_tuples(collection.counted()),
        collect_tuples(collection.having("numLoc")),
    )
    assert all(
        row.numLoc == load_object(row.doc)["numLoc"]
        for row in collection.counted().collect()
    )
    actual_docs = {
        row.doc_no: drop_count_field(row.doc) for row in collection.read().collect()
    }
    assert actual_docs == {
        row.doc_no: drop_count_field(row.doc) for row in awkward.movie_docs
    }


def test_reverse_sync_writes_count_as_double_and_can_decrease_it(spark, work):
    docs_df = spark.createDataFrame(
        [(1, '{"title": "A", "year": 1999.0} ')], DUMP_RECORDS_SCHEMA
    )
    collection = Collection.from_dump(docs_df, work.versioned("collection"))
    insights_table = work.table("insights")
    insights_table.replace(
        spark.createDataFrame(
            [("id", "A", 5, None), ("id", "A", 9, None)], STORED_INSIGHTS_SCHEMA
        )
    )
    patched_row = runbooks.reverse_sync(insights_table, collection, work).first()
    assert patched_row.doc == '{"title": "A", "year": 1999.0,"numLoc":9.0}'
    insights_table.replace(insights_table.read().where("numloc = 5"))
    assert (
        '"numLoc":5.0'
        in runbooks.reverse_sync(insights_table, collection, work).first().doc
    )


def test_apply_patches_writes_only_affected_documents(spark, work):
    docs_df = spark.range(10_000).selectExpr(
        "id AS doc_no", "to_json(named_struct('title', string(id))) AS doc"
    )
    collection = Collection.from_dump(docs_df, work.versioned("collection"))
    for count in (1, 2):
        folders_before = set(collection.table.live_folders())
        patch_expr = f"named_struct('publish_time', now(), 'numLoc', {count}D) AS patch"
        collection.apply_patches(
            spark.range(30).selectExpr("string(id) AS title", patch_expr)
        )
        written_df = spark.read.parquet(
            *set(collection.table.live_folders()) - folders_before,
            recursiveFileLookup=True,
        )
        assert (written_df.where("doc IS NOT NULL").count(), written_df.count()) == (
            30,
            60,
        )
        assert dict(collect_tuples(collection.read().groupBy("numLoc").count())) == {
            count: 30,
            None: 9970,
        }


def test_change_log_size_is_bounded_under_repeated_updates(spark, work, configure):
    configure({RETENTION_SETTING: "0", "spark.sql.shuffle.partitions": "1"})
    docs_df = spark.range(50).selectExpr(
        "id AS doc_no", "to_json(named_struct('_id', string(id))) AS doc"
    )
    change_log = ChangeLog.from_dump(docs_df, work.versioned("log"))
    sizes = []
    for batch_id in range(20):
        update_expr = f"""named_struct('updated_fields', '{{"turn": {batch_id}}}') AS update_description"""
        event_exprs = (
            f"{50 * batch_id} + id AS seq",
            "'update' AS operation_type",
            "string(id) AS doc_key",
            update_expr,
        )
        events_df = (
            spark.range(50, numPartitions=1)
            .selectExpr(*event_exprs)
            .to(StructType.fromDDL(CHANGE_EVENTS_SCHEMA))
        )
        current_df = change_log.record(events_df, MicroBatch("feed", batch_id))
        sizes.append(
            (
                change_log.table.read().count(),
                Location(spark, f"{change_log.table.folder}/data").size(),
            )
        )
    assert {json.loads(row.doc)["turn"] for row in current_df.collect()} == {19}
    for metric_values in zip(*sizes):
        assert max(metric_values[10:]) <= 1.1 * max(metric_values[:5])


def test_two_way_sync_reports_drift_and_handles_title_rename(spark, work):
    docs = [
        (1, '{"_id": "a", "title": "A"}'),
        (2, '{"_id": "b", "title": "B", "numLoc": 7}'),
    ]
    feed = work.landing("feed", CHANGE_EVENTS_SCHEMA)
    locations_feed = work.landing("shoots", "title string")
    locations_feed.deliver(spark.createDataFrame([("A",), ("A",)], "title string"))
    sync = TwoWaySync(
        spark.createDataFrame(docs, DUMP_RECORDS_SCHEMA), feed, locations_feed, work
    )
    sync.catch_up()
    assert sorted(collect_tuples(sync.status().drop("doc"))) == [
        ("a", "A", 2, 2, True),
        ("b", "B", 7, None, False),
    ]
    rename_expr = (
        """named_struct('updated_fields', '{"title": "A"}') AS update_description"""
    )
    feed.deliver(
        spark.range(1).selectExpr(
            "id AS seq", "'update' AS operation_type", "'b' AS doc_key", rename_expr
        )
    )
    sync.catch_up()
    assert sorted(collect_tuples(sync.status().drop("doc"))) == [
        ("a", "A", 2, 2, True),
        ("b", "A", 2, 2, True),
    ]
    assert sync.echoes.read().count() == sync.topic.read().count() == 2


def test_nested_documents_explode_back_to_source_rows(spark, folder, work):
    features_df = feature_jobs.explode_features(folder.read("movie_docs"))
    nested_df = write_nested_features(features_df, work.folder("nested"))
    assert read_json_lines(spark, work.folder("nested")).count() == nested_df.count()
    assert features_df.subtract(
        feature_jobs.explode_features(read_json_lines(spark, work.folder("nested")))
    ).isEmpty()
    assert (
        feature_jobs.explode_features(nested_df.where("complete").select("doc"))
        .subtract(features_df)
        .isEmpty()
    )


def test_two_way_sync_ignores_change_events_from_its_own_writes(
    spark, folder, work, awkward
):
    feed = Landing(spark, work.folder("feed"), CHANGE_EVENTS_SCHEMA)
    feed.deliver(folder.read("change_events"))
    sync = TwoWaySync(
        folder.read("movie_docs"), feed, folder.landing("film_locations"), work
    )
    sync.catch_up()
    published_count = sync.topic.read().count()
    folders_before = sync.collection.live_folders()
    # Simulate the change events that a document store would emit for the patches.
    writeback_events_df = (
        sync.status()
        .where("warehouse_numloc IS NOT NULL")
        .selectExpr(
            "10000 + monotonically_increasing_id() AS seq",
            "'update' AS operation_type",
            "doc_key",
            "named_struct('updated_fields', to_json(struct(numLoc))) AS update_description",
        )
    )
    feed.deliver(writeback_events_df)
    sync.catch_up()
    assert (sync.topic.read().count(), sync.collection.live_folders()) == (
        published_count,
        folders_before,
    )
    verify("continuous_two_way_sync", sync.status(), awkward)


def test_replay_collection_writes_json_lines(spark, folder, work):
    current_df = history.replay_collection(
        folder.read("movie_docs"), folder.read("change_events"), work.folder("out")
    )
    written_df = read_json_lines(spark, work.folder("out"))
    assert sorted(canonicalize_json(row.doc) for row in written_df.collect()) == sorted(
        canonicalize_json(r.doc) for r in current_df.collect()
    )


def test_key_range_and_bridge_table_partitions_are_independently_readable(
    spark, folder, work
):
    ranges_df = load.split_key_ranges(
        folder.read("movie_docs"), 3, work.folder("ranges")
    )
    bridges_df = feature_jobs.write_bridge_tables(
        folder.read("movie_docs"), work.folder("bridges")
    )
    assert (
        spark.read.parquet(work.folder("ranges/range_no=2")).count()
        == ranges_df.where("range_no = 2").count()
    )
    assert (
        spark.read.parquet(work.folder("bridges/field=cast")).count()
        == bridges_df.where("field = 'cast'").count()
    )


def test_csv_export_header_uses_document_field_names(spark, folder, work, tmp_path):
    for _ in range(2):
        imported_df = feature_jobs.build_feature_table(
            folder.read("movie_docs"), str(tmp_path), work.table("features")
        )
    header = (
        next(Path(tmp_path).glob("*/*.csv")).read_text().partition("\n")[0].split(",")
    )
    assert (len(header), header[1], header[16]) == (
        21,
        "cast",
        "tomatoes_viewer_numReviews",
    )
    assert (
        spark.table(f"{work.database}_features_unwound").count() == imported_df.count()
    )


def test_training_view_is_exact_with_salting_and_reflects_source_changes(
    spark, folder, work, awkward
):
    view_name = f"{work.database}.training"
    tables = [folder.copy(dataset, work) for dataset in VIEW_DATASETS]
    verify("training_view", define_view(view_name, *tables, cell_rows=3), awkward)
    tables[0].append(folder.read("warehouse_movies"))
    assert spark.table(view_name).count() == 2 * len(awkward.view)
    tables[1].replace(tables[1].read().where(F.lit(False)))
    assert spark.table(view_name).count() == 0


def test_hot_key_row_replication_is_distributed_across_tasks(spark, work, at_scale):
    tables = [work.table(dataset) for dataset in VIEW_DATASETS]
    for table, dataset, num_rows, num_partitions in zip(
        tables, VIEW_DATASETS, (1, 40_000, 4), (1, 8, 1)
    ):
        hot_key_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            "'Hot' AS title"
        )
        table.replace(hot_key_df.to(StructType.fromDDL(DATASETS[dataset])))
    branch_counts = count_final_shuffle_input_rows(
        define_view(f"{work.database}.training", *tables, cell_rows=4)
    )
    assert sorted(map(sum, branch_counts)) == [10_000, 40_000, 40_000]
    assert all(
        max(rows_per_task) < sum(rows_per_task) / 4 for rows_per_task in branch_counts
    )


def test_lookup_uses_predicate_pushdown(folder, configure):
    configure({"spark.sql.caseSensitive": "true"})
    result_df = audits.lookup_one(folder.read("warehouse_movies"), "Title", "Hot")
    assert "EqualTo(title,Hot)" in get_executed_plan(result_df)
    assert [row.title for row in result_df.collect()] == ["Hot"]


@pytest.mark.parametrize(
    "name",
    [
        "filter_exists",
        "flatten_rule_conflicts",
        "decode_insights",
        "reconcile_warehouse",
    ],
)
def test_documents_are_parsed_once(spark, awkward, name):
    assert (
        get_executed_plan(get_all_queries()[name](spark, awkward.folder)).count(
            "parseJson"
        )
        == 1
    )


def test_correlations_are_null_for_constant_rating(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    movies_df = spark.range(1000).selectExpr(
        "string(id) AS title", "id AS year", "6.7D AS imdb_rating"
    )
    correlations_df = rating_correlations(
        movies_df.to(StructType.fromDDL(FEATURES_SCHEMA))
    )
    assert collect_tuples(correlations_df.where("n_pairs > 0")) == [
        ("year", 1000, None, None)
    ]


@pytest.mark.parametrize("lines_per_id", [1, 20])
def test_key_ranges_are_balanced_when_sampling_sparse_skewed_ids(
    spark, work, lines_per_id
):
    doc_expr = (
        "to_json(named_struct('_id', map('$oid', lpad(hex(id * id * id), 24, '0'))))"
    )
    docs_df = spark.range(200_000).selectExpr(
        "id AS doc_no", f"if(id % {lines_per_id} = 0, {doc_expr}, '') AS doc"
    )
    sizes = dict(
        collect_tuples(
            load.split_key_ranges(docs_df, 8, work.folder("ranges"))
            .groupBy("range_no")
            .count()
        )
    )
    assert sum(sizes.values()) == 200_000
    assert [sizes[range_no] for range_no in range(8)] == pytest.approx(
        [25_000 / lines_per_id] * 8, rel=0.15
    )


def test_changed_document_estimates_are_accurate_beyond_exact_sketch_capacity(spark):
    time_expr = "timestamp_seconds(id div 50000 * 86400) AS cluster_time"
    events_df = spark.range(400_000).selectExpr(
        "string(id % 370000) AS doc_key", time_expr
    )
    daily_estimates = sorted(
        collect_tuples(profiles.estimate_changed_documents(events_df))
    )
    assert daily_estimates[-1][1:] == pytest.approx(
        (50_000, 50_000, 350_000, 370_000), rel=0.05
    )
    with_duplicates_df = profiles.estimate_changed_documents(
        events_df.union(events_df).repartition(5)
    )
    assert [row[2:] for row in sorted(collect_tuples(with_duplicates_df))] == [
        row[2:] for row in daily_estimates
    ]


def test_recording_small_batch_does_not_shuffle_entire_change_log(
    spark, work, at_scale
):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_no", "to_json(named_struct('_id', string(id))) AS doc"
    )
    change_log = ChangeLog.from_dump(docs_df, work.versioned("log"))
    update_expr = (
        """named_struct('updated_fields', '{"seen": true}') AS update_description"""
    )
    event_exprs = (
        "id AS seq",
        "'update' AS operation_type",
        "string(id) AS doc_key",
        update_expr,
    )
    events_df = (
        spark.range(50)
        .selectExpr(*event_exprs)
        .to(StructType.fromDDL(CHANGE_EVENTS_SCHEMA))
    )
    with traffic(spark) as metrics:
        current_df = change_log.record(events_df, MicroBatch("feed", 0))
    assert 0 < metrics["shuffled_rows"] < 2000
    expected = {str(doc_id): {"_id": str(doc_id), "seen": True} for doc_id in range(50)}
    assert {key: json.loads(doc) for key, doc in current_df.collect()} == expected


def _movie_document(movie_id, title):
    return json.dumps(
        {
            "_id": {"$oid": f"{movie_id:024x}"},
            "title": title,
            "year": 1999,
            "plot": "",
            "cast": ["Lead"],
        }
    )


def _build_change_events(spark, daily_docs):
    docs_df = spark.createDataFrame(daily_docs, "day int, full_document string")
    events_df = docs_df.selectExpr(
        "bigint(day) AS seq",
        "timestamp_seconds(day * 86400) AS landed_at",
        "full_document",
    )
    return events_df.to(StructType.fromDDL(CHANGE_EVENTS_SCHEMA)).coalesce(1)


def test_replay_does_not_rescan_table_for_each_day(spark, work):
    dump = [
        _movie_document(movie_id, f"Old {movie_id % 1000}") for movie_id in range(2000)
    ] + [_movie_document(0, None)]
    daily_docs = [(0, _movie_document(1, title)) for title in ("Old 1", "New", "New")]
    daily_docs += [(1, None), (1, "[]")]
    daily_docs += [(2, _movie_document(2, title)) for title in ("New", "new", "", None)]
    docs_df = spark.createDataFrame(zip(dump), "doc string")
    events_df = _build_change_events(spark, daily_docs)
    with traffic(spark) as metrics:
        report_df = runbooks.replay_days(docs_df, events_df, work)
    assert sorted(collect_tuples(report_df)) == [
        (date(1970, 1, 1), 3, 3, 3, 0, 2004, 1),
        (date(1970, 1, 2), 2, 0, 0, 0, 2004, 0),
        (date(1970, 1, 3), 4, 4, 3, 1, 2007, 2),
    ]
    assert len(dump) <= metrics["read_rows"] < 3 * len(dump)


def test_replay_handles_empty_dump_and_rejects_rewritten_table(spark, work):
    dump_df = spark.createDataFrame([], "doc string")
    events_df = _build_change_events(spark, [(0, _movie_document(1, "New"))])
    assert runbooks.replay_days(dump_df, events_df.limit(0), work).isEmpty()
    assert collect_tuples(runbooks.replay_days(dump_df, events_df, work)) == [
        (date(1970, 1, 1), 1, 1, 1, 0, 1, 1)
    ]
    work.table("movies").replace(work.table("movies").read())
    with pytest.raises(RuntimeError, match="rewritten"):
        runbooks.replay_days(dump_df, events_df, work)
