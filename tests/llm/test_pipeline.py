"""Test that each pipeline stage's output is applied downstream. All texts and addresses are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from reelbridge.llm.steps import Steps
from reelbridge.llm.tables import SCHEMAS
from reelbridge.sources.storage import Location
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_dataframe,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_records, collect_tuples


def write_folder(spark, folder, rows, labels):
    doc_rows = [
        (n, text, "en" if n else None, f"s{n % 3}" if n else None, len(text or ""))
        for n, text in rows
    ]
    docs = make_dataframe(spark, doc_rows, SCHEMAS["documents"]).selectExpr(
        "*", "1 AS kept", "2 AS topic", "3 AS sanitized"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    make_dataframe(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 120)) for n in range(100)]
    low_quality_rows = [
        (n, generate_text(n, 120).replace(" ", " | ")) for n in range(100, 130)
    ]
    injected_rows = [
        (200, clean_rows[0][1]),
        (201, replace_random_words(clean_rows[1][1], 0, 1)),
        (202, f"{generate_text(202, 60)} me@example.org"),
    ]
    labels = [(n, int(n < 100), 0) for n in range(0, 130, 2)]
    write_folder(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, *clean_rows, *low_quality_rows, *injected_rows],
        labels,
    )
    for _ in range(2):
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    *intermediate_dfs, final_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        for docs in intermediate_dfs
    )
    outputs = [collect_records(docs) for docs in (*intermediate_dfs, final_df)]
    filtered, deduplicated, redacted, mixed, packed = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert filtered == Counter([None, -6, -6, -6, -7, *range(100), 200, 201, 202])
    assert (
        filtered - deduplicated == Counter([-6, 200, 201]) and redacted == deduplicated
    )
    (changed,) = [row for row in outputs[2] if row not in outputs[1]]
    # One word near the email address occurs in no other document, so it is generalized.
    assert (
        changed.text
        == f"{generate_text(202, 60).replace('ionstvortun', 'ion*')} [EMAIL]"
    )
    assert changed.n_chars == len(changed.text)
    assert mixed and all(row in outputs[2] for row in outputs[3])
    assert packed.keys() == mixed.keys()
    sequences = collect_records(spark.read.parquet(f"{tmp_path}/out/sequences"))
    assert Counter(doc_id for row in sequences for doc_id in row.doc_ids) == packed
    assert_same_rows(
        collect_tuples(corpus_pipeline.run(spark, str(tmp_path))),
        collect_tuples(final_df),
    )


def test_empty_input(spark, tmp_path):
    write_folder(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_intermediate_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Steps() as steps:
        files = steps.settle(spark.range(3)).inputFiles()
        raise ZeroDivisionError
    assert files and not any(Location(spark, file).exists() for file in files)
