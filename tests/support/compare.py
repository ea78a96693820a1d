"""Helpers for comparing query results with expected rows."""

import json
import math
from types import SimpleNamespace

from pyspark.sql import functions as F

from tests.support.strict_json import load


def collect_records(df):
    """Collect a DataFrame as objects, with timestamps in UTC."""
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def collect_tuples(df):
    return [tuple(vars(row).values()) for row in collect_records(df)]


def canonicalize_json(document):
    """Serialize a document or JSON string with normalized key order, whitespace and number formatting."""

    def normalize_numbers(value):
        if isinstance(value, dict):
            return {key: normalize_numbers(child) for key, child in value.items()}
        if isinstance(value, list):
            return [normalize_numbers(element) for element in value]
        return int(value) if isinstance(value, float) and value.is_integer() else value

    value = document if isinstance(document, dict) else load(document)
    return (
        document
        if value is None
        else json.dumps(normalize_numbers(value), sort_keys=True)
    )


def canonicalize_last_column(rows):
    return [(*row[:-1], canonicalize_json(row[-1])) for row in rows]


def _sort_key(row):
    def get_value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return [get_value_key(value) for value in row]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections of tuples match within a floating-point tolerance, ignoring row order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row!r}, expected {expected_row!r} ({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_final_shuffle_input_rows(df):
    """For each join branch, count the rows in each input partition of its final repartition."""
    spark = df.sparkSession
    stack = [df._jdf.queryExecution().optimizedPlan()]
    counts = []
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    while stack:
        node = stack.pop()
        if node.nodeName() == "RepartitionByExpression":
            input_df = type(df)(
                dataset_class.ofRows(spark._jsparkSession, node.child()), spark
            )
            counts.append(
                [
                    count
                    for _, count in input_df.groupBy(F.spark_partition_id())
                    .count()
                    .collect()
                ]
            )
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    assert counts
    return counts
