"""Unit tests for column expressions. The malformed inputs are synthetic."""

import json

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelbridge.functions import json_values as J
from reelbridge.functions.scalars import utc_date
from reelbridge.operators.documents import parse_json_objects, set_field
from tests.support.compare import collect_tuples
from tests.support.strict_json import load

_TEXTS = st.text('k",:{}[]\\ \n\U0001f3ac', max_size=4)
_KEYS = st.just("k") | _TEXTS
_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | _TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_KEYS, children, max_size=3),
    max_leaves=5,
)
_DOCUMENTS = st.lists(
    st.dictionaries(_KEYS, _VALUES, max_size=4), min_size=20, max_size=20
)

property_test_settings = settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def docs(spark, texts):
    return spark.createDataFrame(zip(texts), "doc string")


@property_test_settings
@given(_DOCUMENTS)
def test_setting_and_removing_json_field_matches_dict_operations(spark, documents):
    texts = [
        json.dumps(doc, indent=i % 2 or None, ensure_ascii=i % 3 == 0)
        for i, doc in enumerate(documents)
    ]
    edited_df = set_field(docs(spark, texts), "k", F.lit(2.0)).select(
        "doc", J.without_member(F.col("doc"), "k")
    )
    expected = [
        (doc | {"k": 2.0}, {key: value for key, value in doc.items() if key != "k"})
        for doc in documents
    ]
    assert [tuple(map(load, row)) for row in edited_df.collect()] == expected


def test_set_field_preserves_formatting_of_other_fields(spark):
    other_fields = '"z": 1999.0, "y": 1e400,\n "x": 0.12345678901234567890123456789012345678901234567890'
    escaped_key = "\\" + "u006B"
    text = f'{{{other_fields}, "{escaped_key}" : {{"k": [1, 2]}} , "a": 1.50}}'
    assert (
        set_field(docs(spark, [text]), "k", F.lit(2.0)).first().doc
        == f'{{{other_fields},"k":2.0, "a": 1.50}}'
    )


@property_test_settings
@given(_DOCUMENTS, _TEXTS)
def test_json_validation_matches_strict_python_parser(spark, documents, noise):
    valid_texts = [json.dumps(doc) for doc in documents]
    texts = [
        candidate
        for text in valid_texts
        for candidate in (text, text + noise, noise + text, text[:-1] + noise, text * 2)
    ]
    parsed_df = parse_json_objects(docs(spark, texts), "doc").selectExpr(
        "doc", "parsed IS NOT NULL"
    )
    assert collect_tuples(parsed_df) == [
        (text, load(text) is not None) for text in texts
    ]


def test_utc_date_handles_pre_epoch_timestamps(spark):
    dates_df = spark.range(-1, 1).select(
        utc_date(F.timestamp_micros("id")).cast("string")
    )
    assert collect_tuples(dates_df) == [("1969-12-31",), ("1970-01-01",)]
