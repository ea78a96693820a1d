"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe


@pytest.fixture(scope="session")
def corpus_folder(generated_data):
    return f"{generated_data}/sf0.01"


@pytest.fixture(scope="session")
def corpus_texts(corpus_folder):
    table = pq.read_table(f"{corpus_folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def odd_docs(spark):
    """Return a factory for a DataFrame of the edge-case rows, with optional extra rows and columns."""

    def make_docs(rows=(), extra_columns=""):
        docs = make_dataframe(spark, [*EDGE_CASE_ROWS, *rows])
        return docs.selectExpr(
            "*", *[f"'extra' AS {name}" for name in extra_columns.split()]
        )

    return make_docs
