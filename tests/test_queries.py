"""Test named queries against their reference SQL, brute-force output or required properties."""

import re
from pathlib import Path

import pytest

from reelbridge.queries import get_all_queries
from tests.support.verify import verify

_GUIDE = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(encoding="utf-8")
DOCUMENTED_COLUMNS = {
    name: [tuple(column.split()) for column in columns.split(",")]
    for name, columns in re.findall(
        r"^### (\w+)$.*?```(.*?)```", _GUIDE, re.MULTILINE | re.DOTALL
    )
}


@pytest.mark.parametrize(
    "name",
    [
        "update_post_images",
        "movie_history",
        "titles_as_of_publish",
        "stream_writeback_confirmation",
        "insights_by_nearest_year",
        "rating_correlations",
        "location_insights",
    ],
)
def test_query_is_correct_with_hot_key_splitting(spark, awkward, at_scale, name):
    verify(name, get_all_queries()[name](spark, awkward.folder), awkward)
