"""Verify query results using reference SQL, brute-force implementations or property checks."""

from datetime import UTC, datetime

from reelbridge.queries import get_reference_sql
from tests.support import brute_force, properties
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    collect_tuples,
    canonicalize_last_column,
)

_TOLERANCES = {"additive_rating_effects": 1e-6}


def _attach_utc_timezone(value):
    """Make datetimes timezone-aware, since the reference SQL returns naive UTC timestamps."""
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def verify(query_name, result_df, data):
    """Compare a result with the query's reference SQL or brute-force output, falling back to property checks."""
    if query_name in get_reference_sql():
        expected = data.sql(get_reference_sql()[query_name])
        assert result_df.columns == expected.column_names
        assert_same_rows(
            collect_tuples(result_df),
            [
                tuple(map(_attach_utc_timezone, row.values()))
                for row in expected.to_pylist()
            ],
        )
    elif hasattr(brute_force, query_name):
        actual, expected = collect_tuples(result_df), list(
            getattr(brute_force, query_name)(data)
        )
        if query_name in brute_force.ENDS_IN_JSON:
            actual, expected = canonicalize_last_column(
                actual
            ), canonicalize_last_column(expected)
        assert_same_rows(actual, expected, _TOLERANCES.get(query_name, 1e-9))
    else:
        getattr(properties, query_name)(collect_records(result_df), data)
