"""Property checks for queries without an exact expected result: samples, estimates and models.

Each public function is named after its query and validates the result rows against the input `data`.
"""

import copy
import itertools
import math
import statistics
from collections import Counter
from datetime import timedelta
from operator import attrgetter
from types import SimpleNamespace

from pytest import approx

from reelbridge.features.table import FEATURE_COLUMNS
from reelbridge.schemas import MOVIE_COLUMNS
from tests.support import brute_force
from tests.support import strict_json as js
from tests.support.compare import assert_same_rows
from tests.support.data import group_by, is_finite, deduplicate_by

_FEATURES = ("cast_member", "director", "location")
_get_features = attrgetter(*_FEATURES)
_get_request_key = attrgetter("request_id", *_FEATURES)


def _to_records(columns, rows):
    return [SimpleNamespace(**dict(zip(columns, row))) for row in rows]


def _mean_rating(rows):
    return statistics.fmean(row.imdb_rating for row in rows)


def _is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def _assert_consistent_predictions(rows):
    assert all(is_finite(row.prediction) for row in rows)
    assert len({(_get_features(row), row.prediction) for row in rows}) == len(
        set(map(_get_features, rows))
    )


def split_key_ranges(rows, data):
    expected = [(row.doc_no, js.hex_id(js.load(row.doc))) for row in data.movie_docs]
    assert_same_rows([(row.doc_no, row.movie_id) for row in rows], expected)
    assert all((row.movie_id is None) == (row.range_no is None) for row in rows)
    assignments = sorted((row.movie_id, row.range_no) for row in rows if row.movie_id)
    assert len(set(assignments)) == len(dict(assignments))
    range_numbers = [range_no for _, range_no in assignments]
    assert range_numbers == sorted(range_numbers) and set(range_numbers) <= set(
        range(8)
    )
    tolerance = max(Counter(assignments).values(), default=0)
    assert all(
        len(assignments) / 16 - tolerance
        <= range_numbers.count(n)
        <= len(assignments) / 4 + tolerance
        for n in range(8)
    )


def lookup_movie(rows, data):
    matches = [
        row for row in data.warehouse_movies if row.title == "Night Ferry to Quorravel"
    ]
    assert len(rows) == min(len(matches), 1) and all(row in matches for row in rows)


def lookup_published_titles(rows, data):
    title_counts = Counter(
        js.title(js.load(message.payload))
        for message in deduplicate_by(data.movie_messages, "message_id")
    )
    movies_by_title = group_by(data.warehouse_movies, attrgetter("title"))
    expected = [
        (title, count, len(movies_by_title[title]))
        for title, count in title_counts.items()
        if title is not None
    ]
    assert_same_rows(
        [(row.title, row.n_messages, row.n_matches) for row in rows], expected
    )
    get_fields = attrgetter("movie_id", "lead_actor", "year", "plot")
    assert all(
        get_fields(row)
        in (list(map(get_fields, movies_by_title[row.title])) or [(None,) * 4])
        for row in rows
    )


def sync_lag_percentiles(rows, data):
    events = deduplicate_by(data.change_events, "seq")
    events_by_day = group_by(events, lambda event: event.cluster_time.date()) | (
        {None: events} if events else {}
    )
    assert Counter(row.event_day for row in rows) == Counter(list(events_by_day))
    for row in rows:
        lags = [
            (e.landed_at - e.cluster_time) // timedelta(microseconds=1)
            for e in events_by_day[row.event_day]
        ]
        assert (row.n_events, row.max_lag_us) == (len(lags), max(lags))
        for quantile, value in (
            (0.5, row.p50_lag_us),
            (0.95, row.p95_lag_us),
            (0.99, row.p99_lag_us),
        ):
            assert value in lags
            assert sum(lag < value for lag in lags) / len(lags) <= quantile + 0.005
            assert sum(lag <= value for lag in lags) / len(lags) >= quantile - 0.005


def approx_changed_documents(rows, data):
    changes = [
        (event.cluster_time.date(), event.doc_key)
        for event in data.change_events
        if event.doc_key is not None
    ]
    assert_same_rows(
        [(row.event_day, row.n_deliveries) for row in rows],
        Counter(day for day, _ in changes).items(),
    )
    for row in rows:
        for window_days, estimate in (
            (1, row.day_documents),
            (7, row.week_documents),
            (math.inf, row.total_documents),
        ):
            assert _is_within_tolerance(
                estimate,
                len(
                    {
                        key
                        for day, key in changes
                        if 0 <= (row.event_day - day).days < window_days
                    }
                ),
            )


def hot_keys(rows, data):
    expected = []
    sources = (
        "film_locations.title",
        "film_locations.locations",
        "change_events.doc_key",
        "movies_full.cast_member",
    )
    for source in sources:
        table, column = source.split(".")
        counts = Counter(
            value
            for value in map(attrgetter(column), getattr(data, table))
            if value is not None
        )
        total = counts.total()
        expected += [
            (source, key, count, total)
            for key, count in counts.items()
            if 100 * count >= total
        ]
    assert_same_rows([tuple(vars(row).values()) for row in rows], expected)


def approx_feature_cardinality(rows, data):
    subsets = [
        ",".join(subset)
        for size in (1, 2, 3)
        for subset in itertools.combinations(_FEATURES, size)
    ]
    assert sorted(row.features for row in rows) == sorted(subsets)
    for row in rows:
        feature_names = row.features.split(",")
        values = [
            tuple(getattr(training_row, name) for name in feature_names)
            for training_row in data.training_rows
        ]
        non_null_values = [value for value in values if None not in value]
        assert row.n_rows == len(non_null_values) and _is_within_tolerance(
            row.approx_distinct, len(set(non_null_values))
        )


def train_rating_model(rows, data):
    get_key = attrgetter("title", *_FEATURES)
    groups = group_by(data.training_rows, get_key)
    expected = [
        (*key, len(group), _mean_rating(group)) for key, group in groups.items()
    ]
    assert_same_rows(
        [(*get_key(row), row.n_rows, row.mean_rating) for row in rows], expected
    )
    assert len({(row.title, row.held_out) for row in rows}) == len(
        {row.title for row in rows}
    )
    _assert_consistent_predictions(rows)
    if train_rows := [row for row in rows if not row.held_out]:
        mean = statistics.fmean(
            [row.mean_rating for row in train_rows], [row.n_rows for row in train_rows]
        )
        squared_error = sum(
            row.n_rows * (row.prediction - row.mean_rating) ** 2 for row in train_rows
        )
        assert squared_error < sum(
            row.n_rows * (mean - row.mean_rating) ** 2 for row in train_rows
        )


def score_requests(rows, data):
    assert_same_rows(
        map(_get_request_key, rows), map(_get_request_key, data.valid_requests)
    )
    _assert_consistent_predictions(rows)
    ratings = {
        name: _mean_rating(group)
        for name, group in group_by(data.training_rows, attrgetter("director")).items()
    }
    if rating_pairs := [
        (row.prediction, ratings[row.director])
        for row in rows
        if row.director and row.director in ratings
    ]:
        assert statistics.correlation(*zip(*rating_pairs)) > 0


def monitor_saved_model(rows, data):
    locations_by_title = group_by(data.film_locations, attrgetter("title"))
    train_titles = {row.title for row in data.training_rows}
    baseline = _mean_rating(data.training_rows) if train_titles else None
    features_by_seq = {}
    expected = []
    for event in deduplicate_by(data.change_events, "seq") if train_titles else ():
        doc = js.load(event.full_document)
        title, rating = js.title(doc), js.double(js.at(doc, "imdb.rating"))
        people = [
            map(js.string, js.as_list(js.at(doc, path)))
            for path in ("cast", "directors")
        ]
        features_by_seq[event.seq] = feature_rows = frozenset(
            itertools.product(
                *people, {row.locations for row in locations_by_title[title]}
            )
        )
        if title is not None and is_finite(rating) and feature_rows:
            expected.append(
                (
                    event.seq,
                    title,
                    event.cluster_time.date(),
                    title in train_titles,
                    len(feature_rows),
                    rating,
                    baseline,
                )
            )
    assert_same_rows([tuple(vars(row).values())[:-1] for row in rows], expected)
    assert all(is_finite(row.prediction) for row in rows)
    assert len({(features_by_seq[row.seq], row.prediction) for row in rows}) == len(
        {features_by_seq[row.seq] for row in rows}
    )


def _validate_and_filter_responses(rows, data):
    assert sorted(row.request_id for row in rows) == sorted(
        {row.request_id for row in data.predict_requests}
    )
    invalid_rows = [row for row in rows if row.status != "ok"]
    assert all(
        (row.status, *_get_features(row), row.prediction) == ("invalid", *[None] * 4)
        for row in invalid_rows
    )
    return [row for row in rows if row.status == "ok"]


def stream_score_requests(rows, data):
    score_requests(_validate_and_filter_responses(rows, data), data)


def retrain_on_changes(rows, data):
    responses = _validate_and_filter_responses(rows, data)
    assert_same_rows(
        map(_get_request_key, responses), map(_get_request_key, data.valid_requests)
    )
    for group in group_by(responses, attrgetter("model_version")).values():
        _assert_consistent_predictions(group)
    versions = [
        row.model_version for row in sorted(rows, key=attrgetter("requested_at"))
    ]
    assert versions == sorted(versions)


def rating_model_from_documents(rows, data):
    rebuilt_data = copy.copy(data)
    for cached_attr in ("view", "training_rows"):
        vars(rebuilt_data).pop(cached_attr, None)
    rebuilt_data.warehouse_movies = _to_records(
        MOVIE_COLUMNS, brute_force.initial_load(data)
    )
    rebuilt_data.movies_full = _to_records(
        FEATURE_COLUMNS, brute_force.feature_table(data)
    )
    score_requests(rows, rebuilt_data)
    director_counts = Counter(
        row.director for row in rebuilt_data.training_rows if row.director is not None
    )
    assert all(row.director_rows == director_counts[row.director] for row in rows)


def cross_validate_rating_model(rows, data):
    rows_by_title = group_by(data.training_rows, attrgetter("title"))
    expected = [
        (title, len(group), _mean_rating(group))
        for title, group in rows_by_title.items()
    ]
    assert_same_rows(
        [(row.title, row.n_rows, row.mean_rating) for row in rows], expected
    )
    assert all(row.fold in range(5) for row in rows)
    assert all(
        math.inf > row.rmse >= abs(row.mean_prediction - row.mean_rating)
        for row in rows
    )


def backtest_rating_model(rows, data):
    recent_titles = {row.title for row in data.training_rows if (row.year or 0) >= 2020}
    train_rows = [row for row in data.training_rows if row.title not in recent_titles]
    test_rows = [
        row for row in data.training_rows if row.title in recent_titles and train_rows
    ]
    seen = {
        name: {getattr(row, name) for row in train_rows} - {None}
        for name in reversed(_FEATURES)
    }
    mean = _mean_rating(train_rows) if train_rows else None
    expected = [
        (
            *flags,
            len(group),
            math.sqrt(statistics.fmean((row.imdb_rating - mean) ** 2 for row in group)),
        )
        for flags, group in group_by(
            test_rows, lambda row: tuple(getattr(row, n) in seen[n] for n in seen)
        ).items()
    ]
    assert_same_rows([tuple(vars(row).values())[:5] for row in rows], expected)
    assert all(0 <= row.mae <= row.rmse < math.inf for row in rows)


def search_rating_models(rows, data):
    assert len({row.candidate for row in rows}) == len(rows) >= 5
    assert {row.n_rows for row in rows} == {len(data.training_rows)}
    if data.training_rows:
        best = min(rows, key=attrgetter("validation_rmse", "candidate"))
        assert all(
            is_finite(row.validation_rmse) and row.chosen == (row is best)
            for row in rows
        )
        assert {row.candidate for row in rows if is_finite(row.test_rmse)} == {
            "mean",
            best.candidate,
        }


def rating_feature_importance(rows, data):
    expected = [
        (name, len({getattr(row, name) for row in data.training_rows} - {None}))
        for name in _FEATURES
    ]
    assert_same_rows([(row.feature, row.n_values) for row in rows], expected)
    assert len({row.full_rmse for row in rows}) == 1
    if data.training_rows:
        assert all(
            row.importance == approx(row.reduced_rmse - row.full_rmse) for row in rows
        )


def explain_predictions(rows, data):
    score_requests(rows, data)
    mean = _mean_rating(data.training_rows) if data.training_rows else 0.0
    for row in rows:
        assert row.baseline == approx(mean)
        assert (
            row.baseline + row.cast_effect + row.director_effect + row.location_effect
            == approx(row.prediction)
        )


def predict_unrated_titles(rows, data):
    rated_titles = {row.title for row in data.training_rows}
    unrated_counts = Counter(
        row.title for row in data.view if rated_titles and row.title not in rated_titles
    )
    doc_counts = Counter(js.title(js.load(row.doc)) for row in data.movie_docs)
    expected = [
        (title, count, doc_counts[title]) for title, count in unrated_counts.items()
    ]
    assert_same_rows(
        [(row.title, row.n_rows, row.n_documents) for row in rows], expected
    )
    assert all(
        -math.inf
        < row.min_prediction
        <= row.predicted_rating
        <= row.max_prediction
        < math.inf
        for row in rows
    )
