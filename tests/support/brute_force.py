"""Row-by-row reference implementations, in plain Python, for exact queries that have no reference SQL.

Each public function is named after its query, takes a `DataFolder`, and returns the expected tuples.
"""

import copy
import csv
import itertools
import re
import statistics
import unicodedata
from collections import Counter
from datetime import timedelta

import numpy as np

from reelbridge.schemas import ARRAY_FIELDS, DETAIL_FIELDS, FEATURE_FIELDS
from tests.support import strict_json as js
from tests.support.data import group_by, is_finite, deduplicate_by
from tests.support.strict_json import (
    MISSING,
    at,
    is_null_or_missing,
    double,
    load,
    string,
)

# Queries whose last column is JSON text with unspecified formatting.
ENDS_IN_JSON = {
    "relay_changes",
    "publish_insights",
    "apply_patch_stream",
    "replay_collection",
    "update_post_images",
    "continuous_two_way_sync",
    "nest_feature_rows",
}


def _parse_documents(data):
    parsed = (
        (row.doc_no, load(row.doc)) for row in deduplicate_by(data.movie_docs, "doc_no")
    )
    return [(doc_no, doc) for doc_no, doc in parsed if doc is not None]


def _shoot_counts(data):
    return Counter(row.title for row in data.film_locations if row.title is not None)


def _starts_with_text(cast):
    return isinstance(cast, list) and all(
        first is None or isinstance(first, str) for first in cast[:1]
    )


def _invalid_fields(doc, **checks):
    if doc is None:
        return ["json"]
    return sorted(
        name for name, passed in {"id": js.hex_id(doc), **checks}.items() if not passed
    )


def _invalid_snapshot_fields(doc):
    title, plot, year, cast = (
        at(doc, key) for key in ("title", "plot", "year", "cast")
    )
    return _invalid_fields(
        doc,
        title=is_null_or_missing(title) or isinstance(title, str),
        plot=is_null_or_missing(plot) or isinstance(plot, str),
        year=is_null_or_missing(year)
        or (type(year) is int and -(2**31) <= year < 2**31),
        cast=is_null_or_missing(cast) or _starts_with_text(cast),
    )


def _invalid_message_fields(doc):
    year = js.coerce_number(at(doc, "year"))
    cast = at(doc, "cast")
    return _invalid_fields(
        doc,
        title=not is_null_or_missing(at(doc, "title")),
        plot=not is_null_or_missing(at(doc, "plot")),
        year=year is not None and -(2**31) <= int(year) < 2**31,
        cast=_starts_with_text(cast) and cast,
    )


def _movie_values(doc):
    return (
        js.title(doc),
        js.lead_actor(doc),
        js.bigint(at(doc, "year")),
        string(at(doc, "plot")),
    )


def _ingested_rows(texts):
    return [
        (
            js.movie_id(doc),
            js.coerce_text(doc["title"]),
            js.lead_actor(doc),
            int(js.coerce_number(doc["year"])),
            js.coerce_text(doc["plot"]),
        )
        for doc in map(load, texts)
        if not _invalid_message_fields(doc)
    ]


def _warehouse_rows(data):
    return [tuple(vars(row).values()) for row in data.warehouse_movies]


def _parse_written_document(event):
    return (
        load(event.full_document)
        if event.operation_type in ("insert", "replace")
        else None
    )


def _parse_update(event):
    """Return an event's updated fields and removed paths; both are empty unless it is an update."""
    description = (
        event.update_description if event.operation_type == "update" else None
    ) or {}
    return (
        load(description.get("updated_fields")) or {},
        description.get("removed_fields") or [],
    )


def _is_writeback_echo(event):
    updated, removed = _parse_update(event)
    return (
        list(updated) == ["numLoc"]
        and double(updated["numLoc"]) is not None
        and not removed
    )


def _keyed_events(data):
    return [
        event
        for event in deduplicate_by(data.change_events, "seq")
        if event.doc_key is not None
    ]


def initial_load(data):
    return [
        (js.movie_id(doc), *_movie_values(doc))
        for _, doc in _parse_documents(data)
        if not _invalid_snapshot_fields(doc)
    ]


def relay_changes(data):
    docs = (load(event.full_document) for event in data.change_events)
    return [(js.movie_id(doc), js.title(doc), doc) for doc in docs if doc is not None]


def ingest_changes(data):
    return _warehouse_rows(data) + _ingested_rows(
        message.payload for message in data.movie_messages
    )


def forward_sync(data):
    return initial_load(data) + _ingested_rows(
        event.full_document for event in data.change_events
    )


def keep_sync_running(data):
    table = initial_load(data)
    for day, events in sorted(
        group_by(data.change_events, lambda event: event.landed_at.date()).items()
    ):
        relayed = [
            event.full_document
            for event in events
            if load(event.full_document) is not None
        ]
        ingested = _ingested_rows(relayed)
        new_titles = {row[1] for row in ingested} - {row[1] for row in table}
        table += ingested
        yield day, len(events), len(relayed), len(ingested), len(relayed) - len(
            ingested
        ), len(table), len(new_titles)


def purge_deleted_movies(data):
    latest_events = {
        e.doc_key: e
        for e in _keyed_events(data)
        if e.operation_type == "delete" or _parse_written_document(e) is not None
    }
    deleted = {
        key: event.seq
        for key, event in latest_events.items()
        if event.operation_type == "delete"
    }
    ids_by_title = {
        title: {row[0] for row in rows}
        for title, rows in group_by(_warehouse_rows(data), lambda row: row[1]).items()
    }
    orphaned_titles = {
        title: min(keys)
        for title, keys in ids_by_title.items()
        if title is not None and keys <= deleted.keys()
    }
    documents = [load(row.payload) for row in data.movie_messages]
    dataset_counts = [
        Counter(row.movie_id for row in data.warehouse_movies),
        Counter(row.movie_id for row in data.stored_insights),
        Counter(orphaned_titles.get(row.title) for row in data.movies_full),
        Counter(
            string(at(doc, path)) for doc in documents for path in ("_id.$oid", "_id")
        ),
        Counter(
            string(at(load(row.payload), "movie_id")) for row in data.insight_messages
        ),
    ]
    return [
        (key, seq, *[counts[key] for counts in dataset_counts])
        for key, seq in deleted.items()
    ]


def stream_upsert_movies(data):
    table = group_by(_warehouse_rows(data), lambda row: row[0])
    for event in _keyed_events(data):
        if event.operation_type == "delete":
            table[event.doc_key] = []
        elif (doc := _parse_written_document(event)) is not None:
            table[event.doc_key] = [(event.doc_key, *_movie_values(doc))]
    return list(itertools.chain(*table.values()))


def scan_documents_typed(data):
    fields = [
        ("_id.$oid", "string"),
        ("title", "string"),
        *[(f.path, f.type) for f in DETAIL_FIELDS],
    ]
    for doc_no, doc in _parse_documents(data):
        values = [js.cast_value(at(doc, path), sql_type) for path, sql_type in fields]
        cast_failures = sum(
            value is None and not is_null_or_missing(at(doc, path))
            for value, (path, _) in zip(values, fields)
        )
        yield doc_no, *values, cast_failures


def filter_exists(data):
    paths = ("numLoc", "plot", "tomatoes.critic")
    return [
        (n, p, at(doc, p) is None)
        for n, doc in _parse_documents(data)
        for p in paths
        if at(doc, p) is not MISSING
    ]


def snapshot_rejects(data):
    return [
        (row.doc_no, reason, row.doc)
        for row in data.movie_docs
        for reason in _invalid_snapshot_fields(load(row.doc))
    ]


def message_rejects(data):
    for message_id, deliveries in group_by(
        data.movie_messages, lambda row: row.message_id
    ).items():
        for reason in _invalid_message_fields(load(deliveries[0].payload)):
            yield message_id, reason, len(deliveries), deliveries[0].payload


def flatten_rule_conflicts(data):
    for doc_no, doc in _parse_documents(data):
        snapshot_errors = _invalid_snapshot_fields(doc)
        stream_errors = _invalid_message_fields(doc)
        if bool(snapshot_errors) != bool(stream_errors):
            yield doc_no, js.movie_id(doc), (
                "stream" if snapshot_errors else "snapshot"
            ), ",".join(snapshot_errors + stream_errors)


def _set_or_remove_path(value, keys, new):
    """Return a copy of a value with a path set, or removed if `new` is MISSING."""
    if not keys:
        return new
    if new is MISSING and not (isinstance(value, dict) and keys[0] in value):
        return value
    fields = dict(value) if isinstance(value, dict) else {}
    fields[keys[0]] = _set_or_remove_path(fields.get(keys[0]), keys[1:], new)
    return {key: child for key, child in fields.items() if child is not MISSING}


def _replay_events(data, events):
    docs, post_images = {}, []
    for _, doc in _parse_documents(data):
        key = (
            js.movie_id(doc) if js.movie_id(doc) is not None else string(at(doc, "_id"))
        )
        if key is not None:
            docs[key] = doc
    for event in events:
        key = event.doc_key
        if event.operation_type == "delete":
            docs.pop(key, None)
        elif _parse_written_document(event) is not None:
            docs[key] = _parse_written_document(event)
        elif event.operation_type == "update" and key in docs:
            updated, removed = _parse_update(event)
            for path, value in [
                *sorted(updated.items()),
                *[(p, MISSING) for p in removed if p is not None],
            ]:
                docs[key] = _set_or_remove_path(docs[key], path.split("."), value)
            post_images.append((event.seq, key, docs[key]))
    return docs, post_images


def _summary_fields(doc):
    return (
        js.title(doc),
        string(at(doc, "plot")),
        double(at(doc, "imdb.rating")),
        double(at(doc, "numLoc")),
        doc,
    )


def replay_collection(data):
    return [
        (key, *_summary_fields(doc))
        for key, doc in _replay_events(data, _keyed_events(data))[0].items()
    ]


def update_post_images(data):
    return [
        (seq, key, *_summary_fields(doc))
        for seq, key, doc in _replay_events(data, _keyed_events(data))[1]
    ]


def continuous_two_way_sync(data):
    counts = _shoot_counts(data)
    for key, doc in _replay_events(
        data, [e for e in _keyed_events(data) if not _is_writeback_echo(e)]
    )[0].items():
        if count := counts.get(js.title(doc)):
            doc = doc | {"numLoc": count}
        yield key, js.title(doc), double(at(doc, "numLoc")), count, double(
            at(doc, "numLoc")
        ) == count, doc


def movie_history(data):
    for key, events in group_by(
        _keyed_events(data), lambda event: event.doc_key
    ).items():
        version, values, start_event = 0, None, None
        for event in events:
            doc = _parse_written_document(event)
            new_values = (
                None
                if doc is None
                else (js.title(doc), js.lead_actor(doc), string(at(doc, "plot")))
            )
            if new_values == values or (
                doc is None and event.operation_type != "delete"
            ):
                continue
            if values:
                yield key, version, *values, start_event.seq, event.seq, start_event.cluster_time, event.cluster_time
            version = version + bool(new_values)
            values = new_values
            start_event = event
        if values:
            yield key, version, *values, start_event.seq, None, start_event.cluster_time, None


def backfill_lost_messages(data):
    messages = group_by(data.movie_messages, lambda message: message.payload)
    for event in deduplicate_by(data.change_events, "seq"):
        delivered = any(
            message.publish_time >= event.cluster_time
            for message in messages[event.full_document]
        )
        if load(event.full_document) is not None and not delivered:
            yield event.seq, event.doc_key, event.cluster_time, event.full_document


def reconcile_warehouse(data):
    source = {
        js.movie_id(doc): _movie_values(doc)
        for _, doc in _parse_documents(data)
        if js.movie_id(doc) is not None
    }
    target = group_by(_warehouse_rows(data), lambda row: row[0])
    for key in {*source, *target}:
        row_count = len(target[key])
        match_count = sum(row[1:] == source.get(key) for row in target[key])
        match_status = {row_count: "in_sync", 0: "stale"}.get(match_count, "mixed")
        yield key, (
            "missing"
            if not row_count
            else "orphan" if key not in source else match_status
        ), row_count, match_count


def _paths(value, path=None):
    if path is not None:
        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        yield path, type_names.get(type(value), "number")
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _paths(child, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from _paths(element, f"{path}[]")


def document_schema_profile(data):
    doc_paths = [list(_paths(doc)) for _, doc in _parse_documents(data)]
    value_counts = Counter(itertools.chain(*doc_paths))
    doc_counts = Counter(itertools.chain(*map(set, doc_paths)))
    return [
        (*typed_path, value_counts[typed_path], doc_counts[typed_path])
        for typed_path in value_counts
    ]


def message_schema_drift(data):
    baseline = {row[:2] for row in document_schema_profile(data)}
    messages = deduplicate_by(data.movie_messages, "message_id")
    drift = [
        (typed_path, message.publish_time)
        for message in messages
        for typed_path in set(_paths(load(message.payload))) - baseline
    ]
    for (path, json_type), occurrences in group_by(
        drift, lambda occurrence: occurrence[0]
    ).items():
        yield path, json_type, (
            "new_type" if path in dict(baseline) else "new_path"
        ), len(occurrences), min(occurrences)[1]


def field_change_audit(data):
    changes = [
        (path, action, event)
        for event in deduplicate_by(data.change_events, "seq")
        for action, paths in zip(("set", "remove"), _parse_update(event))
        for path in set(paths) - {None}
    ]
    for group_key, group in group_by(changes, lambda change: change[:2]).items():
        times = [change[2].cluster_time for change in group]
        keys = {change[2].doc_key for change in group}
        yield *group_key, len(group), len(keys - {None}), min(times), max(times)


def stream_enrich_movies(data):
    counts = _shoot_counts(data)
    for message in data.movie_messages:
        doc = load(message.payload)
        if None not in (js.movie_id(doc), js.title(doc)):
            yield message.message_id, js.movie_id(doc), js.title(doc), counts[
                js.title(doc)
            ]


def normalized_title_insights(data):
    def normalize_title(title):
        return re.sub(
            "[ \t\r\n]+", " ", unicodedata.normalize("NFC", title or "").lower()
        ).strip(" ")

    exact_counts = _shoot_counts(data)
    normalized_counts = Counter(
        normalize_title(row.title) for row in data.film_locations
    )
    movies = {
        (row.movie_id, row.title, normalize_title(row.title))
        for row in data.warehouse_movies
    }
    return [
        (movie_id, title, join_key, normalized_counts[join_key], exact_counts[title])
        for movie_id, title, join_key in movies
        if join_key and normalized_counts[join_key]
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def fuzzy_title_matches(data):
    warehouse_titles = {row.title for row in data.warehouse_movies if row.title}
    for title, count in _shoot_counts(data).items():
        if title and title not in warehouse_titles:
            candidates = (
                candidate
                for candidate in warehouse_titles
                if len(set(title) ^ set(candidate)) <= 4
            )
            matches = [
                pair
                for candidate in candidates
                if (pair := (edit_distance(title, candidate), candidate))[0] <= 2
            ]
            yield title, count, *reversed(min(matches, default=(None, None))), len(
                matches
            )


def publish_insights(data):
    for row in data.stored_insights:
        if row.movie_id is not None and -(2**31) <= (row.numloc or 0) < 2**31:
            message = dict(
                movie_id=row.movie_id,
                title=row.title or "",
                numLoc=row.numloc or 0,
                plot=row.plot or "",
            )
            yield *message.values(), message


def decode_insights(data):
    for message in deduplicate_by(data.insight_messages, "message_id"):
        doc = load(message.payload)
        title, count = js.coerce_text(at(doc, "title")), js.coerce_number(
            at(doc, "numLoc")
        )
        errors = [
            name
            for name, value in (("json", doc), ("count", count), ("title", title))
            if value is None
        ]
        yield (
            (message.message_id, errors[0], None, None)
            if errors
            else (message.message_id, "ok", title, count)
        )


def _group_patches_by_title(data):
    publish_times = {
        message.message_id: message.publish_time for message in data.insight_messages
    }
    valid_patches = [
        (publish_times[message_id], count, title)
        for message_id, status, title, count in decode_insights(data)
        if status == "ok"
    ]
    return group_by(valid_patches, lambda patch: patch[2])


def _apply_location_counts(data, counts):
    for row in data.movie_docs:
        doc = copy.copy(load(row.doc))
        if matched := js.title(doc) in counts:
            doc["numLoc"] = counts[js.title(doc)]
        yield row, doc, matched


def apply_patch_stream(data):
    latest_counts = {
        title: max(patches)[1]
        for title, patches in _group_patches_by_title(data).items()
    }
    for row, doc, matched in _apply_location_counts(data, latest_counts):
        yield row.doc_no, matched, double(at(doc, "numLoc")), (
            row.doc if doc is None else doc
        )


def _docs_with_location_count(data, counts):
    for row, doc, matched in _apply_location_counts(data, counts):
        if at(doc, "numLoc") is not MISSING:
            yield row.doc_no, js.title(doc), double(doc["numLoc"]), matched


def reverse_sync(data):
    return _docs_with_location_count(
        data, dict(sorted(message[1:3] for message in publish_insights(data)))
    )


def repeat_writeback(data):
    shoot_counts = _shoot_counts(data)
    stored = {
        doc_no: double(at(doc, "numLoc")) for doc_no, doc in _parse_documents(data)
    }
    recomputed = [
        (row.title, shoot_counts[row.title])
        for row in data.warehouse_movies
        if row.title in shoot_counts
    ]
    for run, messages in enumerate(
        [[message[1:3] for message in publish_insights(data)], recomputed], 1
    ):
        by_title = group_by(messages, lambda message: message[0])
        for doc_no, doc in _parse_documents(data):
            if patches := by_title[js.title(doc)]:
                old_count, stored[doc_no] = stored[doc_no], float(max(patches)[1])
                yield run, doc_no, js.title(doc), len(patches), old_count, stored[
                    doc_no
                ], old_count != stored[doc_no]


def nest_feature_rows(data):
    def get_scalar_fields(row):
        values = {
            field.path: getattr(row, field.column)
            for field in FEATURE_FIELDS
            if field not in ARRAY_FIELDS
        }
        return tuple(
            (path, value)
            for path, value in values.items()
            if isinstance(value, str) or is_finite(value)
        )

    for values, rows in group_by(data.movies_full, get_scalar_fields).items():
        observed = {
            tuple(getattr(row, field.column) for field in ARRAY_FIELDS) for row in rows
        }
        arrays = [
            sorted(set(column), key=lambda value: (value is None, value))
            for column in zip(*observed)
        ]
        doc = {field.path: array for field, array in zip(ARRAY_FIELDS, arrays)}
        combinations = {*itertools.product(*arrays)}
        for path, value in values:
            doc = _set_or_remove_path(doc, path.split("."), value)
        yield *map(dict(values).get, ("title", "year", "imdb.rating")), len(rows), len(
            combinations
        ), observed == combinations, doc


def round_trip_sync(data):
    counts = _shoot_counts(data)
    insights = Counter(row[1] for row in forward_sync(data) if row[1] in counts)
    return [
        (*row[:3], insights[row[1]])
        for row in _docs_with_location_count(
            data, {title: counts[title] for title in insights}
        )
    ]


def minimal_writeback(data):
    counts = _shoot_counts(data)
    for doc_no, doc in _parse_documents(data):
        old_count = double(at(doc, "numLoc"))
        new_count = counts[js.title(doc)]
        if new_count and old_count != new_count:
            yield doc_no, js.title(doc), "set", old_count, float(new_count)
        elif not new_count and "numLoc" in doc:
            yield doc_no, js.title(doc), "unset", old_count, None


def match_patches(data):
    docs = group_by((doc for _, doc in _parse_documents(data)), js.title)
    for title, patches in _group_patches_by_title(data).items():
        latest_count = max(patches)[1]
        modified_count = sum(
            double(at(doc, "numLoc")) != latest_count for doc in docs[title]
        )
        yield title, len(patches), len(
            {patch[1] for patch in patches}
        ), latest_count, len(docs[title]), modified_count


def namesake_patch_audit(data):
    insights_by_title = group_by(
        (row for row in data.stored_insights if row.movie_id is not None),
        lambda row: row.title or "",
    )
    for doc_no, doc in _parse_documents(data):
        ids = {row.movie_id for row in insights_by_title[js.title(doc)]}
        if ids and js.movie_id(doc) not in ids:
            yield doc_no, js.movie_id(doc), js.title(doc), len(ids), min(ids)


def titles_as_of_publish(data):
    snapshot = {js.movie_id(doc): doc for _, doc in _parse_documents(data)}
    events = group_by(_keyed_events(data), lambda event: event.doc_key)
    for message in deduplicate_by(data.insight_messages, "message_id"):
        key, title = (
            string(at(load(message.payload), name)) for name in ("movie_id", "title")
        )
        if key is None or title is None:
            continue
        source = snapshot.get(key)
        for event in (
            event for event in events[key] if event.cluster_time <= message.publish_time
        ):
            if (
                event.operation_type == "delete"
                or _parse_written_document(event) is not None
            ):
                source = _parse_written_document(event)
            elif "title" in _parse_update(event)[0]:
                source = _parse_update(event)[0]
        status = (
            "absent"
            if source is None
            else "current" if js.title(source) == title else "renamed"
        )
        yield message.message_id, key, title, js.title(source), status


def stream_echo_filter(data):
    return [
        (e.seq, e.operation_type, e.doc_key, e.cluster_time)
        for e in data.change_events
        if not _is_writeback_echo(e)
    ]


def stream_writeback_confirmation(data):
    events = group_by(
        _keyed_events(data),
        lambda event: (event.doc_key, double(_parse_update(event)[0].get("numLoc"))),
    )
    for message in deduplicate_by(data.insight_messages, "message_id"):
        doc, publish_time = load(message.payload), message.publish_time
        join_key = string(at(doc, "movie_id")), double(at(doc, "numLoc"))
        if None not in join_key:
            deadline = publish_time + timedelta(minutes=10)
            matches = [
                (e.seq, e.cluster_time)
                for e in events[join_key]
                if publish_time <= e.cluster_time <= deadline
            ]
            yield message.message_id, *join_key, *min(matches, default=(None, None))


def feature_table(data):
    for _, doc in _parse_documents(data):
        details = [
            js.cast_value(at(doc, field.path), field.type) for field in DETAIL_FIELDS
        ]
        for combination in itertools.product(
            *[js.as_list(at(doc, field.path)) for field in ARRAY_FIELDS]
        ):
            yield js.title(doc), *map(string, combination), *details


def _parse_csv_value(raw, sql_type):
    text = raw
    if '"' in raw:
        text = next(csv.reader([raw], strict=True))[0]
        if raw != '"' + text.replace('"', '""') + '"':
            raise ValueError(raw)
    if sql_type == "string" or not text:
        return text if raw and sql_type == "string" else None
    value = js.coerce_number(text) if sql_type == "double" else js.bigint(int(text))
    if value is None or not js.DECIMAL.fullmatch(text):
        raise ValueError(raw)
    return value


def import_feature_csv(data):
    for record in data.export_records:
        fields, in_quotes = [""], False
        for char in record.csv_text:
            in_quotes ^= char == '"'
            if char == "," and not in_quotes:
                fields.append("")
            else:
                fields[-1] += char
        try:
            values = [
                _parse_csv_value(raw, field.type)
                for raw, field in zip(fields, FEATURE_FIELDS, strict=True)
            ]
        except (ValueError, csv.Error):
            continue
        if not record.csv_text.startswith("title,cast,director,"):
            yield record.record_no, *values


def unwind_bridge_tables(data):
    for (doc_no, doc), field in itertools.product(_parse_documents(data), ARRAY_FIELDS):
        for position, element in enumerate(js.as_list(at(doc, field.path))):
            yield doc_no, field.path, position, js.movie_id(doc), string(element)


def rating_correlations(data):
    numeric_columns = [
        field.column for field in DETAIL_FIELDS if field.type != "string"
    ]
    movies = {
        repr([row.title, *[getattr(row, name) for name in numeric_columns]]): row
        for row in data.movies_full
    }
    for name in set(numeric_columns) - {"imdb_rating"}:
        pairs = [(getattr(row, name), row.imdb_rating) for row in movies.values()]
        pairs = [pair for pair in pairs if all(map(is_finite, pair))]
        has_variance = pairs and all(len(set(values)) > 1 for values in zip(*pairs))
        methods = ("linear", "ranked")
        yield name, len(pairs), *[
            statistics.correlation(*zip(*pairs), method=m) if has_variance else None
            for m in methods
        ]


def cast_separation(data):
    credits = {(row.cast_member, row.title, row.year) for row in data.movies_full}
    credits_by_actor = group_by(
        (credit for credit in credits if None not in credit[:2]),
        lambda credit: credit[0],
    )
    movies = {
        name: {credit[1:] for credit in group}
        for name, group in credits_by_actor.items()
    }
    frontier, distances = (
        sorted(movies, key=lambda name: (-len(movies[name]), name))[:1],
        {},
    )
    for distance in itertools.takewhile(lambda _: frontier, itertools.count()):
        distances |= dict.fromkeys(frontier, distance)
        frontier_movies = set().union(*[movies[name] for name in frontier])
        frontier = [
            name
            for name in movies
            if name not in distances and movies[name] & frontier_movies
        ]
    return [(name, len(movies[name]), distances.get(name)) for name in movies]


def additive_rating_effects(data):
    rows = data.training_rows
    title_counts = Counter(row.title for row in rows)
    mean = sum(row.imdb_rating / title_counts[row.title] for row in rows) / max(
        len(title_counts), 1
    )
    feature_index = {}
    features = ("location", "director", "cast_member")
    design = [
        [
            feature_index.setdefault((f, getattr(row, f)), len(feature_index))
            for f in features
        ]
        for row in rows
    ]
    matrix = np.eye(len(feature_index))
    rhs = np.zeros(len(feature_index))
    for row, indices in zip(rows, design):
        matrix[np.ix_(indices, indices)] += 1 / title_counts[row.title]
        rhs[indices] += (row.imdb_rating - mean) / title_counts[row.title]
    effects = np.linalg.solve(matrix, rhs)
    return [
        (*key, float(matrix[i, i] - 1), float(mean + effects[i]))
        for key, i in feature_index.items()
    ]


def request_feature_drift(data):
    requests_by_day = group_by(
        data.valid_requests, lambda request: request.requested_at.date()
    )
    for feature in ("cast_member", "director", "location"):
        vocabulary = {getattr(row, feature) for row in data.training_rows} | {None}
        for day, requests in requests_by_day.items():
            values = [getattr(request, feature) for request in requests]
            unseen = [value for value in values if value not in vocabulary]
            yield day, feature, len(values), values.count(None), len(unseen), len(
                set(unseen)
            )


def misordered_requests(data):
    features = ("cast_member", "director", "location")
    vocabularies = [
        {getattr(row, feature) for row in data.training_rows} - {None}
        for feature in features
    ]

    def count_known_values(values):
        return sum(
            value in vocabulary for value, vocabulary in zip(values, vocabularies)
        )

    for request in data.valid_requests:
        original_order = [getattr(request, feature) for feature in features]
        best_order = max(itertools.permutations(original_order), key=count_known_values)
        if count_known_values(best_order) > count_known_values(original_order):
            yield request.request_id, *best_order, count_known_values(
                best_order
            ), count_known_values(original_order)


def stale_features(data):
    def mean_rating(rows):
        ratings = [row[9] for row in rows if is_finite(row[9])]
        return statistics.fmean(ratings) if ratings else None

    stored = group_by(
        (tuple(vars(row).values()) for row in data.movies_full), lambda row: row[0]
    )
    recomputed = group_by(feature_table(data), lambda row: row[0])
    for title in {*stored, *recomputed} - {None}:
        old_rows = stored[title]
        new_rows = recomputed[title]
        match_status = (
            "current" if Counter(old_rows) == Counter(new_rows) else "changed"
        )
        status = (
            "missing" if not old_rows else "orphan" if not new_rows else match_status
        )
        yield title, status, len(old_rows), len(new_rows), mean_rating(
            old_rows
        ), mean_rating(new_rows)


def repair_warehouse(data):
    docs = _replay_events(data, _keyed_events(data))[0].values()
    expected = {
        (js.movie_id(doc), *_movie_values(doc))
        for doc in docs
        if not _invalid_snapshot_fields(doc)
    }
    stored = Counter(_warehouse_rows(data))
    yield from ((*row, "insert", 1) for row in expected - stored.keys())
    for row, excess_count in (stored - Counter(expected)).items():
        yield *row, "deduplicate" if row in expected else "delete", excess_count


def feed_anomalies(data):
    existing_keys = set(_replay_events(data, [])[0])
    max_times = {}
    for event in _keyed_events(data):
        key = event.doc_key
        operation = event.operation_type
        time = event.cluster_time
        if _parse_written_document(event) is None and operation not in (
            "update",
            "delete",
        ):
            continue
        if (operation == "insert") == (key in existing_keys):
            yield event.seq, (
                "exists" if key in existing_keys else "absent"
            ), key, operation, time
        max_times[key] = max(time, max_times.get(key, time))
        if time < max_times[key]:
            yield event.seq, "clock", key, operation, time
        if operation == "delete":
            existing_keys.discard(key)
        elif operation != "update":
            existing_keys.add(key)
