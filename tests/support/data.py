"""Helpers for reading and writing data folders as plain Python rows."""

import math
from collections import defaultdict
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelbridge.schemas import DATASETS
from tests.support.strict_json import at, load


def write_rows(path, dataset_name, rows):
    """Write tuples or dicts as a Parquet file with a dataset's schema."""
    schema = to_arrow_schema(StructType.fromDDL(DATASETS[dataset_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_folder(folder, **tables):
    """Write a data folder, using empty tables for any omitted datasets."""
    for name in DATASETS:
        write_rows(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return DataFolder(str(folder))


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate_by(rows, key):
    """Return the last row for each value of the `key` attribute, sorted by that value."""
    return [row for _, row in sorted({getattr(row, key): row for row in rows}.items())]


def is_finite(number):
    return number is not None and math.isfinite(number)


class DataFolder:
    """A data folder that exposes each dataset as an attribute."""

    def __init__(self, folder):
        self.folder = folder
        for name in DATASETS:
            rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            setattr(self, name, [SimpleNamespace(**row) for row in rows])

    def sql(self, statement):
        """Run DuckDB SQL over the datasets and return the result as an Arrow table."""
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in DATASETS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            return pa.table(connection.sql(statement))

    @cached_property
    def view(self):
        """Training view rows: warehouse movies joined to film locations and features on title."""
        locations_by_title = group_by(self.film_locations, lambda row: row.title)
        features_by_title = group_by(self.movies_full, lambda row: row.title)
        return [
            SimpleNamespace(**vars(feature_row), location=location_row.locations)
            for movie in self.warehouse_movies
            if movie.title is not None
            for location_row in locations_by_title[movie.title]
            for feature_row in features_by_title[movie.title]
        ]

    @cached_property
    def training_rows(self):
        return [row for row in self.view if is_finite(row.imdb_rating)]

    @cached_property
    def valid_requests(self):
        """Valid requests, deduplicated by request ID, with their feature values as named attributes."""
        requests = []
        for request in deduplicate_by(self.predict_requests, "request_id"):
            match at(load(request.body), "payload.row.values"):
                case [
                    str() | None as cast,
                    str() | None as director,
                    str() | None as location,
                ]:
                    features = dict(
                        cast_member=cast, director=director, location=location
                    )
                    requests.append(SimpleNamespace(**vars(request), **features))
        return requests
