"""The named queries: each is a function of a session and a data folder, and returns a DataFrame.

A query binds one job to the datasets of `schemas.DATASETS`. Jobs that write do so in a new scratch
workspace, so the data folder is only ever read. `sql/` restates the relational queries as plain DuckDB
SQL, which the tests compare them with.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("sync", "monitoring", "insights", "writeback", "features", "ratings")


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's queries by name."""
    module = import_module(f"{__name__}.{area}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return every query by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def get_reference_sql() -> dict[str, str]:
    """Return, by query name, the DuckDB statements over the datasets that give the same rows."""
    files = sorted(
        (resources.files(__name__) / "sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
