"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import functools
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelbridge.sources.storage import Location, unique_name

# The directories created by `materialize` inside the current `short_lived` block.
_temp_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """Name a new folder under `spark.checkpoint.dir`, the cluster's shared scratch space."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/reelbridge-{unique_name()}"


@functools.cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="reelbridge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame; `limit(0)` lets the optimizer prune it instead of running Python tasks."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch space and read it back, truncating its lineage.

    Uses Parquet rather than `checkpoint()` so that downstream plans can prune columns and choose join
    strategies from the actual data size.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    if (locations := _temp_locations.get()) is not None:
        locations.append(Location(rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running streams do not leak scratch files."""
    locations: list[Location] = []
    token = _temp_locations.set(locations)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for location in locations:
            location.remove()


class IterationState:
    """Materialized state of an iterative algorithm; each step deletes the previous step's files."""

    def __init__(self) -> None:
        self._folder: Location | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state; the previous one may be its input, but cannot be read afterwards."""
        previous_dir, self._folder = self._folder, Location(
            rows.sparkSession, new_scratch_path(rows.sparkSession)
        )
        state_df = _write_and_read_back(rows, self._folder.path)
        if previous_dir:
            previous_dir.remove()
        return state_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits; lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
