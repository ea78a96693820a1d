"""Input datasets and output locations for jobs."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelbridge.schemas import DATASETS, TEXT_DATASETS
from reelbridge.sources.channels import Landing, Topic
from reelbridge.sources.files import write_json_lines
from reelbridge.sources.scratch import new_scratch_path
from reelbridge.sources.storage import Location, VersionLog, unique_name
from reelbridge.sources.tables import Table, open_database
from reelbridge.sources.versioned import VersionedTable

# Minimum compressed bytes per task, and the bytes per core at which a scan needs no repartitioning.
_MIN_TASK_BYTES = 256 << 10
_MIN_SPLITTABLE_BYTES = 8 << 20


class JobRun(NamedTuple):
    """A job run's number, idempotency token, start time in epoch microseconds and metadata recorded at start."""

    number: int
    token: str
    started: int
    notes: dict


@dataclass(frozen=True)
class Workspace:
    """The shared folder and catalog database that hold a deployment's tables, topics and checkpoints."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Return an empty workspace in the shared scratch space."""
        return cls(
            spark, new_scratch_path(spark), f"reelbridge_{uuid.uuid4().hex[:12]}"
        )

    def folder(self, name: str) -> str:
        """Return the path of a folder under the workspace root."""
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint path for a stream."""
        return self.folder(f"checkpoints/{name}")

    def topic(self, name: str) -> Topic:
        """Return a handle to a topic."""
        return Topic(self.spark, self.folder(f"topics/{name}"))

    def landing(self, name: str, schema: str) -> Landing:
        """Return a landing zone, creating its folder so it can be streamed before any data arrives."""
        Location(self.spark, self.folder(name)).make_folder()
        return Landing(self.spark, self.folder(name), schema)

    def table(self, name: str) -> Table:
        """Return a handle to a warehouse table, which need not exist yet."""
        open_database(self.spark, self.database, self.folder("warehouse"))
        return Table(self.spark, f"{self.database}.{name}")

    def versioned(self, name: str) -> VersionedTable:
        """Return a handle to a versioned table, which need not exist yet."""
        return VersionedTable(self.spark, self.folder(f"versioned/{name}"))

    @contextmanager
    def run(self, job: str, **notes: object) -> Iterator[JobRun]:
        """Start a job's next run, or resume the previous run if its `with` block did not complete."""
        run_log = VersionLog(self.spark, self.folder(f"runs/{job}/started"))
        finished_dir = Location(self.spark, self.folder(f"runs/{job}/finished"))
        run_number = run_log.latest()
        if not run_number or (finished_dir / str(run_number)).exists():
            run_number += 1
            run_log.commit(
                run_number,
                {
                    "token": unique_name(),
                    "started": time.time_ns() // 1000,
                    "notes": notes,
                },
            )
        yield JobRun(run_number, **run_log.read(run_number))
        (finished_dir / str(run_number)).make_folder()


@dataclass(frozen=True)
class DataFolder:
    """A read-only folder that holds the datasets of `schemas.DATASETS`."""

    spark: SparkSession
    root: str

    def read(self, name: str, spread: bool = True) -> DataFrame:
        """Read a dataset with its declared schema."""
        return self.landing(name, spread).read()

    def landing(self, name: str, spread: bool = True) -> Landing:
        """Expose a dataset for batch or streaming reads; `spread` repartitions it and only helps when parsing text."""
        num_tasks = (
            self._parsing_tasks(name) if spread and name in TEXT_DATASETS else None
        )
        return Landing(self.spark, self._path(name), DATASETS[name], tasks=num_tasks)

    def attach(self, name: str, workspace: Workspace) -> Table:
        """Register a dataset as a table for reading, without copying it."""
        return workspace.table(name).attach(self._path(name), DATASETS[name])

    def copy(self, name: str, workspace: Workspace) -> Table:
        """Copy a dataset into a writable table."""
        table = workspace.table(name)
        table.replace(self.read(name))
        return table

    def dump(self, workspace: Workspace) -> str:
        """Export `movie_docs` as JSON Lines, the dump format that load jobs expect, and return the folder path."""
        folder = workspace.folder(f"dumps/{unique_name()}")
        write_json_lines(self.read("movie_docs"), folder)
        return folder

    def _parsing_tasks(self, name: str) -> int | None:
        """Choose a task count for a text dataset that is too small for its scan to use all cores."""
        size_bytes = Location(self.spark, self._path(name)).size()
        cores = self.spark.sparkContext.defaultParallelism
        if not 2 * _MIN_TASK_BYTES <= size_bytes < cores * _MIN_SPLITTABLE_BYTES:
            return None
        return min(cores, size_bytes // _MIN_TASK_BYTES)

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"
