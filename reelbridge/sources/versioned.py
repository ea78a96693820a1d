"""Partitioned Parquet tables that support streaming merges.

Plain Parquet tables cannot update multiple partitions atomically or track committed micro-batches.
Here each write goes to a new directory, and a small versioned manifest then lists the live directories.

Updates are merge-on-read: a merge writes only the rows for the changed keys, plus a tombstone per key that
hides older rows from readers. A partition is compacted once its deltas are as large as its base, so the
amortized write cost of a merge is proportional to its batch size.
"""

import copy
import time
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbridge.functions.scalars import DAY_MICROS
from reelbridge.session import shuffle_partitions
from reelbridge.sources.scratch import materialize, short_lived
from reelbridge.sources.storage import Location, VersionLog, unique_name

# Maximum number of directories per partition before its deltas are compacted into one.
MAX_FOLDERS = 32

# How long a directory stays available to readers after the manifest stops referencing it.
RETENTION_SETTING = "spark.reelbridge.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 6 * 3600

# Small row groups let multiple tasks read a hot partition's file in parallel.
_ROW_GROUP_BYTES = 4 << 20

Transform = Callable[[DataFrame], DataFrame]


class MicroBatch(NamedTuple):
    """A micro-batch, identified by its stream ID (fixed by the checkpoint) and batch number."""

    stream: str
    number: int

    @property
    def token(self) -> str:
        """An idempotency key for the batch, safe to pass as `once`."""
        return f"{self.stream}-{self.number}"


def partition_by_hash(spark: SparkSession, column: str) -> str:
    """Return a hash partitioning expression for a key column, with one bucket per shuffle partition."""
    return f"pmod(xxhash64({column}), {shuffle_partitions(spark)})"


def partition_by_day(column: str) -> str:
    """Return a partitioning expression that maps a timestamp to UTC days since the epoch."""
    return f"floor(unix_micros({column}) / {DAY_MICROS})"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class VersionedTable:
    """A table whose writes are atomic, limited to the affected partitions and idempotent per micro-batch.

    Supports one writer at a time. Partition IDs are integers computed by a SQL expression (see
    `partition_by_hash` and `partition_by_day`); only these IDs are collected to the driver.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = path
        self._log = VersionLog(spark, f"{path}/versions")
        # Maps each directory created by this writer to the time it was superseded, or None while it is live.
        self._made: dict[str, float | None] = {}

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        return self._log.latest()

    def companion(self, suffix: str) -> "VersionedTable":
        """Return the auxiliary table with the given suffix, such as a stream's state table."""
        return VersionedTable(self.spark, f"{self.folder}_{suffix}")

    def ensure(
        self,
        schema: str,
        partition_expr: str,
        rows: DataFrame | None = None,
        key: Sequence[str] = (),
    ) -> "VersionedTable":
        """Create the table if it does not exist, optionally initialized with `rows`.

        Merges require a `key`, which must determine the partition. Keys need not be unique, and matching is null-safe.
        """
        if not self.exists():
            manifest = dict(
                id=unique_name(),
                schema=schema,
                partitioning=partition_expr,
                key=list(key),
            )
            manifest.update(folders={}, bytes={}, batches={})
            if rows is not None:
                self._add(_with_version(rows, 1), manifest)
            self._log.commit(1, manifest)
        return self

    @property
    def id(self) -> str:
        """The unique table ID, which differs even from that of an earlier table at the same path."""
        return self._state()["id"]

    @property
    def partitioning(self) -> str:
        """The partition expression, fixed at table creation."""
        return self._state()["partitioning"]

    def partitions(self) -> list[int]:
        """List the partitions that have been written to."""
        return sorted(map(int, self._state()["folders"]))

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """List the partitions that the rows belong to."""
        return [
            row[0] for row in rows.selectExpr(self.partitioning).distinct().collect()
        ]

    def live_folders(self, partitions: Iterable[int] | None = None) -> list[str]:
        """List the directories referenced by the current manifest; a retention job may expire the others."""
        return self._paths(self._state(), partitions)

    def read(
        self, partitions: Iterable[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions at `version` (the latest by default), with snapshot isolation."""
        return self._visible(self._log.read(version or self.version()), partitions)

    def matching(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read the stored rows that match `rows` on `join_keys`, the key columns that determine the partition."""
        keys_df = rows.select(F.struct(*join_keys).alias("_wanted")).distinct()

        def filter_by_keys(stored_df: DataFrame) -> DataFrame:
            return stored_df.join(
                keys_df, F.struct(*join_keys) == F.col("_wanted"), "left_semi"
            )

        return self._visible(self._state(), self.partitions_of(rows), filter_by_keys)

    def unseen(self, rows: DataFrame, key: str) -> DataFrame:
        """Deduplicate `rows` and drop those whose key is already stored. Rows sharing a key must be identical."""
        stored_keys_df = self.read(self.partitions_of(rows)).select(key)
        distinct_df = rows.distinct()
        # Semi-join the stored keys against the small batch first to avoid shuffling them.
        return distinct_df.join(
            stored_keys_df.join(distinct_df, key, "left_semi"), key, "left_anti"
        )

    def write(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        condense: Transform | None = None,
    ) -> None:
        """Append rows. If `condense` is given, first use it to compact partitions that have doubled in size."""
        version = self.version()
        previous_manifest = self._log.read(version)
        if _is_batch_committed(previous_manifest, batch):
            return
        manifest = copy.deepcopy(previous_manifest)
        if condense:
            self._rewrite_grown(manifest, condense, version)
        self._add(_with_version(rows, version + 1), manifest)
        self._gather_appends(manifest)
        if batch:
            manifest["batches"][batch.stream] = batch.number
        if manifest != previous_manifest:
            self._log.commit(version + 1, manifest)
            self.expire(
                float(
                    self.spark.conf.get(
                        RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS)
                    )
                )
            )

    def upsert(
        self, rows: DataFrame, keys_df: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Atomically delete the stored rows that match `keys_df` and insert `rows`."""
        tombstones_df = (
            keys_df.select(*self._key()).distinct().withColumn("_marker", F.lit(True))
        )
        self.write(
            tombstones_df.unionByName(rows, allowMissingColumns=True),
            batch,
            condense=_identity,
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Replace the stored rows whose keys appear in `changes_df` with `merge_fn(matched rows, changes_df)`."""
        if _is_batch_committed(self._state(), batch):
            return
        with short_lived():
            changes_df = materialize(changes_df)
            self.upsert(
                merge_fn(self.matching(changes_df, self._key()), changes_df),
                changes_df,
                batch,
            )

    def expire(self, retention_seconds: float = 0) -> None:
        """Delete directories created by this writer that have been unreferenced for at least `retention_seconds`.

        Runs after every commit with the configured retention. Directories from earlier runs are never deleted.
        """
        live_paths = set(self.live_folders())
        now = time.monotonic()
        for path in self._made.keys() - live_paths:
            self._made[path] = self._made[path] or now
            if now - self._made[path] >= retention_seconds:
                Location(self.spark, path).remove()
                del self._made[path]

    def _state(self) -> dict:
        return self._log.read(self.version())

    def _key(self) -> list[str]:
        if key := self._state()["key"]:
            return key
        raise ValueError(f"{self.folder} was created without a key")

    def _paths(
        self, manifest: dict, partitions: Iterable[int | str] | None, skip: int = 0
    ) -> list[str]:
        dirs = manifest["folders"]
        selected = sorted(dirs if partitions is None else set(map(str, partitions)))
        return [
            f"{self.folder}/data/{name}/part={part}"
            for part in selected
            for name in dirs.get(part, [])[skip:]
        ]

    def _scan(self, manifest: dict, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{manifest['schema']}, _version bigint, _marker boolean"
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _visible(
        self,
        manifest: dict,
        partitions: Iterable[int | str] | None,
        prefilter: Transform = _identity,
    ) -> DataFrame:
        """Read the rows not deleted by a later tombstone, applying `prefilter` to both sides before the anti join."""
        partitions = None if partitions is None else list(partitions)
        rows = prefilter(
            self._scan(manifest, self._paths(manifest, partitions)).where(
                "_marker IS NULL"
            )
        )
        # Tombstones in a partition's base directory have no older rows to delete.
        if manifest["key"] and (
            delta_paths := self._paths(manifest, partitions, skip=1)
        ):
            key = F.struct(*manifest["key"])
            tombstones_df = prefilter(
                self._scan(manifest, delta_paths).where("_marker")
            )
            tombstones_df = tombstones_df.select(
                key.alias("_hidden"), F.col("_version").alias("_since")
            )
            rows = rows.join(
                tombstones_df,
                (key == F.col("_hidden")) & F.expr("_version < _since"),
                "left_anti",
            )
        return rows.drop("_version", "_marker")

    def _rewrite_grown(self, manifest: dict, condense: Transform, version: int) -> None:
        if to_compact := [
            part
            for part, (base, *deltas) in manifest["bytes"].items()
            if sum(deltas) >= base
        ]:
            rows = condense(self._visible(manifest, to_compact))
            _truncate(manifest, to_compact, 0)
            self._add(_with_version(rows, version), manifest)

    def _gather_appends(self, manifest: dict) -> None:
        """Compact the deltas of partitions with too many directories. The base is skipped because it may be large."""
        if fragmented := [
            part
            for part, names in manifest["folders"].items()
            if len(names) > MAX_FOLDERS
        ]:
            deltas_df = self._scan(manifest, self._paths(manifest, fragmented, skip=1))
            _truncate(manifest, fragmented, 1)
            self._add(deltas_df, manifest)

    def _add(self, rows: DataFrame, manifest: dict) -> None:
        name = unique_name()
        data_dir = Location(self.spark, f"{self.folder}/data/{name}")
        # Rebalance to limit the number of files per partition and split skewed partitions across tasks.
        rebalanced_df = rows.withColumn("part", F.expr(manifest["partitioning"])).hint(
            "rebalance", "part"
        )
        rebalanced_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            "part"
        ).parquet(data_dir.path)
        for entry in data_dir.visible_names():
            part = entry.removeprefix("part=")
            partition_dir = data_dir / entry
            manifest["folders"].setdefault(part, []).append(name)
            manifest["bytes"].setdefault(part, []).append(partition_dir.size())
            self._made[partition_dir.path] = None


def _with_version(rows: DataFrame, version: int) -> DataFrame:
    return rows.withColumn("_version", F.lit(version).cast("bigint"))


def _truncate(manifest: dict, partitions: list[str], num_dirs: int) -> None:
    """Keep only the first `num_dirs` directories of each given partition in the manifest."""
    for entries in (manifest["folders"], manifest["bytes"]):
        for part in partitions:
            if retained := entries.pop(part)[:num_dirs]:
                entries[part] = retained


def _is_batch_committed(manifest: dict, batch: MicroBatch | None) -> bool:
    return (
        batch is not None and manifest["batches"].get(batch.stream, -1) >= batch.number
    )
