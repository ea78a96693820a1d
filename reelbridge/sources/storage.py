"""File system operations that Spark's readers and writers do not provide."""

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each move is a round trip to the file system, so files from large writes are moved in parallel.
_FILE_MOVE_THREADS = 32
_FILES_PER_MOVE_THREAD = 16


def unique_name() -> str:
    """Return a name that is unique across writers, prefixed with the current time in epoch microseconds."""
    return f"{time.time_ns() // 1000}-{uuid.uuid4().hex[:12]}"


class Location:
    """A file or directory on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size of the file or directory in bytes, or 0 if it is missing."""
        return (
            self._files.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as required by the catalog."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def visible_names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete recursively. Use only on directories that the caller has just created."""
        self._files.delete(self._hadoop_path, True)

    def move_to(self, target: "Location") -> None:
        """Commit a staged file by moving it to its final path."""
        self.rename(target)

    def rename(self, target: "Location") -> None:
        """Rename a file or directory, failing if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small metadata file."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small metadata file, which must not already exist."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{unique_name()}"
        )
        temp_file.write_text(text)
        temp_file.move_to(self)

    def write_text(self, text: str) -> None:
        """Create a small file non-atomically. Use only for paths not yet visible to readers."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class VersionLog:
    """A commit log stored as a directory of numbered JSON records, one per version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        names = self._folder.visible_names()
        self._known = int(names[-1].removesuffix(".json")) if names else 0

    def latest(self) -> int:
        """Return the latest version, or 0 if the log is empty."""
        version = self._known
        while self._file(version + 1).exists():
            version += 1
        self._known = version
        return version

    def read(self, version: int) -> dict:
        """Return a version's record."""
        if not self._file(version).exists():
            raise FileNotFoundError(f"{self._folder.path} has no version {version}")
        return json.loads(self._file(version).read_text())

    def commit(self, version: int, record: dict) -> None:
        """Commit a version, failing if another writer has already committed it."""
        self._file(version).create_text(json.dumps(record))

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:012d}.json"


def append_files(
    df: DataFrame,
    file_format: str,
    path: str,
    idempotency_key: str | None = None,
    staging_path: str | None = None,
) -> None:
    """Append rows to a directory, exactly once per `idempotency_key`.

    The rows are staged first, and a commit marker named after the key records the completed write before
    any file is moved to the target. A retry finds the marker and moves only the remaining files.
    """
    spark = df.sparkSession
    target_dir = Location(spark, path)
    staging_dir = Location(spark, staging_path or f"{path}/_staging")
    commit_marker = staging_dir / f"{idempotency_key or unique_name()}.receipt"
    if not commit_marker.exists():
        attempt_id = unique_name()
        df.write.format(file_format).save(f"{staging_dir.path}/{attempt_id}")
        commit_marker.create_text(attempt_id)
    attempt_id = commit_marker.read_text()
    attempt_dir = staging_dir / attempt_id
    target_dir.make_folder()

    def move_files(names: list[str]) -> None:
        for name in names:
            (attempt_dir / name).move_to(target_dir / f"{attempt_id}-{name}")

    pending = attempt_dir.visible_names()
    with ThreadPoolExecutor(_FILE_MOVE_THREADS) as pool:
        list(
            pool.map(
                move_files,
                [
                    pending[i : i + _FILES_PER_MOVE_THREAD]
                    for i in range(0, len(pending), _FILES_PER_MOVE_THREAD)
                ],
            )
        )


def append_id_column() -> Column:
    """Return the ID of the `append_files` call that wrote each row; empty for files written directly by Spark."""
    return F.substring_index("_metadata.file_name", "part-", 1)


def list_append_ids(df: DataFrame) -> set[str]:
    """Return the append IDs (see `append_id_column`) of a DataFrame's input files without opening them."""
    return {path.rpartition("/")[2].partition("part-")[0] for path in df.inputFiles()}
