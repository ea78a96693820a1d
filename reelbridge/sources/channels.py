"""Append-only file sources that support both batch and streaming reads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelbridge.functions.json_values import to_single_line
from reelbridge.sources.storage import Location, append_files


@dataclass(frozen=True)
class Landing:
    """Files with a declared schema delivered by an upstream system, such as the change feed.

    Set `tasks` to repartition the input when there are too few files to use all cores.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    tasks: int | None = None

    def read(self) -> DataFrame:
        """Read all files currently in the landing zone."""
        return self._spread(
            self.spark.read.load(self.path, self.file_format, self.schema)
        )

    def stream(self) -> DataFrame:
        """Read the landing zone as a stream."""
        path = self.path
        if Location(self.spark, self.path).is_file():
            # The streaming file source accepts directories and glob patterns, but not a single file.
            directory, separator, name = path.rpartition("/")
            path = f"{directory}{separator}{{{name}}}"
        return self._spread(
            _stream_reader(self.spark, self.files_per_batch).load(
                path, self.file_format, self.schema
            )
        )

    def deliver(self, df: DataFrame, once: str | None = None) -> None:
        """Append rows to the landing zone, using `once` as an optional idempotency key."""
        append_files(df, self.file_format, self.path, once)

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks) if self.tasks else df


@dataclass(frozen=True)
class Topic:
    """A directory of UTF-8 JSON messages, one per line, read as `publish_time` and `payload`.

    Messages published together share a publish time, which is encoded in their file names.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def publish(self, messages_df: DataFrame, once: str | None = None) -> None:
        """Append one message per `payload`, using `once` as an optional idempotency key."""
        append_files(
            messages_df.select(to_single_line(F.col("payload"))),
            "text",
            self.path,
            once,
        )

    def read(self, since: int = 0) -> DataFrame:
        """Read the messages published so far, pruning files older than `since` (epoch microseconds)."""
        Location(self.spark, self.path).make_folder()
        messages_df = _as_messages(self.spark.read.text(self.path))
        return (
            messages_df.where(F.unix_micros("publish_time") >= since)
            if since
            else messages_df
        )

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        Location(self.spark, self.path).make_folder()
        return _as_messages(
            _stream_reader(self.spark, self.files_per_batch).text(self.path)
        )


# Any source that streams messages with `publish_time` and `payload` columns.
Subscription = Topic | Landing


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark silently skips files over a week older than the newest, such as those restored from a backup.
    reader = spark.readStream.option("maxFileAge", "365000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _as_messages(lines_df: DataFrame) -> DataFrame:
    file_name_micros = F.regexp_extract(
        "_metadata.file_name", r"^(\d{16})-", 1
    ).try_cast("bigint")
    publish_time = F.coalesce(
        F.timestamp_micros(file_name_micros), "_metadata.file_modification_time"
    )
    return lines_df.select(
        publish_time.alias("publish_time"), F.col("value").alias("payload")
    )
