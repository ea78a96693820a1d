"""Materialize intermediate tables of corpus jobs so that they survive executor loss and free disk space early."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelbridge.sources.scratch import materialize, new_scratch_path
from reelbridge.sources.storage import Location

_INTERMEDIATE_WRITE_CONF = {
    # Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def settle(df: DataFrame) -> DataFrame:
    """Materialize a corpus-sized DataFrame; an enclosing `short_lived` block deletes the result."""
    with _intermediate_write_conf(df.sparkSession):
        return materialize(df)


class Steps:
    """Context manager that deletes its intermediate tables on exit."""

    def __init__(self) -> None:
        self._made: list[Location] = []

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_) -> None:
        for location in self._made:
            location.remove()

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to scratch storage. The result must not be read after the block exits."""
        spark = df.sparkSession
        path = new_scratch_path(df.sparkSession)
        self._made.append(Location(spark, path))
        with _intermediate_write_conf(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _intermediate_write_conf(spark: SparkSession) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key) for key in _INTERMEDIATE_WRITE_CONF}
    try:
        for key, value in _INTERMEDIATE_WRITE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)
