"""Warehouse tables and views: plain Parquet tables in the session's catalog."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelbridge.sources.scratch import empty_dataframe
from reelbridge.sources.storage import Location, append_files, unique_name

_CATALOG_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)
_REWRITES_SUFFIX = ".rewrites"
_DESCRIPTION_FILE = "_description"
_SCHEMA_FILE = "_schema"
_SUCCESS_MARKER = "_SUCCESS"


class MissingTableError(LookupError):
    """Raised when a table that a job requires, but does not create, is missing."""


@dataclass(frozen=True)
class Table:
    """An unpartitioned, single-writer catalog table, such as `warehouse.movies`.

    `replace` writes to a new directory and then updates the table location, so readers and restarted jobs see
    either the old rows or the new ones, and the new rows may be derived from the old. Old directories are retained.
    """

    spark: SparkSession
    name: str

    def __post_init__(self) -> None:
        validate_catalog_name(self.name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def require(self) -> None:
        """Raise `MissingTableError` if the table does not exist."""
        if not self.exists():
            raise MissingTableError(f"table {self.name} does not exist")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def companion(self, suffix: str) -> "Table":
        """Return the auxiliary table with the given suffix, such as a quarantine table."""
        return Table(self.spark, f"{self.name}_{suffix}")

    def attach(self, path: str, schema: str) -> "Table":
        """Register existing Parquet files as an external table, unless the table exists. No data is copied."""
        uri = Location(self.spark, path).qualified()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet LOCATION {_quote_sql_string(uri)}"
        )
        return self

    def ensure(self, schema: StructType | str) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.create_if_absent(empty_dataframe(self.spark, schema))
        return self

    def create_if_absent(self, df: DataFrame, description: str = "") -> bool:
        """Create the table from `df` if it does not exist, and return whether it was created."""
        if self.exists():
            return False
        data_path = self._new_folder()
        description_file = (
            Location(self.spark, _rewrites_folder(data_path)) / _DESCRIPTION_FILE
        )
        if description and not description_file.exists():
            description_file.create_text(description)
        df.write.parquet(data_path)
        self.spark.catalog.createTable(
            self.name, data_path, "parquet", df.schema, description
        )
        return True

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`, creating the table if needed."""
        if self.create_if_absent(df):
            return
        data_path = self._new_folder()
        self._conformed(df).write.parquet(data_path)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(data_path)}"
        )

    def replace_and_quarantine(
        self,
        df: DataFrame,
        columns: Sequence[str],
        quarantine: "Table",
        quarantine_columns: Sequence[str],
    ) -> None:
        """Overwrite this table with the valid rows (null `reason`) and `quarantine` with the rejected rows.

        The tables receive `columns` and `quarantine_columns` respectively. The rows are computed and written
        in a single pass, into two partition directories that then become the tables' data directories.
        """
        staging_dir = (
            Location(self.spark, _rewrites_folder(self._new_folder()))
            / f"_split-{unique_name()}"
        )
        flagged_df = df.selectExpr(
            *dict.fromkeys([*columns, *quarantine_columns]),
            "reason IS NOT NULL AS refused",
        )
        flagged_df.write.partitionBy("refused").parquet(staging_dir.path)
        quarantine._adopt(
            staging_dir / "refused=true", df.select(*quarantine_columns).schema
        )
        self._adopt(staging_dir / "refused=false", df.select(*columns).schema)
        staging_dir.remove()

    def append(
        self, df: DataFrame, once: str | None = None, create: bool = False
    ) -> None:
        """Append rows, using `once` as an optional idempotency key. The table must exist unless `create` is set."""
        if create:
            self.ensure(df.schema)
        self.require()
        location = self._location()
        append_files(
            self._conformed(df),
            "parquet",
            location,
            once,
            f"{_rewrites_folder(location)}/_staging",
        )
        self.spark.catalog.refreshTable(self.name)

    def _adopt(self, staging_dir: Location, schema: StructType) -> None:
        """Replace the table's data with staged files, which may contain extra columns."""
        staging_dir.make_folder()
        if self.exists() and self.read().schema.simpleString() != schema.simpleString():
            self.replace(self.spark.read.schema(schema).parquet(staging_dir.path))
            return
        (staging_dir / _SCHEMA_FILE).write_text(schema.json())
        (staging_dir / _SUCCESS_MARKER).write_text("")
        data_path = self._new_folder()
        Location(self.spark, _rewrites_folder(data_path)).make_folder()
        staging_dir.rename(Location(self.spark, data_path))
        if self.exists():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(data_path)}"
            )
        else:
            self.spark.catalog.createTable(self.name, data_path, "parquet", schema)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            [df[f.name].cast(f.dataType).alias(f.name) for f in self.read().schema]
        )

    def _location(self) -> str:
        details = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )
        if (
            details.get("provider", "").lower() != "parquet"
            or {"partition_columns", "num_buckets"} & details.keys()
        ):
            raise ValueError(
                f"{self.name} is not a plain Parquet table without partitions or buckets"
            )
        return details["location"].rstrip("/")

    def _new_folder(self) -> str:
        if self.exists():
            location = self._location()
        else:
            catalog = self.spark.catalog
            database, _, table = self.name.rpartition(".")
            database_info_df = self.spark.sql(
                f"DESCRIBE DATABASE {database or catalog.currentDatabase()}"
            )
            location = f"{dict(database_info_df.collect())['Location']}/{table}"
        return f"{_rewrites_folder(location)}/{unique_name()}"


def open_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a catalog database located at `path` if it does not exist.

    Spark's in-memory catalog does not persist across processes, so tables left in the directory by an earlier
    run are re-registered, each at its latest successful write.
    """
    if spark.catalog.databaseExists(validate_catalog_name(name)):
        return
    database_dir = Location(spark, path)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(database_dir.qualified())}"
    )
    for entry in database_dir.visible_names():
        if entry.endswith(_REWRITES_SUFFIX):
            _register_last_write(
                f"{name}.{entry.removesuffix(_REWRITES_SUFFIX)}", database_dir / entry
            )


def _register_last_write(table_name: str, rewrites: Location) -> None:
    completed = [
        rewrites / name
        for name in rewrites.visible_names()
        if (rewrites / name / _SUCCESS_MARKER).exists()
    ]
    if completed:
        description_file = rewrites / _DESCRIPTION_FILE
        description = description_file.read_text() if description_file.exists() else ""
        schema_file = completed[-1] / _SCHEMA_FILE
        schema = (
            StructType.fromJson(json.loads(schema_file.read_text()))
            if schema_file.exists()
            else None
        )
        rewrites.spark.catalog.createTable(
            table_name, completed[-1].qualified(), "parquet", schema, description
        )


def replace_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a non-materialized catalog view and return it as a DataFrame."""
    spark.sql(f"CREATE OR REPLACE VIEW {validate_catalog_name(name)} AS {query}")
    return spark.table(name)


def recreate_session_view(df: DataFrame, name: str) -> DataFrame:
    """Drop and recreate a session-scoped temporary view of `df` and return it as a DataFrame."""
    df.sparkSession.catalog.dropTempView(name)
    df.createTempView(name)
    return df.sparkSession.table(name)


def validate_catalog_name(name: str) -> str:
    """Validate that a catalog name is safe to interpolate into SQL, and return it."""
    if not _CATALOG_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a dotted name of letters, digits and underscores"
        )
    return name


def _rewrites_folder(location: str) -> str:
    """Return the directory that holds all rewrites of a table, a sibling of its original location."""
    parent = location.rpartition("/")[0]
    return parent if parent.endswith(_REWRITES_SUFFIX) else location + _REWRITES_SUFFIX


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
