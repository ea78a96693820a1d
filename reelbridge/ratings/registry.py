"""Save and load rating models by name and version."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from reelbridge.operators.joins import union_by_name
from reelbridge.ratings.model import EFFECTS_SCHEMA, RatingModel
from reelbridge.sources.storage import VersionLog, unique_name


@dataclass(frozen=True)
class ModelRegistry:
    """A directory-backed registry of named models. A version goes live when its metadata record is committed."""

    spark: SparkSession
    root: str

    def save(self, name: str, model: RatingModel, report: dict | None = None) -> int:
        """Save a model with its settings and an optional report, and return the new version."""
        effects_path = f"effects/{unique_name()}"
        # Training titles are stored alongside the effects, as rows with a null `feature`.
        union_by_name(model.effects, model.titles.toDF("value")).write.parquet(
            f"{self.root}/{name}/{effects_path}"
        )
        version = self.latest(name) + 1
        record = {
            "features": model.features,
            "intercept": model.intercept,
            "row_mean": model.row_mean,
            "effects": effects_path,
            "settings": model.settings,
            "report": report or {},
        }
        self._log(name).commit(version, record)
        return version

    def load(self, name: str, version: int | None = None) -> RatingModel:
        """Load a model version, defaulting to the latest."""
        record = self._record(name, version)
        model_df = self.spark.read.schema(EFFECTS_SCHEMA).parquet(
            f"{self.root}/{name}/{record['effects']}"
        )
        tables = model_df.where("feature IS NOT NULL"), model_df.where(
            "feature IS NULL"
        ).selectExpr("value AS title")
        features = tuple(record["features"])
        return RatingModel(
            features,
            record["intercept"],
            record["row_mean"],
            *tables,
            record["settings"],
        )

    def report(self, name: str, version: int | None = None) -> dict:
        """Return the report saved with a model version."""
        return self._record(name, version)["report"]

    def latest(self, name: str) -> int:
        """Return the latest committed version, or 0 if the model has never been saved."""
        return self._log(name).latest()

    def _record(self, name: str, version: int | None) -> dict:
        version = version or self.latest(name)
        if not version:
            raise LookupError(f"no model named {name} in {self.root}")
        return self._log(name).read(version)

    def _log(self, name: str) -> VersionLog:
        return VersionLog(self.spark, f"{self.root}/{name}/versions")
