"""Versioned storage for trained models and their holdout metrics."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from airtally.session import run_concurrently
from airtally.storage.paths import HadoopPath


class ModelRegistry:
    """Stores numbered versions of a model at `<folder>/<version>/model`, each alongside a `quality` metrics table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = HadoopPath.of(spark, folder)

    def save(self, model: PipelineModel, metrics: DataFrame) -> None:
        """Save a new version, retaining earlier ones. It becomes visible only once its `_SUCCESS` marker is written."""
        version_dir = self._folder / f"{max(self._numbers(), default=0) + 1}"
        run_concurrently(
            self._spark,
            [
                lambda: model.save(str(version_dir / "model")),
                lambda: metrics.write.parquet(str(version_dir / "quality")),
            ],
        )
        (version_dir / "_SUCCESS").write_text("")

    def load(self) -> PipelineModel:
        """Load the latest model."""
        return PipelineModel.load(str(self._latest() / "model"))

    def quality(self) -> DataFrame:
        """Return the latest model's holdout metrics."""
        return self._spark.read.parquet(str(self._latest() / "quality"))

    def _numbers(self) -> list[int]:
        return [int(name) for name in self._folder.child_names() if name.isdigit()]

    def _latest(self) -> HadoopPath:
        committed_versions = [
            version
            for version in self._numbers()
            if (self._folder / f"{version}/_SUCCESS").exists()
        ]
        if not committed_versions:
            raise FileNotFoundError(f"no model is stored in {self._folder}")
        return self._folder / f"{max(committed_versions)}"
