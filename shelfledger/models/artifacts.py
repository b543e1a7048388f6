"""Storage for training job artifacts: the fitted model, output tables and evaluation metrics."""

import json
import logging

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from shelfledger.scratch import resolve_output_dir
from shelfledger.sinks.folders import Folder

_LOG = logging.getLogger(__name__)


class ArtifactStore:
    """Stores the artifacts of one training job under ``<target>/<name>``."""

    def __init__(self, spark: SparkSession, target: str | None, name: str) -> None:
        self._folder = Folder(spark, f"{resolve_output_dir(spark, target)}/{name}")

    def train(
        self, train_df: DataFrame, *stages: Estimator | Transformer
    ) -> PipelineModel | None:
        """Fit a pipeline of ``stages`` and save it as ``model``. Return None if ``train_df`` is empty."""
        if train_df.isEmpty():
            _LOG.warning("%s: nothing to learn from", self._folder.path)
            return None
        model = Pipeline(stages=list(stages)).fit(train_df)
        model.write().overwrite().save(f"{self._folder.path}/model")
        return model

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the Parquet table ``name`` with ``df`` and read it back."""
        path = f"{self._folder.path}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def report(self, **metrics: float | None) -> None:
        """Log the metrics and write them to ``report.json``."""
        _LOG.info("%s: %s", self._folder.path, metrics)
        self._folder.write_text("report.json", json.dumps(metrics, indent=2))
