"""Versioned storage for trained models and their evaluation metrics."""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from showtally.sources.folders import Folder

log = logging.getLogger(__name__)


class StoredModel:
    """A model persisted in a folder. Scoring always loads it from storage, so any job can score.

    Each training run writes a new version, which becomes current only once it is fully saved.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)

    @property
    def model_path(self) -> str:
        return self.folder.current_version("model")

    def quality(self) -> dict | None:
        """Return the metrics from the latest evaluation."""
        return self.folder.note("quality")

    def _new_version(self) -> AbstractContextManager[str]:
        return self.folder.new_version("model")

    def _save(self, model: MLWritable) -> None:
        with self._new_version() as path:
            model.save(path)

    def _report(self, **metrics: float | None) -> dict:
        log.info("%s in %s: %s", type(self).__name__, self.folder.path, metrics)
        self.folder.add_note("quality", metrics)
        return metrics
