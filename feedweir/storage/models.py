"""Persist a trained model alongside its evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from feedweir.storage import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelDirectory:
    """The write-once artifact directory of a training run. Use a new directory to retrain."""

    spark: SparkSession
    path: str

    def save_model(self, model: PipelineModel | None) -> None:
        """Save the model, unless it is ``None`` because there was no training data."""
        if model is not None:
            model.write().save(f"{self.path}/model")

    def load_model(self) -> PipelineModel | None:
        """Load the saved model, or return ``None`` if there is none."""
        path = f"{self.path}/model"
        return PipelineModel.load(path) if files.exists(self.spark, path) else None

    def report(self, scores: Mapping[str, Any]) -> None:
        """Save and log the model's evaluation metrics."""
        files.write_marker(self.spark, f"{self.path}/scores.json", dict(scores))
        log.info("model at %s: %s", self.path, dict(scores))

    def scores(self) -> dict[str, Any]:
        """Load the evaluation metrics saved by :meth:`report`."""
        return files.read_marker(self.spark, f"{self.path}/scores.json")
