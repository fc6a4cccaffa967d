"""Model persistence, using the same numbered versioning as published tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillworks.sources.tables import get_current_version_path, stage_next_version


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Publish `model` as the latest version at `path`."""
    with stage_next_version(spark, path) as staging_path:
        model.write().session(spark).save(staging_path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version from `path`."""
    return (
        PipelineModel.read().session(spark).load(get_current_version_path(spark, path))
    )
