"""Persist training outputs from the panel data: fitted models, evaluation metrics and cluster means."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.operators.forecasting import TrainingResult
from panelfit.operators.launch_shapes import cluster_shapes, launch_shapes
from panelfit.sources.folders import Folder
from panelfit.sources.stored_tables import StoredTable

log = logging.getLogger(__name__)


def save_training_result(result: TrainingResult, location: str) -> DataFrame:
    """Save the model, write its held-out metrics and path to the ``quality`` table, and return the predictions."""
    model_path = None
    if result.model is not None:
        model_path = f"{Folder(location).uri}/model-{uuid.uuid4().hex[:12]}"
        result.model.save(model_path)
    quality = result.quality.withColumn("model", F.lit(model_path).cast("string"))
    quality_table = StoredTable(quality.sparkSession, f"{location}/quality").replace(
        quality
    )
    log.info("held-out quality: %s", quality_table.read().first().asDict())
    return result.predictions


def cluster_launches(
    observations: DataFrame, location: str, k: int, seed: int
) -> DataFrame:
    """Cluster product launches by the shape of their first-quarter sales curve, and store each cluster's mean shape."""
    clustered, means = cluster_shapes(launch_shapes(observations), k, seed)
    StoredTable(observations.sparkSession, f"{location}/mean_shapes").replace(means)
    return clustered
