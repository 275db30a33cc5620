"""Cluster new products by how quickly they gain distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.operators.sales_history import QUARTER, launch_weeks
from panelfit.session import checkpoint, get_task_count


def launch_shapes(observations: DataFrame) -> DataFrame:
    """Return the peak-normalized first-quarter ``acv`` curve of each launch that sold in every week of that quarter."""
    curve = F.sort_array(F.collect_list(F.struct("t", "acv")))["acv"]
    return (
        launch_weeks(observations)
        .where(F.col("time_since_start") < QUARTER)
        .groupBy("upc_id")
        .agg(curve.alias("curve"), F.max("acv").alias("peak"))
        .where(F.size("curve") == QUARTER)
        .select(
            "upc_id",
            F.transform(
                "curve", lambda acv: (acv / F.col("peak")).cast("double")
            ).alias("shape"),
        )
    )


def cluster_shapes(
    shapes: DataFrame, k: int, seed: int, n_init: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Add each shape's ``cluster`` (1..``k``) and ``distance`` to its centroid. Also return the centroids.

    Keeps the lowest-cost model of ``n_init`` k-means runs. Identical shapes share a cluster, and no cluster is
    empty if there are enough distinct shapes.
    """
    shapes = checkpoint(shapes)
    # K-means initialization depends on row order, so partition and sort by value to make it deterministic.
    shape_counts = shapes.groupBy("shape").agg(F.count("*").alias("copies"))
    points = checkpoint(
        shape_counts.repartition(
            get_task_count(shapes.sparkSession), "shape"
        ).sortWithinPartitions("shape")
    )
    clustered = shapes.withColumn("cluster", F.lit(1))
    k = min(k, points.count())
    if k > 1:
        kmeans = KMeans(weightCol="copies", k=k, initSteps=k, tol=1e-3)
        features = {"features": array_to_vector(F.col("shape"))}
        models = [
            kmeans.setSeed(seed + i).fit(points.withColumns(features))
            for i in range(n_init)
        ]
        best_model = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
        )
        predictions = best_model.transform(shapes.withColumns(features))
        clustered = _fill_empty_clusters(
            predictions.select(*shapes.columns, F.expr("prediction + 1 AS cluster")), k
        )
    centroids = _compute_centroids(clustered)
    return (
        clustered.join(F.broadcast(centroids), "cluster").select(
            *clustered.columns, _centroid_distance().alias("distance")
        ),
        centroids,
    )


def _fill_empty_clusters(clustered: DataFrame, k: int) -> DataFrame:
    """Fill each empty cluster with the shape farthest from its centroid, among clusters of several distinct shapes."""
    used_ids = {row.cluster for row in clustered.select("cluster").distinct().take(k)}
    for empty_id in sorted(set(range(1, k + 1)) - used_ids):
        splittable = _compute_centroids(
            clustered, (F.min("shape") != F.max("shape")).alias("mixed")
        ).where("mixed")
        farthest = (
            clustered.join(F.broadcast(splittable), "cluster")
            .orderBy(_centroid_distance().desc(), "shape")
            .first()
        )
        if farthest is None:
            break
        new_cluster = F.when(
            F.col("shape") == F.lit(farthest["shape"]), empty_id
        ).otherwise(F.col("cluster"))
        clustered = clustered.withColumn("cluster", new_cluster)
    return clustered


def _compute_centroids(clustered: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each cluster's size and centroid. With one row per cluster, the result is small enough to broadcast."""
    centroid = F.array(*[F.avg(F.col("shape")[week]) for week in range(QUARTER)])
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("n_upcs"), centroid.alias("mean_shape"), *extra_aggs
    )


def _centroid_distance() -> Column:
    return F.sqrt(
        sum(
            (F.col("shape")[week] - F.col("mean_shape")[week]) ** 2
            for week in range(QUARTER)
        )
    )
