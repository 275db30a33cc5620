"""Backtest a fitted model against holdout sales from later periods."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import union_all
from panelfit.functions.lines import on_line
from panelfit.operators.lines import line_moments
from panelfit.operators.panel import (
    GROUP_KEYS,
    OBSERVATION_COLUMNS,
    SalesTables,
    is_valid,
    prefilter_and_join_products,
)
from panelfit.operators.quantiles import INTERVAL_QUANTILES
from panelfit.session import checkpoint


def predict_holdout_sales(
    sales: SalesTables, products: DataFrame, tiles: DataFrame, noise_sd: float
) -> DataFrame:
    """Return ``actual`` log dollars with the ``prediction`` and its ``low`` and ``high`` bounds per valid observation.

    ``products`` has the ``path``, ``upc_id``, ``upc_index`` and ``first_t`` of the fitted products, whose trend lines
    are extrapolated. The prediction interval is normal, with the line's variance plus the noise variance.
    """
    prediction, variance = on_line(
        F.col("line"), F.col("t") - F.col("first_t"), F.col("acv")
    )
    predictive_sd = F.sqrt(variance + F.col("line.noise_variance"))
    bounds = [
        (prediction + NormalDist().inv_cdf(q) * predictive_sd).alias(name)
        for name, q in INTERVAL_QUANTILES.items()
    ]
    fitted_products = checkpoint(
        products.join(line_moments(tiles, noise_sd), ["path", "upc_index"])
    )
    valid_parts = (
        part.observations.where(is_valid()).select(*OBSERVATION_COLUMNS)
        for part in sales.parts()
    )
    joined = union_all(
        prefilter_and_join_products(observations, fitted_products)
        for observations in valid_parts
    )
    value_columns = (
        F.log("dollars").alias("actual"),
        prediction.alias("prediction"),
        *bounds,
    )
    return joined.select("path", "obs_id", "upc_id", "t", "dollars", *value_columns)


def score_predictions(predictions: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute ``bias``, ``rmse`` and interval ``coverage`` per group. They are null for groups with no predictions."""
    error = F.col("actual") - F.col("prediction")
    scores = predictions.groupBy("path").agg(
        F.count("*").alias("n_test"),
        F.avg(error).alias("bias"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.col("actual").between(F.col("low"), F.col("high")).cast("int")).alias(
            "coverage"
        ),
    )
    train_counts = groups.select("path", *GROUP_KEYS, F.col("n_obs").alias("n_train"))
    return train_counts.join(scores, "path", "left").fillna({"n_test": 0}).drop("path")
