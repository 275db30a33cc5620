"""Tests for the ML models: holdout accuracy, look-ahead leakage, and insufficient training data."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from panelfit.operators.forecasting import predict_delisting_risk, forecast_dollars
from panelfit.operators.launch_shapes import cluster_shapes
from panelfit.plans.learning import cluster_launches, save_training_result
from panelfit.sources.stored_tables import StoredTable
from panelfit.sources.tables import read_sales
from tests.builders import make_observations, make_products, read_valid_observations
from tests.compare import assert_same_rows

CUTOFF = 143


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def weekly(large_dir):
    return (
        read_valid_observations(large_dir)
        .groupby(["upc_id", "t"])
        .agg({"dollars": "sum", "acv": "max"})
        .unstack()
    )


def test_forecasts_outperform_last_value_baseline(spark, large_dir, weekly, tmp_path):
    sales = read_sales(spark, large_dir)
    predictions = save_training_result(
        forecast_dollars(sales.observations, sales.products, CUTOFF), str(tmp_path)
    ).toPandas()
    predictions = predictions.pivot(index="upc_id", columns="t")
    active_sales = weekly.dollars.dropna(subset=[CUTOFF])
    actual = active_sales[list(range(144, 157))].values
    np.testing.assert_allclose(predictions.actual, actual)
    forecasts = (predictions.forecast.values, active_sales[[CUTOFF]].values)
    model_error, baseline_error = (
        np.nanmean(np.abs(np.log(forecast / actual))) for forecast in forecasts
    )
    assert (
        np.isfinite(np.log(predictions.forecast.values)).all()
        and model_error < 0.92 * baseline_error
    )

    metrics = StoredTable(spark, f"{tmp_path}/quality").read().first()
    assert (metrics.log_error, metrics.last_value_log_error) == pytest.approx(
        (model_error, baseline_error)
    )
    assert LinearRegressionModel.load(metrics.model).numFeatures > 0


def test_delisted_products_have_higher_risk_scores(spark, large_dir, weekly, tmp_path):
    sales = read_sales(spark, large_dir)
    predictions = save_training_result(
        predict_delisting_risk(sales.observations, sales.products, CUTOFF),
        str(tmp_path),
    )
    predictions = predictions.toPandas().set_index("upc_id")
    last_weeks = weekly.dollars.dropna(subset=[CUTOFF])[[153, 154, 155, 156]]
    assert predictions.delisted.to_dict() == last_weeks.isna().all(axis=1).to_dict()
    margins = np.subtract.outer(
        predictions.risk[predictions.delisted].values,
        predictions.risk[~predictions.delisted].values,
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert predictions.risk.between(0, 1).all() and auc > 0.85

    metrics = StoredTable(spark, f"{tmp_path}/quality").read().first()
    assert metrics.auc == pytest.approx(auc)
    assert LogisticRegressionModel.load(metrics.model).numFeatures > 0


def test_observations_after_cutoff_do_not_affect_predictions(spark, odd_dir):
    sales = read_sales(spark, odd_dir)
    modified_df = sales.observations.withColumn(
        "dollars", F.expr(f"IF(t > {CUTOFF}, t % 3 * 1000, dollars)")
    )
    variants = (sales.observations, modified_df.where("t < 150"))
    forecasts = [
        forecast_dollars(df, sales.products, CUTOFF).predictions for df in variants
    ]
    assert_same_rows(*(forecast.drop("actual").collect() for forecast in forecasts))
    risks = [
        predict_delisting_risk(df, sales.products, CUTOFF).predictions
        for df in variants
    ]
    assert_same_rows(*(risk.drop("delisted").collect() for risk in risks))


def test_brand_delisting_history_increases_risk_of_remaining_products(spark):
    last_week = {
        upc: 156 if upc < 60 else CUTOFF - 13 * (upc % 6) + 1 for upc in range(120)
    }
    observations = make_observations(
        spark,
        [
            {"upc_id": upc, "t": t}
            for upc in last_week
            for t in range(78, last_week[upc])
        ],
    )
    products = make_products(spark, [(upc, upc // 60, "A") for upc in last_week])
    risks = {
        row.upc_id: row.risk
        for row in predict_delisting_risk(
            observations, products, CUTOFF
        ).predictions.collect()
    }
    assert risks[60] > 2 * risks[0]


def test_forecast_falls_back_to_last_level_without_history(spark):
    observations = make_observations(spark, [{"upc_id": 1, "t": CUTOFF}])
    forecasts = forecast_dollars(observations, make_products(spark, []), CUTOFF)
    assert_same_rows(
        forecasts.predictions.collect(), [(1, t, 10.0, None) for t in range(144, 157)]
    )
    assert predict_delisting_risk(
        observations, make_products(spark, []), CUTOFF
    ).predictions.collect() == [(1, 0.0, True)]


def test_clusters_explain_most_launch_shape_variance(
    spark, large_dir, weekly, tmp_path
):
    observations = read_sales(spark, large_dir).observations
    variants = (observations, observations.repartition(3))
    result_df, repartitioned_result_df = (
        cluster_launches(df, str(tmp_path), 4, 561) for df in variants
    )
    assert_same_rows(result_df.collect(), repartitioned_result_df.collect())

    assignments = result_df.toPandas().set_index("upc_id").sort_index()
    launch_weeks = weekly.acv.sort_index(axis=1).notna().idxmax(axis=1)
    curves = {
        upc: weekly.acv.loc[upc].reindex(range(t, t + 13)).values
        for upc, t in launch_weeks.items()
        if t > 1
    }
    shapes = np.array(
        [curve / curve.max() for curve in curves.values() if not np.isnan(curve).any()]
    )
    np.testing.assert_allclose(np.stack(assignments["shape"]), shapes)
    centroids = np.array(
        [
            shapes[assignments.cluster == cluster].mean(axis=0)
            for cluster in (1, 2, 3, 4)
        ]
    )
    np.testing.assert_allclose(
        assignments.distance,
        np.linalg.norm(shapes - centroids[assignments.cluster - 1], axis=1),
    )
    assert (assignments.distance**2).sum() < 0.3 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()
    stored_centroids = (
        StoredTable(spark, f"{tmp_path}/mean_shapes")
        .read()
        .orderBy("cluster")
        .collect()
    )
    np.testing.assert_allclose([row.mean_shape for row in stored_centroids], centroids)


@pytest.mark.parametrize(
    "openings", [[0.5] * 9, [0.1, 0.2, 0.2], [0.5] * 90 + [0.5 + 1e-9, 0.5 + 2e-9, 0.1]]
)
def test_cluster_count_matches_distinct_shape_count(spark, openings):
    rows = [
        (upc, [first_value] + [1.0] * 12) for upc, first_value in enumerate(openings)
    ]
    clustered_df, _ = cluster_shapes(
        spark.createDataFrame(rows, "upc_id bigint, shape array<double>"), 4, 561
    )
    pairs = {(row.shape[0], row.cluster) for row in clustered_df.collect()}
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(set(openings))
