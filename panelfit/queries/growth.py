"""Growth queries computed directly from the sales history, without MCMC sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfit.operators import (
    forecasting,
    period_effects,
    resampling,
    sales_history,
    trends,
)
from panelfit.plans import learning
from panelfit.queries.standard import BASE_YEAR, CURRENT_YEAR, HOLDOUT_CUTOFF, SAMPLING
from panelfit.session import new_temp_path
from panelfit.sources.tables import read_table


def organic_growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each group's year-on-year change into launches, discontinued products and organic growth."""
    return sales_history.decompose_growth(
        *_read_sales_history(spark, data_dir), BASE_YEAR, CURRENT_YEAR
    )


def brand_period_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's weekly sales, price and category share, plus trailing-quarter and year-ago sales."""
    return sales_history.build_brand_series(*_read_sales_history(spark, data_dir))


def launch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales and distribution of new products by category and weeks since launch."""
    return sales_history.launch_curves(*_read_sales_history(spark, data_dir))


def bootstrap_brand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a nonparametric bootstrap interval for each brand's organic growth."""
    return resampling.bootstrap_growth(
        *_read_sales_history(spark, data_dir), BASE_YEAR, CURRENT_YEAR, SAMPLING.seed
    )


def product_period_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's weekly demand index, adjusted for assortment changes."""
    return period_effects.compute_demand_index(*_read_sales_history(spark, data_dir))


def fit_group_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's growth rate and its standard error by least squares."""
    return trends.group_trends(*_read_sales_history(spark, data_dir))


def fit_price_distribution_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's growth, controlling for price and distribution."""
    return trends.price_and_distribution_effects(*_read_sales_history(spark, data_dir))


def robust_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's growth with a method robust to outliers such as spikes and data entry errors."""
    return trends.robust_growth(read_table(spark, data_dir, "obs_table"))


def pool_upc_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink noisy product trends toward the brand trend (partial pooling)."""
    return trends.pool_trends(*_read_sales_history(spark, data_dir))


def forecast_upc_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual weekly dollar sales for each active product in the holdout quarter."""
    training_result = forecasting.forecast_dollars(
        *_read_sales_history(spark, data_dir), HOLDOUT_CUTOFF
    )
    return learning.save_training_result(
        training_result, new_temp_path(spark, "forecast")
    )


def predict_delisting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active product's predicted delisting risk and actual outcome in the holdout quarter."""
    training_result = forecasting.predict_delisting_risk(
        *_read_sales_history(spark, data_dir), HOLDOUT_CUTOFF
    )
    return learning.save_training_result(
        training_result, new_temp_path(spark, "delisting")
    )


def cluster_launch_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group new products into four clusters by how quickly they gain distribution."""
    observations = read_table(spark, data_dir, "obs_table")
    return learning.cluster_launches(
        observations, new_temp_path(spark, "launches"), k=4, seed=SAMPLING.seed
    )


def _read_sales_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "obs_table"), read_table(
        spark, data_dir, "upc_table"
    )
