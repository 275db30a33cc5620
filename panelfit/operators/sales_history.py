"""Descriptive sales history metrics, used as a model-free baseline for fitted growth.

Each one aggregates valid observations by product, or by product and period, before joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.numbers import round_to_cents
from panelfit.operators.panel import (
    GROUP_KEYS,
    is_valid,
    select_product_keys,
    aggregate_weekly_sales,
)
from panelfit.operators.quantiles import exact_quantiles
from panelfit.operators.skew import HeavyGroups

PeriodRange = tuple[int, int]

QUARTER = 13
YEAR = 52


def sum_base_and_current_dollars(
    observations: DataFrame, base: PeriodRange, current: PeriodRange
) -> DataFrame:
    """Sum ``base`` and ``current`` dollars per ``upc_id``, null for a year without sales. Ranges are inclusive."""
    in_base = F.col("t").between(*base)
    in_current = F.col("t").between(*current)
    year_filters = {"base": in_base, "current": in_current}
    totals = [
        F.sum(F.when(in_range, F.col("dollars"))).alias(name)
        for name, in_range in year_filters.items()
    ]
    return (
        observations.where(is_valid() & (in_base | in_current))
        .groupBy("upc_id")
        .agg(*totals)
    )


def decompose_growth(
    observations: DataFrame,
    products: DataFrame,
    base: PeriodRange,
    current: PeriodRange,
) -> DataFrame:
    """Split each group's change in sales into launches, discontinued products and continuing products."""
    base_dollars = F.col("base")
    current_dollars = F.col("current")
    is_continuing = base_dollars.isNotNull() & current_dollars.isNotNull()

    def sum_dollars(dollars: Column, output_col: str) -> Column:
        return round_to_cents(F.coalesce(F.sum(dollars), F.lit(0))).alias(output_col)

    return (
        sum_base_and_current_dollars(observations, base, current)
        .join(select_product_keys(products, GROUP_KEYS), "upc_id")
        .groupBy(*GROUP_KEYS)
        .agg(
            sum_dollars(base_dollars, "base_dollars"),
            sum_dollars(current_dollars, "current_dollars"),
            sum_dollars(
                F.when(base_dollars.isNull(), current_dollars), "launched_dollars"
            ),
            sum_dollars(F.when(current_dollars.isNull(), base_dollars), "lost_dollars"),
            sum_dollars(current_dollars - base_dollars, "organic_change"),
            (
                F.sum(F.when(is_continuing, current_dollars))
                / F.sum(F.when(is_continuing, base_dollars))
            ).alias("organic_ratio"),
        )
    )


def build_brand_series(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Build each group's sales time series, with unit price, category share, trailing-quarter and year-ago dollars."""
    totals = [
        F.count("*").alias("n_upcs"),
        F.sum("dollars").alias("dollars"),
        F.sum("units").alias("units"),
    ]
    series = (
        aggregate_weekly_sales(observations)
        .join(select_product_keys(products, GROUP_KEYS), "upc_id")
        .groupBy(*GROUP_KEYS, "t")
        .agg(*totals)
    )
    period_window = Window.partitionBy(*GROUP_KEYS).orderBy(F.col("t").cast("bigint"))
    category_totals = series.groupBy("thg_category", "t").agg(
        F.sum("dollars").alias("market")
    )
    window_metrics = {
        "trailing_dollars": F.sum("dollars").over(
            period_window.rangeBetween(1 - QUARTER, 0)
        ),
        "year_ago_dollars": F.sum("dollars").over(
            period_window.rangeBetween(-YEAR, -YEAR)
        ),
    }
    ratios = {
        "unit_price": F.col("dollars") / F.col("units"),
        "category_share": F.col("dollars") / F.col("market"),
    }
    return (
        series.withColumns(window_metrics)
        .join(category_totals, ["thg_category", "t"])
        .withColumns(ratios)
        .select(
            *GROUP_KEYS, "t", "n_upcs", "dollars", "units", *ratios, *window_metrics
        )
    )


def launch_weeks(observations: DataFrame, first_period: int = 1) -> DataFrame:
    """Return weekly sales, with ``time_since_start``, for products first sold after the panel's ``first_period``."""
    weekly_sales = aggregate_weekly_sales(observations).withColumn(
        "start", F.min("t").over(Window.partitionBy("upc_id"))
    )
    launches = weekly_sales.where(F.col("start") > first_period)
    return launches.withColumn("time_since_start", F.col("t") - F.col("start")).drop(
        "start"
    )


def launch_curves(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise launches by category and time since start: active product count, mean ACV and dollar quantiles."""
    categories = select_product_keys(products, ["thg_category"])
    keys = ["time_since_start", "thg_category"]
    quantiles = {"dollars_low": 0.1, "dollars_median": 0.5, "dollars_high": 0.9}
    launch_sales = launch_weeks(observations).join(categories, "upc_id")
    heavy = HeavyGroups.find(categories, "thg_category")
    curves = exact_quantiles(
        launch_sales,
        keys,
        "dollars",
        quantiles,
        [F.avg("acv").alias("mean_acv")],
        heavy,
    )
    return curves.select(
        "thg_category",
        "time_since_start",
        F.col("n_values").alias("n_upcs"),
        "mean_acv",
        *quantiles,
    )
