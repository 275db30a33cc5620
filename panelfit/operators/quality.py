"""Data quality checks and profiling of the raw panel before a study."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import named
from panelfit.functions.numbers import finite_or_null, is_finite
from panelfit.operators.panel import (
    GROUP_KEYS,
    MEASURES,
    SalesTables,
    join_brands,
    join_products,
    get_branded_products,
    select_product_keys,
)
from panelfit.operators.skew import HeavyGroups, lookup_join
from panelfit.session import checkpoint

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def flag_problems(sales: SalesTables) -> DataFrame:
    """Return every observation with a ``problems`` array of failed quality checks, which is empty if all pass."""
    observations = sales.observations
    brands = sales.brands.selectExpr("brand_id", "true AS _brand_listed")
    products = join_brands(
        sales.products.selectExpr("upc_id", "brand_id", "true AS _listed"),
        brands,
        "left",
    )
    duplicate_keys = (
        observations.groupBy("upc_id", "t")
        .agg(F.min("obs_id").alias("_first_id"), F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
    )
    checks = {
        "no_product": F.isnull("_listed"),
        "no_brand": F.col("_listed") & F.isnull("_brand_listed"),
        "no_period": F.isnull("t"),
        "missing_measure": reduce(or_, [~is_finite(name) for name in MEASURES]),
        "not_positive": reduce(
            or_, [is_finite(name) & (F.col(name) <= 0) for name in MEASURES]
        ),
        "repeated_period": F.col("obs_id") > F.col("_first_id"),
    }
    problems = F.array_remove(
        F.array(
            *[
                F.when(condition, problem).otherwise("")
                for problem, condition in checks.items()
            ]
        ),
        "",
    )
    heavy = HeavyGroups.find(observations, "upc_id")
    enriched = join_products(observations, products.drop("brand_id"), heavy, "left")
    enriched = lookup_join(
        enriched, checkpoint(duplicate_keys), ["upc_id", "t"], ["obs_id"], "left", heavy
    )
    return enriched.select(
        *map(named, observations.columns), problems.alias("problems")
    )


def approx_panel_counts(sales: SalesTables) -> DataFrame:
    """Count rows (exact) and distinct products and brands (approximate) by category and period, with all subtotals.

    HyperLogLog sketches are built once; subtotals merge the sketches instead of rescanning the observations.
    """
    sketches = (
        join_products(
            sales.observations.select("obs_id", "upc_id", "t"),
            select_product_keys(get_branded_products(sales), GROUP_KEYS),
        )
        .where(F.isnotnull("t"))
        .groupBy("thg_category", "t")
        .agg(
            F.count("*").alias("n_obs"),
            F.hll_sketch_agg(F.col("upc_id").cast("bigint"), SKETCH_BITS).alias("upcs"),
            F.hll_sketch_agg(F.col("brand_id").cast("bigint"), SKETCH_BITS).alias(
                "brands"
            ),
        )
    )
    grouping_levels = F.lit(["category_period", "category", "period", "all"])
    return (
        sketches.cube("thg_category", "t")
        .agg(
            F.get(grouping_levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("n_obs").alias("n_obs"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
                for name in ("upcs", "brands")
            ],
        )
        .select("level", "thg_category", "t", "n_obs", "n_upcs", "n_brands")
    )


def approx_measure_quantiles(
    observations: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate percentiles of each measure's finite values per category, to help choose minimum thresholds."""
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = int(1 / rank_error)
    profiles = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            F.percentile_approx(name, probabilities, accuracy).alias("values"),
        )
        for name in MEASURES
    ]
    return (
        join_products(
            observations.select("obs_id", "upc_id", *MEASURES),
            select_product_keys(products, ["thg_category"]),
        )
        .withColumns(
            {name: finite_or_null(F.col(name).cast("double")) for name in MEASURES}
        )
        .groupBy("thg_category")
        .agg(F.array(*profiles).alias("profiles"))
        .select("thg_category", F.inline("profiles"))
        .select(
            "thg_category",
            "measure",
            "n_values",
            F.posexplode("values").alias("index", "value"),
        )
        .select(
            "thg_category",
            "measure",
            F.get(F.lit(list(percentiles)), "index").alias("pct"),
            "n_values",
            "value",
        )
    )
