"""Posterior growth analyses, computed per draw to propagate uncertainty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.parameters import GROWTH, TREND, product_index
from panelfit.functions.paths import folder_of
from panelfit.operators.draws import DrawFiles
from panelfit.operators.model_inputs import check_fittable, get_input_products
from panelfit.operators.quantiles import compute_intervals
from panelfit.operators.skew import HeavyGroups, lookup_join, number_rows
from panelfit.operators.summaries import (
    STATISTICS,
    key_by_result_path,
    get_result_brands,
)
from panelfit.session import GROUP_ROWS, checkpoint, get_task_count


def element_positions(results: DrawFiles, param: str, output_col: str) -> DataFrame:
    """Return ``path``, ``upc_index`` and the header position (``output_col``) of each product's element of ``param``."""
    elements = results.columns(lambda column_name: column_name.startswith(f"{param}."))
    return elements.select(
        "path",
        product_index(F.col("name")).alias("upc_index"),
        F.col("pos").alias(output_col),
    ).dropna()


def top_growing_brands(
    results: DrawFiles, slices: DataFrame, brands: DataFrame, top: int
) -> DataFrame:
    """Return each category's ``top`` brands, ranked by the lower bound of growth to penalise noisy estimates."""
    growth = compute_intervals(
        _read_growth_draws(results),
        ["path"],
        [_share_positive("p_growth")],
        results.heavy,
    )
    rank_window = Window.partitionBy("thg_category").orderBy(
        F.round("low", 12).desc(), "path"
    )
    return (
        growth.where(F.col("n_values") > 0)
        .join(get_result_brands(results, slices), "path")
        # Spark applies this limit in each task before the shuffle, so no task receives an entire category.
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top)
        .join(brands.select("brand_id", "brandhigh"), "brand_id", "left")
        .withColumnsRenamed({"low": "growth_low", "mean": "growth_mean"})
        .select(
            "thg_category",
            "place",
            "path",
            "brand_id",
            "brandhigh",
            "growth_low",
            "growth_mean",
            "p_growth",
        )
    )


def category_growth(results: DrawFiles, slices: DataFrame) -> DataFrame:
    """Compute a growth interval per category, whose d-th draw is the sales-weighted mean of its brands' d-th draws.

    If a brand has fewer draws than the others, its draws are repeated cyclically.
    """
    total_dollars = F.sum(
        F.aggregate("dollars", F.lit(0.0), lambda acc, x: acc + x)
    ).alias("dollars")
    weights = key_by_result_path(
        check_fittable(slices, total_dollars).where("fittable")
    )
    brand_draws = (
        _read_growth_draws(results).select("path", "line_no", "value").dropna()
    )
    brand_draws = checkpoint(
        number_rows(brand_draws, ["path"], ["line_no"], "place", results.heavy)
    )
    file_stats = (
        brand_draws.groupBy("path")
        .agg(F.count("*").alias("period"))
        .join(weights, "path")
    )
    file_stats = checkpoint(
        file_stats.select(
            "path", folder_of("path").alias("thg_category"), "period", "dollars"
        )
    )
    categories = file_stats.groupBy("thg_category").agg(
        F.count("*").alias("n_groups"),
        F.sum("dollars").alias("dollars"),
        F.max("period").alias("n_draws"),
    )

    # Files with the same draw count cycle identically, so pre-aggregate them, then explode the repeats in chunks.
    chunk_span = F.col("period") * GROUP_ROWS.of(slices.sparkSession)
    heavy = HeavyGroups.find(categories, "thg_category", F.col("n_draws"))
    weighted_sums = (
        lookup_join(brand_draws, file_stats, ["path"], ["place"], heavy=results.heavy)
        .groupBy("thg_category", "period", "place")
        .agg(F.sum(F.col("dollars") * F.col("value")).alias("weighted"))
    )
    category_draws = (
        lookup_join(
            weighted_sums,
            categories,
            ["thg_category"],
            ["period", "place"],
            heavy=heavy,
        )
        .withColumn("start", F.explode(F.sequence("place", "n_draws", chunk_span)))
        .repartition(get_task_count(slices.sparkSession), "thg_category", "start")
        .withColumn(
            "draw",
            F.explode(
                F.sequence(
                    "start",
                    F.least(F.col("start") + chunk_span - 1, "n_draws"),
                    "period",
                )
            ),
        )
        .groupBy("thg_category", "draw")
        .agg((F.sum("weighted") / F.max("dollars")).alias("value"))
    )
    intervals = compute_intervals(
        category_draws, ["thg_category"], [_share_positive("p_growth")], heavy
    )
    return categories.join(
        intervals.select("thg_category", *STATISTICS, "p_growth"), "thg_category"
    )


def trend_contrasts(results: DrawFiles, slices: DataFrame) -> DataFrame:
    """Compare each product's trend with its brand's growth and classify it as faster, slower or unclear."""
    layout = element_positions(results, TREND, "trend_pos").join(
        results.positions({"growth_pos": GROWTH}), "path"
    )
    contrasts = results.read(layout, {"trend": "trend_pos", "growth": "growth_pos"})
    contrasts = contrasts.select(
        "upc_index", "path", (F.col("trend") - F.col("growth")).alias("value")
    )
    verdict = (
        F.when(F.col("low") > 0, "faster")
        .when(F.col("high") < 0, "slower")
        .otherwise("unclear")
    )
    return (
        compute_intervals(
            contrasts,
            ["upc_index", "path"],
            [_share_positive("p_faster")],
            results.heavy,
        )
        .where(F.col("n_values") > 0)
        .join(key_by_result_path(get_input_products(slices)), ["upc_index", "path"])
        .withColumns({name: F.round(name, 14) for name in STATISTICS})
        .select(
            "path",
            "upc_id",
            F.col("n_values").alias("n_draws"),
            *STATISTICS,
            "p_faster",
            verdict.alias("verdict"),
        )
    )


def _read_growth_draws(results: DrawFiles) -> DataFrame:
    return results.read(results.positions({"pos": GROWTH}).dropna(), {"value": "pos"})


def _share_positive(output_col: str) -> Column:
    return F.try_divide(F.count_if(F.col("value") > 0), F.count("value")).alias(
        output_col
    )
