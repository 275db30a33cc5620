"""Queries that summarize completed model fits by brand, product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfit.operators import correlations, posterior, predictive, summaries
from panelfit.operators.model_inputs import GROWTH_FIELDS
from panelfit.plans import summarize
from panelfit.queries.standard import SAMPLING
from panelfit.session import new_temp_path
from panelfit.sources.tables import (
    read_archived_chains,
    read_archived_inputs,
    read_archived_results,
    read_table,
)


def brand_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide brand table and return one row per result with the brand's level, growth and sigma."""
    results = read_archived_results(spark, data_dir)
    inputs = read_archived_inputs(spark, data_dir, ["brand_id"])
    summary_df = summarize.write_brand_table(
        results, inputs, new_temp_path(spark, "summaries")
    )
    return summaries.pivot_summary(
        summary_df,
        ["path", "brand_id", "thg_category"],
        ["brand_level", "brand_growth", "brand_sigma"],
    )


def upc_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide product table and return one row per result and product with its level and trend."""
    results = read_archived_results(spark, data_dir)
    inputs = read_archived_inputs(spark, data_dir, ["upc_id"])
    summary_df = summarize.write_product_table(
        results, inputs, new_temp_path(spark, "summaries")
    )
    return summaries.pivot_summary(
        summary_df,
        ["path", "upc_id", "upc_index", "thg_category"],
        ["upc_level", "upc_trend"],
    )


def rejected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result files that cannot be summarized, each with its rejection reason."""
    inputs = read_archived_inputs(spark, data_dir, ["upc_id", "brand_id"])
    return summaries.summarize_study(
        read_archived_results(spark, data_dir), inputs
    ).rejected


def upsert_brand_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the brand summaries of all results, then upsert the groups whose chains have finished."""
    table_path = new_temp_path(spark, "brand-summaries")
    summarize.store_brand_summaries(read_archived_results(spark, data_dir), table_path)
    return summarize.update_brand_summaries(
        read_archived_chains(spark, data_dir), table_path
    ).drop("thg_category")


def parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters in each category's results and flag those missing from some files."""
    return summaries.parameter_catalog(read_archived_results(spark, data_dir))


def approx_posterior_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 10th and 90th percentiles of every brand and product parameter."""
    return summaries.approx_intervals(read_archived_results(spark, data_dir))


def parameter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most strongly correlated parameter pairs per group."""
    return correlations.strongest_correlations(
        read_archived_results(spark, data_dir), top=10
    )


def posterior_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual sales and a credible interval of expected sales for every fitted observation."""
    return predictive.fitted_values(
        read_archived_results(spark, data_dir),
        read_archived_inputs(spark, data_dir, GROWTH_FIELDS),
    )


def model_information_criterion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the widely applicable information criterion (WAIC) per group."""
    inputs = read_archived_inputs(spark, data_dir, GROWTH_FIELDS)
    return predictive.information_criterion(
        read_archived_results(spark, data_dir), inputs
    )


def posterior_predictive_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run posterior predictive checks on each fit for noise level, outliers and residual autocorrelation."""
    inputs = read_archived_inputs(spark, data_dir, GROWTH_FIELDS)
    return predictive.predictive_checks(
        read_archived_results(spark, data_dir), inputs, SAMPLING.seed
    )


def top_growing_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five brands with the strongest evidence of growth per category."""
    results = read_archived_results(spark, data_dir)
    inputs = read_archived_inputs(spark, data_dir, ["brand_id"])
    return posterior.top_growing_brands(
        results, inputs, read_table(spark, data_dir, "brand_table"), top=5
    )


def category_growth_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a credible interval of sales-weighted growth per category."""
    return posterior.category_growth(
        read_archived_results(spark, data_dir),
        read_archived_inputs(spark, data_dir, GROWTH_FIELDS),
    )


def upc_trend_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's trend with its brand's growth to find faster- and slower-growing products."""
    return posterior.trend_contrasts(
        read_archived_results(spark, data_dir),
        read_archived_inputs(spark, data_dir, ["upc_id"]),
    )
