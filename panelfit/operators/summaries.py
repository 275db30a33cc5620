"""Aggregate draws into a 10% quantile, a mean and a 90% quantile per brand and per product."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.functions.parameters import (
    base_name,
    is_brand_name,
    is_brand_or_product_name,
    is_product_element,
    product_index,
)
from panelfit.functions.paths import folder_of, to_result_path
from panelfit.operators.draws import DrawFiles, OutputFiles
from panelfit.operators.model_inputs import get_input_brands, get_input_products
from panelfit.operators.quantiles import INTERVAL_QUANTILES
from panelfit.operators.skew import lookup_join
from panelfit.session import checkpoint

STATISTICS = ["low", "mean", "high"]


def key_by_result_path(df: DataFrame) -> DataFrame:
    """Replace each input ``path`` with the path of its result file."""
    return df.withColumn("path", to_result_path(F.col("path")))


def summarize_columns(results: OutputFiles, columns: DataFrame) -> DataFrame:
    """Add ``n_values``, ``low``, ``mean`` and ``high`` to header columns identified by ``path`` and ``pos``."""
    return columns.join(
        results.column_intervals(columns), ["pos", "path"], "left"
    ).fillna({"n_values": 0})


def classify_columns(results: OutputFiles) -> DataFrame:
    """Return header columns with their ``level`` (``brand``, ``upc`` or ``other``), ``param`` and ``upc_index``."""
    name = F.col("name")
    return results.columns().withColumns(
        {
            "level": F.when(is_brand_name(name), "brand")
            .when(is_product_element(name), "upc")
            .otherwise("other"),
            "param": F.when(is_brand_name(name), name).otherwise(base_name(name)),
            "upc_index": product_index(name),
        }
    )


def files_with_draws(results: DrawFiles) -> DataFrame:
    """Return ``path`` and ``thg_category`` for files that have a header and at least one draw."""
    valid_files = results.files.where(F.isnotnull("header") & (F.col("n_draws") > 0))
    return valid_files.select("path", folder_of("path").alias("thg_category"))


def get_result_brands(results: DrawFiles, slices: DataFrame) -> DataFrame:
    """Join ``files_with_draws`` to each input's non-null ``brand_id``. File names are not a reliable source for it."""
    return files_with_draws(results).join(
        key_by_result_path(get_input_brands(slices)).dropna(), "path"
    )


def get_result_products(results: DrawFiles, slices: DataFrame) -> DataFrame:
    """Join ``files_with_draws`` to each input's products, giving one row per product with ``upc_id`` and ``upc_index``."""
    return files_with_draws(results).join(
        key_by_result_path(get_input_products(slices)), "path"
    )


def summarize_brands(results: DrawFiles, brands: DataFrame) -> DataFrame:
    """Return one summary row per row of ``brands`` and brand parameter in its result file, joined on ``path``."""
    columns = results.columns(is_brand_name).withColumnRenamed("name", "param")
    return lookup_join(
        summarize_columns(results, columns), checkpoint(brands), ["path"], ["pos"]
    )


def summarize_products(results: DrawFiles, products: DataFrame) -> DataFrame:
    """Return one summary row per row of ``get_result_products`` and parameter that has an element for that product."""
    columns = (
        classify_columns(results)
        .where(F.isnotnull("upc_index"))
        .select("path", "pos", "param", "upc_index")
    )
    return summarize_columns(results, columns).join(products, ["path", "upc_index"])


def find_missing_elements(results: DrawFiles, products: DataFrame) -> DataFrame:
    """Return the rows of ``get_result_products``, once per ``param`` whose element is missing from their file's header.

    The expected product parameters are those that appear in any result file.
    """
    columns = classify_columns(results).where(F.col("level") == "upc")
    expected = products.withColumn(
        "params", columns.agg(F.collect_set("param")).scalar()
    )
    expected = expected.select(*products.columns, F.explode("params").alias("param"))
    return expected.join(columns, ["path", "upc_index", "param"], "left_anti")


@dataclass(frozen=True)
class StudySummary:
    """``rows`` has one row per accepted file, entity and parameter; ``rejected`` has ``path`` and ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def summarize_study(results: OutputFiles, slices: DataFrame) -> StudySummary:
    """Summarize the result files that are consistent with their inputs, and return a rejection reason for the rest.

    Element ``<param>.<i>`` belongs to the input's i-th product. A file with a missing element was fitted
    on a different input, so the whole file is rejected; elements beyond the last product are ignored.
    """
    slices = checkpoint(
        slices.select(
            "path", "obs_offset", "upc_id", F.slice("brand_id", 1, 1).alias("brand_id")
        )
    )
    columns = classify_columns(results)
    products = key_by_result_path(get_input_products(slices))
    product_counts = checkpoint(
        products.groupBy("path").agg(F.count("*").alias("n_products"))
    )
    has_product = F.col("upc_index") <= F.col("n_products")
    completeness = (
        lookup_join(
            columns.where(F.col("level") == "upc"), product_counts, ["path"], ["pos"]
        )
        .groupBy("path")
        .agg(
            (
                F.count_if(has_product)
                == F.count_distinct("param") * F.max("n_products")
            ).alias("complete")
        )
    )
    reason = (
        F.when(F.col("n_draws") == 0, "no_draws")
        .when(F.isnull("header"), "no_header")
        .when(F.isnull("has_input"), "no_input")
        .when(F.isnull("brand_id"), "input_without_brand")
        .when(F.isnull("n_products"), "input_without_products")
        .when(~F.col("complete"), "absent_product_element")
    )
    files = checkpoint(
        results.files.join(
            key_by_result_path(get_input_brands(slices)).withColumn(
                "has_input", F.lit(True)
            ),
            "path",
            "left",
        )
        .join(product_counts, "path", "left")
        .join(completeness, "path", "left")
        .select("path", "brand_id", "n_products", reason.alias("reason"))
    )
    accepted_columns = lookup_join(
        columns, files.where(F.isnull("reason")), ["path"], ["pos"]
    )
    selected_columns = accepted_columns.where((F.col("level") == "brand") | has_product)
    summary = summarize_columns(results, selected_columns).join(
        products, ["path", "upc_index"], "left"
    )
    entity_id = F.coalesce("upc_id", "brand_id").alias("entity_id")
    category = folder_of("path").alias("thg_category")
    return StudySummary(
        summary.select(
            "path", "level", entity_id, "param", category, *STATISTICS, "pos"
        ),
        files.where(F.isnotnull("reason")).select("path", "reason"),
    )


def pivot_summary(
    summary: DataFrame, keys: Sequence[str], params: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key with ``<param>_low``, ``_mean`` and ``_high``, matched by name and null if missing."""
    entry = F.when(
        F.col("param").isin(list(params)), F.struct("param", F.struct(*STATISTICS))
    )
    param_maps = summary.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_params")
    )
    pivot_columns = [
        F.try_element_at("_params", F.lit(param))[statistic].alias(
            f"{param}_{statistic}"
        )
        for param in params
        for statistic in STATISTICS
    ]
    return param_maps.select(*keys, *pivot_columns)


def parameter_catalog(results: DrawFiles) -> DataFrame:
    """Return the file count, maximum element count and first header position per category, level and parameter."""
    per_file = (
        classify_columns(results)
        .groupBy("path", "level", "param")
        .agg(F.count("*").cast("int").alias("n_elements"), F.min("pos").alias("pos"))
    )
    category = folder_of("path").alias("thg_category")
    header_counts = results.files.groupBy(category).agg(
        F.count("header").alias("n_headers")
    )
    return (
        per_file.groupBy(category, "level", "param")
        .agg(
            F.count("*").alias("n_files"),
            F.max("n_elements").alias("max_elements"),
            F.min("pos").alias("first_pos"),
        )
        .join(header_counts, "thg_category")
        .withColumn("in_all_files", F.col("n_files") == F.col("n_headers"))
        .drop("n_headers")
    )


def approx_intervals(results: DrawFiles, rank_error: float = 0.0025) -> DataFrame:
    """Compute the exact mean and approximate quantiles of every brand and product column, in fixed memory per column."""
    columns = results.columns(is_brand_or_product_name)
    approx_quantiles = F.percentile_approx(
        "value", list(INTERVAL_QUANTILES.values()), int(1 / rank_error)
    )
    bounds = [
        F.get(approx_quantiles, i).alias(name)
        for i, name in enumerate(INTERVAL_QUANTILES)
    ]
    return (
        results.read(columns.select("path", "pos"), {"value": "pos"})
        .groupBy("pos", "path")
        .agg(F.count("value").alias("n_values"), F.avg("value").alias("mean"), *bounds)
        .where(F.col("n_values") > 0)
        .join(columns, ["pos", "path"])
        .select("path", "name", "n_values", "mean", *INTERVAL_QUANTILES)
    )
