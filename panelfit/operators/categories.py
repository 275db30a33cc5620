"""Apply category rename rules and choose canonical brand names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import STRING_KIND, INTEGER_KIND, require_columns
from panelfit.functions.paths import group_file_stem
from panelfit.operators.panel import (
    GROUP_KEYS,
    SalesTables,
    get_branded_products,
    count_rows_per_product,
)
from panelfit.operators.skew import number_rows

Renames = Sequence[tuple[str, str]]


def collect_rename_rules(rules: DataFrame) -> Renames:
    """Collect a manually maintained rules table as ``(old, new)`` pairs, in the order they are applied."""
    require_columns(
        rules,
        "regroup_rules",
        {
            "rule_no": INTEGER_KIND,
            "old_category": STRING_KIND,
            "new_category": STRING_KIND,
        },
    )
    return [
        rule[1:]
        for rule in sorted(
            rules.select("rule_no", "old_category", "new_category").collect()
        )
    ]


def resolve_category(category: Column, renames: Renames) -> Column:
    """Return the category after all renames. Renames cascade: A to B followed by B to C maps A to C."""
    mapping: dict[str, str] = {}
    for old, new in reversed(renames):
        mapping[old] = mapping.get(new, new)
    if not mapping:
        return category
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup, category), category)


def apply_category_renames(panel: DataFrame, renames: Renames) -> DataFrame:
    return panel.withColumn(
        "thg_category", resolve_category(F.col("thg_category"), renames)
    )


def list_categories(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per category, with a 1-based ``list_position`` ordered by its smallest ``upc_id``."""
    categories = df.groupBy("thg_category").agg(
        F.min("upc_id").alias("first_product"), *extra_aggs
    )
    numbered = number_rows(categories, [], ["first_product"], "list_position").drop(
        "first_product"
    )
    return numbered.withColumn("list_position", F.col("list_position").cast("int"))


def summarize_category_renames(sales: SalesTables, renames: Renames) -> DataFrame:
    """Return the final categories of the unfiltered panel, each with its source categories and counts."""
    products = (
        get_branded_products(sales)
        .select("upc_id", *GROUP_KEYS, F.col("thg_category").alias("source"))
        .dropna()
    )
    return list_categories(
        apply_category_renames(
            count_rows_per_product(sales.observations).join(products, "upc_id"), renames
        ),
        F.sort_array(F.collect_set("source")).alias("source_categories"),
        F.sum("n_obs").alias("n_obs"),
        F.count("*").alias("n_upcs"),
        F.count_distinct("brand_id").alias("n_brands"),
    ).select(
        "thg_category",
        "list_position",
        "source_categories",
        "n_obs",
        "n_upcs",
        "n_brands",
    )


def modal_brand_names(
    observations: DataFrame, products: DataFrame, name_column: str = "brandlow"
) -> DataFrame:
    """Return each group's most frequent brand spelling by observation count, and the file stem derived from it.

    Ties go to the spelling that sorts first. Nulls are ignored, so a group may end up without a name.
    """
    product_names = products.select(
        "upc_id", *GROUP_KEYS, F.col(name_column).alias("name")
    ).dropna(subset=GROUP_KEYS)
    name_counts = (
        count_rows_per_product(observations)
        .join(product_names, "upc_id")
        .groupBy(*GROUP_KEYS, "name")
        .agg(F.sum("n_obs").alias("n"))
    )
    most_frequent = F.min(
        F.when(F.isnotnull("name"), F.struct((-F.col("n")).alias("against"), "name"))
    )
    return (
        name_counts.groupBy(*GROUP_KEYS)
        .agg(
            most_frequent["name"].alias("name"),
            F.coalesce(-most_frequent["against"], F.lit(0)).alias("n_votes"),
            F.count("name").alias("n_spellings"),
        )
        .withColumn("stem", group_file_stem(F.col("brand_id"), F.col("name")))
    )
