"""The sales panel: weekly observations joined to their products and brands."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import (
    NUMERIC_KIND,
    STRING_KIND,
    INTEGER_KIND,
    named,
    require_columns,
    union_all,
)
from panelfit.functions.numbers import is_above
from panelfit.operators.bloom import bloom_semi_join
from panelfit.operators.skew import HeavyGroups, fits_broadcast, lookup_join
from panelfit.session import checkpoint
from panelfit.settings import validate_name_list

# Models are fitted per group. A brand can appear in several categories.
GROUP_KEYS = ["thg_category", "brand_id"]
MEASURES = ["dollars", "units", "acv"]

OBSERVATION_COLUMNS = {
    "obs_id": INTEGER_KIND,
    "upc_id": INTEGER_KIND,
    "t": INTEGER_KIND,
    "dollars": NUMERIC_KIND,
    "units": NUMERIC_KIND,
    "acv": NUMERIC_KIND,
    "avgunitprice": NUMERIC_KIND,
}
PRODUCT_COLUMNS = {
    "upc_id": INTEGER_KIND,
    "brand_id": INTEGER_KIND,
    "thg_category": STRING_KIND,
}
BRAND_COLUMNS = {"brand_id": INTEGER_KIND, "brandhigh": STRING_KIND}


@dataclass(frozen=True)
class SalesTables:
    """The three sales tables, each with its id as the primary key. Extra columns are allowed."""

    observations: DataFrame
    products: DataFrame
    brands: DataFrame

    def __post_init__(self) -> None:
        require_columns(self.observations, "obs_table", OBSERVATION_COLUMNS)
        require_columns(self.products, "upc_table", PRODUCT_COLUMNS)
        require_columns(self.brands, "brand_table", BRAND_COLUMNS)

    def parts(self) -> list[SalesTables]:
        """Split the sales into parts with disjoint products. Per-product steps are best run on each part separately."""
        return [self]

    def where(self, condition: Column) -> SalesTables:
        return self.with_observations(self.observations.where(condition))

    def with_observations(self, observations: DataFrame) -> SalesTables:
        return SalesTables(observations, self.products, self.brands)


def in_categories(categories: Sequence[str]) -> Column:
    if not validate_name_list(categories, "categories"):
        raise ValueError("categories is empty: name at least one category")
    return F.col("thg_category").isin(list(categories))


def is_valid(
    min_dollars: float = 0, min_units: float = 0, min_acv: float | Column = 0
) -> Column:
    """Return whether an observation has a product, a period, and finite measures strictly above the minimums."""
    has_keys = F.col("upc_id").isNotNull() & F.col("t").isNotNull()
    return (
        has_keys
        & is_above("dollars", min_dollars)
        & is_above("units", min_units)
        & is_above("acv", min_acv)
    )


def find_heavy_products(observations: DataFrame) -> HeavyGroups:
    return HeavyGroups.find(observations, "upc_id")


def join_products(
    observations: DataFrame,
    products: DataFrame,
    heavy_groups: HeavyGroups | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join observations to one row per product, handling skewed keys. Observation columns win on name conflicts."""
    product_cols = _right_only_columns(observations, products)
    joined = lookup_join(
        observations,
        products.select("upc_id", *product_cols),
        ["upc_id"],
        ["obs_id"],
        how,
        heavy_groups,
    )
    return joined.select(*map(named, observations.columns), *product_cols)


def prefilter_and_join_products(
    observations: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner :func:`join_products` to materialized ``products``, dropping most unmatched rows before any shuffle."""
    if not fits_broadcast(products):
        observations = bloom_semi_join(observations, products.select("upc_id"))
    return join_products(observations, products)


def join_brands(
    products: DataFrame, brands: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join products to one row per brand, handling skewed keys. Product columns win on name conflicts."""
    brand_cols = _right_only_columns(products, brands)
    return lookup_join(
        products, brands.select("brand_id", *brand_cols), ["brand_id"], ["upc_id"], how
    )


def get_branded_products(
    sales: SalesTables, categories: Sequence[str] | None = None
) -> DataFrame:
    """Inner join the products in ``categories`` to their brands; ``None`` selects all categories."""
    products = (
        sales.products
        if categories is None
        else sales.products.where(in_categories(categories))
    )
    return join_brands(products, sales.brands)


def join_panel(
    sales: SalesTables, categories: Sequence[str] | None = None
) -> DataFrame:
    """Inner join observations to products and brands, without screening, keeping the columns of all three tables."""
    products = checkpoint(get_branded_products(sales, categories))
    return union_all(
        prefilter_and_join_products(part.observations, products)
        for part in sales.parts()
    )


def select_product_keys(products: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select ``upc_id`` and ``keys``, dropping products with a null in any of ``keys``."""
    return products.select("upc_id", *keys).dropna(subset=list(keys))


def aggregate_weekly_sales(observations: DataFrame) -> DataFrame:
    """Aggregate valid observations to one row per product and period, summing sales and taking the maximum ``acv``.

    This bounds each product's row count by the number of calendar periods, however skewed the input is.
    """
    return (
        observations.where(is_valid())
        .groupBy("upc_id", "t")
        .agg(
            F.sum("dollars").alias("dollars"),
            F.sum("units").alias("units"),
            F.max("acv").alias("acv"),
        )
    )


def count_rows_per_product(observations: DataFrame) -> DataFrame:
    """Return ``n_obs`` per ``upc_id``. Aggregating before a join avoids skew from catch-all products."""
    return observations.groupBy("upc_id").agg(F.count("*").alias("n_obs"))


def sort_for_export(panel: DataFrame) -> DataFrame:
    return panel.orderBy("brand_id", "upc_id", "t")


def _right_only_columns(left: DataFrame, right: DataFrame) -> list[Column]:
    left_names = {name.lower() for name in left.columns}
    return [named(name) for name in right.columns if name.lower() not in left_names]
