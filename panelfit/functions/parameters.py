"""Helpers for classifying and parsing column names in sampler output. All matching is case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameter names reported by the growth models.
GROWTH = "brand_growth"
DISTRIBUTION = "brand_acv"
NOISE = "brand_sigma"
LEVEL = "upc_level"
TREND = "upc_trend"


def is_brand_name(name: Column) -> Column:
    """Check for a brand parameter. These names are not split, so ``brand_season.1`` is a separate parameter."""
    return name.startswith("brand")


def is_product_element(name: Column) -> Column:
    """Check for a per-product vector element such as ``upc_trend.3``. Scalars and matrices do not match."""
    return name.rlike(r"^upc[^.]*\.[0-9]+\z")


def is_brand_or_product_name(name: Column) -> Column:
    return name.startswith("brand") | name.startswith("upc")


def is_model_parameter(name: Column) -> Column:
    """Check that a name is not a sampler diagnostic column such as ``lp__``."""
    return ~name.endswith("__")


def base_name(name: Column | str) -> Column:
    return F.substring_index(name, ".", 1)


def element_index(name: Column | str) -> Column:
    """Extract the index from ``<base>.<digits>``, returning null for any other format."""
    return F.nullif(
        F.regexp_extract(name, r"^[^.]*\.([0-9]+)\z", 1), F.lit("")
    ).try_cast("int")


def product_index(name: Column) -> Column:
    """Extract the product index from a name. Leading zeros are rejected, so ``upc_trend.01`` returns null."""
    digits = F.regexp_extract(name, r"^upc[^.]*\.([1-9][0-9]*)\z", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")
