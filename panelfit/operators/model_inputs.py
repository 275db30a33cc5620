"""Model inputs: the data passed to a model to fit one group.

An input has 13 fields. Ten vectors have one element per observation, ordered by product and period;
``obs_per_upc`` has one per product; ``N_upc`` and ``N_obs`` are the product and observation counts.

A group can be far too large for one row, so inputs are split into *slices*: rows with ``path``, an array
for each field, and ``obs_offset`` and ``upc_offset``, the number of per-observation and per-product
elements in earlier slices. A field is the concatenation of its slices' arrays; it is null in every slice if
the input lacks it, and a missing element is a null. A small input is usually a single slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.numbers import finite_or_null
from panelfit.functions.paths import build_input_path
from panelfit.operators.panel import GROUP_KEYS
from panelfit.operators.skew import HeavyGroups, number_rows, running_totals
from panelfit.session import checkpoint

# The fields that models expect, mapped to their element types.
OBSERVATION_FIELDS = {
    "obs_id": "bigint",
    "upc_id": "bigint",
    "brand_id": "bigint",
    "t": "int",
    "time_since_start": "int",
    "upc_in_brand": "int",
    "dollars": "double",
    "units": "double",
    "acv": "double",
    "avgunitprice": "double",
}
SCALAR_FIELDS = {"N_upc": "int", "N_obs": "int"}
FIELDS = {**OBSERVATION_FIELDS, "obs_per_upc": "int", **SCALAR_FIELDS}

# Fields required to model log dollars over time.
GROWTH_FIELDS = ("upc_id", "time_since_start", "dollars")


def build_product_series(panel: DataFrame) -> DataFrame:
    """Aggregate a screened panel to one row per product, with its retained run sorted by period in ``series``."""
    return as_product_series(
        panel.groupBy("upc_id", *GROUP_KEYS, "brandhigh").agg(collect_series())
    )


def collect_series() -> Column:
    """Return an aggregate expression that collects one run's observations into ``series``, sorted by period."""
    measures = [
        finite_or_null(F.col(name).cast("double")).alias(name)
        for name in FIELDS
        if FIELDS[name] == "double"
    ]
    element = F.struct(
        F.col("t").cast("int").alias("t"),
        F.col("obs_id").cast("bigint").alias("obs_id"),
        *measures,
    )
    return F.sort_array(F.collect_list(element)).alias("series")


def as_product_series(products: DataFrame) -> DataFrame:
    return products.select(
        "thg_category",
        F.col("brand_id").cast("bigint"),
        build_input_path(
            F.col("thg_category"), F.col("brand_id"), F.col("brandhigh")
        ).alias("path"),
        F.col("upc_id").cast("bigint"),
        F.size("series").alias("n_obs"),
        "series",
    )


def group_sizes(series: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate :func:`build_product_series` output to one row per group, with ``path``, ``n_upc`` and ``n_obs``."""
    return series.groupBy(*GROUP_KEYS, "path").agg(
        F.count("*").alias("n_upc"), F.sum("n_obs").alias("n_obs"), *extra_aggs
    )


def number_products(series: DataFrame) -> DataFrame:
    """Return ``path``, ``upc_id``, ``upc_index``, ``entity_obs`` and ``first_t`` for each product series."""
    products = series.selectExpr(
        "path", "upc_id", "n_obs AS entity_obs", "series.t[0] AS first_t"
    )
    return number_rows(products, ["path"], ["upc_id"], "upc_index")


def build_input_slices(
    series: DataFrame, heavy_groups: HeavyGroups | None = None
) -> DataFrame:
    """Convert product series to inputs: one slice per product by ascending id, then a final slice with the counts."""
    heavy_groups = (
        HeavyGroups.find(series, "path", F.col("n_obs"))
        if heavy_groups is None
        else heavy_groups
    )
    indexed = running_totals(
        series,
        ["path"],
        ["upc_id"],
        {"index": F.lit(1), "through": F.col("n_obs")},
        heavy_groups,
    )
    product_fields = {
        **{
            name: F.col("series")[name]
            for name in series.schema["series"].dataType.elementType.names
        },
        "upc_id": F.array_repeat("upc_id", F.col("n_obs")),
        "brand_id": F.array_repeat("brand_id", F.col("n_obs")),
        "upc_in_brand": F.array_repeat("index", F.col("n_obs")),
        # A retained run has no gaps, so the time since its start equals the array index.
        "time_since_start": F.sequence(F.lit(0), F.col("n_obs") - 1),
        "obs_per_upc": F.array("n_obs"),
    }
    product_slices = _select_slice(
        indexed, F.col("through") - F.col("n_obs"), F.col("index") - 1, product_fields
    )
    count_fields = {"N_upc": F.array("n_upc"), "N_obs": F.array("n_obs")}
    return product_slices.unionByName(
        _select_slice(group_sizes(series), F.col("n_obs"), F.col("n_upc"), count_fields)
    )


def find_heavy_inputs(slices: DataFrame) -> HeavyGroups:
    return HeavyGroups.find(slices, "path", F.array_size("upc_id"))


def explode_input_observations(
    slices: DataFrame, fields: Sequence[str] = tuple(OBSERVATION_FIELDS)
) -> DataFrame:
    """Explode to one row per ``upc_id`` element, with ``path``, 1-based ``pos`` and each field's value or null."""
    vectors = [
        F.coalesce(name, F.array().cast(f"array<{FIELDS[name]}>")).alias(name)
        for name in fields
    ]
    elements = F.posexplode(F.slice(F.arrays_zip(*fields), 1, F.size("upc_id"))).alias(
        "index", "element"
    )
    pos = (F.col("obs_offset") + F.col("index") + 1).cast("int").alias("pos")
    exploded = slices.select("path", "obs_offset", *vectors).select(
        "path", "obs_offset", elements
    )
    return exploded.select("path", pos, "element.*")


def get_input_brands(slices: DataFrame) -> DataFrame:
    """Return one row per input with its ``path`` and first ``brand_id`` element, which may be null."""
    return slices.where(F.col("obs_offset") == 0).select(
        "path", F.get("brand_id", 0).alias("brand_id")
    )


def get_input_products(slices: DataFrame) -> DataFrame:
    """Return ``path``, ``upc_id`` and ``upc_index``, which numbers an input's products by first appearance."""
    occurrences = slices.select(
        "path",
        "obs_offset",
        F.posexplode(F.array_distinct("upc_id")).alias("index", "upc_id"),
    )
    first_pos = F.min(F.col("obs_offset") + F.col("index")).alias("first_pos")
    return index_products(occurrences.dropna().groupBy("path", "upc_id").agg(first_pos))


def index_products(products: DataFrame) -> DataFrame:
    """Replace ``first_pos`` with its rank within the input, ``upc_index``. Expects one row per input and product."""
    numbered = number_rows(checkpoint(products), ["path"], ["first_pos"], "upc_index")
    return numbered.withColumn("upc_index", F.col("upc_index").cast("int")).drop(
        "first_pos"
    )


def check_fittable(slices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per input with ``n_obs`` and a ``fittable`` flag.

    A growth model requires ``upc_id``, ``time_since_start`` and ``dollars`` to be equal in length, non-empty
    and free of nulls, and all dollars to be positive.
    """
    size = F.array_size("upc_id")
    is_valid_slice = F.coalesce(F.array_min("dollars") > 0, F.lit(True))
    for name in GROWTH_FIELDS:
        is_valid_slice &= (F.array_size(name) == size) & ~has_nulls(name)
    fittable = F.bool_and(F.coalesce(is_valid_slice, F.lit(False))) & (F.sum(size) > 0)
    return slices.groupBy("path").agg(
        F.sum(size).alias("n_obs"), fittable.alias("fittable"), *extra_aggs
    )


def has_nulls(field: str) -> Column:
    return F.exists(field, F.isnull)


def assemble_inputs(slices: DataFrame) -> DataFrame:
    """Concatenate slices into one row per input, for consumers that need the whole group in a single row."""
    sorted_slices = F.sort_array(F.collect_list(F.struct("obs_offset", *FIELDS))).alias(
        "slices"
    )
    collected = slices.groupBy("path").agg(sorted_slices)
    return collected.select(
        "path", *[F.flatten(F.col("slices")[name]).alias(name) for name in FIELDS]
    )


def _select_slice(
    df: DataFrame, obs_offset: Column, upc_offset: Column, fields: dict[str, Column]
) -> DataFrame:
    arrays = [
        fields.get(name, F.array()).cast(f"array<{dtype}>").alias(name)
        for name, dtype in FIELDS.items()
    ]
    return df.select(
        "path", obs_offset.alias("obs_offset"), upc_offset.alias("upc_offset"), *arrays
    )
