"""Validate model inputs for completeness and consistency before spending compute on fitting."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.operators.model_inputs import (
    FIELDS,
    OBSERVATION_FIELDS,
    has_nulls,
    find_heavy_inputs,
    explode_input_observations,
)
from panelfit.operators.skew import number_rows
from panelfit.session import checkpoint


def validate_inputs(slices: DataFrame) -> DataFrame:
    """Return each input's ``path`` and ``verdict``, which is ``ok`` or the first of these errors that applies:

    * ``absent_field``: a field is missing or empty;
    * ``missing_value``: a field other than the price has a null element;
    * ``wrong_length``: the vector lengths do not match ``N_obs`` and ``N_upc``;
    * ``mixed_brands``: ``brand_id`` is not constant;
    * ``wrong_index``: ``upc_in_brand`` or ``obs_per_upc`` is inconsistent with ``upc_id``;
    * ``broken_run``: a product's ``t`` or ``time_since_start`` is not consecutive.
    """
    slices = checkpoint(slices)
    verdict = F.coalesce("field_fault", "product_fault", F.lit("ok")).alias("verdict")
    return (
        _find_field_errors(slices)
        .join(_find_product_errors(slices), "path", "left")
        .select("path", verdict)
    )


def _find_field_errors(slices: DataFrame) -> DataFrame:
    lengths = {name: F.coalesce(F.sum(F.array_size(name)), F.lit(0)) for name in FIELDS}
    expected_lengths = {
        "N_obs": 1,
        "N_upc": 1,
        "obs_per_upc": F.max(F.get("N_upc", 0)),
        **dict.fromkeys(OBSERVATION_FIELDS, F.max(F.get("N_obs", 0))),
    }
    has_null_element = reduce(
        or_, [has_nulls(name) for name in FIELDS if name != "avgunitprice"]
    )
    error = (
        F.when(F.least(*lengths.values()) == 0, "absent_field")
        .when(F.bool_or(has_null_element), "missing_value")
        .when(
            reduce(
                or_, [lengths[name] != size for name, size in expected_lengths.items()]
            ),
            "wrong_length",
        )
        .when(
            F.min(F.array_min("brand_id")) != F.max(F.array_max("brand_id")),
            "mixed_brands",
        )
    )
    return slices.groupBy("path").agg(error.alias("field_fault"))


def _find_product_errors(slices: DataFrame) -> DataFrame:
    heavy_groups = find_heavy_inputs(slices)
    observations = explode_input_observations(
        slices, ["upc_id", "t", "time_since_start", "upc_in_brand"]
    )
    t_offset = F.col("t") - F.col("place")
    products = (
        number_rows(observations, ["path", "upc_id"], ["pos"], "place", heavy_groups)
        .groupBy("path", "upc_id")
        .agg(
            F.min("pos").alias("first_pos"),
            F.count("*").alias("n_obs"),
            F.when(
                F.min("upc_in_brand") == F.max("upc_in_brand"), F.min("upc_in_brand")
            ).alias("stated_index"),
            (
                F.bool_or(F.col("time_since_start") != F.col("place") - 1)
                | (F.min(t_offset) != F.max(t_offset))
            ).alias("gaps"),
        )
    )
    declared_counts = slices.select(
        "path", "upc_offset", F.posexplode("obs_per_upc").alias("index", "stated_obs")
    ).select(
        "path",
        (F.col("upc_offset") + F.col("index") + 1).alias("upc_index"),
        "stated_obs",
    )
    is_consistent = F.col("stated_index").eqNullSafe(F.col("upc_index")) & F.col(
        "stated_obs"
    ).eqNullSafe(F.col("n_obs"))
    error = F.when(~F.bool_and(is_consistent), "wrong_index").when(
        F.bool_or("gaps"), "broken_run"
    )
    return (
        number_rows(products, ["path"], ["first_pos"], "upc_index", heavy_groups)
        .join(declared_counts, ["path", "upc_index"], "full")
        .groupBy("path")
        .agg(error.alias("product_fault"))
    )
