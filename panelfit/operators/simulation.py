"""Simulate model inputs from known parameters and check whether a fit recovers them.

Every random number is a hash of the seed, the simulated input's path and a label. A true parameter value can therefore
be recomputed from its name, so neither observations nor draws need a shuffle to be joined with it.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.arrays import to_matrix, to_vector
from panelfit.functions.parameters import base_name, is_brand_name
from panelfit.models.base import RandomDraw, Simulator
from panelfit.operators.model_inputs import OBSERVATION_FIELDS
from panelfit.operators.tiles import summarize_draws


def explode_replicates(df: DataFrame, replicates: int) -> DataFrame:
    """Duplicate each row once per replicate, rewriting ``path`` as ``<replicate>/<path>``."""
    replicated = df.withColumn(
        "replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates)))
    )
    return replicated.withColumn("path", F.concat_ws("/", "replicate", "path")).drop(
        "replicate"
    )


def split_replicate_path(df: DataFrame) -> DataFrame:
    """Split a ``<replicate>/<path>`` value into ``path`` and ``replicate`` columns."""
    parts = F.split("path", "/", 2)
    other_columns = [name for name in df.columns if name != "path"]
    return df.select(
        parts[1].alias("path"), parts[0].cast("int").alias("replicate"), *other_columns
    )


def draw_true_parameters(
    products: DataFrame, simulator: Simulator, seed: int
) -> DataFrame:
    """Return ``path``, ``name`` and ``truth`` for simulated inputs, given one row per input and ``upc_index``."""
    brand_names = F.when(
        F.col("upc_index") == 1, F.lit(list(simulator.brand_params))
    ).otherwise(F.array())
    product_names = F.array(
        *(
            _element_name(param, F.col("upc_index"))
            for param in simulator.product_params
        )
    )
    names = products.select(
        "path", F.explode(F.concat(brand_names, product_names)).alias("name")
    )
    return names.withColumn(
        "truth", simulator.prior_draw(F.col("name"), _make_normal_sampler(seed))
    )


def simulate_inputs(
    slices: DataFrame,
    products: DataFrame,
    simulator: Simulator,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Return the slices of fittable inputs with simulated ``dollars``, once per replicate.

    ``products`` maps each input's ``upc_id`` values to their ``upc_index``.
    """
    slice_keys = ["path", "obs_offset"]
    elements = slices.select(
        *slice_keys, F.posexplode("upc_id").alias("index", "upc_id")
    ).join(products, ["path", "upc_id"])
    upc_indexes = F.sort_array(F.collect_list(F.struct("index", "upc_index")))[
        "upc_index"
    ].alias("upc_indexes")
    replicated = explode_replicates(
        slices.join(elements.groupBy(*slice_keys).agg(upc_indexes), slice_keys, "left"),
        replicates,
    )

    def simulate_dollars(_: Column, index: Column) -> Column:
        def get_true_value(param: str) -> Column:
            name = (
                _element_name(param, F.get("upc_indexes", index))
                if param in simulator.product_params
                else F.lit(param)
            )
            return simulator.prior_draw(name, _make_normal_sampler(seed))

        observation = {name: F.get(name, index) for name in OBSERVATION_FIELDS}
        return simulator.simulate(
            observation,
            get_true_value,
            _make_normal_sampler(seed, F.col("obs_offset") + index),
        )

    return replicated.withColumn(
        "dollars", F.transform("dollars", simulate_dollars)
    ).select(*slices.columns)


def count_below_truths(tiles: DataFrame, simulator: Simulator, seed: int) -> DataFrame:
    """Add each parameter's true value (``truths``) and its number of draws below that value (``n_below``) to tiles.

    Tiles already summarized in the sampling task no longer need their ``values``, which are set to null.
    """

    def get_true_value(name: Column) -> Column:
        return F.when(
            _is_simulated(name, simulator),
            simulator.prior_draw(name, _make_normal_sampler(seed)),
        )

    @F.arrow_udf("array<bigint>")
    def count_below(values: pa.Array, truths: pa.Array) -> pa.Array:
        counts = [
            (
                (to_matrix(draws.values) < to_vector(true_values)[:, None]).sum(axis=1)
                if draws.is_valid
                else None
            )
            for draws, true_values in zip(values, truths)
        ]
        return pa.array(counts, pa.list_(pa.int64()))

    new_columns = {
        "n_below": count_below("values", "truths"),
        "values": F.expr("IF(pooled, NULL, values)"),
    }
    return tiles.withColumn("truths", F.transform("names", get_true_value)).withColumns(
        new_columns
    )


def rank_true_parameters(
    tiles: DataFrame, simulator: Simulator, seed: int
) -> DataFrame:
    """Summarize each simulated parameter's draws, adding its ``truth`` and the fraction below it (``share_below``)."""
    counted_tiles = (
        tiles
        if "n_below" in tiles.columns
        else count_below_truths(tiles, simulator, seed)
    )
    entries = F.inline(F.arrays_zip("names", "truths", "n_below")).alias(
        "name", "truth", "n_below"
    )
    counts = counted_tiles.select("path", F.size("draw").alias("n"), entries).where(
        _is_simulated(F.col("name"), simulator)
    )
    shares = counts.groupBy("path", "name", "truth").agg(
        (F.sum("n_below") / F.sum("n")).alias("share_below")
    )
    return shares.join(summarize_draws(tiles).drop("pos"), ["path", "name"])


def compute_coverage(ranks: DataFrame) -> DataFrame:
    """Compute each parameter's coverage of the 10% to 90% interval and its deviation from 80% in standard errors.

    ``deciles`` is the rank histogram of the true values and should be uniform: a U shape indicates intervals that are
    too narrow, and a slope indicates bias. Errors are correlated across a brand's products, so the standard errors of
    product parameters are underestimated.
    """
    name = F.col("name")
    decile = F.least(F.floor(F.col("share_below") * 10), F.lit(9))
    coverage = F.avg(F.col("truth").between(F.col("low"), F.col("high")).cast("int"))
    n = F.count("*")
    return ranks.groupBy(
        F.when(is_brand_name(name), name).otherwise(base_name(name)).alias("param")
    ).agg(
        n.alias("n_truths"),
        coverage.alias("coverage"),
        ((coverage - 0.8) / F.sqrt(0.8 * 0.2 / n)).alias("standard_errors"),
        F.array(*(F.count_if(decile == i) for i in range(10))).alias("deciles"),
    )


def _is_simulated(name: Column, simulator: Simulator) -> Column:
    return name.isin(*simulator.brand_params) | base_name(name).isin(
        *simulator.product_params
    )


def _element_name(param: str, upc_index: Column) -> Column:
    return F.concat_ws(".", F.lit(param), upc_index)


def _make_normal_sampler(seed: int, *key_columns: Column) -> RandomDraw:
    """Return a deterministic standard normal sampler that uses the Box-Muller transform."""

    def sample_normal(label: Column) -> Column:
        hashes = (
            F.xxhash64(F.lit(seed), F.lit(stream), "path", label, *key_columns)
            for stream in range(2)
        )
        u1, u2 = ((F.shiftrightunsigned(bits, 12) + 0.5) / 2.0**52 for bits in hashes)
        return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)

    return sample_normal
