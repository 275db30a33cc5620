"""Reproducible pilot sampling and bootstrapping. Results depend on ids and a seed, not on row order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.arrays import seeded_rng, to_list_array, to_vector
from panelfit.operators.panel import (
    GROUP_KEYS,
    is_valid,
    join_brands,
    join_products,
    select_product_keys,
    count_rows_per_product,
)
from panelfit.operators.quantiles import INTERVAL_QUANTILES, exact_quantiles
from panelfit.operators.sales_history import PeriodRange, sum_base_and_current_dollars
from panelfit.operators.skew import lookup_join, number_rows
from panelfit.session import checkpoint, get_task_count


def select_pilot_groups(
    observations: DataFrame, products: DataFrame, one_in: int, seed: int
) -> DataFrame:
    """Return every group with valid sales, with ``picked`` marking a sample stratified by category.

    Exactly one in ``one_in`` of each category's groups is sampled, rounded up.
    """
    groups = checkpoint(
        count_rows_per_product(observations.where(is_valid()))
        .join(select_product_keys(products, GROUP_KEYS), "upc_id")
        .groupBy(*GROUP_KEYS)
        .agg(F.sum("n_obs").alias("n_obs"))
        .withColumn("ticket", F.xxhash64(F.lit(seed), *GROUP_KEYS))
    )
    sample_sizes = groups.groupBy("thg_category").agg(
        F.ceil(F.count("*") / one_in).alias("n_picked")
    )
    ranked = number_rows(groups, ["thg_category"], ["ticket", "brand_id"], "place")
    ranked = lookup_join(ranked, sample_sizes, ["thg_category"], ["brand_id"])
    return ranked.select(
        *GROUP_KEYS,
        "n_obs",
        "n_picked",
        (F.col("place") <= F.col("n_picked")).alias("picked"),
    )


def get_group_observations(
    observations: DataFrame, products: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return all valid observations of ``groups``, with their group keys."""
    return join_products(
        observations.where(is_valid()),
        select_product_keys(products, GROUP_KEYS).join(groups, GROUP_KEYS, "left_semi"),
    )


def bootstrap_growth(
    observations: DataFrame,
    products: DataFrame,
    base: PeriodRange,
    current: PeriodRange,
    seed: int,
    resamples: int = 2000,
    products_per_block: int = 500,
) -> DataFrame:
    """Compute each brand's organic growth ``ratio`` with a bootstrap interval over its continuing products.

    Each brand is hash-partitioned into blocks. A resample's draws are allocated multinomially across the blocks, and
    each block then samples that many of its own products, which is equivalent to sampling from the whole brand.
    Single-block brands skip the allocation and are computed in one task, with identical results.
    """
    yearly_dollars = sum_base_and_current_dollars(observations, base, current).dropna()
    continuing_products = checkpoint(
        yearly_dollars.join(select_product_keys(products, ["brand_id"]), "upc_id")
    )
    brands = continuing_products.groupBy("brand_id").agg(
        F.count("*").alias("n_upcs"), (F.sum("current") / F.sum("base")).alias("ratio")
    )
    sorted_products = F.sort_array(
        F.collect_list(F.struct("upc_id", "base", "current"))
    )
    blocks = checkpoint(
        join_brands(continuing_products, brands)
        .withColumn(
            "block",
            F.pmod(F.xxhash64("upc_id"), F.ceil(F.col("n_upcs") / products_per_block)),
        )
        .repartition(get_task_count(observations.sparkSession), "brand_id", "block")
        .groupBy("brand_id", "block", "n_upcs")
        .agg(
            *[
                sorted_products[year].cast("array<double>").alias(year)
                for year in ("base", "current")
            ]
        )
    )

    @F.arrow_udf("array<double>")
    def compute_single_block_bounds(
        brand_ids: pa.Array, base_batch: pa.Array, current_batch: pa.Array
    ) -> pa.Array:
        bounds = []
        for brand_id, base_dollars, current_dollars in zip(
            brand_ids.to_pylist(),
            map(to_vector, base_batch),
            map(to_vector, current_batch),
        ):
            totals = _resample_totals(
                seeded_rng(seed, brand_id, 0),
                base_dollars,
                current_dollars,
                np.full(resamples, len(base_dollars)),
            )
            bounds.append(
                np.quantile(totals[1] / totals[0], list(INTERVAL_QUANTILES.values()))
            )
        return to_list_array(bounds)

    is_single_block = F.col("n_upcs") <= products_per_block
    intervals = blocks.where(is_single_block).withColumn(
        "bounds", compute_single_block_bounds("brand_id", "base", "current")
    )
    intervals = intervals.select(
        "brand_id",
        *[F.get("bounds", i).alias(name) for i, name in enumerate(INTERVAL_QUANTILES)],
    )
    if not blocks.where(~is_single_block).isEmpty():
        intervals = intervals.unionByName(
            _multi_block_brand_bounds(blocks.where(~is_single_block), seed, resamples)
        )
    return brands.join(intervals, "brand_id")


def _multi_block_brand_bounds(
    blocks: DataFrame, seed: int, resamples: int
) -> DataFrame:
    def allocate_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sample a multinomial allocation sequentially: each block takes a binomial share of the remaining draws."""
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                if block["from_here_on"] == block["n_upcs"]:
                    rng = seeded_rng(seed, block["brand_id"])
                    remaining = np.full(resamples, block["n_upcs"])
                counts = rng.binomial(remaining, block["size"] / block["from_here_on"])
                remaining = remaining - counts
                yield batch.select(["brand_id", "block"]).take([i]).append_column(
                    "counts", to_list_array([counts])
                )

    @F.arrow_udf("base array<double>, current array<double>")
    def compute_block_totals(
        keys: pa.Array, base_batch: pa.Array, current_batch: pa.Array, counts: pa.Array
    ) -> pa.Array:
        rows = zip(
            keys.to_pylist(),
            *(map(to_vector, column) for column in (base_batch, current_batch, counts)),
        )
        totals = [
            _resample_totals(seeded_rng(seed, *key), base, current, n)
            for key, base, current, n in rows
        ]
        return pa.StructArray.from_arrays(
            [to_list_array(year) for year in zip(*totals)], ["base", "current"]
        )

    num_partitions = get_task_count(blocks.sparkSession)
    allocations = (
        blocks.select("brand_id", "block", "n_upcs", F.size("base").alias("size"))
        .repartition(num_partitions, "brand_id")
        .withColumn(
            "from_here_on",
            F.sum("size").over(Window.partitionBy("brand_id").orderBy(F.desc("block"))),
        )
        .sortWithinPartitions("brand_id", "block")
        .mapInArrow(
            allocate_draws,
            blocks.select(
                "brand_id", "block", F.array("n_upcs").alias("counts")
            ).schema.simpleString(),
        )
    )
    ratios = checkpoint(
        blocks.join(allocations, ["brand_id", "block"])
        .repartition(num_partitions, "brand_id", "block")
        .withColumn(
            "totals",
            compute_block_totals(
                F.array("brand_id", "block"), "base", "current", "counts"
            ),
        )
        .select(
            "brand_id",
            F.posexplode(F.arrays_zip("totals.base", "totals.current")).alias(
                "resample", "totals"
            ),
        )
        .groupBy("brand_id", "resample")
        .agg((F.sum("totals.current") / F.sum("totals.base")).alias("ratio"))
    )
    return exact_quantiles(ratios, ["brand_id"], "ratio", INTERVAL_QUANTILES).drop(
        "n_values"
    )


def _resample_totals(
    rng: np.random.Generator, base: np.ndarray, current: np.ndarray, counts: np.ndarray
) -> list:
    """Return base and current totals per resample, where resample i draws ``counts[i]`` products with replacement."""
    resample_ids = np.repeat(np.arange(len(counts)), counts)
    sampled_indices = rng.integers(len(base), size=len(resample_ids))
    return [
        np.bincount(resample_ids, dollars[sampled_indices], len(counts)).astype(float)
        for dollars in (base, current)
    ]
