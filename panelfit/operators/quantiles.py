"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task, and ``percentile_approx`` does not
interpolate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.operators.skew import (
    HeavyGroups,
    broadcast_if_small,
    range_partitioned_running_totals,
)
from panelfit.session import checkpoint

# The bounds of the credible interval that every summary reports.
INTERVAL_QUANTILES = {"low": 0.1, "high": 0.9}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Return one row per group with ``n_values``, the named quantiles of ``value_col`` and ``extra_aggs``.

    Null values are skipped; a group without values has null quantiles. Skew is detected on the first
    key, unless ``heavy`` already identifies the large groups.
    """
    heavy = HeavyGroups.find(df, keys[0]) if heavy is None else heavy
    aggregates = [F.count(value_col).alias("n_values"), *extra_aggs]

    sorted_values = F.sort_array(F.collect_list(value_col)).alias("_sorted")
    quantile_exprs = {
        name: _interpolate(
            q, F.get("_sorted", F.floor(_rank(q))), F.get("_sorted", F.ceil(_rank(q)))
        )
        for name, q in quantiles.items()
    }
    light_quantiles = (
        heavy.drop(df)
        .groupBy(*keys)
        .agg(sorted_values, *aggregates)
        .withColumns(quantile_exprs)
        .drop("_sorted")
    )
    if not heavy:
        return light_quantiles

    heavy_df = heavy.keep(df)
    heavy_stats = checkpoint(heavy_df.groupBy(*keys).agg(*aggregates))
    group_sizes = broadcast_if_small(heavy_stats.select(*keys, "n_values"))
    return light_quantiles.unionByName(
        heavy_stats.join(
            _select_by_rank(heavy_df, group_sizes, keys, value_col, quantiles),
            list(keys),
            "left",
        )
    )


def compute_intervals(
    df: DataFrame,
    keys: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Compute ``n_values``, ``low``, ``mean`` and ``high`` of the ``value`` column for each group."""
    return exact_quantiles(
        df,
        keys,
        "value",
        INTERVAL_QUANTILES,
        [F.avg("value").alias("mean"), *extra_aggs],
        heavy,
    )


def _select_by_rank(
    df: DataFrame,
    group_sizes: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles by looking up the target ranks in a distributed cumulative count of each distinct value."""
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_counts = range_partitioned_running_totals(
        value_counts, keys, [value_col], {"_through": F.col("_copies")}
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, F.col(value_col)))

    quantile_exprs = [
        _interpolate(
            q, value_at_rank(F.floor(_rank(q))), value_at_rank(F.ceil(_rank(q)))
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        cumulative_counts.join(group_sizes, list(keys))
        .groupBy(*keys, "n_values")
        .agg(*quantile_exprs)
        .drop("n_values")
    )


def _rank(q: float) -> Column:
    return q * (F.col("n_values") - 1)


def _interpolate(q: float, lower: Column, upper: Column) -> Column:
    return lower + (upper - lower) * (_rank(q) - F.floor(_rank(q)))
