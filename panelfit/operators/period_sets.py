"""Represent each product's observed periods as a set of intervals that can be merged in any order.

The intervals are delta-encoded: ``rises`` is the signed change in rows per period at period ``t``. Merging two sets
sums their deltas and drops those that cancel. A contiguous run therefore takes two deltas regardless of length, a
late-arriving row that connects two runs reduces the number of deltas, and a duplicate raises the depth above one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.columns import union_all


def to_period_deltas(observations: DataFrame) -> DataFrame:
    """Return unmerged deltas (``upc_id``, ``t``, ``rises``): +1 at each observation's period and -1 at the next."""
    t = F.col("t").cast("bigint")
    deltas = [
        F.struct(period.alias("t"), F.lit(delta).cast("bigint").alias("rises"))
        for period, delta in ((t, 1), (t + 1, -1))
    ]
    return observations.select("upc_id", F.inline(F.array(*deltas)))


def merge_period_deltas(*delta_dfs: DataFrame) -> DataFrame:
    """Sum the deltas per product and period, dropping those that cancel.

    Partial aggregation before the shuffle reduces even a catch-all product to at most one delta per calendar period.
    """
    return (
        union_all(delta_dfs)
        .groupBy("upc_id", "t")
        .agg(F.sum("rises").alias("rises"))
        .where(F.col("rises") != 0)
    )


def longest_runs(deltas: DataFrame) -> DataFrame:
    """Find each product's longest run of consecutive periods, taking the earliest on ties.

    Returns the run's ``first_t``, ``last_t`` and ``n_periods``, and the product's ``n_runs`` and deltas (``steps``).
    A segment with one row per period is a run, extended by the nearest row of an adjacent duplicated period on either
    side. Within a segment of duplicated periods, no run has more than two rows.
    """
    window = Window.partitionBy("upc_id").orderBy("t")
    t = F.col("t")
    depth = F.col("depth")
    segments = deltas.withColumns(
        {"depth": F.sum("rises").over(window), "end": F.lead("t").over(window)}
    )
    segments = segments.withColumn("depth_after", F.lead("depth").over(window))
    length = F.col("end") - t
    continues_previous = (depth > F.col("rises")).cast("int")
    last_t = F.col("end") - 1 + (F.col("depth_after") > 0).cast("int")
    first_t = F.when(depth == 1, t - continues_previous).otherwise(t)
    last_t = F.when(depth == 1, last_t).otherwise(F.least(last_t, t + 1))
    longest = F.min(
        F.when(
            depth > 0,
            F.struct(first_t - last_t, first_t.alias("first"), last_t.alias("last")),
        )
    )
    # Every row starts a run, except the first row of a period that directly follows another observed period.
    n_run_starts = F.when(depth > 0, (depth - 1) * length + 1 - continues_previous)
    run_cols = {
        "first_t": longest["first"],
        "last_t": longest["last"],
        "n_periods": longest["last"] - longest["first"] + 1,
    }
    return segments.groupBy("upc_id").agg(
        *(value.cast("int").alias(name) for name, value in run_cols.items()),
        F.sum(n_run_starts).alias("n_runs"),
        F.sort_array(F.collect_list(F.struct("t", "rises"))).alias("steps"),
    )
