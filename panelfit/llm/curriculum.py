"""Mix data sources according to weights that change during training, using only DataFrame operations.

A source's *schedule* is a piecewise linear function given by its weights at equally spaced knots from the start of
training (0) to the end (1). The integral of the schedule determines the source's share of the budget. The cumulative
integral is the source's token demand over time; inverting it gives each document its ``position`` in training, and
sorting by that position interleaves the sources.

Documents within a source are ordered by a seeded hash and bucketed by hash range. Each bucket needs only the total size
of the preceding buckets, so no single task has to process an entire source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelfit.functions.columns import named
from panelfit.operators.skew import broadcast_if_small, range_partitioned_running_totals
from panelfit.session import checkpoint, get_task_count

PLAN_COLUMNS = ["source_size", "target", "taken", "positions"]


def assign_schedules(
    docs_df: DataFrame, schedules: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` round-robin, with sources sorted by code point, nulls last."""
    sources_df = (
        docs_df.select(named(source_col).alias("source"))
        .distinct()
        .withColumn("last", F.isnull("source"))
    )
    numbered_df = range_partitioned_running_totals(
        checkpoint(sources_df), [], ["last", "source"], {"number": F.lit(1)}
    )
    schedule_array = F.lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return numbered_df.select(
        "source",
        schedule_array[((F.col("number") - 1) % len(schedules)).cast("int")].alias(
            "schedule"
        ),
    )


def add_source_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    The budget, ``budget_share`` times the total size, is allocated by weight using water-filling. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed until no source exceeds its cap or all
    have reached it.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    sources_df = checkpoint(sources_df)
    total_size, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    # Sources reach their caps in this order. Assuming too few or too many are capped can only lower the water level.
    saturation_df = sources_df.where(weight > 0).withColumn("full_at", cap / weight)
    saturation_df = range_partitioned_running_totals(
        saturation_df, [], ["full_at", "source"], {"limits": cap, "weights": weight}
    )
    remaining_budget = F.lit(budget_share * (total_size or 0)) - (F.col("limits") - cap)
    water_level = saturation_df.agg(
        F.max(
            remaining_budget
            / F.greatest(F.lit(total_weight) - F.col("weights") + weight, weight)
        )
    ).first()[0]
    return sources_df.withColumn("target", F.least(cap, weight * (water_level or 0.0)))


def plan_curriculum(
    docs_df: DataFrame,
    schedules_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Add each document's ``source_size``, source ``target``, training ``positions`` and total size ``taken``.

    Documents are never split, so each source ends within half a document of its target. No document is repeated until
    every document in its source has been used. Null is treated as a source of its own. Missing schedules, negative
    weights and null or negative sizes count as 0. Empty documents are sampled along with their neighbours in hash
    order, provided their source has a positive target. Duplicate rows are treated as separate documents. The result
    depends on the rows and ``seed``, not on partitioning.
    """
    spark = docs_df.sparkSession
    sort_hash = F.xxhash64(F.lit(seed), named(key_col), named(size_col))
    hashed_df = docs_df.select(
        F.struct(*map(named, docs_df.columns)).alias("row"),
        _null_safe_key(source_col),
        F.greatest(named(size_col).cast("long"), F.lit(0)).alias("size"),
        sort_hash.alias("ticket"),
        F.shiftright(sort_hash, 64 - (4 * get_task_count(spark)).bit_length()).alias(
            "range"
        ),
    )
    ranges_df = checkpoint(
        hashed_df.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )

    weights = F.transform(
        "schedule", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    knots = F.when(F.size("schedule") == 1, F.concat(weights, weights)).otherwise(
        weights
    )
    schedules_df = schedules_df.groupBy(_null_safe_key("source")).agg(
        F.max(knots).alias("schedule")
    )
    sources_df = (
        ranges_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(schedules_df, "source", "left")
    )
    sources_df = sources_df.withColumn("demand", _running_integral(F.col("schedule")))
    sources_df = sources_df.withColumn(
        "weight", F.coalesce(F.try_element_at("demand", F.lit(-1)), F.lit(0.0))
    )
    range_start = F.sum("size").over(_running_window(["source"], ["range"])) - F.col(
        "size"
    )
    ranges_df = ranges_df.select("source", "range", range_start.alias("range_start"))
    ranges_df = checkpoint(
        ranges_df.join(
            add_source_targets(sources_df, budget_share, max_epochs), "source"
        )
    )

    joined_df = hashed_df.join(broadcast_if_small(ranges_df), ["source", "range"])
    end_offset = F.col("range_start") + F.sum("size").over(
        _running_window(["source", "range"], ["ticket", F.col("row")[key_col]])
    )
    joined_df = joined_df.withColumn("middle", end_offset - F.col("size") / 2)
    epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0)))
    offsets = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    selected_offsets = F.filter(
        offsets, lambda offset: (offset <= F.col("target")) & (F.col("target") > 0)
    )
    plan_df = joined_df.withColumn(
        "positions",
        F.transform(
            selected_offsets, lambda offset: _time_at_share(offset / F.col("target"))
        ),
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in PLAN_COLUMNS
    ]
    return plan_df.withColumn("taken", F.col("size") * F.size("positions")).select(
        *passthrough_cols, *PLAN_COLUMNS
    )


def build_training_order(plan_df: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Explode the plan into one row per document and ``epoch`` (0-based), globally sorted by ``position``."""
    passthrough_cols = [
        named(name)
        for name in plan_df.columns
        if name.lower() not in ("positions", "epoch", "position")
    ]
    exploded_df = plan_df.select(
        *passthrough_cols, F.posexplode("positions").alias("epoch", "position")
    )
    return exploded_df.orderBy("position", named(key_col), "epoch")


def _null_safe_key(source_col: str) -> Column:
    """Wrap the source name in a struct to make it a null-safe join key."""
    return F.struct(named(source_col).alias("name")).alias("source")


def _running_window(keys: list[str], order: list[str | Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _running_integral(schedule: Column) -> Column:
    """Return the cumulative integral of the schedule at each knot, using the trapezoidal rule."""
    num_steps = F.size(schedule) - 1
    areas = F.transform(
        F.slice(schedule, 2, F.size(schedule)),
        lambda end_weight, i: (schedule[i] + end_weight) / 2 / num_steps,
    )
    return F.aggregate(
        areas,
        F.lit([0.0]),
        lambda acc, area: F.concat(acc, F.array(F.element_at(acc, -1) + area)),
    )


def _time_at_share(share: Column) -> Column:
    """Return the time at which the source's cumulative demand reaches ``share`` of its target.

    Between two knots, cumulative demand is quadratic in time.
    """
    schedule = F.col("schedule")
    demand = F.col("demand")
    num_steps = F.size("schedule") - 1
    area = share * F.col("weight")
    step = F.greatest(
        F.size(F.filter(demand, lambda knot_demand: knot_demand < area)) - 1, F.lit(0)
    )
    start_weight = schedule[step]
    slope = schedule[step + 1] - schedule[step]
    remaining_area = (area - demand[step]) * num_steps
    # This form of the quadratic formula also holds when the weight is constant (zero slope).
    step_fraction = F.try_divide(
        2 * remaining_area,
        start_weight
        + F.sqrt(
            F.greatest(
                start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
            )
        ),
    )
    return (
        step + F.least(F.coalesce(step_fraction, F.lit(0.0)), F.lit(1.0))
    ) / num_steps
