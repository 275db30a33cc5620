"""Skew handling for very long conversations. Rows with a null ``conv_id`` are treated as one conversation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.llm.text import coalesce_empty
from panelfit.operators.skew import HeavyGroups, range_partitioned_running_totals


def split_by_length(
    turns_df: DataFrame, limit: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split turns into conversations of at most ``limit`` rows and longer ones (``None`` if there are none)."""
    hashed_df = turns_df.withColumn("_conversation", F.xxhash64("conv_id"))
    heavy_groups = HeavyGroups.find(hashed_df, "_conversation", limit=limit)
    return heavy_groups.drop(hashed_df).drop(heavy_groups.key), (
        heavy_groups.keep(hashed_df).drop(heavy_groups.key) if heavy_groups else None
    )


def long_running_totals(
    turns_df: DataFrame,
    order: Sequence[str],
    weights: Mapping[str, Column],
    within: Sequence[Column] = (),
) -> DataFrame:
    """Compute running totals per conversation and optional ``within`` keys, range-partitioning to avoid skew."""
    keyed_df = turns_df.withColumn("_group", F.struct("conv_id", *within))
    return range_partitioned_running_totals(keyed_df, ["_group"], order, weights).drop(
        "_group"
    )


def content_digest(role_col: str, text_col: str) -> Column:
    """Return a SHA-256 digest that identifies a turn by its role and text. Nulls are treated as empty strings."""
    return F.unhex(
        F.sha2(
            F.concat(F.sha2(coalesce_empty(role_col), 256), coalesce_empty(text_col)),
            256,
        )
    )
