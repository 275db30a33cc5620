"""Distributed list ranking: prefix sums over a linked list that is too large for one machine.

Each round partitions the elements into blocks, and each block contracts its contiguous sublists into single elements.
An element is assigned to a block by the smaller hash of its two links, so a third of all links fall within a block
regardless of the list's structure. Total work is therefore linear, whereas plain pointer jumping shuffles every
element in every round. Once a single block remains, its sums are propagated back through the earlier rounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.session import GROUP_ROWS, checkpoint


def rank_list(
    elements: DataFrame, weights: Sequence[str], nearby: Column | None = None
) -> DataFrame:
    """Return ``id`` and the exclusive prefix sum, in list order, of each integer column in ``weights``.

    ``elements`` must have a unique ``id`` and a ``next`` pointer, which is null at the tail. It is read twice, so it
    should be persisted. ``nearby`` is an optional locality key for small groups of mostly consecutive elements; each
    group is colocated in the first round, which reduces the number of later rounds. A cycle raises an error.
    """
    n_blocks = max(
        1, math.ceil(elements.count() / max(GROUP_ROWS.of(elements.sparkSession), 2))
    )
    # Salt with the number of blocks so that the same links do not cross block boundaries in every round.
    min_link_hash = F.least(
        *(F.xxhash64(F.lit(n_blocks), link) for link in ("id", "next"))
    )
    block = F.pmod(
        F.xxhash64(min_link_hash if nearby is None else nearby), F.lit(n_blocks)
    ).alias("block")
    id_type = elements.schema["id"].dataType.simpleString()
    offset_cols = [f"{name}_offset" for name in weights]
    schema = f"id {id_type}, head {id_type}, next {id_type}, " + ", ".join(
        f"{name} long" for name in (*weights, *offset_cols)
    )
    blocks = elements.select(
        block, "id", "next", *(F.col(name).cast("long") for name in weights)
    ).groupBy("block")
    sublists = blocks.applyInArrow(
        lambda table: _contract_sublists(table, weights), schema
    )
    if n_blocks == 1:
        return sublists.select("id", *offset_cols).toDF("id", *weights)

    sublists = checkpoint(sublists)
    head_sums = rank_list(
        sublists.where(F.col("id") == F.col("head")), weights
    ).withColumnRenamed("id", "head")
    prefix_sums = [
        (F.col(name) + F.col(offset_col)).alias(name)
        for name, offset_col in zip(weights, offset_cols)
    ]
    return (
        sublists.select("id", "head", *offset_cols)
        .join(head_sums, "head")
        .select("id", *prefix_sums)
    )


def _contract_sublists(table: pa.Table, weights: Sequence[str]) -> pa.Table:
    """Return each element's ``head`` and offsets within its sublist, plus that sublist's totals and ``next`` pointer."""
    ids = table["id"].combine_chunks()
    weight_matrix = np.array([table[name].to_numpy() for name in weights])
    successors = pc.index_in(table["next"], ids).fill_null(-1).to_numpy()
    link_sources = np.flatnonzero(successors >= 0)
    tails = np.flatnonzero(successors < 0)
    heads, offsets, is_head = (
        np.arange(len(ids)),
        np.zeros_like(weight_matrix),
        np.ones(len(ids), bool),
    )
    link_targets = successors[link_sources]
    heads[link_targets], offsets[:, link_targets], is_head[link_targets] = (
        link_sources,
        weight_matrix[:, link_sources],
        False,
    )
    for _ in range(len(ids).bit_length()):
        offsets, heads = offsets + offsets[:, heads], heads[heads]
    if not is_head[heads].all():
        raise ValueError("the links form a cycle")

    tail_by_head = np.empty(len(ids), np.int64)
    tail_by_head[heads[tails]] = tails
    totals = dict(zip(weights, (offsets + weight_matrix)[:, tail_by_head[heads]]))
    local_offsets = {f"{name}_offset": values for name, values in zip(weights, offsets)}
    return pa.table(
        {
            "id": ids,
            "head": ids.take(heads),
            "next": table["next"].take(tail_by_head[heads]),
            **totals,
            **local_offsets,
        }
    )
