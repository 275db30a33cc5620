"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.operators.skew import lookup_join
from panelfit.session import checkpoint

_LINKS_PER_TASK = 2_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has two columns of node ids and is treated as undirected; duplicates, self-loops and nulls are ignored.
    The algorithm alternates large-star and small-star steps (Kiveris et al., 2014). The edge count never grows, and a
    long chain converges in a logarithmic number of iterations. To handle skew from high-degree nodes, their minimum is
    aggregated before the shuffle and their edges are salted.
    """
    src, dst = (edges_df[name] for name in edges_df.columns)
    edges_df = edges_df.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges_df = checkpoint(edges_df.distinct())
    num_partitions = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        edges_df.count() // _LINKS_PER_TASK,
    )
    while True:
        edges_df = edges_df.coalesce(num_partitions)
        endpoints_df = edges_df.select("node", "root", F.lit(1).alias("down")).union(
            edges_df.select("root", "root", F.lit(0))
        )
        node_stats_df = endpoints_df.groupBy("node").agg(
            F.min("root").alias("least"),
            F.sum("down").alias("down"),
            F.count("*").alias("degree"),
        )
        node_stats_df = checkpoint(
            node_stats_df.where(F.col("down") > 0).coalesce(num_partitions)
        )
        if node_stats_df.where(F.col("degree") > 1).isEmpty():
            return edges_df
        edges_df = _small_star(
            _large_star(edges_df, node_stats_df, num_partitions), num_partitions
        )


def _large_star(
    edges_df: DataFrame, node_stats_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = lookup_join(
        edges_df,
        node_stats_df.select(F.col("node").alias("root"), "least"),
        ["root"],
        ["node"],
        "left",
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root")).coalesce(
        num_partitions
    )


def _small_star(edges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = checkpoint(
        edges_df.groupBy("node")
        .agg(F.min("root").alias("least"))
        .coalesce(num_partitions)
    )
    joined_df = lookup_join(edges_df, min_neighbour_df, ["node"], ["root"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return checkpoint(
        joined_df.select(node.alias("node"), F.col("least").alias("root"))
        .distinct()
        .coalesce(num_partitions)
    )
