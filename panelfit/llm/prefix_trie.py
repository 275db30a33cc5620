"""Build a trie of conversation prefixes and measure the tokens that prefix caching would save.

A node ID is derived from the sum of its turns' hashes, each of which includes the turn's depth, so one running total
identifies every prefix of a conversation. Subtree aggregates use the Euler tour technique (Tarjan and Vishkin, 1985):
each node has an enter arc and an exit arc, each arc points to its successor in a depth-first traversal, and list
ranking gives prefix sums along the tour. A subtree's sum is the difference between the prefix sums at its two arcs.
No step depends on the trie's depth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.columns import named
from panelfit.llm.conversations import (
    content_digest,
    long_running_totals,
    split_by_length,
)
from panelfit.llm.list_ranking import rank_list
from panelfit.llm.text import coalesce_empty
from panelfit.session import GROUP_ROWS, checkpoint, get_task_count

_HASH_HALF_COLUMNS = ("first_half", "second_half")
_WEIGHT_COLUMNS = ("leaves", "saved", "place")
_ENTER, _EXIT = b"(", b")"
_NODE_ID_BYTES = 16


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie. ``ends`` maps each ``conv_id`` to its final ``node``.

    ``nodes`` has one row per ``node``, with:

    * ``parent`` and ``depth``;
    * ``conv_id`` and ``parent_conv_id``: the smallest conversation IDs passing through the node and its parent;
    * ``n_convs`` (conversations with this prefix), ``n_children`` and ``n_tokens`` (size of its last turn);
    * ``n_leaves`` and ``saved_tokens``: subtree totals, where each node saves ``(n_convs - 1) * n_tokens``;
    * ``enter`` and ``exit``: its arcs' positions in the Euler tour, which enclose exactly those of its descendants.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of (role, text) pairs, rooted at the empty prefix.

    ``conversations`` can supply additional keys; a conversation with no turns ends at the root. ``tokens`` is the size
    of a turn and defaults to the UTF-8 byte length of its text. Other columns are dropped. With no conversations the
    trie is empty and has no root.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by a hash of role and text,
    and duplicate rows count as separate turns. Rows with a null key form one conversation. Text is hashed in full
    regardless of length and is never shuffled.
    """
    visits = checkpoint(_map_turns_to_nodes(turns, tokens, key, turn, role, text))
    root_visits = visits.where(F.col("depth") == 1).select("conv_id")
    if conversations is not None:
        root_visits = root_visits.union(conversations.select(named(key))).distinct()
    root_visits = root_visits.withColumns(
        {"node": _node_id(F.lit(0), F.lit(0)), "depth": F.lit(0), "n_tokens": F.lit(0)}
    )
    visits = visits.unionByName(root_visits, allowMissingColumns=True)

    agg_exprs = (
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("n_tokens").alias("n_tokens"),
    )
    nodes = checkpoint(
        _add_tree_links(visits.groupBy("node", "parent", "depth").agg(*agg_exprs))
    )
    node_columns = [
        "node",
        "parent",
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_tokens",
    ]
    end_nodes = visits.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return PrefixTrie(
        nodes.select(*node_columns).join(_subtree_sums(nodes), "node"), end_nodes
    )


def _map_turns_to_nodes(
    turns: DataFrame, tokens: Column | None, key: str, turn: str, role: str, text: str
) -> DataFrame:
    """Return one row per turn, with the ``node`` for the prefix ending at that turn and the node's ``parent``."""
    n_tokens = (
        F.octet_length(coalesce_empty(text))
        if tokens is None
        else F.coalesce(tokens, F.lit(0))
    )
    hashed_turns = turns.select(
        named(key), named(turn), content_digest(role, text), n_tokens.cast("long")
    )
    short_convs, long_convs = split_by_length(
        checkpoint(hashed_turns.toDF("conv_id", "turn", "digest", "n_tokens"))
    )
    hash_terms = {
        half: F.xxhash64(F.lit(half), "depth", "digest").cast("decimal(28)")
        for half in _HASH_HALF_COLUMNS
    }

    prefix_window = (
        Window.partitionBy("conv_id")
        .orderBy("turn", "digest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = short_convs.withColumn("depth", F.count("*").over(prefix_window))
    prefix_sums = prefix_sums.withColumns(
        {half: F.sum(term).over(prefix_window) for half, term in hash_terms.items()}
    )
    if long_convs is not None:
        with_depth = long_running_totals(
            long_convs, ["turn", "digest"], {"depth": F.lit(1)}
        )
        prefix_sums = prefix_sums.unionByName(
            long_running_totals(with_depth, ["depth"], hash_terms)
        )
    node = _node_id(*map(F.col, _HASH_HALF_COLUMNS))
    parent = _node_id(*(F.col(half) - term for half, term in hash_terms.items()))
    return prefix_sums.select(
        "conv_id", "depth", "n_tokens", node.alias("node"), parent.alias("parent")
    )


def _node_id(*halves: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", *(half.cast("string") for half in halves))))


def _add_tree_links(nodes: DataFrame) -> DataFrame:
    """Add ``next_sibling``, ``first_child``, ``n_children`` and ``parent_conv_id``. Siblings are ordered by node ID.

    Most conversations may branch from a single node. To avoid that skew, siblings are bucketed into ranges by ID
    prefix, and consecutive ranges are linked using only the first node of each.
    """
    prefix_len = min(
        (4 * get_task_count(nodes.sparkSession)).bit_length() // 4 + 1,
        2 * _NODE_ID_BYTES,
    )
    nodes = nodes.withColumn("range", F.left(F.hex("node"), F.lit(prefix_len)))
    range_window = Window.partitionBy("parent", "range").orderBy("node")
    nodes = checkpoint(nodes.withColumn("next", F.lead("node").over(range_window)))
    ranges = nodes.groupBy("parent", "range").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    ranges = ranges.withColumn(
        "following", F.lead("first").over(Window.partitionBy("parent").orderBy("range"))
    )
    ranges = ranges.join(
        nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id"), "parent"
    )
    children = ranges.groupBy(F.col("parent").alias("node"))
    return (
        nodes.join(ranges.drop("first", "size"), ["parent", "range"], "left")
        .join(
            children.agg(
                F.min("first").alias("first_child"), F.sum("size").alias("n_children")
            ),
            "node",
            "left",
        )
        .withColumn("next_sibling", F.coalesce("next", "following"))
        .fillna({"n_children": 0})
        .drop("range", "next", "following")
    )


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Compute subtree totals with an Euler tour, assigning each node's weights to its enter arc.

    The tour descends to the first child, advances to the next sibling, or otherwise returns to the parent.
    """

    def arc_id(node_col: str, direction: bytes) -> Column:
        return F.concat(F.lit(direction), node_col)

    def build_arc(
        direction: bytes, successor: Column, leaves: Column, saved: Column
    ) -> Column:
        weights = (
            value.cast("long").alias(name)
            for name, value in zip(_WEIGHT_COLUMNS, (leaves, saved, F.lit(1)))
        )
        return F.struct(
            arc_id("node", direction).alias("id"), successor.alias("next"), *weights
        )

    after_enter = F.coalesce(arc_id("first_child", _ENTER), arc_id("node", _EXIT))
    after_exit = F.coalesce(arc_id("next_sibling", _ENTER), arc_id("parent", _EXIT))
    enter_arc = build_arc(
        _ENTER,
        after_enter,
        F.col("n_children") == 0,
        (F.col("n_convs") - 1) * F.col("n_tokens"),
    )
    arcs = nodes.select(
        "conv_id",
        "depth",
        F.inline(F.array(enter_arc, build_arc(_EXIT, after_exit, F.lit(0), F.lit(0)))),
    )
    # Nodes with the same conv_id form a path that the tour mostly follows down and back up, so colocate their arcs.
    locality_key = F.struct(
        "conv_id", F.expr(f"2 * depth div {GROUP_ROWS.of(nodes.sparkSession)}")
    )
    ranked = rank_list(arcs, _WEIGHT_COLUMNS, nearby=locality_key)

    def sum_subtree(weight_col: str) -> Column:
        return F.sum(
            F.when(F.col("id").startswith(F.lit(_EXIT)), F.col(weight_col)).otherwise(
                -F.col(weight_col)
            )
        )

    return ranked.groupBy(F.substring("id", 2, _NODE_ID_BYTES).alias("node")).agg(
        sum_subtree("leaves").alias("n_leaves"),
        sum_subtree("saved").alias("saved_tokens"),
        F.min("place").alias("enter"),
        F.max("place").alias("exit"),
    )
