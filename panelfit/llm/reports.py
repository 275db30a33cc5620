"""Summary reports of operator results. Texts are replaced by digests to keep them small enough to store and compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.llm.chat import (
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_parts,
)
from panelfit.llm.digests import ordered_sha256_by_key
from panelfit.llm.merkle import likeness, locate_edits, merkle_tree
from panelfit.llm.prefix_trie import build_prefix_trie
from panelfit.llm.repair import COUNTS, repair_conversations, repair_report
from panelfit.llm.text import coalesce_empty
from panelfit.session import get_task_count


def describe_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the nodes of ``build_prefix_trie``, each identified by its depth and smallest conversation id.

    ``ends_sha256`` is the digest of the sorted, comma-separated ids of the conversations that end at the node.
    """
    trie = build_prefix_trie(turns, conversations)
    end_digests_df = ordered_sha256_by_key(
        trie.ends, "node", "conv_id", F.col("conv_id").cast("string"), ","
    )
    node_cols = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    digest = _coalesce_empty_digest("sha256").alias("ends_sha256")
    return trie.nodes.join(end_digests_df, "node", "left").select(
        *node_cols, digest, "enter", "exit"
    )


def describe_repairs(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the ``repair_report`` with a digest of the repaired ``role:text`` lines.

    If given, ``conversations`` lists the ``conv_id`` values to report on. Those without turns are reported as needing
    no repair.
    """
    repaired_df = repair_conversations(turns)
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    multi_segment_df = repaired_df.where(~F.col("is_whole"))
    digests_df = ordered_sha256_by_key(
        multi_segment_df.where(F.size("turns") > 0), "conv_id", "segment", lines, "\n"
    )
    report_df = repaired_df.where("is_whole").select(
        "conv_id", *COUNTS, "audit", F.sha2(lines, 256).alias("sha256")
    )
    report_df = report_df.unionByName(
        _left_join_on_conv_id(repair_report(multi_segment_df), digests_df)
    )
    if conversations is not None:
        report_df = _left_join_on_conv_id(
            conversations.select("conv_id").distinct(), report_df
        )
    filled_df = report_df.fillna({**dict.fromkeys(COUNTS, 0), "audit": ""})
    return filled_df.withColumn(
        "repaired_sha256", _coalesce_empty_digest("sha256")
    ).drop("sha256")


def describe_chats(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and loss-mask text, parsed back from the formatted output.

    Segments are formatted and parsed independently. The built-in hash functions need their whole input at once, so the
    two digest inputs are then concatenated, but only for multi-segment conversations.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    parsed_df = format_conversations(
        turns.withColumn("parts", text_parts("text"))
    ).withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_text(formatted, F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    sizes = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss"),
        "formatted_chars": F.length(formatted),
    }
    parsed_df = parsed_df.withColumns(
        {
            "lines": F.array_join(lines, ""),
            **{name: n.cast("long") for name, n in sizes.items()},
        }
    )

    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", "lines", "loss")))
    concat_cols = [
        F.array_join(sorted_segments[name], "").alias(name)
        for name in ("lines", "loss")
    ]
    multi_segment_df = (
        parsed_df.where(~F.col("is_whole"))
        .groupBy("conv_id")
        .agg(*concat_cols, *(F.sum(name).alias(name) for name in sizes))
    )
    return multi_segment_df.union(
        parsed_df.where("is_whole").select(*multi_segment_df.columns)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def describe_edits(docs: DataFrame) -> DataFrame:
    """Compare the Merkle tree of each ``text`` with those of its ``edited`` version and of the ``next`` text."""
    trees_df = docs.select(
        "doc_id",
        F.length(coalesce_empty("text")).cast("long").alias("n_chars"),
        F.sha2(coalesce_empty("edited"), 256).alias("edited_sha256"),
        *(merkle_tree(F.col(name)).alias(name) for name in ("text", "edited", "next")),
    )
    original_tree = F.col("text")
    edited_tree = F.col("edited")
    return trees_df.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        original_tree["root"].alias("fingerprint"),
        edited_tree["root"].alias("edited_fingerprint"),
        likeness(original_tree, edited_tree).alias("near_edited"),
        likeness(original_tree, F.col("next")).alias("near_next"),
        F.get(locate_edits(edited_tree, original_tree), 0)["section"].alias(
            "first_edited_section"
        ),
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next`` document's text in id order, wrapping around at the end.

    Null texts are treated as empty, and null ids sort last. Ids are range-partitioned, and the first row of each range
    is replicated into the previous range so that ``lead`` works across partition boundaries.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    df = docs.select(
        "doc_id", sort_key.alias("place"), coalesce_empty("text").alias("text")
    )
    n_ranges = 4 * get_task_count(docs.sparkSession)
    quantiles = F.percentile_approx(
        "place", [i / n_ranges for i in range(n_ranges)], 10 * n_ranges
    )
    lower_bounds = sorted(set(df.agg(quantiles).first()[0] or [0]))
    df = df.withColumn("own", _floor_search(lower_bounds, F.col("place")))
    is_range_start = F.lit(lower_bounds)[F.col("own")] == F.col("place")
    df = df.withColumn(
        "visitor", F.explode(F.sequence(F.lit(0), is_range_start.cast("int")))
    )
    df = df.withColumn(
        "range", F.pmod(F.col("own") - F.col("visitor"), F.lit(len(lower_bounds)))
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("visitor", "place", "text")
    )
    paired_df = df.repartition(get_task_count(docs.sparkSession), "range").withColumn(
        "next", next_text
    )
    return paired_df.where(F.col("visitor") == 0).select("doc_id", "text", "next")


def _floor_search(bounds: list[int], value: Column) -> Column:
    """Binary search the sorted ``bounds`` for the index of the last one at or below ``value``, or 0 if none is."""
    bounds_array = F.lit(bounds)
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )


def _left_join_on_conv_id(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    right_df = right_df.withColumnRenamed("conv_id", "other_id")
    return left_df.join(
        right_df, F.col("conv_id").eqNullSafe(F.col("other_id")), "left"
    ).drop("other_id")


def _coalesce_empty_digest(col_name: str) -> Column:
    return F.coalesce(col_name, F.sha2(F.lit(""), 256))
