"""Repair conversations so that they consist of an optional system turn followed by user/assistant turn pairs.

Spark classifies each row's fault and encodes the row as a single character. Only those characters are sent to Python,
where :mod:`panelfit.llm.auction` finds the minimum-cost edits. Column expressions then apply the edits to the texts.

Long conversations are split into segments. The auction solver first computes each segment's transition cost for every
pair of entry and exit states. These small cost tables determine the states at the segment boundaries, and each segment
is then repaired between its two boundary states. The result is the same as repairing the conversation unsplit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panelfit.functions.columns import named
from panelfit.llm import auction
from panelfit.llm.auction import STATES, AuctionSolver, EditCosts
from panelfit.llm.conversations import (
    content_digest,
    long_running_totals,
    split_by_length,
)
from panelfit.llm.text import WORD_PATTERN, coalesce_empty
from panelfit.session import checkpoint, get_task_count

FAULTS = ["blank", "duplicate", "truncated"]
COUNTS = ["gaps", *FAULTS, "illegal", "cost"]
LEGAL_NEIGHBOURS = ["su", "ua", "au"]

_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
# A repaired turn: its source row index (null if inserted) and its new role (null if unchanged).
_TURN_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(_TURN_TYPE)}
)
_TRANSITION_TYPE = pa.struct(
    {"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64()}
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_turns: int = 2048,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Repair conversations, returning one row per ``conv_id`` and ``segment`` of up to ``segment_turns`` input rows.

    ``is_whole`` is true if the conversation has a single segment. The output column ``turns`` holds the repaired
    ``role`` and ``text``. ``audit`` is the edit script (Delete, Insert, Keep, Rerole) with the minimum ``cost``, with
    ties broken alphabetically. Each row is assigned the first fault that applies: ``blank`` if it has no words,
    ``duplicate`` if an earlier row has the same role and text, or ``truncated`` if it does not end in ``.``, ``!`` or
    ``?``. Blank and duplicate rows are always deleted. ``gaps`` counts missing turn numbers, and ``illegal`` counts
    adjacent turns whose roles are in an invalid order.

    Roles are identified by their first letter. Null roles and texts are treated as empty. Null turn numbers sort first,
    ties are broken by role and then text, and repeated rows count as duplicates. Rows with a null key form a single
    conversation. Other columns are dropped, and empty input produces empty output.
    """
    input_df = turns.select(
        named(key), named(turn).cast("long"), coalesce_empty(role), coalesce_empty(text)
    )
    short_df, long_df = split_by_length(
        input_df.toDF("conv_id", "turn", "role", "text"), segment_turns
    )

    position = F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    )
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("place")
    )
    short_df = short_df.withColumn("place", position).withColumn(
        "occurrence", occurrence
    )
    null = F.lit(None)
    boundary_cols = {
        "entry": F.lit(auction.START),
        "exit": null.cast("int"),
        "turn_before": null,
        "role_before": null,
    }
    repaired_df = _repair_segments(
        _build_segments(short_df, segment_turns).withColumns(boundary_cols),
        costs,
        is_whole=True,
    )
    if long_df is None:
        return repaired_df

    numbered_df = long_running_totals(
        long_df, ["turn", "role", "text"], {"place": F.lit(1)}
    )
    numbered_df = long_running_totals(
        numbered_df,
        ["place"],
        {"occurrence": F.lit(1)},
        within=[content_digest("role", "text")],
    )
    numbered_df = numbered_df.repartition(
        get_task_count(turns.sparkSession), "conv_id", _segment_index(segment_turns)
    )
    return repaired_df.unionByName(
        _repair_segments(
            _add_boundary_states(_build_segments(numbered_df, segment_turns), costs),
            costs,
            is_whole=False,
        )
    )


def repair_report(repaired_df: DataFrame) -> DataFrame:
    """Aggregate segments into one row per conversation, summing the ``COUNTS`` and concatenating ``audit``."""
    audit = F.array_join(
        F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"], ""
    ).alias("audit")
    totals = [F.sum(name).alias(name) for name in COUNTS]
    multi_segment_df = (
        repaired_df.where(~F.col("is_whole")).groupBy("conv_id").agg(*totals, audit)
    )
    return (
        repaired_df.where("is_whole")
        .select(*multi_segment_df.columns)
        .union(multi_segment_df)
    )


def _segment_index(segment_turns: int) -> Column:
    return F.expr(f"(place - 1) div {segment_turns}")


def _build_segments(numbered_df: DataFrame, segment_turns: int) -> DataFrame:
    """Collect each segment's ordered ``rows`` with their faults, and encode them in ``kinds``, one character each."""
    text = F.col("text")
    fault = (
        F.when(~text.rlike(WORD_PATTERN), "blank")
        .when(F.col("occurrence") > 1, "duplicate")
        .when(~text.rlike(_SENTENCE_END_PATTERN), "truncated")
    )

    def encode_kind(row: Column) -> Column:
        role_code = F.when(
            _role_initial(row["role"]).isin(*"sua"), _role_initial(row["role"])
        ).otherwise(auction.OTHER_ROLE)
        usable_kind = F.when(F.isnull(row["fault"]), role_code).when(
            row["fault"] == "truncated", F.upper(role_code)
        )
        return usable_kind.otherwise(auction.UNUSABLE)

    sorted_rows = F.sort_array(
        F.collect_list(F.struct("place", "turn", "role", "text", fault.alias("fault")))
    )
    segments_df = numbered_df.groupBy(
        "conv_id", _segment_index(segment_turns).alias("segment")
    ).agg(sorted_rows.alias("rows"))
    return segments_df.withColumn(
        "kinds", F.array_join(F.transform("rows", encode_kind), "")
    )


def _add_boundary_states(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's ``entry`` and ``exit`` state (null for the last exit), and the preceding turn and role."""

    @F.arrow_udf(from_arrow_type(pa.list_(_TRANSITION_TYPE)))
    def transitions_udf(kinds: pa.Array) -> pa.Array:
        return pa.array(
            [
                _segment_transitions(segment_kinds, costs)
                for segment_kinds in kinds.to_pylist()
            ],
            pa.list_(_TRANSITION_TYPE),
        )

    @F.arrow_udf("array<int>")
    def entry_states_udf(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [
                _solve_entry_states(transitions.as_py(), costs)
                for transitions in conversations
            ],
            pa.list_(pa.int32()),
        )

    segments_df = checkpoint(
        segments_df.withColumn("crossings", transitions_udf("kinds"))
    )
    last_row = F.element_at("rows", -1)
    summary = F.struct(
        "segment",
        "crossings",
        last_row["turn"].alias("turn"),
        _role_initial(last_row["role"]).alias("role"),
    )
    summaries_df = segments_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(summary)).alias("outlines")
    )

    def build_boundary(entry_state: Column, index: Column) -> Column:
        previous_cols = [
            F.get("outlines", index - 1)[name].alias(f"{name}_before")
            for name in ("turn", "role")
        ]
        states = entry_state.alias("entry"), F.get("entries", index + 1).alias("exit")
        return F.struct(
            F.struct("conv_id", index.cast("long").alias("segment")).alias("key"),
            *states,
            *previous_cols,
        )

    entry_states_df = checkpoint(
        summaries_df.withColumn("entries", entry_states_udf("outlines.crossings"))
    )
    boundaries_df = entry_states_df.select(
        F.inline(F.transform("entries", build_boundary))
    )
    return segments_df.withColumn("key", F.struct("conv_id", "segment")).join(
        boundaries_df, "key"
    )


def _repair_segments(
    segments_df: DataFrame, costs: EditCosts, is_whole: bool
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def repair_udf(
        kinds: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        cached_repair = cache(lambda *segment: _min_cost_repair(*segment, costs))
        return pa.array(
            map(
                cached_repair,
                kinds.to_pylist(),
                entry_states.to_pylist(),
                exit_states.to_pylist(),
            ),
            _REPAIR_TYPE,
        )

    def build_repaired_turn(planned_turn: Column) -> Column:
        row = F.get("rows", planned_turn["source"])
        role = F.coalesce(planned_turn["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    def get_previous(index: Column, field: str) -> Column:
        return F.when(index == 0, F.col(f"{field}_before")).otherwise(
            F.get("rows", index - 1)[field]
        )

    def count_faults(fault: str) -> Column:
        return F.size(F.filter("rows", lambda row: row["fault"] == fault))

    def is_illegal(row: Column, index: Column) -> Column:
        return ~F.concat(
            _role_initial(get_previous(index, "role")), _role_initial(row["role"])
        ).isin(LEGAL_NEIGHBOURS)

    gap_sizes = F.transform(
        "rows",
        lambda row, index: F.greatest(
            row["turn"] - get_previous(index, "turn") - 1, F.lit(0)
        ),
    )
    counts = {
        "gaps": F.aggregate(gap_sizes, F.lit(0).cast("long"), lambda acc, x: acc + x),
        **{fault: count_faults(fault) for fault in FAULTS},
        "illegal": F.size(F.filter("rows", is_illegal)),
        "cost": F.col("repair.cost"),
    }
    return segments_df.withColumn(
        "repair", repair_udf("kinds", "entry", "exit")
    ).select(
        "conv_id",
        "segment",
        F.lit(is_whole).alias("is_whole"),
        *(value.cast("long").alias(name) for name, value in counts.items()),
        "repair.audit",
        F.transform("repair.turns", build_repaired_turn).alias("turns"),
    )


def _role_initial(role: Column) -> Column:
    return F.left(role, F.lit(1))


def _terminal_costs(exit_state: int, costs: EditCosts) -> list[int]:
    return [0 if state == exit_state else costs.prohibitive for state in STATES]


def _segment_transitions(kinds: str, costs: EditCosts) -> list[tuple[int, int, int]]:
    """Return ``(entry, exit, cost)`` for each transition that an optimal repair could use, sorted by edit script."""
    transitions = []
    for exit_state in STATES:
        solver = AuctionSolver(kinds, _terminal_costs(exit_state, costs), costs)
        for entry_state in STATES:
            audit, final_state = solver.trace(entry_state)
            if final_state == exit_state:
                transitions.append(
                    (audit, entry_state, exit_state, solver.prices[entry_state])
                )
    return [transition[1:] for transition in sorted(transitions)]


def _solve_entry_states(
    segment_transitions: list[list[dict]], costs: EditCosts
) -> list[int]:
    """Return the entry state of each segment, using dynamic programming.

    A backward pass computes the cost-to-go of each boundary state. A forward pass then follows the first optimal
    transition of each segment.
    """
    cost_to_go, best_by_segment = dict(zip(STATES, costs.closing)), []
    for transitions in reversed(segment_transitions):
        candidates = [
            (transition["cost"] + cost_to_go[transition["exit"]], order, transition)
            for order, transition in enumerate(transitions)
        ]
        best_by_entry = {
            transition["entry"]: (cost, transition["exit"])
            for cost, _, transition in sorted(candidates, reverse=True)
        }
        cost_to_go = {state: cost for state, (cost, _) in best_by_entry.items()}
        best_by_segment.append(best_by_entry)
    entry_states = [auction.START]
    for best_by_entry in reversed(best_by_segment[1:]):
        entry_states.append(best_by_entry[entry_states[-1]][1])
    return entry_states


def _min_cost_repair(
    kinds: str, entry_state: int, exit_state: int | None, costs: EditCosts
) -> tuple[int, str, list]:
    is_last = exit_state is None
    solver = AuctionSolver(
        kinds, costs.closing if is_last else _terminal_costs(exit_state, costs), costs
    )
    audit, final_state = solver.trace(entry_state)
    audit += auction.closing_edits(final_state) * is_last
    return (
        solver.prices[entry_state],
        audit,
        list(_apply_edits(kinds, audit, entry_state)),
    )


def _apply_edits(
    kinds: str, audit: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    row_indices = iter(range(len(kinds)))
    for edit in audit:
        source = None if edit == auction.INSERT else next(row_indices)
        if edit == auction.KEEP and kinds[source] in "sS":
            yield source, None
        elif edit != auction.DELETE:
            role, state = auction.next_role_and_state(state)
            yield source, None if edit == auction.KEEP else role
