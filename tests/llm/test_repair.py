"""Tests for conversation repair against exhaustive search and a reference implementation. All data is synthetic."""

import random
import re
from itertools import product

import pytest

from panelfit.llm import auction
from panelfit.llm.auction import AuctionSolver, EditCosts
from panelfit.llm.repair import repair_conversations, repair_report
from panelfit.llm.reports import describe_repairs
from tests.compare import assert_same_rows
from tests.llm import plain_versions
from tests.llm.corpora import make_turns, with_conflicting_columns


def enumerate_edit_scripts(kinds, costs, max_insertions=3):
    """Yield (cost, audit string, role initials) for every edit script with at most ``max_insertions`` insertions."""
    if not kinds:
        yield 0, "", ""
    steps = [
        ("I", costs.insert, role, kinds, max_insertions - 1)
        for role in "ua"
        if max_insertions
    ]
    if kinds:
        steps.append(("D", costs.delete, "", kinds[1:], max_insertions))
    if kinds and kinds[0] != "x":
        truncation_cost = costs.truncated * kinds[0].isupper()
        steps.append(
            ("K", truncation_cost, kinds[0].lower(), kinds[1:], max_insertions)
        )
        steps += [
            ("R", costs.rerole + truncation_cost, role, kinds[1:], max_insertions)
            for role in "ua"
        ]
    for edit, edit_cost, role, remaining_kinds, remaining_insertions in steps:
        for cost, audit, roles in enumerate_edit_scripts(
            remaining_kinds, costs, remaining_insertions
        ):
            if not role or not roles.startswith(role):
                yield edit_cost + cost, edit + audit, role + roles


def make_random_rows(rng, length):
    roles = ["user", "assistant"] * 3 + ["system", "agent", "User", ""]
    texts = [
        *(
            f"{number}{end}"
            for number in range(length)
            for end in (".", "? \n", "!", "")
        ),
        "",
        " \t",
        ". ",
    ]
    return [
        (rng.choice([None, *range(2 * length)]), rng.choice(roles), rng.choice(texts))
        for _ in range(length)
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=4, delete=3, insert=1, truncated=2)]
)
def test_trace_returns_lexicographically_smallest_min_cost_script(costs):
    for kinds in map(
        "".join, [*product("suaoSUx", repeat=2), *product("suaAx", repeat=3)]
    ):
        valid = (
            script[:2]
            for script in enumerate_edit_scripts(kinds, costs)
            if re.fullmatch("(s?(ua)+)?", script[2])
        )
        solver = AuctionSolver(kinds, costs.closing, costs)
        audit, state = solver.trace(auction.START)
        assert (
            solver.prices[auction.START],
            audit + auction.closing_edits(state),
        ) == min(valid), kinds


def test_node_price_never_exceeds_arc_cost_plus_successor_price():
    kinds = "".join(random.Random(0).choices("suaoSUAOx", k=500))
    costs = EditCosts()
    prices = AuctionSolver(kinds, costs.closing, costs).prices
    arcs = [arcs for kind in kinds for arcs in costs.arcs[kind]]
    assert all(
        prices[node] <= cost + prices[node + step]
        for node, out in enumerate(arcs)
        for _, cost, step in out
    )


def test_repair_matches_hand_computed_examples(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
        (None, None),
        ("user", "So"),
    ]
    rows = [(1, 2 * turn, *row) for turn, row in enumerate(turns)]
    (row,) = repair_conversations(make_turns(spark, rows)).collect()
    assert row[:-1] == (1, 0, True, 5, 1, 1, 1, 4, 7, "KKDRDD")
    assert row.turns == [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("assistant", "Hello!"),
    ]

    (row,) = repair_conversations(
        make_turns(spark, rows[:1]), EditCosts(rerole=20, delete=20)
    ).collect()
    assert (row.audit, row.turns) == (
        "KII",
        [("system", "Be brief."), ("user", ""), ("assistant", "")],
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=4, delete=3, insert=1, truncated=2)]
)
def test_repair_is_independent_of_segment_size(spark, costs):
    rng = random.Random(2)
    rows = [
        (conv_id or None, *row)
        for conv_id in range(150)
        for row in make_random_rows(rng, rng.randint(3, 14))
    ]
    results = []
    for segment_turns in (2, 100):
        segments, turns = (
            repair_conversations(make_turns(spark, rows), costs, segment_turns),
            {},
        )
        for segment in sorted(segments.collect(), key=lambda segment: segment.segment):
            assert len(segment.audit.replace("I", "")) <= segment_turns
            turns.setdefault(segment.conv_id, []).extend(segment.turns)
        results.append(
            {
                row.conv_id: (row, turns[row.conv_id])
                for row in repair_report(segments).collect()
            }
        )
    assert results[0] == results[1]


def test_report_matches_reference_on_edge_cases_and_long_conversations(spark):
    rng = random.Random(3)
    conversations = {
        key: make_random_rows(rng, rng.randint(0, 9)) for key in range(300)
    }
    conversations |= {
        None: make_random_rows(rng, 2100),
        -1: [(0, "user", "Same.")] * 4200,
    }
    conversations[-2] = [
        (0, "user", "long " * 200_000 + "."),
        (1, "assistant", ". " * 200_000),
    ]
    rows = [
        (key, turn, role or None, text or None)
        for key, conv in conversations.items()
        for turn, role, text in conv
    ]
    turns = with_conflicting_columns(
        make_turns(spark, rows), "place", "rows", "cost", "segment"
    )
    actual = describe_repairs(
        turns, spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    )
    assert_same_rows(
        actual.collect(),
        [(key, *plain_versions.repair(conv)) for key, conv in conversations.items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert describe_repairs(make_turns(spark, [])).collect() == []


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)
