"""Tests for the prefix trie against an in-memory reference. All conversations are synthetic."""

import random
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelfit.llm import list_ranking
from panelfit.llm.list_ranking import rank_list
from panelfit.llm.prefix_trie import build_prefix_trie
from panelfit.llm.reports import describe_prefixes
from panelfit.session import GROUP_ROWS, session_option
from tests.compare import assert_same_rows
from tests.llm.corpora import make_turns, sha256, with_conflicting_columns
from tests.llm.plain_versions import build_trie_nodes


def to_turn_rows(conversations):
    return [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("group_rows", [50_000, 100])
def test_nodes_match_in_memory_trie(spark, group_rows):
    rng = random.Random(4)
    prompt = ("system", "Be brief. é")
    choices = [
        ("user", "a"),
        ("assistant", "a"),
        ("user", "bb"),
        ("usera", ""),
        ("", "𝒳"),
    ]
    conversations = {
        conv_id: rng.choices(choices, k=rng.randint(0, 5)) for conv_id in range(-20, 80)
    }
    conversations |= {
        conv_id: [prompt, ("user", str(conv_id % 70))] for conv_id in range(100, 200)
    }
    conversations |= {
        500: [prompt] * 260,
        501: [prompt] * 130,
        502: [("user", "long " * 200_000)],
    }
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in 2 * list(conversations)], "conv_id long"
    )
    turns = with_conflicting_columns(
        make_turns(spark, to_turn_rows(conversations)),
        "depth",
        "node",
        "parent",
        "n_tokens",
    )
    with session_option(spark, GROUP_ROWS.option, str(group_rows)):
        nodes = describe_prefixes(turns.repartition(3), conv_ids_df).collect()
    assert_same_rows([node[:-2] for node in nodes], build_trie_nodes(conversations))

    assert sorted(index for node in nodes for index in (node.enter, node.exit)) == list(
        range(2 * len(nodes))
    )
    nodes_by_key = {(node.conv_id, node.depth): node for node in nodes}
    for node in nodes:
        parent = nodes_by_key.get((node.parent_conv_id, node.depth - 1))
        assert node.depth == 0 or parent.enter < node.enter < node.exit < parent.exit


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 5, "user", "abc"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "abc"),
        (2, 1, "user", "abc"),
    ]
    rows += [(None, 0, "", None)]
    assert_same_rows(
        describe_prefixes(make_turns(spark, rows)).drop("enter", "exit").collect(),
        [
            (1, 0, None, 3, 1, 1, 3, sha256("")),
            (1, 1, 1, 3, 1, 1, 3, sha256("")),
            (1, 2, 1, 2, 1, 1, 3, sha256("1")),
            (2, 3, 1, 1, 0, 1, 0, sha256("2")),
        ],
    )


def test_tied_turns_share_nodes_in_any_row_order_with_custom_token_counts(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in ((1, "xyz"), (2, "zxy"))
        for text in texts
    ]
    nodes = build_prefix_trie(make_turns(spark, rows), tokens=F.lit(10)).nodes
    expected = [(0, 2, 30), (1, 2, 30), (2, 2, 20), (3, 2, 10)]
    assert (
        sorted(nodes.select("depth", "n_convs", "saved_tokens").collect()) == expected
    )


def test_empty_input_returns_no_nodes(spark):
    assert describe_prefixes(make_turns(spark, [])).collect() == []


def test_ranks_shuffled_list_in_small_blocks_with_linear_work(spark, monkeypatch):
    order = random.Random(1).sample(range(10**6), 2000)
    row_counts = []
    real_checkpoint = list_ranking.checkpoint
    rows = [
        (node, successor, node % 7)
        for node, successor in zip(order, [*order[1:], None])
    ]

    def checkpoint_spy(df):
        row_counts.append((df := real_checkpoint(df)).count())
        return df

    monkeypatch.setattr(list_ranking, "checkpoint", checkpoint_spy)
    with session_option(spark, GROUP_ROWS.option, "200"):
        ranked = rank_list(
            spark.createDataFrame(rows, "id long, next long, weight int"), ["weight"]
        ).collect()
    assert dict(ranked) == dict(
        zip(order, accumulate((node % 7 for node in order), initial=0))
    )
    assert len(row_counts) > 2 and sum(row_counts) < 3 * len(order)


def test_rank_list_raises_on_cycle(spark):
    with pytest.raises(PythonException, match="cycle"):
        rank_list(
            spark.createDataFrame(
                [(1, 2, 1), (2, 1, 1)], "id long, next long, weight int"
            ),
            ["weight"],
        ).collect()
