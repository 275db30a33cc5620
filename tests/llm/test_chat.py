"""Tests for chat formatting and format/parse round trips. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from panelfit.llm.chat import (
    PARTS_TYPE,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpora import with_conflicting_columns


def make_turns(spark, rows):
    return spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts {PARTS_TYPE}"
    )


def make_text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def parse_formatted_chats(formatted):
    text = F.col("formatted")
    return formatted.withColumns(
        {
            "turns": parse_turns(text),
            "loss": extract_loss_text(text, F.col("loss_spans")),
        }
    ).collect()


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 513, "height": 512}
    audio = {"type": "audio", "uri": "a.wav", "seconds": 2.1}
    document = {"type": "document", "uri": "d", "pages": 3}
    malformed_parts = [
        {"type": "video"},
        {"type": "audio", "seconds": float("nan")},
        None,
        {"text": "!"},
    ]
    rows = [
        (1, 1, "assistant", [*make_text_parts("𝒳 "), document]),
        (
            1,
            0,
            "user",
            [image, *make_text_parts("<|image|>?"), audio, *malformed_parts],
        ),
    ]
    (row,) = format_conversations(make_turns(spark, rows)).collect()
    assert row.formatted == (
        "<s>user<|content|><|image|>&#60;|image|>?<|audio|><|unknown|><|audio|>!</s>"
        "<s>assistant<|content|>𝒳 <|document|></s>"
    )
    assert [attachment[:3] for attachment in row.attachments] == [
        ("image", "cat.png", 512),
        ("audio", "a.wav", 75),
        ("unknown", None, 1),
        ("audio", None, 25),
        ("document", "d", 3072),
    ]
    assert row.attachment_tokens == 3685
    assert all(
        row.formatted.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in row.attachments
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["𝒳 <|document|>"]


def test_escaping_prevents_control_string_injection_across_parts(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        *template.controls,
        "&#60;",
        "&#38;",
        "<",
        "/s>",
        "[",
        "INST]",
        "&",
        "#",
        "\\",
        "$1",
        "\n",
        "é𝒳",
        "a < b",
    ]
    conversations, rows = {}, []
    for conv_id in range(150):
        texts = [
            ["".join(rng.choices(fragments, k=rng.randint(0, 3))) for _ in range(3)]
            for _ in range(4)
        ]
        conversations[conv_id] = [
            (rng.choice(["user", "assistant", "</s>", "<"]), parts) for parts in texts
        ]
        rows += [
            (conv_id, turn, role, make_text_parts(*parts))
            for turn, (role, parts) in enumerate(conversations[conv_id])
        ]
    for row in parse_formatted_chats(
        format_conversations(make_turns(spark, rows).repartition(3))
    ):
        turns = [
            (role, "".join(parts)) for role, parts in conversations.pop(row.conv_id)
        ]
        assert row.turns == turns and row.loss == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert [row.formatted.count(control) for control in template.controls[1:]] == [
            4,
            4,
            4,
        ] + [0] * 6
    assert not conversations


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, None, None),
        (None, 0, "user", make_text_parts("b")),
        (None, 0, "user", make_text_parts("a")),
    ]
    rows += [(None, 1, "assistant", make_text_parts(long_text))] * 2 + [
        (None, 2, "assistant", make_text_parts(None))
    ]
    turns = with_conflicting_columns(
        make_turns(spark, rows), "start", "flat", "segment", "formatted"
    )
    (row,) = parse_formatted_chats(format_conversations(turns, segment_turns=None))
    assert row.turns == [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", long_text)] * 2,
        ("assistant", ""),
        ("", ""),
    ]
    assert row.loss == 2 * long_text
    assert format_conversations(make_turns(spark, [])).collect() == []


def test_splits_long_conversation_into_segments(spark):
    turns = make_turns(
        spark,
        [(1, turn, "assistant", make_text_parts(str(turn))) for turn in range(10)],
    )
    actual = {
        row.segment: row.loss
        for row in parse_formatted_chats(format_conversations(turns, segment_turns=4))
    }
    assert actual == {0: "0123", 1: "4567", 2: "89"}


def test_splits_tied_and_null_turns_into_segments(spark):
    rows = [
        (conv_id, turn, "assistant", make_text_parts(str(i)))
        for conv_id, turn in ((1, 7), (None, None))
        for i in range(10)
    ]
    actual = parse_formatted_chats(
        format_conversations(
            make_turns(spark, [*rows[::-1], (2, 9000, "user", None)]), segment_turns=4
        )
    )
    expected = {
        (conv_id, segment, False, loss)
        for conv_id in (1, None)
        for segment, loss in enumerate(["0123", "4567", "89"])
    }
    assert {(row.conv_id, row.segment, row.is_whole, row.loss) for row in actual} == {
        *expected,
        (2, 0, True, ""),
    }


def test_loss_mask_round_trips_for_long_conversation(spark):
    texts = [
        f"𝒳é {turn} " * (1500 if turn % 5000 == 1 else turn % 9)
        for turn in range(20_000)
    ]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], make_text_parts(text))
        for turn, text in enumerate(texts)
    ]
    (row,) = parse_formatted_chats(
        format_conversations(make_turns(spark, rows), segment_turns=None)
    )
    assert row.loss == "".join(texts[1::2]) and len(row.turns) == len(texts)


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end="<<end>>")
