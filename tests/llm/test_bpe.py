"""Tests for BPE encoding parity with tiktoken and lossless round trips."""

import base64
import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelfit.llm import bpe
from panelfit.llm.queries import RANK_FILE, token_round_trips
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs, with_conflicting_columns

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return bpe.Vocabulary.load(rank_file)


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, rank_file.read_text().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aeht s'\n.=0é日", max_size=80)
        | st.text(st.characters(max_codepoint=0x7FF)),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_on_random_texts(vocabulary, library, texts):
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == list(
        map(library, texts)
    )


def test_encoding_matches_tiktoken_on_all_tokens_and_whitespace(vocabulary, library):
    tokens = [token.decode(errors="ignore") for token in vocabulary.tokens.to_pylist()]
    spaces = [
        chr(codepoint)
        for codepoint in range(0xFF00)
        if chr(codepoint).isspace() or codepoint in (0x180E, 0x200B, 0xFEFF)
    ]
    texts = [
        "".join(tokens),
        *(f"a{space}{space}b.{space} {space}" for space in spaces),
        "a" * 5001,
        " " * 999 + "x",
    ]
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == list(
        map(library, texts)
    )


def test_merges_apply_by_rank_then_left_to_right():
    vocabulary = bpe.Vocabulary.from_ranks(
        {**BYTE_VOCAB, b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259, b"xyz": 300}
    )
    actual = bpe.encode_texts(
        pa.array(["abc", "aaaaaaa", "xyz", "xyzx"]), vocabulary
    ).to_pylist()
    assert actual == [[97, 256], [259, 258, 97], [300], [120, 121, 122, 120]]
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_round_trip_preserves_edge_cases_duplicates_and_other_columns(
    spark, vocabulary
):
    docs = with_conflicting_columns(
        make_docs(spark, [*EDGE_CASE_TEXTS, "<|endoftext|>"]), "ids"
    )
    encoded = docs.union(docs).withColumn("ids", bpe.encode("text", vocabulary))
    rows = encoded.withColumn("bytes", bpe.decode("ids", vocabulary)).collect()
    assert len(rows) == 2 * (len(EDGE_CASE_TEXTS) + 1)
    assert all(
        row.bytes == (row.text or "").encode() and row["a.b"] == "carried"
        for row in rows
    )


def test_unknown_ids_decode_to_null(spark):
    vocabulary = bpe.Vocabulary.from_ranks({**BYTE_VOCAB, b"ab": 300})
    ids = spark.createDataFrame(
        [([300, 99],), (None,), ([97, 299],), ([-1],), ([301],), ([None],)],
        "ids array<int>",
    )
    assert [row[0] for row in ids.select(bpe.decode("ids", vocabulary)).collect()] == [
        b"abc",
        b"",
        *[None] * 4,
    ]


def test_round_trip_query_digests_match_reference(spark, corpus, library):
    expected = []
    for row in run_sql(
        "SELECT doc_id, coalesce(text, '') AS text FROM documents", corpus
    ).to_pylist():
        ids = library(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(token_round_trips(spark, corpus).collect(), expected)
