"""Small synthetic corpora for tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = [
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "st",
    "ou",
    "ble",
    "tion",
    "ly",
    "wa",
    "mi",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÉCOLE école\u00a0x\x1cy 𝒳 日本語",
    "a b c",
    "\n\nA  b\tC d\n",
    "\x00",
]
# Mild insults that stand in for toxic words.
INSULTS = ["idiot", "moron", "stupid", "loser", "trash"]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def make_clean_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_toxic_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = make_clean_text(seed, num_words).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_docs(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def make_turns(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output or internal columns."""
    names = {"row", "key", "count", "id", "a.b", *names} - set(df.columns)
    return df.withColumns({name: F.lit("carried") for name in sorted(names)})


def write_corpus(folder: Path, empty: bool = False) -> str:
    """Write tables with nulls, empty and very long texts, exact and near duplicates, and one source with half the rows."""
    texts = [
        make_toxic_text(i, 80) if i % 5 == 0 else make_clean_text(i, 80)
        for i in range(150)
    ]
    texts += [
        make_clean_text(-1, 30_000),
        make_clean_text(-1, 30_000) + " more",
        texts[1],
        texts[1],
        *EDGE_CASE_TEXTS,
    ]
    sources = ["hot", "é", "hot", None, "hot", "Z"]
    html = [
        None,
        "",
        "é" * 499,
        "é" * 499,
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "x\r\n\r\nWARC/1.1\r\n" * 20_000,
    ]
    urls = [
        None,
        "",
        "no scheme",
        "http://Example.ORG/en/12",
        "http://example.org",
        "a://b.com/de/?x",
        "http://é/ a\n",
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        *([i % 7 - 3.0, i % 5 + 1.0] for i in range(60)),
    ]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "lang": ["en"] * len(texts),
            "source": [sources[i % 6] for i in range(len(texts))],
            "n_chars": [None if text is None else len(text) for text in texts],
        },
        "labels": {
            "doc_id": range(152),
            "toxic": [int(i % 5 == 0) for i in range(150)] + [None, 7],
        },
        "pages": {"page_id": range(8), "url": [*urls, urls[3]], "html": html},
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns).slice(0, 0 if empty else None), folder / f"{name}.parquet"
        )
    return str(folder)
