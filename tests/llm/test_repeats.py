"""Tests for repeated-passage removal against a brute-force index of all word windows. All texts are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from panelfit.llm import repeats
from panelfit.llm.recompression import hash_words, recompress
from panelfit.llm.repeats import remove_repeats
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs,
    make_clean_text,
    with_conflicting_columns,
)


def find_repeats_brute_force(rows, window):
    tokenized = [
        (
            float("inf") if key is None else key,
            re.findall(r"[^\x20\x09-\x0D]+", text or ""),
        )
        for key, text in rows
    ]
    first_rank = {}
    for rank, words in sorted(tokenized):
        for start in range(len(words) - window + 1):
            first_rank.setdefault(tuple(words[start : start + window]), rank)
    for (key, text), (rank, words) in zip(rows, tokenized):
        mask = ["."] * len(words)
        for start in range(len(words) - window + 1):
            if first_rank[tuple(words[start : start + window])] < rank:
                mask[start : start + window] = "x" * window
        spans = [match.span() for match in re.finditer("x+", "".join(mask))]
        kept_text = " ".join(word for word, flag in zip(words, mask) if flag == ".")
        yield key, text, len(words), mask.count("x"), spans, kept_text


def make_adversarial_texts(rng):
    """Generate texts with small vocabularies, runs and short periods, where context most affects a passage's parse."""
    texts = [
        rng.choices("ab" if i % 2 else "aaaabc", k=rng.randint(0, 60))
        for i in range(150)
    ]
    texts += [
        list(period * rng.randint(1, 200))
        for period in ("a", "ab", "aab", "abcde")
        for _ in range(5)
    ]
    texts += [make_clean_text(seed, 400).split() for seed in range(20)]
    for _ in range(300):
        source = rng.choice(texts[150:190])
        start = rng.randrange(len(source))
        length = rng.choice([4, 5, 12, 13, 14, 49, 50, 300])
        prefix, suffix = (rng.choices("abz", k=rng.randint(0, 3)) for _ in range(2))
        texts.append(prefix + source[start : start + length] + suffix)
    return list(map(" ".join, texts))


@pytest.mark.parametrize(
    ("window", "block_bytes"),
    [(13, 1 << 20), *((window, 6000) for window in (1, 2, 5, 13, 50))],
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, window, block_bytes
):
    rng = random.Random(window + block_bytes)
    rows = list(
        zip(rng.sample(range(-500, 500), 490), make_adversarial_texts(rng), strict=True)
    )
    actual = remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"),
        window,
        block_bytes=block_bytes,
    )
    assert_same_rows(actual.collect(), list(find_repeats_brute_force(rows, window)))


def test_handles_edge_case_texts_keys_and_conflicting_columns(spark):
    long_text = make_clean_text(1, 60_000)
    passage = make_clean_text(2, 13)
    null_key_text = make_clean_text(3, 20)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"new {long_text}"),
        (30, passage),
        (31, passage.upper()),
    ]
    rows += [
        (30, passage),
        (32, passage.replace(" ", "\r\n\t")),
        (None, passage),
        (None, null_key_text),
        (None, f"{null_key_text} {null_key_text}"),
    ]
    rows += [(key, passage) for key in range(100, 400)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "rank",
        "block",
        "n_words",
    )
    result = remove_repeats(docs, block_bytes=50_000)
    added_cols = ["n_words", "n_removed", "removed", "kept_text"]
    assert (
        result.columns
        == [name for name in docs.columns if name != "n_words"] + added_cols
    )
    actual = result.where("rank = 'carried'").select("doc_id", "text", *added_cols)
    assert_same_rows(actual.collect(), list(find_repeats_brute_force(rows, 13)))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_tables_without_words(spark, texts):
    assert [
        row.kept_text for row in remove_repeats(make_docs(spark, texts)).collect()
    ] == [""] * len(texts)


def test_interior_symbols_are_independent_of_surrounding_context():
    rng = random.Random(5)

    def interior_symbols(passage):
        prefix, suffix = (rng.choices("ab", k=rng.randint(0, 9)) for _ in range(2))
        words = prefix + passage + suffix
        start = len(prefix)
        return {
            (*symbols.names[:, i], symbols.starts[i] - start, symbols.stops[i] - start)
            for symbols in recompress(
                hash_words(pa.array(words)), np.array([len(words)])
            )
            for i in np.flatnonzero(
                (symbols.since >= start) & (symbols.until <= start + len(passage))
            )
        }

    for passage in (rng.choices("abc", k=length) for length in range(1, 120)):
        assert (
            interior_symbols(passage)
            == interior_symbols(passage)
            == interior_symbols(passage)
        )
    assert (
        max(
            stop - start
            for *_, start, stop in interior_symbols(make_clean_text(0, 5000).split())
        )
        > 200
    )


def test_no_candidate_windows_for_unique_text_or_long_duplicates_matched_by_symbols():
    def count_candidate_windows(texts):
        block = repeats._TextBlock(
            pa.table(
                {"rank": range(len(texts)), "text": texts, "block": [0] * len(texts)}
            )
        )
        rounds = repeats._DedupRounds(13, n_stripes=1)
        queries = rounds.list_symbols(block)
        responses = pa.concat_tables(
            repeats._answer_duplicate_queries(queries.slice(row, 1))
            for row in range(len(queries))
        )
        bitmap, _ = repeats._extract_message_bodies(
            rounds.list_windows(block, responses), repeats._NOTE
        )
        return np.unpackbits(bitmap).reshape(2, len(texts), -1)[1].sum(axis=1).tolist()

    assert count_candidate_windows(
        [make_clean_text(1, 8000), make_clean_text(2, 8000)]
    ) == [0, 0]
    assert count_candidate_windows([make_clean_text(1, 8000)] * 2)[1] == 0


def test_hashes_matching_in_only_one_half_are_not_duplicates():
    hashes = np.array([[7, 7, 7, 3], [1, 2, 1, 2]], np.uint64)
    assert repeats._Occurrences(hashes, np.array([5, 1, 9, 9])).repeated().tolist() == [
        False,
        False,
        True,
        False,
    ]
