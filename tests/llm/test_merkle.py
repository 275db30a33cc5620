"""Tests for Merkle trees: root hashes against a reference implementation, similarity and edit location."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelfit.llm.merkle import likeness, locate_edits, merkle_tree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs,
    make_clean_text,
    with_conflicting_columns,
)

LINES = [make_clean_text(i, 5) + "\n" for i in range(60)]


def digest(level, content):
    return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()


def split_sections(text):
    sections = []
    for paragraph in filter(None, re.split(r"(?<=\n)(?=[^\n])", text or "")):
        if (
            not sections
            or paragraph[0] == "#"
            or zlib.crc32(digest("paragraph", paragraph).encode()) % 4 == 0
        ):
            sections.append([])
        sections[-1].append(paragraph)
    return sections


def root_of(text):
    leaves = (
        "".join(digest("paragraph", paragraph) for paragraph in section)
        for section in split_sections(text)
    )
    return digest("document", "".join(digest("section", joined) for joined in leaves))


def compare_trees(spark, pairs, compare_fn):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    trees_df = pairs_df.select(
        *(merkle_tree(F.col(name)).alias(name) for name in pairs_df.columns)
    )
    return [
        row[0]
        for row in trees_df.select(compare_fn(F.col("one"), F.col("other"))).collect()
    ]


def test_root_hashes_match_only_for_equal_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb",
        "a\n\nb",
        "a\nb\n",
        "b\na",
        "x\n# Title\ny",
        "".join(LINES) * 500,
        "w" * 10**6,
    ]
    docs = with_conflicting_columns(make_docs(spark, texts), "hash", "root", "sections")
    roots = dict(docs.select("doc_id", merkle_tree(F.col("text"))["root"]).collect())
    assert roots == dict(enumerate(map(root_of, texts)))
    assert len(set(roots.values())) == len({text or "" for text in texts})
    assert make_docs(spark, []).select(merkle_tree(F.col("text"))).collect() == []


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    rng = random.Random(0)
    pairs = [
        tuple("".join(rng.choices(LINES[:6], k=rng.randint(1, 12))) for _ in range(2))
        for _ in range(40)
    ]
    expected = []
    for left, right in pairs:
        common = Counter(left.splitlines(True)) & Counter(right.splitlines(True))
        expected.append(2 * len("".join(common.elements())) / len(left + right))
    cases = {(None, ""): 1, ("", "a"): 0, ("a\na\nb\n", "a\n"): 0.5, ("abc", "abd"): 0}
    assert compare_trees(spark, [*pairs, *cases], likeness) == pytest.approx(
        [*expected, *cases.values()]
    )


def test_edit_within_paragraph_penalizes_only_the_edited_sentence(spark):
    cases = {
        ("One. Two! Six? ", "One. Ten! Six? "): 2 / 3,
        ("No. No. No. ", "No. No. "): 0.8,
        ("𝒳é。 ab", "𝒳é。 cd"): 2 / 3,
        ("w" * 510, "w" * 255 + "v" * 255): 0.5,
        ("." * 5100, "." * 2550): 2 / 3,
        ("a." + " " * 2550, "b." + " " * 2550): 2295 / 2552,
    }
    assert compare_trees(spark, list(cases), likeness) == pytest.approx(
        list(cases.values())
    )


def test_compares_texts_with_many_paragraphs(spark):
    lines = [f"{number:06}\n" for number in range(60_000)]
    pairs = [("".join(lines[:40_000]), "".join(lines[20_000:]))]
    assert compare_trees(spark, pairs, likeness) == [0.5]
    assert (
        sum(
            len(edit.paragraphs)
            for edit in compare_trees(spark, pairs, locate_edits)[0]
        )
        == 20_000
    )


def test_locates_insertion_without_flagging_other_sections(spark):
    text = "".join(LINES)
    edited = "".join([*LINES[:30], "inserted\n", *LINES[30:]])
    edits, no_edits, all_new = compare_trees(
        spark, [(edited, text), (text, text), ("a\n", None)], locate_edits
    )
    located = [
        split_sections(edited)[edit.section - 1][position - 1]
        for edit in edits
        for position in edit.paragraphs
    ]
    assert located == ["inserted\n"] and len(edits) <= 2 < len(split_sections(edited))
    assert no_edits == [] and all_new == [(1, [1])]
