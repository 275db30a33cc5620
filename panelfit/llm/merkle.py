"""Document fingerprinting with Merkle trees over paragraphs and sections, using only built-in column functions.

A paragraph is a line plus its trailing newlines, so concatenating the paragraphs reproduces the text exactly. Sections
use content-defined chunking: one starts at each heading and at each paragraph whose hash meets the boundary condition.
Boundaries do not depend on position, so an insertion changes its own section and leaves later ones unchanged.

Root hashes match if and only if the texts do. When they differ, matching section hashes prune whole subtrees and the
remaining leaves locate the edit. Each leaf also stores a short fingerprint per sentence, so a lightly edited paragraph
still scores as mostly similar. Everything is computed per row, so no shuffle is needed and duplicate rows get identical
results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelfit.llm.text import sorted_array_contains, let

PARAGRAPH_PATTERN = r"[^\n]+\n*|\n+"
# A sentence is its body, terminal punctuation and trailing whitespace. Each part is capped at 255 characters.
SENTENCE_PATTERN = r"(?s)(?=.)[^.!?。！？]{0,255}+[.!?。！？]{0,255}+\s{0,255}+"

_LENGTH_BITS = 10


def merkle_tree(text: Column, section_paragraphs: int = 4) -> Column:
    """Build the Merkle tree of ``text`` as a struct of ``root`` and ``sections``.

    Each section has a ``hash`` and ``paragraphs``, and each paragraph has a ``hash`` and ``sentences``. Hashes are
    hex-encoded SHA-256. Sections average ``section_paragraphs`` paragraphs. Null text is treated as empty and has a
    root but no sections. Text is hashed in full regardless of length.
    """

    def build_leaf(paragraph: Column) -> Column:
        digest = _hash_node("paragraph", paragraph)
        fingerprints = _sentence_fingerprints(paragraph)
        return F.struct(
            digest.alias("hash"),
            fingerprints.alias("sentences"),
            paragraph.startswith("#").alias("heading"),
        )

    def get_section_start(paragraph: Column, idx: Column) -> Column:
        is_boundary = F.crc32(paragraph["hash"]) % section_paragraphs == 0
        return F.when((idx == 0) | paragraph["heading"] | is_boundary, idx + 1)

    def build_section(paragraphs: Column) -> Column:
        digest = _hash_node("section", F.array_join(paragraphs["hash"], ""))
        return F.struct(digest.alias("hash"), paragraphs.alias("paragraphs"))

    def build_sections(leaves: Column) -> Column:
        def split_at(starts: Column) -> Column:
            stops = F.array_append(
                F.slice(starts, 2, F.size(starts)), F.size(leaves) + 1
            )
            spans = F.array_compact(
                F.zip_with(
                    starts, stops, lambda start, stop: F.sequence(start, stop - 1)
                )
            )
            # Use element_at because slice would copy the entire leaf array for each section.
            leaf_groups = F.transform(
                spans,
                lambda span: F.transform(span, lambda pos: F.element_at(leaves, pos)),
            )
            return F.transform(leaf_groups, build_section)

        return let(F.array_compact(F.transform(leaves, get_section_start)), split_at)

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _hash_node("document", F.array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    paragraphs = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(PARAGRAPH_PATTERN), 0
    )
    return let(let(F.transform(paragraphs, build_leaf), build_sections), build_tree)


def likeness(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice similarity (0 to 1) of the two texts' sentence multisets.

    Equal roots score 1, including two empty texts. Texts that differ only in paragraph order also score 1.
    """

    def dice_similarity(pair: Column) -> Column:
        common = F.array_intersect(
            _disambiguate_duplicates(pair[0]), _disambiguate_duplicates(pair[1])
        )
        return 2 * _total_chars(common) / _total_chars(F.flatten(pair))

    sentences = F.array(
        *(F.flatten(_leaves(side)["sentences"]) for side in (tree, other))
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        let(sentences, dice_similarity)
    )


def locate_edits(tree: Column, other: Column) -> Column:
    """Return the index of each section of ``tree`` missing from ``other``, with the indices of its new ``paragraphs``.

    Indices are 1-based, and paragraph indices are relative to their section. A section with no new paragraphs had some
    deleted, duplicated or reordered. Swap the arguments to find deletions. Equal roots give an empty array.
    """

    def diff_sections(other_hashes: Column) -> Column:
        def find_new_paragraphs(section: Column) -> Column:
            hashes = section["paragraphs"]["hash"]
            other_leaves = other_hashes["leaves"]
            added = F.transform(
                hashes,
                lambda digest, idx: F.when(
                    ~sorted_array_contains(other_leaves, digest), idx + 1
                ),
            )
            return F.array_compact(added).alias("paragraphs")

        def diff_section(section: Column, idx: Column) -> Column:
            edit = F.struct((idx + 1).alias("section"), find_new_paragraphs(section))
            return F.when(
                ~sorted_array_contains(other_hashes["sections"], section["hash"]), edit
            )

        return F.array_compact(F.transform(tree["sections"], diff_section))

    levels = {"sections": other["sections"], "leaves": _leaves(other)}
    return let(
        F.struct(
            *(F.sort_array(nodes["hash"]).alias(name) for name, nodes in levels.items())
        ),
        diff_sections,
    )


def _hash_node(level: str, content: Column) -> Column:
    """Hash ``content`` with a level prefix, so paragraph, section and document hashes are domain-separated."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _leaves(tree: Column) -> Column:
    return F.flatten(tree["sections"]["paragraphs"])


def _sentence_fingerprints(paragraph: Column) -> Column:
    """Return one fingerprint per sentence, with its hash in the high bits and its length in the low bits."""

    def fingerprint(sentence: Column) -> Column:
        return F.shiftleft(F.xxhash64(sentence), _LENGTH_BITS).bitwiseOR(
            F.length(sentence)
        )

    return F.transform(
        F.regexp_extract_all(paragraph, F.lit(SENTENCE_PATTERN), 0), fingerprint
    )


def _total_chars(fingerprints: Column) -> Column:
    return F.aggregate(
        fingerprints,
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.pmod(x, 1 << _LENGTH_BITS),
    )


def _disambiguate_duplicates(fingerprints: Column) -> Column:
    """Make duplicate fingerprints unique so set operations act on multisets. The first occurrence is unchanged."""

    def number_duplicates(sorted_fingerprints: Column) -> Column:
        def get_run_end(fingerprint: Column, idx: Column) -> Column:
            return F.when(
                ~fingerprint.eqNullSafe(F.get(sorted_fingerprints, idx + 1)), idx + 1
            )

        def expand_runs(run_ends: Column) -> Column:
            def expand_run(end: Column, idx: Column) -> Column:
                ordinals = F.sequence(
                    F.lit(0).cast("long"),
                    end - 1 - F.coalesce(F.get(run_ends, idx - 1), F.lit(0)),
                )
                fingerprint = F.element_at(sorted_fingerprints, end)
                return F.transform(
                    ordinals,
                    lambda ordinal: fingerprint.bitwiseXOR(
                        F.shiftleft(ordinal, _LENGTH_BITS)
                    ),
                )

            return F.flatten(F.transform(run_ends, expand_run))

        return let(
            F.array_compact(F.transform(sorted_fingerprints, get_run_end)), expand_runs
        )

    has_duplicates = F.size(F.array_distinct(fingerprints)) < F.size(fingerprints)
    return F.when(
        has_duplicates, let(F.sort_array(fingerprints), number_duplicates)
    ).otherwise(fingerprints)
