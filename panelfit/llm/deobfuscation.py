"""Text deobfuscation using a noisy channel model and a character language model.

``1d10t``, ``i.d.i.o.t``, ``i d i o t`` and ``idiooot`` are all obfuscations of the same word. Each character of such a
*span* has a few candidates: itself, a lookalike letter, or a deletion if it is a separator or a repeat. Viterbi
decoding finds the most likely path through this lattice under the channel and a character n-gram model combined.

The model's n-gram counts are aggregated over the whole corpus into a fixed-size hash table. A task decodes each
distinct span in a block of documents once, vectorized across spans, one character at a time. Decoding is exact: there
is no beam pruning and no span is truncated.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.llm.text import (
    iter_block_slices,
    run_start_mask,
    mix,
    lengths_to_offsets,
    coalesce_empty,
    lengths_to_run_ids,
    concat_ranges,
    to_byte_buffer,
    split_words,
    top_bits,
)

# Leetspeak characters mapped to the letters they can replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters inserted between the letters of an obfuscated word.
SEPARATORS = " *-._~"
# Code point that marks a word boundary.
WORD_BOUNDARY = ord("\n")

_BLOCK_BYTES = 2 << 20
_LATTICE_BATCH_SIZE = 1 << 13
_MIN_SPACED_LETTERS = 3
_SPACE = ord(" ")
_EPSILON = -1


@dataclass(frozen=True)
class NoisyChannel:
    """Likelihood of each type of obfuscation, relative to writing the intended character."""

    lookalike: float = 0.1
    separator: float = 0.2
    doubled: float = 0.002
    repeated_further: float = 0.5


@dataclass(frozen=True)
class PackedWords:
    """Strings stored as concatenated code points. Each ends with a boundary marker that counts towards its length."""

    points: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> PackedWords:
        return cls.cut(
            np.frombuffer(
                "\n".join([*words.to_numpy(zero_copy_only=False), ""]).encode(
                    "utf-32-le"
                ),
                "<i4",
            )
        )

    @classmethod
    def cut(cls, code_points: np.ndarray) -> PackedWords:
        return cls(
            code_points,
            np.diff(np.flatnonzero(code_points == WORD_BOUNDARY), prepend=-1),
        )

    def strings(self) -> pa.Array:
        return pa.array(
            self.points.astype("<i4").tobytes().decode("utf-32-le").split("\n")[:-1],
            pa.string(),
        )

    def with_edges(self) -> np.ndarray:
        """Return the code points with inner spaces replaced by word boundaries."""
        return np.where(self.points == _SPACE, WORD_BOUNDARY, self.points)


@dataclass(frozen=True)
class CharacterModel:
    """Hashed counts of within-word n-grams and their contexts. Each order is smoothed towards the next lower one with
    ``smoothing`` pseudo-counts. A history packs the preceding characters, 21 bits each, the latest in the low bits.
    """

    counts: np.ndarray
    order: int = 4
    smoothing: float = 20.0
    backoff: float = 0.05

    def log_probability(
        self, history: np.ndarray, code_points: np.ndarray
    ) -> np.ndarray:
        probability = np.full(len(code_points), 1 / 256)
        for context_idx, ngram_idx in self.cells(history, code_points):
            total = self.counts[context_idx]
            smoothed = (
                np.minimum(self.counts[ngram_idx], total) + self.smoothing * probability
            ) / (total + self.smoothing)
            probability = (1 - self.backoff) * smoothed + self.backoff * probability
        return np.log(probability)

    def cells(
        self, history: np.ndarray, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash table indices of the context and the n-gram for each order, starting with unigrams."""
        bits = len(self.counts).bit_length() - 1
        for length in range(self.order):
            context_hash = mix(length << 60, history & ((1 << 21 * length) - 1))
            yield top_bits(context_hash, bits), top_bits(
                mix(context_hash, code_points), bits
            )

    def advance(self, history: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the history after appending ``code_points``. A word boundary resets it."""
        truncated = history & ((1 << 21 * (self.order - 2)) - 1)
        return np.where(code_points == WORD_BOUNDARY, 0, truncated << 21 | code_points)


def fit_character_model(
    docs: DataFrame, order: int = 4, table_bits: int = 21, text_col: str = "text"
) -> CharacterModel:
    """Fit a character model by counting the n-grams of every word in ``docs``, up to ``order`` (2 to 4).

    Words that look obfuscated are excluded, since they are not evidence of normal spelling. Null and empty texts are
    ignored, duplicate rows are counted each time, and an empty input gives a uniform distribution over characters.
    """
    if not 2 <= order <= 4:
        raise ValueError("order must be 2, 3 or 4")
    count_fn = partial(_count_ngrams, order=order, table_bits=table_bits)
    partial_counts = docs.select(coalesce_empty(text_col).alias("text")).mapInArrow(
        count_fn, "cell long, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(1 << table_bits, np.float32)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(counts, order)


def deobfuscate_text(
    text_col: str, model: CharacterModel, channel: NoisyChannel = NoisyChannel()
) -> Column:
    """Return the most likely decoding of each text, lowercased and single-spaced. Null becomes an empty string."""

    @F.arrow_udf("string")
    def deobfuscate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for words, indices, lengths in restore_blocks(texts, model, channel):
                yield pc.binary_join(
                    pa.ListArray.from_arrays(
                        lengths_to_offsets(lengths), words.strings().take(indices)
                    ),
                    " ",
                )

    return deobfuscate_udf(coalesce_empty(text_col))


def restore_blocks(
    texts: pa.Array, model: CharacterModel, channel: NoisyChannel
) -> Iterator[tuple[PackedWords, np.ndarray, np.ndarray]]:
    """For each block, yield its decoded distinct spans, each span's dictionary index, and the span count per text."""
    for block in iter_block_slices(texts, _BLOCK_BYTES):
        spans, lengths = _split_spans(texts[block])
        yield _deobfuscate_spans(
            PackedWords.of(spans.dictionary), model, channel
        ), spans.indices.to_numpy(), lengths


def _split_spans(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into lowercase words, merging each run of single characters into one span.

    The last character of a run may have trailing punctuation. A gap wider than the narrowest gap in its run separates
    two spaced-out words.
    """
    words, lengths = split_words(pc.utf8_lower(texts.cast(pa.string())))
    sizes = pc.utf8_length(words).to_numpy()
    text_ids = lengths_to_run_ids(lengths)
    merge_idx = (
        np.flatnonzero(
            (sizes[:-1] == 1) & (sizes[1:] <= 2) & (text_ids[:-1] == text_ids[1:])
        )
        + 1
    )
    merge_idx = merge_idx[
        pc.match_substring_regex(words.take(merge_idx), r"^.\pP?$").to_numpy(
            zero_copy_only=False
        )
    ]
    run_ids = np.cumsum(run_start_mask(merge_idx - np.arange(len(merge_idx))))
    is_spaced = np.bincount(run_ids)[run_ids] >= _MIN_SPACED_LETTERS - 1
    merge_idx = merge_idx[is_spaced]
    run_ids = run_ids[is_spaced]
    if len(merge_idx):
        gaps = _leading_gap_widths(texts)[merge_idx]
        min_gaps = np.full(run_ids[-1] + 1, np.inf)
        np.minimum.at(min_gaps, run_ids, gaps)
        merge_idx = merge_idx[gaps == min_gaps[run_ids]]
        words = pc.binary_join(
            pa.ListArray.from_arrays(
                np.delete(np.arange(len(words) + 1), merge_idx), words
            ),
            " ",
        )
    return words.dictionary_encode(), lengths - np.bincount(
        text_ids[merge_idx], minlength=len(lengths)
    )


def _leading_gap_widths(texts: pa.Array) -> np.ndarray:
    """Return the width of the whitespace before each word. The value is not meaningful for a text's first word."""
    data, offsets = to_byte_buffer(texts)
    is_space = np.insert((data == _SPACE) | (data - 9 < 5), offsets, True)
    run_starts = np.flatnonzero(run_start_mask(is_space))
    return run_starts[1::2] - run_starts[:-1:2]


def _candidate_arcs(
    spans: PackedWords, channel: NoisyChannel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, output label and channel log probability of each non-literal lattice arc.

    Spans with no letters, such as numbers or runs of symbols, get no alternative arcs.
    """
    code_points = spans.points
    span_ids = lengths_to_run_ids(spans.lengths)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    in_word = (np.bincount(span_ids[is_letter], minlength=len(spans.lengths)) > 0)[
        span_ids
    ] & (code_points != WORD_BOUNDARY)
    symbol_idx = np.flatnonzero(in_word & ~is_letter)
    arcs = [
        (
            symbol_idx[code_points[symbol_idx] == ord(symbol)],
            ord(letter),
            channel.lookalike,
        )
        for symbol, letters in LOOKALIKES.items()
        for letter in letters
    ]
    inner_idx = symbol_idx[
        (code_points[symbol_idx - 1] != WORD_BOUNDARY)
        & (code_points[symbol_idx + 1] != WORD_BOUNDARY)
    ]
    arcs.append(
        (
            inner_idx[np.isin(code_points[inner_idx], list(map(ord, SEPARATORS)))],
            _EPSILON,
            channel.separator,
        )
    )
    repeats = np.flatnonzero(in_word & ~run_start_mask(code_points))
    in_long_run = (code_points[repeats] == code_points[repeats - 2]) | (
        code_points[repeats] == code_points[repeats + 1]
    )
    arcs.append((repeats[~in_long_run], _EPSILON, channel.doubled))
    arcs.append((repeats[in_long_run], _EPSILON, channel.repeated_further))
    sizes = [len(positions) for positions, _, _ in arcs]
    positions, labels, likelihoods = zip(*arcs)
    return (
        np.concatenate(positions),
        np.repeat(labels, sizes),
        np.repeat(np.log(likelihoods), sizes),
    )


def _deobfuscate_spans(
    spans: PackedWords, model: CharacterModel, channel: NoisyChannel
) -> PackedWords:
    """Decode each span. After ``order - 1`` unambiguous columns all paths share the same history, so a lattice can end
    there, and the next one starts from the literal history at the next ambiguous column.
    """
    positions, labels, log_probs = _candidate_arcs(spans, channel)
    ambiguous = np.unique(positions)
    span_ends = lengths_to_offsets(spans.lengths)[1:]
    window_ends = np.minimum(
        ambiguous + model.order,
        span_ends[np.searchsorted(span_ends, ambiguous, "right")],
    )
    is_start = ambiguous >= np.append(0, window_ends[:-1])
    starts = ambiguous[is_start]
    lengths = window_ends[np.roll(is_start, -1)] - starts
    histories = np.zeros(len(starts), np.int64)
    padded_points = np.append(spans.with_edges(), [WORD_BOUNDARY] * model.order)
    for lag in range(model.order - 1, 0, -1):
        histories = model.advance(histories, padded_points[starts - lag])

    literal_idx = concat_ranges(starts, lengths)
    positions = np.append(literal_idx, positions)
    order = np.argsort(positions, kind="stable")
    arc_offsets = np.append(
        np.flatnonzero(run_start_mask(positions[order])), len(order)
    )
    labels = np.append(spans.points[literal_idx], labels)[order]
    log_probs = np.append(np.zeros(len(literal_idx)), log_probs)[order]

    code_points = spans.points.copy()
    offsets = lengths_to_offsets(lengths)
    for batch_start in range(0, len(starts), _LATTICE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _LATTICE_BATCH_SIZE)
        best_arcs = _viterbi(
            offsets[:-1][batch],
            lengths[batch],
            histories[batch],
            arc_offsets,
            labels,
            log_probs,
            model,
        )
        code_points[positions[order[best_arcs]]] = labels[best_arcs]
    return PackedWords.cut(code_points[code_points != _EPSILON])


def _viterbi(
    starts: np.ndarray,
    lengths: np.ndarray,
    history: np.ndarray,
    arc_offsets: np.ndarray,
    labels: np.ndarray,
    log_probs: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the arcs on each lattice's best path. Column ``c`` has the arcs ``arc_offsets[c]:arc_offsets[c + 1]``."""
    lattice = np.arange(len(starts))
    score = np.zeros(len(starts))
    state = np.full(len(starts), -1)
    # Backpointers: the previous state and the incoming arc of every retained state.
    backpointers = array("q")
    arcs = array("q")
    best_states = np.empty(len(starts), np.int64)
    for step in range(lengths.max()):
        active = np.flatnonzero(lengths[lattice] > step)
        columns = starts[lattice[active]] + step
        fan_out = arc_offsets[columns + 1] - arc_offsets[columns]
        parent = np.repeat(active, fan_out)
        arc = concat_ranges(arc_offsets[columns], fan_out)
        lattice = lattice[parent]
        history = history[parent]
        score = score[parent] + log_probs[arc]

        emitting = np.flatnonzero(labels[arc] != _EPSILON)
        code_points = np.where(
            labels[arc[emitting]] == _SPACE, WORD_BOUNDARY, labels[arc[emitting]]
        )
        score[emitting] += model.log_probability(history[emitting], code_points)
        history[emitting] = model.advance(history[emitting], code_points)

        # Paths with the same history score identically from here on, so keep only the best one.
        order = np.lexsort((-score, history, lattice))
        order = order[run_start_mask(lattice[order]) | run_start_mask(history[order])]
        backpointers.frombytes(state[parent[order]].tobytes())
        arcs.frombytes(arc[order].tobytes())
        lattice = lattice[order]
        history = history[order]
        score = score[order]
        state = np.arange(len(arcs) - len(order), len(arcs))
        if len(finished := np.flatnonzero(lengths[lattice] == step + 1)):
            finished = finished[np.lexsort((-score[finished], lattice[finished]))]
            best_paths = finished[run_start_mask(lattice[finished])]
            best_states[lattice[best_paths]] = state[best_paths]

    prev_states = np.asarray(backpointers)
    on_best_path = np.zeros(len(arcs), bool)
    while len(best_states := best_states[best_states >= 0]):
        on_best_path[best_states], best_states = True, prev_states[best_states]
    return np.asarray(arcs)[on_best_path]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, table_bits: int
) -> Iterator[pa.RecordBatch]:
    model = CharacterModel(np.zeros(1 << table_bits), order)
    for batch in batches:
        for block in iter_block_slices(batch["text"], _BLOCK_BYTES):
            spans, _ = _split_spans(batch["text"][block])
            words = PackedWords.of(spans.dictionary)
            word_counts = np.bincount(spans.indices.to_numpy()) * _is_unobfuscated(
                spans.dictionary, words
            )
            code_points = words.with_edges()
            weights = np.repeat(word_counts.astype(np.float64), words.lengths)
            history = np.zeros(len(code_points), np.int64)
            for _ in range(order - 1):
                history[1:] = model.advance(history, code_points)[:-1]
            for context_idx, ngram_idx in model.cells(history, code_points):
                np.add.at(model.counts, context_idx, weights)
                np.add.at(model.counts, ngram_idx, weights)
    nonzero_idx = np.flatnonzero(model.counts)
    yield pa.record_batch({"cell": nonzero_idx, "count": model.counts[nonzero_idx]})


def _is_unobfuscated(spans: pa.Array, words: PackedWords) -> np.ndarray:
    """Flag spans with no digits or leetspeak next to letters, no tripled character and no separated-letter prefix."""
    pattern = rf"\pL[0-9$@|]|[0-9$@|!]\pL|^.[{re.escape(SEPARATORS)}].[{re.escape(SEPARATORS)}]."
    is_obfuscated = pc.match_substring_regex(spans, pattern).to_numpy(
        zero_copy_only=False
    )
    is_repeat = ~run_start_mask(words.points)
    is_obfuscated[
        lengths_to_run_ids(words.lengths)[1:][is_repeat[1:] & is_repeat[:-1]]
    ] = True
    return ~is_obfuscated
