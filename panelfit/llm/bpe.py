"""Byte-level BPE encoding and decoding, with merges applied in bulk.

Texts are encoded in blocks rather than individually. Each task splits a block of documents into words, deduplicates
them and concatenates them into one byte buffer. An inverted index maps each mergeable token pair to its positions in
that buffer. Each merge is then applied once, in rank order, at all its positions, and only the affected neighbours are
reindexed. No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelfit.llm.text import (
    iter_block_slices,
    from_byte_buffer,
    run_start_mask,
    lengths_to_offsets,
    coalesce_empty,
    to_byte_buffer,
)

# Pre-tokenizes text into contractions, letters, digits, symbols and whitespace; merges never cross these boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 8 << 20
_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary. ``tokens`` maps ids to bytes; the sorted id ``pairs`` merge into the ids in ``merged``."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary from token ranks. A rank is both the token's id and its merge order from BPE training."""
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for every byte; {missing[0]} has none"
            )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, merged = np.array([*merges, (np.iinfo(np.int64).max, _NONE)]).T
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, pairs.copy(), merged.astype(np.int32), pattern)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair is not mergeable."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.merged[indices], _NONE)


def encode(text_col: str, vocabulary: Vocabulary) -> Column:
    """Encode a text column to token ids, without truncation or special tokens. Null or empty text yields ``[]``."""

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary)

    return encode_udf(coalesce_empty(text_col))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array yields empty bytes; an out-of-vocabulary id makes the result null."""
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_decode_lists(chunk, tokens) for chunk in _chunk_lists(id_lists)]
        )

    return decode_udf(ids)


def encode_and_decode(text_col: str, vocabulary: Vocabulary) -> Column:
    """Run :func:`encode` and :func:`decode` in one Python worker, returning the ``ids`` and their ``decoded`` bytes.

    ``packed`` holds the ids as little-endian unsigned 32-bit integers, the format that training loaders memory-map.
    """

    @F.arrow_udf("ids array<int>, packed binary, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, vocabulary):
            packed = from_byte_buffer(
                ids.flatten().to_numpy().astype("<u4").view(np.uint8),
                4 * _list_offsets(ids),
            )
            decoded = _decode_lists(ids, vocabulary.tokens)
            yield pa.StructArray.from_arrays(
                [ids, packed, decoded], ["ids", "packed", "decoded"]
            )

    return round_trip_udf(coalesce_empty(text_col))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a block of texts, tokenizing each distinct word only once."""
    split_words = regex.compile(vocabulary.pattern).findall
    word_to_id = defaultdict(count().__next__)
    text_word_ids = [
        np.fromiter(map(word_to_id.__getitem__, split_words(text.as_py())), np.int32)
        for text in texts
    ]
    words = pa.array(list(word_to_id), pa.large_string()).cast(pa.large_binary())
    encoded = _MergeState(words, vocabulary).run().take(np.concatenate(text_word_ids))
    word_offsets = lengths_to_offsets(
        np.array([len(word_ids) for word_ids in text_word_ids])
    )
    return pa.ListArray.from_arrays(
        _list_offsets(encoded)[word_offsets], encoded.flatten()
    )


class _MergeState:
    """BPE merge state. Each word is a doubly linked list of tokens, each stored at the position of its first byte."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, self.offsets = to_byte_buffer(words)
        self.words, self.vocabulary = words, vocabulary
        self.token = vocabulary.byte_ids[data]
        self.after = np.arange(1, len(data) + 1, dtype=np.int32)
        self.before = self.after - 2
        non_empty = np.diff(self.offsets) > 0
        self.before[self.offsets[:-1][non_empty]] = self.after[
            self.offsets[1:][non_empty] - 1
        ] = _NONE
        # Current merge rank of the pair at each position. Index entries that do not match it are stale.
        self.pending = np.full(len(data), _NONE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.turns: list[int] = []

    def run(self) -> pa.ListArray:
        """Return each word's token ids. A word in the vocabulary maps to its own id, even if no merges produce it."""
        self._index(np.flatnonzero(self.after != _NONE).astype(np.int32))
        while self.turns:
            self._merge(heapq.heappop(self.turns))
        has_token = self.token != _NONE
        merged_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(has_token)[self.offsets], self.token[has_token]
        )
        vocab_ids = pc.index_in(self.words, self.vocabulary.tokens)
        return pc.if_else(
            vocab_ids.is_valid(),
            pa.ListArray.from_arrays(np.arange(len(vocab_ids) + 1), vocab_ids),
            merged_ids,
        )

    def _index(self, left_pos: np.ndarray) -> None:
        ranks = self.pending[left_pos] = self.vocabulary.merge_of(
            self.token[left_pos], self.token[self.after[left_pos]]
        )
        mergeable = np.flatnonzero(ranks != _NONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        left_pos, ranks = left_pos[order], ranks[order]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.positions:
                heapq.heappush(self.turns, rank)
            self.positions.setdefault(rank, []).append(left_pos[start:stop])

    def _merge(self, rank: int) -> None:
        left_pos = np.concatenate(self.positions.pop(rank))
        left_pos = np.sort(left_pos[self.pending[left_pos] == rank])
        if not len(left_pos):
            return
        left_pos = self._without_overlaps(left_pos[run_start_mask(left_pos)])
        right_pos = self.after[left_pos]
        next_pos = self.after[left_pos] = self.after[right_pos]
        self.token[left_pos] = rank
        self.token[right_pos] = self.pending[right_pos] = self.pending[left_pos] = _NONE
        non_final_pos = left_pos[next_pos != _NONE]
        prev_pos = self.before[left_pos]
        self.before[self.after[non_final_pos]] = non_final_pos
        # Skip left neighbours consumed by this same merge; they are reindexed through the merged token.
        self._index(
            np.concatenate(
                [
                    non_final_pos,
                    prev_pos[(prev_pos != _NONE) & (self.token[prev_pos] != _NONE)],
                ]
            )
        )

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run such as ``aaaaa``, keep every other pair, starting from the left."""
        overlaps = self.after[left_pos[:-1]] == left_pos[1:]
        if not overlaps.any():
            return left_pos
        indices = np.arange(len(left_pos))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return left_pos[(indices - run_starts) % 2 == 0]


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    for texts in batches:
        for block in iter_block_slices(texts, _BLOCK_BYTES):
            yield from _chunk_lists(encode_texts(texts[block], vocabulary))


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _chunk_lists(id_lists: pa.Array, max_ids: int = 1 << 19) -> Iterator[pa.Array]:
    starts = np.flatnonzero(
        run_start_mask(_list_offsets(id_lists)[:-1] // max_ids)
    ).tolist() or [0]
    return (id_lists[start:stop] for start, stop in zip(starts, [*starts[1:], None]))


def _decode_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(_NONE).to_numpy()
    offsets = _list_offsets(id_lists)
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, token_offsets = to_byte_buffer(token_bytes)
    decoded = from_byte_buffer(data, token_offsets[offsets])
    if not token_bytes.null_count:
        return decoded
    unknown_counts = np.diff(
        lengths_to_offsets(token_bytes.is_null().to_numpy(zero_copy_only=False))[
            offsets
        ]
    )
    return pc.if_else(unknown_counts > 0, None, decoded)
