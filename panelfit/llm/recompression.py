"""Recompression (Jeż, 2015): grammar compression in which identical passages are parsed into identical symbols.

Each text starts with one symbol per word. Each round first replaces every run of the same symbol with a new symbol,
then does the same for every pair of a *left* and a *right* symbol. A new symbol is identified by a 128-bit hash of the
symbols it replaces, and its side in a round is derived from that hash. All tasks therefore build the same grammar
without sharing a dictionary.

In each step, only the outermost symbols of a passage can merge with the surrounding context. Symbols that the context
cannot affect are the passage's *interior* symbols, and they appear at the same offsets in every occurrence of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from panelfit.llm.text import lengths_to_offsets

# SplitMix64 constants.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Symbols:
    """Grammar symbols over the words of concatenated texts. ``names`` holds their hashes, one row per 64-bit half.

    A symbol spans the words ``starts:stops``. It is interior to a passage of its text if and only if the passage
    begins at or before ``since`` and ends at or after ``until``.
    """

    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    since: np.ndarray
    until: np.ndarray

    def merged(self, first_idx: np.ndarray, last_idx: np.ndarray) -> Symbols:
        """Merge each inclusive range ``first_idx`` to ``last_idx`` into one symbol with the first symbol's hash."""
        hashes, starts, since = (
            values.take(first_idx, axis=-1)
            for values in (self.names, self.starts, self.since)
        )
        return Symbols(
            hashes, starts, self.stops.take(last_idx), since, self.until.take(last_idx)
        )

    def take(self, indices: np.ndarray) -> Symbols:
        return self.merged(indices, indices)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 128-bit hash of each word. All other symbol hashes are derived from these."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    return (
        np.frombuffer(digests, "<u8")
        .reshape(-1, 2)
        .T.take(encoded.indices.to_numpy(), axis=1)
    )


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return the hash of each ordered pair of ``left`` and ``right``."""
    mixed = left * _GOLDEN
    mixed += right
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def hash_passages(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` words beginning at each of ``starts``, whether or not they form a symbol."""
    hashes = word_hashes.take(starts, axis=-1)
    for offset in range(1, length):
        hashes = hash_pairs(hashes, word_hashes.take(starts + offset, axis=-1))
    return hashes


def recompress(word_hashes: np.ndarray, lengths: np.ndarray) -> Iterator[Symbols]:
    """Yield the symbols created in each step until every text is one symbol. ``lengths`` is the word count per text.

    Each round pairs about half of the symbols, so the total work is linear and the number of rounds is logarithmic.
    """
    positions = np.arange(word_hashes.shape[1] + 1, dtype=np.int32)
    is_boundary = np.zeros(len(positions), bool)
    is_boundary[lengths_to_offsets(lengths)] = True
    symbols = Symbols(
        word_hashes, positions[:-1], positions[1:], positions[:-1], positions[1:]
    )
    for step in count():
        same_text = ~is_boundary[symbols.starts[1:]]
        if not same_text.any():
            return
        symbols, new_idx = (
            _merge_pairs(symbols, same_text, step)
            if step % 2
            else _merge_runs(symbols, same_text)
        )
        yield symbols.take(new_idx)


def _merge_runs(symbols: Symbols, same_text: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. Whether a run is maximal depends on the symbols on both sides of it."""
    first_idx, last_idx = _group_bounds(
        same_text & (symbols.names[:, :-1] == symbols.names[:, 1:]).all(axis=0)
    )
    merged = _extend_context(symbols, True, True).merged(first_idx, last_idx)
    new_idx = np.flatnonzero(first_idx != last_idx)
    merged.names[:, new_idx] = hash_pairs(
        merged.names[:, new_idx],
        (last_idx[new_idx] - first_idx[new_idx]).astype(np.uint64),
    )
    return merged, new_idx


def _merge_pairs(
    symbols: Symbols, same_text: np.ndarray, step: int
) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs. A right symbol depends on its predecessor, and a left symbol on its successor."""
    is_left = hash_pairs(symbols.names[0], step).view(np.int64) < 0
    first_idx, last_idx = _group_bounds(same_text & is_left[:-1] & ~is_left[1:])
    merged = _extend_context(symbols, ~is_left, is_left).merged(first_idx, last_idx)
    new_idx = np.flatnonzero(first_idx != last_idx)
    merged.names[:, new_idx] = hash_pairs(
        *(symbols.names.take(side[new_idx], axis=1) for side in (first_idx, last_idx))
    )
    return merged, new_idx


def _group_bounds(merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last_idx = np.flatnonzero(np.append(~merges_with_next, True))
    return np.append(0, last_idx[:-1] + 1), last_idx


def _extend_context(
    symbols: Symbols,
    depends_on_prev: np.ndarray | bool,
    depends_on_next: np.ndarray | bool,
) -> Symbols:
    """Widen ``since`` and ``until`` so that a symbol is interior only where the neighbours it depends on are too."""
    since = np.where(
        depends_on_prev, np.insert(symbols.since[:-1], 0, -1), symbols.since
    )
    until = np.where(
        depends_on_next,
        np.append(symbols.until[1:], symbols.stops[-1] + 1),
        symbols.until,
    )
    return Symbols(symbols.names, symbols.starts, symbols.stops, since, until)
