"""Deduplicate passages across documents using the symbols of a shared recompression grammar.

A *window* is a fixed number of consecutive words. Two shortcuts avoid comparing every window across the corpus:

* If a high-level symbol occurs in an earlier document, all windows inside it are duplicates.
* Every window has an *anchor*, its widest interior symbol. Equal windows always share an anchor, and adjacent windows
  usually do. A window can only be a duplicate if another document has its anchor, so only those windows are checked.

Documents are shuffled once into blocks of a few megabytes. Each block is processed in three rounds: list its symbols,
list the remaining candidate windows, and remove the duplicates from its texts. Between rounds, hashes are compared in
hash-range partitions called *stripes*. A block sends each distinct hash once and receives one bit in response, so even
a passage that occurs in a third of all documents costs only one hash per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from panelfit.functions.columns import named
from panelfit.llm.recompression import hash_pairs, hash_passages, hash_words, recompress
from panelfit.llm.text import (
    from_byte_buffer,
    run_start_mask,
    lengths_to_offsets,
    coalesce_empty,
    lengths_to_run_ids,
    concat_ranges,
    to_byte_buffer,
    split_words,
)
from panelfit.session import get_task_count

# Message topics. A _NOTE message carries a block's own state to its next round.
_ANCHORS, _SYMBOLS, _WINDOWS, _NOTE = range(4)
_MESSAGE_SCHEMA = pa.schema(
    {
        "topic": pa.int32(),
        "stripe": pa.int64(),
        "block": pa.int64(),
        "body": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_ADDED_COLUMNS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept_text": pa.utf8(),
    }
)
# Minimum width, in windows, for a symbol to be worth looking up.
_HIGH_LEVEL_WINDOWS = 4
_POSITION_BITS = 31
_MAX_RANK = (1 << 63) - 1


def remove_repeats(
    docs: DataFrame,
    window: int = 13,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = 3 << 20,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller integer ``key``.

    Adds the columns ``n_words``, ``n_removed``, ``removed`` (spans with ``start`` and ``stop`` as zero-based word
    offsets) and ``kept_text`` (the remaining words joined by single spaces). Words are compared without normalization
    and always against the original input, so the first document containing a passage keeps every occurrence of it.
    Hashes are 128 bits, so the risk of a collision is negligible. ``block_bytes`` does not affect the result.

    Null and empty texts have no words, and nothing is removed from texts shorter than a window. Rows with the same key
    are not deduplicated against each other, and null keys rank last. Each text is processed in full by a single task,
    regardless of its length.
    """
    if not 1 <= window < 1 << 12:
        raise ValueError("window must be from 1 to 4095 words")
    rank = F.coalesce(named(key).cast("long"), F.lit(_MAX_RANK)).alias("rank")
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in _ADDED_COLUMNS_SCHEMA.names
    ]
    row_struct = F.struct(
        *(named(name) for name in docs.columns if name != text)
    ).alias("row")
    total_bytes = (
        docs.agg(F.sum(F.octet_length(coalesce_empty(text)) + 64)).first()[0] or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), get_task_count(docs.sparkSession)
    )
    rounds = _DedupRounds(window, n_stripes=math.ceil(n_blocks / 4))

    ranked_df = docs.select(rank, named(text).alias("text"), row_struct)
    blocks = ranked_df.withColumn(
        "block", F.pmod(F.xxhash64("rank", "text"), F.lit(n_blocks))
    ).groupBy("block")
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    result_schema = StructType(
        [*ranked_df.schema[1:], *from_arrow_schema(_ADDED_COLUMNS_SCHEMA)]
    )

    def cogroup_with_responses(questions: DataFrame) -> PandasCogroupedOps:
        return blocks.cogroup(
            questions.groupBy("topic", "stripe")
            .applyInArrow(_answer_duplicate_queries, message_schema)
            .groupBy("block")
        )

    symbols_df = blocks.applyInArrow(
        lambda texts: rounds.list_symbols(_TextBlock(texts)), message_schema
    )
    windows_df = cogroup_with_responses(symbols_df).applyInArrow(
        lambda texts, responses: rounds.list_windows(_TextBlock(texts), responses),
        message_schema,
    )
    deduped_df = cogroup_with_responses(windows_df).applyInArrow(
        lambda texts, responses: rounds.cut_texts(_TextBlock(texts), responses),
        result_schema,
    )
    columns = [
        (F.col("text") if name == text else F.col("row")[name]).alias(name)
        for name in passthrough_cols
    ]
    return deduped_df.select(*columns, *_ADDED_COLUMNS_SCHEMA.names)


class _TextBlock:
    """A block's texts, concatenated in the same order in every round. A *position* is a word's index in the block."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("rank", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.words, self.lengths = split_words(self.rows["text"].combine_chunks())
        self.ranks = np.repeat(self.rows["rank"].to_numpy(), self.lengths)

    @cached_property
    def names(self) -> np.ndarray:
        return hash_words(self.words)

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of the positions covered by any of the spans."""
        size = len(self.words) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )


class _Occurrences:
    """Hash occurrences and their document ranks, grouped by distinct hash in ascending order."""

    def __init__(self, hashes: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(hashes[0])
        is_group_start = run_start_mask(hashes[0][order])
        if (
            len(hashes) > 1
            and (run_start_mask(hashes[1][order]) & ~is_group_start).any()
        ):
            order = np.lexsort(hashes[::-1])
            is_group_start |= run_start_mask(hashes[1][order])
        group_starts = np.flatnonzero(is_group_start)
        self.distinct = hashes.take(order[group_starts], axis=1)
        self.ranks = ranks
        self.first_ranks = np.minimum.reduceat(ranks[order], group_starts)
        self.last_ranks = np.maximum.reduceat(ranks[order], group_starts)
        self.numbers = np.empty(len(order), np.int64)
        self.numbers[order] = np.cumsum(is_group_start) - 1

    def shared(self, external_matches: np.ndarray | bool = False) -> np.ndarray:
        """Return a mask of the occurrences whose hash also appears with a different rank.

        ``external_matches`` flags the distinct hashes that have such a match in another block.
        """
        return ((self.first_ranks < self.last_ranks) | external_matches)[self.numbers]

    def repeated(self, external_matches: np.ndarray | bool = False) -> np.ndarray:
        """Like :meth:`shared`, but only count matches with an earlier rank."""
        external_matches = np.broadcast_to(external_matches, self.first_ranks.shape)
        return external_matches[self.numbers] | (
            self.first_ranks[self.numbers] < self.ranks
        )


@dataclass(frozen=True)
class _BlockParse:
    """A block's high-level ``symbols``, which span ``starts:stops``, and the ``anchors`` of its ``windows``.

    Consecutive windows with the same anchor count as one occurrence; ``spans`` is the window count per occurrence.
    """

    symbols: _Occurrences
    starts: np.ndarray
    stops: np.ndarray
    anchors: _Occurrences
    spans: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class _DedupRounds:
    window: int
    n_stripes: int

    def list_symbols(self, block: _TextBlock) -> pa.Table:
        parsed = self._parse(block)
        return pa.concat_tables(
            [
                self._ask(block, _ANCHORS, parsed.anchors),
                self._ask(block, _SYMBOLS, parsed.symbols),
            ]
        )

    def list_windows(self, block: _TextBlock, responses: pa.Table) -> pa.Table:
        """Build the queries for the candidate windows, plus a message with the block's state for the next round.

        Reparsing the block is cheaper than storing the parse. Windows inside a duplicate symbol are omitted entirely,
        because later documents can match the earlier document instead.
        """
        parsed = self._parse(block)
        is_repeated = parsed.symbols.repeated(
            self._heard(responses, _SYMBOLS, parsed.symbols)
        )
        is_known_duplicate = block.covered(
            parsed.starts[is_repeated], parsed.stops[is_repeated] - self.window + 1
        )
        is_shared = parsed.anchors.shared(
            self._heard(responses, _ANCHORS, parsed.anchors)
        )
        is_candidate = np.zeros_like(is_known_duplicate)
        is_candidate[parsed.windows[np.repeat(is_shared, parsed.spans)]] = True
        is_candidate &= ~is_known_duplicate
        state_message = _build_messages(
            _NOTE,
            [block.number],
            [block.number],
            [np.packbits([is_known_duplicate, is_candidate]).tobytes()],
        )
        return pa.concat_tables(
            [
                state_message,
                self._ask(
                    block, _WINDOWS, self._windows(block, np.flatnonzero(is_candidate))
                ),
            ]
        )

    def cut_texts(self, block: _TextBlock, responses: pa.Table) -> pa.Table:
        packed_state, _ = _extract_message_bodies(responses, _NOTE)
        is_known_duplicate, is_candidate = np.unpackbits(
            packed_state, count=2 * len(block.words)
        ).reshape(2, -1)
        candidates = np.flatnonzero(is_candidate)
        windows = self._windows(block, candidates)
        starts = np.append(
            np.flatnonzero(is_known_duplicate),
            candidates[windows.repeated(self._heard(responses, _WINDOWS, windows))],
        )
        added_cols = dict(
            zip(
                _ADDED_COLUMNS_SCHEMA.names,
                _build_removal_columns(
                    block, block.covered(starts, starts + self.window)
                ),
            )
        )
        return pa.table(
            {"text": block.rows["text"], "row": block.rows["row"], **added_cols}
        )

    def _parse(self, block: _TextBlock) -> _BlockParse:
        """Find the block's high-level symbols and the anchor of each window.

        The anchor is the widest interior symbol, with ties broken by largest hash and then last position. It falls
        back to a single word.

        Symbols of two or three words are often common. To make an anchor more selective, it is hashed together with
        the half window that starts with it or, if that does not fit in the window, the one that ends with it.
        """
        n_words = len(block.words)
        half_window = (self.window + 1) // 2
        best_scores = np.arange(n_words) | 1 << 51
        best_hashes = block.names[0].copy()
        high_level = [(block.names[:, :0], best_scores[:0], best_scores[:0])]
        for symbols in recompress(block.names, block.lengths):
            wide_symbols = symbols.take(
                np.flatnonzero(
                    symbols.stops - symbols.starts >= _HIGH_LEVEL_WINDOWS * self.window
                )
            )
            high_level.append(
                (wide_symbols.names, wide_symbols.starts, wide_symbols.stops)
            )
            first_windows = np.maximum(symbols.until - self.window, 0)
            interior_idx = np.flatnonzero(first_windows <= symbols.since)
            hashes = symbols.names[0][interior_idx]
            widths = (symbols.stops - symbols.starts)[interior_idx].astype(np.int64)
            scores = (
                widths << 51
                | (hashes >> 44).view(np.int64) << _POSITION_BITS
                | symbols.starts[interior_idx]
            )
            window_counts = (
                symbols.since[interior_idx] - first_windows[interior_idx] + 1
            )
            windows = concat_ranges(first_windows[interior_idx], window_counts)
            symbol_idx = lengths_to_run_ids(window_counts)
            np.maximum.at(best_scores, windows, candidate_scores := scores[symbol_idx])
            best_idx = np.flatnonzero(best_scores[windows] == candidate_scores)
            best_hashes[windows[best_idx]] = hashes[symbol_idx[best_idx]]

        windows = concat_ranges(
            lengths_to_offsets(block.lengths)[:-1],
            np.maximum(block.lengths - self.window + 1, 0),
        )
        best_scores = best_scores[windows]
        positions = best_scores & (1 << _POSITION_BITS) - 1
        context_starts = np.where(
            positions + half_window <= windows + self.window,
            positions,
            positions + (best_scores >> 51) - half_window,
        )
        run_starts = np.flatnonzero(
            run_start_mask(best_scores) | run_start_mask(context_starts)
        )
        anchors = hash_pairs(
            best_hashes[windows[run_starts]],
            hash_passages(block.names[0], context_starts[run_starts], half_window),
        )
        anchors = _Occurrences(anchors[None], block.ranks[windows[run_starts]])
        run_lengths = np.diff(run_starts, append=len(windows))
        hashes, starts, stops = (
            np.concatenate(parts, axis=-1) for parts in zip(*high_level)
        )
        return _BlockParse(
            _Occurrences(hashes, block.ranks[starts]),
            starts,
            stops,
            anchors,
            run_lengths,
            windows,
        )

    def _windows(self, block: _TextBlock, starts: np.ndarray) -> _Occurrences:
        return _Occurrences(
            hash_passages(block.names, starts, self.window), block.ranks[starts]
        )

    def _stripes(self, occurrences: _Occurrences) -> tuple[np.ndarray, np.ndarray]:
        """Range-partition the sorted distinct hashes, returning the ascending stripe ids and their hash counts."""
        stripes = (
            (occurrences.distinct[0] >> 32) * np.uint64(self.n_stripes) >> 32
        ).view(np.int64)
        run_starts = np.flatnonzero(run_start_mask(stripes))
        return stripes[run_starts], np.diff(run_starts, append=len(stripes))

    def _ask(
        self, block: _TextBlock, topic: int, occurrences: _Occurrences
    ) -> pa.Table:
        """Build one query message per stripe for the distinct hashes.

        Anchors only select candidates, so 64 bits are enough. Other topics send the full hash and its earliest rank.
        """
        fields = (
            occurrences.distinct
            if topic == _ANCHORS
            else np.vstack(
                [occurrences.distinct, occurrences.first_ranks.view(np.uint64)]
            )
        )
        stripes, counts = self._stripes(occurrences)
        bodies = from_byte_buffer(
            fields.T.ravel().view(np.uint8),
            lengths_to_offsets(counts) * 8 * len(fields),
        )
        return _build_messages(
            topic, stripes, np.full(len(stripes), block.number), bodies
        )

    def _heard(
        self, responses: pa.Table, topic: int, occurrences: _Occurrences
    ) -> np.ndarray:
        """Decode the responses into one match flag per distinct hash."""
        packed, offsets = _extract_message_bodies(responses, topic)
        return np.unpackbits(packed).view(bool)[
            concat_ranges(8 * offsets[:-1], self._stripes(occurrences)[1])
        ]


def _answer_duplicate_queries(questions: pa.Table) -> pa.Table:
    """Flag the anchors that occur in another block, or the symbols and windows that occur in an earlier document."""
    topic = questions["topic"][0].as_py()
    blocks = questions["block"].to_numpy()
    if topic == _NOTE:
        return questions
    data, offsets = to_byte_buffer(questions["body"].combine_chunks())
    fields = data.view(np.uint64).reshape(-1, 1 if topic == _ANCHORS else 3).T
    counts = np.diff(offsets) // (8 * len(fields))
    if topic == _ANCHORS:
        has_match = _Occurrences(fields, np.repeat(blocks, counts)).shared()
    else:
        has_match = _Occurrences(fields[:2], fields[2].view(np.int64)).repeated()
    offsets = lengths_to_offsets(-(-counts // 8))
    bits = np.zeros(8 * offsets[-1], bool)
    bits[concat_ranges(8 * offsets[:-1], counts)] = has_match
    return _build_messages(
        topic,
        questions["stripe"].to_numpy(),
        blocks,
        from_byte_buffer(np.packbits(bits), offsets),
    )


def _build_messages(
    topic: int,
    stripes: Iterable[int],
    blocks: Iterable[int],
    bodies: pa.Array | list[bytes],
) -> pa.Table:
    return pa.table(
        [np.full(len(bodies), topic), stripes, blocks, bodies], _MESSAGE_SCHEMA
    )


def _extract_message_bodies(
    messages: pa.Table, topic: int
) -> tuple[np.ndarray, np.ndarray]:
    return to_byte_buffer(
        messages.filter(pc.field("topic") == topic)
        .sort_by("stripe")["body"]
        .combine_chunks()
    )


def _build_removal_columns(
    block: _TextBlock, is_removed: np.ndarray
) -> Iterator[pa.Array | np.ndarray]:
    """Yield the columns of ``_ADDED_COLUMNS_SCHEMA`` in order."""
    text_ids = lengths_to_run_ids(block.lengths)
    removed_idx = np.flatnonzero(is_removed)
    n_texts = len(block.lengths)
    n_removed = np.bincount(text_ids[removed_idx], minlength=n_texts)
    yield from (block.lengths, n_removed)

    run_starts = np.flatnonzero(
        run_start_mask(removed_idx - np.arange(len(removed_idx)))
        | run_start_mask(text_ids[removed_idx])
    )
    span_text_ids = text_ids[removed_idx[run_starts]]
    starts = removed_idx[run_starts] - lengths_to_offsets(block.lengths)[span_text_ids]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_starts, append=len(removed_idx))], type=_SPAN_TYPE
    )
    yield pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(span_text_ids, minlength=n_texts)), spans
    )

    kept_words = pa.ListArray.from_arrays(
        lengths_to_offsets(block.lengths - n_removed), block.words.filter(~is_removed)
    )
    yield pc.binary_join(kept_words, pa.scalar(" ", block.words.type))
