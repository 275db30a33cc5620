"""Text scoring with a hashed maximum-entropy language model.

A text is tokenized into ASCII-lowercased words followed by one end token. The model uses a class-based hierarchical
softmax. Each token maps to a *slot*: the most frequent tokens get a dedicated slot, and the rest share slots by suffix.
Slots are grouped into classes. Below a shared slot, the tree branches on a hash of the whole word down to a *leaf*,
with the number of levels determined by the observed vocabulary size:

    P(token | history) = P(class | history) * P(slot | class, history) * ... P(leaf | ..., history) * P(token | leaf)

Every factor except the last is a softmax whose logits sum one row of a fixed-size weight table per n-gram or skip-gram
feature, indexed by feature hashing. The last factor is the token's share of its leaf's exact training count, so the
vocabulary is open and never truncated.

Training runs for one epoch, split into rounds. In each round, every task starts from the broadcast weights and runs
mini-batch gradient descent on its partition; Spark then merges the weight updates row by row.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import named
from panelfit.llm.text import (
    iter_block_slices,
    mix,
    lengths_to_offsets,
    coalesce_empty,
    lengths_to_run_ids,
    concat_ranges,
    to_byte_buffer,
    split_words,
    top_bits,
)
from panelfit.operators.skew import HeavyGroups, lookup_join
from panelfit.session import GROUP_ROWS, checkpoint, get_task_count

# Words never contain spaces, so a space is safe to use as the end-of-text token.
END_TOKEN = " "
PSEUDO_COUNT = 0.5

_BLOCK_BYTES = 4 << 20
_HASH_BITS = 31
_WORDS_PER_LEAF = 4
_MAX_VOCAB_WORD_BYTES = 48
_MAX_PENDING_WORDS = 500_000
_ROWS_PER_MESSAGE = 1024
_FAN_IN = 256
_CACHE_LINE_BYTES = 128
_SCORE_BATCH_SIZE = 8192
_TINY = np.finfo(np.float32).tiny
_MESSAGE_SCHEMA = "sender int, stripe int, rows binary, visits binary, changes binary"
_TOKEN_STATS_SCHEMA = "n_tokens long, n_known long, log_counts double, log_context double, unlisted array<string>"


@dataclass(frozen=True)
class MaxEntSettings:
    """Model and training hyperparameters.

    Every softmax has ``width`` outputs. A feature is a tuple of lags identifying its context tokens. ``word_features``
    use whole words and feed every softmax; ``features`` use slots, which generalise to unseen contexts.

    The weights take ``2 ** feature_bits * width * 4`` bytes, and the tree has at most ``max_leaves`` leaves. Counts for
    the ``listed_words`` most frequent words are broadcast; the rest are looked up with a join. ``patience`` is the
    number of updates after which a row's step size is halved. Input files are coalesced into training tasks of at most
    roughly ``task_tokens`` tokens, which limits the work lost when a task fails.
    """

    width: int = 32
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    word_features: tuple[tuple[int, ...], ...] = ((1,),)
    max_leaves: int = 1 << 20
    feature_bits: int = 17
    listed_words: int = 1 << 18
    rounds: int = 2
    task_tokens: int = 1 << 25
    batch_tokens: int = 2048
    learning_rate: float = 0.3
    patience: float = 100.0

    @property
    def own_slots(self) -> int:
        return self.width**2 // 2

    @property
    def shared_slots(self) -> int:
        return self.width**2 - self.own_slots


@dataclass(frozen=True)
class SlotTable:
    """Words with a dedicated slot, and the smoothed training count of each leaf (one row per slot)."""

    settings: MaxEntSettings
    own_words: list[str]
    mass: np.ndarray

    def of(self, words: pa.Array, lengths: np.ndarray) -> TokenBatch:
        """Encode words as tokens. The end token uses slot 0; a word with a dedicated slot uses its first leaf."""
        dedicated_slots = (
            pc.index_in(words, pa.array(self.own_words, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        (slots, hashes), leaves_per_slot = (
            _shared_slots_and_hashes(words, self.settings),
            self.mass.shape[1],
        )
        leaves = np.where(
            dedicated_slots >= 0,
            dedicated_slots * leaves_per_slot,
            slots * leaves_per_slot + (hashes * leaves_per_slot >> _HASH_BITS),
        )
        end_offsets = np.cumsum(lengths)
        return TokenBatch(
            *(
                np.insert(values.astype(np.int32), end_offsets, 0)
                for values in (leaves, hashes)
            ),
            lengths,
        )


@dataclass(frozen=True)
class TokenBatch:
    """Concatenated tokens for a batch of texts, with each text's word count (excluding the end token)."""

    leaves: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``listed`` and ``unlisted`` together hold the ``word`` and ``count`` of every training token."""

    slots: SlotTable
    weights: np.ndarray
    listed: pa.Table
    unlisted: DataFrame
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, settings: MaxEntSettings = MaxEntSettings(), text: str = "text"
) -> LanguageModel:
    """Fit the model on all tokens in ``docs``. Null text is treated as empty, and duplicate rows are all counted.

    Empty input yields a uniform distribution over slots. Counts are independent of how ``docs`` is partitioned;
    the weights vary slightly with it.
    """
    texts = docs.select(coalesce_empty(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    counts = checkpoint(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    in_vocab = _frequent_word_filter(
        counts, max(settings.listed_words, settings.own_slots)
    )
    vocab = (
        counts.where(in_vocab)
        .withColumn("is_word", F.col("word") != END_TOKEN)
        .toArrow()
    )
    vocab = vocab.sort_by(
        [("is_word", "ascending"), ("count", "descending"), ("word", "ascending")]
    )
    slots = _build_slot_table(
        counts, vocab_size, vocab["word"][: settings.own_slots].to_pylist(), settings
    )

    weights = np.zeros((1 << settings.feature_bits, settings.width), np.float32)
    n_tasks = max(
        get_task_count(docs.sparkSession),
        math.ceil(n_tokens / settings.rounds / settings.task_tokens),
    )
    for round_idx in range(settings.rounds):
        shard = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(settings.rounds)) == round_idx
        )
        weights = weights + _run_training_round(
            shard, n_tasks, slots, weights, settings.learning_rate / (round_idx + 1)
        )

    vocab = vocab.select(["word", "count"])
    oov_counts = counts.where(~in_vocab).select("word", "count")
    return LanguageModel(slots, weights, vocab, oov_counts, n_tokens, vocab_size)


def score_texts(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score each text, returning one row per input row even for duplicate or null keys.

    The output has ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10 probability of the
    whole text) and ``base_score`` (the same under a unigram model with add-half smoothing). Other columns are dropped.
    A null or empty text is scored as just the end token.
    """
    slots = model.slots
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.listed)
    )

    @F.arrow_udf(_TOKEN_STATS_SCHEMA)
    def token_stats_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, vocab = model_broadcast.value
        softmax = _HierarchicalSoftmax(slots, weights)
        vocab = _VocabularyLookup(vocab, slots.settings)
        for texts in batches:
            for block in iter_block_slices(texts, _BLOCK_BYTES):
                yield _compute_token_stats(texts[block], softmax, vocab)

    stats = docs.select(
        named(key).alias("key"), token_stats_udf(coalesce_empty(text)).alias("sums")
    )
    stats = checkpoint(
        stats.select("key", "sums.*", F.monotonically_increasing_id().alias("row"))
    )
    # Words outside the broadcast vocabulary were scored as unseen, so join their counts to correct the scores.
    # Short ones are rare in training; long ones can be frequent, in which case their join keys are salted.
    oov_words = stats.select("row", F.explode("unlisted").alias("word"))
    hot_keys = model.unlisted.where(F.col("count") > GROUP_ROWS.of(docs.sparkSession))
    matched = lookup_join(
        oov_words,
        model.unlisted,
        ["word"],
        ["row"],
        heavy=HeavyGroups.find(hot_keys, "word", limit=0),
    )
    corrections = matched.groupBy("row").agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1)).alias("gain"),
    )
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = math.log10(
        model.train_tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)
    )
    return stats.join(corrections, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_context")).alias("score"),
    )


class _HierarchicalSoftmax:
    """Hierarchical softmax whose logits are offset by the log counts, so zero weights give the unigram model.

    Weights are stored exponentiated in ``factors`` to avoid a per-token ``exp`` in scoring and training.
    """

    def __init__(self, slots: SlotTable, weights: np.ndarray) -> None:
        self.slots = slots
        self.settings = slots.settings
        self.factors = np.exp(weights, out=_empty_aligned_like(weights))
        levels = [slots.mass.reshape(-1, self.settings.width)]
        while len(levels[0]) > 1:
            levels.insert(0, levels[0].sum(axis=1).reshape(-1, self.settings.width))
        # Heap layout: row 0 is the root, and the children of row r start at row r * width + 1.
        child_counts = np.vstack(levels) + _TINY
        self._depth = len(levels)
        self._unigram = (child_counts / child_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    def decisions(
        self, tokens: TokenBatch, batch_tokens: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (token positions, nodes, weight rows per feature, targets) for each mini-batch and tree level.

        Each context hashes to a base row, and the node index is an offset from that row.
        """
        settings = self.settings
        slots = tokens.leaves // self.slots.mass.shape[1]
        feature_specs = [(tokens.hashes, feature) for feature in settings.word_features]
        feature_specs += [(slots, feature) for feature in settings.features]
        contexts = np.empty((len(feature_specs), len(slots)), np.int32)
        for feature_idx, (values, feature) in enumerate(feature_specs):
            lagged = (_lag_tokens(values, tokens.lengths, lag) for lag in feature)
            contexts[feature_idx] = top_bits(
                reduce(mix, lagged, feature_idx << 32), settings.feature_bits
            )
        for start in range(0, len(slots), batch_tokens):
            batch = slice(start, start + batch_tokens)
            base_rows = contexts[:, batch]
            leaves = tokens.leaves[batch]
            positions = np.arange(start, start + len(leaves))
            nodes = np.zeros(len(leaves), np.int64)
            for level in range(self._depth):
                if level == 2:
                    shared_idx = np.flatnonzero(slots[batch] >= settings.own_slots)
                    positions = positions[shared_idx]
                    leaves = leaves[shared_idx]
                    nodes = nodes[shared_idx]
                    base_rows = base_rows[: len(settings.word_features), shared_idx]
                targets, leaves = np.divmod(
                    leaves, settings.width ** (self._depth - level - 1)
                )
                yield positions, nodes, (base_rows + nodes) & len(
                    self.factors
                ) - 1, targets
                nodes = nodes * settings.width + targets + 1

    def log_probabilities(self, tokens: TokenBatch) -> np.ndarray:
        """Return log10 P(leaf | history) for each token."""
        log_probs = np.zeros(len(tokens.leaves))
        for positions, nodes, rows, targets in self.decisions(
            tokens, _SCORE_BATCH_SIZE
        ):
            row_factors = (
                self.factors.take(feature_rows, axis=0) for feature_rows in rows
            )
            scores = reduce(
                operator.imul, row_factors, self._unigram.take(nodes, axis=0)
            )
            target_scores = scores.take(
                np.arange(0, scores.size, scores.shape[1]) + targets
            )
            log_probs[positions] += np.log10(
                np.maximum(target_scores / np.einsum("ij->i", scores), _TINY)
            )
        return log_probs

    def learn(self, tokens: TokenBatch, visits: np.ndarray, rate: float) -> None:
        """Run mini-batch gradient descent in place.

        A row's step size decays with its update count, and its steps sum to at most 1 within a batch. A step ``s``
        multiplies a factor by ``1 + s``, a first-order approximation of ``exp(s)`` that keeps the factor positive.
        """
        # Scatter-add cost is per element, so write whole rows and scatter-add only the updates for duplicate row
        # indices. Viewing adjacent weights as complex numbers halves the element count.
        row_view = self.factors.view(f"V{self.factors.strides[0]}").ravel()
        pair_view = self.factors.view(np.complex64)
        columns = np.arange(pair_view.shape[1])
        last_idx_by_row = np.empty(len(pair_view), np.int32)
        for _, nodes, rows, targets in self.decisions(
            tokens, self.settings.batch_tokens
        ):
            row_factors = self.factors.take(rows, axis=0)
            rows = rows.ravel()
            errors = reduce(
                operator.imul, row_factors, self._unigram.take(nodes, axis=0)
            )
            normalizers = np.einsum("ij->i", errors)
            errors.ravel()[
                np.arange(0, errors.size, errors.shape[1]) + targets
            ] -= normalizers

            last_idx_by_row[rows] = indices = np.arange(len(rows), dtype=np.int32)
            last_idx = last_idx_by_row.take(rows)
            prior_visits = visits.take(rows)
            batch_visits = np.bincount(last_idx).astype(np.float32).take(last_idx)
            visits[rows] = prior_visits + batch_visits
            damping = (
                prior_visits * (1 / self.settings.patience / rate)
                + batch_visits
                + 1 / rate
            )
            deltas = np.einsum(
                "fi,ij->fij",
                -1 / (damping.reshape(row_factors.shape[:2]) * normalizers),
                errors,
            )
            deltas *= row_factors
            row_factors += deltas
            row_view.put(rows, row_factors.view(row_view.dtype))
            dup_idx = np.flatnonzero(last_idx != indices)
            dup_deltas = (
                deltas.view(np.complex64)
                .reshape(-1, len(columns))
                .take(dup_idx, axis=0)
            )
            np.add.at(
                pair_view.ravel(),
                np.add.outer(rows[dup_idx] * len(columns), columns).ravel(),
                dup_deltas.ravel(),
            )


class _VocabularyLookup:
    """Hash index over the vocabulary, built once to avoid rehashing it for every block of texts.

    Each bucket points to the most frequent word that hashes to it. The few colliding words use a fallback search.
    """

    def __init__(self, vocab: pa.Table, settings: MaxEntSettings) -> None:
        self.words = vocab["word"].combine_chunks()
        self.counts = np.append(vocab["count"].to_numpy(), 0)
        self._cells = np.zeros(4 << len(vocab).bit_length(), np.int32)
        word_ids = np.arange(len(vocab))
        buckets = (
            _shared_slots_and_hashes(self.words, settings)[1] & len(self._cells) - 1
        )
        self._cells[buckets[::-1]] = word_ids[::-1]
        self._others = np.append(
            np.flatnonzero(self._cells[buckets] != word_ids), len(vocab)
        )

    def places(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's vocabulary index, or the vocabulary size if it is not found."""
        words = words.cast(self.words.type)
        word_ids = self._cells.take(hashes & len(self._cells) - 1)
        if len(self.words):
            misses = np.flatnonzero(pc.not_equal(self.words.take(word_ids), words))
            overflow_idx = pc.index_in(
                words.take(misses), self.words.take(self._others[:-1])
            )
            word_ids[misses] = self._others[overflow_idx.fill_null(-1).to_numpy()]
        return word_ids


def _empty_aligned_like(table: np.ndarray) -> np.ndarray:
    """Allocate a cache-line-aligned array like ``table``, so random row reads touch fewer cache lines."""
    buffer = np.empty(table.nbytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        table.shape, table.dtype, buffer, offset=-buffer.ctypes.data % _CACHE_LINE_BYTES
    )


def _frequent_word_filter(counts: DataFrame, limit: int) -> Column:
    """Return a predicate matching the end token and up to ``limit`` short words, thresholded by a count histogram."""
    is_short = F.octet_length("word") <= _MAX_VOCAB_WORD_BYTES
    # Truncate counts to three significant digits to bound the histogram size.
    rounded = F.expr(
        "count - count % CAST(pow(10, greatest(length(CAST(count AS STRING)) - 3, 0)) AS BIGINT)"
    )
    histogram = sorted(
        counts.where(is_short).groupBy(rounded).count().collect(), reverse=True
    )
    cutoff = np.searchsorted(
        np.cumsum([n_words for _, n_words in histogram]), limit, "right"
    )
    return (F.col("word") == END_TOKEN) | (
        is_short & (rounded > (histogram[cutoff][0] if cutoff < len(histogram) else 0))
    )


def _build_slot_table(
    counts: DataFrame, vocab_size: int, top_words: list[str], settings: MaxEntSettings
) -> SlotTable:
    """Add tree levels while leaves would still average several words each, then sum the token counts per leaf."""
    leaves_per_slot, width = 1, settings.width
    while leaves_per_slot * width**3 <= min(
        vocab_size / _WORDS_PER_LEAF, settings.max_leaves
    ):
        leaves_per_slot *= width
    slots = SlotTable(settings, top_words, np.zeros((0, leaves_per_slot)))

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = slots.of(batch["word"], np.empty(0, np.int64)).leaves
            yield pa.record_batch(
                {"leaf": leaves, "mass": batch["count"].to_numpy() + PSEUDO_COUNT}
            )

    leaves, leaf_counts = (
        counts.mapInArrow(assign_leaves, "leaf int, mass double")
        .groupBy("leaf")
        .sum("mass")
        .toArrow()
    )
    # Reserve one pseudo-count in each shared leaf for words not seen in training.
    mass = np.zeros((width**2, leaves_per_slot))
    mass[len(top_words) :, 0] = mass[settings.own_slots :] = PSEUDO_COUNT
    mass.ravel()[leaves.to_numpy()] += leaf_counts.to_numpy()
    return SlotTable(settings, top_words, mass)


def _shared_slots_and_hashes(
    words: pa.Array, settings: MaxEntSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's shared slot and full-word hash.

    The slot is derived from the last three bytes, which are a strong signal of language and morphology.
    """
    data, offsets = to_byte_buffer(words)
    sizes = np.diff(offsets)
    padded = np.append(np.zeros(8, np.uint8), data)
    # Read each word in 8-byte chunks, starting from the end.
    n_chunks = (sizes + 7) // 8
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    remaining = np.repeat(sizes, n_chunks) - 8 * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    chunks = windows[np.repeat(offsets[:-1], n_chunks) + remaining] >> (
        8 * np.maximum(8 - remaining, 0)
    ).view(np.uint64)
    chunk_offsets = lengths_to_offsets(n_chunks)[:-1]
    suffixes = chunks[chunk_offsets] >> (8 * np.clip(sizes - 3, 0, 5)).view(np.uint64)
    slots = settings.own_slots + (
        top_bits(mix(0, suffixes), 24) * settings.shared_slots >> 24
    )
    return slots, top_bits(
        mix(np.add.reduceat(mix(mix(0, chunks), remaining), chunk_offsets), sizes),
        _HASH_BITS,
    )


def _lag_tokens(values: np.ndarray, lengths: np.ndarray, lag: int) -> np.ndarray:
    """Shift ``values`` by ``lag`` tokens within each text, padding the start with the end token's value."""
    for _ in range(lag):
        values = np.roll(values, 1)
        values[lengths_to_offsets(lengths + 1)[:-1]] = 0
    return values


def _iter_word_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for block in iter_block_slices(batch["text"], _BLOCK_BYTES):
            yield split_words(pc.ascii_lower(batch["text"][block]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partials: list[tuple[pa.Array, np.ndarray]]) -> pa.RecordBatch:
        words = pa.concat_arrays([words for words, _ in partials]).dictionary_encode()
        counts = np.bincount(
            words.indices.to_numpy(), np.concatenate([counts for _, counts in partials])
        )
        return pa.record_batch(
            {"word": words.dictionary, "count": counts.astype(np.int64)}
        )

    pending = []
    for words, lengths in _iter_word_blocks(batches):
        unique_words, counts = words.value_counts().flatten()
        pending += [
            (unique_words, counts.to_numpy()),
            (pa.array([END_TOKEN], words.type), np.array([len(lengths)])),
        ]
        if sum(len(words) for words, _ in pending) > _MAX_PENDING_WORDS:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)


def _run_training_round(
    texts: DataFrame, n_tasks: int, slots: SlotTable, weights: np.ndarray, rate: float
) -> np.ndarray:
    """Run one round and return the weight delta, merging task updates by tree aggregation per stripe of rows."""
    spark = texts.sparkSession
    settings = slots.settings
    weights_broadcast = spark.sparkContext.broadcast(weights)
    train_partition = partial(
        _compute_weight_updates, slots=slots, shared=weights_broadcast, rate=rate
    )
    updates = texts.coalesce(n_tasks).mapInArrow(train_partition, _MESSAGE_SCHEMA)
    while n_tasks > 1:
        groups = updates.withColumn(
            "sender", (F.col("sender") / _FAN_IN).cast("int")
        ).groupBy("stripe", "sender")
        updates = groups.applyInArrow(
            lambda messages: _merge_weight_updates(messages, settings), _MESSAGE_SCHEMA
        )
        n_tasks = math.ceil(n_tasks / _FAN_IN)
    rows, _, row_deltas = _deserialize_updates(updates.toArrow(), settings)
    weights_broadcast.destroy()
    weight_delta = np.zeros_like(weights)
    weight_delta[rows] = row_deltas
    return weight_delta


def _compute_weight_updates(
    batches: Iterator[pa.RecordBatch], slots: SlotTable, shared: Broadcast, rate: float
) -> Iterator[pa.RecordBatch]:
    softmax = _HierarchicalSoftmax(slots, shared.value)
    partition_id = TaskContext.get().partitionId()
    visits = np.zeros(len(softmax.factors), np.float32)
    for words, lengths in _iter_word_blocks(batches):
        softmax.learn(slots.of(words, lengths), visits, rate)
    for start in range(0, len(visits), _ROWS_PER_MESSAGE):
        if len(
            rows := start + np.flatnonzero(visits[start : start + _ROWS_PER_MESSAGE])
        ):
            yield _serialize_updates(
                partition_id,
                rows,
                visits[rows],
                np.log(softmax.factors[rows] + _TINY) - shared.value[rows],
            )


def _merge_weight_updates(messages: pa.Table, settings: MaxEntSettings) -> pa.Table:
    """Merge updates by row, approximating a sum for rarely visited rows and a visit-weighted mean for frequent ones."""
    rows, visits, deltas = _deserialize_updates(messages, settings)
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    weighted_deltas = deltas * (visits + settings.patience)[:, None]
    weighted_sums = np.column_stack(
        [np.bincount(inverse, column) for column in weighted_deltas.T]
    )
    total_visits = np.bincount(inverse, visits)
    merged_deltas = weighted_sums / (total_visits + settings.patience)[:, None]
    return pa.table(
        _serialize_updates(
            messages["sender"][0].as_py(), unique_rows, total_visits, merged_deltas
        )
    )


def _serialize_updates(
    sender: int, rows: np.ndarray, visits: np.ndarray, changes: np.ndarray
) -> pa.RecordBatch:
    arrays = {
        "rows": rows.astype(np.int32),
        "visits": visits.astype(np.float32),
        "changes": changes.astype(np.float16),
    }
    keys = {
        "sender": np.int32([sender]),
        "stripe": np.int32(rows[:1] // _ROWS_PER_MESSAGE),
    }
    return pa.record_batch(
        {**keys, **{name: [values.tobytes()] for name, values in arrays.items()}}
    )


def _deserialize_updates(
    messages: pa.Table, settings: MaxEntSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    dtypes = {"rows": np.int32, "visits": np.float32, "changes": np.float16}
    rows, visits, deltas = (
        np.frombuffer(b"".join(messages[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    )
    return rows, visits, deltas.reshape(-1, settings.width)


def _compute_token_stats(
    texts: pa.Array, softmax: _HierarchicalSoftmax, vocab: _VocabularyLookup
) -> pa.StructArray:
    words, lengths = split_words(pc.ascii_lower(texts))
    tokens = softmax.slots.of(words, lengths)
    text_ids = lengths_to_run_ids(lengths + 1)
    word_ids = vocab.places(words, np.delete(tokens.hashes, np.cumsum(lengths + 1) - 1))
    counts = vocab.counts[np.insert(word_ids, np.cumsum(lengths), 0)]
    log_context = softmax.log_probabilities(tokens) - np.log10(
        softmax.slots.mass.ravel()[tokens.leaves]
    )
    is_oov = word_ids == len(vocab.words)
    stats = {
        "n_tokens": lengths + 1,
        "n_known": np.bincount(text_ids[counts > 0], minlength=len(texts)),
        "log_counts": np.bincount(text_ids, np.log10(counts + PSEUDO_COUNT)),
        "log_context": np.bincount(text_ids, log_context),
        "unlisted": pa.ListArray.from_arrays(
            lengths_to_offsets(is_oov)[lengths_to_offsets(lengths)],
            words.filter(is_oov),
        ),
    }
    return pa.record_batch(stats).to_struct_array()
