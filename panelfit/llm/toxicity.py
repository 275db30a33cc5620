"""Toxicity scoring for deobfuscated text.

A few words make a text toxic, however much harmless text surrounds them. The model is therefore a logistic regression
with non-negative weights over *cue* features: whole words and character n-grams that are far more frequent in toxic
texts than in clean ones. A cue's feature value is its *surprise*, a smoothed log ratio of the number of distinct words
in the text that contain it to the number expected in a clean text of that length. Chance matches in a long text thus
contribute little, while a word that never occurs in clean texts contributes the same at any length. Scores depend only
on the deobfuscated text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import named
from panelfit.llm.deobfuscation import (
    WORD_BOUNDARY,
    NoisyChannel,
    CharacterModel,
    PackedWords,
    restore_blocks,
)
from panelfit.llm.simhash import near_duplicate_classes
from panelfit.llm.text import (
    run_start_mask,
    mix,
    lengths_to_offsets,
    coalesce_empty,
    lengths_to_run_ids,
    concat_ranges,
    top_bits,
)
from panelfit.operators.skew import broadcast_if_small, lookup_join
from panelfit.session import checkpoint

NGRAM_LENGTHS = (4, 6)

# A feature hash and a text's index within its block are packed into one 64-bit key.
_FEATURE_BITS, _TEXT_BITS = 40, 23
_TEXT_MASK = (1 << _TEXT_BITS) - 1
_COUNTS_SCHEMA = "feature long, toxic double, clean double, sampled byte"
# Sentinel feature ID for the total word count, which is aggregated together with the feature counts.
_WORD_TOTAL_FEATURE = -1
_WORD_BATCH_SIZE = 1 << 13
_MAX_PENDING_FEATURES = 1 << 19
_PSEUDO_WORDS = 2
_PREFILTER_SHIFT = _FEATURE_BITS - 20
# The row weights of one near-duplicate cluster sum to 1 only up to floating-point error.
_ONE_CLASS_THRESHOLD = 1 + 1e-6


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for feature selection and training.

    Feature statistics use every labelled text. A feature is selected as a cue if it is overrepresented in toxic texts
    with a z-score of at least ``min_z`` and a rate at least ``min_lift`` times that of clean texts.

    Weights are fitted on a hash-based sample of up to about ``max_examples`` texts per label, each with all its cues,
    as at scoring time. ``ridge`` and ``lasso`` are the L2 and L1 penalties. A cue's L2 penalty is increased by the
    estimated number of features that could reach its z-score by chance. Toxic rows are scarce, so they get the class
    weight ``toxic_weight``.
    """

    min_z: float = 3.0
    min_lift: float = 4.0
    max_examples: int = 20_000
    ridge: float = 0.03
    lasso: float = 0.02
    toxic_weight: float = 3.0
    steps: int = 400


@dataclass(frozen=True)
class CueFeatures:
    """Sorted feature hashes and, for each, the fraction of distinct words in clean texts that contain it."""

    features: np.ndarray
    clean_rates: np.ndarray

    def surprises(
        self, words: PackedWords, token_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return cue IDs, text IDs and surprise values for the cues found in a deobfuscated block, sorted by cue."""
        word_ids, word_text_ids = _distinct_word_text_pairs(token_ids, lengths)
        keys, counts = np.unique(
            _feature_keys(words, word_ids, word_text_ids, self), return_counts=True
        )
        cue_ids = keys >> _TEXT_BITS
        text_ids = keys & _TEXT_MASK
        expected = (
            self.clean_rates[cue_ids]
            * np.bincount(word_text_ids, minlength=len(lengths))[text_ids]
        )
        # Scaled so that one matching word with an expected count of zero has a surprise of 1.
        surprises = np.log(
            (counts + _PSEUDO_WORDS) / (expected + _PSEUDO_WORDS)
        ) / math.log1p(1 / _PSEUDO_WORDS)
        return cue_ids, text_ids, np.maximum(surprises, 0)

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``features`` that are cues, and their cue IDs. Prefilters on the top hash bits."""
        candidates = np.flatnonzero(self._sieve[features >> _PREFILTER_SHIFT])
        cue_ids = np.searchsorted(self.features, features[candidates])
        is_match = self.features.take(cue_ids, mode="clip") == features[candidates]
        return candidates[is_match], cue_ids[is_match]

    @cached_property
    def _sieve(self) -> np.ndarray:
        return (
            np.bincount(
                self.features >> _PREFILTER_SHIFT,
                minlength=1 << (_FEATURE_BITS - _PREFILTER_SHIFT),
            )
            > 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    channel: NoisyChannel
    cues: CueFeatures
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    labelled_df: DataFrame,
    char_model: CharacterModel,
    channel: NoisyChannel = NoisyChannel(),
    training: TrainingSettings = TrainingSettings(),
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on rows whose ``label`` is 0 (clean) or 1 (toxic); rows with other or null labels are ignored.

    Null texts are treated as empty. Duplicates add no evidence, so exact and near duplicates with the same label have a
    combined weight of 1. Unless both labels occur, no cues are selected and all texts get one score of at most 0.5.
    """
    train_df = labelled_df.select(
        coalesce_empty(text).alias("text"), named(label).cast("int").alias("toxic")
    )
    train_df = _weight_near_duplicates(train_df.where(F.col("toxic").isin(0, 1)))
    restore = partial(restore_blocks, model=char_model, channel=channel)
    label_counts = dict(
        train_df.groupBy("toxic").agg(F.round(F.sum("part")).cast("long")).collect()
    )
    n_clean = label_counts.get(0, 0)
    n_toxic = label_counts.get(1, 0)

    # Sample in proportion to row weight, so that no near-duplicate cluster dominates the sample.
    num_clusters = F.when(F.col("toxic") == 1, max(n_toxic, 1)).otherwise(
        max(n_clean, 1)
    )
    sample_prob = F.least(
        F.col("part") * training.max_examples / num_clusters, F.lit(1.0)
    )
    train_df = train_df.withColumn(
        "sampled", (F.xxhash64("text") / 2.0**64 + 0.5 <= sample_prob).cast("int")
    )
    cues, expected_false_positives = _select_cue_features(
        train_df, restore, training, n_toxic / max(n_toxic + n_clean, 1)
    )
    sample_df = train_df.where(F.col("sampled") == 1).withColumn(
        "part", F.col("part") / sample_prob
    )
    featurize = partial(_featurize_examples, restore=restore, cues=cues)
    features_df = sample_df.mapInArrow(
        featurize, "toxic int, part double, cues array<int>, surprises array<float>"
    )
    distinct_df = features_df.groupBy("toxic", "cues", "surprises").agg(
        F.sum("part").alias("count")
    )
    examples = distinct_df.orderBy(
        F.size("cues") > 0, F.xxhash64("surprises")
    ).toArrow()
    weights, intercept = _fit_weights(
        examples,
        expected_false_positives,
        (n_clean, n_toxic * training.toxic_weight),
        training,
    )
    is_nonzero = weights > 0
    cues = CueFeatures(cues.features[is_nonzero], cues.clean_rates[is_nonzero])
    return ToxicityModel(char_model, channel, cues, weights[is_nonzero], intercept)


def toxicity_score(text: str, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that each value of the ``text`` column is toxic as a whole.

    Null and empty texts get the minimum score, and repeating a text's content does not change its score.
    """

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for words, token_ids, lengths in restore_blocks(
                batch, model.characters, model.channel
            ):
                cue_ids, text_ids, surprises = model.cues.surprises(
                    words, token_ids, lengths
                )
                weighted_sums = np.bincount(
                    text_ids, model.weights[cue_ids] * surprises, len(lengths)
                )
                yield pa.array(_sigmoid(model.intercept + weighted_sums))

    return scores(coalesce_empty(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns."""
    return docs.where(toxicity_score(text, model) < threshold)


def _weight_near_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add the weight ``part``: 1 / the number of same-label texts in the near-duplicate cluster."""
    distinct_df = checkpoint(df.distinct()).withColumn(
        "key", F.struct("toxic", F.xxhash64("text").alias("hash"))
    )
    clustered_df = near_duplicate_classes(distinct_df, key="key")
    clustered_df = checkpoint(
        clustered_df.select(
            "key", F.xxhash64("component_id", "key.toxic").alias("class")
        )
    )
    cluster_sizes_df = checkpoint(
        clustered_df.groupBy("class").count().where(F.col("count") > 1)
    )
    duplicates_df = checkpoint(
        lookup_join(clustered_df, cluster_sizes_df, ["class"], ["key"]).select(
            "key", "count"
        )
    )
    joined_df = distinct_df.join(broadcast_if_small(duplicates_df), "key", "left")
    return joined_df.select(
        "text", "toxic", (1 / F.coalesce("count", F.lit(1))).alias("part")
    )


def _word_features(words: PackedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word IDs and the feature hashes of each whole word and its n-grams, including word boundaries."""
    code_points = words.with_edges()
    starts = lengths_to_offsets(words.lengths)[:-1]
    word_hashes = np.zeros(len(code_points), np.uint64)
    is_start = np.zeros(len(code_points), bool)
    positional_hashes = mix(
        mix(0, concat_ranges(np.zeros_like(starts), words.lengths)), code_points
    )
    word_hashes[starts], is_start[starts] = (
        np.add.reduceat(mix(positional_hashes, code_points), starts),
        True,
    )
    feature_hashes = [word_hashes]
    valid_masks = [is_start]
    ngram_hashes = mix(0, np.roll(code_points, 1))
    is_within_word = np.ones(len(code_points), bool)
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        last_chars = np.roll(code_points, 2 - length)
        ngram_hashes = mix(ngram_hashes, last_chars)
        if length in NGRAM_LENGTHS:
            feature_hashes.append(ngram_hashes)
            valid_masks.append(is_within_word)
        is_within_word = is_within_word & (last_chars != WORD_BOUNDARY)
    positions, feature_types = np.nonzero(np.column_stack(valid_masks))
    return lengths_to_run_ids(words.lengths)[positions], top_bits(
        np.stack(feature_hashes)[feature_types, positions], _FEATURE_BITS
    )


def _distinct_word_text_pairs(
    token_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (word ID, text ID) pairs as two parallel arrays."""
    keys = np.sort(
        token_ids.astype(np.int64) << _TEXT_BITS | lengths_to_run_ids(lengths)
    )
    keys = keys[run_start_mask(keys)]
    return keys >> _TEXT_BITS, keys & _TEXT_MASK


def _feature_keys(
    words: PackedWords,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    cues: CueFeatures | None = None,
) -> np.ndarray:
    """Return a packed (feature, text ID) key for every feature of each (word, text) pair.

    If ``cues`` is given, only those features are kept, and keys hold the cue ID instead of the feature hash.
    """
    offsets = lengths_to_offsets(words.lengths)
    keys = [np.empty(0, np.int64)]
    for start in range(0, len(words.lengths), _WORD_BATCH_SIZE):
        stop = min(start + _WORD_BATCH_SIZE, len(words.lengths))
        feature_word_ids, features = _word_features(
            PackedWords(
                words.points[offsets[start] : offsets[stop]], words.lengths[start:stop]
            )
        )
        if cues is not None:
            matches, features = cues.find(features)
            feature_word_ids = feature_word_ids[matches]
        pair_slice = slice(*np.searchsorted(word_ids, [start, stop]))
        feature_counts = np.bincount(feature_word_ids, minlength=stop - start)
        batch_word_ids = word_ids[pair_slice] - start
        features = features[
            concat_ranges(
                lengths_to_offsets(feature_counts)[batch_word_ids],
                feature_counts[batch_word_ids],
            )
        ]
        keys.append(
            features << _TEXT_BITS
            | np.repeat(text_ids[pair_slice], feature_counts[batch_word_ids])
        )
    return np.concatenate(keys)


def _select_cue_features(
    train_df: DataFrame,
    restore: Callable,
    training: TrainingSettings,
    toxic_rate: float,
) -> tuple[CueFeatures, np.ndarray]:
    """Select the cues and estimate, for each, how many features could reach its z-score by chance given ``toxic_rate``.

    A cue that occurs in no sampled toxic text would get zero weight, so it is not collected. The data sent to the
    driver therefore scales with the sample rather than the corpus.
    """
    toxic = F.col("toxic")
    clean = F.col("clean")
    is_word_total = F.col("feature") == _WORD_TOTAL_FEATURE
    counts_df = train_df.mapInArrow(
        partial(_count_features, restore=restore), _COUNTS_SCHEMA
    )
    totals_df = counts_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )
    totals_df = checkpoint(
        totals_df.where((toxic > _ONE_CLASS_THRESHOLD) | is_word_total)
    )
    n_clean_words = round(
        sum(row.clean for row in totals_df.where(is_word_total).collect())
    )

    z = F.try_divide(
        toxic - (toxic + clean) * toxic_rate,
        F.sqrt((toxic + clean) * toxic_rate * (1 - toxic_rate)),
    )
    is_overrepresented = (z >= training.min_z) & (
        toxic * (1 - toxic_rate) >= clean * training.min_lift * toxic_rate
    )
    selected_df = totals_df.where(
        is_overrepresented & (F.col("sampled") > 0) & ~is_word_total
    )
    cue_table = (
        selected_df.select("feature", "clean", z.alias("z"))
        .toArrow()
        .sort_by("feature")
    )
    cues = CueFeatures(
        cue_table["feature"].to_numpy(),
        cue_table["clean"].to_numpy() / max(n_clean_words, 1),
    )
    return cues, totals_df.count() * np.exp(-cue_table["z"].to_numpy() ** 2 / 2)


def _count_features(
    batches: Iterator[pa.RecordBatch], restore: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's weighted toxic and clean document counts, and whether it occurs in a sampled toxic text."""
    pending = []
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        row_weights = batch["part"].to_numpy()
        text_weights = np.array(
            [
                row_weights * labels,
                row_weights * (1 - labels),
                labels * batch["sampled"].to_numpy(),
            ]
        )
        for words, token_ids, lengths in restore(batch["text"]):
            pending.append(
                _count_block(words, token_ids, lengths, text_weights[:, : len(lengths)])
            )
            text_weights = text_weights[:, len(lengths) :]
            if sum(map(len, pending)) > _MAX_PENDING_FEATURES:
                yield _merge_counts(pending)
                pending = []
    if pending:
        yield _merge_counts(pending)


def _count_block(
    words: PackedWords,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    text_weights: np.ndarray,
) -> np.ndarray:
    """Return a row per feature, summing ``text_weights`` over the texts that contain it. Hashes are exact as floats."""
    word_ids, word_text_ids = _distinct_word_text_pairs(token_ids, lengths)
    keys = _feature_keys(words, word_ids, word_text_ids)
    keys.sort()
    keys = keys[run_start_mask(keys)]
    starts = np.flatnonzero(run_start_mask(keys >> _TEXT_BITS))
    text_ids = keys & _TEXT_MASK
    counts = np.column_stack(
        [
            keys[starts] >> _TEXT_BITS,
            *(np.add.reduceat(weights[text_ids], starts) for weights in text_weights),
        ]
    )
    return np.vstack(
        [counts, (_WORD_TOTAL_FEATURE, *text_weights[:, word_text_ids].sum(axis=1))]
    )


def _merge_counts(partial_counts: list[np.ndarray]) -> pa.RecordBatch:
    rows = np.concatenate(partial_counts)
    features, *count_columns = rows[np.argsort(rows[:, 0])].T
    starts = np.flatnonzero(run_start_mask(features))
    toxic, clean, sampled = (
        np.add.reduceat(counts, starts) for counts in count_columns
    )
    columns = (
        features[starts].astype(np.int64),
        toxic,
        clean,
        (sampled > 0).astype(np.int8),
    )
    return pa.record_batch(list(columns), ["feature", "toxic", "clean", "sampled"])


def _featurize_examples(
    batches: Iterator[pa.RecordBatch], restore: Callable, cues: CueFeatures
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.select(["toxic", "part"])
        for words, token_ids, lengths in restore(batch["text"]):
            cue_ids, text_ids, surprises = cues.surprises(words, token_ids, lengths)
            order = np.argsort(text_ids, kind="stable")
            group_by_text = partial(
                pa.ListArray.from_arrays,
                lengths_to_offsets(np.bincount(text_ids, minlength=len(lengths))),
            )
            list_columns = group_by_text(
                cue_ids[order].astype(np.int32)
            ), group_by_text(surprises[order].astype(np.float32))
            yield pa.record_batch(
                [*labels[: len(lengths)].columns, *list_columns],
                ["toxic", "part", "cues", "surprises"],
            )
            labels = labels[len(lengths) :]


def _fit_weights(
    examples: pa.Table,
    expected_false_positives: np.ndarray,
    label_totals: tuple[float, float],
    training: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Minimise the regularised log loss with projected Adam. Sample weights are rescaled to sum to ``label_totals``."""
    cue_ids, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cues", "surprises")
    )
    example_ids = lengths_to_run_ids(pc.list_value_length(examples["cues"]).to_numpy())
    labels = examples["toxic"].to_numpy()
    counts = examples["count"].to_numpy()
    sample_weights = (
        counts
        * (np.array(label_totals) / np.maximum(np.bincount(labels, counts, 2), 1))[
            labels
        ]
    )
    num_cues = len(expected_false_positives)
    ridge = training.ridge + expected_false_positives

    # The last parameter is the intercept. It is capped at 0 so that a text without cues is never classified as toxic.
    parameters = np.append(
        np.zeros(num_cues),
        min(math.log((label_totals[1] + 0.5) / (label_totals[0] + 1)), 0),
    )
    first_moment = np.zeros(num_cues + 1)
    second_moment = np.zeros(num_cues + 1)
    for step in range(training.steps):
        logits = parameters[-1] + np.bincount(
            example_ids, parameters[cue_ids] * values, len(labels)
        )
        errors = sample_weights * (_sigmoid(logits) - labels)
        weight_gradient = (
            np.bincount(cue_ids, errors[example_ids] * values, num_cues)
            + ridge * parameters[:-1]
            + training.lasso
        )
        gradient = np.append(weight_gradient, errors.sum())
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters -= (
            0.1
            * (1 - step / training.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        parameters = np.append(np.maximum(parameters[:-1], 0), min(parameters[-1], 0))
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
