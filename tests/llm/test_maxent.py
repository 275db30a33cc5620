"""Tests for the MaxEnt language model: exact counts, normalization and held-out scores against a unigram baseline."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from panelfit.llm import maxent
from panelfit.llm.maxent import MaxEntSettings, fit_language_model, score_texts
from panelfit.llm.queries import language_model_scores
from panelfit.llm.text import mix, top_bits
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs,
    make_clean_text,
    with_conflicting_columns,
    split_words,
)

TINY_SETTINGS = MaxEntSettings(
    width=4, feature_bits=10, listed_words=12, batch_tokens=64
)


def compute_unigram_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split_words(text), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), math.fsum(
            math.log10((c + 0.5) / total) for c in freqs
        )


def test_counts_are_exact_for_frequent_words_rare_words_and_edge_cases(spark):
    train_texts = (
        [make_clean_text(i, 60) for i in range(20)]
        + EDGE_CASE_TEXTS
        + ["x" * 5000] * 30
    )
    rows = [
        *enumerate([*train_texts[15:30], "never seen", make_clean_text(99, 20_000)]),
        (3, "a b"),
        (3, "a b"),
        (None, "th er"),
    ]
    model = fit_language_model(
        with_conflicting_columns(make_docs(spark, train_texts), "word", "slot"),
        TINY_SETTINGS,
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "score", "sums"
    )
    actual = score_texts(docs, model).collect()
    assert_same_rows(
        [row[:4] for row in actual], list(compute_unigram_scores(train_texts, rows))
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_probabilities_sum_to_one_and_skip_gram_features_are_learned(spark):
    rng = random.Random(0)
    triples = [
        (first, rng.choice("wxyz"), {"a": "c", "b": "d"}[first])
        for first in rng.choices("ab", k=3000)
    ]
    texts = [
        " ".join(word for triple in triples[i : i + 10] for word in triple)
        for i in range(0, 3000, 10)
    ]
    settings = MaxEntSettings(
        width=6, features=((1,), (2,)), feature_bits=12, batch_tokens=64
    )
    model = fit_language_model(make_docs(spark, texts), settings)
    correct, swapped = (
        score_texts(make_docs(spark, ["a x c b y d", "a x d b y c"]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert correct.base_score == pytest.approx(swapped.base_score)
    assert correct.score > max(swapped.score + 3, correct.base_score + 2)

    assert model.slots.mass.sum() == pytest.approx(
        model.train_tokens + 0.5 * settings.width**2
    )


def test_scores_match_normalized_hierarchical_softmax_reference(spark):
    train_texts = [make_clean_text(i, 200) for i in range(20)]
    text = f"{make_clean_text(50, 30)} never-seen"
    model = fit_language_model(make_docs(spark, train_texts), TINY_SETTINGS)
    counts = Counter(" ".join(train_texts).split())
    slots, words = model.slots, text.split()
    tokens = slots.of(pa.array(words), np.array([len(words)]))
    leaves_per_slot = slots.mass.shape[1]

    def leaf_probability(position, leaf):
        features = [
            (tokens.hashes, distances) for distances in TINY_SETTINGS.word_features
        ]
        features += [
            (tokens.leaves // leaves_per_slot, distances)
            for distances in TINY_SETTINGS.features
        ]
        node, mass, prob = 0, slots.mass.ravel(), 1.0
        while np.count_nonzero(mass) > 1:
            subtrees = mass.reshape(TINY_SETTINGS.width, -1)
            odds = subtrees.sum(axis=1)
            for feature_id, (values, distances) in enumerate(
                features[:1] if len(mass) <= leaves_per_slot else features
            ):
                context = [
                    values[position - lag] if lag <= position else 0
                    for lag in distances
                ]
                hashed = reduce(mix, np.array(context)[:, None], feature_id << 32)
                odds = odds * np.exp(
                    model.weights.take(
                        top_bits(hashed, TINY_SETTINGS.feature_bits)[0] + node,
                        0,
                        mode="wrap",
                    )
                )
            branch, leaf = divmod(leaf, subtrees.shape[1])
            node = node * TINY_SETTINGS.width + branch + 1
            mass = subtrees[branch]
            prob = prob * odds[branch] / odds.sum()
        return prob

    assert leaves_per_slot > TINY_SETTINGS.width
    assert sum(
        leaf_probability(3, leaf) for leaf in np.flatnonzero(slots.mass)
    ) == pytest.approx(1)
    within_leaf_probs = (
        np.add([*map(counts.__getitem__, words), len(train_texts)], 0.5)
        / slots.mass.ravel()[tokens.leaves]
    )
    expected = np.log10(
        [leaf_probability(*token) for token in enumerate(tokens.leaves)]
        * within_leaf_probs
    ).sum()
    assert score_texts(make_docs(spark, [text]), model).first().score == pytest.approx(
        expected, rel=1e-5
    )


def test_words_sharing_a_slot_are_distinguished_as_contexts_and_targets(spark):
    texts = [
        f"{make_clean_text(i, 100)} {'a b c d e f g ' * 3} united states limited plates"
        for i in range(100)
    ]
    model = fit_language_model(
        make_docs(spark, texts), replace(TINY_SETTINGS, feature_bits=16)
    )
    test_docs = make_docs(
        spark, ["g united states limited plates", "g united plates limited states"]
    )
    seen, unseen = score_texts(test_docs, model).orderBy("doc_id").collect()
    assert "united" not in model.slots.own_words and seen.base_score == pytest.approx(
        unseen.base_score
    )
    assert seen.score > unseen.score + 1


def test_tree_aggregation_of_updates_gives_same_weights(spark, monkeypatch):
    docs = make_docs(spark, [make_clean_text(i, 60) for i in range(40)])
    baseline_weights = fit_language_model(docs, TINY_SETTINGS).weights
    monkeypatch.setattr(maxent, "_FAN_IN", 2)
    np.testing.assert_allclose(
        fit_language_model(docs, TINY_SETTINGS).weights, baseline_weights, atol=0.01
    )
    assert np.abs(baseline_weights).max() > 0.5


def test_training_task_count_scales_with_corpus_size(spark):
    sc = spark.sparkContext
    settings = replace(TINY_SETTINGS, rounds=1, task_tokens=610)

    def get_task_counts(n_texts):
        docs = make_docs(
            spark, [make_clean_text(i, 60) for i in range(n_texts)]
        ).repartition(20)
        sc.setLocalProperty(
            "spark.jobGroup.id", job_group := f"training on {n_texts} texts"
        )
        fit_language_model(docs, settings)
        sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        return {
            stage.numTasks
            for job in jobs
            for stage in map(tracker.getStageInfo, job.stageIds)
            if stage
        }

    small_counts = get_task_counts(50)
    large_counts = get_task_counts(100)
    assert 5 in small_counts - large_counts and 10 in large_counts - small_counts


def test_model_fit_on_empty_input_can_score(spark):
    model = fit_language_model(make_docs(spark, []), TINY_SETTINGS)
    (row,) = score_texts(make_docs(spark, ["two words"]), model).collect()
    assert tuple(row) == pytest.approx((0, 3, 0, 0, 3 * math.log10(1 / 16)))


def test_default_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    docs = [
        tuple(row.values())
        for row in run_sql("SELECT doc_id, text FROM documents", data_dir).to_pylist()
    ]
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    actual = language_model_scores(spark, data_dir).collect()
    expected = list(
        compute_unigram_scores(
            [text for doc_id, text in docs if doc_id not in held_out_ids], docs
        )
    )
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual],
        expected,
    )
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    held_out_rows = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )
