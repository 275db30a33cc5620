"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelfit.llm import deobfuscation, toxicity
from panelfit.llm.deobfuscation import (
    WORD_BOUNDARY,
    NoisyChannel,
    PackedWords,
    fit_character_model,
    deobfuscate_text,
)
from panelfit.llm.queries import TOXICITY_THRESHOLD, held_out, toxicity_scores
from panelfit.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from panelfit.session import checkpoint
from panelfit.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_toxic_text,
    make_docs,
    make_clean_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            (make_toxic_text(i, 60), 1)
            if i % 4 == 0
            else (make_clean_text(i, 60) + " a good book.", 0)
        )
        for i in range(400)
    ]
    rows += (
        [(text, label) for text in EDGE_CASE_TEXTS for label in (0, None)]
        + [("idiot", 2)]
        + rows[:2] * 3
    )
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, toxic int"),
        "feature",
        "clean",
        "cues",
    )


@pytest.fixture(scope="module")
def characters(labelled):
    return fit_character_model(labelled)


@pytest.fixture(scope="module")
def model(labelled, characters):
    return fit_toxicity(labelled, characters)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    """Return the training split, held-out split and character model for the labelled sample documents."""
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    df = checkpoint(
        docs.join(labels, "doc_id").select("doc_id", "text", "toxic").repartition(4)
    )
    return (
        df.where(~held_out(3)),
        df.where(held_out(3)),
        fit_character_model(docs.repartition(4)),
    )


def compute_flag_rates(spark, sample, toxic_texts):
    """Return the held-out false positive rate and recall after adding ``toxic_texts`` to the training set."""
    train_df, test_df, characters = sample
    extra_df = spark.createDataFrame(
        [(None, text, 1) for text in toxic_texts], "doc_id long, text string, toxic int"
    )
    is_flagged = (
        toxicity_score("text", fit_toxicity(train_df.union(extra_df), characters))
        >= TOXICITY_THRESHOLD
    )
    rates = dict(
        test_df.withColumn("flag", is_flagged.cast("int"))
        .groupBy("toxic")
        .avg("flag")
        .collect()
    )
    return rates[0], rates[1]


def apply(spark, texts, column):
    return [
        row[1]
        for row in sorted(make_docs(spark, texts).select("doc_id", column).collect())
    ]


def test_deobfuscates_leetspeak_spacing_and_repetition_and_preserves_plain_words(
    spark, characters
):
    expected = {
        "1d10t M0R0N 5tup1d 1o$er tr@sh": "idiot moron stupid loser trash",
        "the i d i o t and m.o.r.o.n": "the idiot and moron",
        "stuuuupid   l 0 s 3 r.": "stupid loser.",
        "a goooood book": "a good book",
        "1337 !!! 10.5% a book": "1337 !!! 10.5% a book",
        None: "",
        " ": "",
    }
    assert apply(spark, list(expected), deobfuscate_text("text", characters)) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "span", ["1d10t", "m-0-r-r-n", "th3 3r", "7|||e", "b00k!", "5t.00p1d"]
)
def test_viterbi_matches_exhaustive_search(characters, span):
    words = PackedWords.of(pa.array([span]))
    channel = NoisyChannel()
    lattice = [[(point, 0.0)] for point in words.points]
    for position, candidate, cost in zip(
        *deobfuscation._candidate_arcs(words, channel)
    ):
        lattice[position].append((candidate, cost))

    def log_likelihood(path):
        history = np.zeros(1, np.int64)
        total = sum(cost for _, cost in path)
        for point in (
            np.array([WORD_BOUNDARY if point == ord(" ") else point])
            for point, _ in path
            if point >= 0
        ):
            total = total + characters.log_probability(history, point)[0]
            history = characters.advance(history, point)
        return total

    expected = "".join(
        chr(point)
        for point, _ in max(product(*lattice), key=log_likelihood)[:-1]
        if point >= 0
    )
    assert deobfuscation._deobfuscate_spans(
        words, characters, channel
    ).strings().to_pylist() == [expected]


def test_long_spans_match_unchunked_reference_viterbi(characters):
    rng = random.Random(1)
    leet = str.maketrans("oiest", "01357")
    plain = [make_clean_text(seed, 60).replace(" ", "") for seed in range(3)]
    spans = [
        " ".join(plain[0]),
        plain[1].translate(leet),
        "".join(letter * rng.randint(1, 3) for letter in plain[2]),
    ]
    decoded = (
        deobfuscation._deobfuscate_spans(
            PackedWords.of(pa.array(spans)), characters, NoisyChannel()
        )
        .strings()
        .to_pylist()
    )
    for span, actual in zip(spans, decoded, strict=True):
        words = PackedWords.of(pa.array([span]))
        best_paths = {0: (0.0, "")}
        arcs = list(zip(*deobfuscation._candidate_arcs(words, NoisyChannel())))
        for position, literal in enumerate(words.points):
            paths = []
            for candidate, cost in [
                (literal, 0.0),
                *(arc[1:] for arc in arcs if arc[0] == position),
            ]:
                history = np.array(list(best_paths))
                point = np.full(
                    len(best_paths),
                    WORD_BOUNDARY if candidate == ord(" ") else candidate,
                )
                log_probs = (
                    characters.log_probability(history, point)
                    if candidate >= 0
                    else 0 * history
                )
                next_states, emitted = (
                    (characters.advance(history, point), chr(candidate))
                    if candidate >= 0
                    else (history, "")
                )
                for state, log_prob, (score, text) in zip(
                    next_states, log_probs, best_paths.values()
                ):
                    paths.append((state, (score + cost + log_prob, text + emitted)))
            best_paths = dict(sorted(paths))
        assert len(span) > 200 and actual == max(best_paths.values())[1][:-1]


def test_wider_gap_splits_letter_spaced_words():
    spans, lengths = deobfuscation._split_spans(
        pa.array(["s o  b a d", "", " s  o\n\n\tb  a  d\n", "é s o b a d"])
    )
    assert spans.to_pylist() == [
        "s o",
        "b a d",
        "s o",
        "b a d",
        "é s o b a d",
    ] and lengths.tolist() == [2, 0, 2, 1]


def test_recall_is_robust_to_letter_spacing(sample):
    train_df, test_df, characters = sample
    toxic_df = test_df.where("toxic = 1")
    model = fit_toxicity(train_df, characters)
    spaced_df = toxic_df.withColumn("text", F.regexp_replace("text", "(?s)(.)", "$1 "))
    n_plain, n_spaced = (
        df.where(toxicity_score("text", model) >= TOXICITY_THRESHOLD).count()
        for df in (toxic_df, spaced_df)
    )
    assert n_spaced >= 0.95 * n_plain > 0.8 * toxic_df.count(), (n_plain, n_spaced)


def test_insult_score_is_robust_to_obfuscation_and_position(spark, model):
    long_text = make_clean_text(1000, 50_000)
    texts = [
        "idiot moron",
        "1d10t m o r o n",
        "IDIOOOT m.0.r.0.n",
        f"{long_text} idiot moron",
        long_text,
        "x1" * 20_000,
    ]
    plain, *obfuscated, clean, long_token = apply(
        spark, texts, toxicity_score("text", model)
    )
    assert plain > 0.9 and obfuscated == pytest.approx([plain] * 3, abs=0.02)
    assert clean < 0.1 and long_token < 0.1


def test_drop_toxic_preserves_edge_case_rows_duplicates_and_columns(spark, model):
    docs = with_conflicting_columns(
        make_docs(spark, [*EDGE_CASE_TEXTS, "stupid loser"]), "score"
    )
    filtered_df = drop_toxic(docs.union(docs), model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        2 * list(range(len(EDGE_CASE_TEXTS)))
    )


def test_weights_fit_on_small_sample_separate_classes(spark, labelled, characters):
    sampled_model = fit_toxicity(
        labelled, characters, training=TrainingSettings(max_examples=30)
    )
    toxic, clean = apply(
        spark,
        [make_toxic_text(999, 60), make_clean_text(999, 60)],
        toxicity_score("text", sampled_model),
    )
    assert clean < 0.1 < 0.7 < toxic


@pytest.mark.parametrize("rows", ["false", "toxic = 0", "toxic = 1"])
def test_empty_or_single_class_training_set_flags_nothing(
    spark, labelled, characters, rows
):
    model = fit_toxicity(labelled.where(rows), characters)
    assert all(
        0 < score <= 0.5
        for score in apply(spark, ["idiot", None], toxicity_score("text", model))
    )


def test_default_model_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    flag_rates = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01


def test_false_positive_rate_stays_low_when_long_toxic_text_has_many_duplicates(
    spark, sample
):
    longest_text = (
        sample[0]
        .where("toxic = 1")
        .orderBy(F.length("text").desc(), "doc_id")
        .first()
        .text
    )
    false_positive_rate, _ = compute_flag_rates(spark, sample, [longest_text] * 300)
    assert false_positive_rate < 0.01


@pytest.mark.parametrize("exact", [True, False])
def test_recall_stays_high_when_one_toxic_text_is_a_third_of_training_rows(
    spark, sample, exact
):
    words = sample[0].union(sample[1]).where("doc_id = 466").first().text.split()
    insertions = [
        (i % len(words), [] if exact else [str(i)])
        for i in range(sample[0].count() // 2)
    ]
    fpr, recall = compute_flag_rates(
        spark,
        sample,
        [" ".join(words[:pos] + extra + words[pos:]) for pos, extra in insertions],
    )
    assert recall > 0.85 and fpr < 0.01


def test_duplicates_count_once_per_label_and_distinct_texts_are_preserved(spark):
    long_text = make_clean_text(1, 20_000)
    other_text = make_clean_text(2, 60)
    rows = [
        (long_text, 0),
        (f"{long_text} idiot", 1),
        (f"{long_text} moron", 1),
        (other_text, 1),
    ]
    weighted_df = toxicity._weight_near_duplicates(
        spark.createDataFrame(rows + rows[:2] * 5, "text string, toxic int")
    )
    assert sorted(weighted_df.collect()) == sorted(
        (*row, weight) for row, weight in zip(rows, [1, 0.5, 0.5, 1])
    )


def test_fit_uses_every_toxic_feature_in_a_text(spark, labelled, characters):
    rare_words = [
        f"zq{''.join(letters)}" for letters in product("bcfgjk", "pvxyz", "aeiou")
    ]
    rows = [
        (" ".join([make_clean_text(i, 300), *rare_words]), 1) for i in range(2000, 2020)
    ]
    extra_df = spark.createDataFrame(rows, "text string, toxic int")
    fitted = fit_toxicity(
        labelled.select("text", "toxic").union(extra_df),
        characters,
        training=TrainingSettings(lasso=0),
    )
    baseline, *scores = apply(spark, ["", *rare_words], toxicity_score("text", fitted))
    assert min(scores) > baseline
