"""Tests for the standard queries (SQL parity, empty tables, physical plans) and the end-to-end pipeline."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelfit.llm import queries, queries_sql
from panelfit.llm.chat import format_conversations, text_parts
from panelfit.llm.curriculum import build_training_order
from panelfit.llm.merkle import merkle_tree
from panelfit.llm.text import word_count
from panelfit.session import checkpoint
from panelfit.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import with_conflicting_columns

QUERIES = [
    queries.language_model_scores,
    queries.nearest_neighbours,
    queries.near_duplicates,
    queries.url_verdicts,
    queries.token_round_trips,
    queries.archived_pages,
    queries.source_mix,
    queries.toxicity_scores,
    queries.repeated_passages,
    corpus_pipeline.run,
]


def test_url_rules_match_sql(spark, corpus):
    verdicts = queries.url_verdicts(spark, corpus).withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_matches_sql(
        verdicts.drop("template", "purity"), queries_sql.LONGEST_URL_RULES, corpus
    )


def test_archived_pages_match_sql(spark, corpus):
    assert_matches_sql(
        queries.archived_pages(spark, corpus),
        queries_sql.RESPONSES_AND_REVISITS,
        corpus,
    )


def test_repeated_passages_match_sql(spark, corpus):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus),
        queries_sql.WORDS_OUTSIDE_REPEATS,
        corpus,
    )


def test_source_mix_matches_sql_and_approximates_targets(spark, corpus):
    mix = queries.source_mix(spark, corpus).toArrow()
    assert_matches_sql(
        mix.select(["doc_id", "size", "source_size", "target"]),
        queries_sql.SOURCE_TARGETS,
        corpus,
    )
    for _, group in mix.to_pandas().groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2
        assert (group.taken <= 2 * group["size"]).all()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_merkle_and_chat_plans_have_one_shuffle_in_total_and_no_python_udfs(
    spark, data_dir, capsys
):
    read_table(spark, data_dir, "documents").select(
        merkle_tree(F.col("text"))
    ).explain()
    format_conversations(
        read_table(spark, data_dir, "conversations").withColumn(
            "parts", text_parts("text")
        )
    ).explain()
    plans = capsys.readouterr().out
    assert (
        plans.count("Exchange") == 1 and "Python" not in plans and "Arrow" not in plans
    )


def test_every_pipeline_stage_takes_effect(spark, odd_corpus):
    docs = with_conflicting_columns(
        read_table(spark, odd_corpus, "documents"),
        "size",
        "document",
        "position",
        "score",
    )
    docs, id_counts = docs.union(docs.where("doc_id = 2")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, odd_corpus))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())
        if name == "source_mix":
            columns = [
                *(column for column in columns if column != "position"),
                "position",
                "epoch",
            ]
        assert docs.columns == columns or name == "tokens"

    assert set(range(162)) - set(id_counts["toxicity"]) == set(range(0, 150, 5))
    # Deduplication drops a duplicate row, a near-duplicate, two exact duplicates and two extra texts with no words.
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [2, 151, 152, 153, 155, 156]
    )
    assert set(id_counts["source_mix"]) <= set(id_counts["near_duplicates"]) and set(
        id_counts["source_mix"].values()
    ) == {1, 2}
    assert id_counts["tokens"] == id_counts["source_mix"]
    assert_same_rows(corpus_pipeline.run(spark, odd_corpus).collect(), docs.collect())


def test_sorting_output_restores_training_order(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    expected = build_training_order(
        queries.plan_source_mix(docs.withColumn("size", word_count("text")))
    )
    shuffled = checkpoint(
        corpus_pipeline.mix_sources(spark, docs, odd_corpus).repartition(3)
    )
    encoded = corpus_pipeline.encode_tokens(spark, shuffled, odd_corpus).orderBy(
        "position", "doc_id", "epoch"
    )
    assert (
        encoded.select("doc_id", "epoch").collect()
        == expected.select("doc_id", "epoch").collect()
    )
