"""Entry points of the form ``query(spark, data_dir)`` that run each corpus operator on full tables with default settings.

``data_dir`` must contain a ``<table>.parquet`` for each of ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm import bpe
from panelfit.llm.curriculum import assign_schedules, plan_curriculum
from panelfit.llm.deobfuscation import fit_character_model
from panelfit.llm.graph_search import build_graph_index, search_graph_index
from panelfit.llm.maxent import fit_language_model, score_texts
from panelfit.llm.repeats import remove_repeats
from panelfit.llm.simhash import near_duplicate_classes
from panelfit.llm.text import use_small_batches, word_count
from panelfit.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from panelfit.llm.url_filter import ALLOW, BLOCK, Rule, TemplateSettings, classify_urls
from panelfit.llm.warc import read_records, write_archive
from panelfit.operators.skew import broadcast_if_small
from panelfit.session import checkpoint, new_temp_path, repartition_if_needed
from panelfit.sources.tables import read_table

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
REPEAT_WINDOW_WORDS = 13
TOXICITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# With a third of the rule verdicts held out, a 0.5 threshold blocked more bad pages than 0.8, with no false positives.
URL_TEMPLATES = TemplateSettings(max_purity=0.5)
# Training starts with a uniform mix and shifts toward the preferred sources. The average weights are 5, 2 and 1.
SCHEDULES = ((1, 9), (1, 3), (1, 1))
BUDGET_SHARE, MAX_EPOCHS = 1.5, 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the corpus."""
    docs = _read_documents(spark, data_dir)
    model = fit_language_model(docs.where(~held_out(5)))
    return score_texts(docs, model).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_graph_index(
        checkpoint(build_graph_index(vectors)),
        vectors.where(F.col("vec_id") % 20 == 0),
        k=20,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster."""
    return near_duplicate_classes(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to templates learned from the rule verdicts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, URL_RULES, settings=URL_TEMPLATES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    return tokenize(_read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look up each URL in the capture index, and return metadata for the matching records."""
    pages = read_table(spark, data_dir, "pages")
    index = write_archive(pages, new_temp_path(spark, "archive"))
    return read_records(index.find_urls(pages), index).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training mix, ordered by first position."""
    doc_sizes = checkpoint(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    plan = plan_source_mix(doc_sizes).orderBy(
        F.get("positions", 0).asc_nulls_last(), "doc_id"
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third."""
    score = toxicity_score("text", train_toxicity_model(spark, data_dir))
    scored = _read_documents(spark, data_dir).select(
        "doc_id", held_out(3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    deduped = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        REPEAT_WINDOW_WORDS,
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``n_folds`` that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the character model on all documents and the toxicity classifier on the labelled training split."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out(3))
        .select("doc_id", "toxic")
    )
    return fit_toxicity(
        docs.join(broadcast_if_small(labels), "doc_id"), fit_character_model(docs)
    )


def plan_source_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan the default curriculum for documents with a ``size`` column."""
    return plan_curriculum(
        doc_sizes, assign_schedules(doc_sizes, SCHEDULES), BUDGET_SHARE, MAX_EPOCHS
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and digest columns. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    use_small_batches(docs.sparkSession)
    vocabulary = bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    tokens = F.col("token_ids")
    return docs.withColumn(
        "token_ids", bpe.encode_and_decode("text", vocabulary)
    ).withColumns(
        {
            "token_ids": tokens["ids"],
            "n_tokens": F.size(tokens["ids"]).cast("long"),
            "ids_sha256": F.sha2(tokens["packed"], 256),
            "decoded_sha256": F.sha2(tokens["decoded"], 256),
        }
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
