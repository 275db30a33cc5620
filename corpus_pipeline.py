"""Build a tokenized training mix from raw documents: filter toxic text, deduplicate, mix sources and tokenize.

Run it as ``python corpus_pipeline.py DATA OUTPUT``. ``DATA`` contains ``documents.parquet`` and ``labels.parquet``, and
the ``TOKENIZER_DIR`` variable points to the directory of the rank file. Each stage is checkpointed to the session's
shared directory and read back by the next, so losing an executor only reruns a few tasks of one stage. Output files are
unordered: sort by ``position``, ``doc_id`` and ``epoch`` before training.

Every stage returns an empty table for empty input. All but the last pass extra columns through, whatever their names,
except that the mix stage overwrites ``position`` and ``epoch``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.functions.columns import named
from panelfit.llm import queries
from panelfit.llm.curriculum import build_training_order
from panelfit.llm.simhash import drop_near_duplicates
from panelfit.llm.text import word_count
from panelfit.llm.toxicity import drop_toxic
from panelfit.session import build_session, new_temp_path, repartition_if_needed
from panelfit.sources.tables import read_table

ORDER_COLUMNS = ("position", "epoch")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, scoring the full text of each with a model trained on the labelled corpus.

    Null and empty texts are kept, duplicate rows get the same result, and a score equal to the threshold is rejected.
    """
    return drop_toxic(
        repartition_if_needed(docs, "doc_id"),
        queries.train_toxicity_model(spark, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null and empty texts form one cluster. Null ids sort last, ties are broken by a hash of the text, and duplicate rows
    are reduced to one.
    """
    return drop_near_duplicates(
        repartition_if_needed(docs, "doc_id"),
        queries.SHINGLE_WORDS,
        queries.MAX_BIT_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix, adding ``position`` and ``epoch``.

    A null text counts as zero words, a null source is treated as its own source, and duplicate rows are separate
    documents. Ties in position are broken by id and then by epoch.
    """
    document = F.struct(
        *(named(name) for name in docs.columns if name.lower() not in ORDER_COLUMNS)
    ).alias("document")
    sized_docs = docs.select(
        "doc_id", "source", word_count("text").alias("size"), document
    )
    return build_training_order(queries.plan_source_mix(sized_docs)).select(
        "document.*", *ORDER_COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids, hashes of the ids and the decoded text, and its order columns.

    A null text has no tokens, and duplicate rows are each encoded. Unmixed documents have no order columns.
    """
    order_columns = [name for name in ORDER_COLUMNS if name in docs.columns]
    token_columns = ["n_tokens", "ids_sha256", "decoded_sha256", "token_ids"]
    return queries.tokenize(docs).select(
        "doc_id", "source", *order_columns, *token_columns
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    staging_dir = new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the source tables")
    parser.add_argument("output", help="new folder for the tokenized mix")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
