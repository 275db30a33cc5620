"""Reconcile a study's manifest assignments with its input, result and chain files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import union_all
from panelfit.functions.paths import (
    INPUT_SUFFIX,
    RESULT_SUFFIX,
    extract_chain_number,
    folder_of,
    strip_chain_suffix,
    extract_file_stem,
    strip_suffix,
)
from panelfit.operators.skew import lookup_join
from panelfit.session import checkpoint
from panelfit.settings import SamplingConfig

# Manifest lines of up to this many bytes are stray characters, not paths.
MAX_STRAY_BYTES = 2


def parse_assignments(manifest_lines: DataFrame) -> DataFrame:
    """Return ``manifest``, ``line_no`` and ``path`` for manifest lines that name an input. Lines are not trimmed."""
    return manifest_lines.where(
        F.octet_length("line") > MAX_STRAY_BYTES
    ).withColumnRenamed("line", "path")


def enrich_assignments(assignments: DataFrame, inputs: DataFrame) -> DataFrame:
    """Add each assignment's path components, whether its input exists in ``inputs``, and how often it is listed."""
    assignments = checkpoint(assignments)
    path_stats = (
        assignments.groupBy("path")
        .agg(F.count("*").alias("times_listed"))
        .join(inputs.select("path", F.lit(True).alias("found")), "path", "left")
    )
    enriched = lookup_join(
        assignments, checkpoint(path_stats), ["path"], ["manifest", "line_no"]
    )
    return enriched.select(
        "manifest",
        "line_no",
        "path",
        folder_of("path").alias("folder"),
        extract_file_stem("path").alias("stem"),
        F.concat(
            folder_of("path"),
            F.lit("/"),
            extract_file_stem("path"),
            F.lit(RESULT_SUFFIX),
        ).alias("result_path"),
        F.isnotnull("found").alias("has_input"),
        "times_listed",
    )


def file_sizes(lines: DataFrame) -> DataFrame:
    """Compute each file's ``size`` in bytes from its lines, matching what a file listing would report per ``path``."""
    return lines.groupBy("path").agg(
        F.sum(F.octet_length("line").cast("bigint") + 1).alias("size")
    )


def build_study_inventory(
    inputs: DataFrame,
    results: DataFrame,
    chain_files: DataFrame,
    assignments: DataFrame,
    n_chains: int = SamplingConfig.chains,
) -> DataFrame:
    """Combine the input, result and chain file listings and the assignments into one row per group with any file."""
    path = F.col("path")
    chain_group = F.when(
        extract_chain_number(path, n_chains).isNotNull(), strip_chain_suffix(path)
    )
    sources = [
        inputs.select(
            strip_suffix(path, INPUT_SUFFIX).alias("group_name"),
            F.lit(True).alias("input"),
        ),
        results.select(strip_suffix(path, RESULT_SUFFIX).alias("group_name"), "size"),
        chain_files.select(chain_group.alias("group_name"), F.lit(True).alias("chain")),
        assignments.select(
            strip_suffix(path, INPUT_SUFFIX).alias("group_name"),
            F.lit(True).alias("listed"),
        ),
    ]
    return (
        union_all(sources)
        .where(F.isnotnull("group_name"))
        .groupBy("group_name")
        .agg(
            folder_of("group_name").alias("thg_category"),
            (F.count("input") > 0).alias("has_input"),
            (F.count("size") > 0).alias("has_result"),
            F.count("chain").cast("int").alias("n_chain_files"),
            F.max("size").alias("result_bytes"),
            (F.count("listed") > 0).alias("assigned"),
        )
        .where("has_input OR has_result OR n_chain_files > 0")
    )
