"""Resume interrupted fits across multiple study folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.functions.paths import (
    RESULT_SUFFIX,
    STUDY_SEPARATOR,
    folder_of,
    to_full_path,
    strip_chain_suffix,
    to_result_path,
    extract_study,
    extract_study_prefix,
    strip_study_prefix,
)
from panelfit.models.base import Model
from panelfit.operators.skew import lookup_join
from panelfit.plans.fit import assigned_paths, resume_paths
from panelfit.plans.outdated import outdated_in_studies
from panelfit.plans.reports import report_findings
from panelfit.plans.summarize import summarize_files, write_summaries
from panelfit.session import checkpoint
from panelfit.settings import SamplingConfig
from panelfit.sources.folders import MultiStudyFolder
from panelfit.sources.study_files import filter_by_suffix
from panelfit.sources.text_files import list_study_files

_ORIGINS = {"fit": "fitted", "combine": "combined"}


def complete_studies(
    spark: SparkSession,
    manifests: str,
    output: str,
    model: Model,
    sampling: SamplingConfig,
    studies: Sequence[str] = (),
) -> DataFrame:
    """Complete the fits listed by full path in the manifests, and summarize all results of every study involved.

    Each path is handled as in ``resume_fitting``, using the inputs, results and chain files of its own study, and
    all studies are fitted in parallel. A path's study is the longest entry in ``studies`` that contains it, falling
    back to the path without its category and file name.

    Under ``output``, writes the run log ``util/chain_runs``, the reports ``util/unfitted`` and ``rejected``, and each
    study's brand and product files in ``summaries/<study location>``. Returns the rows of ``summarize_results`` with
    their ``study`` and an ``origin`` that indicates whether this run ``fitted``, ``combined`` or ``kept`` the result.
    """
    folder, studies = MultiStudyFolder(output), [study.rstrip("/") for study in studies]
    paths = assigned_paths(spark, manifests, studies=studies)
    resumed = checkpoint(resume_paths(paths, folder, folder, model, sampling))
    explicit_prefixes = spark.createDataFrame(
        [(study + STUDY_SEPARATOR,) for study in studies], "prefix string"
    )
    prefixes = (
        resumed.where(F.col("action") != "no_input")
        .select(extract_study_prefix("path").alias("prefix"))
        .union(explicit_prefixes)
    )
    prefixes = checkpoint(prefixes.where(F.col("prefix") != "").distinct())

    is_summary = folder.qualified(to_full_path("path")).startswith(
        f"{folder.uri}/summaries/"
    )
    files = _exclude_chain_files(list_study_files(prefixes, folder).where(~is_summary))
    summary = summarize_files(files, folder, outdated_in_studies(prefixes, folder))
    location_columns = {
        "study": extract_study("path"),
        "subfolder": F.concat(
            F.regexp_replace(extract_study("path"), r"^(\w+:)?/+", ""), F.lit("/")
        ),
        "thg_category": folder_of(strip_study_prefix("path")),
    }
    summary_rows = checkpoint(summary.rows.withColumns(location_columns))
    categories = (
        filter_by_suffix(files, RESULT_SUFFIX)
        .withColumns(location_columns)
        .select("subfolder", "thg_category")
        .distinct()
    )
    write_summaries(summary_rows, categories, f"{output}/summaries")
    report_findings(
        summary.rejected.withColumn("path", to_full_path("path")),
        f"{output}/rejected",
        "results were rejected",
    )

    origins = resumed.where(F.col("action").isin(*_ORIGINS)).select(
        to_result_path(F.col("path")), "action"
    )
    origins = origins.toDF("path", "origin").replace(_ORIGINS, subset="origin")
    summary_rows = lookup_join(summary_rows, origins, ["path"], ["pos"], "left").fillna(
        {"origin": "kept"}
    )
    output_columns = [
        "level",
        "entity_id",
        "param",
        "thg_category",
        "origin",
        "low",
        "mean",
        "high",
    ]
    return summary_rows.select(
        "study", strip_study_prefix("path").alias("path"), *output_columns
    )


def _exclude_chain_files(files: DataFrame) -> DataFrame:
    """Filter out raw chain files.

    A brand name can end in what looks like a chain suffix, so ``x_7.csv`` is a result if and only if ``x_7.R`` exists.
    """
    result_paths = files.select(
        to_result_path(F.col("path")).alias("path"), F.lit(True).alias("has_input")
    ).dropna()
    flagged_files = files.join(result_paths, "path", "left")
    return checkpoint(
        flagged_files.where(
            F.col("has_input") | (strip_chain_suffix("path") == F.col("path"))
        ).drop("has_input")
    )
