"""Combine each group's raw chain files into one result file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.operators.chains import ChainFiles, validate_chain_groups, combine_chains
from panelfit.operators.draws import count_fields
from panelfit.plans.reports import report_findings
from panelfit.session import checkpoint
from panelfit.settings import SamplingConfig
from panelfit.sources.csv_files import values_per_segment
from panelfit.sources.folders import Folder
from panelfit.sources.study_files import read_chain_files
from panelfit.sources.text_files import write_files


def combine_chain_files(
    spark: SparkSession,
    chain_location: str,
    location: str,
    chains: int = SamplingConfig.chains,
) -> DataFrame:
    """Write ``<group>.csv`` under ``location`` for each group whose chains all finished and share the same header.

    The other groups are reported in ``util/uncombined``. Returns the lines that were written.
    """
    chain_files = read_chain_files(spark, chain_location, chains)
    groups = checkpoint(validate_chain_groups(chain_files))
    lines = write_combined_results(
        chain_files, groups.where(F.isnull("fault")), location
    )
    report_findings(
        groups.select("group_name", "fault").dropna(),
        f"{location}/util/uncombined",
        "groups were not combined",
    )
    return lines


def write_combined_results(
    chains: ChainFiles, groups: DataFrame, location: str | Folder
) -> DataFrame:
    """Write and return the combined result lines for ``groups``, which must have passed ``validate_chain_groups``."""
    lines_per_segment = F.ceil(
        values_per_segment(groups.sparkSession) / count_fields(F.col("header"))
    )
    sized_groups = groups.withColumn(
        "segment_lines", F.when(F.col("n_draws") > lines_per_segment, lines_per_segment)
    )
    lines = combine_chains(chains, sized_groups, "segment_lines")
    segmented_lines = lines.withColumns(
        {
            "segment": F.expr("line_no div segment_lines"),
            "text": F.concat("line", F.lit("\n")),
        }
    )
    write_files(segmented_lines, location, ["line_no"])
    return lines.drop("segment_lines")
