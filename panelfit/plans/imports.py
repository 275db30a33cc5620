"""Ingest a study's text files into tables and validate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.functions.paths import INPUT_SUFFIX, RESULT_SUFFIX
from panelfit.operators.draws import unpivot_draws
from panelfit.operators.input_checks import validate_inputs
from panelfit.operators.model_inputs import explode_input_observations
from panelfit.plans.reports import report_findings
from panelfit.session import checkpoint
from panelfit.sources.stored_tables import StoredTable
from panelfit.sources.study_files import read_input_files, read_result_files


def import_inputs(
    spark: SparkSession, location: str, report_location: str, suffix: str = INPUT_SUFFIX
) -> DataFrame:
    """Read the observations from all input files under ``location``. Files with none are reported in ``empty_inputs``."""
    slices = checkpoint(read_input_files(spark, location, suffix))
    slice_counts = slices.groupBy("path").agg(
        F.count_if(F.array_size("upc_id") > 0).alias("n_filled")
    )
    report_findings(
        slice_counts.where(F.col("n_filled") == 0).select("path"),
        f"{report_location}/empty_inputs",
        "inputs have no observations",
    )
    return explode_input_observations(slices)


def import_results(
    spark: SparkSession, location: str, table: str, suffix: str = RESULT_SUFFIX
) -> DataFrame:
    """Load all result files under ``location`` into a long-format draws table partitioned by category, and return it."""
    draws = unpivot_draws(read_result_files(spark, location, suffix))
    return StoredTable(spark, table, by_category=True).replace(draws).read()


def quarantine_inputs(slices: DataFrame, report_location: str) -> DataFrame:
    """Return the validation result for every input. Invalid inputs are reported in ``faulty_inputs``."""
    validation_results = checkpoint(validate_inputs(slices))
    report_findings(
        validation_results.where(F.col("verdict") != "ok"),
        f"{report_location}/faulty_inputs",
        "inputs are faulty",
    )
    return validation_results
