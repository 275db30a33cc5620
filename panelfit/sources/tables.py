"""Readers for the source tables in a data folder, each stored as a Parquet file or folder.

Besides the sales database, the folder can hold the text files of an earlier study, archived as tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelfit.operators.categories import Renames, collect_rename_rules
from panelfit.operators.chains import ChainFiles
from panelfit.operators.draws import DrawFiles
from panelfit.operators.model_inputs import FIELDS
from panelfit.operators.panel import SalesTables
from panelfit.settings import SamplingConfig
from panelfit.sources.study_files import InputFiles


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_sales(spark: SparkSession, data_dir: str) -> SalesTables:
    """Read ``obs_table``, ``upc_table`` and ``brand_table``, and validate their required columns."""
    return SalesTables(
        *(
            read_table(spark, data_dir, name)
            for name in ("obs_table", "upc_table", "brand_table")
        )
    )


def read_renames(spark: SparkSession, data_dir: str) -> Renames:
    return collect_rename_rules(read_table(spark, data_dir, "regroup_rules"))


def read_archived_input_files(spark: SparkSession, data_dir: str) -> InputFiles:
    """Read the ``input_files`` table, which has one row per input file: ``path`` and ``content``."""
    return InputFiles(read_table(spark, data_dir, "input_files"))


def read_archived_inputs(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    return read_archived_input_files(spark, data_dir).slices(fields)


def read_archived_results(spark: SparkSession, data_dir: str) -> DrawFiles:
    """Read the ``draw_lines`` table, which has one row per line of each result file."""
    return DrawFiles(read_table(spark, data_dir, "draw_lines"))


def read_archived_chains(
    spark: SparkSession, data_dir: str, num_chains: int = SamplingConfig.chains
) -> ChainFiles:
    """Read the ``chain_lines`` table, which has one row per line of each raw chain file."""
    return ChainFiles(read_table(spark, data_dir, "chain_lines"), num_chains)
