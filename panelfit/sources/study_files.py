"""Readers that load each type of study file in the form the operators expect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.functions.paths import INPUT_SUFFIX, RESULT_SUFFIX, extract_chain_number
from panelfit.operators.chains import ChainFiles
from panelfit.operators.draws import DrawFiles
from panelfit.operators.inventory import parse_assignments
from panelfit.operators.model_inputs import FIELDS
from panelfit.operators.skew import semi_join
from panelfit.session import new_temp_path
from panelfit.settings import SamplingConfig
from panelfit.sources.folders import Folder
from panelfit.sources.rdump import parse_inputs, read_inputs
from panelfit.sources.text_files import list_files, read_chunks, read_lines, write_files


@dataclass(frozen=True)
class InputFiles:
    """Raw, unparsed model input files.

    ``files`` has the ``path`` and ``size`` of files under ``location`` or, if no location is set, the ``path`` and
    ``content`` of archived files.
    """

    files: DataFrame
    location: str | Folder | None = None

    def only(self, paths: DataFrame) -> InputFiles:
        return replace(self, files=semi_join(self.files, paths.select("path")))

    def slices(self, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
        return (
            read_inputs(self.files, self.location, fields)
            if self.location
            else parse_inputs(self.files, fields)
        )

    def digests(self) -> DataFrame:
        """Return each file's ``path`` and a content hash, ``digest``, for change detection."""
        if not self.location:
            return self.files.select("path", F.xxhash64("content").alias("digest"))
        chunks = read_chunks(self.files, self.location, ",")
        return chunks.groupBy("path").agg(
            F.bit_xor(F.xxhash64("chunk", "text")).alias("digest")
        )

    def folder(self) -> str:
        """Return the inputs' folder. Archived inputs are first restored, unchanged, to shared temporary storage."""
        if self.location:
            return Folder.of(self.location).uri
        location = new_temp_path(self.files.sparkSession, "inputs")
        write_files(
            self.files.selectExpr("path", "content AS text", "NULL AS segment"),
            location,
            [],
        )
        return location


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    return files.where(F.col("path").endswith(suffix))


def read_assignments(spark: SparkSession, location: str) -> DataFrame:
    """Read ``manifest``, ``line_no`` and ``path`` from a single manifest file or a folder of manifests."""
    size = Folder(location).entry().size
    if size is None:
        files = list_files(spark, location)
    else:
        location, _, name = Folder(location).uri.rpartition("/")
        files = spark.createDataFrame([(name, size)], "path string, size bigint")
    return parse_assignments(
        read_lines(files, f"{location}/").withColumnRenamed("path", "manifest")
    )


def read_input_files(
    spark: SparkSession, location: str, suffix: str = INPUT_SUFFIX
) -> DataFrame:
    """Read all input files under a folder into slices."""
    return read_inputs(filter_by_suffix(list_files(spark, location), suffix), location)


def read_result_files(
    spark: SparkSession, location: str, suffix: str = RESULT_SUFFIX
) -> DrawFiles:
    """Read all result files under a folder. Store raw chains elsewhere, since ``x_7.csv`` could be either."""
    return DrawFiles(
        read_lines(filter_by_suffix(list_files(spark, location), suffix), location)
    )


def read_chain_files(
    spark: SparkSession, location: str, num_chains: int = SamplingConfig.chains
) -> ChainFiles:
    files = list_files(spark, location).where(
        extract_chain_number("path", num_chains).isNotNull()
    )
    return ChainFiles(read_lines(files, location), num_chains)
