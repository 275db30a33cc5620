"""Validate raw chain files and combine each group's chains into one result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.paths import (
    RESULT_SUFFIX,
    extract_chain_number,
    strip_chain_suffix,
    add_suffix,
)
from panelfit.operators.draws import (
    DrawFiles,
    NamePredicate,
    count_fields,
    is_draw_line,
)
from panelfit.settings import SamplingConfig


class ChainFiles(DrawFiles):
    """The ``<group>_<chain>.csv`` files for chains 1..``chains``. Lines from other files are ignored."""

    def __init__(self, lines: DataFrame, chains: int = SamplingConfig.chains) -> None:
        super().__init__(lines.where(extract_chain_number("path", chains).isNotNull()))
        self.chains = chains

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add ``group_name`` and ``chain`` columns parsed from ``path``."""
        return df.withColumns(
            {
                "group_name": strip_chain_suffix("path"),
                "chain": extract_chain_number("path", self.chains),
            }
        )


def read_chain_draws(chains: ChainFiles, name_filter: NamePredicate) -> DataFrame:
    """Read raw chains, including unfinished ones, in long format: ``group_name, chain, draw, name, value``."""
    values = chains.read(
        chains.labelled(chains.columns(name_filter)), {"value": "pos"}, numbered=True
    )
    return values.select("group_name", "chain", "draw", "name", "value")


def validate_chain_groups(chains: ChainFiles) -> DataFrame:
    """Return one row per group with its ``header``, ``n_draws`` and any ``fault`` that prevents combining its chains.

    ``fault`` is null if every chain exists, is complete and has the same header.
    """
    failure_reason = (
        F.when(F.count("*") < chains.chains, "absent_chain")
        .when(F.count("header") < chains.chains, "no_header")
        .when(~F.bool_and("closed"), "unfinished_chain")
        .when(F.min("header") != F.max("header"), "headers_differ")
    )
    members = F.sort_array(F.collect_list(F.struct("chain", "path", "n_draws"))).alias(
        "members"
    )
    return (
        chains.labelled(chains.files)
        .groupBy("group_name")
        .agg(
            failure_reason.alias("fault"),
            F.min("header").alias("header"),
            F.sum("n_draws").alias("n_draws"),
            members,
        )
    )


def combine_chains(
    chains: ChainFiles, groups: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build result files from valid ``validate_chain_groups`` rows: ``path, line_no, chain, line`` and ``extra_columns``.

    The header is line 1 and has a null chain. The draw lines follow unchanged, in chain order.
    """
    result_path = add_suffix("group_name", RESULT_SUFFIX).alias("path")
    preceding_counts = F.slice(F.col("members")["n_draws"], 1, F.col("chain") - 1)
    lines_before = F.aggregate(
        preceding_counts, F.lit(1).cast("bigint"), lambda acc, x: acc + x
    ).alias("lines_before")
    members = groups.select(
        "group_name", *extra_columns, "members", F.inline("members")
    )
    draws = chains.draw_lines(
        members.select("path", "group_name", "chain", lines_before, *extra_columns),
        numbered=True,
    )
    line_no = (F.col("lines_before") + F.col("draw")).cast("int").alias("line_no")
    headers = groups.select(
        result_path,
        F.lit(1).alias("line_no"),
        F.col("header").alias("line"),
        *extra_columns,
    )
    return draws.select(
        result_path, line_no, "chain", "line", *extra_columns
    ).unionByName(headers, allowMissingColumns=True)


def chain_file_verdicts(chains: ChainFiles) -> DataFrame:
    """Return one row per expected chain of each group that has a chain file, with the first matching ``verdict``.

    In order: ``absent``, ``no_header``, ``unfinished``, ``other_header`` (differs from the group's first available
    header), ``ragged`` (some draw lines have a different field count than the header) or ``ok``.
    """
    width_counts = (
        chains.lines.where(is_draw_line(F.col("line")))
        .groupBy("path", count_fields(F.col("line")).alias("width"))
        .agg(F.count("*").alias("n_fitting"))
    )
    n_ragged = F.when(
        F.isnotnull("header"), F.col("n_draws") - _coalesce_zero(F.col("n_fitting"))
    )
    files = (
        chains.labelled(chains.files)
        .withColumn("width", count_fields(F.col("header")))
        .join(width_counts, ["path", "width"], "left")
        .withColumn(
            "file", F.struct("header", "closed", "n_draws", n_ragged.alias("n_ragged"))
        )
    )
    groups = files.groupBy("group_name").agg(
        F.map_from_entries(F.collect_list(F.struct("chain", "file"))).alias("files"),
        F.min_by("header", F.when(F.isnotnull("header"), F.col("chain"))).alias(
            "header"
        ),
    )
    file = F.try_element_at("files", F.col("chain"))
    status = (
        F.when(file.isNull(), "absent")
        .when(file["header"].isNull(), "no_header")
        .when(~file["closed"], "unfinished")
        .when(file["header"] != F.col("header"), "other_header")
        .when(file["n_ragged"] > 0, "ragged")
        .otherwise("ok")
    )
    counts = [
        _coalesce_zero(file[name]).alias(name) for name in ("n_draws", "n_ragged")
    ]
    expected_chains = groups.withColumn(
        "chain", F.explode(F.sequence(F.lit(1), F.lit(chains.chains)))
    )
    return expected_chains.select(
        "group_name", "chain", *counts, status.alias("verdict")
    )


def _coalesce_zero(count: Column) -> Column:
    return F.coalesce(count, F.lit(0))
