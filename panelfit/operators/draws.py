"""Parse sampler output: CSV files that each have their own header and column count.

A file's header is its first line starting with ``lp__``. Draw lines are the non-empty lines that start with
neither ``#`` nor ``l``; duplicate lines are kept. A line starting with ``# Elapsed`` marks the file as complete.
Fields map to the header by position: absent fields are null, extra fields are ignored, and a duplicate name
resolves to its first column. A field that is not a finite number is treated as missing and parsed as null.

Spark's CSV reader would apply one header to all files, so they are processed as rows of
``path, line_no, line``. Lines are joined to their header in blocks of 64, or individually if they are very wide,
rather than per file. This spreads a long or wide file over many tasks.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.numbers import parse_number
from panelfit.functions.parameters import base_name, element_index
from panelfit.functions.paths import folder_of
from panelfit.operators.quantiles import compute_intervals
from panelfit.operators.skew import HeavyGroups, lookup_join, running_totals
from panelfit.session import CHUNK_BYTES, checkpoint, get_task_count

NamePredicate = Callable[[Column], Column]

# Prefixes that identify the line types in sampler output.
HEADER_PREFIX = "lp__"
FOOTER_PREFIX = "# Elapsed"
NON_DRAW_PREFIXES = ("#", "l")

_BLOCK_KEYS = ["path", "block"]
_NARROW_LINE_BYTES = 200
_NARROW_LINE_FIELDS = 16


def is_draw_line(line: Column) -> Column:
    return ~F.left(line, F.lit(1)).isin("", *NON_DRAW_PREFIXES)


def count_fields(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


class OutputFiles(ABC):
    """Interface for summarizing sampler output. ``files`` has each file's ``path``, ``header`` and ``n_draws``."""

    files: DataFrame

    def columns(self, name_filter: NamePredicate | None = None) -> DataFrame:
        """Return one row per file and distinct header name: ``path``, ``name`` and the 1-based ``pos``."""
        names = self.files.select(
            "path", F.posexplode(F.split("header", ",")).alias("index", "name")
        )
        if name_filter is not None:
            names = names.where(name_filter(F.col("name")))
        return names.groupBy("path", "name").agg((F.min("index") + 1).alias("pos"))

    @abstractmethod
    def column_intervals(self, columns: DataFrame) -> DataFrame:
        """Return ``compute_intervals`` results by ``path`` and ``pos``, for at least the ``columns`` that have a value."""


class DrawFiles(OutputFiles):
    """A set of sampler output files. One scan collects their metadata; each read of values costs another scan."""

    def __init__(self, lines: DataFrame) -> None:
        self.lines = lines.select("path", "line_no", "line")

    @cached_property
    def _blocks(self) -> DataFrame:
        """One row per 64-line block of a file, with a bitmask of its draw lines."""
        line = F.col("line")
        line_metadata = self.lines.select(
            "path",
            _line_block_id().alias("block"),
            F.when(is_draw_line(line), F.expr("shiftleft(1L, line_no & 63)"))
            .otherwise(0)
            .alias("bit"),
            F.when(line.startswith(HEADER_PREFIX), F.struct("line_no", "line")).alias(
                "header"
            ),
            line.startswith(FOOTER_PREFIX).alias("closed"),
            _line_salt(self.lines).alias("lane"),
        )
        block_metadata = line_metadata.groupBy(*_BLOCK_KEYS).agg(
            F.bit_or("bit").alias("bits"),
            F.min("header").alias("header"),
            F.max("closed").alias("closed"),
            F.max("lane").alias("last_lane"),
        )
        return checkpoint(block_metadata.withColumn("n_draws", F.bit_count("bits")))

    @cached_property
    def heavy(self) -> HeavyGroups:
        """The skewed files, which have too many draws per parameter for a single task."""
        return HeavyGroups.find(self._blocks, "path", F.col("n_draws"))

    @cached_property
    def files(self) -> DataFrame:
        """One row per file: ``path``, ``header`` (null if missing), ``closed`` and ``n_draws``."""
        return self._blocks.groupBy("path").agg(
            F.min("header")["line"].alias("header"),
            F.max("closed").alias("closed"),
            F.sum("n_draws").alias("n_draws"),
        )

    def column_intervals(self, columns: DataFrame) -> DataFrame:
        return compute_intervals(
            self.read(columns.select("path", "pos"), {"value": "pos"}),
            ["pos", "path"],
            heavy=self.heavy,
        )

    def positions(self, names: Mapping[str, str]) -> DataFrame:
        """Return one row per file with a header. Each ``column: name`` entry adds the name's position, or null."""
        header = F.split("header", ",")
        position_columns = [
            F.nullif(F.array_position(header, name), F.lit(0)).cast("int").alias(alias)
            for alias, name in names.items()
        ]
        return self.files.where(F.isnotnull("header")).select("path", *position_columns)

    def draw_lines(
        self, per_file: DataFrame, numbered: bool = False, n_fields: int | None = None
    ) -> DataFrame:
        """Join ``per_file`` to the draw lines of its files, adding a 1-based ``draw`` number if ``numbered``.

        Columns beyond ``n_fields`` are pruned before the lines are shuffled.
        """
        n_partitions = get_task_count(self.lines.sparkSession)
        join_keys = _BLOCK_KEYS
        blocks = self._blocks.where(F.col("n_draws") > 0).select(
            *_BLOCK_KEYS, "bits", "last_lane"
        )
        has_wide_lines = (
            n_fields or math.inf
        ) > _NARROW_LINE_FIELDS and not blocks.where("last_lane > 0").isEmpty()
        if numbered:
            blocks = running_totals(
                blocks,
                ["path"],
                ["block"],
                {"through": F.bit_count("bits")},
                self.heavy,
            )
        if self.heavy:
            blocks = lookup_join(
                blocks, per_file, ["path"], ["block"], heavy=self.heavy
            )
        else:
            blocks = blocks.join(per_file, "path")
        lines = self.lines.where(is_draw_line(F.col("line"))).withColumn(
            "block", _line_block_id()
        )
        if n_fields:
            lines = lines.withColumn("line", F.substring_index("line", ",", n_fields))
        if has_wide_lines:
            blocks = blocks.repartition(n_partitions, *_BLOCK_KEYS).withColumn(
                "lane", F.explode(F.sequence(F.lit(0), "last_lane"))
            )
            lines = lines.withColumn("lane", _line_salt(lines))
            join_keys = [*_BLOCK_KEYS, "lane"]
        lines = lines.repartition(n_partitions, *join_keys).join(
            blocks.hint("merge"), join_keys
        )
        if numbered:
            remaining_in_block = F.bit_count(
                F.expr("shiftrightunsigned(bits, line_no & 63)")
            )
            lines = lines.withColumn(
                "draw", (F.col("through") - remaining_in_block + 1).cast("int")
            )
        return lines.drop("block", "lane", "last_lane", "bits", "through")

    def read(
        self, layout: DataFrame, values: Mapping[str, str], numbered: bool = False
    ) -> DataFrame:
        """Return one row for each combination of a ``layout`` row and a draw line of its file.

        ``values`` maps each output column to the ``layout`` column that holds its header position.
        """
        entry = F.struct(*[name for name in layout.columns if name != "path"])
        max_position = F.max(F.greatest(F.lit(0), *values.values())).alias(
            "last_needed"
        )
        # A file's layout has at most one entry per header name, so it is about the size of one of its lines.
        per_file = checkpoint(
            layout.groupBy("path").agg(
                F.collect_list(entry).alias("layout"), max_position
            )
        )
        lines = self.draw_lines(
            per_file, numbered, n_fields=per_file.agg(F.max("last_needed")).first()[0]
        )
        id_columns = ["path", "line_no", *(["draw"] if numbered else [])]
        return (
            lines.select(
                *id_columns,
                "layout",
                F.split("line", ",", F.col("last_needed") + 1).alias("fields"),
            )
            .select(*id_columns, "fields", F.inline("layout"))
            .withColumns(
                {
                    name: parse_number(F.get("fields", F.col(pos) - 1))
                    for name, pos in values.items()
                }
            )
            .drop("fields")
        )


def unpivot_draws(results: DrawFiles) -> DataFrame:
    """Unpivot result files to one row per value, with its draw number, category, and parameter base name and index."""
    layout = results.columns().withColumns(
        {
            "thg_category": folder_of("path"),
            "param": base_name("name"),
            "idx": element_index("name"),
        }
    )
    values = results.read(layout, {"value": "pos"}, numbered=True)
    return values.select(
        "path", "draw", "name", "thg_category", "pos", "param", "idx", "value"
    )


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition lines evenly, colocating adjacent lines so that partial aggregation stays effective."""
    return lines.repartition(
        get_task_count(lines.sparkSession), "path", _line_block_id(), _line_salt(lines)
    )


def _line_block_id() -> Column:
    return F.shiftright("line_no", 6)


def _line_salt(lines: DataFrame) -> Column:
    """Return the salt (``lane``) of a line: its offset within the block if it is wide, otherwise 0."""
    is_wide = F.octet_length("line") > max(
        _NARROW_LINE_BYTES, CHUNK_BYTES.of(lines.sparkSession) // 512
    )
    return F.when(is_wide, F.col("line_no").bitwiseAND(63)).otherwise(0)
