"""Read and write model inputs in R dump format, the data format used by compiled samplers.

Each field starts on a new line and has the form ``name <- 3`` or ``name <- c(1, 2)``; whitespace and line breaks
may follow the arrow or a comma. Unterminated vectors are ignored, and for duplicate field names the last
occurrence is used. See :mod:`panelfit.operators.model_inputs` for the slices that are read and written here.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from contextlib import suppress

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.columns import union_all
from panelfit.functions.numbers import parse_vector
from panelfit.operators.model_inputs import FIELDS, SCALAR_FIELDS, find_heavy_inputs
from panelfit.operators.skew import HeavyGroups, split_at_multiples
from panelfit.session import (
    CHUNK_BYTES,
    GROUP_ROWS,
    checkpoint,
    repartition_if_needed,
    get_task_count,
)
from panelfit.sources.folders import Folder
from panelfit.sources.text_files import read_chunks, write_files

_ASSIGNMENT_PATTERN = r"[\w.]+[ \t]*<-"
# Matches a name assigned a closed vector, or a bare value that starts neither a vector nor the next field.
_FIELD_PATTERN = (
    rf"^{_ASSIGNMENT_PATTERN}\s*+(?:c\([^()]*+\)|(?!c\(|{_ASSIGNMENT_PATTERN})[^\n]+)"
)

# Sentinel field name and vector element, added at chunk boundaries so that each chunk parses on its own.
_CONTINUATION_MARKER = ".continued"
_SPLIT_MARKER = "\x00"

# Greater than any element offset.
_END_POSITION = 1 << 40


def parse_inputs(files: DataFrame, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
    """Parse a table of files (``path``, ``content``) into slices. Large files are split across tasks."""
    chunk_bytes = CHUNK_BYTES.of(files.sparkSession)
    is_large = F.octet_length("content") > chunk_bytes
    slices = _parse_whole_files(
        repartition_if_needed(files.where(~is_large), "path"), fields
    )
    if files.where(is_large).isEmpty():
        return slices
    chunk_texts = F.regexp_extract_all(
        "content", F.lit(f"(?s).{{1,{chunk_bytes}}}+[^,]*+,?"), 0
    )
    chunks = files.where(is_large).select(
        "path", F.posexplode(chunk_texts).alias("chunk", "text")
    )
    chunks = chunks.repartition(get_task_count(files.sparkSession), "path", "chunk")
    return slices.unionByName(_parse_chunks(chunks, fields))


def read_inputs(
    files: DataFrame, location: str | Folder, fields: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Read the listed files into slices. Files larger than one chunk are read and parsed in parallel."""
    is_large = F.col("size") > CHUNK_BYTES.of(files.sparkSession)
    small_files = read_chunks(files.where(~is_large), location, ",")
    slices = _parse_whole_files(
        small_files.withColumnRenamed("text", "content"), fields
    )
    if files.where(is_large).isEmpty():
        return slices
    return slices.unionByName(
        _parse_chunks(
            read_chunks(files.where(is_large), location, ",").drop("size"), fields
        )
    )


def write_inputs(
    slices: DataFrame, location: str, heavy_groups: HeavyGroups | None = None
) -> None:
    """Write each input to its ``path``. Integers have no decimal point and missing values are written as ``NaN``."""
    heavy_groups = find_heavy_inputs(slices) if heavy_groups is None else heavy_groups
    fragments = [
        F.struct(
            (field_index * 2 * _END_POSITION + offset).alias("at"), text.alias("text")
        )
        for field_index, name in enumerate(FIELDS)
        for offset, text in _render_field_fragments(name)
    ]
    rendered = (
        heavy_groups.mark(slices, "heavy")
        .select("path", "heavy", F.inline(F.array(*fragments)))
        .dropna()
    )
    segment = F.when(
        F.col("heavy"), F.expr(f"at div {GROUP_ROWS.of(slices.sparkSession)}")
    )
    write_files(rendered.withColumn("segment", segment), location, ["at"])


def parse_fields(text: str) -> dict[str, np.ndarray | int | float]:
    """Parse all fields of one input in memory. A bare value becomes a scalar, except in known vector fields."""

    def parse_number(element: str) -> int | float:
        for numeric_type in (int, float):
            with suppress(ValueError):
                return numeric_type(element)
        return math.nan

    fields = {}
    for statement in re.findall(f"(?m){_FIELD_PATTERN}", text):
        name, value = map(str.strip, statement.split("<-", 1))
        if value.startswith("c("):
            fields[name] = np.array(
                list(map(parse_number, value[2:-1].split(",")))
                if value[2:-1].strip()
                else []
            )
        else:
            fields[name] = (
                np.array([parse_number(value)])
                if name in FIELDS.keys() - SCALAR_FIELDS
                else parse_number(value)
            )
    return fields


def _render_field_fragments(name: str) -> list[tuple[Column, Column]]:
    """Return the (offset, text) fragments that a slice contributes to a field. The text is null if there is none."""
    values = F.array_join(F.col(name).cast("array<string>"), ", ", "NaN")
    size = F.array_size(name)
    offset = F.col("obs_offset")
    if name in SCALAR_FIELDS:
        value = F.when(size == 1, values).when(
            size > 1, F.concat(F.lit("c("), values, F.lit(")"))
        )
        return [(offset, F.concat(F.lit(f"{name} <- "), value, F.lit("\n")))]
    prefix = F.when(offset == 0, f"{name} <- c(").when(size > 0, ", ")
    return [
        (offset, F.concat(prefix, values)),
        (F.lit(_END_POSITION), F.when((offset == 0) & F.isnotnull(name), ")\n")),
    ]


def _parse_statements(text: Column) -> Column:
    """Parse text into an ordered array of structs, each with a field's ``name`` and unparsed ``value``."""

    def parse_statement(statement: Column) -> Column:
        name = F.regexp_extract(statement, r"^[\w.]+", 0)
        return F.struct(
            name.alias("name"),
            F.regexp_replace(statement, rf"^{_ASSIGNMENT_PATTERN}\s*", "").alias(
                "value"
            ),
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?md){_FIELD_PATTERN}"), 0), parse_statement
    )


def _split_value(value: Column) -> Column:
    vector_body = value.substr(F.lit(3), F.length(value) - 3)
    return (
        F.when(~value.startswith("c("), F.array(value))
        .when(value.rlike(r"^c\(\s*\)"), F.array().cast("array<string>"))
        .otherwise(F.split(vector_body, ","))
    )


def _parse_whole_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    def parse_field(name: str) -> Column:
        last_statement = F.slice(
            F.filter("statements", lambda statement: statement["name"] == name), -1, 1
        )
        # Transforming single-element arrays evaluates the value and its elements once, however often they are used.
        raw_elements = F.transform(last_statement["value"], _split_value)
        return F.get(
            F.transform(
                raw_elements, lambda elements: parse_vector(elements, FIELDS[name])
            ),
            0,
        ).alias(name)

    offsets = [
        F.lit(0).cast("bigint").alias(name) for name in ("obs_offset", "upc_offset")
    ]
    return files.withColumn("statements", _parse_statements(F.col("content"))).select(
        "path", *offsets, *map(parse_field, fields)
    )


def _parse_chunks(chunks: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse chunks into slices. Chunks are split after commas, so most boundaries fall inside a vector."""

    def collect_field(name: str) -> Column:
        sorted_parts = F.sort_array(
            F.collect_list(
                F.when(F.col("field") == name, F.struct("offset", "elements"))
            )
        )
        return F.when(
            F.bool_or(F.array_contains("present", name)),
            F.flatten(sorted_parts["elements"]),
        ).alias(name)

    parts = checkpoint(_extract_vector_parts(chunks))
    parts_with_offsets = parts.join(
        _assign_part_offsets(parts.drop("elements"), fields), ["path", "chunk", "index"]
    )
    split_parts = split_at_multiples(
        parts_with_offsets, "elements", GROUP_ROWS.of(chunks.sparkSession)
    )
    # Emit the first slice of every file, even if none of its fields can be parsed.
    first_slices = parts.where("chunk = 0 AND index = 0").select(
        "path", F.lit(0).alias("stretch")
    )
    offsets = [F.col("stretch").alias(name) for name in ("obs_offset", "upc_offset")]
    return (
        union_all([split_parts, first_slices])
        .repartition(get_task_count(chunks.sparkSession), "path", "stretch")
        .groupBy("path", "stretch")
        .agg(*map(collect_field, fields))
        .select(
            "path",
            *offsets,
            *[parse_vector(F.col(name), FIELDS[name]).alias(name) for name in fields],
        )
    )


def _extract_vector_parts(chunks: DataFrame) -> DataFrame:
    """Extract the fields of each chunk. The first may continue an earlier vector, and the last may be ``open``."""
    prefix = F.when(
        F.col("chunk") > 0, f"{_CONTINUATION_MARKER} <- c({_SPLIT_MARKER},"
    ).otherwise("")
    suffix = F.when(F.col("text").endswith(","), f"{_SPLIT_MARKER})").otherwise("")
    value = F.col("statement.value")
    n_leading = ((F.col("chunk") > 0) & (F.col("index") == 0)).cast("int")
    return (
        chunks.where(F.col("text") != "")
        .select(
            "*",
            F.posexplode_outer(
                _parse_statements(F.concat(prefix, "text", suffix))
            ).alias("index", "statement"),
        )
        .select(
            "path",
            "chunk",
            F.coalesce("index", F.lit(0)).alias("index"),
            "statement.name",
            (value.startswith("c(") & value.endswith(f"{_SPLIT_MARKER})")).alias(
                "open"
            ),
            _split_value(value).alias("elements"),
        )
        .withColumn(
            "size", F.array_size("elements") - F.col("open").cast("int") - n_leading
        )
        .withColumn("elements", F.slice("elements", n_leading + 1, F.col("size")))
    )


def _assign_part_offsets(parts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``field``, ``offset`` and the file's ``present`` fields for each part of a field's last closed vector.

    The windows are cheap: they process a few metadata rows per chunk and none of the vector elements.
    """
    file_window = Window.partitionBy("path").orderBy("chunk", "index")
    vector_window = Window.partitionBy("path", "vector").orderBy("chunk", "index")
    is_continuation = (F.col("name") == _CONTINUATION_MARKER) & F.lag("open").over(
        file_window
    )
    return (
        parts.withColumn("starts", F.when(is_continuation, 0).otherwise(1))
        .withColumn("vector", F.sum("starts").over(file_window))
        .withColumn("field", F.first("name").over(vector_window))
        .withColumn("offset", F.sum("size").over(vector_window) - F.col("size"))
        .withColumn("closed", ~F.min("open").over(Window.partitionBy("path", "vector")))
        .where(F.col("closed") & F.col("field").isin(list(fields)))
        .withColumn(
            "last_vector", F.max("vector").over(Window.partitionBy("path", "field"))
        )
        .where(F.col("vector") == F.col("last_vector"))
        .withColumn("present", F.collect_set("field").over(Window.partitionBy("path")))
        .select("path", "chunk", "index", "field", "offset", "present")
    )
