"""Summarize result files without persisting or shuffling their raw text.

Each chunk is parsed in the task that read it, following the rules of :mod:`panelfit.operators.draws`. Single-chunk
files are summarized in that task. For larger files, only the numeric values are kept and Spark aggregates them by column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelfit.functions.arrays import to_record_batches
from panelfit.functions.numbers import parse_numbers
from panelfit.operators.draws import HEADER_PREFIX, NON_DRAW_PREFIXES, OutputFiles
from panelfit.operators.quantiles import INTERVAL_QUANTILES, compute_intervals
from panelfit.operators.skew import HeavyGroups
from panelfit.session import checkpoint

_SUMMARY_FIELDS = {
    "pos": pa.int32(),
    "n_values": pa.int64(),
    **dict.fromkeys(["mean", *INTERVAL_QUANTILES], pa.float64()),
}
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "chunk": pa.int32(),
        "header": pa.string(),
        "n_draws": pa.int64(),
        "summaries": pa.list_(pa.struct(_SUMMARY_FIELDS)),
        "columns": pa.list_(
            pa.struct({"pos": pa.int32(), "values": pa.list_(pa.float64())})
        ),
    }
)


class ParsedResults(OutputFiles):
    """Result files parsed from line-aligned ``chunks``.

    ``chunks`` has ``path``, ``chunk``, ``text`` and ``is_whole``, which is true if the chunk is the entire file.
    """

    def __init__(self, chunks: DataFrame) -> None:
        chunks = chunks.select("path", "chunk", "is_whole", "text")
        self._chunks = checkpoint(
            chunks.mapInArrow(_parse_chunks, from_arrow_schema(_CHUNK_SCHEMA))
        )
        header = F.min_by(
            "header", F.when(F.isnotnull("header"), F.col("chunk"))
        ).alias("header")
        self.files = checkpoint(
            self._chunks.groupBy("path").agg(header, F.sum("n_draws").alias("n_draws"))
        )

    def column_intervals(self, columns: DataFrame) -> DataFrame:
        values = self._chunks.select("path", F.inline("columns")).withColumn(
            "value", F.explode("values")
        )
        intervals = compute_intervals(
            values,
            ["pos", "path"],
            heavy=HeavyGroups.find(self.files, "path", F.col("n_draws")),
        )
        return intervals.unionByName(self._chunks.select("path", F.inline("summaries")))


def _parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        _parse_chunk(batch["text"].slice(i, 1), **metadata)
        for batch in batches
        for i, metadata in enumerate(batch.drop_columns("text").to_pylist())
    )
    yield from to_record_batches(rows, _CHUNK_SCHEMA, lambda row: row["size"])


def _parse_chunk(text: pa.Array, path: str, chunk: int, is_whole: bool) -> dict:
    lines = pc.split_pattern(text, "\n").flatten()
    header = next(
        (line.as_py() for line in lines.filter(pc.starts_with(lines, HEADER_PREFIX))),
        None,
    )
    is_non_draw = pc.is_in(
        pc.utf8_slice_codeunits(lines, 0, 1), pa.array(["", *NON_DRAW_PREFIXES])
    )
    fields = pc.split_pattern(lines.filter(pc.invert(is_non_draw)), ",")
    metadata = {
        "path": path,
        "chunk": chunk,
        "header": header,
        "n_draws": len(fields),
        "size": text.nbytes,
    }
    if is_whole:
        return {
            **metadata,
            "summaries": [
                (pos, *_summarize_values(values))
                for pos, values in _iter_numeric_columns(fields)
            ],
        }
    return {**metadata, "columns": list(_iter_numeric_columns(fields))}


def _iter_numeric_columns(fields: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the 1-based position and finite values, in line order, of each column that has any."""
    numbers = parse_numbers(fields.flatten())
    offsets = fields.offsets.to_numpy()
    is_finite = np.isfinite(numbers)
    positions = (
        np.arange(1, len(numbers) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    )[is_finite]
    order = np.argsort(positions, kind="stable")
    column_starts = np.flatnonzero(np.diff(positions[order], prepend=0))
    return zip(
        positions[order[column_starts]].tolist(),
        np.split(numbers[is_finite][order], column_starts[1:]),
    )


def _summarize_values(values: np.ndarray) -> tuple:
    sorted_values = np.sort(values)
    ranks = np.array(list(INTERVAL_QUANTILES.values())) * (len(values) - 1)
    lower, upper = (
        sorted_values[round_fn(ranks).astype(int)] for round_fn in (np.floor, np.ceil)
    )
    return (
        len(values),
        values.cumsum()[-1] / len(values),
        *(lower + (upper - lower) * (ranks % 1)),
    )
