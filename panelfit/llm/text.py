"""Tokenisation and case-folding helpers that behave consistently across Spark columns and Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from panelfit.functions.columns import named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# 2**64 divided by the golden ratio, the usual constant of multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few megabytes, unless the session already sets a size.

    Each task holds several off-heap copies of a batch, which adds up at Spark's default of 64 MB.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 7 << 20)


def coalesce_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(named(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(col_name: str) -> Column:
    return F.regexp_count(coalesce_empty(col_name), F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains ``value`` by binary search; Spark's built-in lookups are linear scans."""

    def search_step(index: Column, bit: Column) -> Column:
        probe_index = index + F.pow(2, bit).cast("int")
        return F.when(F.get(sorted_array, probe_index) <= value, probe_index).otherwise(
            index
        )

    bits = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0))
    return F.get(sorted_array, F.aggregate(bits, F.lit(0), search_step)).eqNullSafe(
        value
    )


def iter_block_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``max_bytes`` each. A text over the limit gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        # Python workers are reused across tasks and would otherwise each hold on to their peak memory.
        pa.default_memory_pool().release_unused()
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix(state: np.ndarray | int, value: np.ndarray) -> np.ndarray:
    """Combine ``value`` into a 64-bit hash state. Only the high bits are well mixed."""
    state = np.asarray(state, np.uint64)
    return (
        (state ^ (state >> np.uint64(29))) + value.astype(np.uint64) + np.uint64(1)
    ) * _HASH_MULTIPLIER


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)
