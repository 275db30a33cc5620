"""Executor-side helpers for converting between Arrow list columns and NumPy, and for deterministic seeding."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 256


def to_vector(cell: pa.ListScalar) -> np.ndarray:
    """Convert a list scalar to a NumPy array. Null elements of a double list become NaN."""
    return cell.values.to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_list_array(vectors: Sequence[np.ndarray] | np.ndarray) -> pa.ListArray:
    """Build a list column with one list per vector, or per row of a matrix."""
    if isinstance(vectors, np.ndarray):
        offsets = np.arange(len(vectors) + 1) * vectors.shape[1]
        values = vectors.ravel()
    else:
        offsets = np.cumsum([0, *map(len, vectors)])
        values = np.concatenate(vectors)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of a few megabytes. ``size_fn`` estimates the bytes in a row's large fields."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_OVERHEAD_BYTES + size_fn(row)
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def stable_seed(*key: int | str) -> int:
    """Return a 128-bit seed that depends only on ``key``, not on the process, partition or task attempt."""
    return int.from_bytes(
        hashlib.blake2b("\0".join(map(str, key)).encode(), digest_size=16).digest(),
        "big",
    )


def seeded_rng(*key: int | str) -> np.random.Generator:
    return np.random.default_rng(stable_seed(*key))
