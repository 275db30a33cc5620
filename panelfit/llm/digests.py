"""Streaming digests of texts that are too large to concatenate into a single row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelfit.llm.text import run_start_mask, to_byte_buffer


def ordered_sha256_by_key(
    df: DataFrame, key: str, order: str, text: Column, separator: str
) -> DataFrame:
    """Return each ``key`` with the hex ``sha256`` of its texts, sorted by ``order`` and joined by ``separator``.

    Null texts are skipped. SHA-256 must be computed sequentially, so all rows for a key stream through one task, which
    holds one batch in memory at a time.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, hasher = None, None
        for batch in batches:
            keys, (data, offsets) = batch["key"], to_byte_buffer(batch["text"])
            group_starts = np.flatnonzero(
                run_start_mask(keys.dictionary_encode("encode").indices.to_numpy())
            )
            bounds = offsets[np.append(group_starts, len(keys))].tolist()
            digests = {}
            for group_key, start, stop in zip(
                keys.take(group_starts).to_pylist(), bounds, bounds[1:]
            ):
                if hasher and group_key != current_key:
                    digests[current_key], hasher = hasher.hexdigest(), None
                if not hasher:
                    current_key = group_key
                    hasher = hashlib.sha256()
                    start = start + len(separator.encode())
                hasher.update(data[start:stop])
            yield _to_record_batch(digests, keys.type)
        if hasher:
            yield _to_record_batch({current_key: hasher.hexdigest()}, keys.type)

    prefixed_df = df.select(key, order, F.concat(F.lit(separator), text)).toDF(
        "key", "order", "text"
    )
    sorted_df = (
        prefixed_df.dropna(subset="text")
        .repartition("key")
        .sortWithinPartitions("key", "order")
        .select("key", "text")
    )
    return sorted_df.mapInArrow(
        hash_partition, StructType([prefixed_df.schema["key"]]).add("sha256", "string")
    ).toDF(key, "sha256")


def _to_record_batch(digests: dict, key_type: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch(
        [list(digests), list(digests.values())],
        pa.schema({"key": key_type, "sha256": pa.string()}),
    )
