"""Bloom filter semi and anti joins that filter rows at scan time when the key set is too large to broadcast.

The keys are reduced to a blocked Bloom filter (Putze et al., 2007): a table with one row per 512-bit block, where each
key sets a few bits in a single block. The number of blocks is capped by the broadcast limit regardless of the number of
keys, and both building and probing use native column expressions.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import named
from panelfit.operators.skew import fits_broadcast
from panelfit.session import BROADCAST_BYTES

_WORDS = 8
_BLOCK_BITS = 64 * _WORDS
# Size of one block and its id as a row of a broadcast table.
_BLOCK_BYTES = 112
_BITS_PER_KEY = 16
# Each probe consumes 9 bits of a single 64-bit hash.
_MAX_PROBES = 7


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys`` on its columns, possibly with false positives. ``df`` is never shuffled.

    The join is exact if the keys fit in a broadcast. The false positive rate is about 1 in 500 at ten times that many
    keys, and 25% at fifty times. ``keys`` is scanned several times, so it should be materialized or cheap to compute.
    """
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_semi").select(
            *map(named, df.columns)
        )
    return df.join(*_build_bloom_filter(keys, df), "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows with no match in ``keys``. Only rows that pass :func:`bloom_semi_join` are shuffled.

    If the keys do not fit in a broadcast, ``df`` is scanned twice, so both inputs should be materialized or cheap.
    """
    columns = list(map(named, df.columns))
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_anti").select(*columns)
    blocks, may_match = _build_bloom_filter(keys, df)
    false_positives = df.join(blocks, may_match, "left_semi").join(
        keys, keys.columns, "left_anti"
    )
    return df.join(blocks, may_match, "left_anti").union(
        false_positives.select(*columns)
    )


def _build_bloom_filter(keys: DataFrame, df: DataFrame) -> tuple[DataFrame, Column]:
    """Return the filter blocks with a broadcast hint, and the join condition for rows of ``df`` that may match a key."""
    # Cast the keys to the probe side's types, because equal values of different types hash differently.
    keys = keys.select(
        *(
            named(name).try_cast(df.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )
    n_keys = keys.count()
    max_blocks = BROADCAST_BYTES.of(df.sparkSession) // _BLOCK_BYTES
    n_blocks = max(1, min(max_blocks, math.ceil(n_keys * _BITS_PER_KEY / _BLOCK_BITS)))
    n_probes = max(
        1, min(_MAX_PROBES, round(math.log(2) * n_blocks * _BLOCK_BITS / n_keys))
    )

    key_columns = list(map(named, keys.columns))
    block_id = F.pmod(F.xxhash64(*key_columns), F.lit(n_blocks))
    probe_hash = F.xxhash64(F.lit("probes"), *key_columns)
    probes = [
        (
            _extract_bits(probe_hash, 9 * probe, 3),
            _extract_bits(probe_hash, 9 * probe + 3, 6),
        )
        for probe in range(n_probes)
    ]

    def build_word(index: int) -> Column:
        masks = (
            F.call_function("shiftleft", (word_index == index).cast("bigint"), bit)
            for word_index, bit in probes
        )
        return F.bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), masks))

    blocks = keys.groupBy(block_id.alias("_block")).agg(
        F.array(*map(build_word, range(_WORDS))).alias("_words")
    )
    all_bits_set = reduce(
        operator.and_,
        (F.getbit(F.col("_words")[word_index], bit) == 1 for word_index, bit in probes),
    )
    return F.broadcast(blocks), (block_id == F.col("_block")) & all_bits_set


def _extract_bits(hash_value: Column, offset: int, n_bits: int) -> Column:
    return (
        F.shiftrightunsigned(hash_value, offset)
        .bitwiseAND((1 << n_bits) - 1)
        .cast("int")
    )
