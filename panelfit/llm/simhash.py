"""Near-duplicate detection by SimHash, with a byte-position inverted index and a count filter.

Fingerprints that differ in at most ``d`` bits agree in at least ``8 - d`` of their 8 bytes. Every distinct fingerprint
is indexed by its (position, byte) values. Within a posting list, the matching bytes of each pair are counted, and
pairs that reach the minimum are verified by Hamming distance.

Oversized posting lists are split without losing recall. They are partitioned by the *next* shared byte, which only
separates pairs that could not reach the minimum through that list, and any list that is still oversized is split into
tiles. Candidate pairs are never materialised as rows: each task reduces its edges to a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import named, union_all
from panelfit.llm.components import connected_components
from panelfit.llm.text import run_start_mask, coalesce_empty
from panelfit.operators.skew import broadcast_if_small, lookup_join
from panelfit.session import checkpoint, get_task_count

HASH_SEED = 42
FINGERPRINT_BYTES = 8

_SHINGLE_BATCH_SIZE = 1 << 16
# Up to this many oversized lists (one per position and byte value) go in an IN filter; beyond that, a join is used.
_NUM_SINGLE_BYTE_LISTS = FINGERPRINT_BYTES * 256


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of ``text`` as a signed long; ``text`` must not be null.

    A bit is set if it is set in over half of the XXH64 hashes of the ASCII-lowercased word shingles, including repeats.
    A text with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _fingerprint(text.as_py(), shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(buffer, "<i8"))

    return fingerprints(text)


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the minimum key in the connected component.

    Each input row produces one output row; other columns are dropped. Null and empty texts have fingerprint zero and
    are matched like any other. Rows that share a key are clustered independently by their own texts. Null keys are
    ignored when choosing the ID, so a component with only null keys has a null ``component_id``.
    """
    fingerprints_df = checkpoint(
        docs.select(
            named(key).alias("key"),
            simhash(coalesce_empty(text), shingle_words).alias("print"),
        )
    )
    clustered_df = _add_component_min_key(fingerprints_df, max_distance)
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return clustered_df.select(
        F.col("key").alias(key), fingerprint, F.col("smallest").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, with all its columns: the one with the smallest key, nulls last.

    Null and empty texts form one cluster. Rows with the same key and text are deduplicated too. The texts are not
    shuffled as long as the keys to drop are small enough to broadcast.
    """
    row_key = F.struct(
        F.isnull(named(key)), named(key).alias("key"), F.xxhash64(coalesce_empty(text))
    )
    fingerprints_df = checkpoint(
        docs.select(
            row_key.alias("key"),
            simhash(coalesce_empty(text), shingle_words).alias("print"),
        )
    )
    key_counts_df = (
        _add_component_min_key(fingerprints_df, max_distance)
        .groupBy("key", "smallest")
        .count()
    )
    is_canonical = F.col("key") == F.col("smallest")
    duplicates_df = checkpoint(
        key_counts_df.where(~is_canonical | (F.col("count") > 1)).select(
            "key", is_canonical.alias("stays")
        )
    )

    keyed_df = docs.select(
        row_key.alias("key"), F.struct(*map(named, docs.columns)).alias("row")
    )
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicates_df.select("key")), "key", "left_anti"
    )
    if not (repeated_keys_df := duplicates_df.where("stays").select("key")).isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(repeated_keys_df), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped_df.select("row.*")


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 4,
    max_list_rows: int = 128,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all near-duplicate pairs of ``print`` values.

    The values must be distinct. Posting lists are split above ``max_list_rows`` and tiled above ``tile_rows``; neither
    affects connectivity. Each level's postings are checkpointed, and only its oversized lists feed the next level.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be below {FINGERPRINT_BYTES}, or near fingerprints need share no byte"
        )
    num_partitions = get_task_count(fingerprints_df.sparkSession)
    posting_dfs = []
    pending_df = fingerprints_df.select(
        "print", F.lit(0).cast("long").alias("positions"), F.lit(-1).alias("last")
    )
    for level in range(FINGERPRINT_BYTES - max_distance):
        # At most max_distance bytes can differ, which bounds the position of a near-duplicate pair's next shared byte.
        postings_df = _add_posting_list_key(
            checkpoint(_expand_postings(pending_df, latest=max_distance + level))
        )
        oversized_df = checkpoint(
            postings_df.groupBy("list").count().where(F.col("count") > max_list_rows)
        )
        if not (
            oversized_keys := [
                row.list for row in oversized_df.take(_NUM_SINGLE_BYTE_LISTS + 1)
            ]
        ):
            posting_dfs.append(postings_df.select("list", "print"))
            break
        if len(oversized_keys) <= _NUM_SINGLE_BYTE_LISTS:
            is_oversized = F.expr(
                f"list IN ({', '.join(map('{}L'.format, oversized_keys))})"
            )
        else:
            postings_df = lookup_join(
                postings_df, oversized_df, ["list"], ["print"], "left"
            )
            is_oversized = F.isnotnull("count")
        posting_dfs.append(postings_df.where(~is_oversized).select("list", "print"))
        pending_df = postings_df.where(is_oversized).drop("count")
    else:
        posting_dfs.append(
            _assign_tiles(
                lookup_join(pending_df, oversized_df, ["list"], ["print"]), tile_rows
            )
        )
    sorted_df = (
        union_all(posting_dfs)
        .repartition(num_partitions, "list")
        .sortWithinPartitions("list")
    )
    return sorted_df.mapInArrow(
        partial(_link_posting_lists, max_distance=max_distance), "one long, other long"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(batch)
    return np.packbits(votes > 0).tobytes()


def _add_component_min_key(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``smallest``, the minimum key in each row's component. Fingerprints are deduplicated before the search."""
    distinct_df = checkpoint(
        fingerprints_df.groupBy("print").agg(
            F.min("key").alias("smallest"), F.count("*").alias("copies")
        )
    )
    components_df = connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).toDF("print", "root")
    components_df = components_df.union(components_df.select("root", "root").distinct())
    duplicates_df = distinct_df.join(components_df, "print", "left").where(
        F.isnotnull("root") | (F.col("copies") > 1)
    )
    duplicates_df = checkpoint(
        duplicates_df.withColumn("root", F.coalesce("root", "print"))
    )
    min_keys_df = checkpoint(
        duplicates_df.groupBy("root").agg(F.min("smallest").alias("smallest"))
    )
    lookup_df = lookup_join(
        duplicates_df.select("print", "root"), min_keys_df, ["root"], ["print"]
    ).drop("root")
    clustered_df = lookup_join(fingerprints_df, lookup_df, ["print"], ["key"], "left")
    return clustered_df.withColumn("smallest", F.coalesce("smallest", "key"))


def _expand_postings(postings_df: DataFrame, latest: int) -> DataFrame:
    """Emit a row for each byte position from ``last + 1`` to ``latest``, adding that byte to the ``positions`` mask."""
    exploded_df = postings_df.select(
        "print",
        "positions",
        F.explode(F.sequence(F.col("last") + 1, F.lit(latest))).alias("last"),
    )
    return exploded_df.withColumn(
        "positions", F.expr("positions | shiftleft(255L, 8 * last)")
    )


def _add_posting_list_key(postings_df: DataFrame) -> DataFrame:
    """Add the posting list key ``list``, a hash of the ``positions`` mask and the fingerprint bytes it selects."""
    return postings_df.withColumn(
        "list", F.xxhash64("positions", F.expr("print & positions"))
    )


def _assign_tiles(postings_df: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each posting list into buckets and form a tile per bucket pair, so any two postings share some tile."""
    num_buckets = F.ceil(F.col("count") / tile_rows)
    bucketed_df = postings_df.withColumn(
        "own", F.pmod(F.xxhash64("print"), num_buckets)
    )
    other_buckets = F.when(
        num_buckets > 1,
        F.array_remove(F.sequence(F.lit(0), num_buckets - 1), F.col("own")),
    )
    bucketed_df = bucketed_df.withColumn("partner", F.explode_outer(other_buckets))
    tile_key = F.xxhash64(
        "list", F.least("own", "partner"), F.greatest("own", "partner")
    )
    return bucketed_df.select(tile_key.alias("list"), "print")


def _link_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    list_keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        list_keys = np.append(list_keys, batch["list"].to_numpy())
        fingerprints = np.append(fingerprints, batch["print"].to_numpy())
        last_list_start = np.searchsorted(list_keys, list_keys[-1])
        yield _build_spanning_forest(
            list_keys[:last_list_start], fingerprints[:last_list_start], max_distance
        )
        list_keys = list_keys[last_list_start:]
        fingerprints = fingerprints[last_list_start:]
    yield _build_spanning_forest(list_keys, fingerprints, max_distance)


def _build_spanning_forest(
    list_keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs, comparing postings ``offset`` apart in all lists at once."""
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    is_list_boundary = np.append(run_start_mask(list_keys), True)
    active, offset = np.arange(len(fingerprints)), 1
    while len(active := active[~is_list_boundary[active + offset]]):
        diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
            np.uint64
        )
        num_shared_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(
            num_shared_bytes >= FINGERPRINT_BYTES - max_distance
        )
        matches = active[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "one": unique_fingerprints[non_roots],
            "other": unique_fingerprints[roots[non_roots]],
        }
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
