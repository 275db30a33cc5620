"""Approximate maximum inner product search on robust-pruned directed graphs (Subramanya et al., 2019).

Rows are hash-partitioned by id and vector into shards of bounded size, so dense clusters and heavily duplicated
vectors cannot cause skew. Each shard has its own graph: a greedy search from every node generates candidate
neighbours, and pruning drops an edge if a nearer neighbour is already close enough to its target. The index is a
regular DataFrame that can be persisted and searched many times.

A search writes the queries to shared storage. Each task loads one shard and streams the queries through it in blocks,
so neither side is shuffled once per partition of the other. Shards are searched in waves of increasing size, and each
wave returns only results that match or beat a query's current k-th best score. The number of results Spark has to
merge therefore grows logarithmically with the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.columns import named
from panelfit.llm.text import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from panelfit.operators.skew import lookup_join
from panelfit.session import checkpoint, new_temp_path, get_task_count
from panelfit.sources.folders import Folder

_SHARD_KEYS = ["dimensions", "shard"]
_INDEX_SCHEMA = "dimensions int, shard int, node int, ids array<long>, vector array<double>, neighbours array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_NONE = -1
_ONE_SHARD_ROWS = 1024
_SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
# Maximum factor by which a float32 value may differ from 1 if it will be squared, or only summed.
_SQUARED_RANGE, _SUMMED_RANGE = 1e8, 1e30


@dataclass(frozen=True)
class GraphSettings:
    """Index build settings. Each node keeps up to ``degree`` edges, chosen from a beam search of width ``build_beam``.
    An edge is pruned if a selected neighbour is ``relaxation`` times closer to its target than the node is; values
    above 1 preserve some long-range edges.

    A shard is limited to roughly ``shard_rows`` vectors or ``shard_bytes`` of vector data, whichever is smaller.
    """

    shard_rows: int = 32_768
    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2
    shard_bytes: int = 64 << 20

    def shards_for(self, row_count: Column, dimensions: Column) -> Column:
        """Return the number of shards. Small shards build faster and large ones search faster, so shard count and
        size grow at the same rate until the size limit is reached."""
        max_rows = F.least(
            F.lit(self.shard_rows), F.ceil(self.shard_bytes / (8 * dimensions))
        )
        return F.ceil(
            F.greatest(row_count / max_rows, F.sqrt(row_count / _ONE_SHARD_ROWS))
        )


def build_graph_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Build an index with one row per node: its shard, ``vector``, ``neighbours`` and the ``ids`` in that shard that
    share the vector.

    Every valid row is indexed. A row is skipped if its key is null, or if its vector is null, empty, all zeros or has a
    null or non-finite component. Vectors of different dimensions go to separate shards. Duplicate rows are indexed
    once, other columns are dropped, and an empty input gives an empty index.
    """
    valid_df = _filter_valid_vectors(vectors, key, vector)
    n_shards = settings.shards_for(F.count("*"), F.col("dimensions"))
    shard_counts = checkpoint(
        valid_df.groupBy("dimensions").agg(n_shards.alias("shards"))
    )
    shard = (
        F.pmod(F.xxhash64("id", "vector"), F.col("shards")).cast("int").alias("shard")
    )
    sharded_df = lookup_join(valid_df, shard_counts, ["dimensions"], ["id"]).select(
        "dimensions", shard, "id", "vector"
    )
    # Shards are few and expensive, so assign them round-robin: hash partitioning would put several in one task.
    shards = sharded_df.repartitionById(
        get_task_count(vectors.sparkSession), "shard"
    ).groupBy(*_SHARD_KEYS)
    return shards.applyInArrow(
        lambda table: _index_shard(table, settings), _INDEX_SCHEMA
    )


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 64,
    exclude_self: bool = True,
    block_rows: int = 4096,
    key: str = "vec_id",
    vector: str = "embedding",
    wave_growth: int = 16,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` matches.

    ``score`` is the exact inner product in double precision, and ties go to the smaller id. ``exclude_self`` drops rows
    with the query's own id. Queries are validated like indexed rows and are compared only with vectors of the same
    dimension. An id with several vectors, on either side, is listed once with its best score. The result is empty if
    the index is empty or there are no queries.

    The search uses ``beam_width`` or the square root of the shard size, whichever is larger, to keep recall stable as
    shards grow. Each wave multiplies the number of shards searched by ``wave_growth``, which does not affect the
    result. ``index`` is read once per wave, so it should be persisted.
    """
    if wave_growth < 2:
        raise ValueError("wave_growth must be at least 2")
    valid_df = _filter_valid_vectors(queries, key, vector)
    params = _SearchParams(k, max(beam_width, k + 1), exclude_self, block_rows)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    wave = range(min(wave_growth, n_shards))
    top_k = _rank_top_k(
        _search_wave(
            index, wave, valid_df.withColumn("floor", F.lit(-math.inf)), params
        ),
        k,
    )
    while wave := range(wave.stop, min(wave.stop * wave_growth, n_shards)):
        top_k = checkpoint(top_k)
        min_scores = top_k.where(F.col("rank") == k).select(
            F.col("query_id").alias("id"), F.col("score").alias("floor")
        )
        wave_queries = lookup_join(
            valid_df, min_scores, ["id"], ["vector"], "left"
        ).fillna({"floor": -math.inf})
        top_k = _rank_top_k(
            _search_wave(index, wave, wave_queries, params).unionByName(
                top_k.drop("rank")
            ),
            k,
        )
    return top_k


@dataclass(frozen=True)
class _SearchParams:
    k: int
    beam: int
    skip_own: bool
    block_rows: int


def _search_wave(
    index: DataFrame, wave: range, queries: DataFrame, params: _SearchParams
) -> DataFrame:
    """Search one wave of shards. With too few shards for all tasks, replicate each shard and split the query files."""
    spark = index.sparkSession
    folder = Folder(new_temp_path(spark, "queries"))
    n_tasks = get_task_count(spark)
    queries.hint("rebalance").write.parquet(folder.uri)
    files = sorted(
        uri.rpartition("/")[2]
        for uri in spark.read.schema(queries.schema).parquet(folder.uri).inputFiles()
    )
    n_replicas = max(1, min(n_tasks // len(wave), len(files)))

    def search_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        dimensions, _, replica, _ = (value.as_py() for value in group_key)
        shard = _LoadedShard(pa.Table.from_batches(batches), params)
        for file_name in files[replica::n_replicas]:
            with folder.open(file_name) as source:
                for block in pq.ParquetFile(source).iter_batches(
                    params.block_rows, use_threads=False
                ):
                    yield from shard.answers(
                        pa.table(block).filter(
                            pc.equal(block["dimensions"], dimensions)
                        )
                    )

    nodes = index.where(F.col("shard").between(wave[0], wave[-1])).withColumn(
        "lane", F.explode(F.lit([*range(n_replicas)]))
    )
    partitioned_df = nodes.withColumn(
        "task", F.col("shard") * n_replicas + F.col("lane")
    ).repartitionById(n_tasks, "task")
    return partitioned_df.groupBy(*_SHARD_KEYS, "lane", "task").applyInArrow(
        search_shard, _RESULT_SCHEMA
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduped_df = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduped_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    df = vectors.select(
        named(key).cast("long").alias("id"),
        named(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = df.where(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_df.withColumn("dimensions", F.size("vector"))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _scale_vectors(vectors: np.ndarray, within: float = _SQUARED_RANGE) -> np.ndarray:
    """Rescale vectors to float32, which is precise enough for graph traversal. Scaling by the median magnitude stops an
    outlier from rounding the rest to zero; outliers keep their direction and are clipped to ``within`` a factor of it.
    """
    magnitudes = np.abs(vectors).max(axis=1, keepdims=True)
    log_ratios = np.clip(
        np.log(magnitudes) - np.median(np.log(magnitudes)),
        -math.log(within),
        math.log(within),
    )
    return (vectors / magnitudes * np.exp(log_ratios)).astype(np.float32)


def _invert_vectors(vectors: np.ndarray) -> np.ndarray:
    """Invert the vectors in the unit sphere. High-norm vectors, which dominate inner products, end up close together,
    so Euclidean distance becomes a good guide for inner product search (Zhou et al., 2019).
    """
    scaled = _scale_vectors(vectors)
    return scaled / np.square(scaled).sum(axis=1, keepdims=True)


def _index_shard(table: pa.Table, settings: GraphSettings) -> pa.Table:
    vectors, nodes = np.unique(_to_matrix(table["vector"]), axis=0, return_inverse=True)
    # High-norm vectors match most queries. Sort them first, since the first nodes are the search entry points.
    order = np.random.default_rng(0).permutation(len(vectors))
    order = order[
        np.argsort(
            -np.linalg.norm(_scale_vectors(vectors), axis=1)[order].round(3),
            kind="stable",
        )
    ]
    vectors, nodes = vectors[order], np.argsort(order)[nodes]
    graph = _build_graph(_invert_vectors(vectors), settings)
    nodes, ids = np.unique(np.stack([nodes, table["id"].to_numpy()]), axis=1)
    columns = {
        **{name: pa.repeat(table[name][0], len(vectors)) for name in _SHARD_KEYS},
        "node": np.arange(len(vectors), dtype=np.int32),
        "ids": pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(nodes)), ids),
        "vector": pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel()
        ),
        "neighbours": pa.ListArray.from_arrays(
            lengths_to_offsets((graph != _NONE).sum(axis=1)), graph[graph != _NONE]
        ),
    }
    return pa.table(columns)


def _build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Refine a random graph in two passes, the first without relaxation. Edges are updated in batches of nodes."""
    n_nodes = len(points)
    graph = np.random.default_rng(0).integers(
        n_nodes, size=(n_nodes, settings.degree), dtype=np.int32
    )
    # Add a dimension so that the nearest point has the largest inner product.
    augmented_points = np.column_stack([points, -np.square(points).sum(axis=1) / 2])
    queries = np.pad(points, ((0, 0), (0, 1)), constant_values=1)
    for relaxation in (1.0, settings.relaxation):
        for nodes in _iter_batches(np.arange(n_nodes)):
            candidates = np.hstack(
                [
                    _beam_search(
                        augmented_points, graph, queries[nodes], settings.build_beam
                    ),
                    graph[nodes],
                ]
            )
            graph[nodes] = _robust_prune(
                points, nodes, candidates, relaxation, settings.degree
            )
            _add_reverse_edges(points, graph, nodes, relaxation)
    # Link each node to the next in a ring, so pruning can never disconnect a node or a cluster.
    return np.column_stack([graph, (np.arange(n_nodes, dtype=np.int32) + 1) % n_nodes])


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, relaxation: float
) -> None:
    """Add the reverse of each new edge as a candidate for its target node, then prune that node's edges."""
    degree = graph.shape[1]
    sources = np.repeat(nodes, degree)
    targets = graph[nodes].ravel()
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets == _NONE) :]
    unique_targets, counts = np.unique(targets[order], return_counts=True)
    incoming = np.full((len(unique_targets), counts.max(initial=0)), _NONE, np.int32)
    incoming[
        lengths_to_run_ids(counts), concat_ranges(np.zeros_like(counts), counts)
    ] = sources[order]
    for batch in _iter_batches(np.argsort(counts, kind="stable")):
        candidates = np.hstack(
            [graph[unique_targets[batch]], incoming[batch, : counts[batch].max()]]
        )
        graph[unique_targets[batch]] = _robust_prune(
            points, unique_targets[batch], candidates, relaxation, degree
        )


def _robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    relaxation: float,
    degree: int,
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and drop those ``relaxation`` times closer to it than to the node."""
    candidates = np.sort(candidates, axis=1)
    is_valid = (np.diff(candidates, axis=1, prepend=_NONE) != 0) & (
        candidates != nodes[:, None]
    )
    deltas = points[candidates] - points[nodes, None]
    gram = deltas @ deltas.transpose(0, 2, 1)
    sq_dists = np.einsum("bii->bi", gram).copy()
    remaining_sq_dists = np.where(is_valid, sq_dists, np.inf)
    neighbours = np.full((len(nodes), degree), _NONE, np.int32)
    rows = np.arange(len(nodes))
    for slot in range(degree):
        nearest = remaining_sq_dists.argmin(axis=1)
        if not (has_candidate := remaining_sq_dists[rows, nearest] < np.inf).any():
            break
        neighbours[has_candidate, slot] = candidates[rows, nearest][has_candidate]
        sq_dists_to_nearest = (
            sq_dists[rows, nearest][:, None] + sq_dists - 2 * gram[rows, nearest]
        )
        remaining_sq_dists[relaxation**2 * sq_dists_to_nearest <= sq_dists] = (
            remaining_sq_dists[rows, nearest]
        ) = np.inf
    return neighbours


def _beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the top ``width`` nodes visited per query, expanding the best unexpanded nodes until none remain."""
    n_nodes = len(points)
    rows = np.arange(len(queries))
    width = min(width, n_nodes)
    beam = np.tile(np.arange(width, dtype=np.int32), (len(queries), 1))
    scores = queries @ points[:width].T
    expanded = np.zeros(beam.shape, bool)
    # Visited bitmap with one bit per (query, node) pair.
    visited = np.tile(
        np.packbits(np.arange(n_nodes) < width, bitorder="little"), len(queries)
    )
    stride = len(visited) // len(queries)
    result = beam.copy()
    while len(rows):
        to_expand = np.argsort(np.where(expanded, np.inf, -scores), axis=1)[
            :, :_EXPANSIONS_PER_STEP
        ]
        np.put_along_axis(expanded, to_expand, True, axis=1)
        candidates = np.sort(
            graph[np.take_along_axis(beam, to_expand, axis=1)].reshape(len(rows), -1),
            axis=1,
        )
        byte_idx = (candidates >> 3) + rows[:, None] * stride
        masks = np.uint8(1) << (candidates & 7).astype(np.uint8)
        # Sorting moves adjacency list padding to the front and makes duplicate candidates adjacent.
        new_idx = np.flatnonzero(
            (np.diff(candidates, axis=1, prepend=np.int32(_NONE)) != 0)
            & (visited.take(byte_idx) & masks == 0)
        )
        np.add.at(visited, byte_idx.ravel()[new_idx], masks.ravel()[new_idx])
        new_scores = np.full(candidates.shape, -np.inf, np.float32)
        query_vectors = queries.take(rows[new_idx // candidates.shape[1]], axis=0)
        new_scores.ravel()[new_idx] = np.einsum(
            "ij,ij->i", points.take(candidates.ravel()[new_idx], axis=0), query_vectors
        )

        merged = (
            np.hstack([beam, candidates]),
            np.hstack([scores, new_scores]),
            np.hstack([expanded, np.isinf(new_scores)]),
        )
        top_idx = np.argpartition(-merged[1], width - 1, axis=1)[:, :width]
        beam, scores, expanded = (
            np.take_along_axis(values, top_idx, axis=1) for values in merged
        )
        result[rows], active = beam, ~expanded.all(axis=1)
        rows = rows[active]
        beam = beam[active]
        scores = scores[active]
        expanded = expanded[active]
    return result


class _LoadedShard:
    """A shard loaded into NumPy arrays, reusable across query blocks."""

    def __init__(self, nodes: pa.Table, params: _SearchParams) -> None:
        nodes = nodes.sort_by("node")
        self.search = params
        self.vectors = _to_matrix(nodes["vector"])
        self.points = _scale_vectors(self.vectors, _SUMMED_RANGE)
        self.graph, _ = _to_padded_matrix(nodes["neighbours"])
        self.beam = max(params.beam, math.isqrt(len(nodes)))
        # Among duplicates of a vector, only the smallest ids can make the top k.
        self.ids, self.filled = _to_padded_matrix(nodes["ids"], params.k + 1)

    def answers(self, block: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield each query's top matches in this shard, excluding those that score below its ``floor``."""
        for batch in map(block.take, _iter_batches(np.arange(len(block)))):
            queries = _to_matrix(batch["vector"])
            query_ids = batch["id"].to_numpy()
            min_scores = batch["floor"].to_numpy()
            nodes = _beam_search(
                self.points, self.graph, _scale_vectors(queries, within=1), self.beam
            )
            exact_scores = np.cumsum(self.vectors[nodes] * queries[:, None], axis=2)[
                :, :, -1
            ]
            is_self_match = (
                self.ids[nodes] == query_ids[:, None, None]
            ) & self.search.skip_own
            below_min_score = (exact_scores < min_scores[:, None])[:, :, None]
            query_idx, beam_idx, duplicate_idx = np.nonzero(
                self.filled[nodes] & ~is_self_match & ~below_min_score
            )
            ids = self.ids[nodes[query_idx, beam_idx], duplicate_idx]
            top_k = _top_k_per_query(
                query_ids[query_idx],
                ids,
                exact_scores[query_idx, beam_idx],
                self.search.k,
            )
            yield pa.record_batch(list(top_k), ["query_id", "vec_id", "score"])


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((-scores, ids, query_ids))
    order = order[run_start_mask(query_ids[order]) | run_start_mask(ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[order], ids[order], scores[order]


def _to_padded_matrix(
    lists: pa.ChunkedArray, max_length: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``max_length`` elements of each list as a padded matrix, along with its validity mask."""
    lists = lists.combine_chunks()
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    columns = np.arange(lengths.max())[:max_length]
    mask = columns < lengths[:, None]
    return (
        np.where(
            mask,
            values.take(lengths_to_offsets(lengths)[:-1, None] + columns, mode="clip"),
            _NONE,
        ),
        mask,
    )


def _iter_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _SEARCH_BATCH_SIZE]
        for start in range(0, len(values), _SEARCH_BATCH_SIZE)
    )
