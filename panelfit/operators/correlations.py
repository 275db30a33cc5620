"""Find the most strongly correlated parameter pairs in each result file.

The full set of pairs is never materialized as rows. Each file's correlation matrix is split into tiles; a task
computes one tile with matrix products and emits only its top pairs, so a wide file is spread over many tasks. A long
file is also split into chunks of draws (the ``stretch`` column), whose moments are merged before the tile is ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.arrays import to_list_array, to_matrix, to_vector
from panelfit.functions.parameters import is_brand_or_product_name
from panelfit.operators.draws import DrawFiles
from panelfit.session import get_task_count

_TILE_KEYS = ["path", "band_a", "band_b"]
_PAIRS_SCHEMA = (
    "path string, name_a string, name_b string, n_draws bigint, correlation double"
)
_MOMENTS_SCHEMA = "path string, band_a int, band_b int, names_a array<string>, names_b array<string>, moments array<double>"


def strongest_correlations(
    results: DrawFiles, top: int, tile_names: int = 256, tile_draws: int = 4096
) -> DataFrame:
    """Return each file's ``top`` brand and product parameter pairs, ranked in ``place`` by absolute Pearson correlation.

    Uses pairwise-complete draws. A pair needs at least 3 of them, and neither parameter may be constant over them.
    """

    def rank_tile(tile: pa.Table) -> pa.Table:
        return _select_top_pairs(tile["path"][0].as_py(), *_tile_moments(tile), top)

    def compute_chunk_moments(tile: pa.Table) -> pa.Table:
        names_a, names_b, moments = _tile_moments(tile)
        moment_columns = {
            "names_a": [names_a],
            "names_b": [names_b],
            "moments": to_list_array([moments.ravel()]),
        }
        return pa.table(
            {**{name: tile[name][:1] for name in _TILE_KEYS}, **moment_columns}
        )

    def merge_and_rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            path, names_a, names_b = (
                batch[name][0].as_py() for name in ("path", "names_a", "names_b")
            )
            chunk_moments = [
                to_vector(cell).reshape(-1, len(names_a), len(names_b))
                for cell in batch["moments"]
            ]
            merged = [reduce(_merge, merged + chunk_moments)]
        yield from _select_top_pairs(
            path, names_a, names_b, merged[0], top
        ).to_batches()

    is_long = F.col("n_draws") > tile_draws
    pairs = _group_by_tile(
        results, results.files.where(~is_long), tile_names, tile_draws
    ).applyInArrow(rank_tile, _PAIRS_SCHEMA)
    if not results.files.where(is_long).isEmpty():
        chunks = _group_by_tile(
            results, results.files.where(is_long), tile_names, tile_draws
        )
        long_file_pairs = (
            chunks.applyInArrow(compute_chunk_moments, _MOMENTS_SCHEMA)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(merge_and_rank, _PAIRS_SCHEMA)
        )
        pairs = pairs.unionByName(long_file_pairs)

    rank = F.row_number().over(
        Window.partitionBy("path").orderBy(
            F.abs("correlation").desc(), "name_a", "name_b"
        )
    )
    ranked = pairs.withColumn("place", rank).where(F.col("place") <= top)
    return ranked.select("path", "name_a", "name_b", "place", "n_draws", "correlation")


def _group_by_tile(
    results: DrawFiles, files: DataFrame, tile_names: int, tile_draws: int
):
    """Group columns by tile and draw chunk. Bands are assigned in name order, so ``band_a`` has the earlier names."""
    file_window = Window.partitionBy("path")
    bands = {
        "band": F.floor(
            (F.row_number().over(file_window.orderBy("name")) - 1) / tile_names
        ).cast("int"),
        "last_band": F.floor((F.count("*").over(file_window) - 1) / tile_names).cast(
            "int"
        ),
    }
    columns = results.columns(is_brand_or_product_name).join(files, "path", "left_semi")
    return (
        results.read(columns.select("path", "pos"), {"value": "pos"}, numbered=True)
        .groupBy("pos", "path", F.expr(f"(draw - 1) div {tile_draws}").alias("stretch"))
        .agg(
            F.sort_array(F.collect_list(F.struct("draw", "value")))["value"].alias(
                "values"
            )
        )
        .join(columns.withColumns(bands), ["pos", "path"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), "last_band")))
        .withColumns(
            {
                "band_a": F.least("band", "partner"),
                "band_b": F.greatest("band", "partner"),
            }
        )
        .repartition(get_task_count(files.sparkSession), *_TILE_KEYS, "stretch")
        .groupBy(*_TILE_KEYS, "stretch")
    )


def _tile_moments(tile: pa.Table) -> tuple[list[str], list[str], np.ndarray]:
    a, b = (
        tile.filter(pc.equal(tile["band"], tile[side])).sort_by("name")
        for side in ("band_a", "band_b")
    )
    moments = _pairwise_moments(
        to_matrix(a["values"].combine_chunks()), to_matrix(b["values"].combine_chunks())
    )
    return a["name"].to_pylist(), b["name"].to_pylist(), moments


def _pairwise_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise-complete moments for every row of ``a`` with every row of ``b``: the count, both means,
    both sums of squared deviations and the sum of cross products. A constant row's sum of squares is exactly zero.
    """
    (mask_a, center_a, x), (mask_b, center_b, y) = _center_rows(a), _center_rows(b)
    n = mask_a @ mask_b.T
    mean_x = x @ mask_b.T / np.maximum(n, 1)
    mean_y = mask_a @ y.T / np.maximum(n, 1)
    raw_xx = (x * x) @ mask_b.T
    raw_yy = mask_a @ (y * y).T
    xx = raw_xx - n * mean_x**2
    yy = raw_yy - n * mean_y**2
    xy = x @ y.T - n * mean_x * mean_y
    moments = np.stack([n, mean_x + center_a, mean_y + center_b.T, xx, yy, xy])

    # Recompute pairs prone to catastrophic cancellation: their shared draws barely vary and lie far from the row's center.
    ill_conditioned = (xx < 1e-3 * raw_xx) | (yy < 1e-3 * raw_yy)
    for i in np.flatnonzero(ill_conditioned.any(axis=1)):
        moments[:, i, ill_conditioned[i]] = _direct_moments(a[i], b[ill_conditioned[i]])
    return moments


def _direct_moments(row: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    both_present = ~np.isnan(row) & ~np.isnan(other_rows)
    (mask, center_x, x), (_, center_y, y) = (
        _center_rows(np.where(both_present, side, np.nan)) for side in (row, other_rows)
    )
    n = mask.sum(axis=1)
    mean_x = x.sum(axis=1) / n
    mean_y = y.sum(axis=1) / n
    x, y = (x - mean_x[:, None]) * mask, (y - mean_y[:, None]) * mask
    sums = [(p * q).sum(axis=1) for p, q in ((x, x), (y, y), (x, y))]
    return np.stack([n, mean_x + center_x[:, 0], mean_y + center_y[:, 0], *sums])


def _center_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-missing mask, each row's upper median, and the centered values with missing ones set to zero."""
    mask = ~np.isnan(rows)
    center = np.nan_to_num(
        np.take_along_axis(np.sort(rows), mask.sum(axis=1, keepdims=True) // 2, axis=1)
    )
    return mask.astype(float), center, np.where(mask, rows - center, 0)


def _merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two chunks of draws (Chan, Golub and LeVeque, 1979)."""
    n = first[0] + second[0]
    weight = second[0] / np.maximum(n, 1)
    means = np.where(first[0] > 0, first[1:3], second[1:3])
    dx, dy = deltas = second[1:3] - means
    sums = (
        first[3:]
        + second[3:]
        + first[0] * weight * np.stack([dx * dx, dy * dy, dx * dy])
    )
    return np.stack([n, *(means + weight * deltas), *sums])


def _select_top_pairs(
    path: str, names_a: list[str], names_b: list[str], moments: np.ndarray, top: int
) -> pa.Table:
    n, _, _, xx, yy, xy = moments
    eligible = (n >= 3) & (xx > 0) & (yy > 0)
    i, j = np.nonzero(np.triu(eligible, 1) if names_a == names_b else eligible)
    correlation = np.round(xy[i, j] / (np.sqrt(xx[i, j]) * np.sqrt(yy[i, j])), 9) + 0.0
    top_indices = np.argsort(-np.abs(correlation), kind="stable")[:top]
    return pa.table(
        {
            "path": pa.repeat(path, len(top_indices)),
            "name_a": pa.array(names_a).take(i[top_indices]),
            "name_b": pa.array(names_b).take(j[top_indices]),
            "n_draws": n[i[top_indices], j[top_indices]].astype(np.int64),
            "correlation": correlation[top_indices],
        }
    )
