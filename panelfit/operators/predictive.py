"""Evaluate posterior draws against the observations they were fitted on.

A draw predicts log dollars as the product's ``upc_level`` plus its ``upc_trend`` times the time since its
start. Every observation is paired with every draw of its product. Both sides are packed into bounded arrays and
expanded inside a task, so only the arrays are shuffled, not their Cartesian product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.arrays import seeded_rng, to_list_array, to_matrix
from panelfit.functions.columns import union_all
from panelfit.functions.parameters import LEVEL, NOISE, TREND
from panelfit.operators.draws import DrawFiles
from panelfit.operators.model_inputs import (
    GROWTH_FIELDS,
    check_fittable,
    explode_input_observations,
    get_input_products,
)
from panelfit.operators.posterior import element_positions
from panelfit.operators.quantiles import INTERVAL_QUANTILES
from panelfit.operators.skew import broadcast_if_small, semi_join, anti_join
from panelfit.operators.summaries import STATISTICS, key_by_result_path
from panelfit.session import GROUP_ROWS, checkpoint, get_task_count

CHECK_STATISTICS = ["spread", "spike", "persistence"]

_PRODUCT_KEYS = ["upc_index", "path"]
_OBSERVATIONS_PER_ROW = 256
_MAX_BATCH_CELLS = 1 << 20
_BINS_PER_PASS = 64
# Beyond this magnitude of log dollars, exp() underflows to zero or overflows to infinity in double precision.
_LOG_LIMIT = 750
_BINS_SCHEMA = (
    "upc_index int, path string, time_since_start int, rank bigint, "
    "bin bigint, count bigint, least double, most double, total double"
)
_SIZE_COLUMNS = ["n_obs", "n_pairs", "n_overlaps"]
_RESIDUAL_SUMS_SCHEMA = (
    "path string, line_no bigint, squares double, spike double, persistence double, "
    "n_obs bigint, n_pairs bigint, n_overlaps bigint"
)


def fitted_values(results: DrawFiles, slices: DataFrame) -> DataFrame:
    """Compute an interval of expected dollars for each observation of every fittable input that has a result."""
    observations = _pack_observations(results, slices)
    layout = _element_layout(results).join(observations, _PRODUCT_KEYS, "left_semi")
    draw_values = results.read(layout, {"level": "level_pos", "trend": "trend_pos"})
    draws = _pack_draws(results, draw_values, ["level", "trend"])

    def compute_interval(
        obs_matrix: np.ndarray, draw_matrix: np.ndarray
    ) -> Sequence[np.ndarray]:
        dollars = np.exp(_predict(obs_matrix, draw_matrix))
        low, high = np.quantile(dollars, list(INTERVAL_QUANTILES.values()), axis=1)
        return low, dollars.mean(axis=1), high

    intervals = _reduce_per_observation(
        observations, results.heavy.drop(draws), compute_interval, STATISTICS
    )
    if results.heavy:
        intervals = intervals.unionByName(
            _histogram_intervals(observations, checkpoint(results.heavy.keep(draws)))
        )
    fitted = observations.select("path", "upc_id", F.inline("observations")).join(
        intervals, ["path", "pos"], "left"
    )
    return fitted.select(
        "path", "pos", "upc_id", "dollars", "n_draws", *STATISTICS
    ).fillna({"n_draws": 0})


def information_criterion(results: DrawFiles, slices: DataFrame) -> DataFrame:
    """Compute the widely applicable information criterion (WAIC) per result, assuming normal noise in log dollars.

    Only draws with a positive ``brand_sigma`` and a level and trend for every product are used. Results
    with fewer than two such draws are dropped.
    """
    observations = _pack_observations(results, slices)
    draws = _pack_draws(
        results,
        _read_complete_draws(results, observations),
        ["level", "trend", "sigma"],
    )

    def compute_density_moments(
        obs_matrix: np.ndarray, draw_matrix: np.ndarray
    ) -> Sequence[np.ndarray]:
        sigma = draw_matrix[:, 2]
        z_scores = (
            np.log(obs_matrix[:, 1:]) - _predict(obs_matrix, draw_matrix)
        ) / sigma
        log_density = -0.5 * (z_scores**2 + math.log(2 * math.pi)) - np.log(sigma)
        row_max = log_density.max(axis=1)
        return (
            row_max,
            np.exp(log_density - row_max[:, None]).sum(axis=1),
            log_density.mean(axis=1),
            log_density.var(axis=1),
        )

    # Use log-sum-exp: summing densities relative to the maximum keeps the logarithm finite however small they are.
    n = F.col("n_draws")
    obs_window = Window.partitionBy("path", "pos")
    pooled_mean = F.sum(n * F.col("mean")).over(obs_window) / F.sum(n).over(obs_window)
    log_mean_density = F.max("top") + F.log(
        F.sum(F.col("mass") * F.exp(F.col("peak") - F.col("top"))) / F.sum(n)
    )
    variance = F.try_divide(
        F.sum(n * (F.col("variance") + (F.col("mean") - F.col("centre")) ** 2)),
        F.sum(n) - 1,
    )
    return (
        _reduce_per_observation(
            observations,
            draws,
            compute_density_moments,
            ["peak", "mass", "mean", "variance"],
        )
        .withColumns({"top": F.max("peak").over(obs_window), "centre": pooled_mean})
        .groupBy("path", "pos")
        .agg(
            F.sum(n).alias("n_draws"),
            log_mean_density.alias("lppd"),
            variance.alias("p_waic"),
        )
        .groupBy("path")
        .agg(
            F.count("*").alias("n_obs"),
            F.max(n).alias("n_draws"),
            F.sum("lppd").alias("lppd"),
            F.sum("p_waic").alias("p_waic"),
        )
        .where(n >= 2)
        .withColumn("waic", 2 * (F.col("p_waic") - F.col("lppd")))
    )


def predictive_checks(
    results: DrawFiles, slices: DataFrame, seed: int, replicates: int = 4000
) -> DataFrame:
    """Run posterior predictive checks on each result, using three statistics of the standardised residuals.

    ``spread`` is their mean square, ``spike`` their maximum absolute value, and ``persistence`` the sum of lag-1
    products within each UPC. ``observed`` is the mean over the draws that ``information_criterion`` would use, and
    ``p_value`` is the probability that standard normal residuals give a statistic at least as large as a draw's.
    """
    observations = _pack_observations(results, slices)
    # Adjacent observations may span two parts, so each part also gets the last observation of the previous part.
    boundaries = observations.select(
        *_PRODUCT_KEYS,
        (F.col("part") + 1).alias("part"),
        F.array_max("observations").alias("edge"),
    )
    obs_vectors = F.transform(
        F.sort_array(F.array_compact(F.array_append("observations", F.col("edge")))),
        lambda observation: F.array(
            *(observation[name] for name in ("time_since_start", "dollars", "pos"))
        ),
    )
    parts = observations.join(boundaries, [*_PRODUCT_KEYS, "part"], "left")
    parts = parts.withColumns(
        {"observed": obs_vectors, "borrowed": F.isnotnull("edge").cast("int")}
    )
    draws = _pack_draws(
        results,
        _read_complete_draws(results, observations),
        ["level", "trend", "sigma", "line_no"],
    )
    joined = _join_draws(parts, draws).select("path", "observed", "borrowed", "draws")
    draw_stats = joined.mapInArrow(
        _compute_residual_sums, _RESIDUAL_SUMS_SCHEMA
    ).groupBy("path", "line_no")
    draw_stats = draw_stats.agg(
        (F.sum("squares") / F.sum("n_obs")).alias("spread"),
        F.max("spike").alias("spike"),
        *(F.sum(name).alias(name) for name in ("persistence", *_SIZE_COLUMNS)),
    )

    @F.arrow_udf("array<double>")
    def sum_tail_probabilities(keys: pa.Array, statistics: pa.Array) -> pa.Array:
        tail_sums = []
        for key, observed in zip(keys.to_pylist(), statistics):
            replicated = np.sort(
                _simulate_check_statistics(
                    seeded_rng(seed, key.pop("path")), replicates, **key
                )
            )
            counts_below = map(
                np.searchsorted, replicated, to_matrix(observed.values).T
            )
            tail_sums.append(
                [(1 - counts / replicates).sum() for counts in counts_below]
            )
        return to_list_array(np.array(tail_sums))

    key = F.struct("path", *_SIZE_COLUMNS)
    chunk_id = F.expr(f"line_no div {GROUP_ROWS.of(draw_stats.sparkSession)}")
    chunk_sums = draw_stats.groupBy("path", *_SIZE_COLUMNS, chunk_id).agg(
        F.count("*").alias("n_draws"),
        F.array(*map(F.sum, CHECK_STATISTICS)).alias("observed"),
        sum_tail_probabilities(key, F.collect_list(F.array(*CHECK_STATISTICS))).alias(
            "p_value"
        ),
    )
    unpivoted_stats = F.inline(
        F.arrays_zip(F.lit(CHECK_STATISTICS).alias("statistic"), "observed", "p_value")
    )
    means = [
        (F.sum(name) / F.sum("n_draws")).alias(name) for name in ("observed", "p_value")
    ]
    checks = chunk_sums.select("path", "n_draws", unpivoted_stats).groupBy(
        "path", "statistic"
    )
    return checks.agg(F.sum("n_draws").alias("n_draws"), *means)


def _compute_residual_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-draw partial aggregates of the residual statistics for each part of a product's observations."""
    for batch in batches:
        for path, obs_matrix, n_lookback, draw_matrix in zip(*batch.columns):
            obs_matrix = to_matrix(obs_matrix.values)
            draw_matrix = to_matrix(draw_matrix.values)
            residuals = (
                np.log(obs_matrix[:, 1:2]) - _predict(obs_matrix, draw_matrix)
            ) / draw_matrix[:, 2]
            part_residuals = residuals[n_lookback.as_py() :]
            pair_starts = np.flatnonzero(np.diff(obs_matrix[:, 2]) == 1)
            partial_aggs = {
                "path": pa.repeat(path, len(draw_matrix)),
                "line_no": draw_matrix[:, 3].astype(np.int64),
                "squares": np.square(part_residuals).sum(axis=0),
                "spike": np.abs(part_residuals).max(axis=0),
                "persistence": (
                    residuals[pair_starts] * residuals[pair_starts + 1]
                ).sum(axis=0),
                "n_obs": np.full(len(draw_matrix), len(part_residuals)),
                "n_pairs": np.full(len(draw_matrix), len(pair_starts)),
                "n_overlaps": np.full(
                    len(draw_matrix), np.count_nonzero(np.diff(pair_starts) == 1)
                ),
            }
            yield pa.record_batch(partial_aggs)


def _simulate_check_statistics(
    rng: np.random.Generator, count: int, n_obs: int, n_pairs: int, n_overlaps: int
) -> np.ndarray:
    """Simulate ``CHECK_STATISTICS`` for standard normal residuals, at a cost independent of the number of residuals.

    The first two are exact. Conditional on alternate residuals, the third is normal with a sum of squares as its
    variance. That sum is drawn from a moment-matched gamma distribution, which is exact for up to two pairs.
    """
    tail_probs = -np.expm1(np.log(rng.random(count)) / n_obs)
    max_abs_residuals = -np.array(list(map(NormalDist().inv_cdf, tail_probs / 2)))
    scale = 2 * (1 + 2 * n_overlaps / max(n_pairs, 1))
    lag_product_sums = rng.standard_normal(count) * np.sqrt(
        rng.gamma(n_pairs / scale, scale, count)
    )
    return np.stack(
        [rng.chisquare(n_obs, count) / n_obs, max_abs_residuals, lag_product_sums]
    )


def _histogram_intervals(observations: DataFrame, draws: DataFrame) -> DataFrame:
    """Compute intervals for products whose draws span several chunks, once per product and time since start.

    Each required order statistic is found by iterative histogram refinement. Every chunk bins its predictions within
    the current bracket, and the bin containing the target rank becomes the next bracket, until it narrows to a single
    value. Only per-bin aggregates are shuffled.
    """
    cell_keys = [*_PRODUCT_KEYS, "time_since_start"]
    n = F.col("n_draws")
    exploded = observations.select(*_PRODUCT_KEYS, F.inline("observations"))
    draw_counts = draws.groupBy(*_PRODUCT_KEYS).agg(
        F.sum(F.size("draws")).alias("n_draws")
    )
    cells = checkpoint(
        exploded.select(*cell_keys).distinct().join(draw_counts, _PRODUCT_KEYS)
    )
    ranks = F.array_distinct(
        F.array(
            *(
                round_fn(q * (n - 1))
                for q in INTERVAL_QUANTILES.values()
                for round_fn in (F.floor, F.ceil)
            )
        )
    )
    brackets = cells.withColumns(
        {"least": F.lit(-math.inf), "most": F.lit(math.inf), "rank": F.explode(ranks)}
    )

    passes = []
    num_partitions = get_task_count(draws.sparkSession)
    while not passes or not brackets.isEmpty():
        bracket_list = F.collect_list(
            F.struct("time_since_start", "rank", "least", "most")
        ).alias("brackets")
        part = F.expr(f"time_since_start div {_OBSERVATIONS_PER_ROW}").alias("part")
        packed_brackets = broadcast_if_small(
            checkpoint(brackets.groupBy(*_PRODUCT_KEYS, part).agg(bracket_list))
        )
        joined = draws.join(packed_brackets, _PRODUCT_KEYS).select(
            *_PRODUCT_KEYS, "brackets", "draws"
        )
        bins = (
            joined.mapInArrow(_count_in_bins, _BINS_SCHEMA)
            .repartition(num_partitions, *cell_keys)
            .groupBy(*cell_keys, "rank", "bin")
        )
        agg_fns = {"count": F.sum, "least": F.min, "most": F.max, "total": F.sum}
        bins = bins.agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        bracket_window = Window.partitionBy(*cell_keys, "rank")
        bins = bins.withColumn(
            "through", F.sum("count").over(bracket_window.orderBy("bin"))
        )
        contains_rank = F.col("rank").between(
            F.col("through") - F.col("count"), F.col("through") - 1
        )
        passes.append(
            checkpoint(
                bins.withColumn("total", F.sum("total").over(bracket_window)).where(
                    contains_rank
                )
            )
        )
        brackets = passes[-1].where(F.col("least") < F.col("most"))

    def dollars_at_rank(rank: Column) -> Column:
        return F.exp(F.max(F.when(F.col("rank") == rank, F.col("least"))))

    def interpolate_quantile(q: float) -> Column:
        lower = dollars_at_rank(F.floor(q * (n - 1)))
        upper = dollars_at_rank(F.ceil(q * (n - 1)))
        return lower + (upper - lower) * (q * (n - 1) % 1)

    bounds = [
        interpolate_quantile(q).alias(name) for name, q in INTERVAL_QUANTILES.items()
    ]
    intervals = (
        union_all(passes)
        .join(cells, cell_keys)
        .groupBy(*cell_keys, n)
        .agg(*bounds, (F.max("total") / n).alias("mean"))
    )
    return exploded.join(intervals, cell_keys).select("path", "pos", n, *STATISTICS)


def _count_in_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bin predictions per bracket. Values below it go to bin -1, values above are dropped. ``total`` is in dollars."""
    for batch in batches:
        for upc_index, path, brackets, draw_matrix in zip(*batch.columns):
            draw_matrix, histograms = to_matrix(draw_matrix.values), []
            for time_since_start, rank, lower, upper in map(
                dict.values, brackets.as_py()
            ):
                values = np.sort(
                    np.clip(
                        draw_matrix[:, 0] + time_since_start * draw_matrix[:, 1],
                        -_LOG_LIMIT,
                        _LOG_LIMIT,
                    )
                )
                values = values[values <= upper]
                bin_positions = (
                    (values - lower) / (upper - lower) * _BINS_PER_PASS
                    if math.isfinite(lower)
                    else 0
                )
                bins, starts, counts = np.unique(
                    np.where(values < lower, -1, bin_positions).astype(int),
                    True,
                    False,
                    True,
                )
                bin_stats = (
                    counts,
                    values[starts],
                    values[starts + counts - 1],
                    np.add.reduceat(np.exp(values), starts),
                )
                histograms.append(
                    np.broadcast_arrays(
                        np.int32(time_since_start), rank, bins, *bin_stats
                    )
                )
            columns = [np.concatenate(column) for column in zip(*histograms)]
            keys = [pa.repeat(key, len(columns[0])) for key in (upc_index, path)]
            yield pa.record_batch(
                [*keys, *columns],
                [field.split()[0] for field in _BINS_SCHEMA.split(",")],
            )


def _read_complete_draws(results: DrawFiles, observations: DataFrame) -> DataFrame:
    """Read each product's ``level``, ``trend`` and ``sigma``, keeping only draws valid for all products in the file."""
    layout = _element_layout(results).join(observations, _PRODUCT_KEYS, "left_semi")
    layout = layout.join(results.positions({"sigma_pos": NOISE}), "path")
    draw_values = results.read(
        layout, {"level": "level_pos", "trend": "trend_pos", "sigma": "sigma_pos"}
    )
    draw_values = checkpoint(
        draw_values.select(*_PRODUCT_KEYS, "line_no", "level", "trend", "sigma")
    )
    is_valid_draw = F.isnotnull("level") & F.isnotnull("trend") & (F.col("sigma") > 0)
    incomplete_draws = (
        draw_values.groupBy("path", "line_no")
        .agg(F.count_if(is_valid_draw).alias("n_sound"))
        .join(
            observations.groupBy("path").agg(F.max("upc_index").alias("n_products")),
            "path",
        )
        .where(F.col("n_sound") < F.col("n_products"))
    )
    return draw_values.join(incomplete_draws, ["path", "line_no"], "left_anti")


def _predict(obs_matrix: np.ndarray, draw_matrix: np.ndarray) -> np.ndarray:
    """Return expected log dollars, with one row per observation and one column per draw."""
    return draw_matrix[:, 0] + obs_matrix[:, :1] * draw_matrix[:, 1]


def _element_layout(results: DrawFiles) -> DataFrame:
    return element_positions(results, LEVEL, "level_pos").join(
        element_positions(results, TREND, "trend_pos"), _PRODUCT_KEYS
    )


def _pack_observations(results: DrawFiles, slices: DataFrame) -> DataFrame:
    """Pack fittable inputs' observations into arrays of up to ``_OBSERVATIONS_PER_ROW``, by result path and product."""
    slices = semi_join(key_by_result_path(slices), results.files.select("path"))
    slices = checkpoint(slices.select("path", "obs_offset", *GROWTH_FIELDS))
    slices = anti_join(
        slices,
        checkpoint(check_fittable(slices).where(~F.col("fittable")).select("path")),
    )
    return checkpoint(
        explode_input_observations(slices, GROWTH_FIELDS)
        .groupBy(
            "path", "upc_id", F.expr(f"pos div {_OBSERVATIONS_PER_ROW}").alias("part")
        )
        .agg(
            F.collect_list(F.struct("pos", "time_since_start", "dollars")).alias(
                "observations"
            )
        )
        .join(get_input_products(slices), ["path", "upc_id"])
    )


def _pack_draws(
    results: DrawFiles, draw_values: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Pack each product's complete draws of ``value_cols`` into one row, or one row per chunk for heavy files."""
    chunk_id = F.when(
        F.col("heavy"), F.expr(f"line_no div {GROUP_ROWS.of(draw_values.sparkSession)}")
    ).otherwise(0)
    complete_draw = F.when(
        F.isnotnull("level") & F.isnotnull("trend"), F.array(*value_cols)
    )
    grouped = results.heavy.mark(draw_values, "heavy").groupBy(
        *_PRODUCT_KEYS, chunk_id.alias("stretch")
    )
    return grouped.agg(F.collect_list(complete_draw).alias("draws")).where(
        F.size("draws") > 0
    )


def _join_draws(observations: DataFrame, draws: DataFrame) -> DataFrame:
    return observations.join(draws, _PRODUCT_KEYS).repartition(
        get_task_count(draws.sparkSession), *_PRODUCT_KEYS, "part", "stretch"
    )


def _reduce_per_observation(
    observations: DataFrame,
    draws: DataFrame,
    reducer: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``reducer`` per observation and chunk of draws; return ``path``, ``pos``, ``n_draws`` and ``output_cols``."""

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: double' for name in output_cols)}>>"
    )
    def reduce_draws(obs_batch: pa.Array, draw_batch: pa.Array) -> pa.Array:
        reduced = []
        for packed_obs, packed_draws in zip(obs_batch, draw_batch):
            obs_matrix, draw_matrix = to_matrix(packed_obs.values), to_matrix(
                packed_draws.values
            )
            batch_size = max(1, _MAX_BATCH_CELLS // len(draw_matrix))
            reduced += [
                np.stack(reducer(obs_matrix[i : i + batch_size], draw_matrix))
                for i in range(0, len(obs_matrix), batch_size)
            ]
        offsets = np.concatenate([[0], np.cumsum(obs_batch.value_lengths())]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(np.hstack(reduced)), output_cols)
        )

    def to_numeric_array(observation: Column) -> Column:
        return F.array(observation["time_since_start"], observation["dollars"])

    return (
        _join_draws(observations, draws)
        .withColumn(
            "found",
            reduce_draws(F.transform("observations", to_numeric_array), "draws"),
        )
        .withColumn("n_draws", F.size("draws").cast("bigint"))
        .select("path", "n_draws", F.inline(F.arrays_zip("observations", "found")))
        .select("path", "observations.pos", "n_draws", "found.*")
    )
