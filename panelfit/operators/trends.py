"""Fast growth estimates that do not require sampling.

The least-squares fits need only each product's centred sums of squares and cross-products, which Spark merges
across tasks, so they run as ordinary aggregations regardless of product or brand size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.operators.panel import GROUP_KEYS, is_valid, select_product_keys
from panelfit.operators.sales_history import QUARTER, YEAR
from panelfit.operators.skew import lookup_join
from panelfit.operators.solver import solve_groups
from panelfit.session import checkpoint

MIN_SLOPE_VARIANCE = 1e-8
MIN_STD_ERROR = 1e-6

_LEAST_SQUARES, _NEWTON, _REWEIGHTED = range(3)


def product_moments(
    observations: DataFrame, variables: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_obs`` and the centred sum of cross-products ``<a>_<b>`` for each pair of variables, per product."""
    moments = [
        F.regr_sxy(a, b).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(variables, 2)
    ]
    valid_obs = observations.where(is_valid()).select(
        "upc_id", "t", *[v.alias(name) for name, v in variables.items()]
    )
    return valid_obs.groupBy("upc_id").agg(
        F.count("*").alias("n_obs"), *moments, *extra_aggs
    )


def group_trends(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each group's weekly growth in log dollars and its standard error, with product fixed effects."""
    has_multiple_periods = (F.min("t") < F.max("t")).cast("int").alias("varies")
    groups = _sum_moments_by_group(
        product_moments(observations, _trend_variables(), has_multiple_periods),
        products,
    )
    degrees_of_freedom = F.col("n_obs") - F.col("n_upc") - 1
    std_error = F.when(
        degrees_of_freedom >= 1, F.sqrt(_slope_variance(degrees_of_freedom))
    )
    return groups.where(F.col("varies") > 0).select(
        *GROUP_KEYS,
        "n_upc",
        "n_obs",
        F.round(F.try_divide("x_y", "x_x"), 10).alias("growth"),
        F.when(std_error < MIN_STD_ERROR, 0.0).otherwise(std_error).alias("std_error"),
    )


def price_and_distribution_effects(
    observations: DataFrame,
    products: DataFrame,
    penalty: float = 0.01,
    min_obs: int = QUARTER,
) -> DataFrame:
    """Fit a ridge regression of log units on log price, log distribution and time in years for each group."""
    terms = {
        "price_elasticity": F.log("dollars") - F.log("units"),
        "acv_elasticity": F.log("acv"),
        "yearly_growth": F.col("t") / YEAR,
    }
    groups = _sum_moments_by_group(
        product_moments(observations, {**terms, "y": F.log("units")}), products
    )
    penalised = groups.withColumns(
        {f"{term}_{term}": F.col(f"{term}_{term}") + penalty for term in terms}
    )
    coefficients = _solve_normal_equations(
        penalised.where(F.col("n_obs") >= min_obs), list(terms), "y"
    )
    return coefficients.select(
        *GROUP_KEYS, "n_obs", *[F.round(term, 8).alias(term) for term in terms]
    )


def robust_growth(
    observations: DataFrame, scale: float = 0.2, min_periods: int = QUARTER
) -> DataFrame:
    """Fit each product's trend with a pseudo-Huber loss, which grows linearly beyond ``scale`` to downweight outliers."""
    valid_obs = observations.where(is_valid()).select(
        "upc_id", "t", F.log("dollars").alias("y")
    )
    products = valid_obs.groupBy("upc_id").agg(
        F.count("*").alias("n_rows"), F.min("t").alias("start"), _count_periods()
    )
    eligible = checkpoint(products.where(F.col("n_periods") >= min_periods))
    intercept = F.get("state", 0)
    slope = F.get("state", 1)
    return solve_groups(valid_obs, eligible, "upc_id", RobustLineSolver(scale)).select(
        "upc_id",
        F.col("n_rows").alias("n_obs"),
        F.exp(intercept + slope * F.col("start")).alias("start_dollars"),
        F.exp(QUARTER * slope).alias("quarterly_factor"),
    )


def pool_trends(
    observations: DataFrame, products: DataFrame, min_periods: int = QUARTER
) -> DataFrame:
    """Estimate each product's quarterly growth factors: unpooled, brand mean, and shrunk toward the brand mean."""
    variance = F.greatest(
        _slope_variance(F.col("n_obs") - 2), F.lit(MIN_SLOPE_VARIANCE)
    )
    slopes = checkpoint(
        product_moments(observations, _trend_variables(), _count_periods())
        .where(F.col("n_periods") >= min_periods)
        .select(
            "upc_id",
            F.try_divide("x_y", "x_x").alias("slope"),
            variance.alias("variance"),
        )
        .join(select_product_keys(products, ["brand_id"]), "upc_id")
    )
    brands = slopes.groupBy("brand_id").agg(F.count("*").alias("n_rows"))
    between_var = F.get("state", 0)
    mean = F.get("state", 1)
    slope = F.col("slope")
    trends = {
        "own": slope,
        "brand": mean,
        "pooled": mean
        + (slope - mean) * between_var / (between_var + F.col("variance")),
    }
    brand_states = checkpoint(
        solve_groups(slopes, brands, "brand_id", BetweenVarianceSolver()).select(
            "brand_id", "state"
        )
    )
    return lookup_join(slopes, brand_states, ["brand_id"], ["upc_id"]).select(
        "upc_id",
        "brand_id",
        *[
            F.exp(QUARTER * trend).alias(f"{name}_factor")
            for name, trend in trends.items()
        ],
    )


@dataclass(frozen=True)
class RobustLineSolver:
    """Minimises the sum of ``sqrt(scale**2 + residual**2)`` by Newton's method, starting from least squares.

    Safeguarded steps use iteratively reweighted least squares, which lowers the loss monotonically, and stop when it
    no longer decreases. The state holds the candidate intercept and slope, the best intercept and slope so far, the
    best loss, and the type of the next step.
    """

    scale: float
    columns = ("t", "y")
    start = (0, 0, 0, 0, np.inf, _LEAST_SQUARES)
    n_terms = 6

    def terms(self, rows: np.ndarray, states: np.ndarray) -> np.ndarray:
        x, y = rows.T
        residual = y - states[:, 0] - states[:, 1] * x
        step_type = states[:, 5]
        loss = np.hypot(self.scale, residual)
        weight = np.where(step_type == _LEAST_SQUARES, 1, 1 / loss)
        score = weight * residual
        hess = np.where(step_type == _NEWTON, self.scale**2 / loss**3, weight)
        return np.column_stack([loss, score, score * x, hess, hess * x, hess * x * x])

    def advance(
        self, states: np.ndarray, totals: np.ndarray, safeguarded: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        loss, score, score_x, hess, hess_x, hess_xx = totals.T
        candidate = states[:, :2]
        best = states[:, 2:4]
        best_loss = states[:, 4]
        step_type = states[:, 5]
        slope_step = (score_x - score * hess_x / hess) / (hess_xx - hess_x**2 / hess)
        step = np.column_stack([(score - slope_step * hess_x) / hess, slope_step])
        next_type = np.full(len(states), _REWEIGHTED if safeguarded else _NEWTON)
        next_states = np.column_stack(
            [
                candidate + step,
                candidate,
                np.where(step_type == next_type, loss, np.inf),
                next_type,
            ]
        )
        if safeguarded:
            next_states[step_type != _REWEIGHTED, :2] = best[step_type != _REWEIGHTED]
            return next_states, (step_type == _REWEIGHTED) & ~(loss < best_loss)
        improved = loss <= best_loss * (1 + 1e-12)
        backtracked = np.column_stack([best + (candidate - best) / 4, states[:, 2:]])
        expected_gain = score * step[:, 0] + score_x * step[:, 1]
        return np.where(improved[:, None], next_states, backtracked), (
            step_type == _NEWTON
        ) & improved & (expected_gain < 1e-14 * loss)


class BetweenVarianceSolver:
    """Estimates the between-product variance of a brand's slopes, at which the Q statistic equals its expectation
    (Paule and Mandel, 1982). The state holds that variance, the weighted mean slope and two bounds on the variance.

    Q is the weighted sum of squared deviations. Its reciprocal is concave in the variance, so Newton's method on it
    cannot overshoot. Safeguarded steps double the variance until the root is bracketed, and then bisect.
    """

    columns = ("slope", "variance")
    start = (0, 0, 0, np.inf)
    n_terms = 7

    def terms(self, rows: np.ndarray, states: np.ndarray) -> np.ndarray:
        resid = rows[:, 0] - states[:, 1]
        w = 1 / (rows[:, 1] + states[:, 0])
        return np.column_stack(
            [
                np.ones(len(w)),
                w,
                w * resid,
                w * resid**2,
                w**2,
                w**2 * resid,
                (w * resid) ** 2,
            ]
        )

    def advance(
        self, states: np.ndarray, totals: np.ndarray, safeguarded: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        k, w, w_resid, w_resid2, ww, ww_resid, ww_resid2 = totals.T
        (candidate, mean, low, high), shift = states.T, w_resid / w
        q = w_resid2 - shift * w_resid
        neg_dq = ww_resid2 - 2 * shift * ww_resid + shift**2 * ww
        if safeguarded:
            low, high = np.where(q > k - 1, (candidate, high), (low, candidate))
            between_var = np.minimum((low + high) / 2, 2 * low + k / w)
            return np.column_stack([between_var, mean + shift, low, high]), ~(
                high - low > 1e-11 * k / w
            )
        can_step = (k > 1) & (neg_dq > 0) & (q > 0)
        step = np.divide(
            q * (q - k + 1), (k - 1) * neg_dq, out=np.zeros(len(k)), where=can_step
        )
        between_var = np.maximum(candidate + step, 0)
        converged = (np.abs(between_var - candidate) <= 1e-11 * k / w) & (
            np.abs(shift) <= 1e-12
        )
        return np.column_stack([between_var, mean + shift, low, high]), converged


def _trend_variables() -> dict[str, Column]:
    return {"x": F.col("t").cast("double"), "y": F.log("dollars")}


def _count_periods() -> Column:
    """Count distinct periods. The size of the collected set is bounded by the number of calendar periods."""
    return F.size(F.collect_set("t")).alias("n_periods")


def _slope_variance(degrees_of_freedom: Column) -> Column:
    residual_ss = F.greatest(
        F.col("y_y") - F.try_divide(F.col("x_y") ** 2, "x_x"), F.lit(0)
    )
    return F.try_divide(residual_ss, degrees_of_freedom * F.col("x_x"))


def _sum_moments_by_group(moments: DataFrame, products: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in moments.columns if name != "upc_id"]
    groups = moments.join(select_product_keys(products, GROUP_KEYS), "upc_id").groupBy(
        *GROUP_KEYS
    )
    return groups.agg(F.count("*").alias("n_upc"), *totals)


def _solve_normal_equations(
    moments: DataFrame, terms: Sequence[str], target: str
) -> DataFrame:
    """Add a coefficient column per term, using recursive Gaussian elimination and back substitution."""

    def get_moment(a: str, b: str) -> Column:
        return F.col(f"{a}_{b}")

    first, *rest = terms
    pivot = get_moment(first, first)
    if rest:
        pairs = combinations_with_replacement([*rest, target], 2)
        reduced = {
            f"{a}_{b}": get_moment(a, b)
            - get_moment(first, a) * get_moment(first, b) / pivot
            for a, b in pairs
        }
        moments = _solve_normal_equations(moments.withColumns(reduced), rest, target)
    explained = sum(
        (get_moment(first, term) * F.col(term) for term in rest), F.lit(0.0)
    )
    return moments.withColumn(first, (get_moment(first, target) - explained) / pivot)
