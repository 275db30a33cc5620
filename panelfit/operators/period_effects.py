"""A weekly demand index per category that controls for changes in product mix.

Log dollars are modeled as a product fixed effect plus a period fixed effect. Each product's effect can be
eliminated using only its own rows, which leaves one normal equation per calendar period. Tasks sum these
equations over hash buckets of products, and the resulting small system is solved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.functions.arrays import to_list_array, to_vector
from panelfit.operators.panel import select_product_keys, aggregate_weekly_sales
from panelfit.session import get_task_count

# (periods, matrix), with one matrix row per period: its coefficients, right-hand side and product count.
NormalEquations = tuple[np.ndarray, np.ndarray]


def compute_demand_index(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``n_upcs`` and ``demand_index`` per category and period.

    The index has geometric mean 1 over each set of periods connected by shared products.
    """

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = []
        for batch in batches:
            acc = [
                reduce(
                    _merge_equations,
                    [*acc, _build_equations(batch["periods"], batch["logs"])],
                )
            ]
        periods, matrix = acc[0]
        columns = {
            "periods": to_list_array([periods]),
            "rows": to_list_array([matrix.ravel()]),
        }
        yield pa.record_batch({"thg_category": batch["thg_category"][:1], **columns})

    def solve_category(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = []
        for batch in batches:
            partials = zip(
                map(to_vector, batch["periods"]), map(to_vector, batch["rows"])
            )
            acc = [
                reduce(
                    _merge_equations,
                    [
                        *acc,
                        *(
                            (periods, matrix.reshape(len(periods), -1))
                            for periods, matrix in partials
                        ),
                    ],
                )
            ]
        periods, matrix = acc[0]
        columns = {
            "t": periods,
            "n_upcs": matrix[:, -1].astype(np.int64),
            "demand_index": np.exp(_solve_period_effects(matrix)),
        }
        yield pa.record_batch(
            {
                "thg_category": pa.repeat(batch["thg_category"][0], len(periods)),
                **columns,
            }
        )

    series = F.collect_list(
        F.struct(F.col("t").cast("int").alias("t"), F.log("dollars").alias("log"))
    )
    return (
        aggregate_weekly_sales(observations)
        .groupBy("upc_id")
        .agg(series["t"].alias("periods"), series["log"].alias("logs"))
        .join(select_product_keys(products, ["thg_category"]), "upc_id")
        .withColumn(
            "share",
            F.pmod(F.xxhash64("upc_id"), F.lit(get_task_count(products.sparkSession))),
        )
        .groupBy("thg_category", "share")
        .applyInArrow(
            aggregate_bucket,
            "thg_category string, periods array<int>, rows array<double>",
        )
        .groupBy("thg_category")
        .applyInArrow(
            solve_category,
            "thg_category string, t int, n_upcs bigint, demand_index double",
        )
    )


def _build_equations(periods: pa.Array, log_dollars: pa.Array) -> NormalEquations:
    """Build the normal equations for a batch of products from each product's periods and log dollars."""
    lengths = periods.value_lengths().to_numpy()
    y = log_dollars.flatten().to_numpy()
    product_idx = np.repeat(np.arange(len(lengths)), lengths)
    unique_periods, period_idx = np.unique(
        periods.flatten().to_numpy(), return_inverse=True
    )
    incidence = np.zeros((len(lengths), len(unique_periods)))
    incidence[product_idx, period_idx] = 1
    counts = incidence.sum(axis=0)
    rhs = np.bincount(
        period_idx, y - (np.bincount(product_idx, y) / lengths)[product_idx]
    )
    return unique_periods, np.column_stack(
        [np.diag(counts) - (incidence.T / lengths) @ incidence, rhs, counts]
    )


def _merge_equations(
    first: NormalEquations, second: NormalEquations
) -> NormalEquations:
    all_periods = np.union1d(first[0], second[0])
    merged = np.zeros((len(all_periods), len(all_periods) + 2))
    for periods, matrix in (first, second):
        indices = np.searchsorted(all_periods, periods)
        merged[np.ix_(indices, [*indices, -2, -1])] += matrix
    return all_periods, merged


def _solve_period_effects(matrix: np.ndarray) -> np.ndarray:
    """Solve the normal equations for the period effects.

    Only differences between connected periods are identified, so each connected component is constrained to mean 0.
    """
    coefficients = matrix[:, :-2]
    reachable = ((coefficients != 0) | np.eye(len(matrix), dtype=bool)).astype(float)
    while not np.array_equal(expanded := np.sign(reachable @ reachable), reachable):
        reachable = expanded
    weight = matrix[:, -1].mean() / reachable.sum(axis=1)
    return np.linalg.solve(coefficients + weight * reachable, matrix[:, -2])
