"""Tests for sampler accuracy against exact posteriors and for error handling during model fitting."""

from dataclasses import replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from panelfit.queries import fitting
from panelfit.queries.preparation_sql import MODEL_INPUTS
from panelfit.settings import SamplingConfig
from tests.builders import (
    read_fittable_inputs,
    make_growth_input,
    compute_linear_posterior,
)
from tests.compare import run_sql

INPUTS = {
    "A/one row.R": make_growth_input([1]),
    "A/few.R": make_growth_input([30, 2, 12]),
    "B/blocks.R": make_growth_input([3] * 70),
}
SHORT_SAMPLING = SamplingConfig(chains=2, num_warmup=5, num_samples=10)


def compute_hierarchical_posterior(fields):
    """Compute posterior means and standard deviations by evaluating the dense Gaussian model over a variance grid."""
    y = np.log(fields["dollars"])
    level_design = pd.get_dummies(pd.factorize(np.array(fields["upc_id"]))[0]).to_numpy(
        float
    )
    trend_design = level_design * np.array(fields["time_since_start"])[:, None]
    n_products = level_design.shape[1]
    log_weights, means, second_moments = [], [], []
    for trend_var in np.exp(np.linspace(-13, -2, 45)):
        # Prior cross-covariance between the growth and trend parameters and the observations.
        cross_cov = (
            np.vstack([np.ones(n_products), 1 + trend_var * np.eye(n_products)])
            @ trend_design.T
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            100 * level_design @ level_design.T + trend_design @ cross_cov[1:]
        )
        cross_cov = cross_cov @ eigenvectors
        y_rotated = y @ eigenvectors
        for noise_var in np.exp(np.linspace(-6, 4, 250)):
            total_var = eigenvalues + noise_var
            log_prior = (
                -2 * np.log(noise_var * trend_var)
                - 0.1 / noise_var
                - 0.0001 / trend_var
            )
            log_weights.append(
                log_prior
                - (np.log(total_var).sum() + (y_rotated**2 / total_var).sum()) / 2
            )
            means.append([noise_var**0.5, *(cross_cov @ (y_rotated / total_var))])
            variances = [
                0,
                *(
                    np.array([1, *[1 + trend_var] * n_products])
                    - cross_cov**2 @ (1 / total_var)
                ),
            ]
            second_moments.append(np.square(means[-1]) + variances)
    mean, second_moment = (
        np.average(values, 0, np.exp(log_weights - max(log_weights)))
        for values in (means, second_moments)
    )
    names = [
        "brand_sigma",
        "brand_growth",
        *(f"upc_trend.{i + 1}" for i in range(n_products)),
    ]
    return dict(zip(names, zip(mean, np.sqrt(second_moment - mean**2))))


def test_growth_study_matches_exact_posteriors(spark, tables):
    groups = {
        (row["thg_category"], row["brand_id"]): row
        for row in run_sql(MODEL_INPUTS, tables).to_pylist()
    }
    for category, brand, n_upc, n_obs, n_draws, *quantiles in fitting.run_growth_study(
        spark, tables
    ).collect():
        fields = groups.pop((category, brand))
        exact_posterior = NormalDist(*compute_linear_posterior(fields)["brand_growth"])
        assert (n_upc, n_obs, n_draws) == (fields["n_upc"], fields["n_obs"], 4000)
        assert quantiles == pytest.approx(
            [exact_posterior.inv_cdf(q) for q in (0.1, 0.5, 0.9)],
            abs=0.15 * exact_posterior.stdev,
        )
    assert not groups


def test_hierarchical_fit_matches_grid_approximation(spark, odd_dir):
    inputs = read_fittable_inputs(odd_dir)
    expected = {
        (path, name): stats
        for path in inputs
        for name, stats in compute_hierarchical_posterior(inputs[path]).items()
    }
    for row in fitting.fit_hierarchical_growth(spark, odd_dir).collect():
        mean, sd = expected.pop((row.path, row.name))
        assert (
            abs(row.mean - mean) < 0.08 * sd and 1.8 < (row.high - row.low) / sd < 2.8
        )
    assert not expected


def test_program_runs_report_status_for_every_input(spark, odd_dir):
    inputs = read_fittable_inputs(odd_dir)
    paths = run_sql("FROM input_files", odd_dir)["path"].to_pylist()
    expected_statuses = {
        (path, "fitted" if path in inputs else "bad_input") for path in paths
    }
    fit_results = fitting.fit_user_model(spark, odd_dir).collect()
    assert {(row.path, row.status) for row in fit_results} == expected_statuses
    for row in (row for row in fit_results if row.path in inputs):
        mean, sd = compute_linear_posterior(inputs[row.path])[row.name]
        assert abs(row.mean - mean) < 0.2 * sd

    convergence_results = fitting.sample_until_converged(spark, odd_dir).collect()
    assert {(row.path, row.status) for row in convergence_results} == expected_statuses
    for row in (row for row in convergence_results if row.path in inputs):
        assert (
            row.converged
            and row.max_rhat < 1.05
            and row.n_draws == 8 * row.num_samples == 500 * 2**row.n_fits
        )
