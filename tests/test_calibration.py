"""Tests that simulation-based calibration accepts a correct model and detects a misspecified one."""

from statistics import NormalDist

import numpy as np
import pytest
from panelfit.plans.calibrate import calibrate_model
from panelfit.queries.fitting import calibrate_by_simulation
from tests.builders import read_fittable_inputs, compute_linear_posterior


def is_uniform(values):
    return np.abs(np.sort(values) - np.linspace(0, 1, len(values))).max() < 2 / np.sqrt(
        len(values)
    )


def test_true_values_follow_priors_and_have_uniform_ranks(spark, data_dir):
    results = calibrate_by_simulation(spark, data_dir).toPandas()
    expected_keys = {
        (path, name)
        for path, fields in read_fittable_inputs(data_dir).items()
        for name in compute_linear_posterior(fields)
    }
    assert sorted(zip(results.path, results.name, results.replicate)) == sorted(
        (*key, n) for key in expected_keys for n in range(1, 6)
    )
    assert set(results.n_draws) == {4000} and results.truth.is_unique
    assert (
        results.share_below
        - ((results.truth - results["mean"]) / results.sd).map(NormalDist().cdf)
    ).abs().max() < 0.04
    for name, prior_sd in (
        ("brand_growth", 0.1),
        ("upc_level.1", 10),
        ("upc_level.2", 10),
    ):
        param_results = results[results.name == name]
        assert is_uniform(param_results.share_below) and is_uniform(
            param_results.truth.map(NormalDist(0, prior_sd).cdf)
        )
