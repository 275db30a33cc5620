"""Tests for diagnostics and posterior reports on samples small enough to verify by hand. All files are synthetic."""

import math
from datetime import datetime
from statistics import NormalDist

import numpy as np
import pytest

from panelfit.functions.parameters import is_brand_or_product_name
from panelfit.operators import predictive
from panelfit.operators.chains import ChainFiles, read_chain_draws
from panelfit.operators.draws import DrawFiles
from panelfit.operators.inventory import parse_assignments, enrich_assignments
from panelfit.operators.model_inputs import GROWTH_FIELDS
from panelfit.operators.posterior import category_growth
from panelfit.operators.run_log import get_attempt_status, find_stragglers
from panelfit.streaming.runner import RUN_LOG_SCHEMA
from tests.builders import make_input_files, make_lines, make_growth_input
from tests.compare import assert_same_rows


def make_draws_csv(**columns):
    """Build the CSV text of a draws file, converting ``_1`` and ``_2`` in column names to the indices ``.1`` and ``.2``."""
    header = ",".join(
        ["lp__", *(name.replace("_1", ".1").replace("_2", ".2") for name in columns)]
    )
    return "\n".join(
        [header, *(",".join(map(str, [0, *draw])) for draw in zip(*columns.values()))]
    )


def make_results_and_inputs(spark, files):
    """Build draw files and input slices from ``{group: (input fields, draws CSV)}``."""
    results = DrawFiles(
        make_lines(
            spark,
            {f"{group}.csv": draws_csv for group, (_, draws_csv) in files.items()},
        )
    )
    inputs = make_input_files(
        spark, {f"{group}.R": fields for group, (fields, _) in files.items()}
    )
    return results, inputs.slices(GROWTH_FIELDS)


def make_single_product_input(ages, dollars):
    return {"upc_id": [7] * len(ages), "time_since_start": ages, "dollars": dollars}


def make_run_log(spark, attempts):
    """Build a run log DataFrame from ``{path: [(chain, seconds, exit code), ...]}``."""
    started_at = datetime(2022, 1, 1)
    rows = [
        (0, path, 1, chain, 1, 1, started_at, *outcome, None)
        for path in attempts
        for chain, *outcome in attempts[path]
    ]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def test_chain_draw_numbering_skips_comments_and_keeps_duplicates(spark):
    text = "# model\nlp__,tau,brand_g\n# adapted\n0,9,1.5\n\n0,9,1.5\n0,9\n0,9,inf"
    files = {"A/1_7_2.csv": text, "A/1_9.csv": text}
    actual = read_chain_draws(
        ChainFiles(make_lines(spark, files)), is_brand_or_product_name
    ).collect()
    assert_same_rows(
        actual,
        [
            ("A/1_7", 2, i + 1, "brand_g", value)
            for i, value in enumerate([1.5, 1.5, None, None])
        ],
    )


def test_fitted_values_are_interpolated_in_dollars(spark):
    # At age 0 the two complete draws predict 10 and 20, and at age 2 they predict 10 and 80.
    draws_csv = make_draws_csv(
        upc_level_1=[math.log(10), math.log(20), 1], upc_trend_1=[0, math.log(2), "nan"]
    )
    files = {
        "A/g": (make_single_product_input([0, 2], [11, 12]), draws_csv),
        "A/h": (make_single_product_input([0], [5]), make_draws_csv(upc_level_1=[1])),
    }
    expected = [
        ("A/g.csv", 1, 7, 11.0, 2, 11.0, 15.0, 19.0),
        ("A/g.csv", 2, 7, 12.0, 2, 17.0, 45.0, 73.0),
    ]
    actual = predictive.fitted_values(*make_results_and_inputs(spark, files)).collect()
    assert_same_rows(actual, [*expected, ("A/h.csv", 1, 7, 5.0, 0, None, None, None)])


def test_count_based_fitted_values_match_numpy_for_large_file(spark, small_limits):
    rng = np.random.default_rng(0)
    levels = np.append(rng.normal(2, 1e-3, 300).round(4), 40)
    trends = rng.normal(0, 1e-3, 301)
    files = {
        "g": (
            make_single_product_input([0, 5, 5], [1, 1, 1]),
            make_draws_csv(upc_level_1=levels, upc_trend_1=trends),
        )
    }
    actual = (
        predictive.fitted_values(*make_results_and_inputs(spark, files))
        .orderBy("pos")
        .select("low", "mean", "high")
        .collect()
    )
    dollars = [np.exp(levels + age * trends) for age in (0, 5, 5)]
    np.testing.assert_allclose(
        actual,
        [(np.quantile(d, 0.1), d.mean(), np.quantile(d, 0.9)) for d in dollars],
        1e-12,
    )


def test_information_criterion(spark):
    # One observation at log dollars 0 has log densities c and c - 2; the third draw is excluded because its sigma is 0.
    draws_csv = make_draws_csv(
        brand_sigma=[1, 1, 0], upc_level_1=[0, 1, 0], upc_trend_1=[0, 0.5, 0]
    )
    lppd = -math.log(2 * math.pi) / 2 + math.log((1 + math.exp(-2)) / 2)
    actual = predictive.information_criterion(
        *make_results_and_inputs(
            spark, {"g": (make_single_product_input([2], [1]), draws_csv)}
        )
    ).collect()
    assert_same_rows(actual, [("g.csv", 1, 2, lppd, 2.0, 2 * (2 - lppd))])


def test_predictive_checks_with_single_observation(spark):
    # The residuals are -1 and -2; a replicate exceeds each in magnitude with the two-sided normal tail probability.
    draws_csv = make_draws_csv(
        brand_sigma=[1, 1, 0], upc_level_1=[1, 2, 0], upc_trend_1=[0, 0, 0]
    )
    actual = predictive.predictive_checks(
        *make_results_and_inputs(
            spark, {"g": (make_single_product_input([0], [1]), draws_csv)}
        ),
        seed=1,
    ).collect()
    p_value = NormalDist().cdf(-1) + NormalDist().cdf(-2)
    expected = {
        "spread": (2, 2.5, p_value),
        "spike": (2, 1.5, p_value),
        "persistence": (2, 0, 1),
    }
    assert len(actual) == 3 and all(
        row[2:] == pytest.approx(expected[row.statistic], abs=0.02) for row in actual
    )


def test_predictive_checks_match_numpy_simulation(spark, either_limits):
    rng = np.random.default_rng(0)
    files = {}
    expected = {}
    for name, lengths in {"short": [3, 4], "long": [300, 20]}.items():
        fields = make_growth_input(lengths)
        product, age, y = (
            np.repeat([0, 1], lengths),
            np.array(fields["time_since_start"]),
            np.log(fields["dollars"]),
        )
        coefficients = np.array(
            [np.polyfit(age[product == i], y[product == i], 1) for i in (0, 1)]
        )
        trend, level, sigma = (
            np.tile(coefficients[:, 0], (30, 1)),
            rng.normal(coefficients[:, 1], 0.03, (30, 2)),
            [0.19] * 30,
        )
        columns = {
            f"upc_{param}_{i + 1}": draws[:, i]
            for param, draws in (("level", level), ("trend", trend))
            for i in (0, 1)
        }
        files[name] = fields, make_draws_csv(brand_sigma=sigma, **columns)
        is_same_product = np.diff(product) == 0
        observed, replicated = (
            [(r**2).mean(1), np.abs(r).max(1), (r[:, 1:] * r[:, :-1]) @ is_same_product]
            for r in (
                (y - level[:, product] - trend[:, product] * age) / 0.19,
                rng.normal(size=(20_000, len(y))),
            )
        )
        for statistic, observed_values, replicated_values in zip(
            predictive.CHECK_STATISTICS, observed, replicated
        ):
            expected[f"{name}.csv", statistic] = (
                observed_values.mean(),
                (replicated_values >= observed_values[:, None]).mean(),
            )
    for row in predictive.predictive_checks(
        *make_results_and_inputs(spark, files), seed=1
    ).collect():
        observed, p_value = expected.pop((row.path, row.statistic))
        assert row.observed == pytest.approx(observed) and row.p_value == pytest.approx(
            p_value, abs=0.03
        )
    assert not expected


def test_category_growth_weights_by_sales_and_recycles_shorter_file(spark):
    # With weights 1 and 3, the draws are (4 + 0) / 4, (-8 + 12) / 4 and (-4 + 0) / 4.
    files = {
        "A/g": (
            make_single_product_input([0], [1]),
            make_draws_csv(brand_growth=[4, "nan", -8, -4]),
        )
    }
    files["A/h"] = make_single_product_input([0, 1], [1, 2]), make_draws_csv(
        brand_growth=[0, 4]
    )
    assert_same_rows(
        category_growth(*make_results_and_inputs(spark, files)).collect(),
        [("A", 2, 4.0, 3, -0.6, 1 / 3, 1.0, 2 / 3)],
    )


def test_detects_straggler_chains(spark):
    def make_successful_runs(*durations):
        return [
            (chain + 1, float(seconds), 0) for chain, seconds in enumerate(durations)
        ]

    attempts = {
        "on the cutoff": make_successful_runs(1, 2, 3, 4, 5, 6, 10, 10),
        "just above": make_successful_runs(1, 2, 3, 4, 5, 6, 10.001, 10),
        "sixth is later": [
            *make_successful_runs(1, 1, 1, 1, 5, 6),
            (7, 1.0, 70),
            (9, 1.0, 0),
        ],
        "no quorum": make_successful_runs(1, 1, 1, 1, 1),
    }
    expected = [("on the cutoff", 10.0, [], False), ("just above", 10.0, [7], True)]
    expected.append(("sixth is later", 6.0, [7, 8], True))
    assert_same_rows(
        find_stragglers(make_run_log(spark, attempts)).drop("attempt").collect(),
        expected,
    )


def test_chain_is_ok_if_any_run_succeeds(spark):
    attempts = {
        "a": [(1, 1.0, 70), (1, 1.0, 0), (2, 1.0, 0)],
        "b": [(2, 1.0, -9), (3, 1.0, 0)],
        "c": [(1, None, None)],
    }
    actual = (
        get_attempt_status(make_run_log(spark, attempts), chains=2)
        .drop("attempt", "started_at")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            ("a", 2, 0, 0, "complete"),
            ("b", 0, 1, 1, "failed"),
            ("c", 0, 0, 2, "running"),
        ],
    )


def test_parses_manifest_paths(spark):
    lines = make_lines(spark, {"one": "A/B/1_Co..R\nab\n.hidden", "two": "A/B/1_Co..R"})
    lines = lines.withColumnRenamed("path", "manifest")
    actual = enrich_assignments(
        parse_assignments(lines),
        spark.createDataFrame([("A/B/1_Co..R",)], "path string"),
    ).collect()
    duplicate_fields = ("A/B/1_Co..R", "A/B", "1_Co.", "A/B/1_Co..csv", True, 2)
    hidden_file_row = ("one", 3, ".hidden", "", ".hidden", "/.hidden.csv", False, 1)
    assert_same_rows(
        actual,
        [("one", 1, *duplicate_fields), ("two", 1, *duplicate_fields), hidden_file_row],
    )
