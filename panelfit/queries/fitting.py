"""Queries for model fitting and for diagnostics based on run logs and output files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.models import HierarchicalGrowth, LinearGrowth
from panelfit.models.external import example_program
from panelfit.operators import chains, diagnostics, inventory, run_log
from panelfit.operators.panel import GROUP_KEYS
from panelfit.operators.sales_history import QUARTER
from panelfit.operators.summaries import STATISTICS, pivot_summary
from panelfit.operators.tiles import summarize_draws
from panelfit.plans import calibrate, compare, fit, imports, study
from panelfit.queries.standard import HOLDOUT_CUTOFF, DEFAULT_SETTINGS, ReportSettings
from panelfit.session import new_temp_path
from panelfit.sources.tables import (
    read_archived_chains,
    read_archived_input_files,
    read_archived_inputs,
    read_sales,
    read_table,
)


def run_growth_study(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the study end to end on the sales tables and return a growth interval per category and brand."""
    summary_df = study.run_study(
        read_sales(spark, data_dir), _create_study(spark, data_dir, settings)
    )
    count_cols = {
        name: F.col(name).cast("int") for name in ("n_upc", "n_obs", "n_draws")
    }
    return pivot_summary(
        summary_df.where(F.col("level") == "brand").withColumns(count_cols),
        [*GROUP_KEYS, *count_cols],
        ["brand_growth"],
    )


def update_growth_study(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a study, apply the change feed and return one row per brand or product and parameter."""
    sales = read_sales(spark, data_dir)
    study_config = _create_study(spark, data_dir, settings)
    study.run_study(sales, study_config)
    updated_df = study.update_study(
        sales, read_table(spark, data_dir, "obs_feed"), study_config
    )
    return updated_df.selectExpr(
        *GROUP_KEYS,
        "param",
        "entity_id",
        "action",
        "entity_obs AS n_obs",
        "n_draws",
        *STATISTICS,
    )


def backtest_growth_study(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest next-quarter forecasts, with a cutoff at the end of each of the three quarters before the last."""
    cutoffs = range(HOLDOUT_CUTOFF - 2 * QUARTER, HOLDOUT_CUTOFF + 1, QUARTER)
    return study.backtest_study(
        read_sales(spark, data_dir),
        _create_study(spark, data_dir, settings),
        cutoffs,
        QUARTER,
    )


def compare_model_versions(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a baseline linear growth study, refit it with ``settings.model`` and compare the results per group.

    If no model is configured, the candidate model adds a distribution effect and halves the noise.
    """
    baseline_study = _create_study(spark, data_dir, replace(settings, model=None))
    study.run_study(read_sales(spark, data_dir), baseline_study)
    candidate_model = settings.model or LinearGrowth(
        noise_sd=0.5, with_distribution=True
    )
    return compare.compare_versions(
        spark, replace(baseline_study, model=candidate_model)
    )


def calibrate_by_simulation(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the true parameter values among their posterior draws, using five simulated replicates per input."""
    inputs = read_archived_input_files(spark, data_dir)
    model = settings.model or LinearGrowth(growth_sd=0.1)
    ranks_df = calibrate.calibrate_model(
        inputs,
        new_temp_path(spark, "calibration"),
        model,
        settings.sampling,
        replicates=5,
    )
    return ranks_df.select(
        "path", "replicate", "name", "truth", "n_draws", "mean", "sd", "share_below"
    )


def fit_hierarchical_growth(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the hierarchical model and return intervals for brand growth, noise and each product's trend."""
    inputs = read_archived_input_files(spark, data_dir)
    fit_result = fit.fit_inputs(
        inputs, new_temp_path(spark, "fit"), HierarchicalGrowth(), settings.sampling
    )
    is_reported_param = F.col("name").isin("brand_growth", "brand_sigma") | F.col(
        "name"
    ).startswith("upc_trend.")
    return (
        summarize_draws(fit_result.draws)
        .where(is_reported_param)
        .select("path", "name", "n_draws", *STATISTICS)
    )


def fit_user_model(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit ``settings.model`` to every input, defaulting to the bundled example program.

    Returns one row per input and parameter. An input that was not fitted gets a single row with the reason.
    """
    inputs = read_archived_input_files(spark, data_dir)
    model = settings.model or example_program()
    fit_result = fit.fit_inputs(
        inputs, new_temp_path(spark, "fit"), model, settings.sampling
    )
    summary_df = fit_result.groups.join(
        summarize_draws(fit_result.draws).drop("n_draws"), "path", "left"
    )
    return summary_df.select(
        "path", "status", "final_attempt", "name", "n_draws", *STATISTICS, "sd"
    )


def sample_until_converged(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit with short chains, refit only unconverged inputs with longer chains and return one row per input."""
    inputs = read_archived_input_files(spark, data_dir)
    model = settings.model or example_program()
    initial_sampling = replace(settings.sampling, num_warmup=125, num_samples=125)
    output_dir = new_temp_path(spark, "fit")
    fit_result = fit.fit_inputs_until_converged(
        inputs, output_dir, model, initial_sampling, max_samples=1000, max_rhat=1.05
    )
    return fit_result.groups.select(
        "path", "status", "n_fits", "num_samples", "n_draws", "max_rhat", "converged"
    )


def validate_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the completeness and consistency of every model input."""
    return imports.quarantine_inputs(
        read_archived_inputs(spark, data_dir), new_temp_path(spark, "checked")
    )


def validate_chain_files(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the validation status of each group's chain files (eight by default)."""
    return chains.chain_file_verdicts(
        read_archived_chains(spark, data_dir, settings.sampling.chains)
    )


def result_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each group has an input file, chain files, a result file and a manifest entry."""
    return inventory.build_study_inventory(
        read_table(spark, data_dir, "input_files"),
        inventory.file_sizes(read_table(spark, data_dir, "draw_lines")),
        inventory.file_sizes(read_table(spark, data_dir, "chain_lines")),
        inventory.parse_assignments(read_table(spark, data_dir, "manifest_lines")),
    )


def complete_groups(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether each group is ready to publish, and from which attempt."""
    chain_runs_df = read_table(spark, data_dir, "chain_runs")
    return run_log.get_group_completion(chain_runs_df, settings.sampling.chains).drop(
        "last_attempt"
    )


def fit_time_report(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the time each attempt took to complete half of its chains and all of its chains."""
    return run_log.compute_fit_times(
        read_table(spark, data_dir, "chain_runs"), settings.sampling.chains
    )


def straggler_attempts(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag attempts that should be stopped and retried, and list their straggler chains."""
    return run_log.find_stragglers(
        read_table(spark, data_dir, "chain_runs"), settings.sampling.chains
    )


def chain_convergence(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute split R-hat per parameter for every group with chain files."""
    return diagnostics.chain_convergence(
        read_archived_chains(spark, data_dir, settings.sampling.chains)
    )


def effective_sample_size(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the effective sample size (ESS) of each brand and product parameter."""
    return diagnostics.effective_sample_size(
        read_archived_chains(spark, data_dir, settings.sampling.chains)
    )


def sampler_diagnostics(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report divergences, maximum tree depth hits and E-BFMI for each chain."""
    options = {**DEFAULT_SETTINGS.sampling.options, **settings.sampling.options}
    chain_files = read_archived_chains(spark, data_dir, settings.sampling.chains)
    return diagnostics.sampler_diagnostics(chain_files, options["max_depth"])


def _create_study(
    spark: SparkSession, data_dir: str, settings: ReportSettings
) -> study.Study:
    renames = settings.renames_for(spark, data_dir)
    model = settings.model or LinearGrowth()
    return study.Study(
        new_temp_path(spark, "study"),
        settings.screening,
        renames,
        model,
        settings.sampling,
        str(data_dir),
    )
