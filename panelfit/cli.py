"""Command-line interface: ``python -m panelfit <job> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelfit.config import DATABASE, StudyConfig
from panelfit.operators.diagnostics import MAX_RHAT
from panelfit.operators.sales_history import QUARTER
from panelfit.plans.calibrate import calibrate_model
from panelfit.plans.combine import combine_chain_files
from panelfit.plans.compare import compare_versions
from panelfit.plans.fit import (
    fit_assigned,
    fit_inputs_until_converged,
    logged_inputs,
    refit_incomplete,
    resume_fitting,
    study_inputs,
)
from panelfit.plans.maintenance import apply_delivery, compact_panel, store_panel
from panelfit.plans.prepare import VERDICTS, prepare_inputs, refresh_inputs
from panelfit.plans.sales_data import (
    merge_observations,
    merged_observations,
    pull_panel,
)
from panelfit.plans.stored_fits import stored_run_log
from panelfit.plans.study import backtest_study, run_study, update_study
from panelfit.plans.summarize import summarize_results
from panelfit.plans.takeover import complete_studies
from panelfit.queries import fitting, growth, preparation, results
from panelfit.session import build_session
from panelfit.sources.bucketed import write_bucketed_sales
from panelfit.sources.stored_tables import StoredTable
from panelfit.sources.tables import read_table
from panelfit.streaming.runner import compact_outputs

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (preparation, growth, fitting, results)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

ARGUMENTS = {
    "source": {
        "help": f"folder of Parquet tables, the output of bucket, or '{DATABASE}' for the one in the settings"
    },
    "data": {"help": "folder of Parquet tables"},
    "folder": {"help": "the study's folder"},
    "manifests": {"help": "a manifest file, or a folder of them"},
    "chains": {"help": "folder of raw chain files"},
    "output": {"help": "folder to write to"},
    "category": {"help": "only this category"},
    "changes": {
        "help": "Parquet file or folder of changes; earlier ones need not be given again"
    },
    "panel": {"help": "the folder of a maintained panel"},
    "tables": {"help": "the folder of a study, a maintained panel or a stream"},
    "day": {
        "type": date.fromisoformat,
        "help": "the delivery's date in the history, as YYYY-MM-DD",
    },
    "cutoffs": {
        "type": int,
        "nargs": "+",
        "help": "the last period of each repeated study",
    },
    "horizon": {
        "type": int,
        "help": "how many later periods to predict (default %(default)s)",
    },
    "merged": {
        "help": "the output of merge, whose observations replace those of the source"
    },
    "max_samples": {
        "type": int,
        "help": "the most draws per chain (default %(default)s)",
    },
    "max_rhat": {
        "type": float,
        "help": "the split R-hat to get below (default %(default)s)",
    },
    "studies": {
        "nargs": "+",
        "help": "the study folders, if a location alone does not tell its own",
    },
    "replicates": {
        "type": int,
        "help": "simulated copies of each input (default %(default)s)",
    },
    "label": {"help": "the category of results that lie directly in the folder"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


def study(spark: SparkSession, config: StudyConfig, source: str, folder: str) -> None:
    """Prepare, fit and summarize in one restartable run."""
    study_spec = config.study(spark, source, folder)
    run_study(config.sales(spark, source), study_spec)


def update(
    spark: SparkSession, config: StudyConfig, source: str, folder: str, changes: str
) -> None:
    """Apply a change feed to a finished study, refit the affected groups and republish the summaries."""
    study_spec = config.study(spark, source, folder)
    update_study(config.sales(spark, source), spark.read.parquet(changes), study_spec)


def backtest(
    spark: SparkSession,
    config: StudyConfig,
    source: str,
    folder: str,
    cutoffs: list[int],
    horizon: int = QUARTER,
) -> None:
    """Rerun the study as of earlier periods, score it against subsequent sales and write the scores table."""
    study_spec = config.study(spark, source, folder)
    scores = backtest_study(config.sales(spark, source), study_spec, cutoffs, horizon)
    StoredTable(spark, f"{folder}/scores").replace(scores)


def compare(spark: SparkSession, config: StudyConfig, source: str, folder: str) -> None:
    """Refit a finished study with its edited model and write both versions to the comparison table."""
    StoredTable(spark, f"{folder}/comparison").replace(
        compare_versions(spark, config.study(spark, source, folder))
    )


def calibrate(
    spark: SparkSession,
    config: StudyConfig,
    folder: str,
    output: str,
    replicates: int = 5,
) -> None:
    """Fit sales simulated from the model and report how often its intervals cover the true values."""
    calibrate_model(
        study_inputs(spark, folder),
        output,
        config.model(),
        config.sampling(),
        replicates,
    )


def prepare(spark: SparkSession, config: StudyConfig, source: str, folder: str) -> None:
    """Screen the sales panel and write one model input per category and brand."""
    prepare_inputs(
        config.sales(spark, source),
        config.screening(),
        config.renames(spark, source),
        folder,
    )


def refresh(
    spark: SparkSession,
    config: StudyConfig,
    source: str,
    folder: str,
    merged: str | None = None,
) -> None:
    """Rewrite only the inputs that new sales data has changed."""
    sales = config.sales(spark, source)
    if merged:
        sales = sales.with_observations(merged_observations(spark, merged).read())
    refresh_inputs(sales, config.screening(), config.renames(spark, source), folder)


def fit(spark: SparkSession, config: StudyConfig, folder: str, manifests: str) -> None:
    """Fit the inputs listed in the manifests and write each result next to its input."""
    fit_assigned(spark, manifests, folder, config.model(), config.sampling())


def resume(
    spark: SparkSession,
    config: StudyConfig,
    folder: str,
    manifests: str,
    chains: str | None = None,
) -> None:
    """Resume an interrupted run: keep existing results, combine finished chains and fit the rest."""
    resume_fitting(spark, manifests, folder, chains, config.model(), config.sampling())


def finish(
    spark: SparkSession,
    config: StudyConfig,
    manifests: str,
    output: str,
    studies: Sequence[str] = (),
) -> None:
    """Complete and summarize interrupted studies whose inputs the manifests list by full path."""
    complete_studies(
        spark, manifests, output, config.model(), config.sampling(), studies
    )


def refit(spark: SparkSession, config: StudyConfig, folder: str) -> None:
    """Retry the groups marked incomplete in the study's run log, using new seeds."""
    run_log = stored_run_log(spark, folder).read()
    refit_incomplete(
        run_log,
        logged_inputs(run_log, folder),
        folder,
        config.model(),
        config.sampling(),
    )


def converge(
    spark: SparkSession,
    config: StudyConfig,
    folder: str,
    max_samples: int = 4000,
    max_rhat: float = MAX_RHAT,
) -> None:
    """Fit all inputs into the util/draws table, doubling the draws of groups that have not converged."""
    inputs = study_inputs(spark, folder)
    fit_inputs_until_converged(
        inputs, folder, config.model(), config.sampling(), max_samples, max_rhat
    )


def combine(spark: SparkSession, config: StudyConfig, chains: str, folder: str) -> None:
    """Combine each group's raw chain files into one result file."""
    combine_chain_files(spark, chains, folder, config.sampling().chains)


def summarize(
    spark: SparkSession,
    config: StudyConfig,
    folder: str,
    output: str,
    category: str | None = None,
    label: str = "",
) -> None:
    """Aggregate result files into a brand table and a product table per category."""
    summarize_results(spark, folder, output, category, label)


def pull(spark: SparkSession, config: StudyConfig, output: str) -> None:
    """Export the joined, unscreened panel from the SQL database."""
    pull_panel(spark, config.database(), config.screening().categories, output)


def bucket(spark: SparkSession, config: StudyConfig, source: str, output: str) -> None:
    """Copy the sales tables, bucketed by product, so that later jobs can screen them without a shuffle."""
    write_bucketed_sales(
        config.sales(spark, source), output, config.renames(spark, source)
    )


def maintain(spark: SparkSession, config: StudyConfig, source: str, panel: str) -> None:
    """Store the screened panel and its screening results, for deliveries to update incrementally."""
    store_panel(
        config.sales(spark, source),
        config.screening(),
        config.renames(spark, source),
        panel,
    )


def deliver(
    spark: SparkSession, config: StudyConfig, panel: str, changes: str, day: date
) -> None:
    """Apply one delivery of changes to a maintained panel and record which products were added, removed or changed."""
    apply_delivery(panel, spark.read.parquet(changes), day)


def compact(spark: SparkSession, config: StudyConfig, tables: str) -> None:
    """Compact each incrementally written table into a single folder. No rows change and nothing is deleted."""
    compact_outputs(spark, tables)
    for location in (tables, f"{tables}/{VERDICTS}"):
        compact_panel(spark, location)


def merge(spark: SparkSession, config: StudyConfig, data: str, output: str) -> None:
    """Merge the change feed into the observations, continuing from any previous merge in the same output."""
    previous_merge = merged_observations(spark, output)
    base_df = (
        previous_merge.read()
        if previous_merge.exists()
        else read_table(spark, data, "obs_table")
    )
    merge_observations(base_df, read_table(spark, data, "obs_feed"), output)


def report(
    spark: SparkSession,
    config: StudyConfig,
    name: str,
    data: str,
    output: str | None = None,
) -> None:
    """Run a report with the given or default settings, and store it or show its first rows."""
    accepts_settings = "settings" in inspect.signature(REPORTS[name]).parameters
    report_df = (
        REPORTS[name](spark, data, config.report_settings())
        if accepts_settings
        else REPORTS[name](spark, data)
    )
    if output:
        StoredTable(spark, output).replace(report_df)
    else:
        report_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters become positional arguments, and the rest become options."""
    parser = argparse.ArgumentParser(
        prog="panelfit", description="Brand growth studies on retail sales panels."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    stage_jobs = (
        prepare,
        refresh,
        fit,
        resume,
        finish,
        refit,
        converge,
        combine,
        summarize,
    )
    maintenance_jobs = pull, bucket, maintain, deliver, merge, compact
    for job in (
        study,
        update,
        backtest,
        compare,
        calibrate,
        *stage_jobs,
        *maintenance_jobs,
        report,
    ):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--settings", help="the study's TOML file")
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **ARGUMENTS[name])
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **ARGUMENTS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    settings_path = args.pop("settings")
    config = StudyConfig.load(settings_path) if settings_path else StudyConfig()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelfit").setLevel(logging.INFO)
    job(SparkSession.getActiveSession() or build_session(), config, **args)
