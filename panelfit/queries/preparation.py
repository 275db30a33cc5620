"""Queries that validate and screen the sales panel and build model inputs from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.operators import categories, quality, screening_reports
from panelfit.operators.feed import merge_feed, touched_products, weekly_deliveries
from panelfit.operators.model_inputs import assemble_inputs
from panelfit.operators.panel import GROUP_KEYS, OBSERVATION_COLUMNS, is_valid
from panelfit.operators.runs import list_runs
from panelfit.operators.sales_history import QUARTER, YEAR
from panelfit.operators.screening import check_products, screen, screen_panel
from panelfit.plans import maintenance, prepare, sales_data
from panelfit.queries.standard import CURRENT_YEAR, DEFAULT_SETTINGS, ReportSettings
from panelfit.session import new_temp_path
from panelfit.sources.study_files import read_input_files
from panelfit.sources.tables import read_sales, read_table


def modelled_groups(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return product counts, observation counts and dollar sales for each category and brand that passes screening."""
    panel = screen_panel(read_sales(spark, data_dir), settings.screening)
    return (
        categories.apply_category_renames(panel, settings.renames_for(spark, data_dir))
        .groupBy(*GROUP_KEYS, "brandhigh")
        .agg(
            F.count_distinct("upc_id").alias("n_upc"),
            F.count("*").alias("n_obs"),
            F.round(F.sum("dollars"), 2).alias("dollars"),
        )
    )


def export_screened_panel(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen, recategorize and export the panel, returning one row per retained observation."""
    sales = read_sales(spark, data_dir)
    renames = settings.renames_for(spark, data_dir)
    panel = prepare.export_panel(
        sales, settings.screening, renames, new_temp_path(spark, "panel")
    )
    return panel.select(
        *OBSERVATION_COLUMNS, "brand_id", "thg_category", "brandhigh", "conseq"
    )


def prepare_model_inputs(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the preparation pipeline and return one row per group, read back from its generated input file."""
    sales = read_sales(spark, data_dir)
    renames = settings.renames_for(spark, data_dir)
    study_dir = new_temp_path(spark, "study")
    groups = prepare.prepare_inputs(sales, settings.screening, renames, study_dir)
    count_cols = [F.get(name, 0).alias(name.lower()) for name in ("N_upc", "N_obs")]
    vector_cols = [
        "obs_id",
        "upc_id",
        "t",
        "time_since_start",
        "upc_in_brand",
        "dollars",
        "units",
        "acv",
        "avgunitprice",
    ]
    inputs_df = assemble_inputs(read_input_files(spark, study_dir)).select(
        "path", *count_cols, "obs_per_upc", *vector_cols
    )
    return (
        groups.select(*GROUP_KEYS, "path")
        .join(inputs_df, "path")
        .select(*GROUP_KEYS, *inputs_df.columns)
    )


def refresh_changed_inputs(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the inputs, apply the change feed, rewrite the changed inputs and return each group's status."""
    sales = read_sales(spark, data_dir)
    renames = settings.renames_for(spark, data_dir)
    study_dir = new_temp_path(spark, "study")
    prepare.store_inputs(
        prepare.study_series(sales, settings.screening, renames, study_dir), study_dir
    )
    merged_df, resolved_changes_df = merge_feed(
        sales.observations, read_table(spark, data_dir, "obs_feed")
    )
    affected_products = touched_products(resolved_changes_df)
    return prepare.refresh_inputs(
        sales.with_observations(merged_df),
        settings.screening,
        renames,
        study_dir,
        affected_products,
    )


def maintain_screened_panel(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the screened panel, apply the feed in weekly batches and return added, removed or changed products."""
    sales = read_sales(spark, data_dir)
    renames = settings.renames_for(spark, data_dir)
    panel_dir = new_temp_path(spark, "panel")
    screening_results = maintenance.store_panel(
        sales, settings.screening, renames, panel_dir
    )
    for week_start, batch_df in weekly_deliveries(
        read_table(spark, data_dir, "obs_feed")
    ):
        maintenance.apply_delivery(panel_dir, batch_df, week_start)
    return screening_results.history.read()


def merge_observation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the observations and label each row as inserted, updated or kept."""
    observations = read_table(spark, data_dir, "obs_table")
    feed = read_table(spark, data_dir, "obs_feed")
    return sales_data.merge_observations(
        observations, feed, new_temp_path(spark, "merged")
    )


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid observations and return one row per observation and failed check."""
    invalid_df = sales_data.quarantine_observations(
        read_sales(spark, data_dir), new_temp_path(spark, "checked")
    )
    return invalid_df.select(
        "obs_id", F.explode("problems").alias("problem"), "upc_id", "t"
    )


def screening_funnel(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the observations, products and brands remaining after each screening step."""
    return screening_reports.screening_funnel(
        read_sales(spark, data_dir), settings.screening
    )


def period_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's runs of consecutive periods and flag the run selected for modelling."""
    return list_runs(read_table(spark, data_dir, "obs_table").where(is_valid()))


def upc_checks(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each product's longest run against the dollar, unit and period thresholds."""
    return check_products(
        read_table(spark, data_dir, "obs_table"), settings.screening
    ).drop("run", "window_dollars")


def brand_checks(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that each brand's name is allowed and its retained products meet the evaluation-window sales threshold."""
    return screen(read_sales(spark, data_dir), settings.screening).brands()


def observation_drop_reasons(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each observation as kept or with the screening step that dropped it."""
    return screening_reports.drop_reasons(
        read_sales(spark, data_dir), settings.screening
    )


def screening_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data passes screening under each of 36 threshold combinations."""
    grid = {
        "min_acv": (0, 5, 20),
        "min_periods": (4, 13, 26, 52),
        "min_upc_dollars": (0, 2000, 20000),
    }
    return screening_reports.threshold_sweep(read_sales(spark, data_dir), **grid)


def rolling_brand_eligibility(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report when brands cross the sales threshold over a rolling one-year window that advances quarterly."""
    window_ends = range(YEAR, CURRENT_YEAR[1] + 1, QUARTER)
    threshold = settings.screening.min_brand_dollars_in_period
    return screening_reports.rolling_eligibility(
        read_sales(spark, data_dir), window_ends, YEAR, threshold
    )


def regroup_categories(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the final category list and return one row per category, summarizing the data mapped to it."""
    categories_df = categories.summarize_category_renames(
        read_sales(spark, data_dir), settings.renames_for(spark, data_dir)
    )
    prepare.write_category_list(categories_df, new_temp_path(spark, "categories"))
    return categories_df


def modal_brand_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's most common on-pack brand spelling and a sanitized file stem derived from it."""
    observations = read_table(spark, data_dir, "obs_table")
    products = read_table(spark, data_dir, "upc_table")
    return categories.modal_brand_names(observations, products)


def approx_panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the raw panel by category and period, using approximate distinct counts."""
    return quality.approx_panel_counts(read_sales(spark, data_dir))


def approx_screening_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of dollars, units and distribution per category."""
    observations = read_table(spark, data_dir, "obs_table")
    products = read_table(spark, data_dir, "upc_table")
    return quality.approx_measure_quantiles(
        observations, products, (1, 5, 10, 50, 90, 99)
    )


def sample_pilot_groups(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Take a deterministic 10% sample of each category's groups and write their observations for a pilot fit."""
    observations = read_table(spark, data_dir, "obs_table")
    products = read_table(spark, data_dir, "upc_table")
    return sales_data.write_pilot(
        observations,
        products,
        new_temp_path(spark, "pilot"),
        10,
        settings.sampling.seed,
    )
