"""Check that every standard query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from panelfit.queries import (
    fitting,
    fitting_sql,
    growth,
    growth_sql,
    preparation,
    preparation_sql,
    results,
    results_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    preparation.modelled_groups: preparation_sql.MODELLED_GROUPS,
    preparation.export_screened_panel: preparation_sql.SCREENED_PANEL,
    preparation.prepare_model_inputs: preparation_sql.MODEL_INPUTS,
    preparation.refresh_changed_inputs: preparation_sql.CHANGED_INPUTS,
    preparation.maintain_screened_panel: preparation_sql.PANEL_HISTORY,
    preparation.merge_observation_feed: preparation_sql.MERGED_OBSERVATIONS,
    preparation.validate_observations: preparation_sql.OBSERVATION_PROBLEMS,
    preparation.screening_funnel: preparation_sql.SCREENING_FUNNEL,
    preparation.period_runs: preparation_sql.PERIOD_RUNS,
    preparation.upc_checks: preparation_sql.PRODUCT_CHECKS,
    preparation.brand_checks: preparation_sql.BRAND_CHECKS,
    preparation.observation_drop_reasons: preparation_sql.DROP_REASONS,
    preparation.screening_threshold_sweep: preparation_sql.THRESHOLD_SWEEP,
    preparation.rolling_brand_eligibility: preparation_sql.ROLLING_ELIGIBILITY,
    preparation.regroup_categories: preparation_sql.FINAL_CATEGORIES,
    preparation.modal_brand_names: preparation_sql.MODAL_BRAND_NAMES,
    growth.organic_growth_decomposition: growth_sql.GROWTH_DECOMPOSITION,
    growth.brand_period_series: growth_sql.BRAND_SERIES,
    growth.launch_curves: growth_sql.LAUNCH_CURVES,
    growth.fit_group_trends: growth_sql.GROUP_TRENDS,
    growth.fit_price_distribution_effects: growth_sql.PRICE_AND_DISTRIBUTION_EFFECTS,
    fitting.validate_model_inputs: fitting_sql.INPUT_VERDICTS,
    fitting.validate_chain_files: fitting_sql.CHAIN_FILE_VERDICTS,
    fitting.result_file_inventory: fitting_sql.FILE_INVENTORY,
    fitting.complete_groups: fitting_sql.COMPLETE_GROUPS,
    fitting.fit_time_report: fitting_sql.FIT_TIMES,
    fitting.straggler_attempts: fitting_sql.STRAGGLERS,
    fitting.chain_convergence: fitting_sql.CHAIN_CONVERGENCE,
    fitting.effective_sample_size: fitting_sql.EFFECTIVE_SAMPLE_SIZE,
    fitting.sampler_diagnostics: fitting_sql.SAMPLER_DIAGNOSTICS,
    results.brand_summary_table: results_sql.BRAND_TABLE,
    results.upc_summary_table: results_sql.PRODUCT_TABLE,
    results.rejected_results: results_sql.REJECTED_RESULTS,
    results.upsert_brand_summaries: results_sql.UPDATED_BRAND_SUMMARIES,
    results.parameter_catalog: results_sql.PARAMETER_CATALOG,
    results.parameter_correlations: results_sql.STRONGEST_CORRELATIONS,
    results.posterior_fitted_values: results_sql.FITTED_VALUES,
    results.model_information_criterion: results_sql.INFORMATION_CRITERION,
    results.top_growing_brands: results_sql.TOP_GROWING_BRANDS,
    results.category_growth_posterior: results_sql.CATEGORY_GROWTH,
    results.upc_trend_contrasts: results_sql.TREND_CONTRASTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), SQL_BY_QUERY[query], tables)
