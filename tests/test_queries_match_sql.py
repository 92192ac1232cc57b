"""Tests that each query with a SQL equivalent matches DuckDB's result on the same input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.jobs import (
    baselines,
    baselines_sql,
    corrections,
    corrections_sql,
    forecasting,
    forecasting_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
)
from shelfcast.plans import (
    dashboard,
    dashboard_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    promotions,
    promotions_sql,
    quality,
    quality_sql,
)
from shelfcast.streaming import runs, runs_sql
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    ingest.validate_inputs: ingest_sql.INPUT_CHECKS,
    preparation.build_sales_panel: preparation_sql.SALES_PANEL,
    preparation.build_feature_table: preparation_sql.FEATURE_TABLE,
    preparation.cache_model_features: preparation_sql.CACHED_MODEL_FEATURES,
    preparation.narrow_column_types: preparation_sql.NARROW_COLUMN_TYPES,
    preparation.encode_categories: preparation_sql.CATEGORY_CODES,
    preparation.standardize_features: preparation_sql.FEATURE_SCALING,
    corrections.merge_sales_reports: corrections_sql.MERGED_SALES,
    corrections.refresh_changed_features: corrections_sql.CHANGED_FEATURES,
    reports.promotion_report: reports_sql.PROMOTION_REPORT,
    reports.refresh_dashboard_tables: reports_sql.DASHBOARD_CONTROL_TOTALS,
    quality.series_coverage: quality_sql.SERIES_COVERAGE,
    quality.panel_gaps: quality_sql.PANEL_GAPS,
    quality.first_series_extract: quality_sql.FIRST_SERIES_EXTRACT,
    quality.flag_sales_outliers: quality_sql.SALES_OUTLIERS,
    quality.zero_sales_taxonomy: quality_sql.ZERO_SALES_TAXONOMY,
    quality.zero_share_by_family: quality_sql.ZERO_SHARE_BY_FAMILY,
    quality.temporal_holdout_split: quality_sql.TEMPORAL_HOLDOUT_SPLIT,
    features.model_matrix: features_sql.MODEL_MATRIX,
    features.oil_features_all_days: features_sql.OIL_FEATURES_ALL_DAYS,
    features.calendar_lag_features: features_sql.CALENDAR_LAG_FEATURES,
    features.locale_holiday_flags: features_sql.LOCALE_HOLIDAY_FLAGS,
    features.target_encode_location: features_sql.LOCATION_TARGET_ENCODING,
    features.promo_lifecycle_features: features_sql.PROMO_LIFECYCLE_FEATURES,
    features.rival_family_features: features_sql.RIVAL_FAMILY_FEATURES,
    exploration.describe_panel: exploration_sql.PANEL_DESCRIPTION,
    exploration.feature_correlation_matrix: exploration_sql.FEATURE_CORRELATION_MATRIX,
    exploration.sales_histogram: exploration_sql.SALES_HISTOGRAM,
    exploration.sales_group_summaries: exploration_sql.SALES_GROUP_SUMMARIES,
    exploration.holiday_type_sales: exploration_sql.HOLIDAY_TYPE_SALES,
    exploration.holiday_lift_by_family: exploration_sql.HOLIDAY_LIFT_BY_FAMILY,
    exploration.disruption_impact: exploration_sql.DISRUPTION_IMPACT,
    exploration.sales_factor_correlations: exploration_sql.SALES_FACTOR_CORRELATIONS,
    exploration.traffic_vs_sales: exploration_sql.TRAFFIC_VS_SALES,
    exploration.daily_sales_vs_oil: exploration_sql.DAILY_SALES_VS_OIL,
    exploration.weekly_decomposition: exploration_sql.WEEKLY_DECOMPOSITION,
    exploration.yearly_decomposition: exploration_sql.YEARLY_DECOMPOSITION,
    promotions.promo_lift: promotions_sql.PROMO_LIFT,
    promotions.lift_by_promo_depth: promotions_sql.LIFT_BY_PROMO_DEPTH,
    promotions.promo_episodes: promotions_sql.PROMO_EPISODES,
    promotions.promo_residual_matrix: promotions_sql.PROMO_RESIDUAL_MATRIX,
    promotions.cannibal_pairs: promotions_sql.CANNIBAL_PAIRS,
    promotions.cannibal_groups: promotions_sql.CANNIBAL_GROUPS,
    promotions.promo_conflict_matrix: promotions_sql.PROMO_CONFLICT_MATRIX,
    promotions.net_promo_profit: promotions_sql.NET_PROMO_PROFIT,
    promotions.cross_promo_effects: promotions_sql.CROSS_PROMO_EFFECTS,
    forecasts.seasonal_naive_forecast: forecasts_sql.SEASONAL_NAIVE_FORECAST,
    forecasts.forecast_metrics_by_group: forecasts_sql.FORECAST_METRICS_BY_GROUP,
    forecasts.residual_bias_by_series: forecasts_sql.RESIDUAL_BIAS_BY_SERIES,
    forecasts.residuals_by_forecast_level: forecasts_sql.RESIDUALS_BY_FORECAST_LEVEL,
    forecasts.model_leaderboard: forecasts_sql.MODEL_LEADERBOARD,
    forecasts.top_series_fit: forecasts_sql.TOP_SERIES_FIT,
    forecasts.forecast_error_cost: forecasts_sql.FORECAST_ERROR_COST,
    forecasts.stock_quantities: forecasts_sql.STOCK_QUANTITIES,
    forecasting.naive_horizon_forecast: forecasting_sql.LAST_WEEK_REPEATED,
    dashboard.kpi_overview: dashboard_sql.KPI_OVERVIEW,
    dashboard.sales_trend: dashboard_sql.SALES_TREND,
    dashboard.promo_impact_daily: dashboard_sql.PROMO_IMPACT_DAILY,
    dashboard.top_products: dashboard_sql.TOP_PRODUCTS,
    dashboard.stock_recommendations: dashboard_sql.STOCK_RECOMMENDATIONS,
    runs.stream_latest_reports: runs_sql.LATEST_REPORTS,
    runs.stream_daily_totals: runs_sql.DAILY_TOTALS,
    runs.stream_enriched_sales: runs_sql.ENRICHED_SALES,
    runs.stream_promo_lift: runs_sql.LIFT_EVENTS,
    runs.stream_forecast_monitor: runs_sql.WEEKLY_FORECAST_ERRORS,
    runs.stream_stockout_alerts: runs_sql.STOCKOUT_ALERTS,
    baselines.train_baseline_models: baselines_sql.BASELINE_METRICS,
    baselines.gd_linear_scores: baselines_sql.LINEAR_SCORES,
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, small_dir):
    """Return a future per selected case. Cases run concurrently because query planning dominates on small tables."""
    data_dirs = {"odd_dir": odd_dir, "small_dir": small_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(case["query"], data_dirs[case["data_dir"]]) for case in selected_params]
    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(
                lambda query, data_dir: query(spark, data_dir).toArrow(), *case
            )
            for case in cases
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query, data_dir):
    assert_matches_sql(results[query, data_dir].result(), SQL_BY_QUERY[query], data_dir)
