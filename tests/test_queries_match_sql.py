"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from ordercast.queries import (
    audit,
    audit_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    files,
    files_sql,
    models,
    models_sql,
    orders,
    orders_sql,
    records,
    records_sql,
    registry,
    registry_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, assert_rows

REFERENCE_SQL = {
    files.land_raw_files: files_sql.LANDED_FILES,
    orders.scrub_order_text: orders_sql.SCRUBBED_EXPORT,
    orders.clean_order_lines: orders_sql.CLEAN_LINES,
    orders.cleaning_losses: orders_sql.CLEANING_LOSSES,
    orders.union_order_sources: orders_sql.ALL_ORDER_SOURCES,
    orders.daily_demand: orders_sql.DAILY_DEMAND,
    orders.resample_demand: orders_sql.DEMAND_AT_ALL_GRAINS,
    orders.order_line_outliers: orders_sql.UNUSUAL_LINES,
    features.monthly_features: features_sql.MONTHLY_FEATURES,
    features.weekly_features: features_sql.WEEKLY_FEATURES,
    features.daily_features: features_sql.DAILY_FEATURES,
    features.warehouse_monthly_features: features_sql.WAREHOUSE_MONTHLY_FEATURES,
    features.incremental_monthly_features: features_sql.REFRESHED_MONTHLY_FEATURES,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.past_only_features: features_sql.PAST_ONLY_FEATURES,
    records.daily_records: records_sql.DAILY_RECORDS,
    records.store_demand_records: records_sql.UPDATED_RECORDS,
    records.feature_version_changes: records_sql.VERSION_CHANGES,
    records.load_with_fallback: records_sql.LOADED_DEMAND,
    audit.readiness_report: audit_sql.READINESS_REPORT,
    audit.readiness_any_table: audit_sql.READINESS_OF_FEED_AND_EVENTS,
    audit.export_readiness: audit_sql.EXPORT_READINESS,
    audit.readiness_by_supplier: audit_sql.READINESS_BY_SUPPLIER,
    audit.audit_notes_preview: audit_sql.GUESSED_ROLES_AND_FIRST_LINES,
    audit.infer_roles: audit_sql.INFERRED_ROLES,
    audit.target_profile: audit_sql.TARGET_PROFILE,
    audit.series_lengths: audit_sql.SERIES_LENGTHS,
    audit.sample_head: audit_sql.FIRST_READINGS,
    audit.time_gaps: audit_sql.TIME_GAPS,
    audit.series_regularity: audit_sql.SERIES_REGULARITY,
    audit.dominant_frequency: audit_sql.DOMINANT_FREQUENCY,
    audit.missing_periods: audit_sql.MISSING_PERIODS,
    audit.calendar_coverage: audit_sql.CALENDAR_COVERAGE,
    audit.series_outlier_rate: audit_sql.SERIES_OUTLIER_RATE,
    audit.regularize_feed: audit_sql.REGULAR_DAILY_FEED,
    evaluation.blend_forecasts: evaluation_sql.BLENDED_FORECASTS,
    evaluation.fold_errors: evaluation_sql.FOLD_ERRORS,
    evaluation.fold_mean_errors: evaluation_sql.MODEL_COMPARISON,
    evaluation.blend_fit_errors: evaluation_sql.BLEND_FIT_ERRORS,
    evaluation.blend_backtest_errors: evaluation_sql.BLEND_BACKTEST_ERRORS,
    evaluation.blend_weight_search: evaluation_sql.BEST_BLEND_WEIGHTS,
    evaluation.best_trial: evaluation_sql.BEST_TRIALS,
    evaluation.quantile_loss: evaluation_sql.QUANTILE_LOSS,
    evaluation.holdout_errors: evaluation_sql.HOLDOUT_ERRORS,
    evaluation.best_checkpoint: evaluation_sql.BEST_CHECKPOINT,
    registry.save_models: registry_sql.SAVED_MODELS,
    registry.register_model_versions: registry_sql.MODEL_VERSIONS,
    registry.run_metrics: registry_sql.RUN_METRICS,
    models.trend_fit: models_sql.TREND_LINES,
    models.trend_backtest: models_sql.TREND_FOLD_ERRORS,
    streams.stream_scrub_orders: streams_sql.TRIAGED_EXPORT,
    streams.stream_daily_demand: streams_sql.DAILY_TOTALS,
    streams.stream_monthly_features: features_sql.MONTHLY_FEATURES,
    streams.stream_upsert_records: records_sql.RECORDS_WITH_LATEST_CHANGE,
    streams.stream_outlier_alerts: streams_sql.OUTLIER_ALERTS,
    streams.stream_latest_history: streams_sql.LATEST_HISTORY,
    streams.stream_feed_health: streams_sql.FEED_HEALTH,
    streams.stream_forecast_errors: streams_sql.MONTHLY_FORECAST_ERRORS,
}

SKEW_HANDLING_QUERIES = [
    orders.order_line_outliers,
    audit.readiness_any_table,
    audit.readiness_by_supplier,
    audit.time_gaps,
    audit.series_regularity,
    audit.missing_periods,
    audit.calendar_coverage,
    audit.series_outlier_rate,
    evaluation.best_trial,
    registry.save_models,
    registry.register_model_versions,
    registry.run_metrics,
    streams.stream_outlier_alerts,
]


@pytest.fixture(scope="module")
def compare(spark, request):
    """Return a function that checks a query against its reference SQL on a data directory and returns the row count.

    A query this small leaves most cores idle, so all selected queries for a directory run concurrently.
    """
    selected_queries = [
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    ]

    def check_query(query, data_dir):
        return assert_matches_sql(
            query(spark, data_dir), data_dir, REFERENCE_SQL[query]
        )

    @cache
    def run_checks(data_dir):
        with ThreadPoolExecutor(4) as pool:
            return {
                query: pool.submit(check_query, query, data_dir)
                for query in REFERENCE_SQL
                if query in selected_queries
            }

    return lambda query, data_dir: run_checks(data_dir)[query].result()


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(compare, data, query):
    assert compare(query, data) > 0


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql_on_edge_cases(compare, awkward_data, query):
    assert compare(query, awkward_data) > 0


@pytest.mark.parametrize(
    "query", [query for query in REFERENCE_SQL if query is not records.daily_records]
)
def test_query_matches_sql_on_empty_tables(compare, empty_data, query):
    compare(query, empty_data)


@pytest.mark.parametrize("query", SKEW_HANDLING_QUERIES)
def test_query_matches_sql_with_skew_handling(spark, awkward_data, hot_groups, query):
    assert_matches_sql(query(spark, awkward_data), awkward_data, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "wrong",
    [
        [("a", 1.0)],
        [("a", 1.0), ("a", 1.001)],
        [("a", 1.0), ("a", None)],
        [("a", 1.0)] * 3,
    ],
)
def test_assert_rows_raises_on_mismatch(spark, wrong):
    with pytest.raises(AssertionError):
        assert_rows(spark.sql("VALUES ('a', 1d), ('a', 1d)"), wrong)
