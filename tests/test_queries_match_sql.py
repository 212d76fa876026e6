"""Check that every query with a SQL equivalent returns the same rows and types as DuckDB."""

import pytest

from oddhours.queries import (
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    modelling,
    modelling_sql,
    reports,
    reports_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.scan_log_pruned: ingestion_sql.PRUNED_UPLOAD_CELLS,
    ingestion.resolve_aliases: ingestion_sql.UPLOAD_COLUMN_SOURCES,
    ingestion.normalize_uploads: ingestion_sql.NORMALIZED_UPLOADS,
    ingestion.validate_uploads: ingestion_sql.UPLOAD_CHECKS,
    ingestion.ingest_uploads: ingestion_sql.UPLOAD_USER_DAYS,
    ingestion.parse_activity_time: ingestion_sql.PARSED_LOGON_TIMES,
    ingestion.fill_missing_keys: ingestion_sql.SYNTHETIC_KEYS,
    ingestion.fill_missing_columns: ingestion_sql.STANDARDIZED_LOGONS,
    ingestion.drop_undated: ingestion_sql.DATED_EVENTS,
    ingestion.coerce_event_measures: ingestion_sql.CLEAN_EVENT_MEASURES,
    ingestion.flag_failed_logins: ingestion_sql.FAILED_LOGIN_FLAGS,
    ingestion.dominant_device: ingestion_sql.MOST_FREQUENT_DEVICES,
    ingestion.rollup_user_day: ingestion_sql.RECORD_USER_DAYS,
    ingestion.merge_rollups: ingestion_sql.MERGED_FEED_DAYS,
    ingestion.merge_delivery_rollups: ingestion_sql.MERGED_DELIVERY_DAYS,
    ingestion.upsert_user_days: ingestion_sql.LOADED_LOGON_DAYS,
    features.cap_categories: features_sql.CAPPED_DEVICES,
    features.time_features: features_sql.RECORD_TIME_FEATURES,
    features.volume_features: features_sql.RECORD_VOLUME_FEATURES,
    features.user_baselines: features_sql.USER_BASELINES,
    features.attach_user_baselines: features_sql.RECORDS_WITH_BASELINES,
    features.user_deltas: features_sql.USER_DELTAS,
    features.past_only_baselines: features_sql.POINT_IN_TIME_DELTAS,
    features.upsert_user_deltas: features_sql.MERGED_USER_DELTAS,
    features.engineer_features: features_sql.RECORD_FEATURES,
    features.event_log_features: features_sql.ENDPOINT_DAY_FEATURES,
    modelling.select_training_rows: modelling_sql.TRAINING_ROWS,
    modelling.impute_median: modelling_sql.MEDIAN_IMPUTED_MEASURES,
    modelling.standard_scale: modelling_sql.SCALED_MEASURES,
    modelling.impute_mode: modelling_sql.MODE_IMPUTED_DEVICES,
    modelling.one_hot_encode: modelling_sql.ONE_HOT_DEVICES,
    modelling.fit_preprocessor: modelling_sql.FEATURE_STATISTICS,
    modelling.assemble_features: modelling_sql.FEATURE_VECTORS,
    modelling.transform_incoming: modelling_sql.INCOMING_VECTORS,
    modelling.score_isolation_forest: modelling_sql.SAVED_FOREST_SCORES,
    modelling.rank_users_with_saved_forest: modelling_sql.SAVED_FOREST_TOP_USERS,
    modelling.explain_flagged_records: modelling_sql.SHAPLEY_VALUES,
    modelling.forest_size_convergence: modelling_sql.FLAGS_BY_FOREST_SIZE,
    reports.flag_anomalies: reports_sql.ANOMALY_FLAGS,
    reports.risk_tiers: reports_sql.RISK_TIERS,
    reports.rank_scored_rows: reports_sql.REVIEW_QUEUE,
    reports.filter_scored: reports_sql.FILTERED_RECORDS,
    reports.classification_metrics: reports_sql.CLASSIFICATION_METRICS,
    reports.classification_report: reports_sql.CLASSIFICATION_REPORT,
    reports.contamination_sweep: reports_sql.CONTAMINATION_SWEEP,
    reports.score_summary: reports_sql.SCORE_SUMMARY,
    reports.score_histogram: reports_sql.SCORE_HISTOGRAM,
    reports.daily_anomaly_trend: reports_sql.DAILY_TREND,
    reports.trend_spikes: reports_sql.TREND_SPIKES,
    reports.top_suspicious_users: reports_sql.TOP_SUSPICIOUS_USERS,
    reports.write_top_users_csv: reports_sql.TOP_SUSPICIOUS_USERS,
    reports.user_risk_table: reports_sql.USER_RISK_TIERS,
    reports.top_risk_users: reports_sql.TOP_RISK_USERS,
    reports.feature_importance: reports_sql.FEATURE_IMPORTANCE,
    reports.top_features: reports_sql.TOP_FEATURES,
    reports.overview_kpis: reports_sql.OVERVIEW_KPIS,
    reports.key_findings: reports_sql.KEY_FINDINGS,
    reports.risk_insights: reports_sql.RISK_INSIGHTS,
    reports.write_scored_csv: reports_sql.SCORED_EXPORT,
    reports.publish_score_reports: reports_sql.PUBLISHED_ROW_COUNTS,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_and_constant_columns(spark, barren_dir, query):
    assert_matches_sql(query(spark, barren_dir), SQL_BY_QUERY[query], barren_dir)
