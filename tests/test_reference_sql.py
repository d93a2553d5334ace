"""Each query that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables, on the regular tables and on the odd tables
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from helpers import assert_same_rows
from panelcast.plans import alarms, forecasts, messages, oblasts, panels, profiles, reports, training, weather
from panelcast.streaming import feeds

PAIRS = {
    "ingest_alarm_records": (alarms.ingest_alarm_records, alarms.ALARM_INTERVALS_SQL),
    "invalid_interval_report": (alarms.invalid_interval_report, alarms.INVALID_INTERVAL_REPORT_SQL),
    "unresolved_oblast_names": (alarms.unresolved_oblast_names, alarms.UNRESOLVED_OBLAST_NAMES_SQL),
    "alarm_duplicate_report": (alarms.alarm_duplicate_report, alarms.ALARM_DUPLICATE_REPORT_SQL),
    "interval_history_panel": (panels.interval_history_panel, panels.INTERVAL_HISTORY_PANEL_SQL),
    "hourly_activity_panel": (panels.hourly_activity_panel, panels.HOURLY_ACTIVITY_PANEL_SQL),
    "calendar_features": (panels.calendar_features, panels.CALENDAR_FEATURES_SQL),
    "alarm_table_summary": (profiles.alarm_table_summary, profiles.ALARM_TABLE_SUMMARY_SQL),
    "alarm_counts_by_oblast_type": (profiles.alarm_counts_by_oblast_type, profiles.ALARM_COUNTS_BY_OBLAST_TYPE_SQL),
    "alarm_duration_stats": (profiles.alarm_duration_stats, profiles.ALARM_DURATION_STATS_SQL),
    "active_rate_by_location": (profiles.active_rate_by_location, profiles.ACTIVE_RATE_BY_LOCATION_SQL),
    "weekly_alarm_counts": (profiles.weekly_alarm_counts, profiles.WEEKLY_ALARM_COUNTS_SQL),
    "weekday_hour_alarm_matrix": (profiles.weekday_hour_alarm_matrix, profiles.WEEKDAY_HOUR_ALARM_MATRIX_SQL),
    "active_rate_by_quiet_time": (profiles.active_rate_by_quiet_time, profiles.ACTIVE_RATE_BY_QUIET_TIME_SQL),
    "alarm_duration_histogram": (profiles.alarm_duration_histogram, profiles.ALARM_DURATION_HISTOGRAM_SQL),
    "oblast_coverage": (profiles.oblast_coverage, profiles.OBLAST_COVERAGE_SQL),
    "recent_alarm_window": (profiles.recent_alarm_window, profiles.RECENT_ALARM_WINDOW_SQL),
    "forecast_classification_metrics": (forecasts.forecast_classification_metrics,
                                        forecasts.FORECAST_CLASSIFICATION_METRICS_SQL),
    "evaluate_forecast_day": (forecasts.evaluate_forecast_day, forecasts.EVALUATE_FORECAST_DAY_SQL),
    "forecast_roc_auc": (forecasts.forecast_roc_auc, forecasts.FORECAST_ROC_AUC_SQL),
    "forecast_mean_squared_error": (forecasts.forecast_mean_squared_error, forecasts.FORECAST_MEAN_SQUARED_ERROR_SQL),
    "forecast_calibration": (forecasts.forecast_calibration, forecasts.FORECAST_CALIBRATION_SQL),
    "oblast_alarm_episodes": (oblasts.oblast_alarm_episodes, oblasts.OBLAST_ALARM_EPISODES_SQL),
    "oblast_alarm_lead": (oblasts.oblast_alarm_lead, oblasts.OBLAST_ALARM_LEAD_SQL),
    "forecast_pr_curve": (forecasts.forecast_pr_curve, forecasts.FORECAST_PR_CURVE_SQL),
    "best_f1_threshold": (forecasts.best_f1_threshold, forecasts.BEST_F1_THRESHOLD_SQL),
    "precision_floor_threshold": (forecasts.precision_floor_threshold, forecasts.PRECISION_FLOOR_THRESHOLD_SQL),
    "daily_metric_series": (forecasts.daily_metric_series, forecasts.DAILY_METRIC_SERIES_SQL),
    "metric_goal_report": (forecasts.metric_goal_report, forecasts.METRIC_GOAL_REPORT_SQL),
    "minutes_since_last_alarm_asof": (forecasts.minutes_since_last_alarm_asof,
                                      forecasts.MINUTES_SINCE_LAST_ALARM_ASOF_SQL),
    "store_forecasts_insert_ignore": (forecasts.store_forecasts_insert_ignore,
                                      forecasts.STORE_FORECASTS_INSERT_IGNORE_SQL),
    "ingest_weather_responses": (weather.ingest_weather_responses, weather.INGEST_WEATHER_RESPONSES_SQL),
    "weather_duplicate_hours": (weather.weather_duplicate_hours, weather.WEATHER_DUPLICATE_HOURS_SQL),
    "weather_null_profile": (weather.weather_null_profile, weather.WEATHER_NULL_PROFILE_SQL),
    "weather_missing_rate": (weather.weather_missing_rate, weather.WEATHER_MISSING_RATE_SQL),
    "daily_extremes_check": (weather.daily_extremes_check, weather.DAILY_EXTREMES_CHECK_SQL),
    "weather_outlier_context": (weather.weather_outlier_context, weather.WEATHER_OUTLIER_CONTEXT_SQL),
    "interpolate_weather_gaps": (weather.interpolate_weather_gaps, weather.INTERPOLATE_WEATHER_GAPS_SQL),
    "fill_historical_median": (weather.fill_historical_median, weather.FILL_HISTORICAL_MEDIAN_SQL),
    "impute_weather_by_policy": (weather.impute_weather_by_policy, weather.IMPUTE_WEATHER_BY_POLICY_SQL),
    "replicate_location_rows": (weather.replicate_location_rows, weather.REPLICATE_LOCATION_ROWS_SQL),
    "alarm_history_cutoff": (alarms.alarm_history_cutoff, alarms.ALARM_HISTORY_CUTOFF_SQL),
    "precip_type_flags": (weather.precip_type_flags, weather.PRECIP_TYPE_FLAGS_SQL),
    "prepare_weather_features": (weather.prepare_weather_features, weather.PREPARE_WEATHER_FEATURES_SQL),
    "forward_fill_weather": (weather.forward_fill_weather, weather.FORWARD_FILL_WEATHER_SQL),
    "panel_weather_missing_keys": (weather.panel_weather_missing_keys, weather.PANEL_WEATHER_MISSING_KEYS_SQL),
    "weather_correlation_matrix": (weather.weather_correlation_matrix, weather.WEATHER_CORRELATION_MATRIX_SQL),
    "ingest_channel_messages": (messages.ingest_channel_messages, messages.INGEST_CHANNEL_MESSAGES_SQL),
    "daily_message_documents": (messages.daily_message_documents, messages.DAILY_MESSAGE_DOCUMENTS_SQL),
    "message_volume_by_channel_day": (messages.message_volume_by_channel_day,
                                      messages.MESSAGE_VOLUME_BY_CHANNEL_DAY_SQL),
    "latest_channel_messages": (messages.latest_channel_messages, messages.LATEST_CHANNEL_MESSAGES_SQL),
    "message_activity_lagged_join": (messages.message_activity_lagged_join,
                                     messages.MESSAGE_ACTIVITY_LAGGED_JOIN_SQL),
    "ingest_report_pages": (reports.ingest_report_pages, reports.INGEST_REPORT_PAGES_SQL),
    "report_calendar_gaps": (reports.report_calendar_gaps, reports.REPORT_CALENDAR_GAPS_SQL),
    "clean_report_text": (reports.clean_report_text, reports.CLEAN_REPORT_TEXT_SQL),
    "report_tokens": (reports.report_tokens, reports.REPORT_TOKENS_SQL),
    "fit_report_vocabulary": (reports.fit_report_vocabulary, reports.FIT_REPORT_VOCABULARY_SQL),
    "report_tfidf": (reports.report_tfidf, reports.REPORT_TFIDF_SQL),
    "time_series_folds": (training.time_series_folds, training.TIME_SERIES_FOLDS_SQL),
    "standardize_features": (training.standardize_features, training.STANDARDIZE_FEATURES_SQL),
    "balanced_class_weights": (training.balanced_class_weights, training.BALANCED_CLASS_WEIGHTS_SQL),
    "alarm_intervals_stream": (feeds.alarm_intervals_stream, alarms.ALARM_INTERVALS_SQL),
    "hourly_alarm_starts_stream": (feeds.hourly_alarm_starts_stream, alarms.HOURLY_ALARM_STARTS_SQL),
    "weather_upsert_stream": (feeds.weather_upsert_stream, weather.WEATHER_UPSERT_STREAM_SQL),
    "message_documents_stream": (feeds.message_documents_stream, messages.DAILY_MESSAGE_DOCUMENTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_root, name, scale):
    query, sql = PAIRS[name]
    sf_dir = os.path.join(data_root, scale)
    assert_same_rows(query(spark, sf_dir), sql, sf_dir)
