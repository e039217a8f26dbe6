"""Jobs whose result plain SQL can state, compared with that SQL in DuckDB over the same
Parquet tables: on the smallest scale and on a copy with nulls, repeats and odd keys."""

import os

import pytest

from countwatch.plans import evaluation, feeds, models, outputs, reports, series, shared, stored_runs, watch
from countwatch.testing import compare, duckdb_views

CASES = {
    "week_bucket": (series.week_bucket, series.WEEK_BUCKET_SQL),
    "weekly_counts_sparse": (series.weekly_counts_sparse, series.WEEKLY_COUNTS_SPARSE_SQL),
    "weekly_series_from_events": (series.weekly_series_from_events, series.WEEKLY_SERIES_FROM_EVENTS_SQL),
    "fill_gaps": (series.fill_gaps, series.WEEKLY_SERIES_FROM_EVENTS_SQL),
    "seasonal_features": (series.seasonal_features, series.SEASONAL_FEATURES_SQL),
    "eligible_series": (series.eligible_series, series.ELIGIBLE_SERIES_SQL),
    "short_series_errors": (series.short_series_errors, series.SHORT_SERIES_ERRORS_SQL),
    "rolling_zscore": (series.rolling_zscore, series.ROLLING_ZSCORE_SQL),
    "residual_zscore": (series.residual_zscore, series.RESIDUAL_ZSCORE_SQL),
    "read_events": (series.read_events, series.READ_EVENTS_SQL),
    "read_weekly_counts": (series.read_weekly_counts, series.READ_WEEKLY_COUNTS_SQL),
    "weekly_series_from_counts": (series.weekly_series_from_counts, series.WEEKLY_SERIES_FROM_COUNTS_SQL),
    "merge_weekly_counts": (feeds.merge_weekly_counts, series.MERGE_WEEKLY_COUNTS_SQL),
    "profile_events": (series.profile_events, series.PROFILE_EVENTS_SQL),
    "stage_events": (feeds.stage_events, feeds.STAGE_EVENTS_SQL),
    "validate_events": (feeds.validate_events, feeds.VALIDATE_EVENTS_SQL),
    "clean_events": (feeds.clean_events, feeds.CLEAN_EVENTS_SQL),
    "reload_run": (stored_runs.reload_run, stored_runs.RELOAD_RUN_SQL),
    "threshold_tuning": (stored_runs.threshold_tuning, stored_runs.THRESHOLD_TUNING_SQL),
    "anomaly_episodes": (stored_runs.anomaly_episodes, stored_runs.ANOMALY_EPISODES_SQL),
    "score_episodes": (stored_runs.score_episodes, stored_runs.SCORE_EPISODES_SQL),
    "watch_list_report": (watch.watch_list_report, watch.WATCH_LIST_REPORT_SQL),
    "series_week_calendar": (series.series_week_calendar, series.SERIES_WEEK_CALENDAR_SQL),
    "interval_calibration": (stored_runs.interval_calibration, stored_runs.INTERVAL_CALIBRATION_SQL),
    "restated_weeks": (feeds.restated_weeks, feeds.RESTATED_WEEKS_SQL),
    "heavy_series": (feeds.heavy_series, feeds.HEAVY_SERIES_SQL),
    "poisson_interval": (models.poisson_interval, models.POISSON_INTERVAL_SQL),
    "negbin_interval": (models.negbin_interval, models.NEGBIN_INTERVAL_SQL),
    "interval_flags": (models.interval_flags, models.INTERVAL_FLAGS_SQL),
    "severity_score": (models.severity_score, models.SEVERITY_SCORE_SQL),
    "series_detail": (models.series_detail, models.SERIES_DETAIL_SQL),
    "read_results": (reports.read_results, reports.READ_RESULTS_SQL),
    "conform_results": (reports.conform_results, reports.CONFORM_RESULTS_SQL),
    "consensus_vote": (reports.consensus_vote, reports.CONSENSUS_VOTE_SQL),
    "top_anomalies": (reports.top_anomalies, reports.TOP_ANOMALIES_SQL),
    "top_series": (reports.top_series, reports.TOP_SERIES_SQL),
    "detector_summary": (reports.detector_summary, reports.DETECTOR_SUMMARY_SQL),
    "list_series": (reports.list_series, reports.LIST_SERIES_SQL),
    "failed_series": (reports.failed_series, reports.FAILED_SERIES_SQL),
    "run_summary": (reports.run_summary, reports.RUN_SUMMARY_SQL),
    "change_point_weeks": (reports.change_point_weeks, reports.CHANGE_POINT_WEEKS_SQL),
    "write_flags": (outputs.write_flags, outputs.WRITE_FLAGS_SQL),
    "write_reports": (outputs.write_reports, outputs.WRITE_REPORTS_SQL),
    "report_run": (outputs.report_run, outputs.REPORT_RUN_SQL),
    "refit_candidates": (evaluation.refit_candidates, evaluation.REFIT_CANDIDATES_SQL),
    "score_detections": (evaluation.score_detections, evaluation.SCORE_DETECTIONS_SQL),
    "unscored_gold": (evaluation.unscored_gold, evaluation.UNSCORED_GOLD_SQL),
    "order_priority_anomalies": (shared.order_priority_anomalies, shared.ORDER_PRIORITY_ANOMALIES_SQL),
    "shared_events_weekly": (shared.shared_events_weekly, shared.SHARED_EVENTS_WEEKLY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duckdb_views(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, tables, name):
    path, con = tables
    job, sql = CASES[name]
    ok, msg = compare(job(spark, path), con, sql)
    assert ok, msg
