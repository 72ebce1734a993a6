"""Every report with a reference SQL statement equals it on the odd tables
(nulls, repeated rows, repeated keys, unreadable dates) and on sf0.01."""

import pytest

from churnlens import jobs
from churnlens.operators import clean_sql, features_sql, metrics_sql, prepare_sql, retention_sql, timeline_sql
from tests.compare import assert_same, duck

CASES = [
    (jobs.usage_to_account, timeline_sql.USAGE_TO_ACCOUNT),
    (jobs.distinct_accounts, timeline_sql.DISTINCT_ACCOUNTS),
    (jobs.latest_churn_date, timeline_sql.LATEST_CHURN_DATE),
    (jobs.churn_label, timeline_sql.CHURN_LABEL),
    (jobs.activity_maxima, timeline_sql.ACTIVITY_MAXIMA),
    (jobs.last_activity, timeline_sql.LAST_ACTIVITY),
    (jobs.reference_dates, timeline_sql.REFERENCE_DATES),
    (jobs.tenure_days, timeline_sql.TENURE_DAYS),
    (jobs.point_in_time_history, timeline_sql.POINT_IN_TIME_HISTORY),
    (jobs.trailing_window_rows, timeline_sql.TRAILING_WINDOW_ROWS),
    (jobs.latest_subscription, timeline_sql.LATEST_SUBSCRIPTION),
    (jobs.subscription_features, features_sql.SUBSCRIPTION_FEATURES),
    (jobs.usage_window_features, features_sql.USAGE_WINDOW_FEATURES),
    (jobs.support_features, features_sql.SUPPORT_FEATURES),
    (jobs.assemble_blocks, features_sql.ASSEMBLE_BLOCKS),
    (jobs.feature_table, features_sql.FEATURE_TABLE),
    (jobs.feature_preview, features_sql.FEATURE_PREVIEW),
    (jobs.churn_usage_slice, features_sql.CHURN_USAGE_SLICE),
    (jobs.fixed_cutoff_features, features_sql.FIXED_CUTOFF_FEATURES),
    (jobs.cohort_retention, retention_sql.COHORT_RETENTION),
    (jobs.revenue_at_risk, retention_sql.REVENUE_AT_RISK),
    (jobs.forward_churn_panel, retention_sql.FORWARD_CHURN_PANEL),
    (jobs.feature_adoption_churn, retention_sql.FEATURE_ADOPTION_CHURN),
    (jobs.monthly_revenue_movements, retention_sql.MONTHLY_REVENUE_MOVEMENTS),
    (jobs.model_auc_difference, metrics_sql.MODEL_AUC_DIFFERENCE),
    (jobs.apply_threshold, metrics_sql.APPLY_THRESHOLD),
    (jobs.roc_auc, metrics_sql.ROC_AUC),
    (jobs.accuracy, metrics_sql.ACCURACY),
    (jobs.confusion_matrix, metrics_sql.CONFUSION_MATRIX),
    (jobs.classification_report, metrics_sql.CLASSIFICATION_REPORT),
    (jobs.roc_curve, metrics_sql.ROC_CURVE),
    (jobs.threshold_sweep, metrics_sql.THRESHOLD_SWEEP),
    (jobs.best_threshold, metrics_sql.BEST_THRESHOLD),
    (jobs.evaluation_summary, metrics_sql.EVALUATION_SUMMARY),
    (jobs.model_comparison_metrics, metrics_sql.MODEL_COMPARISON_METRICS),
    (jobs.calibration_curve, metrics_sql.CALIBRATION_CURVE),
    (jobs.churn_rate_by_segment, timeline_sql.CHURN_RATE_BY_SEGMENT),
    (jobs.top_risk_accounts, metrics_sql.TOP_RISK_ACCOUNTS),
    (jobs.clean_timestamps, clean_sql.CLEAN_TIMESTAMPS),
    (jobs.normalize_flags, clean_sql.NORMALIZE_FLAGS),
    (jobs.drop_incomplete, clean_sql.DROP_INCOMPLETE),
    (jobs.project_rename, clean_sql.PROJECT_RENAME),
    (jobs.clean_raw_tables, clean_sql.CLEAN_RAW_TABLES),
    (jobs.input_validation_report, clean_sql.INPUT_VALIDATION_REPORT),
    (jobs.quarantine_incomplete_rows, clean_sql.QUARANTINE_INCOMPLETE_ROWS),
    (jobs.duplicate_key_report, clean_sql.DUPLICATE_KEY_REPORT),
    (jobs.csv_sink, clean_sql.CSV_SINK),
    (jobs.load_tables, clean_sql.LOAD_TABLES),
    (jobs.median_impute, prepare_sql.MEDIAN_IMPUTE),
    (jobs.scale_unit_variance, prepare_sql.SCALE_UNIT_VARIANCE),
    (jobs.mode_impute, prepare_sql.MODE_IMPUTE),
    (jobs.one_hot_encode, prepare_sql.ONE_HOT_ENCODE),
    (jobs.design_matrix, prepare_sql.DESIGN_MATRIX),
    (jobs.balanced_weights, prepare_sql.BALANCED_WEIGHTS),
    (jobs.label_profile, prepare_sql.LABEL_PROFILE),
    (jobs.top_missing_columns, prepare_sql.TOP_MISSING_COLUMNS),
    (jobs.model_inputs, prepare_sql.MODEL_INPUTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_tables(spark, root_odd, job, sql):
    assert_same(job(spark, root_odd), duck(root_odd), sql, rel=1e-7)


SMALL = ("feature_table", "roc_curve", "threshold_sweep", "clean_raw_tables", "design_matrix",
         "point_in_time_history")


SMALL_CASES = [c for c in CASES if c[0].__name__ in SMALL]


@pytest.mark.parametrize("job,sql", SMALL_CASES, ids=[j.__name__ for j, _ in SMALL_CASES])
def test_small_tables(spark, root_small, job, sql):
    assert_same(job(spark, root_small), duck(root_small), sql, rel=1e-7)
