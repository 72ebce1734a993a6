"""Ready-to-run reports over a folder of input tables.

Each function takes a session and the folder holding the Parquet inputs
(``accounts``, ``subscriptions``, ``feature_usage``, ``support_tickets``,
``churn_events``, ``holdout_scores``) and returns a DataFrame. Reports that
depend on an as-of date use :data:`REPORT_AS_OF`, a fixed reporting date after
the last recorded fact, so that repeated runs give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import calibration, clean, drift
from churnlens.operators import features as feat
from churnlens.operators import metrics, models, prepare, profile, retention
from churnlens.operators import timeline as tl
from churnlens.plans import backtest, cleaning, forecast, stages, training, tuning
from churnlens.session import scratch_path, store_table
from churnlens.sources import csv, layers
from churnlens.sources.tables import load_parsed, read_raw, read_table

# Fixed reporting date used as the last-resort anchor by the reports.
REPORT_AS_OF = "2025-07-01 00:00:00"


def _tables(spark: SparkSession, root: str):
    return load_parsed(spark, root)


def _anchors(spark: SparkSession, root: str):
    t = _tables(spark, root)
    return t, tl.reference_dates(t, REPORT_AS_OF)


# ----------------------------------------------------------------- timeline

def usage_to_account(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return tl.usage_to_account(t.usage, t.subscriptions)


def distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    return tl.distinct_accounts(read_table(spark, root, "churn_events"))


def latest_churn_date(spark: SparkSession, root: str) -> DataFrame:
    return tl.latest_churn_date(_tables(spark, root).churn)


def churn_label(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return tl.churn_label(t.accounts, t.churn)


def activity_maxima(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return tl.activity_maxima(t.accounts, t.subscriptions, t.usage, t.tickets)


def last_activity(spark: SparkSession, root: str) -> DataFrame:
    return tl.last_activity(_tables(spark, root))


def reference_dates(spark: SparkSession, root: str) -> DataFrame:
    return tl.reference_dates(_tables(spark, root), REPORT_AS_OF)


def tenure_days(spark: SparkSession, root: str) -> DataFrame:
    return tl.tenure_days(_tables(spark, root), REPORT_AS_OF)


def point_in_time_history(spark: SparkSession, root: str) -> DataFrame:
    t, a = _anchors(spark, root)
    return tl.point_in_time_history(t, a)


def trailing_window_rows(spark: SparkSession, root: str) -> DataFrame:
    t, a = _anchors(spark, root)
    return tl.trailing_window_rows(t, a, days=30)


def latest_subscription(spark: SparkSession, root: str) -> DataFrame:
    t, a = _anchors(spark, root)
    return tl.latest_subscription(t, a)


# ----------------------------------------------------------------- features

def subscription_features(spark: SparkSession, root: str) -> DataFrame:
    t, a = _anchors(spark, root)
    return feat.subscription_features(t.subscriptions, a)


def usage_window_features(spark: SparkSession, root: str) -> DataFrame:
    t, a = _anchors(spark, root)
    return feat.usage_window_features(t, a)


def support_features(spark: SparkSession, root: str) -> DataFrame:
    t, a = _anchors(spark, root)
    return feat.support_features(t.tickets, a)


def assemble_blocks(spark: SparkSession, root: str) -> DataFrame:
    t, a = _anchors(spark, root)
    subs = feat.subscription_features(t.subscriptions, a, with_latest=True)
    usage = feat.usage_window_features(t, a)
    support = feat.support_features(t.tickets, a)
    return feat.assemble_blocks(
        t.accounts.select(tl.KEY),
        subs.select(tl.KEY, "subs_count", "latest_plan_tier"),
        usage.select(tl.KEY, "usage_events_90d"),
        support.select(tl.KEY, "tickets"))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Stage two, writing its table, preview and label profile under the checkpoint folder."""
    tables = layers.load_tables(spark, [], root).tables
    return stages.write_features(tables, scratch_path(spark, "features"), REPORT_AS_OF)


def _account_labels(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as a plan only, for reports that read few of its columns."""
    return feat.feature_table(_tables(spark, root), REPORT_AS_OF, store_timeline=False)


def feature_preview(spark: SparkSession, root: str) -> DataFrame:
    return feat.feature_preview(feature_table(spark, root))


def churn_usage_slice(spark: SparkSession, root: str) -> DataFrame:
    return feat.churn_usage_slice(_tables(spark, root), REPORT_AS_OF)


def fixed_cutoff_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.fixed_cutoff_feature_table(_tables(spark, root), "2025-01-01 00:00:00")


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How the model inputs shifted from mid-2024 to the start of 2025, over accounts signed up by then."""
    t = _tables(spark, root)
    builds = [feat.fixed_cutoff_feature_table(t, cutoff).where(
        F.col("signup_date").isNull() | (F.col("signup_date") <= F.lit(cutoff).cast("timestamp_ntz")))
        for cutoff in ("2024-07-01 00:00:00", "2025-01-01 00:00:00")]
    return drift.feature_drift(*(store_table(b, "feature-build") for b in builds))


def approx_distinct_features(spark: SparkSession, root: str) -> DataFrame:
    t, a = _anchors(spark, root)
    return feat.approx_distinct_features(t, a)


# ----------------------------------------------------------------- retention and revenue

def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return retention.cohort_retention(t.accounts, t.churn, REPORT_AS_OF)


def revenue_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return retention.revenue_at_risk(_scores(spark, root), _tables(spark, root).subscriptions)


def forward_churn_panel(spark: SparkSession, root: str) -> DataFrame:
    return retention.forward_churn_panel(_tables(spark, root))


def feature_adoption_churn(spark: SparkSession, root: str) -> DataFrame:
    return retention.feature_adoption_churn(_tables(spark, root))


def monthly_revenue_movements(spark: SparkSession, root: str) -> DataFrame:
    return retention.monthly_revenue_movements(_tables(spark, root).subscriptions)


def churn_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Both models trained on past quarters and judged on the next, predictions written under the checkpoint folder."""
    return backtest.churn_backtest(forward_churn_panel(spark, root), scratch_path(spark, "backtest"))


def churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every current customer's chance to cancel within 90 days; the fitted forest is saved under the checkpoint folder."""
    panel = retention.forward_churn_panel(_tables(spark, root), (*retention.QUARTERS, REPORT_AS_OF))
    return forecast.churn_forecast(panel, REPORT_AS_OF, scratch_path(spark, "forecast"))


def churn_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much worse churn in the latest quarter is foreseen without each input, and without each source of inputs."""
    return forecast.churn_drivers(forward_churn_panel(spark, root), retention.QUARTERS[-1])


# ----------------------------------------------------------------- evaluation

def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holdout_scores")


def metrics_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Nested per-run, per-model metrics at 0.5 written as JSON lines under the
    checkpoint folder and read back."""
    report = metrics.metrics_report(_scores(spark, root))
    return metrics.write_metrics_json(report, scratch_path(spark, "model-metrics"))


def apply_threshold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.apply_threshold(_scores(spark, root), 0.5).select(
        "run_id", "model", "account_id", "outcome", "p_churn", "prediction")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(_scores(spark, root))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.accuracy(_scores(spark, root), 0.5)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(_scores(spark, root), 0.5)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(_scores(spark, root), 0.5)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(_scores(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return metrics.threshold_sweep(_scores(spark, root))


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.best_threshold(metrics.threshold_sweep(_scores(spark, root)))


def evaluation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stage four, writing its outputs under the checkpoint folder."""
    return stages.write_evaluation(_scores(spark, root), scratch_path(spark, "evaluation"))


def model_comparison_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.model_comparison(_scores(spark, root), 0.5)


def model_auc_difference(spark: SparkSession, root: str) -> DataFrame:
    return metrics.model_auc_difference(_scores(spark, root))


def calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    return calibration.calibrated_scores(_scores(spark, root))


def top_risk_accounts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_risk_accounts(_scores(spark, root), k=100)


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.calibration_curve(_scores(spark, root))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_roc_auc(_scores(spark, root))


# ----------------------------------------------------------------- cleaning and checks

def clean_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_timestamps(read_table(spark, root, "support_tickets"))


def normalize_flags(spark: SparkSession, root: str) -> DataFrame:
    return clean.normalize_flags(read_table(spark, root, "subscriptions"))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    tickets = clean.clean_timestamps(read_table(spark, root, "support_tickets"))
    return clean.drop_incomplete(tickets, ["account_id", "submitted_at"])


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    return clean.churn_anchor_candidates(read_table(spark, root, "churn_events"))


def clean_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Writes the cleaned layer under the session's checkpoint folder."""
    out = scratch_path(spark, "cleaned-layer")
    return cleaning.clean_stage(read_raw(spark, root), out)


def input_validation_report(spark: SparkSession, root: str) -> DataFrame:
    return clean.validation_report(read_raw(spark, root))


def quarantine_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Writes quarantined and accepted rows under the session's checkpoint folder."""
    return cleaning.quarantine_stage(spark, read_raw(spark, root), scratch_path(spark, "quarantine"))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return clean.duplicate_key_report(read_raw(spark, root))


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run stage one into a second cleaned location, then load the inputs with
    an empty first cleaned location: the second layer is chosen."""
    first = scratch_path(spark, "cleaned-layer-1")
    second = scratch_path(spark, "cleaned-layer-2")
    cleaning.clean_stage(read_raw(spark, root), second)
    return layers.load_report(layers.load_tables(spark, [first, second], root))


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write churn events as header CSV and read them back with the scan rules."""
    churn = read_table(spark, root, "churn_events")
    target = scratch_path(spark, "churn-csv")
    csv.write_csv(churn, target)
    return csv.read_like(spark, target, churn.schema)


# ----------------------------------------------------------------- profile and preparation

def label_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.label_profile(_account_labels(spark, root))


def churn_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    t, dimensions = _tables(spark, root), ("industry", "country", "plan_tier", "referral_source")
    return profile.churn_rate_by_segment(tl.churn_label(t.accounts, t.churn, *dimensions), dimensions)


def top_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_missing_columns(feature_table(spark, root))


def model_inputs(spark: SparkSession, root: str) -> DataFrame:
    return prepare.model_inputs_table(_account_labels(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    ft = _account_labels(spark, root).select(tl.KEY, F.col("churn_label").cast("int"))
    return prepare.stratified_split(ft)


def _model_frame(spark: SparkSession, root: str):
    frame, roles = training.model_frame(feature_table(spark, root))
    return training.materialize(frame), roles


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    frame, roles = _model_frame(spark, root)
    medians = prepare.fit_medians(frame, roles.numeric)
    cols = [c for c in roles.numeric if c in medians]
    return prepare.long_form(frame, {c: prepare.impute_columns(medians)[c] for c in cols})


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    frame, roles = _model_frame(spark, root)
    medians = prepare.approx_medians(frame, roles.numeric)
    cols = [c for c in roles.numeric if c in medians]
    return prepare.long_form(frame, {c: prepare.impute_columns(medians)[c] for c in cols})


def scale_unit_variance(spark: SparkSession, root: str) -> DataFrame:
    frame, roles = _model_frame(spark, root)
    prep = prepare.fit_prep(frame, prepare.InputRoles(roles.numeric, ()))
    return prepare.long_form(frame, prepare.prepared_columns(prep))


def mode_impute(spark: SparkSession, root: str) -> DataFrame:
    frame, roles = _model_frame(spark, root)
    modes = prepare.fit_modes(frame, roles.categorical)
    cols = [c for c in roles.categorical if c in modes]
    return prepare.long_form(frame, {c: F.coalesce(F.col(c), F.lit(modes[c])) for c in cols},
                             dtype="string")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    frame, roles = _model_frame(spark, root)
    prep = prepare.fit_prep(frame, prepare.InputRoles((), roles.categorical))
    return prepare.long_form(frame, prepare.prepared_columns(prep), name="feature")


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    frame, roles = _model_frame(spark, root)
    return prepare.design_matrix_long(frame, prepare.fit_prep(frame, roles))


def preprocess_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """The preprocessing fitted on the train side of the 75/25 split: medians
    and deviations for numerics, modes and categories for text columns."""
    frame, roles = _model_frame(spark, root)
    split = training.materialize(prepare.stratified_split(frame))
    prep = prepare.fit_prep(split.where(F.col("split") == "train"), roles)
    return prepare.prep_plan(spark, prep)


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    ft = _account_labels(spark, root).select(tl.KEY, F.col("churn_label").cast("int"))
    return prepare.balanced_weights(ft)


# ----------------------------------------------------------------- models

def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Balanced L2 logistic regression fitted on every account."""
    frame, roles = _model_frame(spark, root)
    prep = prepare.fit_prep(frame, roles)
    x = training.materialize(prepare.prep_model(prep).transform(prepare.balanced_weights(frame)))
    model = models.fit_logistic(x)
    return models.logistic_coefficients(spark, model, prep.feature_names)


def _trained(spark: SparkSession, root: str) -> training.Trained:
    return training.fit_models(feature_table(spark, root))


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """The 400-tree forest fitted on the train side, scoring the test side."""
    data = training.prepare_training(feature_table(spark, root))
    scored = models.fit_forest(data.train, models.ForestParams()).transform(data.test)
    return scored.select(tl.KEY, "churn_label", models.vector_to_array("rf_probability")[1].alias("p_churn"))


def prediction_table(spark: SparkSession, root: str) -> DataFrame:
    return _trained(spark, root).predictions


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    data = training.prepare_training(feature_table(spark, root))
    forest = models.fit_forest(data.train, models.ForestParams())
    return models.forest_importance(spark, forest, data.prep.feature_names)


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Save both fitted pipelines under the checkpoint folder, load them in a
    fresh session and score every feature-table row."""
    t = _trained(spark, root)
    paths = training.save_models(t, scratch_path(spark, "models"))
    fresh = spark.newSession()
    return training.score_saved(fresh, paths, feature_table(fresh, root))


def train_and_compare(spark: SparkSession, root: str) -> DataFrame:
    """Stage three, writing its outputs under the checkpoint folder."""
    return training.train_stage(spark, feature_table(spark, root), scratch_path(spark, "training"))


def tune_models(spark: SparkSession, root: str) -> DataFrame:
    return tuning.tune_models(feature_table(spark, root))


# ----------------------------------------------------------------- staged runs

def run_all_stages(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning, features, training and evaluation in one fresh run folder."""
    return stages.run_stages(spark, root, scratch_path(spark, "run"), REPORT_AS_OF)


def resume_interrupted_run(spark: SparkSession, root: str) -> DataFrame:
    """A run stopped after its feature stage, then restarted: the report of the
    restart shows cleaning and features reused, training and evaluation run."""
    run_dir = scratch_path(spark, "run")
    stages.run_stages(spark, root, run_dir, REPORT_AS_OF, stop_after="features")
    return stages.run_stages(spark, root, run_dir, REPORT_AS_OF)
