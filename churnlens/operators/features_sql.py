"""Reference SQL (DuckDB dialect) stating what the feature reports return."""

from churnlens.operators.timeline_sql import TIMELINE, nan_null_sql


def _usage_window(n: int) -> str:
    inside = f"u.usage_date >= t.ref_date - INTERVAL {n} DAY"
    return f"""
  CASE WHEN count(*) FILTER (WHERE {inside}) > 0 THEN
       count(u.usage_id) FILTER (WHERE {inside}) END::BIGINT AS usage_events_{n}d,
  CASE WHEN count(*) FILTER (WHERE {inside}) > 0 THEN
       coalesce(sum(u.usage_count) FILTER (WHERE {inside}), 0) END::BIGINT AS usage_count_sum_{n}d,
  CASE WHEN count(*) FILTER (WHERE {inside}) > 0 THEN
       coalesce(sum(u.usage_duration_secs) FILTER (WHERE {inside}), 0) END::BIGINT AS usage_duration_sum_{n}d,
  CASE WHEN count(*) FILTER (WHERE {inside}) > 0 THEN
       coalesce(sum(u.error_count) FILTER (WHERE {inside}), 0) END::BIGINT AS errors_sum_{n}d,
  CASE WHEN count(*) FILTER (WHERE {inside}) > 0 THEN
       count(DISTINCT u.feature_name) FILTER (WHERE {inside}) END::BIGINT AS distinct_features_{n}d,
  CASE WHEN count(*) FILTER (WHERE {inside}) > 0 THEN
       (count(*) FILTER (WHERE {inside} AND u.is_beta_feature))::DOUBLE
       / count(*) FILTER (WHERE {inside}) END AS beta_share_{n}d"""


BLOCKS = TIMELINE + f""",
sub_f AS (
  SELECT s.account_id, count(DISTINCT s.subscription_id)::BIGINT AS subs_count,
         avg({nan_null_sql('s.mrr_amount')}) AS mrr_mean, max({nan_null_sql('s.mrr_amount')}) AS mrr_max,
         avg({nan_null_sql('s.arr_amount')}) AS arr_mean, avg(s.seats::DOUBLE) AS seats_mean,
         count(*) FILTER (WHERE s.upgrade_flag)::BIGINT AS upgrades,
         count(*) FILTER (WHERE s.downgrade_flag)::BIGINT AS downgrades,
         avg(CASE WHEN s.auto_renew_flag THEN 1 ELSE 0 END) AS auto_renew_rate,
         avg(CASE WHEN s.is_trial THEN 1 ELSE 0 END) AS trial_rate
  FROM subs_p s JOIN tl t ON s.account_id = t.account_id
  WHERE s.start_date IS NOT NULL AND s.start_date <= t.ref_date
  GROUP BY 1),
latest_c AS (
  SELECT s.account_id, s.subscription_id, s.plan_tier, s.billing_frequency,
         row_number() OVER (PARTITION BY s.account_id
                            ORDER BY s.start_date DESC, s.subscription_id DESC) AS rn
  FROM subs_p s JOIN tl t ON s.account_id = t.account_id
  WHERE s.start_date IS NOT NULL AND s.start_date <= t.ref_date),
latest_f AS (SELECT account_id, plan_tier AS latest_plan_tier,
                    billing_frequency AS latest_billing_frequency FROM latest_c WHERE rn = 1),
use_f AS (
  SELECT u.account_id, {_usage_window(30)}, {_usage_window(60)}, {_usage_window(90)}
  FROM use_acc u JOIN tl t ON u.account_id = t.account_id
  WHERE u.usage_date IS NOT NULL
    AND u.usage_date BETWEEN t.ref_date - INTERVAL 90 DAY AND t.ref_date
  GROUP BY 1),
sup_f AS (
  SELECT k.account_id, count(DISTINCT k.ticket_id)::BIGINT AS tickets,
         avg(CASE WHEN k.priority = 'urgent' THEN 1 ELSE 0 END) AS urgent_rate,
         avg(CASE WHEN k.priority = 'high' THEN 1 ELSE 0 END) AS high_rate,
         avg({nan_null_sql('k.resolution_time_hours')}) AS res_time_mean,
         max({nan_null_sql('k.resolution_time_hours')}) AS res_time_max,
         avg(k.first_response_time_minutes::DOUBLE) AS first_resp_mean,
         avg({nan_null_sql('k.satisfaction_score')}) AS satisfaction_mean,
         avg(CASE WHEN {nan_null_sql('k.satisfaction_score')} IS NULL THEN 1 ELSE 0 END) AS satisfaction_missing,
         avg(CASE WHEN k.escalation_flag THEN 1 ELSE 0 END) AS escalation_rate
  FROM tick_p k JOIN tl t ON k.account_id = t.account_id
  WHERE k.submitted_at IS NOT NULL AND k.submitted_at <= t.ref_date
  GROUP BY 1)
"""

SUBSCRIPTION_FEATURES = "WITH " + BLOCKS + "SELECT * FROM sub_f"

USAGE_WINDOW_FEATURES = "WITH " + BLOCKS + "SELECT * FROM use_f"

SUPPORT_FEATURES = "WITH " + BLOCKS + "SELECT * FROM sup_f"

ASSEMBLE_BLOCKS = "WITH " + BLOCKS + """
SELECT a.account_id, s.subs_count, l.latest_plan_tier, u.usage_events_90d, k.tickets
FROM accounts a LEFT JOIN sub_f s ON s.account_id = a.account_id
LEFT JOIN latest_f l ON l.account_id = a.account_id
LEFT JOIN use_f u ON u.account_id = a.account_id
LEFT JOIN sup_f k ON k.account_id = a.account_id
"""

FEATURE_TABLE_BODY = """
SELECT a.account_id, a.account_name, a.industry, a.country, a.signup_date, a.referral_source,
       a.plan_tier, a.seats, a.is_trial, t.churn_flag, t.churn_label, t.ref_date, t.tenure_days,
       s.* EXCLUDE (account_id), l.* EXCLUDE (account_id), u.* EXCLUDE (account_id),
       k.* EXCLUDE (account_id)
FROM acc_p a JOIN tl t ON t.account_id = a.account_id
LEFT JOIN sub_f s ON s.account_id = a.account_id
LEFT JOIN latest_f l ON l.account_id = a.account_id
LEFT JOIN use_f u ON u.account_id = a.account_id
LEFT JOIN sup_f k ON k.account_id = a.account_id
"""

FEATURE_TABLE = "WITH " + BLOCKS + FEATURE_TABLE_BODY

FEATURE_PREVIEW = ("WITH " + BLOCKS + ", ft AS (" + FEATURE_TABLE_BODY + ")\n"
                   "SELECT * FROM ft ORDER BY account_id LIMIT 50")

CHURN_USAGE_SLICE = "WITH " + BLOCKS + """
SELECT t.account_id, t.churn_label, t.ref_date, u.usage_events_30d, u.usage_count_sum_30d
FROM tl t LEFT JOIN use_f u ON u.account_id = t.account_id
"""

# The timeline with every anchor replaced by the 2025-01-01 cut-off.
FIXED_CUTOFF_FEATURES = "WITH " + BLOCKS.replace(
    "tl1 AS (SELECT *, coalesce(churn_max, last_activity, TIMESTAMP '2025-07-01 00:00:00') AS ref_date FROM tl0)",
    "tl1 AS (SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS ref_date FROM tl0)") + FEATURE_TABLE_BODY
