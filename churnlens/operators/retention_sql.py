"""Reference SQL (DuckDB dialect) stating what the retention and revenue reports return."""

from churnlens.operators.features_sql import BLOCKS, FEATURE_TABLE_BODY
from churnlens.operators.retention import QUARTERS
from churnlens.operators.timeline_sql import PARSED_INPUTS

COHORT_RETENTION = "WITH " + PARSED_INPUTS + """,
cohorts AS (
  SELECT account_id, date_trunc('month', signup_date)::DATE AS cohort FROM acc_p WHERE signup_date IS NOT NULL),
checks AS (
  SELECT c.*, m.month::INT AS month, (c.cohort + to_months(m.month::INT))::TIMESTAMP AS day
  FROM cohorts c, range(1, 1200) m(month)
  WHERE c.cohort + to_months(m.month::INT) <= TIMESTAMP '2025-07-01 00:00:00')
SELECT cohort, month, count(*) AS cohort_size,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM churn_p e WHERE e.account_id = k.account_id AND e.churn_date <= k.day
         AND NOT coalesce(e.is_reactivation, false))) AS retained,
       retained / count(*) AS retention_rate
FROM checks k GROUP BY cohort, month
"""

REVENUE_AT_RISK = "WITH " + PARSED_INPUTS + """,
scored AS (SELECT DISTINCT run_id, model, account_id, scored_at, p_churn FROM holdout_scores)
SELECT run_id, model, h.account_id, p_churn,
       coalesce(sum(CASE WHEN isnan(s.mrr_amount) THEN 0 ELSE s.mrr_amount END), 0)::DOUBLE AS active_mrr,
       p_churn * active_mrr AS mrr_at_risk
FROM scored h LEFT JOIN subs_p s ON s.account_id = h.account_id AND s.start_date <= h.scored_at
     AND (s.end_date IS NULL OR s.end_date > h.scored_at)
GROUP BY run_id, model, h.account_id, scored_at, p_churn
"""


def panel_at(day: str) -> str:
    """The part of the panel at one cut-off: that day's feature table of its customers."""
    blocks = BLOCKS.replace("coalesce(churn_max, last_activity, TIMESTAMP '2025-07-01 00:00:00') AS ref_date",
                            f"TIMESTAMP '{day}' AS ref_date")
    return f"""
SELECT f.* EXCLUDE (churn_flag, churn_label), (EXISTS (
         SELECT 1 FROM churn_p e WHERE e.account_id = f.account_id AND e.churn_date > f.ref_date
         AND e.churn_date <= f.ref_date + INTERVAL 90 DAY))::INT AS churned_ahead
FROM (WITH {blocks} {FEATURE_TABLE_BODY}) f
WHERE (f.signup_date IS NULL OR f.signup_date <= f.ref_date) AND NOT EXISTS (
  SELECT 1 FROM churn_p e WHERE e.account_id = f.account_id AND e.churn_date <= f.ref_date
  AND NOT coalesce(e.is_reactivation, false))"""


FORWARD_CHURN_PANEL = "WITH " + PARSED_INPUTS + " UNION ALL ".join(panel_at(day) for day in QUARTERS)


FEATURE_ADOPTION_CHURN = ("WITH " + PARSED_INPUTS + ", panel AS (" + " UNION ALL ".join(panel_at(day) for day in QUARTERS) + """),
uses AS (
  SELECT DISTINCT p.account_id, p.ref_date, churned_ahead,
         lower(regexp_replace(feature_name, '^\\s+|\\s+$', '', 'g')) AS feature
  FROM panel p JOIN use_acc u ON u.account_id = p.account_id
       AND u.usage_date BETWEEN p.ref_date - INTERVAL 90 DAY AND p.ref_date
  WHERE feature <> ''),
active AS (SELECT DISTINCT account_id, ref_date, churned_ahead FROM uses),
counted AS (SELECT feature, count(*) AS users, sum(churned_ahead)::BIGINT AS users_churned,
                   (SELECT count(*) FROM active) - users AS others,
                   (SELECT sum(churned_ahead) FROM active)::BIGINT - users_churned AS others_churned FROM uses GROUP BY 1)
SELECT feature, users, users_churned, users_churned / users AS users_rate, others, others_churned,
       others_churned / nullif(others, 0) AS others_rate FROM counted
""")

MONTHLY_REVENUE_MOVEMENTS = "WITH " + PARSED_INPUTS + """,
paid AS (SELECT account_id, start_date, end_date,
                CASE WHEN isfinite(mrr_amount) AND mrr_amount > 0 THEN round(mrr_amount * 100)::HUGEINT ELSE 0 END AS cents
         FROM subs_p WHERE account_id IS NOT NULL AND start_date IS NOT NULL),
months AS (SELECT (DATE '2023-01-01' + to_months(i::INT))::DATE AS month,
                  (DATE '2023-01-01' + to_months(i::INT + 1))::DATE AS next FROM range(30) r(i)),
each AS (
  SELECT month, account_id,
         coalesce(sum(cents) FILTER (WHERE start_date <= month AND (end_date IS NULL OR end_date > month)), 0) / 100 AS b,
         coalesce(sum(cents) FILTER (WHERE start_date <= next AND (end_date IS NULL OR end_date > next)), 0) / 100 AS a,
         bool_or(cents > 0 AND start_date < month AND (end_date IS NULL OR end_date > start_date)) AS earlier
  FROM months, paid GROUP BY ALL)
SELECT month, coalesce(sum(b), 0) AS opening, coalesce(sum(a) FILTER (WHERE b = 0 AND NOT earlier), 0) AS new,
       coalesce(sum(a) FILTER (WHERE b = 0 AND earlier), 0) AS returning,
       coalesce(sum(a - b) FILTER (WHERE b > 0 AND a > b), 0) AS expansion,
       coalesce(sum(b - a) FILTER (WHERE a > 0 AND a < b), 0) AS contraction,
       coalesce(sum(b) FILTER (WHERE a = 0), 0) AS lost, coalesce(sum(a), 0) AS closing
FROM months LEFT JOIN each USING (month) GROUP BY month
"""
