"""Reference SQL (DuckDB dialect) stating what the timeline reports return.

The tables are expected as views named after the raw inputs. The as-of date
is the reports' fixed reporting date, 2025-07-01.
"""


def parse_sql(col: str) -> str:
    """The strict date-text rule as a DuckDB expression."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)?') "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END")


def nan_null_sql(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


# Parsed inputs, the subscription bridge and the account timeline.
PARSED_INPUTS = f"""
acc_p AS (SELECT * REPLACE ({parse_sql('signup_date')} AS signup_date) FROM accounts),
subs_p AS (SELECT * REPLACE ({parse_sql('start_date')} AS start_date,
                             {parse_sql('end_date')} AS end_date) FROM subscriptions),
use_p AS (SELECT * REPLACE ({parse_sql('usage_date')} AS usage_date) FROM feature_usage),
tick_p AS (SELECT * REPLACE ({parse_sql('submitted_at')} AS submitted_at,
                             {parse_sql('closed_at')} AS closed_at) FROM support_tickets),
churn_p AS (SELECT * REPLACE ({parse_sql('churn_date')} AS churn_date) FROM churn_events),
bridge AS (SELECT subscription_id, account_id FROM subs_p
           WHERE subscription_id IS NOT NULL AND account_id IS NOT NULL),
use_acc AS (SELECT u.*, b.account_id FROM use_p u LEFT JOIN bridge b
            ON u.subscription_id = b.subscription_id)
"""

TIMELINE = PARSED_INPUTS + """,
um AS (SELECT account_id, max(usage_date) AS m FROM use_acc WHERE account_id IS NOT NULL GROUP BY 1),
sm AS (SELECT account_id, max(submitted_at) AS m FROM tick_p WHERE account_id IS NOT NULL GROUP BY 1),
bm AS (SELECT account_id, max(end_date) AS e, max(start_date) AS s FROM subs_p
       WHERE account_id IS NOT NULL GROUP BY 1),
cm AS (SELECT account_id, max(churn_date) AS c FROM churn_p GROUP BY 1),
tl0 AS (
  SELECT a.account_id, a.signup_date,
         CASE WHEN a.churn_flag THEN 1 ELSE 0 END AS churn_flag,
         CASE WHEN cm.account_id IS NOT NULL THEN 1 WHEN a.churn_flag THEN 1 ELSE 0 END AS churn_label,
         um.m AS usage_max, sm.m AS support_max, bm.e AS subs_end_max, bm.s AS subs_start_max,
         greatest(um.m, sm.m, bm.e, bm.s, a.signup_date) AS last_activity,
         cm.c AS churn_max
  FROM acc_p a LEFT JOIN um ON um.account_id = a.account_id
  LEFT JOIN sm ON sm.account_id = a.account_id
  LEFT JOIN bm ON bm.account_id = a.account_id
  LEFT JOIN cm ON cm.account_id = a.account_id),
tl1 AS (SELECT *, coalesce(churn_max, last_activity, TIMESTAMP '2025-07-01 00:00:00') AS ref_date FROM tl0),
tl AS (SELECT *, CASE WHEN signup_date IS NULL THEN NULL
                      ELSE greatest(date_sub('day', signup_date, ref_date), 0) END::BIGINT AS tenure_days
       FROM tl1)
"""

USAGE_TO_ACCOUNT = "WITH " + PARSED_INPUTS + """
SELECT usage_id, subscription_id, account_id, usage_date, feature_name, usage_count,
       usage_duration_secs, error_count, is_beta_feature, logged_at FROM use_acc
"""

DISTINCT_ACCOUNTS = """
SELECT DISTINCT account_id FROM churn_events WHERE account_id IS NOT NULL
"""

LATEST_CHURN_DATE = "WITH " + PARSED_INPUTS + """
SELECT account_id, max(churn_date) AS churn_date FROM churn_p
WHERE account_id IS NOT NULL AND churn_date IS NOT NULL GROUP BY 1
"""

CHURN_LABEL = "WITH " + TIMELINE + """
SELECT account_id, churn_flag, churn_label FROM tl
"""

ACTIVITY_MAXIMA = "WITH " + TIMELINE + """
SELECT account_id, usage_max, support_max, subs_end_max, subs_start_max FROM tl
"""

LAST_ACTIVITY = "WITH " + TIMELINE + """
SELECT account_id, last_activity FROM tl
"""

REFERENCE_DATES = "WITH " + TIMELINE + """
SELECT account_id, ref_date FROM tl
"""

TENURE_DAYS = "WITH " + TIMELINE + """
SELECT account_id, signup_date, ref_date, tenure_days FROM tl
"""

POINT_IN_TIME_HISTORY = "WITH " + TIMELINE + """,
facts AS (
  SELECT 'subscriptions' AS fact_table, subscription_id AS fact_id, account_id, start_date AS fact_time FROM subs_p
  UNION ALL
  SELECT 'feature_usage', usage_id, account_id, usage_date FROM use_acc
  UNION ALL
  SELECT 'support_tickets', ticket_id, account_id, submitted_at FROM tick_p)
SELECT f.fact_table, f.fact_id, f.account_id, f.fact_time, t.ref_date
FROM facts f JOIN tl t ON f.account_id = t.account_id
WHERE f.fact_time IS NOT NULL AND f.fact_time <= t.ref_date
"""

TRAILING_WINDOW_ROWS = "WITH " + TIMELINE + """
SELECT u.account_id, u.usage_id, u.subscription_id, u.usage_date, t.ref_date, u.usage_count
FROM use_acc u JOIN tl t ON u.account_id = t.account_id
WHERE u.usage_date IS NOT NULL
  AND u.usage_date BETWEEN t.ref_date - INTERVAL 30 DAY AND t.ref_date
"""

LATEST_SUBSCRIPTION = "WITH " + TIMELINE + """,
cand AS (
  SELECT s.account_id, s.subscription_id, s.plan_tier, s.billing_frequency,
         row_number() OVER (PARTITION BY s.account_id
                            ORDER BY s.start_date DESC, s.subscription_id DESC) AS rn
  FROM subs_p s JOIN tl t ON s.account_id = t.account_id
  WHERE s.start_date IS NOT NULL AND s.start_date <= t.ref_date)
SELECT account_id, subscription_id, plan_tier AS latest_plan_tier,
       billing_frequency AS latest_billing_frequency
FROM cand WHERE rn = 1
"""

CHURN_RATE_BY_SEGMENT = """
WITH labelled AS (
  SELECT a.*, CASE WHEN account_id IN (SELECT account_id FROM churn_events WHERE account_id IS NOT NULL) THEN 1
                   ELSE churn_flag::INT END AS label
  FROM accounts a),
each AS (
  SELECT 'industry' AS dimension, industry AS segment, label FROM labelled
  UNION ALL SELECT 'country', country, label FROM labelled
  UNION ALL SELECT 'plan_tier', plan_tier, label FROM labelled
  UNION ALL SELECT 'referral_source', referral_source, label FROM labelled)
SELECT dimension, segment, count(*) AS accounts, count(*) FILTER (WHERE label = 1) AS churned,
       count(*) FILTER (WHERE label = 1) / count(*) AS churn_rate
FROM each GROUP BY ALL
"""

# gaps of more than 30 days after a use; the last one lasts until the latest row of all
USAGE_SILENCES = """
WITH uses AS (
  SELECT DISTINCT s.account_id, u.logged_at AS last_use
  FROM feature_usage u JOIN subscriptions s USING (subscription_id) WHERE s.account_id IS NOT NULL),
gaps AS (SELECT *, lead(last_use) OVER (PARTITION BY account_id ORDER BY last_use) AS resumed_at FROM uses)
SELECT account_id, last_use, resumed_at FROM gaps
WHERE coalesce(resumed_at, (SELECT max(logged_at) FROM feature_usage)) > last_use + INTERVAL 30 DAY
"""
