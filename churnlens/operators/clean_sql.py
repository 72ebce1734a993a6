"""Reference SQL (DuckDB dialect) for the cleaning and input-check reports."""

from churnlens.operators.timeline_sql import PARSED_INPUTS, parse_sql

# Columns and types of the raw inputs, in table order.
RAW_SCHEMA = {
    "accounts": [("account_id", "string"), ("account_name", "string"), ("industry", "string"),
                 ("country", "string"), ("signup_date", "string"), ("referral_source", "string"),
                 ("plan_tier", "string"), ("seats", "bigint"), ("is_trial", "boolean"),
                 ("churn_flag", "boolean")],
    "subscriptions": [("subscription_id", "string"), ("account_id", "string"),
                      ("start_date", "string"), ("end_date", "string"), ("plan_tier", "string"),
                      ("seats", "bigint"), ("mrr_amount", "double"), ("arr_amount", "double"),
                      ("is_trial", "boolean"), ("upgrade_flag", "boolean"),
                      ("downgrade_flag", "boolean"), ("churn_flag", "boolean"),
                      ("auto_renew_flag", "boolean"), ("billing_frequency", "string")],
    "feature_usage": [("usage_id", "string"), ("subscription_id", "string"),
                      ("usage_date", "string"), ("feature_name", "string"),
                      ("usage_count", "bigint"), ("usage_duration_secs", "bigint"),
                      ("error_count", "bigint"), ("is_beta_feature", "boolean"),
                      ("logged_at", "timestamp")],
    "support_tickets": [("ticket_id", "string"), ("account_id", "string"),
                        ("submitted_at", "string"), ("closed_at", "string"),
                        ("priority", "string"), ("resolution_time_hours", "double"),
                        ("first_response_time_minutes", "bigint"),
                        ("satisfaction_score", "double"), ("escalation_flag", "boolean")],
    "churn_events": [("churn_event_id", "string"), ("account_id", "string"),
                     ("churn_date", "string"), ("reason_code", "string"),
                     ("refund_amount_usd", "double"), ("is_reactivation", "boolean"),
                     ("feedback_text", "string")],
}

_DATES = {"signup_date", "start_date", "end_date", "usage_date", "submitted_at", "closed_at",
          "churn_date"}
_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"

CLEAN_TIMESTAMPS = f"""
SELECT * REPLACE ({parse_sql('submitted_at')} AS submitted_at, {parse_sql('closed_at')} AS closed_at)
FROM support_tickets
"""

NORMALIZE_FLAGS = """
SELECT subscription_id,
       CASE WHEN upgrade_flag THEN 1 ELSE 0 END AS upgrade_flag,
       CASE WHEN downgrade_flag THEN 1 ELSE 0 END AS downgrade_flag,
       CASE WHEN churn_flag THEN 1 ELSE 0 END AS churn_flag,
       CASE WHEN auto_renew_flag THEN 1 ELSE 0 END AS auto_renew_flag,
       CASE WHEN is_trial THEN 1 ELSE 0 END AS is_trial
FROM subscriptions
"""

DROP_INCOMPLETE = "SELECT * FROM (" + CLEAN_TIMESTAMPS + """) t
WHERE account_id IS NOT NULL AND submitted_at IS NOT NULL
"""

PROJECT_RENAME = f"""
SELECT account_id, {parse_sql('churn_date')} AS ref_date, 'churn_event' AS source FROM churn_events
"""


def _parse_counts(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*)::BIGINT AS row_count, "
            f"count({col})::BIGINT AS text_count, count({parse_sql(col)})::BIGINT AS parsed_count "
            f"FROM {table}")


CLEAN_RAW_TABLES = "\nUNION ALL\n".join(_parse_counts(t, c) for t, c in (
    ("accounts", "signup_date"), ("subscriptions", "start_date"), ("subscriptions", "end_date"),
    ("feature_usage", "usage_date"), ("support_tickets", "submitted_at"),
    ("churn_events", "churn_date")))


def _validation(table: str, col: str, dtype: str) -> str:
    null = f"{col} IS NULL OR isnan({col})" if dtype == "double" else f"{col} IS NULL"
    unparsed = (f"count(*) FILTER (WHERE {col} IS NOT NULL AND {parse_sql(col)} IS NULL)::BIGINT"
                if col in _DATES else "NULL::BIGINT")
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*)::BIGINT AS row_count, "
            f"count(*) FILTER (WHERE {null})::BIGINT AS null_count, {unparsed} AS unparsed_count "
            f"FROM {table}")


INPUT_VALIDATION_REPORT = "\nUNION ALL\n".join(
    _validation(t, c, d) for t, cols in RAW_SCHEMA.items() for c, d in cols)


def _dupes(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
       (SELECT count(*) FROM {table})::BIGINT AS row_count,
       (SELECT count(*) FROM {table} WHERE {key} IS NULL)::BIGINT AS null_keys,
       (SELECT count(DISTINCT {key}) FROM {table})::BIGINT AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_keys,
       ((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT
         AS repeat_rows"""


DUPLICATE_KEY_REPORT = "\nUNION ALL\n".join(_dupes(t, k) for t, k in (
    ("accounts", "account_id"), ("subscriptions", "subscription_id"),
    ("feature_usage", "usage_id"), ("support_tickets", "ticket_id"),
    ("churn_events", "churn_event_id")))

QUARANTINE_INCOMPLETE_ROWS = "WITH " + PARSED_INPUTS + """,
good_sub AS (SELECT DISTINCT s.subscription_id FROM subscriptions s
             JOIN accounts a ON a.account_id = s.account_id),
tagged AS (
  SELECT 'subscriptions' AS table_name,
         CASE WHEN s.account_id IS NULL THEN 'null_key' WHEN p.start_date IS NULL THEN 'bad_time'
              WHEN s.account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_parent' END AS reason
  FROM subscriptions s POSITIONAL JOIN subs_p p
  UNION ALL
  SELECT 'feature_usage',
         CASE WHEN u.subscription_id IS NULL THEN 'null_key' WHEN p.usage_date IS NULL THEN 'bad_time'
              WHEN u.subscription_id NOT IN (SELECT subscription_id FROM good_sub) THEN 'unknown_parent' END
  FROM feature_usage u POSITIONAL JOIN use_p p
  UNION ALL
  SELECT 'support_tickets',
         CASE WHEN k.account_id IS NULL THEN 'null_key' WHEN p.submitted_at IS NULL THEN 'bad_time'
              WHEN k.account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_parent' END
  FROM support_tickets k POSITIONAL JOIN tick_p p)
SELECT table_name, reason, count(*)::BIGINT AS row_count FROM tagged
WHERE reason IS NOT NULL GROUP BY ALL
"""


def _read_rule(table: str) -> str:
    cols = []
    for c, d in RAW_SCHEMA[table]:
        if d == "string":
            cols.append(f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}")
        elif d == "double":
            cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {table}"


CSV_SCAN = _read_rule("support_tickets")

CSV_SINK = _read_rule("churn_events")

# Row counts of the five inputs as loaded from the second cleaned layer.
LOAD_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'cleaned_2' AS layer, count(*)::BIGINT AS row_count FROM {t}"
    for t in ("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events"))
