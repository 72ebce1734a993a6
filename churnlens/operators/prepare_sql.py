"""Reference SQL (DuckDB dialect) for the profile and model-preparation
reports, fitted on all accounts of the feature table."""

from churnlens.operators.features_sql import BLOCKS, FEATURE_TABLE_BODY
from churnlens.operators.features import FEATURE_COLUMNS

_EXCLUDED = {"account_id", "account_name", "signup_date", "ref_date", "churn_flag", "churn_label"}
CATEGORICAL = ["industry", "country", "referral_source", "plan_tier", "latest_plan_tier",
               "latest_billing_frequency"]
NUMERIC = [c for c in FEATURE_COLUMNS if c not in _EXCLUDED and c not in CATEGORICAL]

FT = "WITH " + BLOCKS + ", ft AS (" + FEATURE_TABLE_BODY + ")"

_NUM_LONG = f""",
num AS (SELECT account_id, {', '.join(f'{c}::DOUBLE AS {c}' for c in NUMERIC)} FROM ft),
nl AS (SELECT account_id, column_name, value FROM num
       UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(NUMERIC)}))),
med AS (SELECT column_name, median(value) AS m FROM nl WHERE value IS NOT NULL GROUP BY 1),
imp AS (SELECT nl.account_id, nl.column_name, coalesce(nl.value, med.m) AS value
        FROM nl JOIN med ON med.column_name = nl.column_name),
sd AS (SELECT column_name, CASE WHEN stddev_pop(value) = 0 OR stddev_pop(value) IS NULL THEN 1
                                ELSE stddev_pop(value) END AS s FROM imp GROUP BY 1),
scaled AS (SELECT imp.account_id, imp.column_name, imp.value / sd.s AS value
           FROM imp JOIN sd ON sd.column_name = imp.column_name)
"""

_CAT_LONG = f""",
cat AS (SELECT account_id, {', '.join(CATEGORICAL)} FROM ft),
cl AS (SELECT account_id, column_name, value FROM cat
       UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(CATEGORICAL)}))),
cnt AS (SELECT column_name, value, count(*) AS n FROM cl WHERE value IS NOT NULL GROUP BY ALL),
top AS (SELECT column_name, max(n) AS n FROM cnt GROUP BY 1),
mode AS (SELECT c.column_name, min(c.value) AS m FROM cnt c JOIN top t
         ON t.column_name = c.column_name AND t.n = c.n GROUP BY 1),
cimp AS (SELECT cl.account_id, cl.column_name, coalesce(cl.value, mode.m) AS value
         FROM cl JOIN mode ON mode.column_name = cl.column_name),
cats AS (SELECT DISTINCT column_name, value AS category FROM cl WHERE value IS NOT NULL),
onehot AS (SELECT i.account_id, c.column_name || '_' || c.category AS feature,
                  c.column_name, c.category,
                  CASE WHEN i.value = c.category THEN 1.0 ELSE 0.0 END AS value
           FROM cimp i JOIN cats c ON c.column_name = i.column_name)
"""

_ORDER = ", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORICAL, start=1))
_NUM_ORDER = ", ".join(f"('{c}', {i})" for i, c in enumerate(NUMERIC, start=1))

MEDIAN_IMPUTE = FT + _NUM_LONG + "SELECT * FROM imp"

SCALE_UNIT_VARIANCE = FT + _NUM_LONG + "SELECT * FROM scaled"

MODE_IMPUTE = FT + _CAT_LONG + "SELECT * FROM cimp"

ONE_HOT_ENCODE = FT + _CAT_LONG + "SELECT account_id, feature, value FROM onehot"

DESIGN_MATRIX = FT + _NUM_LONG + _CAT_LONG + f""",
num_pos AS (SELECT * FROM (VALUES {_NUM_ORDER}) v(column_name, position)),
cat_ord AS (SELECT * FROM (VALUES {_ORDER}) v(column_name, ordinal)),
ind_pos AS (SELECT c.column_name, c.category,
                   ({len(NUMERIC)} + row_number() OVER (ORDER BY o.ordinal, c.category))::INTEGER AS position
            FROM cats c JOIN cat_ord o ON o.column_name = c.column_name)
SELECT s.account_id, p.position::INTEGER AS position, s.column_name AS feature, s.value
FROM scaled s JOIN num_pos p ON p.column_name = s.column_name
UNION ALL
SELECT h.account_id, p.position, h.feature, h.value
FROM onehot h JOIN ind_pos p ON p.column_name = h.column_name AND p.category = h.category
"""

BALANCED_WEIGHTS = FT + """,
cnt AS (SELECT churn_label, count(*) AS n FROM ft GROUP BY 1),
tot AS (SELECT sum(n) AS n, count(*) AS k FROM cnt)
SELECT ft.account_id, ft.churn_label::INTEGER AS churn_label, tot.n / (tot.k * cnt.n) AS weight
FROM ft JOIN cnt ON cnt.churn_label = ft.churn_label CROSS JOIN tot
"""

LABEL_PROFILE = FT + """
SELECT count(*)::BIGINT AS row_count, 51 AS column_count, avg(churn_label::DOUBLE) AS churn_rate,
       list_sort(list(DISTINCT churn_label::INTEGER) FILTER (WHERE churn_label IS NOT NULL)) AS label_values
FROM ft
"""

TOP_MISSING_COLUMNS = FT + """,
txt AS (SELECT COLUMNS(*)::VARCHAR FROM ft),
lng AS (SELECT column_name, v FROM txt UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
sh AS (SELECT column_name, avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0.0 END) AS null_share FROM lng GROUP BY 1)
SELECT (row_number() OVER (ORDER BY null_share DESC, column_name))::INTEGER AS rank, column_name, null_share
FROM sh ORDER BY rank LIMIT 8
"""

MODEL_INPUTS = FT + """,
d AS (SELECT column_name, column_type, row_number() OVER () AS pos FROM (DESCRIBE SELECT * FROM ft))
SELECT column_name, (row_number() OVER (ORDER BY pos))::INTEGER AS ordinal,
       CASE WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS role
FROM d WHERE column_name NOT IN ('account_id', 'account_name', 'signup_date', 'ref_date',
                                 'churn_flag', 'churn_label')
"""
