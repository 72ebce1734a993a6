"""Reference SQL (DuckDB dialect) stating what the evaluation reports return
over the ``holdout_scores`` view (groups: run_id, model; threshold 0.5)."""

_GRID = ", ".join(f"{k / 100:.2f}" for k in range(10, 91, 5))

COUNTS = """
c AS (SELECT run_id, model, p_churn AS s,
             count(*) FILTER (WHERE outcome = 1) AS pos, count(*) FILTER (WHERE outcome = 0) AS neg
      FROM holdout_scores GROUP BY ALL),
tot AS (SELECT run_id, model, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY ALL)
"""

CELLS = """
cells AS (SELECT run_id, model,
                 count(*) FILTER (WHERE outcome = 0 AND p_churn < 0.5) AS tn,
                 count(*) FILTER (WHERE outcome = 0 AND p_churn >= 0.5) AS fp,
                 count(*) FILTER (WHERE outcome = 1 AND p_churn < 0.5) AS fn,
                 count(*) FILTER (WHERE outcome = 1 AND p_churn >= 0.5) AS tp
          FROM holdout_scores GROUP BY ALL)
"""

APPLY_THRESHOLD = """
SELECT run_id, model, account_id, outcome, p_churn, CASE WHEN p_churn >= 0.5 THEN 1 ELSE 0 END AS prediction
FROM holdout_scores
"""

AUC_BODY = COUNTS + """,
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, model ORDER BY s
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c),
auc AS (SELECT run_id, model, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * (nb + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc
        FROM w GROUP BY ALL)
"""

ROC_AUC = "WITH " + AUC_BODY + "SELECT * FROM auc"

ACCURACY = """
SELECT run_id, model, 0.5::DOUBLE AS threshold, count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE (p_churn >= 0.5) = (outcome = 1)))::DOUBLE / count(*) AS accuracy
FROM holdout_scores GROUP BY ALL
"""

CONFUSION_MATRIX = "WITH " + CELLS + """
SELECT run_id, model, 0 AS actual, 0 AS predicted, tn::BIGINT AS count FROM cells UNION ALL
SELECT run_id, model, 0, 1, fp::BIGINT FROM cells UNION ALL
SELECT run_id, model, 1, 0, fn::BIGINT FROM cells UNION ALL
SELECT run_id, model, 1, 1, tp::BIGINT FROM cells
"""

_REPORT = CELLS + """,
r AS (SELECT run_id, model,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
             (tn + fp)::DOUBLE AS s0, (tp + fn)::DOUBLE AS s1, tn, fp, fn, tp
      FROM cells),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM r)
"""

CLASSIFICATION_REPORT = "WITH " + _REPORT + """
SELECT run_id, model, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f UNION ALL
SELECT run_id, model, '1', p1, r1, f1, s1 FROM f UNION ALL
SELECT run_id, model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f UNION ALL
SELECT run_id, model, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
       (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM f
"""

MODEL_COMPARISON_METRICS = "WITH " + _REPORT + ", " + AUC_BODY + """
SELECT f.run_id, f.model, a.roc_auc, (tn + tp)::DOUBLE / (s0 + s1) AS accuracy,
       p1 AS precision_1, r1 AS recall_1, f1 AS f1_1, (f0 + f1) / 2 AS macro_f1,
       (f0 * s0 + f1 * s1) / (s0 + s1) AS weighted_f1, s0::BIGINT AS support_0, s1::BIGINT AS support_1
FROM f JOIN auc a ON a.run_id = f.run_id AND a.model = f.model
"""

ROC_CURVE = "WITH " + COUNTS + """,
d AS (SELECT c.*, tot.P, tot.N,
             sum(pos) OVER (PARTITION BY c.run_id, c.model ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (PARTITION BY c.run_id, c.model ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
             lead(pos) OVER (PARTITION BY c.run_id, c.model ORDER BY s DESC) AS npos,
             lead(neg) OVER (PARTITION BY c.run_id, c.model ORDER BY s DESC) AS nneg,
             row_number() OVER (PARTITION BY c.run_id, c.model ORDER BY s DESC) AS rn
      FROM c JOIN tot ON tot.run_id = c.run_id AND tot.model = c.model),
k AS (SELECT * FROM d WHERE rn = 1 OR npos IS NULL OR NOT (pos = npos AND neg = nneg))
SELECT run_id, model, (row_number() OVER (PARTITION BY run_id, model ORDER BY s DESC))::INTEGER AS point,
       s AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM k
UNION ALL
SELECT run_id, model, 0, NULL::DOUBLE, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM tot
"""

_SWEEP = f"""
g AS (SELECT unnest([{_GRID}]::DOUBLE[]) AS t),
x AS (SELECT h.run_id, h.model, g.t AS threshold,
             count(*) FILTER (WHERE outcome = 1 AND p_churn >= g.t) AS tp,
             count(*) FILTER (WHERE outcome = 0 AND p_churn >= g.t) AS fp,
             count(*) FILTER (WHERE outcome = 0 AND p_churn < g.t) AS tn,
             count(*) FILTER (WHERE outcome = 1 AND p_churn < g.t) AS fn
      FROM holdout_scores h CROSS JOIN g GROUP BY ALL),
sweep AS (SELECT run_id, model, threshold,
                 CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
                 CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
                 CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
                 tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn FROM x),
best AS (SELECT * EXCLUDE (rn) FROM (
           SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY f1 DESC, threshold) AS rn
           FROM sweep) WHERE rn = 1)
"""

THRESHOLD_SWEEP = "WITH " + _SWEEP + "SELECT * FROM sweep"

BEST_THRESHOLD = "WITH " + _SWEEP + "SELECT * FROM best"

EVALUATION_SUMMARY = "WITH " + _SWEEP + ", " + AUC_BODY + ", " + CELLS + """,
runs AS (SELECT DISTINCT run_id FROM holdout_scores)
SELECT r.run_id, lr.roc_auc AS auc_logreg, rf.roc_auc AS auc_rf,
       c.tn::BIGINT AS rf_tn, c.fp::BIGINT AS rf_fp, c.fn::BIGINT AS rf_fn, c.tp::BIGINT AS rf_tp,
       b.threshold AS best_threshold, b.precision AS best_precision, b.recall AS best_recall,
       b.f1 AS best_f1, b.tn AS best_tn, b.fp AS best_fp, b.fn AS best_fn, b.tp AS best_tp
FROM runs r
LEFT JOIN auc lr ON lr.run_id = r.run_id AND lr.model = 'logistic_regression'
LEFT JOIN auc rf ON rf.run_id = r.run_id AND rf.model = 'random_forest'
LEFT JOIN cells c ON c.run_id = r.run_id AND c.model = 'random_forest'
LEFT JOIN best b ON b.run_id = r.run_id AND b.model = 'random_forest'
"""

TOP_RISK_ACCOUNTS = """
WITH one AS (SELECT run_id, model, account_id, max(p_churn) AS p_churn,
                    arg_max(outcome, p_churn) AS outcome
             FROM holdout_scores GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, model
                                        ORDER BY p_churn DESC, account_id) AS rank FROM one)
SELECT run_id, model, rank::INTEGER AS rank, account_id, p_churn, outcome FROM ranked WHERE rank <= 100
"""

CALIBRATION_CURVE = """
WITH ranked AS (
  SELECT run_id, model, outcome, p_churn,
         rank() OVER (PARTITION BY run_id, model ORDER BY p_churn) - 1 AS lower_rows,
         count(*) OVER (PARTITION BY run_id, model) AS n
  FROM holdout_scores WHERE p_churn IS NOT NULL)
SELECT run_id, model, (1 + 10 * lower_rows // n)::INT AS decile, count(*) AS row_count,
       count(*) FILTER (WHERE outcome = 1) AS churned, min(p_churn) AS min_score, max(p_churn) AS max_score,
       avg(p_churn) AS mean_score, count(*) FILTER (WHERE outcome = 1) / count(*) AS churn_rate
FROM ranked GROUP BY ALL
"""

MODEL_AUC_DIFFERENCE = """
WITH both_models AS (
  SELECT run_id, account_id, max(outcome) AS y, max(p_churn) FILTER (WHERE model = 'logistic_regression') AS l,
         max(p_churn) FILTER (WHERE model = 'random_forest') AS f
  FROM holdout_scores GROUP BY 1, 2 HAVING l IS NOT NULL AND f IS NOT NULL AND min(outcome) = max(outcome)),
pairs AS (
  SELECT p.run_id, p.account_id AS pos, n.account_id AS neg,
         CASE WHEN p.l > n.l THEN 1 WHEN p.l = n.l THEN 0.5 ELSE 0 END::DOUBLE AS l,
         CASE WHEN p.f > n.f THEN 1 WHEN p.f = n.f THEN 0.5 ELSE 0 END::DOUBLE AS f
  FROM both_models p JOIN both_models n ON p.run_id = n.run_id AND p.y = 1 AND n.y = 0),
of_pos AS (SELECT run_id, avg(l) AS l, avg(f) AS f FROM pairs GROUP BY run_id, pos),
of_neg AS (SELECT run_id, avg(l) AS l, avg(f) AS f FROM pairs GROUP BY run_id, neg),
counts AS (SELECT run_id, (SELECT count(*) FROM both_models b WHERE b.run_id = r.run_id AND y = 1) AS positives,
                  (SELECT count(*) FROM both_models b WHERE b.run_id = r.run_id AND y = 0) AS negatives
           FROM (SELECT DISTINCT run_id FROM holdout_scores) r),
a AS (SELECT run_id, avg(l) AS auc_logreg, avg(f) AS auc_rf, var_samp(f - l) AS v FROM of_pos GROUP BY 1),
b AS (SELECT run_id, var_samp(f - l) AS v FROM of_neg GROUP BY 1)
SELECT run_id, positives, negatives, auc_logreg, auc_rf, auc_rf - auc_logreg AS difference,
       sqrt(a.v / positives + b.v / negatives) AS std_error, difference - 1.96 * std_error AS low,
       difference + 1.96 * std_error AS high
FROM counts LEFT JOIN a USING (run_id) LEFT JOIN b USING (run_id)
"""
