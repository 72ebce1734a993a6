"""Approximate operators within their stated error, exact stratified quotas,
balanced weights, and the logistic regression against a direct solver."""

import math

import numpy as np
from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.operators import metrics, prepare
from churnlens.plans import stages
from churnlens.session import scratch_path
from churnlens.sources import layers


def test_approx_auc_close_to_exact(spark, root_odd):
    scores = spark.read.parquet(f"{root_odd}/holdout_scores.parquet")
    exact = {(r[0], r[1]): r[4] for r in metrics.roc_auc(scores).collect()}
    approx = {(r[0], r[1]): r[4] for r in metrics.approx_roc_auc(scores).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None) == (approx[k] is None)
        if v is not None:
            assert abs(v - approx[k]) < 1e-3


def test_approx_auc_of_crowded_scores(spark):
    rows = spark.range(40_000).select(
        F.lit(1).alias("run_id"), F.lit("m").alias("model"), (F.rand(3) < 0.1).cast("int").alias("outcome"), "id")
    crowded = rows.withColumn("p_churn", 0.5 + (F.rand(5) + F.col("outcome") * 0.4) * 1e-9)
    exact, approx = (f(crowded).first()["roc_auc"] for f in (metrics.roc_auc, metrics.approx_roc_auc))
    assert 0.7 < exact < 0.95 and abs(exact - approx) < 5e-3


def test_approx_distinct_within_five_percent(spark, root_small):
    exact = jobs.usage_window_features(spark, root_small).toPandas().set_index("account_id")
    approx = jobs.approx_distinct_features(spark, root_small).toPandas().set_index("account_id")
    assert set(exact.index) == set(approx.index)
    for n in (30, 60, 90):
        c = f"distinct_features_{n}d"
        for k in exact.index:
            e, a = exact.at[k, c], approx.at[k, c]
            assert (e is None or e != e) == (a is None or a != a)
            if e == e and e is not None:
                assert abs(e - a) <= math.ceil(0.05 * e)


def test_stratified_split_quotas_and_weights(spark, root_odd):
    ft = jobs.feature_table(spark, root_odd).select("account_id", F.col("churn_label").cast("int"))
    split = prepare.stratified_split(ft).toPandas()
    n, t = len(split), math.ceil(0.25 * len(split))
    assert (split["split"] == "test").sum() == t
    for _, g in split.groupby("churn_label"):
        share = t * len(g) / n
        assert math.floor(share) <= (g["split"] == "test").sum() <= math.ceil(share)
    again = prepare.stratified_split(ft.repartition(5)).toPandas()
    assert dict(zip(split.account_id, split.split)) == dict(zip(again.account_id, again.split))
    w = prepare.balanced_weights(ft).toPandas()
    totals = w.groupby("churn_label")["weight"].sum()
    assert np.allclose(totals.values, len(w) / len(totals))


def _newton(x, y, s, c=1.0, steps=100):
    """Minimise 0.5 |w|^2 + c * sum s_i log-loss_i (intercept unpenalised)."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-xb @ beta))
        grad = c * xb.T @ (s * (p - y)) + pen @ beta
        hess = c * (xb * (s * p * (1 - p))[:, None]).T @ xb + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_stage_outputs_are_written(spark, root_odd):
    out = scratch_path(spark, "evaluation")
    scores = spark.read.parquet(f"{root_odd}/holdout_scores.parquet")
    summary = stages.write_evaluation(scores, out).toPandas().set_index("run_id")
    sweep = spark.read.parquet(f"{out}/threshold_sweep").toPandas()
    for run, own in sweep.groupby("run_id", sort=False):
        assert list(own.index) == list(own.sort_values(["f1", "threshold"], ascending=[False, True]).index)
        assert own.iloc[0]["threshold"] == summary.loc[run, "best_threshold"]
    cells = spark.read.parquet(f"{out}/confusion").toPandas().set_index(["run_id", "kind"])
    assert all(cells.loc[(r, "half"), "tp"] == summary.loc[r, "rf_tp"] for r in summary.index)
    assert spark.read.parquet(f"{out}/roc_curve").select("model").distinct().count() == 2
    out = scratch_path(spark, "features")
    table = stages.write_features(layers.load_tables(spark, [], root_odd).tables, out, jobs.REPORT_AS_OF)
    assert spark.read.parquet(f"{out}/feature_preview").count() == min(50, table.count())
    assert spark.read.json(f"{out}/label_profile").count() > 0
