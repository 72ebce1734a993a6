"""The nested metrics JSON and the fitted preprocessing plan.

The JSON sink is checked by an exact round trip and against the flat reports
(which have their own reference SQL); the preprocessing plan against a pandas
brute force over the same train rows.
"""

import math

import pandas as pd
from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.operators import metrics, prepare
from churnlens.plans import training


def _rows(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_metrics_json_round_trip_and_flat_reports(spark, root_odd):
    back = jobs.metrics_json_sink(spark, root_odd)
    scores = jobs._scores(spark, root_odd)
    report = metrics.metrics_report(scores)
    assert back.schema.simpleString() == report.schema.simpleString()
    assert sorted(map(str, back.collect())) == sorted(map(str, report.collect()))

    keys = ("run_id", "model")
    nested = _rows(back, keys)
    flat = _rows(metrics.model_comparison(scores), keys)
    cells = _rows(metrics.confusion_counts(scores), keys)
    classes = {(r["run_id"], r["model"], r["label"]): r
               for r in metrics.classification_report(scores).collect()}
    assert set(nested) == set(flat) == set(cells)
    for k, r in nested.items():
        c = cells[k]
        assert r["confusion_matrix"] == [[c["tn"], c["fp"]], [c["fn"], c["tp"]]]
        for name in ("roc_auc", "accuracy"):
            a, b = r[name], flat[k][name]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)
        rep = r["classification_report"]
        assert math.isclose(rep["accuracy"], r["accuracy"], rel_tol=1e-12)
        for label in ("0", "1", "macro avg", "weighted avg"):
            want = classes[(*k, label)]
            got = rep[label]
            for field, col in (("precision", "precision"), ("recall", "recall"),
                               ("f1-score", "f1"), ("support", "support")):
                assert math.isclose(got[field], want[col], rel_tol=1e-12, abs_tol=1e-15)


def _pandas_plan(train: pd.DataFrame, numeric, categorical) -> pd.DataFrame:
    rows = []
    for c in numeric:
        col = pd.to_numeric(train[c], errors="coerce")
        if col.notna().sum() == 0:
            continue
        med = float(col.median())
        std = float(col.fillna(med).std(ddof=0))
        rows.append((c, c, med, std if std > 0 else 1.0, None, None))
    for c in categorical:
        vals = train[c].dropna()
        if vals.empty:
            continue
        counts = vals.value_counts()
        mode = min(v for v, n in counts.items() if n == counts.max())
        for v in sorted(vals.unique()):
            rows.append((f"{c}_{v}", c, None, None, mode, v))
    out = pd.DataFrame(rows, columns=["feature", "source_column", "median", "scale", "mode",
                                      "category"])
    out.insert(0, "position", range(1, len(out) + 1))
    return out


def test_preprocess_plan_matches_pandas(spark, root_odd):
    plan = jobs.preprocess_pipeline(spark, root_odd).toPandas()
    frame, roles = training.model_frame(jobs.feature_table(spark, root_odd))
    split = prepare.stratified_split(frame)
    train = split.where(F.col("split") == "train").toPandas()
    want = _pandas_plan(train, roles.numeric, roles.categorical)
    assert list(plan["feature"]) == list(want["feature"])
    assert list(plan["position"]) == list(want["position"])
    assert list(plan["source_column"]) == list(want["source_column"])
    for got, exp in zip(plan.itertuples(), want.itertuples()):
        for name in ("median", "scale"):
            a, b = getattr(got, name), getattr(exp, name)
            if b is None or (isinstance(b, float) and math.isnan(b)):
                assert a is None or math.isnan(a)
            else:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        assert (got.mode, got.category) == (exp.mode, exp.category)
    assert set(plan["step"]) <= {"median_scale", "mode_one_hot"}
