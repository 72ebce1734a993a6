import random

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm.toxicity import fit_severity, fit_thresholds, severity
from tests.llm.made_texts import documents, odd_texts, prose

#: Made-up insults; two of them only occur with endings.
INSULTS = ["grobnik", "fleddr", "wurzelix"]


def insulted(seed):
    rng = random.Random(seed)
    w = prose(seed, 20 + seed % 150).split(" ")
    for _ in range(1 + seed % 5):
        w.insert(rng.randrange(len(w)), rng.choice(INSULTS[:1]) if rng.random() < 0.4
                 else rng.choice(INSULTS[1:]) + rng.choice(["a", "en", "ung", "isch", "ix"]))
    return " ".join(w)


def test_unseen_texts_are_told_apart(spark):
    texts = [insulted(i) if i % 4 == 0 else prose(i, 20 + i % 150) for i in range(800)]
    table = documents(spark, texts)
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(400)), (None, 1), (3, None), (9_999, 1)],
                                   "doc_id long, toxic int")
    model = fit_severity(table, labels)
    found = table.where("doc_id >= 400").select("doc_id", severity(F.col("text"), model).alias("s")).collect()
    right = [r["s"]["toxic"] == (r["doc_id"] % 4 == 0) for r in found]
    assert sum(right) / len(right) >= 0.98
    assert all(0 <= r["s"]["expected_severity"] <= 2 for r in found)
    assert fit_severity(table.repartition(7), labels) == model


def test_odd_texts_and_missing_labels(spark):
    table = documents(spark, odd_texts())
    for labels in ([], [(0, 0), (6, 0)]):
        model = fit_severity(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
        rows = table.select(severity(F.col("text"), model).alias("s")).collect()
        assert len(rows) == len(odd_texts()) and not any(r["s"]["toxic"] for r in rows)


def test_ordered_thresholds_recover_made_grades():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4_000, 3))
    noise = rng.logistic(size=4_000)
    grades = np.digitize(x @ [1.5, -1.0, 0.0] + noise, [-1.0, 0.5, 2.0])
    weights, cuts = fit_thresholds(x, grades, np.ones(len(x)), levels=4, penalty=0)
    assert np.allclose(weights, [1.5, -1.0, 0.0], atol=0.15) and np.allclose(cuts, [-1.0, 0.5, 2.0], atol=0.2)
