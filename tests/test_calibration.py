"""Calibration curves against the textbook formula of isotonic regression."""

import random
from datetime import datetime

import numpy as np

from churnlens.operators.calibration import calibrated_scores

KINDS = "run_id long, model string, account_id string, scored_at timestamp_ntz, outcome int, p_churn double"


def plain_curve(rows):
    """At each score the highest, over starts at or below it, of the lowest mean that ends at or above it."""
    at = sorted({p for p, _ in rows})
    sums = [(sum(y for p, y in rows if p == x), sum(p == x for p, _ in rows)) for x in at]
    mean = lambda i, j: sum(s for s, _ in sums[i:j + 1]) / sum(n for _, n in sums[i:j + 1])
    return at, [max(min(mean(i, j) for j in range(k, len(at))) for i in range(k + 1)) for k in range(len(at))]


def test_curve_of_the_previous_run(spark):
    pick, rows = random.Random(4), []
    for run, day in ((1, 20), (2, 3), (3, 11)):  # run 2 came first
        for i in range(60):
            p = pick.randrange(25) / 20 if run != 3 else pick.random()
            rows.append((run, "m", f"a{i}", datetime(2025, 1, day), int(pick.random() < p), min(p, 1.0)))
    rows += [rows[0], (7, "other", "a1", datetime(2025, 1, 1), 1, 0.5)]
    found = {(r[0], r[1], r[2]): r[4] for r in calibrated_scores(spark.createDataFrame(rows, KINDS)).collect()}
    assert len(found) == 181 and all(v is None for k, v in found.items() if k[0] in (2, 7))
    for before, now in ((2, 3), (3, 1)):
        curve = plain_curve([(p, y) for run, _, _, _, y, p in rows if run == before])
        for run, model, account, _, _, p in rows:
            if run == now:
                assert abs(found[run, model, account] - np.interp(p, *curve)) < 1e-9


def test_no_scores(spark):
    assert calibrated_scores(spark.createDataFrame([], KINDS)).collect() == []
