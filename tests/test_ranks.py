"""Exact order statistics by range narrowing equal a full sort, also when
few buckets force many narrowing passes."""

import random

import numpy as np
import pytest

from churnlens.functions import ranks

COLUMNS = {
    "ties": [1.0] * 40 + [2.0] * 3 + [5.0] * 40,
    "spread": [random.Random(7).uniform(-1e6, 1e6) for _ in range(301)],
    "constant": [3.25] * 17,
    "single": [-4.0],
    "extremes": [-1.7e308, 1.7e308, 0.0, 5e-324, -5e-324, 1.0, 1.0, 2.0],
    "clustered": [1.0 + k * 1e-12 for k in range(50)] + [1e9, -1e9],
}


@pytest.mark.parametrize("buckets", [4, 16, 1024])
def test_order_statistics_match_sorting(spark, buckets):
    rows = [(c, v) for c, vs in COLUMNS.items() for v in vs]
    long = spark.createDataFrame(rows, "column_name string, value double")

    def every_fifth(n):
        return sorted({0, n - 1, *range(0, n, 5), *ranks.median_ranks(n)})

    got = ranks.order_statistics(long, every_fifth, buckets=buckets)
    assert set(got) == set(COLUMNS)
    for c, vs in COLUMNS.items():
        s = sorted(vs)
        n, vals = got[c]
        assert n == len(vs)
        assert vals == {r: s[r] for r in every_fifth(n)}


def test_medians_match_numpy(spark):
    rows = [(c, v) for c, vs in COLUMNS.items() for v in vs if c != "extremes"]
    long = spark.createDataFrame(rows, "column_name string, value double")
    got = ranks.order_statistics(long, ranks.median_ranks, buckets=8)
    for c, (n, vals) in got.items():
        lo, hi = ranks.median_ranks(n)
        assert (vals[lo] + vals[hi]) / 2 == pytest.approx(float(np.median(COLUMNS[c])), rel=1e-15)
