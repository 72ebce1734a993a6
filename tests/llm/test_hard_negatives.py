import math

import numpy as np
import pytest

from churnlens.llm.hard_negatives import mine

KINDS = "vec_id long, vector array<float>, label int, rank string"


def plain_negatives(rows, anchors):
    """Every score of every anchor, sorted."""
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a in anchors:
        if a not in whole:
            continue
        vector, own = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, (v, label) in whole.items() if i != a)
        for p, positive, _ in [row for row in scored if row[2] == own][:5]:
            fitting = [(-n, i) for n, i, label in scored if label != own and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(fitting[:3], 1)]
    return sorted(found)


def made_rows(seed, n, dimensions=12):
    """Made-up vectors in a few bundles, with ties, copies and rows that cannot be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, dimensions))
    vectors = (centres[rng.integers(0, 4, n)] + 0.4 * rng.normal(size=(n, dimensions))).round(1)
    vectors[n // 2:n // 2 + 20] = vectors[0]
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    odd = [(None, 0), ([None] * dimensions, 0), ([float("nan")] * dimensions, 1), ([float("inf")] * dimensions, 1),
           (vectors[0].tolist(), None), ([0.0] * dimensions, 2)]
    return rows + [(n + i, v, label, None) for i, (v, label) in enumerate(odd)]


@pytest.mark.parametrize("block_rows,anchor_group", [(8_192, 256), (60, 7)])
def test_equals_sorting_all_scores(spark, block_rows, anchor_group):
    rows = made_rows(3, 400)
    table = spark.createDataFrame(rows, KINDS)
    found = mine(table, table.where("vec_id % 10 = 0"), block_rows=block_rows, anchor_group=anchor_group)
    want = plain_negatives(rows, [i for i, *_ in rows if i % 10 == 0])
    assert len(want) > 100 and sorted(map(tuple, found.collect())) == want


def test_repeated_rows_few_rows_and_no_rows(spark):
    rows = [(1, [1.0, 0.0], 0, None), (1, [1.0, 0.0], 0, None), (2, [1.0, 0.0], 0, None), (3, [0.8, 0.5], 1, None),
            (None, [1.0, 0.0], 0, None)]
    table = spark.createDataFrame(rows, KINDS)
    assert [tuple(r) for r in mine(table, table.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 65_536, 52_224)]
    assert mine(table.where("label = 0"), table).collect() == []
    assert mine(table.limit(0), table).collect() == []
