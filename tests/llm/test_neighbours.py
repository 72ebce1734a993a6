import numpy as np
import pytest

from churnlens.llm.neighbours import nearest


def plain(rows, asked, keep):
    good = [(i, np.array(v, float)) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    for i, v in good:
        if i in asked:
            own = sorted((-float(v @ w), j) for j, w in good if j != i)[:keep]
            yield i, [(j, -s) for s, j in own]


@pytest.mark.parametrize("shard_points", [4_000, 300])
def test_recall_against_all_vectors(spark, shard_points):
    rng = np.random.default_rng(5)
    own = rng.normal(size=(1_500, 24)) * rng.uniform(0.5, 2, (1_500, 1))
    own[200:260] = own[200]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(own)]
    rows += [(2_000, None), (2_001, [0.0] * 24), (2_002, [float("nan")] * 24), (2_003, [None] * 24), (2_020, []),
             (2_040, [float("inf")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    found = {}
    for r in nearest(table, table.where("vec_id % 20 = 0"), shard_points=shard_points).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    expected = dict(plain(rows, set(range(0, 3_000, 20)), 20))
    assert set(found) == set(expected)
    hits = 0
    for query, best in expected.items():
        own = [found[query][k] for k in range(1, 21)]
        assert own == sorted(own, key=lambda x: (-x[1], x[0])) and query not in {i for i, _ in own}
        hits += len({i for i, _ in own} & {i for i, _ in best})
    assert hits / (20 * len(expected)) >= 0.95


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (20, [1.0, 0.0])], "vec_id long, vector array<double>")
    rows = nearest(table, table.where("vec_id % 20 = 0")).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in rows) == [
        (0, 1, 20, 1.0), (0, 2, 1, 0.5), (20, 1, 0, 1.0), (20, 2, 1, 0.5)]
    assert nearest(table.limit(0), table).collect() == []
