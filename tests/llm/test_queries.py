"""Operators as applied to whole tables, against plain versions over the odd tables."""

from churnlens.llm import queries
from tests.llm.test_hard_negatives import plain_negatives
from tests.llm.test_shingle_join import plain_groups


def test_similar_documents(spark, root_odd):
    rows = [(r["doc_id"], r["text"], None) for r in spark.read.parquet(f"{root_odd}/documents.parquet").collect()]
    assert sorted(map(tuple, queries.similar_documents(spark, root_odd).collect())) == sorted(plain_groups(rows))


def test_hard_negatives(spark, root_odd):
    rows = [(r["vec_id"], r["embedding"], r["label"] if r["label"] is None or r["vec_id"] % 7 else (r["label"] + 1) % 10, None)
            for r in spark.read.parquet(f"{root_odd}/embeddings.parquet").collect()]
    found = sorted(map(tuple, queries.hard_negatives(spark, root_odd).collect()))
    assert found == plain_negatives(rows, [i for i, *_ in rows if i % 50 == 0])
