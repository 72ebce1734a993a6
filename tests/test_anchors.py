import re
from churnlens.operators.timeline import join_anchors, known_account_anchors


def test_anchors_are_never_broadcast(spark):
    facts = spark.createDataFrame([("f1", "a"), ("f2", "a"), ("f3", "b"), ("f4", None)], "fact_id string, account_id string")
    anchors = spark.sql("SELECT * FROM VALUES ('a', TIMESTAMP_NTZ'2024-01-01'), ('a', TIMESTAMP_NTZ'2024-04-01'), "
                        "(NULL, TIMESTAMP_NTZ'2024-01-01') AS t(account_id, ref_date)")
    for joined in (join_anchors(facts, anchors, "fact_id"), facts.join(known_account_anchors(anchors), "account_id")):
        assert sorted((r.fact_id, r.ref_date.month) for r in joined.collect()) == [("f1", 1), ("f1", 4), ("f2", 1), ("f2", 4)]
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
