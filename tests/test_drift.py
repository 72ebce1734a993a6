"""Feature drift between two builds, on rows made up for the test."""

from churnlens.operators.drift import feature_drift

COLUMNS = "account_id string, churn_label int, seats double, is_trial boolean, plan_tier string"


def test_statistics_of_both_builds(spark):
    old = spark.createDataFrame([("a", 0, 1.0, True, "Basic"), ("b", 1, float("nan"), False, None),
                                 ("c", 0, 3.0, None, "Basic"), ("d", 0, None, False, "Pro")], COLUMNS)
    new = spark.createDataFrame([("a", 0, 5.0, True, "basic"), ("b", 1, 7.0, True, "Pro")], COLUMNS)
    found = {tuple(r[:3]): tuple(r[3:]) for r in feature_drift(old, new).collect()}
    assert found[("seats", "null_share", None)] == (0.5, 0.0, -0.5)
    assert found[("seats", "mean", None)] == (2.0, 6.0, 4.0)
    assert found[("plan_tier", "null_share", None)] == (0.25, 0.0, -0.25)
    assert found[("plan_tier", "share", "Basic")] == (0.5, 0.0, -0.5)
    assert found[("plan_tier", "share", "basic")] == (0.0, 0.5, 0.5)
    assert found[("plan_tier", "share", "Pro")] == (0.25, 0.5, 0.25)
    assert abs(found[("is_trial", "mean", None)][0] - 1 / 3) < 1e-12
    swapped = {tuple(r[:3]): (r[4], r[3]) for r in feature_drift(new, old).collect()}
    assert swapped == {k: v[:2] for k, v in found.items()}


def test_empty_build(spark):
    some = spark.createDataFrame([("a", 0, 1.0, True, "Basic")], COLUMNS)
    found = {tuple(r[:3]): tuple(r[3:]) for r in feature_drift(some.limit(0), some).collect()}
    assert found[("seats", "mean", None)] == (None, 1.0, None)
    assert found[("plan_tier", "share", "Basic")] == (0.0, 1.0, 1.0)
