"""Staged runs with restart, and the incremental feature refresh."""

from pyspark.sql import functions as F

from churnlens.operators import features as feat
from churnlens.plans import refresh, stages
from churnlens.sources import fs
from churnlens.sources.tables import Tables, parse_dates, read_raw
from tests.compare import rows_of_spark

AS_OF = "2025-07-01 00:00:00"


def _report(df):
    return {r["stage"]: r for r in df.collect()}


def test_resume_skips_partial_attempts(spark, tmp_path, root_tiny):
    run_dir = str(tmp_path / "run")
    first = _report(stages.run_stages(spark, root_tiny, run_dir, AS_OF, stop_after="cleaning"))
    assert first["cleaning"]["action"] == "ran" and first["features"]["action"] == "not_run"
    # a features attempt that stopped half-way: files written, no marker
    partial = stages.RunFolder(run_dir).new_attempt("features")
    spark.range(3).write.parquet(f"{partial}/feature_table")
    second = _report(stages.run_stages(spark, root_tiny, run_dir, AS_OF))
    assert second["cleaning"]["action"] == "reused"
    assert second["cleaning"]["location"] == first["cleaning"]["location"]
    assert second["features"]["action"] == "ran" and second["features"]["location"] != partial
    assert [second[s]["action"] for s in ("training", "evaluation")] == ["ran", "ran"]
    stored = spark.read.parquet(f"{second['features']['location']}/feature_table")
    assert stored.count() == read_raw(spark, root_tiny).accounts.count()
    assert fs.read_marker(spark, stages.RunFolder(run_dir).marker("evaluation"))
    third = _report(stages.run_stages(spark, root_tiny, run_dir, AS_OF))
    assert {r["action"] for r in third.values()} == {"reused"}


def _older(current: Tables) -> Tables:
    acc = current.accounts
    first_two = [r["account_id"] for r in acc.orderBy("account_id").limit(2).collect()]
    # the first account is new since; a made-up account existed and is gone now
    gone = acc.where(F.col("account_id") == first_two[1]).withColumn("account_id", F.lit("gone-1"))
    old_acc = acc.where(F.col("account_id") != first_two[0]).unionByName(gone)
    tick = current.tickets.withColumn(
        "satisfaction_score", F.when(F.col("account_id") == first_two[1], F.lit(1.0))
        .otherwise(F.col("satisfaction_score")))
    return current.with_(accounts=old_acc, tickets=tick)


def test_refresh_matches_full_rebuild(spark, tmp_path, root_odd):
    current = read_raw(spark, root_odd)
    old_path, new_path = str(tmp_path / "old"), str(tmp_path / "new")
    old = _older(current)
    for n, df in old.by_name().items():
        df.write.parquet(f"{old_path}/{n}")
    old = Tables.from_names({n: spark.read.parquet(f"{old_path}/{n}") for n in old.by_name()})
    stored_path = str(tmp_path / "stored")
    feat.feature_table(parse_dates(old), AS_OF).write.parquet(stored_path)
    merged = refresh.refresh_feature_table(spark, stored_path, old, current, new_path, AS_OF)
    full = feat.feature_table(parse_dates(current), AS_OF)
    _, got = rows_of_spark(merged)
    _, want = rows_of_spark(full.select(*merged.columns))
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    affected = {r[0] for r in refresh.affected_accounts(old, current).collect()}
    assert "gone-1" in affected and len(affected) == 3
    stored = spark.read.parquet(stored_path)
    untouched = stored.where(~F.col("account_id").isin(*affected))
    assert untouched.exceptAll(merged).count() == 0
