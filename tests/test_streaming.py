"""Streaming jobs over small landed batches, with a stop and restart after every
batch, repeated rows and late rows; each result must equal the batch
operator over everything that landed. All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from churnlens.operators import metrics
from churnlens.operators import timeline as tl
from churnlens.sources.tables import DATE_COLUMNS, parse_columns
from churnlens.streaming import account_state, score_monitor, silent_accounts
from churnlens.streaming.account_state import StreamLocations
from tests.compare import rows_of_spark

USAGE = ("usage_id string, subscription_id string, usage_date string, feature_name string, "
         "usage_count bigint, usage_duration_secs bigint, error_count bigint, "
         "is_beta_feature boolean, logged_at timestamp_ntz")
SUBS = "subscription_id string, account_id string, start_date string, end_date string"
TICKETS = "ticket_id string, account_id string, submitted_at string"
CHURN = "churn_event_id string, account_id string, churn_date string"
SCORES = "run_id bigint, model string, account_id string, outcome int, p_churn double"
T0 = dt.datetime(2024, 1, 1)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def _same(a, b):
    _, x = rows_of_spark(a)
    _, y = rows_of_spark(b.select(*a.columns))
    assert sorted(x, key=repr) == sorted(y, key=repr)


def _usage(uid, sub, date):
    return (uid, sub, date, "reports", 1, 10, 0, False, T0)


def test_activity_maxima_late_repeated_and_orphan_rows(spark, tmp_path):
    land = {n: str(tmp_path / n) for n in ("usage", "subs", "tickets")}
    where = StreamLocations(str(tmp_path / "job"))
    accounts = spark.createDataFrame([("A",), ("B",), ("C",)], "account_id string")
    batches = [
        # usage of s2 arrives before subscription s2; unreadable and missing keys
        ([_usage("u1", "s1", "2024-03-01"), _usage("u2", "s2", "2024-05-01 08:00:00"),
          _usage("u3", "s1", "N/A"), _usage("u4", None, "2024-09-01")],
         [("s1", "A", "2024-01-01", None)],
         [("t1", "A", "2024-02-01 10:00:00"), ("t2", None, "2024-12-01")]),
        # a very late (old) usage row, a repeated usage row and subscription s2
        ([_usage("u5", "s1", "2023-01-01"), _usage("u1", "s1", "2024-03-01")],
         [("s2", "B", "2023-12-01", "2024-06-30")],
         [("t3", "Z", "2024-04-01")]),
        # repeated subscription and a later ticket for B
        ([], [("s2", "B", "2023-12-01", "2024-06-30")], [("t4", "B", " 2024-07-04 ")]),
    ]
    streams = None
    for usage, subs, tickets in batches:
        _land(spark, usage, USAGE, land["usage"])
        _land(spark, subs, SUBS, land["subs"])
        _land(spark, tickets, TICKETS, land["tickets"])
        if streams is None:
            streams = [spark.readStream.schema(s).parquet(land[n])
                       for n, s in (("usage", USAGE), ("subs", SUBS), ("tickets", TICKETS))]
        account_state.update_activity_maxima(streams[0], streams[1], streams[2], where)
    got = account_state.activity_maxima_view(spark, accounts, where)
    everything = {n: parse_columns(spark.read.parquet(land[k]), DATE_COLUMNS[n])
                  for n, k in (("feature_usage", "usage"), ("subscriptions", "subs"),
                               ("support_tickets", "tickets"))}
    want = tl.activity_maxima(accounts, everything["subscriptions"], everything["feature_usage"],
                              everything["support_tickets"])
    _same(got, want)
    row_b = got.where(F.col("account_id") == "B").first()
    assert row_b["usage_max"] == dt.datetime(2024, 5, 1, 8) and row_b["support_max"] == dt.datetime(2024, 7, 4)


def test_churn_labels_undated_repeated_unknown(spark, tmp_path):
    land, where = str(tmp_path / "churn"), StreamLocations(str(tmp_path / "job"))
    accounts = spark.createDataFrame([("A", False), ("B", True), ("C", None)],
                                     "account_id string, churn_flag boolean")
    batches = [[("e1", "A", None)], [("e1", "A", None), ("e2", "Z", "2024-01-01")],
               [("e3", "C", "not a date")]]
    stream = None
    for rows in batches:
        _land(spark, rows, CHURN, land)
        stream = stream or spark.readStream.schema(CHURN).parquet(land)
        account_state.update_churn_labels(stream, where)
        got = {r["account_id"]: r["churn_label"]
               for r in account_state.churn_labels_view(spark, accounts, where).collect()}
        assert got["A"] == 1 and got["B"] == 1
    assert got == {"A": 1, "B": 1, "C": 1}
    _same(account_state.churn_labels_view(spark, accounts, where),
          tl.churn_label(accounts, spark.read.parquet(land)))


def test_score_monitor_counts_repeats_once_per_row(spark, tmp_path):
    land, where = str(tmp_path / "scores"), StreamLocations(str(tmp_path / "job"))
    batches = [[(1, "m", "a", 1, 0.9), (1, "m", "b", 0, 0.9), (1, "m", "c", 0, 0.1)],
               [(1, "m", "a", 1, 0.9), (2, "m", "d", 1, 0.4)],
               [(2, "m", "e", 0, 0.6), (1, "m", "f", 1, 0.1)]]
    stream = None
    for rows in batches:
        _land(spark, rows, SCORES, land)
        stream = stream or spark.readStream.schema(SCORES).parquet(land)
        score_monitor.update_score_monitor(stream, where)
    # a restart with nothing new changes nothing
    score_monitor.update_score_monitor(stream, where)
    got = score_monitor.monitor_view(spark, where)
    want = metrics.roc_auc(spark.read.parquet(land)).withColumn(
        "rows", F.col("positives") + F.col("negatives"))
    _same(got, want)
    r1 = got.where(F.col("run_id") == 1).first()
    assert (r1["rows"], r1["positives"], r1["negatives"]) == (5, 3, 2)


def test_late_uses_change_reported_silences(spark, tmp_path):
    land, where = str(tmp_path / "usage"), StreamLocations(str(tmp_path / "job"))
    subs = spark.createDataFrame([("s1", "A", None, None), ("s2", "B", None, None), ("s3", None, None, None)], SUBS)
    day = lambda n: T0 + dt.timedelta(days=n)
    use = lambda sub, n: ("u", sub, None, "reports", 1, 10, 0, False, day(n))
    steps = [([use("s1", 0), use("s1", 100), use("s2", 90)], {("A", day(0), day(100))}),
             ([use("s1", 30), use("s1", 0)], {("A", day(30), day(100))}),  # exactly 30 days are no silence
             ([use("s1", 65), use("s3", 121)], {("A", day(30), day(65)), ("A", day(65), day(100)), ("B", day(90), None)}),
             ([use("s1", 45), use("s1", 80), use("s2", 121)], {("B", day(90), day(121))})]
    stream = None
    for rows, want in steps:
        _land(spark, rows, USAGE, land)
        stream = stream or spark.readStream.schema(USAGE).parquet(land)
        silent_accounts.update_silent_accounts(stream, subs, where)
        assert set(map(tuple, silent_accounts.silent_accounts_view(spark, where).collect())) == want
