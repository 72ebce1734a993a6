"""Account-grain state kept current from streams of facts.

Activity maxima: usage is reduced to the latest usage date per subscription
and subscriptions to their (account, latest start, latest end), both as
streaming aggregations keyed by subscription; tickets to the latest ticket
per account. No watermark is set, so a row of any age still updates its key;
the state holds one row per subscription or account (it grows with the
entities, not with the events). The account view is assembled when read, so
a usage row that arrives before its subscription is counted as soon as the
subscription arrives. Maxima are idempotent, so repeated rows change nothing.

Churn labels: the stream keeps the set of accounts that have any churn event
(deduplicated state keyed by account); the label view joins it to the
accounts table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import parse_time
from churnlens.operators import timeline as tl
from churnlens.streaming.sinks import batch_folder_writer, read_batches, run_to_end

KEY = tl.KEY

_USAGE_STATE = T.StructType([T.StructField("subscription_id", T.StringType()),
                             T.StructField("usage_date", T.TimestampNTZType())])
_SUBS_STATE = T.StructType([T.StructField("subscription_id", T.StringType()),
                            T.StructField(KEY, T.StringType()),
                            T.StructField("start_date", T.TimestampNTZType()),
                            T.StructField("end_date", T.TimestampNTZType())])
_TICKET_STATE = T.StructType([T.StructField(KEY, T.StringType()),
                              T.StructField("submitted_at", T.TimestampNTZType())])
_CHURNED = T.StructType([T.StructField(KEY, T.StringType())])


@dataclass(frozen=True)
class StreamLocations:
    """Sink and checkpoint folders of one streaming job (shared storage)."""

    base: str

    def sink(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/state/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/checkpoints/{name}"


def _usage_state(usage: DataFrame) -> DataFrame:
    return (usage.select("subscription_id", parse_time("usage_date").alias("usage_date"))
            .where(F.col("subscription_id").isNotNull() & F.col("usage_date").isNotNull())
            .groupBy("subscription_id").agg(F.max("usage_date").alias("usage_date")))


def _subscription_state(subscriptions: DataFrame) -> DataFrame:
    return (subscriptions.select("subscription_id", KEY, parse_time("start_date").alias("start_date"),
                                 parse_time("end_date").alias("end_date"))
            .where(F.col("subscription_id").isNotNull() & F.col(KEY).isNotNull())
            .groupBy("subscription_id", KEY)
            .agg(F.max("start_date").alias("start_date"), F.max("end_date").alias("end_date")))


def _ticket_state(tickets: DataFrame) -> DataFrame:
    return (tickets.select(KEY, parse_time("submitted_at").alias("submitted_at"))
            .where(F.col(KEY).isNotNull() & F.col("submitted_at").isNotNull())
            .groupBy(KEY).agg(F.max("submitted_at").alias("submitted_at")))


def update_activity_maxima(usage: DataFrame, subscriptions: DataFrame, tickets: DataFrame,
                           where: StreamLocations) -> None:
    """Consume the three raw streams (date columns still text) up to what is
    available now, updating the per-key state and its sinks."""
    parts = {"usage": _usage_state(usage), "subscriptions": _subscription_state(subscriptions),
             "tickets": _ticket_state(tickets)}
    running = [run_to_end(df.writeStream.outputMode("update")
                          .foreachBatch(batch_folder_writer(where.sink(name))),
                          where.checkpoint(name), f"activity-{name}-{abs(hash(where.base))}")
               for name, df in parts.items()]
    for q in running:
        q.awaitTermination()


def activity_maxima_view(spark: SparkSession, accounts: DataFrame, where: StreamLocations) -> DataFrame:
    """The current activity maxima per account, from the stored stream state."""
    usage = read_batches(spark, where.sink("usage"), _USAGE_STATE)
    subs = read_batches(spark, where.sink("subscriptions"), _SUBS_STATE)
    tickets = read_batches(spark, where.sink("tickets"), _TICKET_STATE)
    return tl.activity_maxima(accounts, subs, usage, tickets)


def update_churn_labels(churn: DataFrame, where: StreamLocations) -> None:
    """Consume the churn-event stream up to what is available now; each
    account with an event is recorded once, dated or not."""
    churned = (churn.where(F.col(KEY).isNotNull()).select(KEY).dropDuplicates([KEY]))
    q = run_to_end(churned.writeStream.outputMode("append")
                   .foreachBatch(batch_folder_writer(where.sink("churned"))),
                   where.checkpoint("churned"), f"churn-labels-{abs(hash(where.base))}")
    q.awaitTermination()


def churn_labels_view(spark: SparkSession, accounts: DataFrame, where: StreamLocations) -> DataFrame:
    """churn_flag and churn_label per accounts row from the stored stream state."""
    churned = read_batches(spark, where.sink("churned"), _CHURNED).select(KEY)
    return tl.churn_label(accounts, churned)
