"""Alerts for accounts that stop using the product, kept current while the usage log arrives.

Uses of an account that follow each other within the quiet period form one
session, so the stream's state holds a row for each silence, not for each use.
A late row extends a session or joins two, which shortens, splits or removes
silences. There is no watermark: rows of any age still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators import timeline as tl
from churnlens.sources import fs
from churnlens.streaming.account_state import StreamLocations
from churnlens.streaming.sinks import run_to_end

KEY = tl.KEY
SILENCES = f"{KEY} string, last_use timestamp_ntz, resumed_at timestamp_ntz, batch long"


def silences(sessions: DataFrame, quiet_days: int) -> DataFrame:
    """The gaps of more than ``quiet_days`` after each account's sessions (``first_use``, ``last_use``).

    The last one counts once the latest use of all sessions, those without an account included, is late enough."""
    clock = sessions.agg(F.max("last_use").alias("now"))
    following = F.lead("first_use").over(Window.partitionBy(KEY).orderBy("first_use"))
    quiet = F.make_dt_interval(days=F.lit(quiet_days))
    return (sessions.where(F.col(KEY).isNotNull()).withColumn("resumed_at", following).join(F.broadcast(clock))
            .where(F.coalesce("resumed_at", "now") > F.col("last_use") + quiet).select(KEY, "last_use", "resumed_at"))


def update_silent_accounts(usage: DataFrame, subscriptions: DataFrame, where: StreamLocations, quiet_days: int = 30) -> None:
    """Consume the stream ``usage`` up to what is available now; every micro-batch reports all silences known by then.

    Reports alternate between two folders, so one is whole while the other is replaced."""
    uses = tl.usage_to_account(usage.select("subscription_id", "logged_at"), subscriptions)
    sessions = uses.groupBy(KEY, F.session_window("logged_at", f"{quiet_days} days")).agg(
        F.min("logged_at").alias("first_use"), F.max("logged_at").alias("last_use"))

    def report(batch: DataFrame, batch_id: int) -> None:
        found = silences(batch.drop("session_window"), quiet_days).withColumn("batch", F.lit(batch_id).cast("long"))
        marker = batch.sparkSession.createDataFrame([(None, None, None, batch_id)], SILENCES)  # tells of batches without silences
        found.unionByName(marker).write.mode("overwrite").parquet(f"{where.sink('silences')}/side={batch_id % 2}")

    run_to_end(sessions.writeStream.outputMode("complete").foreachBatch(report), where.checkpoint("silences"),
               f"silent-accounts-{abs(hash(where.base))}").awaitTermination()


def silent_accounts_view(spark: SparkSession, where: StreamLocations) -> DataFrame:
    """The silences of the latest report: ``account_id``, ``last_use`` and ``resumed_at`` (null while a silence lasts)."""
    if not fs.holds_files(spark, where.sink("silences")):
        return spark.createDataFrame([], SILENCES).drop("batch")
    reports = spark.read.schema(SILENCES).parquet(where.sink("silences"))
    latest = reports.agg(F.max("batch")).first()[0]
    return reports.where((F.col("batch") == latest) & F.col(KEY).isNotNull()).select(KEY, "last_use", "resumed_at")
