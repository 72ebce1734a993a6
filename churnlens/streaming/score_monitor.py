"""A running, exact AUC monitor over a stream of churn scores.

The stream is reduced to a score histogram, one state row per (run, model,
distinct score) with positive and negative counts. Each micro-batch emits
the histogram rows it changed (their new totals); they are stored per batch,
and after the write the monitor table (rows, class counts and exact AUC per
run and model) is recomputed from the current histogram and stored for that
batch. Repeated table rows count each time; a batch replayed after a restart
overwrites its own folders, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators import metrics
from churnlens.sources import fs
from churnlens.streaming.account_state import StreamLocations
from churnlens.streaming.sinks import batch_folder_writer, read_batches, run_to_end

GROUPS = ("run_id", "model")

_HISTOGRAM = T.StructType([T.StructField("run_id", T.LongType()),
                           T.StructField("model", T.StringType()),
                           T.StructField("score", T.DoubleType()),
                           T.StructField("pos", T.LongType()),
                           T.StructField("neg", T.LongType())])


def current_histogram(spark: SparkSession, where: StreamLocations) -> DataFrame:
    """The latest totals of every (run, model, score) histogram row."""
    updates = read_batches(spark, where.sink("histogram"), _HISTOGRAM)
    latest = F.max_by(F.struct("pos", "neg"), "batch_id")
    return (updates.groupBy(*GROUPS, "score").agg(latest.alias("_c"))
            .select(*GROUPS, "score", "_c.pos", "_c.neg"))


def monitor_from_histogram(histogram: DataFrame) -> DataFrame:
    auc = metrics.roc_auc_from_counts(histogram, GROUPS)
    return auc.select(*GROUPS, (F.col("positives") + F.col("negatives")).alias("rows"),
                      "positives", "negatives", "roc_auc")


def update_score_monitor(scores: DataFrame, where: StreamLocations) -> None:
    """Consume the score stream up to what is available now, refreshing the
    monitor table after every micro-batch."""
    histogram = (scores.groupBy(*GROUPS, F.col("p_churn").alias("score"))
                 .agg(F.count_if(F.col("outcome") == 1).cast("long").alias("pos"),
                      F.count_if(F.col("outcome") == 0).cast("long").alias("neg")))
    monitor_sink = where.sink("monitor").rstrip("/")

    def refresh(spark: SparkSession, batch_id: int) -> None:
        (monitor_from_histogram(current_histogram(spark, where))
         .write.mode("overwrite").parquet(f"{monitor_sink}/batch_id={batch_id}"))

    q = run_to_end(histogram.writeStream.outputMode("update")
                   .foreachBatch(batch_folder_writer(where.sink("histogram"), then=refresh)),
                   where.checkpoint("histogram"), f"score-monitor-{abs(hash(where.base))}")
    q.awaitTermination()


def monitor_view(spark: SparkSession, where: StreamLocations) -> DataFrame:
    """The monitor table of the latest completed micro-batch."""
    path = where.sink("monitor")
    if not fs.holds_files(spark, path):
        return monitor_from_histogram(current_histogram(spark, where))
    stored = spark.read.parquet(path)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == last).drop("batch_id")
