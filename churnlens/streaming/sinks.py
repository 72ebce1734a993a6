"""Idempotent micro-batch sinks.

Each micro-batch's output is written to its own folder ``batch_id=N`` under
the sink, replacing that folder. A batch that Spark replays after a stop or a
lost executor has the same id, so it overwrites its earlier attempt instead of
adding rows twice; together with the query checkpoint (which commits source
offsets and aggregation state per batch) this gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources import fs


def batch_folder_writer(path: str, then=None):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``;
    ``then(spark, batch_id)`` runs after the write (for derived tables)."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")
        if then is not None:
            then(batch.sparkSession, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row written by :func:`batch_folder_writer`, with its ``batch_id``;
    an empty table of that shape when nothing was written yet."""
    if not fs.holds_files(spark, path):
        return spark.createDataFrame([], schema.add("batch_id", T.LongType()))
    return spark.read.schema(schema).parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))


def run_to_end(writer, checkpoint: str, name: str):
    """Start a query that consumes everything available now (in as many
    micro-batches as the source's rate limits ask for) and stops; a later
    call resumes from ``checkpoint``."""
    return (writer.option("checkpointLocation", checkpoint).queryName(name)
            .trigger(availableNow=True).start())
