"""Session helpers: a tuned local session for tests and scripts, and a shared
scratch location derived from ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether Spark deletes a query's shuffle files when the query ends, not when its driver next collects garbage.
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def make_session(app: str = "churnlens", master: str | None = None,
                 shuffle_partitions: int | None = None, local_memory: str = "12g") -> SparkSession:
    """A session with AQE on, the UI off and wall-clock (UTC) timestamps.

    On a cluster, pass ``master=None`` and let spark-submit decide; the
    shuffle partition count should then be sized to the data (about
    128-256 MB per partition after AQE coalescing).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # one JVM runs every task locally; the default 1 GB heap is too
            # small for several model-fitting tasks at once
            builder = builder.config("spark.driver.memory", local_memory)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` names it. Where that is unset, a folder given to
    ``setCheckpointDir`` serves, and a local session gets a fresh temporary
    one. A cluster session without either raises ValueError: its executors
    would each write to a disk that the others cannot read.
    """
    context = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not context.getCheckpointDir():
            context.setCheckpointDir(current)
        return current
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    if not is_one_process(context.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="churnlens-ckpt-"))
    return context.getCheckpointDir()


def is_one_process(master: str) -> bool:
    """Whether this master URL runs every task inside the driver's own process."""
    return master == "local" or master.startswith("local[")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for
    intermediate tables written by a job (never a machine-local folder)."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside free their shuffle files when they end; a plan that still wants them computes them again."""
    before = spark.conf.get(FREE_SHUFFLES_CONF, "false")
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES_CONF, before)


def store_table(df, name: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back: a stage boundary that cuts lineage (lost executors recompute from
    the stored rows, not from the raw inputs) and lets several later plans
    share one computation. The shuffle files behind ``df`` are freed once its
    rows are stored."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with freeing_shuffles(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
