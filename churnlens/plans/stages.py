"""The four-stage run (cleaning, features, training, evaluation) with restart.

Each stage writes into a fresh attempt folder under the run folder and, only
once every output of the stage has been committed, records that folder in the
stage's completion marker. Later stages read only folders named by markers,
so a stage that stopped half-way (lost driver, killed job) leaves an attempt
folder that nothing ever reads. Restarting the run reuses every stage whose
marker exists, up to the first unfinished one; from there on every stage is
run again, so no stage ever combines outputs of two different runs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators import features as feat
from churnlens.operators import metrics, profile
from churnlens.plans import cleaning, training
from churnlens.session import store_table
from churnlens.sources import fs, layers
from churnlens.sources.tables import Tables, read_raw

STAGES = ("cleaning", "features", "training", "evaluation")

REPORT_SCHEMA = T.StructType([T.StructField("stage", T.StringType()),
                              T.StructField("action", T.StringType()),
                              T.StructField("location", T.StringType()),
                              T.StructField("rows", T.LongType())])


@dataclass(frozen=True)
class RunFolder:
    """The folders of one run on shared storage."""

    base: str

    def marker(self, stage: str) -> str:
        return f"{self.base.rstrip('/')}/{stage}/_COMPLETE"

    def new_attempt(self, stage: str) -> str:
        return f"{self.base.rstrip('/')}/{stage}/attempt-{uuid.uuid4().hex[:12]}"


def _clean(spark: SparkSession, raw_root: str, done: dict, out: str, as_of) -> int:
    report = cleaning.clean_stage(read_raw(spark, raw_root), out)
    report.write.mode("overwrite").json(f"{out}/_parse_report")
    return spark.read.parquet(f"{out}/accounts_clean").count()


def write_features(tables: Tables, out: str, as_of=None) -> DataFrame:
    """Write the feature table, its 50-row preview and its label profile under
    ``out``, replacing earlier ones; returns the stored table."""
    feat.feature_table(tables, as_of).write.mode("overwrite").parquet(f"{out}/feature_table")
    stored = tables.accounts.sparkSession.read.parquet(f"{out}/feature_table")
    feat.feature_preview(stored).write.mode("overwrite").parquet(f"{out}/feature_preview")
    profile.label_profile(stored).write.mode("overwrite").json(f"{out}/label_profile")
    return stored


def write_evaluation(scores: DataFrame, out: str, forest: str = "random_forest") -> DataFrame:
    """Write the evaluation of both models under ``out``, replacing earlier ones:
    the forest's threshold sweep (best F1 first), ROC points, the forest's
    confusion cells at 0.5 and at its best threshold, and the summary, which is returned."""
    ranges = metrics.score_ranges(metrics.score_counts(scores))
    sweep = store_table(metrics.sweep_from_counts(ranges.where(F.col("model") == forest)), "threshold-sweep")
    cells = ["run_id", "threshold", "tn", "fp", "fn", "tp"]
    half = sweep.where("threshold = 0.5").select(*cells, F.lit("half").alias("kind"))
    best = metrics.best_threshold(sweep).select(*cells, F.lit("best").alias("kind"))
    outputs = {"threshold_sweep": sweep.orderBy("run_id", F.desc("f1"), "threshold").coalesce(1),
               "roc_curve": metrics.roc_curve_from_ranges(ranges),
               "confusion": half.unionByName(best),
               "summary": metrics.summary_from_ranges(ranges, sweep, forest=forest)}
    for name, table in outputs.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return scores.sparkSession.read.parquet(f"{out}/summary")


def _features(spark: SparkSession, raw_root: str, done: dict, out: str, as_of) -> int:
    return write_features(layers.load_tables(spark, [done["cleaning"]], raw_root).tables, out, as_of).count()


def _training(spark: SparkSession, raw_root: str, done: dict, out: str, as_of) -> int:
    features = spark.read.parquet(f"{done['features']}/feature_table")
    training.train_stage(spark, features, out)
    return spark.read.parquet(f"{out}/test_predictions").count()


def _evaluation(spark: SparkSession, raw_root: str, done: dict, out: str, as_of) -> int:
    predictions = spark.read.parquet(f"{done['training']}/test_predictions")
    scores = training.long_scores(predictions).withColumn("run_id", F.lit(1).cast("long"))
    return write_evaluation(scores, out).count()


STAGE_JOBS: dict[str, Callable] = {"cleaning": _clean, "features": _features,
                                   "training": _training, "evaluation": _evaluation}


def run_stages(spark: SparkSession, raw_root: str, run_dir: str, as_of=None,
               stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the four stages in order; returns one report row per
    stage: reused, ran, or not_run (after ``stop_after``), with its output
    folder and the row count of its main output. A stage that ran for another
    input folder or as-of date is run again."""
    run = RunFolder(run_dir)
    settings = {"input": raw_root, "as_of": None if as_of is None else str(as_of)}
    done: dict[str, str] = {}
    report = []
    redo = False
    stopped = False
    for stage in STAGES:
        if stopped:
            report.append((stage, "not_run", None, None))
            continue
        found = None if redo else json.loads(fs.read_marker(spark, run.marker(stage)) or "null")
        if found and {k: found[k] for k in settings} == settings:
            previous = found["output"]
            done[stage] = previous
            report.append((stage, "reused", previous, None))
        else:
            redo = True
            out = run.new_attempt(stage)
            rows = STAGE_JOBS[stage](spark, raw_root, done, out, as_of)
            fs.write_marker(spark, run.marker(stage), json.dumps({**settings, "output": out}))
            done[stage] = out
            report.append((stage, "ran", out, int(rows)))
        stopped = stage == stop_after
    return spark.createDataFrame(report, REPORT_SCHEMA)
