"""Churn scores turned into probabilities that match what came true earlier."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.metrics import LABEL, SCORE, score_counts
from churnlens.session import store_table


def calibrated_scores(scores: DataFrame, run: str = "run_id", key: str = "account_id") -> DataFrame:
    """Each run's scores read off a curve that the model's previous run teaches.

    The curve is the isotonic regression of outcomes on scores: of all curves that
    never fall it has the least squared error. Between two scores of the earlier
    run it is a straight line, outside of them it stays level. A model's first
    run has no curve and gets nulls. Runs follow each other by their first
    ``scored_at``, then by id; exact repeats of rows count once. Every distinct
    score is one weighted point, and the fit pools neighbours in parallel."""
    rows = store_table(scores.select(run, "model", key, "scored_at", LABEL, SCORE).distinct(), "distinct-scores")
    counts = store_table(score_counts(rows, [run, "model"]), "score-counts")
    order = rows.groupBy("model", run).agg(F.min("scored_at").alias("at")).orderBy("model", "at", run).collect()
    found = []
    for before, now in zip([None, *order], order):
        own = rows.where((F.col(run) == now[run]) & (F.col("model") == now["model"])).select(run, "model", key, SCORE)
        if before is None or before["model"] != now["model"]:
            found.append(own.withColumn("p_calibrated", F.lit(None).cast("double")))
            continue
        weight = F.col("pos") + F.col("neg")
        points = counts.where((F.col(run) == before[run]) & (F.col("model") == before["model"])).select(
            F.col("score").alias(SCORE), (F.col("pos") / weight).alias("rate"), weight.cast("double").alias("weight"))
        curve = IsotonicRegression(featuresCol=SCORE, labelCol="rate", weightCol="weight", predictionCol="p_calibrated").fit(points)
        found.append(curve.transform(own))
    return reduce(DataFrame.unionByName, found) if found else rows.select(run, "model", key, SCORE, F.col(SCORE).alias("p_calibrated"))
