"""Drift between two builds of the feature table, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators import prepare


def feature_statistics(features: DataFrame) -> DataFrame:
    """``feature``, ``statistic``, ``category`` and ``value`` for every model input.

    Each has its ``null_share`` (NaN counts as null), numeric ones their
    ``mean``, and text ones a ``share`` of all rows for each value."""
    roles = prepare.model_inputs(features)
    frame = prepare.booleans_as_double(features.select(*roles.numeric, *roles.categorical))
    known = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in roles.numeric}
    known |= {c: F.col(c) for c in roles.categorical}
    wanted = [(c, "null_share", F.avg(x.isNull().cast("int"))) for c, x in known.items()]
    wanted += [(c, "mean", F.avg(known[c])) for c in roles.numeric]
    wide = frame.agg(*[value.alias(f"_{i}") for i, (_, _, value) in enumerate(wanted)])
    single = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(kind).alias("statistic"), F.lit(None).cast("string").alias("category"),
                 F.col(f"_{i}").alias("value")) for i, (c, kind, _) in enumerate(wanted)])))
    if not roles.categorical:
        return single
    counts = frame.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in roles.categorical]))
    ).groupBy("feature", "category").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("feature"))
    shares = counts.select("feature", F.lit("share").alias("statistic"), "category", share.alias("value"))
    return single.unionByName(shares.where("category IS NOT NULL"))


def feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Every statistic of both builds and its change; a value that one build lacks has share 0 there."""
    both = (feature_statistics(baseline).withColumn("current", F.lit(False))
            .unionByName(feature_statistics(current).withColumn("current", F.lit(True))))

    def of(build):
        value = F.max(F.when(F.col("current") == build, F.col("value")))
        return F.when(F.col("statistic") == "share", F.coalesce(value, F.lit(0.0))).otherwise(value)

    found = both.groupBy("feature", "statistic", "category").agg(of(False).alias("baseline"), of(True).alias("_current"))
    return found.select("feature", "statistic", "category", "baseline", F.col("_current").alias("current"),
                        (F.col("_current") - F.col("baseline")).alias("change"))
