"""Sanity profiles of the feature table: label balance and missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL = "churn_label"


class MissingLabelError(ValueError):
    """The input has no label column."""


def require_label(df: DataFrame, label: str = LABEL) -> None:
    if label not in df.columns:
        raise MissingLabelError(f"input has no {label!r} column")


def label_profile(features: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows, columns, churn rate and the ascending distinct non-null labels."""
    require_label(features, label)
    return features.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.lit(len(features.columns)).cast("int").alias("column_count"),
        F.avg(F.col(label).cast("double")).alias("churn_rate"),
        F.sort_array(F.collect_set(F.col(label).cast("int"))).alias("label_values"))


def churn_rate_by_segment(labelled: DataFrame, dimensions: Sequence[str], label: str = LABEL) -> DataFrame:
    """Accounts, churned accounts and churn rate for every value of each dimension, null included."""
    each = labelled.select(label, F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dimensions])))
    n, churned = F.count(F.lit(1)), F.count_if(F.col(label) == 1)
    return each.groupBy("dimension", "segment").agg(
        n.alias("accounts"), churned.alias("churned"), (churned / n).alias("churn_rate"))


def _missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    test = F.col(c).isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        test = test | F.isnan(c)
    return test.cast("int")


def null_shares(df: DataFrame) -> DataFrame:
    """column_name, null_share for every column (NaN counts as missing); one aggregation."""
    wide = df.agg(*[F.avg(_missing(df, c)).alias(f"_{i}") for i, c in enumerate(df.columns)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_share"))
        for i, c in enumerate(df.columns)])))


def top_missing_columns(df: DataFrame, k: int = 8) -> DataFrame:
    """The k columns with the highest null share, ties by name, ranked 1..k."""
    # One row per column: the ranking works on a table as wide as the input's schema.
    ranked = null_shares(df).orderBy(F.col("null_share").desc(), F.col("column_name").asc()).limit(k)
    w = Window.orderBy(F.col("null_share").desc(), F.col("column_name").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "null_share")
