"""Model preparation: input roles, an exact stratified split, class weights,
and a fitted impute / scale / encode step.

Statistics are fitted on ``fit_rows`` only (in training, the train side of
the split) and applied to every row:

* numeric inputs: nulls filled with the exact interpolated median, then divided
  by the population standard deviation of the imputed values (1 when 0), with
  no centring;
* categorical inputs: nulls filled with the most frequent value (ties to the
  smallest), then one 0/1 indicator per category seen in fitting; an unseen
  value gives all zeros.

The fitted step is an ordinary MLlib ``PipelineModel`` (a ``SQLTransformer``
whose statement carries the fitted constants, then a ``VectorAssembler``), so
it saves, loads and scores like any other pipeline. Only the statistics reach
the driver: one number per numeric column and the category list of each
categorical column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import ranks
from churnlens.functions.running import hash_bucket, running_before

KEY = "account_id"
LABEL = "churn_label"
FEATURES = "features"
PREFIX = "f__"

# Feature-table columns that are never model inputs.
EXCLUDED = ("account_id", "account_name", "signup_date", "ref_date", "churn_flag", "churn_label")


@dataclass(frozen=True)
class InputRoles:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    def ordered(self) -> list[tuple[str, str]]:
        return [(c, "numeric") for c in self.numeric] + [(c, "categorical") for c in self.categorical]


def model_inputs(features: DataFrame, excluded: Sequence[str] = EXCLUDED) -> InputRoles:
    """Text columns are categorical; every other kept column (booleans included) is numeric."""
    kept = [f for f in features.schema.fields if f.name not in set(excluded)]
    return InputRoles(tuple(f.name for f in kept if not isinstance(f.dataType, T.StringType)),
                      tuple(f.name for f in kept if isinstance(f.dataType, T.StringType)))


def model_inputs_table(features: DataFrame, excluded: Sequence[str] = EXCLUDED) -> DataFrame:
    """column_name, ordinal (feature-table order among kept columns), role."""
    roles = {c: r for c, r in model_inputs(features, excluded).ordered()}
    kept = [c for c in features.columns if c in roles]
    spark = features.sparkSession
    return spark.createDataFrame([(c, i, roles[c]) for i, c in enumerate(kept, start=1)],
                                 "column_name string, ordinal int, role string")


# --------------------------------------------------------------------------- split

def test_quotas(class_counts: dict, test_share: float) -> dict:
    """Test rows per class: t = ceil(share * n) shared by largest remainder."""
    n = sum(class_counts.values())
    t = math.ceil(test_share * n - 1e-12)
    exact = {c: t * k / n for c, k in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), str(c)))[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label: str = LABEL, key: str = KEY, test_share: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` = 'test' / 'train' with exact per-class test quotas.

    Within each class rows are ordered by a seeded 64-bit hash of the key
    (ties by key), so membership is repeatable whatever the partitioning. The
    rank in that order comes from bucketed running counts (no single-task
    sort); only the per-class counts reach the driver."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(counts, test_share)
    h = F.xxhash64(F.lit(str(seed)), F.col(key).cast("string"))
    ranked = running_before(df.withColumn("_h", h).withColumn("_one", F.lit(1)), [label],
                            ["_h", key], hash_bucket("_h"), sums=["_one"])
    quota_col = F.lit(None).cast("long")
    for c, q in quotas.items():
        quota_col = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota_col)
    return (ranked.withColumn("split", F.when(F.col("_one_before") < quota_col, "test")
                              .otherwise("train"))
            .select(*df.columns, "split"))


# --------------------------------------------------------------------------- weights

def balanced_weights(df: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """weight = n / (k * n_c): each present label carries total weight n / k."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    w = F.lit(None).cast("double")
    for c, nc in counts.items():
        w = F.when(F.col(label) == F.lit(c), F.lit(n / (k * nc))).otherwise(w)
    return df.withColumn(out, w)


# --------------------------------------------------------------------------- fitted statistics

@dataclass(frozen=True)
class FittedPrep:
    """Fitted statistics and the feature order of the design matrix."""

    medians: dict
    scales: dict
    modes: dict
    categories: dict
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def feature_names(self) -> list[str]:
        return list(self.numeric) + [f"{c}_{v}" for c in self.categorical for v in self.categories[c]]


def _num(c: str) -> Column:
    col = F.col(c).cast("double")
    return F.when(~F.isnan(col), col)


def _unpivot(df: DataFrame, cols: Sequence[str], value) -> DataFrame:
    return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value"))
                                        for c in cols])))


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict:
    """Exact interpolated median of each column's non-null values (columns with
    none are absent): the mean of the two middle order statistics, found by
    range narrowing so no column's values are gathered in one task."""
    if not cols:
        return {}
    long = _unpivot(df, cols, _num).where(F.col("value").isNotNull())
    out = {}
    for c, (n, vals) in ranks.order_statistics(long, ranks.median_ranks).items():
        lo, hi = ranks.median_ranks(n)
        out[c] = (vals[lo] + vals[hi]) / 2
    return out


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> dict:
    """Approximate medians (rank error at most 1 / accuracy of the count), one of
    the column's own values; for account tables too large for exact medians."""
    if not cols:
        return {}
    long = _unpivot(df, cols, _num).where(F.col("value").isNotNull())
    rows = (long.groupBy("column_name")
            .agg(F.percentile_approx("value", 0.5, accuracy).alias("m")).collect())
    return {r["column_name"]: float(r["m"]) for r in rows}


def impute_columns(medians: dict) -> dict[str, Column]:
    return {c: F.coalesce(_num(c), F.lit(m)) for c, m in medians.items()}


def fit_scales(df: DataFrame, medians: dict) -> dict:
    """Population standard deviation of each imputed column (1.0 when 0)."""
    if not medians:
        return {}
    imputed = impute_columns(medians)
    row = df.agg(*[F.stddev_pop(e).alias(c) for c, e in imputed.items()]).collect()[0]
    return {c: (float(row[c]) if row[c] not in (None, 0.0) and not math.isnan(row[c]) else 1.0)
            for c in medians}


def value_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, int]]:
    """Rows per non-null value of each text column, from one aggregation. The
    result is as large as the category lists the one-hot step needs anyway."""
    if not cols:
        return {}
    long = _unpivot(df, cols, lambda c: F.col(c)).where(F.col("value").isNotNull())
    out: dict[str, dict[str, int]] = {}
    for r in long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).collect():
        out.setdefault(r["column_name"], {})[r["value"]] = int(r["n"])
    return out


def modes_of(counts: dict[str, dict[str, int]]) -> dict:
    """Most frequent value per column, ties to the smallest (code-point order)."""
    return {c: min(vc, key=lambda v: (-vc[v], v)) for c, vc in counts.items()}


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict:
    """Most frequent non-null value per column, ties to the smallest (code-point order)."""
    return modes_of(value_counts(df, cols))


def fit_prep(fit_rows: DataFrame, roles: InputRoles, approximate_medians: bool = False) -> FittedPrep:
    medians = (approx_medians if approximate_medians else fit_medians)(fit_rows, roles.numeric)
    scales = fit_scales(fit_rows, medians)
    counts = value_counts(fit_rows, roles.categorical)
    modes = modes_of(counts)
    cats = {c: sorted(vc) for c, vc in counts.items()}
    numeric = tuple(c for c in roles.numeric if c in medians)
    categorical = tuple(c for c in roles.categorical if c in modes)
    return FittedPrep(medians, scales, modes, cats, numeric, categorical)


# --------------------------------------------------------------------------- transform

def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(v: str) -> str:
    return "`" + v.replace("`", "``") + "`"


def _sql_double(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def prep_statement(prep: FittedPrep) -> str:
    """The fitted transform as one SQL statement over ``__THIS__``."""
    exprs = []
    for c in prep.numeric:
        v = f"CAST({_sql_name(c)} AS DOUBLE)"
        exprs.append(f"coalesce(CASE WHEN isnan({v}) THEN NULL ELSE {v} END, "
                     f"{_sql_double(prep.medians[c])}) / {_sql_double(prep.scales[c])} "
                     f"AS {_sql_name(PREFIX + c)}")
    for c in prep.categorical:
        filled = f"coalesce({_sql_name(c)}, {_sql_text(prep.modes[c])})"
        for v in prep.categories[c]:
            exprs.append(f"CASE WHEN {filled} = {_sql_text(v)} THEN 1.0D ELSE 0.0D END "
                         f"AS {_sql_name(PREFIX + c + '_' + v)}")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"


def prep_model(prep: FittedPrep, output: str = FEATURES) -> PipelineModel:
    """The fitted statistics as a saveable pipeline producing the feature vector."""
    sql = SQLTransformer(statement=prep_statement(prep))
    assembler = VectorAssembler(inputCols=[PREFIX + n for n in prep.feature_names],
                                outputCol=output, handleInvalid="error")
    return PipelineModel(stages=[sql, assembler])


def prepared_columns(prep: FittedPrep) -> dict[str, Column]:
    """The same transform as DataFrame columns (long-form reports use these)."""
    out = {}
    for c in prep.numeric:
        out[c] = F.coalesce(_num(c), F.lit(prep.medians[c])) / F.lit(prep.scales[c])
    for c in prep.categorical:
        filled = F.coalesce(F.col(c), F.lit(prep.modes[c]))
        for v in prep.categories[c]:
            out[f"{c}_{v}"] = (filled == F.lit(v)).cast("double")
    return out


def long_form(df: DataFrame, values: dict[str, Column], name: str = "column_name",
              key: str = KEY, dtype: str = "double") -> DataFrame:
    """One row per key and named value."""
    return df.select(key, F.inline(F.array(*[F.struct(F.lit(n).alias(name),
                                                       e.cast(dtype).alias("value"))
                                              for n, e in values.items()])))


def design_matrix_long(df: DataFrame, prep: FittedPrep, key: str = KEY) -> DataFrame:
    cols = prepared_columns(prep)
    names = prep.feature_names
    return df.select(key, F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(n).alias("feature"), cols[n].alias("value"))
        for i, n in enumerate(names, start=1)])))


def prep_plan(spark, prep: FittedPrep) -> DataFrame:
    """The fitted preprocessing as one row per design-matrix feature, numerics
    first: position, feature, source column, step ('median_scale' or
    'mode_one_hot'), the median that fills nulls and the divisor (numerics),
    or the mode that fills nulls and the category the indicator marks."""
    rows = [(i, c, c, "median_scale", float(prep.medians[c]), float(prep.scales[c]), None, None)
            for i, c in enumerate(prep.numeric, start=1)]
    for c in prep.categorical:
        for v in prep.categories[c]:
            rows.append((len(rows) + 1, f"{c}_{v}", c, "mode_one_hot", None, None, prep.modes[c], v))
    return spark.createDataFrame(rows, "position int, feature string, source_column string, "
                                       "step string, median double, scale double, "
                                       "mode string, category string")


def booleans_as_double(df: DataFrame) -> DataFrame:
    """Boolean inputs are numeric: true = 1.0, false = 0.0."""
    return df.withColumns({f.name: F.col(f.name).cast("double") for f in df.schema.fields
                           if isinstance(f.dataType, T.BooleanType)})
