"""Evaluation of churn scores: thresholds, confusion counts, ROC, AUC, sweeps.

Every function takes any table of (label, score) rows and evaluates each
group (by default one scoring run of one model) in a single pass. Scores are
first collapsed to one row per distinct (group, score) with positive and
negative counts, so repeated and tied scores cost nothing. Where running
totals are needed, these counts are stored once, cut into ranges of scores, and
:func:`churnlens.functions.running.running_before` sorts each range on its own.

A row is predicted churn when ``score >= threshold`` (equality is churn).
Zero denominators give 0 for precision, recall and F1; AUC is null when a
group lacks positives or negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.running import running_before
from churnlens.functions.values import ratio_or_zero
from churnlens.session import store_table

GROUPS = ("run_id", "model")
LABEL = "outcome"
SCORE = "p_churn"

# Default sweep grid: 0.10, 0.15, ..., 0.90, each the double nearest the two-decimal value.
DEFAULT_THRESHOLDS = tuple(round(k / 100, 2) for k in range(10, 91, 5))

RANGE = "score_range"


def apply_threshold(scores: DataFrame, threshold: float = 0.5, score: str = SCORE,
                    out: str = "prediction") -> DataFrame:
    """Add the 0/1 decision ``score >= threshold``."""
    return scores.withColumn(out, (F.col(score) >= F.lit(float(threshold))).cast("int"))


def score_counts(scores: DataFrame, groups=GROUPS, label=LABEL, score=SCORE) -> DataFrame:
    """One row per (group, distinct score): pos and neg counts (partial aggregation)."""
    return (scores.groupBy(*groups, F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))


def score_ranges(counts: DataFrame, groups=GROUPS) -> DataFrame:
    """The rows of ``counts`` (one per group and ``score``) stored with the number of their score range.

    Spark takes the borders from the scores themselves, so scores that crowd
    together are spread over as many ranges as others."""
    return store_table(counts.repartitionByRange(*groups, "score").withColumn(RANGE, F.spark_partition_id()),
                       "score-ranges")


def roc_auc(scores: DataFrame, groups=GROUPS, label=LABEL, score=SCORE) -> DataFrame:
    """Exact AUC: P(score_pos > score_neg) + 0.5 P(tie), over all (pos, neg) pairs."""
    return roc_auc_from_counts(score_counts(scores, groups, label, score), groups)


def roc_auc_from_counts(counts: DataFrame, groups=GROUPS) -> DataFrame:
    """Exact AUC from a score histogram: one row per (group, score) with
    ``pos`` and ``neg`` counts, as made by :func:`score_counts`."""
    return roc_auc_from_ranges(score_ranges(counts, groups), groups)


def roc_auc_from_ranges(ranges: DataFrame, groups=GROUPS) -> DataFrame:
    """Exact AUC from a histogram stored by :func:`score_ranges`."""
    groups = list(groups)
    c = running_before(ranges, groups, ["score"], F.col(RANGE), sums=["neg"])
    dec = "decimal(38,0)"
    pairs = (F.col("pos").cast(dec) * F.col("neg_before").cast(dec) * F.lit(2).cast(dec)
             + F.col("pos").cast(dec) * F.col("neg").cast(dec))
    agg = c.groupBy(*groups).agg(F.sum("pos").cast("long").alias("positives"),
                                 F.sum("neg").cast("long").alias("negatives"),
                                 F.sum(pairs).alias("_twice"))
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*groups, "positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_twice").cast("double") / F.lit(2.0) / denom).alias("roc_auc"))


def confusion_counts(scores: DataFrame, threshold: float = 0.5, groups=GROUPS, label=LABEL,
                     score=SCORE) -> DataFrame:
    """tn, fp, fn, tp per group in one aggregation (empty cells are 0)."""
    pred = F.col(score) >= F.lit(float(threshold))
    y = F.col(label)
    return scores.groupBy(*groups).agg(
        F.count_if((y == 0) & ~pred).alias("tn"), F.count_if((y == 0) & pred).alias("fp"),
        F.count_if((y == 1) & ~pred).alias("fn"), F.count_if((y == 1) & pred).alias("tp"),
        F.count(F.lit(1)).alias("rows"))


def confusion_from_counts(counts: DataFrame, threshold: float = 0.5, groups=GROUPS) -> DataFrame:
    """:func:`confusion_counts` from rows with a ``score`` and ``pos`` and ``neg`` counts."""
    above = F.col("score") >= F.lit(float(threshold))

    def total(name, condition):
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    return counts.groupBy(*groups).agg(
        total("neg", ~above).alias("tn"), total("neg", above).alias("fp"), total("pos", ~above).alias("fn"),
        total("pos", above).alias("tp"), F.sum(F.col("pos") + F.col("neg")).alias("rows"))


def accuracy(scores: DataFrame, threshold: float = 0.5, groups=GROUPS, label=LABEL,
             score=SCORE) -> DataFrame:
    """Share of rows whose decision equals the label."""
    groups = list(groups)
    pred = (F.col(score) >= F.lit(float(threshold))).cast("int")
    return (scores.groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(pred == F.col(label)).alias("_ok"))
            .select(*groups, F.lit(float(threshold)).alias("threshold"), "rows",
                    (F.col("_ok") / F.col("rows")).alias("accuracy")))


def confusion_matrix(scores: DataFrame, threshold: float = 0.5, groups=GROUPS, label=LABEL,
                     score=SCORE) -> DataFrame:
    """Four cells per group, (actual, predicted) in {0,1}^2, zero cells kept."""
    groups = list(groups)
    cells = confusion_counts(scores, threshold, groups, label, score)
    return cells.select(*groups, F.inline(F.array(
        *[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                   F.col(name).cast("long").alias("count"))
          for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])))


def _f1(p: Column, r: Column) -> Column:
    return ratio_or_zero(F.lit(2.0) * p * r, p + r)


def report_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Per-class precision, recall, F1 and support, and their averages."""
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    s0, s1 = (tn + fp).cast("double"), (tp + fn).cast("double")
    n = s0 + s1
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    return {
        "p0": p0, "r0": r0, "f0": f0, "s0": s0, "p1": p1, "r1": r1, "f1": f1, "s1": s1,
        "macro_p": (p0 + p1) / 2, "macro_r": (r0 + r1) / 2, "macro_f1": (f0 + f1) / 2,
        "weighted_p": ratio_or_zero(p0 * s0 + p1 * s1, n),
        "weighted_r": ratio_or_zero(r0 * s0 + r1 * s1, n),
        "weighted_f1": ratio_or_zero(f0 * s0 + f1 * s1, n), "n": n,
    }


def classification_report(scores: DataFrame, threshold: float = 0.5, groups=GROUPS, label=LABEL,
                          score=SCORE) -> DataFrame:
    """Rows '0', '1', 'macro avg', 'weighted avg' per group."""
    groups = list(groups)
    c = confusion_counts(scores, threshold, groups, label, score)
    m = report_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.alias("support"))

    return c.select(*groups, F.inline(F.array(
        row("0", m["p0"], m["r0"], m["f0"], m["s0"]),
        row("1", m["p1"], m["r1"], m["f1"], m["s1"]),
        row("macro avg", m["macro_p"], m["macro_r"], m["macro_f1"], m["n"]),
        row("weighted avg", m["weighted_p"], m["weighted_r"], m["weighted_f1"], m["n"]))))


def metrics_report(scores: DataFrame, threshold: float = 0.5, groups=GROUPS, label=LABEL,
                   score=SCORE) -> DataFrame:
    """One nested record per group: AUC, accuracy, the matrix ``[[tn, fp],
    [fn, tp]]`` and a class report keyed '0', '1', 'accuracy', 'macro avg',
    'weighted avg' (supports as doubles), ready for a JSON writer."""
    groups = list(groups)
    ranges = score_ranges(score_counts(scores, groups, label, score), groups)
    c = confusion_from_counts(ranges, threshold, groups)
    m = report_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    acc = ratio_or_zero(F.col("tn") + F.col("tp"), F.col("rows"))

    def cls(p, r, f, s):
        return F.struct(p.alias("precision"), r.alias("recall"), f.alias("f1-score"),
                        s.alias("support"))

    report = F.struct(cls(m["p0"], m["r0"], m["f0"], m["s0"]).alias("0"),
                      cls(m["p1"], m["r1"], m["f1"], m["s1"]).alias("1"),
                      acc.alias("accuracy"),
                      cls(m["macro_p"], m["macro_r"], m["macro_f1"], m["n"]).alias("macro avg"),
                      cls(m["weighted_p"], m["weighted_r"], m["weighted_f1"], m["n"])
                      .alias("weighted avg"))
    auc = roc_auc_from_ranges(ranges, groups).select(*groups, "roc_auc")
    matrix = F.array(F.array(F.col("tn"), F.col("fp")), F.array(F.col("fn"), F.col("tp")))
    return (c.join(auc, groups, "left")
            .select(*groups, "roc_auc", acc.alias("accuracy"), matrix.alias("confusion_matrix"),
                    report.alias("classification_report")))


def write_metrics_json(report: DataFrame, path: str) -> DataFrame:
    """Write a :func:`metrics_report` as JSON lines (one record per group,
    replacing earlier output) and read it back with the report's schema."""
    report.write.mode("overwrite").json(path)
    return report.sparkSession.read.schema(report.schema).json(path)


def roc_curve(scores: DataFrame, groups=GROUPS, label=LABEL, score=SCORE,
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group: the origin (null threshold), then one point per
    distinct score in descending order with fp and tp = rows scoring at least
    that much; interior points whose incoming step equals the outgoing step are
    dropped."""
    return roc_curve_from_ranges(score_ranges(score_counts(scores, groups, label, score), groups), groups,
                                 drop_intermediate)


def roc_curve_from_ranges(ranges: DataFrame, groups=GROUPS, drop_intermediate: bool = True) -> DataFrame:
    """:func:`roc_curve` from a histogram stored by :func:`score_ranges`."""
    groups = list(groups)
    c = running_before(ranges, groups, ["score"], F.col(RANGE), sums=["pos", "neg"], lags=["pos", "neg"])
    totals = c.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    c = c.join(totals, groups)
    # Descending order: the point at score s covers every row with score >= s.
    c = c.withColumns({"tp": F.col("P") - F.col("pos_before"),
                       "fp": F.col("N") - F.col("neg_before")})
    # The next point (lower score) adds exactly that score's counts: the outgoing step.
    is_first = F.col("pos_before") + F.col("neg_before") + F.col("pos") + F.col("neg") \
        == F.col("P") + F.col("N")
    is_last = F.col("pos_prev").isNull()
    same_step = (F.col("pos") == F.col("pos_prev")) & (F.col("neg") == F.col("neg_prev"))
    keep = is_first | is_last | ~same_step if drop_intermediate else F.lit(True)
    kept = c.where(keep).select(*groups, "score", RANGE, "tp", "fp", "P", "N",
                                F.lit(1).alias("_one"))
    # Number the kept points by descending score (ascending running count, reversed).
    numbered = running_before(kept, groups, ["score"], F.col(RANGE), sums=["_one"])
    kept_total = kept.groupBy(*groups).agg(F.count(F.lit(1)).alias("_k"))
    pts = (numbered.join(kept_total, groups)
           .select(*groups, (F.col("_k") - F.col("_one_before")).cast("int").alias("point"),
                   F.col("score").alias("threshold"),
                   F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
                   F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr")))
    origin = totals.select(*groups, F.lit(0).alias("point"),
                           F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(pts)


def threshold_sweep(scores: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                    groups=GROUPS, label=LABEL, score=SCORE) -> DataFrame:
    """Churn-class precision, recall, F1 and confusion counts at each threshold,
    all from one aggregation (two conditional counts per threshold)."""
    y = F.col(label)
    each = scores.select(*groups, F.col(score).alias("score"), (y == 1).cast("int").alias("pos"),
                         (y == 0).cast("int").alias("neg"))
    return sweep_from_counts(each, thresholds, groups)


def sweep_from_counts(counts: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                      groups=GROUPS) -> DataFrame:
    """:func:`threshold_sweep` from rows with a ``score`` and ``pos`` and ``neg`` counts."""
    groups = list(groups)

    def total(name, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    aggs = [total("pos").alias("_P"), total("neg").alias("_N")]
    for i, t in enumerate(thresholds):
        above = F.col("score") >= F.lit(float(t))
        aggs += [total("pos", above).alias(f"_tp{i}"), total("neg", above).alias(f"_fp{i}")]
    wide = counts.groupBy(*groups).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_tp{i}").alias("tp"),
                              F.col(f"_fp{i}").alias("fp")) for i, t in enumerate(thresholds)])
    long = wide.select(*groups, "_P", "_N", F.inline(rows))
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("_P") - tp, F.col("_N") - fp
    return long.select(*groups, "threshold",
                       ratio_or_zero(tp, tp + fp).alias("precision"),
                       ratio_or_zero(tp, tp + fn).alias("recall"),
                       ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
                       tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
                       tn.cast("long").alias("tn"), fn.cast("long").alias("fn"))


def best_threshold(sweep: DataFrame, groups=GROUPS) -> DataFrame:
    """The sweep row with the highest F1 per group, ties to the lowest threshold."""
    groups = list(groups)
    cols = [c for c in sweep.columns if c not in groups]
    best = F.max_by(F.struct(*cols), F.struct(F.col("f1"), -F.col("threshold")))
    return sweep.groupBy(*groups).agg(best.alias("_b")).select(*groups, *[f"_b.{c}" for c in cols])


def model_comparison(scores: DataFrame, threshold: float = 0.5, groups=GROUPS, label=LABEL,
                     score=SCORE) -> DataFrame:
    """AUC, accuracy and churn-class precision, recall, F1 per group at one threshold."""
    groups = list(groups)
    ranges = score_ranges(score_counts(scores, groups, label, score), groups)
    c = confusion_from_counts(ranges, threshold, groups)
    m = report_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    auc = roc_auc_from_ranges(ranges, groups).select(*groups, "roc_auc")
    return (c.join(auc, groups, "left")
            .select(*groups, "roc_auc",
                    ((F.col("tn") + F.col("tp")) / F.col("rows")).alias("accuracy"),
                    m["p1"].alias("precision_1"), m["r1"].alias("recall_1"),
                    m["f1"].alias("f1_1"), m["macro_f1"].alias("macro_f1"),
                    m["weighted_f1"].alias("weighted_f1"),
                    (F.col("tn") + F.col("fp")).cast("long").alias("support_0"),
                    (F.col("fn") + F.col("tp")).cast("long").alias("support_1")))


def evaluation_summary(scores: DataFrame, run: str = "run_id", model: str = "model",
                       label=LABEL, score=SCORE, forest: str = "random_forest",
                       logreg: str = "logistic_regression") -> DataFrame:
    """One row per run: both AUCs, the forest's cells at 0.5, and its best-F1
    threshold with precision, recall, F1 and cells."""
    groups = [run, model]
    ranges = score_ranges(score_counts(scores, groups, label, score), groups)
    sweep = sweep_from_counts(ranges.where(F.col(model) == forest), groups=groups)
    return summary_from_ranges(ranges, sweep, run, model, forest, logreg)


def summary_from_ranges(ranges: DataFrame, sweep: DataFrame, run: str = "run_id", model: str = "model",
                        forest: str = "random_forest", logreg: str = "logistic_regression") -> DataFrame:
    """:func:`evaluation_summary` from a stored histogram and the forest's sweep, which holds threshold 0.5."""
    auc = roc_auc_from_ranges(ranges, [run, model]).groupBy(run).agg(
        F.max(F.when(F.col(model) == logreg, F.col("roc_auc"))).alias("auc_logreg"),
        F.max(F.when(F.col(model) == forest, F.col("roc_auc"))).alias("auc_rf"))
    cells = ("tn", "fp", "fn", "tp")
    half = sweep.where("threshold = 0.5").select(run, *[F.col(k).alias(f"rf_{k}") for k in cells])
    best = best_threshold(sweep, [run, model]).select(
        run, F.col("threshold").alias("best_threshold"), F.col("precision").alias("best_precision"),
        F.col("recall").alias("best_recall"), F.col("f1").alias("best_f1"), *[F.col(k).alias(f"best_{k}") for k in cells])
    return auc.join(half, run, "left").join(best, run, "left")


def calibration_curve(scores: DataFrame, groups=GROUPS, label=LABEL, score=SCORE, bins: int = 10) -> DataFrame:
    """Observed churn rate by score decile, to see whether probabilities can be taken at face value.

    A row's decile follows from how many rows of its group score strictly
    lower, so equal scores share one and ties can leave one empty. Rows
    without a score are left out."""
    groups = list(groups)
    counts = (scores.where(F.col(score).isNotNull()).groupBy(*groups, F.col(score).alias("score"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")))
    ranges = score_ranges(counts, groups)
    placed = (running_before(ranges, groups, ["score"], F.col(RANGE), sums=["n"])
              .join(ranges.groupBy(*groups).agg(F.sum("n").alias("total")), groups))
    n, churned = F.sum("n"), F.sum("pos")
    return (placed.withColumn("decile", F.expr(f"int(1 + {bins} * n_before div total)"))
            .groupBy(*groups, "decile")
            .agg(n.alias("row_count"), churned.alias("churned"), F.min("score").alias("min_score"),
                 F.max("score").alias("max_score"), (F.sum(F.col("score") * F.col("n")) / n).alias("mean_score"),
                 (churned / n).alias("churn_rate")))


def top_risk_accounts(scores: DataFrame, k: int = 100, groups=GROUPS, key: str = "account_id",
                      label=LABEL, score=SCORE) -> DataFrame:
    """The k highest-scoring accounts per group (each account once, at its
    highest score), ties by account key. ``row_number() <= k`` is planned as a
    group limit, so each task keeps at most k rows per group before the shuffle."""
    groups = list(groups)
    best = (scores.groupBy(*groups, key)
            .agg(F.max_by(F.struct(F.col(score).alias("p"), F.col(label).alias("y")),
                          F.col(score)).alias("_b"))
            .select(*groups, key, F.col("_b.p").alias(score), F.col("_b.y").alias(label)))
    w = Window.partitionBy(*groups).orderBy(F.col(score).desc(), F.col(key).asc())
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*groups, F.col("rank").cast("int"), key, score, label))


def approx_roc_auc(scores: DataFrame, points: int = 1000, size: int = 8000, groups=GROUPS, label=LABEL,
                   score=SCORE) -> DataFrame:
    """AUC from two quantile sketches per group, made in one partial aggregation.

    ``points`` evenly spaced quantiles of the positives and of the negatives
    stand for all rows, and their AUC is exact. With KLL sketches of ``size``
    values each rank is off by about 0.001, however the scores crowd together."""
    groups = list(groups)
    y, value = F.col(label), F.col(score)
    sketches = store_table(scores.groupBy(*groups).agg(
        F.count_if(y == 1).alias("positives"), F.count_if(y == 0).alias("negatives"),
        F.kll_sketch_agg_double(F.when(y == 1, value), F.lit(size)).alias("high"),
        F.kll_sketch_agg_double(F.when(y == 0, value), F.lit(size)).alias("low")), "score-sketches")
    at = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    both = sketches.where("positives > 0 AND negatives > 0")
    stand_ins = both.select(*groups, F.explode(F.kll_sketch_get_quantile_double("high", at)).alias("score"),
                            F.lit(1).alias(label)).unionByName(
        both.select(*groups, F.explode(F.kll_sketch_get_quantile_double("low", at)).alias("score"), F.lit(0).alias(label)))
    auc = roc_auc(stand_ins, groups, label, "score").select(*groups, "roc_auc")
    return sketches.select(*groups, "positives", "negatives").join(auc, groups, "left")


def model_auc_difference(scores: DataFrame, run: str = "run_id", key: str = "account_id",
                         first: str = "logistic_regression", second: str = "random_forest") -> DataFrame:
    """How much higher the second model's AUC is than the first's in each run, with a 95% confidence interval.

    Only accounts that both models scored, with one outcome, count. An
    account's placement is the share of accounts of the other outcome that its
    score ranks on the right side, ties counting half; the spread of the
    differences between both models' placements gives the standard error (DeLong's estimate).
    Placements come from a histogram of the scores, so no pairs are made."""
    both = scores.groupBy(run, key).agg(F.max(LABEL).alias(LABEL), F.min(LABEL).alias("least"), *[
        F.max(F.when(F.col("model") == m, F.col(SCORE))).alias(name) for name, m in (("_first", first), ("_second", second))])
    both = both.where(F.col("_first").isNotNull() & F.col("_second").isNotNull() & (F.col(LABEL) == F.col("least")))
    long = store_table(both.select(run, key, LABEL, F.inline(F.array(*[
        F.struct(F.lit(sign).alias("sign"), F.col(name).alias("score")) for sign, name in ((-1, "_first"), (1, "_second"))]))),
        "compared-scores")
    groups = [run, "sign"]
    ranges = score_ranges(score_counts(long, groups, LABEL, "score"), groups)
    totals = ranges.groupBy(*groups).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    placed = running_before(ranges, groups, ["score"], F.col(RANGE), sums=["pos", "neg"]).join(totals, groups).select(
        *groups, "score", F.try_divide(F.col("neg_before") + F.col("neg") / 2, "negatives").alias("of_pos"),
        F.try_divide(F.col("positives") - F.col("pos_before") - F.col("pos") / 2, "positives").alias("of_neg"))
    positive, sign = F.col(LABEL) == 1, F.col("sign")
    each = (long.join(placed, [*groups, "score"]).withColumn("placement", F.when(positive, F.col("of_pos")).otherwise(F.col("of_neg")))
            .groupBy(run, key, LABEL).agg(F.sum(sign * F.col("placement")).alias("d"), *[
                F.max(F.when(sign == s, F.col("placement"))).alias(name) for s, name in ((-1, "_first"), (1, "_second"))]))
    n, m = F.count_if(positive), F.count_if(F.col(LABEL) == 0)
    spread = F.try_divide(F.var_samp(F.when(positive, F.col("d"))), n) + F.try_divide(
        F.var_samp(F.when(F.col(LABEL) == 0, F.col("d"))), m)
    found = each.groupBy(run).agg(
        n.alias("positives"), m.alias("negatives"), F.avg(F.when(positive, F.col("_first"))).alias("auc_logreg"),
        F.avg(F.when(positive, F.col("_second"))).alias("auc_rf"),
        F.when((n > 1) & (m > 1), F.sqrt(spread)).alias("std_error"))
    difference, wide = F.col("auc_rf") - F.col("auc_logreg"), 1.96 * F.col("std_error")
    return scores.select(run).distinct().join(found, run, "left").na.fill(0, ["positives", "negatives"]).select(
        run, "positives", "negatives", "auc_logreg", "auc_rf", difference.alias("difference"), "std_error",
        (difference - wide).alias("low"), (difference + wide).alias("high"))
