"""Severity of toxic language by ordinal regression.

A cumulative-link model: ``P(grade >= k) = sigmoid(w.x - t_k)`` with ordered
thresholds ``t_1 < t_2 < ...`` that share the weights ``w``. The features of a
text are its distinct words and their first four to six letters, so that
inflected forms of a marked stem count as well. Word order and word counts do
not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from churnlens.llm.text import per_text, words
from churnlens.session import store_table

#: Bytes of a word that make a stem feature; non-ASCII letters take two bytes or more.
STEMS = (4, 5, 6)


def word_features(word: bytes) -> list[bytes]:
    """The word itself, marked by a trailing blank, and its stems."""
    return [word + b" ", *(word[:n] for n in STEMS if len(word) >= n)]


@dataclass(frozen=True)
class SeverityModel:
    """``weights`` by feature, and the ordered ``thresholds`` between grades."""

    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def chances(self, score: float) -> list[float]:
        """P(grade >= k) for each grade above the lowest."""
        return [1 / (1 + np.exp(-min(max(score - t, -500.0), 500.0))) for t in self.thresholds]


def fit_thresholds(x: np.ndarray, grades: np.ndarray, copies: np.ndarray, levels: int, penalty: float = 1e-5,
                   steps: int = 1_500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the penalised likelihood of ``grades``.

    ``x`` is rows by features, each row counting ``copies`` times. Adam on the full batch; thresholds are a first
    value plus positive steps, which keeps their order.
    """
    n, m = x.shape
    share = copies / copies.sum()
    theta = np.zeros(m + levels - 1)
    theta[m] = 1.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        w, raw = theta[:m], theta[m:]
        cuts = raw[0] + np.concatenate([[0.0], np.cumsum(np.exp(raw[1:]))])
        above = 1 / (1 + np.exp(-np.clip((x @ w)[:, None] - cuts, -30, 30)))
        full = np.hstack([np.ones((n, 1)), above, np.zeros((n, 1))])
        chance = np.maximum(full[rows, grades] - full[rows, grades + 1], 1e-12)
        slope = np.zeros((n, levels + 1))
        slope[:, 1:levels] = above * (1 - above)
        here, there = share * slope[rows, grades] / chance, share * slope[rows, grades + 1] / chance
        by_cut = np.zeros((n, levels + 1))
        by_cut[rows, grades] -= here
        by_cut[rows, grades + 1] += there
        by_cut = by_cut[:, 1:levels].sum(axis=0)
        gradient = np.empty_like(theta)
        gradient[:m] = x.T @ (here - there) - penalty * w
        gradient[m] = by_cut.sum()
        for k in range(1, levels - 1):
            gradient[m + k] = by_cut[k:].sum() * np.exp(raw[k])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta = theta + 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    raw = theta[m:]
    return theta[:m], raw[0] + np.concatenate([[0.0], np.cumsum(np.exp(raw[1:]))])


def sample_labelled(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``toxic`` and the feature strings of at most ``max_rows`` labelled texts.

    Both classes give up to half of the rows, taken in the order of a hash of
    the id. Only the sampled ids are joined, so the other texts are not moved.
    """
    flags = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = [flags.where(F.col("toxic") == flag).orderBy(*order).limit(max_rows // 2) for flag in (0, 1)]
    fields = StructType([StructField("features", ArrayType(StringType()))])

    def make():
        def one(text):
            return (list({f.decode("latin-1") for w in set(words(text)) for f in word_features(w)}),)
        return one

    texts = documents.select("doc_id", "text").join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id")
    return texts.select("doc_id", "toxic", per_text(make, fields, F.col("text"))["features"].alias("features"))


def marked_features(sample: DataFrame, max_features: int, least_texts: int = 3,
                    least_ratio: float = 8.0) -> list[str]:
    """Features at least ``least_ratio`` times as common in toxic texts as in others, strongest first."""
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return []
    counted = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
    ratio = (F.col("in_toxic") / toxic) / ((F.col("in_clean") + 0.5) / (clean + 1))
    best = counted.where((F.col("in_toxic") >= least_texts) & (ratio >= least_ratio))
    return [r["feature"] for r in
            best.orderBy(F.desc("in_toxic"), "in_clean", "feature").limit(max_features).collect()]


def fit_severity(documents: DataFrame, labels: DataFrame, max_rows: int = 16_000,
                 max_features: int = 1_000) -> SeverityModel:
    """Fit the severity model on at most ``max_rows`` labelled texts.

    ``labels`` say toxic or not. Grades follow from them: 0 for texts that are
    not toxic; toxic texts are 2 when they hold at least as many marked
    features as the median toxic text and more than the least, else 1. Labels
    without a text, null labels and null ids are left out. Without toxic
    labels the model has no weights and grades every text 0.
    """
    sample = store_table(sample_labelled(documents, labels, max_rows), "severity-sample")
    names = marked_features(sample, max_features)
    if not names:
        return SeverityModel({}, (1.0, 2.0))
    known = F.array_intersect("features", F.lit(names))
    rows = sample.groupBy("toxic", F.array_sort(known).alias("features")).count().collect()
    rows.sort(key=lambda r: (r["toxic"], r["features"]))
    place = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, row in enumerate(rows):
        x[i, [place[f] for f in row["features"]]] = 1
    toxic, copies = np.array([r["toxic"] for r in rows]), np.array([r["count"] for r in rows])
    held = x.sum(axis=1)
    typical = np.median(np.repeat(held[toxic == 1], copies[toxic == 1]))
    grades = toxic * (1 + ((held >= typical) & (held > held[toxic == 1].min())))
    weights, cuts = fit_thresholds(x, grades, copies, levels=3)
    return SeverityModel({n.encode("latin-1"): float(w) for n, w in zip(names, weights)},
                         tuple(float(c) for c in cuts))


SEVERITY = StructType([StructField("expected_severity", DoubleType()), StructField("toxic", BooleanType())])


def severity(text: Column, model: SeverityModel) -> Column:
    """A struct of ``expected_severity`` (0 to the highest grade) and ``toxic`` for each whole text.

    A text is toxic if a grade above 0 is likelier than not. Null and empty
    texts have no features and get the model's lowest severity.
    """

    def make():
        weights, seen = model.weights, {}

        def marks(word):
            if (found := seen.get(word)) is None:
                if len(seen) > 500_000:
                    seen.clear()
                found = seen[word] = tuple(f for f in word_features(word) if f in weights)
            return found

        def one(text):
            held = {f for w in set(words(text)) for f in marks(w)}
            chances = model.chances(sum(weights[f] for f in sorted(held)))
            return float(sum(chances)), bool(chances[0] > 0.5)
        return one

    return per_text(make, SEVERITY, text)
