"""Exact order statistics (the k-th smallest value) of very large columns.

An exact median aggregate keeps every distinct value of a column in one
buffer in one task. Here each target rank is instead found by narrowing a
value range: every pass histograms the rows inside the current range into
fixed-width buckets (one partial aggregation, a small shuffle of bucket
counts) and keeps the bucket that holds the rank, until all rows in it have one
value. What reaches the driver per pass is bounded by ``buckets``, never by the
data size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024


def _bounds(spark, state: dict, targets: Sequence) -> DataFrame:
    rows = [(k, r, float(state[(k, r)]["lo"]), float(state[(k, r)]["hi"])) for k, r in targets]
    return spark.createDataFrame(rows, "_key string, _rank long, _lo double, _hi double")


def _in_range(long: DataFrame, key: str, value: str, bounds: DataFrame) -> DataFrame:
    # one row per target range; the table is as small as the list of targets
    j = long.join(F.broadcast(bounds), F.col(key) == F.col("_key"))
    return j.where(F.col(value).between(F.col("_lo"), F.col("_hi")))


def order_statistics(long: DataFrame, ranks_for: Callable[[int], Sequence[int]],
                     key: str = "column_name", value: str = "value", buckets: int = BUCKETS
                     ) -> dict[str, tuple[int, dict[int, float]]]:
    """For each ``key`` of a long table of non-null double ``value`` rows:
    ``(n, {rank: value})`` where ``rank`` runs over ``ranks_for(n)`` (0-based,
    ascending order, ties counted once per row)."""
    spark = long.sparkSession
    stats = (long.groupBy(key)
             .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
             .collect())
    counts = {r[key]: int(r["n"]) for r in stats}
    state = {}
    for r in stats:
        for rank in sorted(set(ranks_for(int(r["n"])))):
            state[(r[key], int(rank))] = {"lo": r["lo"], "hi": r["hi"], "below": 0}
    found: dict = {t: s["lo"] for t, s in state.items() if s["lo"] == s["hi"]}

    while True:
        refine = [t for t, s in state.items() if t not in found]
        if not refine:
            break
        j = _in_range(long, key, value, _bounds(spark, state, refine))
        v, lo, hi = F.col(value), F.col("_lo"), F.col("_hi")
        # the halved form only where hi - lo overflows (ranges spanning most doubles)
        share = F.when(F.abs(hi - lo) < F.lit(float("inf")), F.try_divide(v - lo, hi - lo)) \
            .otherwise(F.try_divide(v / 2 - lo / 2, hi / 2 - lo / 2))
        raw = F.floor(F.coalesce(share, F.lit(0.0)) * F.lit(buckets))
        bucket = F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")
        hist = (j.groupBy("_key", "_rank", bucket.alias("_b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("lo"),
                     F.max(value).alias("hi"))
                .collect())
        per: dict = {}
        for h in hist:
            per.setdefault((h["_key"], int(h["_rank"])), []).append(h)
        for t in refine:
            s = state[t]
            seen = s["below"]
            for h in sorted(per.get(t, []), key=lambda h: h["_b"]):
                if seen + h["n"] > t[1]:
                    s.update(lo=h["lo"], hi=h["hi"], below=seen)
                    break
                seen += h["n"]
            if s["lo"] == s["hi"]:
                found[t] = s["lo"]

    out: dict = {k: (n, {}) for k, n in counts.items()}
    for (k, rank), v in found.items():
        out[k][1][rank] = float(v)
    return out


def median_ranks(n: int) -> tuple[int, int]:
    """The two middle ranks (equal when n is odd)."""
    return (n - 1) // 2, n // 2
