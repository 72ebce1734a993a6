"""Ordered running totals without a global sort.

A window ordered over a whole group runs in one task. Instead, rows are put
into ordered buckets (a bucket expression that never decreases with the order
column), each bucket is totalled, the small table of bucket totals is
cumulated, and the offsets are joined back to a window that runs within each
bucket. Every window partition is then one bucket of one group, so work spreads
over many tasks while the totals stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_bucket(c: Column | str, bits: int = 10) -> Column:
    """Bucket index of a signed 64-bit hash by its top ``bits`` bits, in hash order."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.shiftright(col, 64 - bits) + F.lit(1 << (bits - 1))).cast("int")


def running_before(df: DataFrame, groups: Sequence[str], order: Sequence[str], bucket: Column,
                   sums: Sequence[str] = (), lags: Sequence[str] = ()) -> DataFrame:
    """Add, for each row, ``{c}_before`` = sum of ``c`` over the rows of its group
    that come strictly before it in ``order``, and ``{c}_prev`` = the value of
    ``c`` on the immediately preceding row (null for the first row).

    Rows must be unique per (groups, order). ``bucket`` must never decrease
    along ``order`` within a group."""
    groups, order = list(groups), list(order)
    b = "_bucket"
    d = df.withColumn(b, bucket)
    w_in = Window.partitionBy(*groups, b).orderBy(*order)
    prior = w_in.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumns({f"_in_{c}": F.coalesce(F.sum(c).over(prior), F.lit(0)) for c in sums})
    d = d.withColumns({f"_inlag_{c}": F.lag(c).over(w_in) for c in lags})

    aggs = [F.sum(c).alias(f"_tot_{c}") for c in sums]
    if lags:
        last = F.max_by(F.struct(*[F.col(c).alias(c) for c in lags]), F.struct(*order))
        aggs.append(last.alias("_last"))
    per_bucket = d.groupBy(*groups, b).agg(*aggs)
    w_b = Window.partitionBy(*groups).orderBy(b)
    offsets = per_bucket.select(
        *groups, b,
        *[F.coalesce(F.sum(f"_tot_{c}").over(w_b.rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0)).alias(f"_off_{c}") for c in sums],
        *([F.lag("_last").over(w_b).alias("_prev_last")] if lags else []))

    out = d.join(offsets, [*groups, b], "left")
    out = out.withColumns({f"{c}_before": F.col(f"_off_{c}") + F.col(f"_in_{c}") for c in sums})
    out = out.withColumns({f"{c}_prev": F.coalesce(F.col(f"_inlag_{c}"), F.col(f"_prev_last.{c}"))
                           for c in lags})
    drop = [b, *[f"_in_{c}" for c in sums], *[f"_off_{c}" for c in sums],
            *[f"_inlag_{c}" for c in lags]] + (["_prev_last"] if lags else [])
    return out.drop(*drop)
