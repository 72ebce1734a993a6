"""Flag, NaN and ratio helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_int(c: Column | str) -> Column:
    """1 when the flag is true, 0 when it is false or null."""
    return F.coalesce(_as_col(c).cast("boolean"), F.lit(False)).cast("int")


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing: turn it into SQL null so aggregates skip it."""
    col = _as_col(c)
    return F.when(~F.isnan(col), col)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
