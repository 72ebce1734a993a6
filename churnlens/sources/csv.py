"""Header CSV exports: a writer that round-trips text exactly and a reader that
binds columns by header name.

Writing keeps surrounding white space, quotes fields that need it and doubles
inner quotes; reading is multi-line aware (quoted line breaks), reads every
field as text, turns missing-value tokens into null, and only then casts each
column by *name* to the requested type. A supplied schema would bind by
position, so it is never used for typing. Files of one folder must order their
columns alike; a file whose header differs raises an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as missing, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None")

_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                  "encoding": "UTF-8", "lineSep": "\n"}

_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "inferSchema": "false", "enforceSchema": "false", "mode": "FAILFAST", "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a header CSV folder (no index column), replacing what was there.
    Doubles are written in their shortest exact form, so they read back equal."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def _null_tokens(c: str, tokens: Sequence[str]):
    col = F.col(c)
    return F.when((col == "") | col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def read_csv(spark: SparkSession, path: str, types: Mapping[str, T.DataType | str] | None = None,
             columns: Sequence[str] | None = None,
             null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Read a header CSV, typing columns by header name.

    ``types`` maps column names to Spark types (others stay text); ``columns``
    gives the output order (default: the types' order, then the rest). A
    missing path raises an error rather than giving an empty result."""
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    types = dict(types or {})
    missing = [c for c in types if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    typed = {}
    for c in raw.columns:
        text = _null_tokens(c, null_tokens)
        t = types.get(c)
        if t is None or (isinstance(t, T.StringType) or t == "string"):
            typed[c] = text
        else:
            typed[c] = text.try_cast(t)
    out = raw.select(*[typed[c].alias(c) for c in raw.columns])
    order = list(columns) if columns else list(types) + [c for c in raw.columns if c not in types]
    return out.select(*order)


def read_like(spark: SparkSession, path: str, like: T.StructType) -> DataFrame:
    """Read a CSV back with the column names, order and types of ``like``."""
    return read_csv(spark, path, {f.name: f.dataType for f in like.fields},
                    [f.name for f in like.fields])
