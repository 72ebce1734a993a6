"""Choosing the input layer: the first non-empty cleaned layer, else raw.

A cleaned layer holds the five tables under their cleaned names; the raw
location holds them under their table names. All five always come from one
layer: a table missing from the chosen layer is an error, never filled in
from another layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.clean import CLEAN_NAMES
from churnlens.sources import fs
from churnlens.sources.tables import RAW_NAMES, Tables, parse_dates


@dataclass(frozen=True)
class Loaded:
    layer: str
    tables: Tables


def _read(spark: SparkSession, path: str) -> DataFrame:
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"table missing from the chosen layer: {path}")
    return spark.read.parquet(path)


def choose_layer(spark: SparkSession, cleaned: Sequence[str], raw: str) -> tuple[str, str]:
    """(layer name, location): 'cleaned_1', 'cleaned_2', ... or 'raw'."""
    for i, loc in enumerate(cleaned, start=1):
        if loc and fs.holds_files(spark, loc):
            return f"cleaned_{i}", loc
    return "raw", raw


def load_tables(spark: SparkSession, cleaned: Sequence[str], raw: str) -> Loaded:
    """Load all five inputs from one layer and parse every date column."""
    layer, loc = choose_layer(spark, cleaned, raw)
    base = loc.rstrip("/")
    if layer == "raw":
        frames = {n: _read(spark, f"{base}/{n}.parquet") for n in RAW_NAMES}
    else:
        frames = {n: _read(spark, f"{base}/{CLEAN_NAMES[n]}") for n in RAW_NAMES}
    return Loaded(layer, parse_dates(Tables.from_names(frames)))


def load_report(loaded: Loaded) -> DataFrame:
    """One row per table: its layer and loaded row count (one aggregation each)."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.lit(loaded.layer).alias("layer"), "row_count")
             for name, df in loaded.tables.by_name().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_clean_layer(tables: Tables, location: str) -> None:
    """Write the five cleaned tables (Parquet), replacing any earlier layer."""
    base = location.rstrip("/")
    for name, df in tables.by_name().items():
        df.write.mode("overwrite").parquet(f"{base}/{CLEAN_NAMES[name]}")
