"""Stage one as a job: read raw tables, write the cleaned layer, report parsing;
and the quarantine job that sets aside rows the feature job cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import clean
from churnlens.sources.layers import write_clean_layer
from churnlens.sources.tables import Tables


def clean_stage(raw: Tables, out_location: str) -> DataFrame:
    """Write the cleaned layer (overwriting any earlier one) and return the
    parse report of the six stage-one date columns."""
    write_clean_layer(clean.clean_tables(raw), out_location)
    return clean.parse_report(raw)


def quarantine_stage(spark: SparkSession, raw: Tables, out_location: str) -> DataFrame:
    """Write quarantined rows (with their reason) and accepted rows per fact
    table, then report the quarantined row counts by table and reason."""
    base = out_location.rstrip("/")
    for name, tagged in clean.quarantine_tagged(raw).items():
        (tagged.where(F.col("quarantine_reason").isNotNull())
         .write.mode("overwrite").parquet(f"{base}/quarantine/{name}"))
        (tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
         .write.mode("overwrite").parquet(f"{base}/accepted/{name}"))
    parts = [spark.read.parquet(f"{base}/quarantine/{name}")
             .groupBy(F.lit(name).alias("table_name"), F.col("quarantine_reason").alias("reason"))
             .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             for name in clean.QUARANTINE_RULES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
