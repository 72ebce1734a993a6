"""Stage one: parse date text, normalise flags, drop or set aside unusable rows,
and profile the raw inputs.

Every operator keeps rows it is not asked to remove, exact repeats included.
Reports are built from one aggregation per table and unpivoted into long
form, so their cost is one scan of the columns they profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import flag_int, parse_time, parses
from churnlens.sources.tables import DATE_COLUMNS, ID_COLUMNS, Tables, parse_columns

SUBSCRIPTION_FLAGS = ("upgrade_flag", "downgrade_flag", "churn_flag", "auto_renew_flag", "is_trial")

# Columns parsed by the cleaning stage (closed_at stays text there).
STAGE_ONE_DATES = (("accounts", "signup_date"), ("subscriptions", "start_date"),
                   ("subscriptions", "end_date"), ("feature_usage", "usage_date"),
                   ("support_tickets", "submitted_at"), ("churn_events", "churn_date"))

# Names of the cleaned tables, by raw table name.
CLEAN_NAMES = {"accounts": "accounts_clean", "subscriptions": "subscriptions_clean",
               "feature_usage": "usage_clean", "support_tickets": "support_clean",
               "churn_events": "churn_clean"}


def clean_timestamps(tickets: DataFrame) -> DataFrame:
    """Support tickets with submitted_at and closed_at parsed; every row kept."""
    return parse_columns(tickets, ("submitted_at", "closed_at"))


def normalize_flags(subscriptions: DataFrame, flags: Sequence[str] = SUBSCRIPTION_FLAGS) -> DataFrame:
    """subscription_id and the boolean flags as 0/1 integers (null is 0)."""
    return subscriptions.select("subscription_id",
                                *[flag_int(f).alias(f) for f in flags if f in subscriptions.columns])


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column; keep everything else."""
    return df.na.drop(how="any", subset=list(required))


def churn_anchor_candidates(churn: DataFrame) -> DataFrame:
    """Churn events as anchor candidates: account_id, parsed ref_date, source tag."""
    return churn.select("account_id", parse_time("churn_date").alias("ref_date"),
                        F.lit("churn_event").alias("source"))


def clean_tables(raw: Tables) -> Tables:
    """The cleaned layer: the six stage-one date columns parsed, rows and other columns unchanged."""
    frames = raw.by_name()
    out = {}
    for name, df in frames.items():
        cols = [c for t, c in STAGE_ONE_DATES if t == name]
        out[name] = parse_columns(df, cols)
    return Tables.from_names(out)


def parse_report(raw: Tables) -> DataFrame:
    """Per stage-one date column: rows, rows with text, rows whose text parses."""
    frames = raw.by_name()
    parts = []
    for name in frames:
        cols = [c for t, c in STAGE_ONE_DATES if t == name and c in frames[name].columns]
        if not cols:
            continue
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            aggs += [F.count(c).alias(f"_t_{c}"), F.count_if(parses(c)).alias(f"_p_{c}")]
        wide = frames[name].agg(*aggs)
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("_rows").alias("row_count"), F.col(f"_t_{c}").alias("text_count"),
                     F.col(f"_p_{c}").alias("parsed_count")) for c in cols]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_test(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def validation_report(raw: Tables) -> DataFrame:
    """Every raw column: rows, nulls (NaN counts as null), and for date-text
    columns the non-null text that does not parse."""
    parts = []
    for name, df in raw.by_name().items():
        dates = set(DATE_COLUMNS[name])
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs.append(F.count_if(_null_test(df, c)).alias(f"_n_{c}"))
            if c in dates:
                aggs.append(F.count_if(F.col(c).isNotNull() & ~parses(c)).alias(f"_u_{c}"))
        wide = df.agg(*aggs)
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("_rows").alias("row_count"), F.col(f"_n_{c}").alias("null_count"),
                     (F.col(f"_u_{c}") if c in dates else F.lit(None).cast("long"))
                     .alias("unparsed_count")) for c in df.columns]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_report(raw: Tables) -> DataFrame:
    """Per table and id column: rows, null ids, distinct ids, ids held by more
    than one row, and rows that exactly repeat another row (nulls equal nulls,
    NaN equals NaN, as in Spark's grouping)."""
    parts = []
    for name, df in raw.by_name().items():
        key = ID_COLUMNS[name]
        # Whole-row groups first, then per id: both counts come from one chain.
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = whole.groupBy(key).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_g"))
        parts.append(per_key.agg(
            F.sum("_n").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
            F.count(key).alias("distinct_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
            F.sum("_g").alias("_distinct_rows")).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            F.col("row_count").cast("long"), F.col("null_keys").cast("long"),
            F.col("distinct_keys").cast("long"), F.col("repeated_keys").cast("long"),
            (F.col("row_count") - F.col("_distinct_rows")).cast("long").alias("repeat_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- quarantine

QUARANTINE_RULES = {
    # table: (key column that must be present, time column that must parse)
    "subscriptions": ("account_id", "start_date"),
    "feature_usage": ("subscription_id", "usage_date"),
    "support_tickets": ("account_id", "submitted_at"),
}


def _valid_parents(raw: Tables) -> dict[str, DataFrame]:
    accounts = raw.accounts.select("account_id").distinct()
    subs = (raw.subscriptions.where(F.col("account_id").isNotNull())
            .join(accounts, "account_id", "left_semi")
            .select("subscription_id").distinct())
    return {"subscriptions": accounts, "feature_usage": subs, "support_tickets": accounts}


def _reason(key: str, time: str):
    return (F.when(F.col(key).isNull(), F.lit("null_key"))
            .when(~parses(time), F.lit("bad_time"))
            .when(F.col("_parent").isNull(), F.lit("unknown_parent")))


def quarantine_tagged(raw: Tables) -> dict[str, DataFrame]:
    """Each fact table with a ``quarantine_reason`` column (null for rows the
    feature job can attach to an account and a time). The first failing rule
    wins: null_key, then bad_time, then unknown_parent."""
    parents = _valid_parents(raw)
    frames = raw.by_name()
    out = {}
    for name, (key, time) in QUARANTINE_RULES.items():
        parent = parents[name].select(F.col(parents[name].columns[0]).alias(key),
                                      F.lit(True).alias("_parent"))
        tagged = frames[name].join(parent, key, "left")
        out[name] = (tagged.withColumn("quarantine_reason", _reason(key, time))
                     .select(*frames[name].columns, "quarantine_reason"))
    return out
