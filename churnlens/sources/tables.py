"""The five retention inputs and the score log, as Spark DataFrames.

Raw tables carry dates as text; :func:`parse_dates` turns every known date
column into ``timestamp_ntz`` with the strict rule of
:mod:`churnlens.functions.timeparse`, keeping every row.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from churnlens.functions import parse_time

RAW_NAMES = ("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events")

# Date-text columns of each raw table.
DATE_COLUMNS = {
    "accounts": ("signup_date",),
    "subscriptions": ("start_date", "end_date"),
    "feature_usage": ("usage_date",),
    "support_tickets": ("submitted_at", "closed_at"),
    "churn_events": ("churn_date",),
}

# Identifying column of each raw table.
ID_COLUMNS = {
    "accounts": "account_id",
    "subscriptions": "subscription_id",
    "feature_usage": "usage_id",
    "support_tickets": "ticket_id",
    "churn_events": "churn_event_id",
}


@dataclass(frozen=True)
class Tables:
    """The five inputs of the feature job."""

    accounts: DataFrame
    subscriptions: DataFrame
    usage: DataFrame
    tickets: DataFrame
    churn: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"accounts": self.accounts, "subscriptions": self.subscriptions,
                "feature_usage": self.usage, "support_tickets": self.tickets,
                "churn_events": self.churn}

    @staticmethod
    def from_names(frames: dict[str, DataFrame]) -> "Tables":
        return Tables(frames["accounts"], frames["subscriptions"], frames["feature_usage"],
                      frames["support_tickets"], frames["churn_events"])

    def with_(self, **changes) -> "Tables":
        return replace(self, **changes)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, root: str) -> Tables:
    """The five raw inputs, date columns still text."""
    return Tables.from_names({n: read_table(spark, root, n) for n in RAW_NAMES})


def parse_columns(df: DataFrame, columns) -> DataFrame:
    """Parse the named date columns that exist in ``df``; others are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_time(c) for c in present}) if present else df


def parse_dates(tables: Tables, include_closed: bool = True) -> Tables:
    """Parse every date column of the five inputs (``closed_at`` optional)."""
    out = {}
    for name, df in tables.by_name().items():
        cols = DATE_COLUMNS[name]
        if not include_closed:
            cols = tuple(c for c in cols if c != "closed_at")
        out[name] = parse_columns(df, cols)
    return Tables.from_names(out)


def load_parsed(spark: SparkSession, root: str) -> Tables:
    """Raw inputs from ``root`` with all date columns parsed."""
    return parse_dates(read_raw(spark, root))
