"""Incremental refresh of a stored feature table.

Given the tables the stored feature table was built from and the current
tables, an account is *affected* when any row that refers to it was added,
changed or deleted: its own accounts row, its subscriptions, tickets and
churn events, and the usage of its subscriptions (under the old or the new
subscription owner). Every feature of an account depends only on those
rows, so recomputing the affected accounts from the current tables and
merging them into the stored table by ``account_id`` gives exactly the full
rebuild: changed rows are replaced, new accounts inserted, removed accounts
deleted, and all other rows are carried over as stored.

Changed rows are found with one aggregation per table over both versions
(grouping on every column, old rows counting +1 and new rows -1): exact,
null-safe and repeat-aware, and partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import features as feat
from churnlens.operators.timeline import KEY, subscription_bridge
from churnlens.sources.tables import Tables, parse_dates


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between the two versions."""
    cols = old.columns
    tagged = (old.select(*cols, F.lit(1).alias("_side"))
              .unionByName(new.select(*cols, F.lit(-1).alias("_side"))))
    return tagged.groupBy(*cols).agg(F.sum("_side").alias("_net")).where(F.col("_net") != 0).drop("_net")


def affected_accounts(old: Tables, new: Tables) -> DataFrame:
    """Distinct account keys touched by any added, changed or deleted row."""
    direct = [changed_rows(o, n).select(KEY)
              for o, n in ((old.accounts, new.accounts), (old.subscriptions, new.subscriptions),
                           (old.tickets, new.tickets), (old.churn, new.churn))]
    usage_subs = changed_rows(old.usage, new.usage).select("subscription_id").distinct()
    owners = subscription_bridge(old.subscriptions).unionByName(subscription_bridge(new.subscriptions))
    via_usage = usage_subs.join(owners, "subscription_id").select(KEY)
    out = direct[0]
    for d in direct[1:] + [via_usage]:
        out = out.unionByName(d)
    return out.where(F.col(KEY).isNotNull()).distinct()


def restrict_to(tables: Tables, accounts: DataFrame) -> Tables:
    """The rows of the given accounts (usage through their subscriptions)."""
    subs = tables.subscriptions.join(accounts, KEY, "left_semi")
    return Tables(tables.accounts.join(accounts, KEY, "left_semi"), subs,
                  tables.usage.join(subscription_bridge(subs).select("subscription_id"),
                                    "subscription_id", "left_semi"),
                  tables.tickets.join(accounts, KEY, "left_semi"),
                  tables.churn.join(accounts, KEY, "left_semi"))


def refresh_feature_table(spark: SparkSession, stored_path: str, old_raw: Tables, new_raw: Tables,
                          out_path: str, as_of=None) -> DataFrame:
    """Merge recomputed rows of the affected accounts into the stored table
    and write the result as a new version at ``out_path``; returns it.

    Both table versions are given raw (date text unparsed); ``as_of`` must be
    the one the stored table was built with."""
    affected = affected_accounts(old_raw, new_raw).cache()
    recomputed = feat.feature_table(parse_dates(restrict_to(new_raw, affected)), as_of)
    stored = spark.read.parquet(stored_path)
    kept = stored.join(affected, KEY, "left_anti")
    merged = kept.unionByName(recomputed.select(*stored.columns))
    merged.write.mode("overwrite").parquet(out_path)
    affected.unpersist()
    return spark.read.parquet(out_path)
