"""Account timeline: churn labels, activity maxima, anchors and tenure.

Every account gets one *anchor* (``ref_date``): its latest dated churn event,
else its last activity (latest of usage, ticket, subscription start or end,
and signup), else a fixed ``as_of`` date. Features are computed from facts
dated at or before the anchor.

Inputs are tables whose date columns are already parsed
(:func:`churnlens.sources.tables.parse_dates`). Keys are compared as exact text.

Plan shape: usage is reduced to one row per subscription *before* it meets the
subscription bridge, tickets to one row per account, churn events to one row
per account; everything then meets the accounts on ``account_id``. All
aggregations are partial (map-side) first, so one very large account or
subscription never sends its raw rows through a single shuffle partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import flag_int
from churnlens.sources.tables import Tables

KEY = "account_id"


def default_as_of() -> dt.datetime:
    """Today at midnight: the last-resort anchor when nothing else is known."""
    return dt.datetime.combine(dt.date.today(), dt.time())


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        as_of = default_as_of()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def subscription_bridge(subscriptions: DataFrame) -> DataFrame:
    """subscription_id -> account_id for subscriptions with both keys present."""
    return (subscriptions
            .where(F.col("subscription_id").isNotNull() & F.col(KEY).isNotNull())
            .select("subscription_id", KEY))


USAGE_COLUMNS = ("usage_id", "subscription_id", "account_id", "usage_date", "feature_name",
                 "usage_count", "usage_duration_secs", "error_count", "is_beta_feature",
                 "logged_at")


def usage_to_account(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every usage row with the account of its subscription, whatever the
    subscription's dates; orphans keep a null account. The subscription key is
    unique, so the left join never multiplies rows; a hot subscription is split
    by AQE's skew-join handling on the usage side."""
    joined = usage.join(subscription_bridge(subscriptions), "subscription_id", "left")
    return joined.select(*[c for c in USAGE_COLUMNS if c in joined.columns],
                         *[c for c in joined.columns if c not in USAGE_COLUMNS])


def distinct_accounts(churn: DataFrame) -> DataFrame:
    """Distinct non-null account keys that have at least one churn event."""
    return churn.where(F.col(KEY).isNotNull()).select(KEY).distinct()


def latest_churn_date(churn: DataFrame) -> DataFrame:
    """Latest dated churn event per account; accounts with only undated events are absent."""
    return (churn.where(F.col(KEY).isNotNull() & F.col("churn_date").isNotNull())
            .groupBy(KEY).agg(F.max("churn_date").alias("churn_date")))


def churn_summary(churn: DataFrame) -> DataFrame:
    """One row per account with any churn event: the latest parsed date (null
    when all are undated). Its presence is the churn marker, its date the
    anchor candidate, so both come from one aggregation."""
    return (churn.where(F.col(KEY).isNotNull())
            .groupBy(KEY).agg(F.max("churn_date").alias("churn_max")))


def churn_label(accounts: DataFrame, churn: DataFrame, *carried: str) -> DataFrame:
    """churn_flag as 0/1, and churn_label = 1 when any churn event exists, else the flag.

    Columns of ``accounts`` named by ``carried`` are kept."""
    marker = distinct_accounts(churn).withColumn("_event", F.lit(1))
    return (accounts.select(KEY, "churn_flag" if "churn_flag" in accounts.columns
                            else F.lit(None).cast("boolean").alias("churn_flag"), *carried)
            .join(marker, KEY, "left")
            .select(KEY, flag_int("churn_flag").alias("churn_flag"),
                    F.coalesce(F.col("_event"), flag_int("churn_flag")).alias("churn_label"), *carried))


def activity_maxima(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame,
                    tickets: DataFrame) -> DataFrame:
    """Per account: latest usage, ticket, subscription end and subscription start."""
    usage_by_sub = (usage.where(F.col("subscription_id").isNotNull() & F.col("usage_date").isNotNull())
                    .groupBy("subscription_id").agg(F.max("usage_date").alias("usage_max")))
    subs = (subscriptions.where(F.col(KEY).isNotNull())
            .select("subscription_id", KEY,
                    (F.col("end_date") if "end_date" in subscriptions.columns
                     else F.lit(None).cast("timestamp_ntz")).alias("subs_end_max"),
                    F.col("start_date").alias("subs_start_max")))
    per_sub = (subs.join(usage_by_sub, "subscription_id", "left")
               .select(KEY, "usage_max", F.lit(None).cast("timestamp_ntz").alias("support_max"),
                       "subs_end_max", "subs_start_max"))
    per_ticket = (tickets.where(F.col(KEY).isNotNull() & F.col("submitted_at").isNotNull())
                  .select(KEY, F.lit(None).cast("timestamp_ntz").alias("usage_max"),
                          F.col("submitted_at").alias("support_max"),
                          F.lit(None).cast("timestamp_ntz").alias("subs_end_max"),
                          F.lit(None).cast("timestamp_ntz").alias("subs_start_max")))
    maxima = (per_sub.unionByName(per_ticket).groupBy(KEY)
              .agg(*[F.max(c).alias(c) for c in
                     ("usage_max", "support_max", "subs_end_max", "subs_start_max")]))
    return accounts.select(KEY).join(maxima, KEY, "left")


def last_activity_column(*cols: str) -> Column:
    """Latest non-null value of the given columns (nulls skipped)."""
    return F.greatest(*[F.col(c) for c in cols])


ACTIVITY_COLUMNS = ("usage_max", "support_max", "subs_end_max", "subs_start_max")


def account_timeline(tables: Tables, as_of=None) -> DataFrame:
    """One row per account: signup_date, churn_flag, churn_label, the four
    activity maxima, last_activity, churn_max, ref_date and tenure_days."""
    acc = tables.accounts
    flag = acc["churn_flag"] if "churn_flag" in acc.columns else F.lit(None).cast("boolean")
    base = acc.select(KEY, F.col("signup_date"), flag_int(flag).alias("churn_flag"))
    maxima = activity_maxima(acc, tables.subscriptions, tables.usage, tables.tickets)
    events = churn_summary(tables.churn).withColumn("_event", F.lit(1))
    out = (base.join(maxima, KEY, "left").join(events, KEY, "left")
           .withColumn("churn_label", F.coalesce(F.col("_event"), F.col("churn_flag")))
           .withColumn("last_activity", last_activity_column(*ACTIVITY_COLUMNS, "signup_date"))
           .withColumn("ref_date", F.coalesce(F.col("churn_max"), F.col("last_activity"),
                                              as_of_literal(as_of)))
           .withColumn("tenure_days", tenure_column("signup_date", "ref_date"))
           .drop("_event"))
    return out


def tenure_column(signup: str, anchor: str) -> Column:
    """Whole 24-hour days from signup to anchor, floored at 0; null without a signup."""
    days = F.extract(F.lit("DAY"), F.col(anchor) - F.col(signup)).cast("long")
    return F.when(days < 0, F.lit(0).cast("long")).otherwise(days)


def reference_dates(tables: Tables, as_of=None) -> DataFrame:
    return account_timeline(tables, as_of).select(KEY, "ref_date")


def anchors_at(accounts: DataFrame, cutoff) -> DataFrame:
    """A fixed cut-off anchor shared by every account."""
    return accounts.select(KEY, as_of_literal(cutoff).alias("ref_date"))


def last_activity(tables: Tables) -> DataFrame:
    acc = tables.accounts
    maxima = activity_maxima(acc, tables.subscriptions, tables.usage, tables.tickets)
    return (acc.select(KEY, "signup_date").join(maxima, KEY, "left")
            .select(KEY, last_activity_column(*ACTIVITY_COLUMNS, "signup_date")
                    .alias("last_activity")))


def tenure_days(tables: Tables, as_of=None) -> DataFrame:
    return account_timeline(tables, as_of).select(KEY, "signup_date", "ref_date", "tenure_days")


def known_account_anchors(anchors: DataFrame) -> DataFrame:
    """Anchor rows with a key (the accounts table never has null keys).

    Joins shuffle them. They are many more in memory than their stored size
    tells, with several anchors for an account and a copy for each part of its
    facts, and a broadcast would hold them all in the driver."""
    return anchors.where(F.col(KEY).isNotNull()).select(KEY, "ref_date").hint("merge")


#: Parts into which each account's facts are dealt before they meet its anchor.
FACT_PARTS = 16


def join_anchors(facts: DataFrame, anchors: DataFrame, fact_id: str) -> DataFrame:
    """Facts of known accounts with their account's ``ref_date``.

    An account's facts are dealt over ``FACT_PARTS`` join keys by a hash of
    ``fact_id`` (a column that differs between facts; without it, of all
    columns), so one very active account does not fill one task, and a later
    aggregation by account starts with partial results."""
    by = [fact_id] if fact_id in facts.columns else facts.columns
    part = F.pmod(F.xxhash64(*by), F.lit(FACT_PARTS)).cast("int")
    every_part = known_account_anchors(anchors).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(FACT_PARTS - 1))))
    return facts.withColumn("_part", part).join(every_part, [KEY, "_part"]).drop("_part")


def point_in_time_history(tables: Tables, anchors: DataFrame) -> DataFrame:
    """As-of cut-off of subscriptions (by start), usage (by date, via its
    subscription's account) and tickets (by submission) at each account's anchor."""
    subs = (tables.subscriptions.where(F.col(KEY).isNotNull())
            .select(F.lit("subscriptions").alias("fact_table"),
                    F.col("subscription_id").alias("fact_id"), KEY,
                    F.col("start_date").alias("fact_time")))
    tick = (tables.tickets.where(F.col(KEY).isNotNull())
            .select(F.lit("support_tickets").alias("fact_table"),
                    F.col("ticket_id").alias("fact_id"), KEY,
                    F.col("submitted_at").alias("fact_time")))
    # usage meets one table of subscription, account and anchor, and is shuffled once
    sub_anchor = subscription_bridge(tables.subscriptions).join(known_account_anchors(anchors), KEY)
    usage = (tables.usage.join(sub_anchor, "subscription_id")
             .select(F.lit("feature_usage").alias("fact_table"),
                     F.col("usage_id").alias("fact_id"), KEY,
                     F.col("usage_date").alias("fact_time"), "ref_date"))
    return (join_anchors(subs.unionByName(tick), anchors, "fact_id").unionByName(usage)
            .where(F.col("fact_time") <= F.col("ref_date"))
            .select("fact_table", "fact_id", KEY, "fact_time", "ref_date"))


def window_start(anchor: str, days: int) -> Column:
    return F.col(anchor) - F.make_dt_interval(days=F.lit(days))


def trailing_window_rows(tables: Tables, anchors: DataFrame, days: int = 30) -> DataFrame:
    """Usage rows in the closed window [ref_date - days, ref_date] of their account."""
    sub_anchor = (subscription_bridge(tables.subscriptions)
                  .join(known_account_anchors(anchors), KEY))
    return (tables.usage.where(F.col("usage_date").isNotNull())
            .join(sub_anchor, "subscription_id")
            .where(F.col("usage_date").between(window_start("ref_date", days), F.col("ref_date")))
            .select(KEY, "usage_id", "subscription_id", "usage_date", "ref_date", "usage_count"))


def latest_subscription(tables: Tables, anchors: DataFrame) -> DataFrame:
    """Plan tier and billing frequency of the last subscription started by the
    anchor (latest start, then greatest subscription_id), all from one row."""
    subs = _started_by_anchor(tables.subscriptions, anchors)
    return (subs.groupBy(KEY).agg(_latest_subscription_struct(subs).alias("_l"))
            .select(KEY, "_l.subscription_id", F.col("_l.plan_tier").alias("latest_plan_tier"),
                    F.col("_l.billing_frequency").alias("latest_billing_frequency")))


def _optional(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype).alias(name)


def _latest_subscription_struct(subs: DataFrame) -> Column:
    value = F.struct(F.col("subscription_id"), _optional(subs, "plan_tier", "string"),
                     _optional(subs, "billing_frequency", "string"))
    order = F.struct(F.col("start_date"), F.col("subscription_id"))
    return F.max_by(value, order)


def _started_by_anchor(subscriptions: DataFrame, anchors: DataFrame) -> DataFrame:
    dated = subscriptions.where(F.col(KEY).isNotNull() & F.col("start_date").isNotNull())
    return (join_anchors(dated, anchors, "subscription_id")
            .where(F.col("start_date") <= F.col("ref_date")))
