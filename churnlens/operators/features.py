"""Account-grain feature blocks and the point-in-time feature table.

Each block aggregates the facts an account had at or before its anchor:

* subscriptions started by the anchor (counts, revenue, seats, flag rates,
  and the latest subscription's plan and billing frequency, in one aggregate);
* usage in trailing windows of 30, 60 and 90 days, all three computed from one
  pass over the widest window;
* support tickets submitted by the anchor.

A block has no row for an account without qualifying facts, so after the left
joins of :func:`assemble_blocks` every measure of that block is null, counts
included. A measure whose source column is absent from the input is left out
(see :data:`USAGE_MEASURES`, :data:`SUPPORT_MEASURES`), and counts fall back to
the time column when the id column is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import flag_int, nan_to_null
from churnlens.operators.timeline import (KEY, _latest_subscription_struct, _started_by_anchor,
                                          account_timeline, anchors_at, join_anchors,
                                          known_account_anchors, subscription_bridge, tenure_column, window_start)
from churnlens.session import store_table
from churnlens.sources.tables import Tables

WINDOWS = (30, 60, 90)

SUBSCRIPTION_COLUMNS = ("subs_count", "mrr_mean", "mrr_max", "arr_mean", "seats_mean",
                        "upgrades", "downgrades", "auto_renew_rate", "trial_rate")
LATEST_COLUMNS = ("latest_plan_tier", "latest_billing_frequency")
USAGE_MEASURES = ("usage_events", "usage_count_sum", "usage_duration_sum", "errors_sum",
                  "distinct_features", "beta_share")
SUPPORT_COLUMNS = ("tickets", "urgent_rate", "high_rate", "res_time_mean", "res_time_max",
                   "first_resp_mean", "satisfaction_mean", "satisfaction_missing",
                   "escalation_rate")
PASS_THROUGH = ("account_id", "account_name", "industry", "country", "signup_date",
                "referral_source", "plan_tier", "seats", "is_trial")
TIMELINE_COLUMNS = ("churn_flag", "churn_label", "ref_date", "tenure_days")


def usage_columns(windows=WINDOWS, measures=USAGE_MEASURES) -> list[str]:
    return [f"{m}_{n}d" for n in windows for m in measures]


FEATURE_COLUMNS = (list(PASS_THROUGH) + list(TIMELINE_COLUMNS) + list(SUBSCRIPTION_COLUMNS)
                   + list(LATEST_COLUMNS) + usage_columns() + list(SUPPORT_COLUMNS))


def _has(df: DataFrame, *names: str) -> bool:
    return all(n in df.columns for n in names)


def _num(name: str) -> Column:
    return nan_to_null(F.col(name).cast("double"))


# --------------------------------------------------------------------------- subscriptions

def _subscription_aggregates(subs: DataFrame) -> list[Column]:
    aggs = [F.count("subscription_id").alias("subs_count")]  # the key is unique and non-null
    if _has(subs, "mrr_amount"):
        aggs += [F.avg(_num("mrr_amount")).alias("mrr_mean"),
                 F.max(_num("mrr_amount")).alias("mrr_max")]
    if _has(subs, "arr_amount"):
        aggs.append(F.avg(_num("arr_amount")).alias("arr_mean"))
    if _has(subs, "seats"):
        aggs.append(F.avg(F.col("seats").cast("double")).alias("seats_mean"))
    if _has(subs, "upgrade_flag"):
        aggs.append(F.sum(flag_int("upgrade_flag")).cast("long").alias("upgrades"))
    if _has(subs, "downgrade_flag"):
        aggs.append(F.sum(flag_int("downgrade_flag")).cast("long").alias("downgrades"))
    if _has(subs, "auto_renew_flag"):
        aggs.append(F.avg(flag_int("auto_renew_flag")).alias("auto_renew_rate"))
    if _has(subs, "is_trial"):
        aggs.append(F.avg(flag_int("is_trial")).alias("trial_rate"))
    return aggs


def subscription_features(subscriptions: DataFrame, anchors: DataFrame,
                          with_latest: bool = False, by: Sequence[str] = (KEY,)) -> DataFrame:
    """Measures over the subscriptions each account started by its anchor.

    With ``with_latest`` the latest subscription's plan and billing frequency
    are computed in the same aggregation (one shuffle for both blocks)."""
    subs = _started_by_anchor(subscriptions, anchors)
    aggs = _subscription_aggregates(subs)
    if with_latest:
        aggs.append(_latest_subscription_struct(subs).alias("_latest"))
    out = subs.groupBy(*by).agg(*aggs)
    if with_latest:
        out = (out.withColumn("latest_plan_tier", F.col("_latest.plan_tier"))
               .withColumn("latest_billing_frequency", F.col("_latest.billing_frequency"))
               .drop("_latest"))
    return out


# --------------------------------------------------------------------------- usage windows

def _windowed_usage(tables: Tables, anchors: DataFrame, widest: int) -> DataFrame:
    """Usage rows of known accounts inside the widest window, with their anchor.

    The bridge and the anchors are joined first (both account-sized), so the
    large usage table meets a single (subscription_id -> account, anchor)
    table once."""
    sub_anchor = subscription_bridge(tables.subscriptions).join(known_account_anchors(anchors), KEY)
    return (tables.usage.where(F.col("subscription_id").isNotNull() & F.col("usage_date").isNotNull())
            .join(sub_anchor, "subscription_id")
            .where(F.col("usage_date").between(window_start("ref_date", widest), F.col("ref_date"))))


def usage_window_features(tables: Tables, anchors: DataFrame, windows=WINDOWS,
                          by: Sequence[str] = (KEY,)) -> DataFrame:
    """Six usage measures per account for each trailing window (closed at both ends).

    Two-level aggregation: first by (account, feature_name), which spreads a
    hot account over its features and lets distinct features be counted
    exactly as "features with at least one window row"; then by account.
    Measures whose source column is absent are left out; without ``usage_id``
    the event count counts window rows."""
    windows = sorted(windows)
    usage = _windowed_usage(tables, anchors, windows[-1])
    has_feature = _has(usage, "feature_name")
    grain = [*by, "feature_name"] if has_feature else by
    sums = [(m, c) for m, c in (("usage_count_sum", "usage_count"),
                                ("usage_duration_sum", "usage_duration_secs"),
                                ("errors_sum", "error_count")) if _has(usage, c)]
    has_beta = _has(usage, "is_beta_feature")
    event = F.col("usage_id").isNotNull() if _has(usage, "usage_id") else F.col("usage_date").isNotNull()

    first = []
    for n in windows:
        inside = F.col("usage_date") >= window_start("ref_date", n)
        first.append(F.count_if(inside).alias(f"_rows_{n}"))
        first.append(F.count_if(inside & event).alias(f"_events_{n}"))
        for m, c in sums:
            first.append(F.sum(F.when(inside, F.col(c).cast("long"))).alias(f"_{m}_{n}"))
        if has_beta:
            first.append(F.count_if(inside & F.coalesce(F.col("is_beta_feature"), F.lit(False)))
                         .alias(f"_beta_{n}"))
    per_feature = usage.groupBy(*grain).agg(*first)

    second = []
    for n in windows:
        second.append(F.sum(f"_rows_{n}").alias(f"_rows_{n}"))
        second.append(F.sum(f"_events_{n}").alias(f"_events_{n}"))
        for m, _ in sums:
            second.append(F.sum(f"_{m}_{n}").alias(f"_{m}_{n}"))
        if has_feature:
            second.append(F.count_if(F.col("feature_name").isNotNull() & (F.col(f"_rows_{n}") > 0))
                          .alias(f"_distinct_{n}"))
        if has_beta:
            second.append(F.sum(f"_beta_{n}").alias(f"_beta_{n}"))
    per_account = per_feature.groupBy(*by).agg(*second)

    cols = [F.col(c) for c in by]
    for n in windows:
        rows = F.col(f"_rows_{n}")
        some = rows > 0

        def present(c: Column) -> Column:
            return F.when(some, c)

        cols.append(present(F.col(f"_events_{n}").cast("long")).alias(f"usage_events_{n}d"))
        for m, _ in sums:
            cols.append(present(F.coalesce(F.col(f"_{m}_{n}"), F.lit(0)).cast("long"))
                        .alias(f"{m}_{n}d"))
        if has_feature:
            cols.append(present(F.col(f"_distinct_{n}").cast("long")).alias(f"distinct_features_{n}d"))
        if has_beta:
            cols.append(present(F.col(f"_beta_{n}") / rows).alias(f"beta_share_{n}d"))
    return per_account.select(*cols)


# --------------------------------------------------------------------------- support

def support_features(tickets: DataFrame, anchors: DataFrame, by: Sequence[str] = (KEY,)) -> DataFrame:
    """Measures over the tickets each account submitted by its anchor (repeats
    count each time; ``closed_at`` plays no part)."""
    dated = tickets.where(F.col(KEY).isNotNull() & F.col("submitted_at").isNotNull())
    t = (join_anchors(dated, anchors, "ticket_id")
         .where(F.col("submitted_at") <= F.col("ref_date")))
    aggs = [F.count_distinct("ticket_id").alias("tickets") if _has(t, "ticket_id")
            else F.count(F.col("submitted_at")).alias("tickets")]
    if _has(t, "priority"):
        aggs += [F.avg(F.col("priority").eqNullSafe("urgent").cast("int")).alias("urgent_rate"),
                 F.avg(F.col("priority").eqNullSafe("high").cast("int")).alias("high_rate")]
    if _has(t, "resolution_time_hours"):
        aggs += [F.avg(_num("resolution_time_hours")).alias("res_time_mean"),
                 F.max(_num("resolution_time_hours")).alias("res_time_max")]
    if _has(t, "first_response_time_minutes"):
        aggs.append(F.avg(_num("first_response_time_minutes")).alias("first_resp_mean"))
    if _has(t, "satisfaction_score"):
        score = _num("satisfaction_score")
        aggs += [F.avg(score).alias("satisfaction_mean"),
                 F.avg(score.isNull().cast("int")).alias("satisfaction_missing")]
    if _has(t, "escalation_flag"):
        aggs.append(F.avg(flag_int("escalation_flag")).alias("escalation_rate"))
    return t.groupBy(*by).agg(*aggs)


# --------------------------------------------------------------------------- assembly

def assemble_blocks(base: DataFrame, *blocks: DataFrame, by: Sequence[str] = (KEY,)) -> DataFrame:
    """Left-join account-grain blocks onto ``base``; every base row stays exactly
    once because each block has at most one row per value of ``by``."""
    out = base
    for block in blocks:
        out = out.join(block, list(by), "left")
    return out


def feature_blocks(tables: Tables, anchors: DataFrame, windows=WINDOWS, by: Sequence[str] = (KEY,)):
    """The three fact blocks. Accounts with several anchors need ``by`` = account and ``ref_date``."""
    return (subscription_features(tables.subscriptions, anchors, with_latest=True, by=by),
            usage_window_features(tables, anchors, windows, by),
            support_features(tables.tickets, anchors, by))


def _order(df: DataFrame) -> DataFrame:
    ordered = [c for c in FEATURE_COLUMNS if c in df.columns]
    return df.select(*ordered, *[c for c in df.columns if c not in ordered])


def feature_table(tables: Tables, as_of=None, store_timeline: bool = True) -> DataFrame:
    """The point-in-time feature table: one row per account, 51 columns.

    The account timeline (labels and anchors) feeds the base columns and all
    three fact blocks. With ``store_timeline`` it is computed once and stored
    as a small account-grain table in the shared checkpoint folder, so the
    fact tables are not rescanned for every block that needs the anchors."""
    timeline = account_timeline(tables, as_of).select(KEY, *TIMELINE_COLUMNS)
    if store_timeline:
        timeline = store_table(timeline, "account-timeline")
    acc = tables.accounts.select(*[c for c in PASS_THROUGH if c in tables.accounts.columns])
    base = acc.join(timeline, KEY, "left")
    anchors = timeline.select(KEY, "ref_date")
    return _order(assemble_blocks(base, *feature_blocks(tables, anchors)))


def fixed_cutoff_feature_table(tables: Tables, cutoff="2025-01-01 00:00:00") -> DataFrame:
    """The feature table with one shared cut-off as every account's anchor.
    Labels still use every churn event, whatever its date."""
    timeline = account_timeline(tables, None).select(KEY, "churn_flag", "churn_label")
    acc = tables.accounts.select(*[c for c in PASS_THROUGH if c in tables.accounts.columns])
    anchors = anchors_at(tables.accounts, cutoff)
    base = (acc.join(timeline, KEY, "left").join(anchors, KEY, "left")
            .withColumn("tenure_days", tenure_column("signup_date", "ref_date")))
    return _order(assemble_blocks(base, *feature_blocks(tables, anchors)))


def feature_preview(features: DataFrame, rows: int = 50) -> DataFrame:
    """The rows with the smallest account keys (code-point order)."""
    return features.orderBy(KEY).limit(rows)


def churn_usage_slice(tables: Tables, as_of=None) -> DataFrame:
    """Per account: churn label, anchor, and 30-day usage events and count sum."""
    timeline = account_timeline(tables, as_of).select(KEY, "churn_label", "ref_date")
    usage = usage_window_features(tables, timeline.select(KEY, "ref_date"), windows=(30,))
    return (tables.accounts.select(KEY).join(timeline, KEY, "left")
            .join(usage.select(KEY, "usage_events_30d", "usage_count_sum_30d"), KEY, "left"))


def adaptive_feature_blocks(tables: Tables, as_of=None, windows=(30,)) -> DataFrame:
    """Usage-window and support blocks for inputs that may lack columns.

    Each block keeps only the measures whose source columns exist; without an
    id column the counts count qualifying rows (repeats included). One row
    per account; a block's columns are null where the account has no rows."""
    anchors = account_timeline(tables, as_of).select(KEY, "ref_date")
    usage = usage_window_features(tables, anchors, windows)
    support = support_features(tables.tickets, anchors)
    return assemble_blocks(tables.accounts.select(KEY), usage, support)


def approx_distinct_features(tables: Tables, anchors: DataFrame, windows=WINDOWS,
                             sketch_bits: int = 14) -> DataFrame:
    """Distinct feature names per account and trailing window, estimated with
    HyperLogLog sketches of ``2 ** sketch_bits`` registers (14: a relative
    standard deviation below 1%). A sketch of few names is a short list of them.

    The sketches merge map-side, so a very active account is reduced in every
    task before its partial sketches meet in one place; no per-feature
    intermediate rows are shuffled. Null exactly where the exact count is
    null: when the window holds no rows for the account."""
    windows = sorted(windows)
    usage = _windowed_usage(tables, anchors, windows[-1])
    aggs = []
    for n in windows:
        inside = F.col("usage_date") >= window_start("ref_date", n)
        aggs.append(F.count_if(inside).alias(f"_rows_{n}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(inside, F.col("feature_name")), sketch_bits))
                    .alias(f"_distinct_{n}"))
    per_account = usage.groupBy(KEY).agg(*aggs)
    return per_account.select(KEY, *[
        F.when(F.col(f"_rows_{n}") > 0, F.col(f"_distinct_{n}").cast("long"))
        .alias(f"distinct_features_{n}d") for n in windows])
