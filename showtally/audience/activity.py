"""Subscriber activity, retention, churn and reactivation metrics.

Every function first reduces sessions to one row per subscriber and day or week. This bounds the
size of each window partition by the number of calendar days, even for very active accounts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.dates import days_in_period, days_since, week_start
from showtally.operators.filters import drop_null_keys, filter_period
from showtally.operators.joins import join_lookup, fill_missing_days
from showtally.parameters import Period
from showtally.plans.churn import INACTIVE_DAYS, filter_closed_accounts


def get_watch_days(sessions: DataFrame) -> DataFrame:
    """Return one row per subscriber and watch ``day``, with the ``next_day`` watched, if any."""
    valid_sessions = drop_null_keys(sessions, ["subscriber_id", "session_start_date"])
    watch_days = valid_sessions.select(
        "subscriber_id", F.col("session_start_date").alias("day")
    ).distinct()
    subscriber_window = Window.partitionBy("subscriber_id").orderBy("day")
    return watch_days.withColumn("next_day", F.lead("day").over(subscriber_window))


def count_rolling_viewers(
    sessions: DataFrame, period: Period, window_sizes: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct viewers over trailing windows for every day of ``period``.

    ``window_sizes`` are in days. On any date, a viewer is counted only through their most recent
    watch day. This makes the counts additive, so only a small histogram is exploded across dates.
    """
    max_window = max(window_sizes)
    lookback_period = Period(period.start - timedelta(days=max_window - 1), period.end)
    days_as_latest = F.least(days_since("day", "next_day"), F.lit(max_window))
    histogram = (
        get_watch_days(filter_period(sessions, "session_start_date", lookback_period))
        .groupBy("day", days_as_latest.alias("days"))
        .count()
    )
    exploded = histogram.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    viewer_aggs = [
        F.sum(F.when(F.col("age") < size, F.col("count"))).alias(f"viewers_{size}d")
        for size in window_sizes
    ]
    daily_counts = exploded.groupBy(F.date_add("day", "age").alias("run_date")).agg(
        *viewer_aggs
    )
    return fill_missing_days(daily_counts, period)


def build_retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each viewer's first watch week."""
    valid_sessions = drop_null_keys(sessions, ["subscriber_id", "session_start_date"])
    watch_weeks = valid_sessions.select(
        "subscriber_id", week_start("session_start_date").alias("week")
    ).distinct()
    weeks_since = (days_since("cohort_week", "week") / 7).cast("int")
    active_counts = (
        watch_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("subscriber_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_viewers"))
    )
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_viewers").over(Window.partitionBy("cohort_week"))
    return active_counts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_viewers",
        (F.col("active_viewers") / cohort_size).alias("retention"),
    )


def find_reactivations(
    sessions: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return watch days more than ``inactive_days`` days after the subscriber's previous one."""
    gaps = get_watch_days(sessions).select(
        "subscriber_id",
        F.col("next_day").alias("return_date"),
        F.col("day").alias("last_watch_date"),
        days_since("day", "next_day").alias("gap_days"),
    )
    return gaps.where(F.col("gap_days") > inactive_days)


def build_churn_history(
    profiles: DataFrame,
    sessions: DataFrame,
    period: Period,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Count closed accounts per plan and day, split by their viewing status as of that day.

    To avoid cross joining accounts with dates, each account emits a delta when it first watches,
    becomes recent or lapses. A running sum of the deltas per plan gives the daily counts.
    """
    plan_col = "subscription_plan"
    closed_accounts = filter_closed_accounts(profiles)
    account_weights = closed_accounts.groupBy("subscriber_id", plan_col).agg(
        F.count("*").alias("weight")
    )

    is_first = (
        F.lag("day").over(Window.partitionBy("subscriber_id").orderBy("day")).isNull()
    )
    watch_days = get_watch_days(
        sessions.where(F.col("session_start_date") < period.end)
    ).select(
        "subscriber_id",
        "day",
        F.least("next_day", F.date_add("day", inactive_days + 1)).alias("superseded"),
        is_first.cast("int").alias("first"),
    )
    deltas = watch_days.join(account_weights, "subscriber_id").selectExpr(
        plan_col,
        "stack(2, day, first * weight, weight, superseded, 0L, -weight) AS (day, seen, recent)",
    )
    date_spine = (
        closed_accounts.groupBy(plan_col)
        .agg(F.count("*").alias("accounts"))
        .withColumn("day", F.explode(days_in_period(period)))
    )
    daily_deltas = (
        date_spine.unionByName(
            deltas.where(F.col("day") < period.end), allowMissingColumns=True
        )
        .groupBy(plan_col, F.greatest("day", F.lit(period.start)).alias("run_date"))
        .agg(*(F.sum(name).alias(name) for name in ("accounts", "seen", "recent")))
        .fillna(0)
    )
    running_window = Window.partitionBy(plan_col).orderBy("run_date")
    seen_count = F.sum("seen").over(running_window)
    recent_count = F.sum("recent").over(running_window)
    return daily_deltas.select(
        "run_date",
        plan_col,
        (F.col("accounts") - seen_count).alias("never_watched"),
        (seen_count - recent_count).alias("lapsed"),
        recent_count.alias("recent"),
    )


def get_last_titles_before_churn(profiles: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the last title each closed account started on or before its churn date.

    This is an as-of join: churn dates are unioned with the subscriber's watch days, and a running
    maximum picks the latest session up to each churn date.
    """
    keys = ["subscriber_id", "churn_date"]
    churn_events = (
        drop_null_keys(filter_closed_accounts(profiles), keys).select(*keys).distinct()
    )
    valid_sessions = drop_null_keys(
        sessions, ["subscriber_id", "session_start", "content_id"]
    )
    # Bitwise NOT reverses the ID order, so max() breaks ties by the smallest content_id.
    sort_key = F.struct(
        "session_start", F.bitwise_not("content_id").alias("flipped_id")
    )
    latest_per_day = (
        join_lookup(
            valid_sessions,
            churn_events.select("subscriber_id").distinct(),
            "subscriber_id",
            "left_semi",
        )
        .groupBy("subscriber_id", F.to_date("session_start").alias("day"))
        .agg(F.max(sort_key).alias("last"))
    )
    timeline = latest_per_day.unionByName(
        churn_events.withColumn("day", F.col("churn_date")), allowMissingColumns=True
    )
    as_of_window = Window.partitionBy("subscriber_id").orderBy("day")
    return (
        timeline.withColumn("last", F.max("last").over(as_of_window))
        .where(F.col("churn_date").isNotNull())
        .select(
            *keys,
            F.bitwise_not("last.flipped_id").alias("content_id"),
            F.col("last.session_start").alias("last_session_start"),
            days_since(F.to_date("last.session_start"), "churn_date").alias(
                "days_before_churn"
            ),
        )
    )
