"""Intermediate report stages as standalone queries, for tracing a metric to its source rows.

Each query reads a directory of input tables, uses the reporting periods from ``plans.queries`` and
writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions import dates
from showtally.operators import aggregates, filters, joins, ranking
from showtally.parameters import Period
from showtally.plans import churn, daily, monthly, weekly
from showtally.plans.publishing import with_run_timestamp
from showtally.plans.queries import CHURN_DAY, REPORT_DAY
from showtally.quality.checks import run_checks
from showtally.sources.schemas import CATALOG, PROFILES, SESSIONS, START_DAY
from showtally.sources.tables import ViewingTables, load, load_tables

REPORT_WEEK = Period.week_before(REPORT_DAY)


def all_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sessions with the declared schema used by the reports."""
    return load(spark, data_dir, SESSIONS)


def closed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn: return the profiles flagged as inactive."""
    return churn.filter_closed_accounts(load(spark, data_dir, PROFILES))


def last_watch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn: return the last watch date for each subscriber."""
    return aggregates.last_activity(all_sessions(spark, data_dir), ["subscriber_id"])


def days_without_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn: compute each subscriber's days since last watch, as of the run date.

    The value is negative if the subscriber watched after the run date.
    """
    days_inactive = dates.days_since("last_watch_date", F.lit(CHURN_DAY))
    return last_watch_dates(spark, data_dir).withColumn(
        "days_since_last_watch", days_inactive
    )


def dormant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn: return profiles, active or not, that last watched over 30 days ago or never."""
    profiles = churn.with_last_watch(*load_tables(spark, data_dir, PROFILES, SESSIONS))
    as_of = F.lit(CHURN_DAY)
    return filters.filter_stale_or_never(
        profiles, "last_watch_date", as_of, churn.INACTIVE_DAYS
    )


def unpublished_churn_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn: return the rows that the job would publish."""
    profiles = load(spark, data_dir, PROFILES)
    return churn.churned_subscribers(
        profiles, all_sessions(spark, data_dir), [CHURN_DAY]
    )


def sessions_of_report_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily: return the sessions that started on the run date."""
    sessions = ViewingTables.in_folder(spark, data_dir).sessions()
    return filters.filter_day(
        sessions, filters.get_start_column(sessions), REPORT_DAY
    ).drop(START_DAY)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily: total watch time and sessions per day and subscriber, with or without a profile."""
    eligible_sessions = daily.filter_eligible_sessions(all_sessions(spark, data_dir))
    return aggregates.watch_time_totals(
        eligible_sessions, [daily.PARTITION, "subscriber_id"]
    )


def stamped_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily: add the run timestamp to the totals, for storing alongside a published leaderboard."""
    return with_run_timestamp(daily_totals(spark, data_dir), "*", run_ts=None)


def daily_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily: return all subscribers eligible for each day's leaderboard."""
    return daily.candidates(
        load(spark, data_dir, PROFILES), all_sessions(spark, data_dir)
    )


def arrivals_behind_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily: count late-arriving rows, dated on or before each day but ingested the next day."""
    return _count_late_arrivals(all_sessions(spark, data_dir), dates.previous_day)


def sessions_of_report_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly: return the sessions in the reporting week, by client-reported ``session_date``."""
    return filters.filter_period(
        all_sessions(spark, data_dir), "session_date", REPORT_WEEK
    )


def sessions_with_view_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly: return the sessions with a non-null ``session_id`` and ``content_id``."""
    return filters.drop_null_keys(
        all_sessions(spark, data_dir), ["session_id", "content_id"]
    )


def weekly_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly: count distinct sessions per week and title."""
    return weekly.view_counts(all_sessions(spark, data_dir))


def views_with_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly: return the reporting week's view counts with the run parameters as columns."""
    parameters = {"execution_date": REPORT_DAY, "week_end": REPORT_WEEK.end}
    counts = weekly.view_counts(sessions_of_report_week(spark, data_dir))
    return joins.attach_parameters(counts, parameters)


def weekly_views_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly: left join the view counts to the catalog.

    Duplicate catalog rows fan out the result, and unmatched titles get null details.
    """
    counts = weekly_view_counts(spark, data_dir)
    catalog = load(spark, data_dir, CATALOG)
    return joins.enrich_left(counts, catalog, "content_id", weekly.TITLE_DETAILS)


def weekly_title_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly: compute each title's dense rank per week."""
    counts = weekly_view_counts(spark, data_dir)
    return ranking.rank_dense(
        counts, "view_count", ["content_id"], by=[weekly.PARTITION]
    )


def weekly_title_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly: compute each title's row number per week, before duplicate catalog rows shift it."""
    counts = weekly_view_counts(spark, data_dir)
    return ranking.rank_position(
        counts, "view_count", ["content_id"], by=[weekly.PARTITION]
    )


def weekly_top_five_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly: return the titles in each week's top 5 dense ranks, including ties."""
    counts = weekly_view_counts(spark, data_dir)
    return ranking.top_n_with_ties(
        counts, "view_count", ["content_id"], 5, by=[weekly.PARTITION]
    )


def arrivals_behind_weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly: count late-arriving rows, dated in or before each week but ingested the next week."""
    return _count_late_arrivals(all_sessions(spark, data_dir), dates.previous_iso_week)


def premium_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly: return the profiles on the premium plan, active or not."""
    return filters.filter_plan(load(spark, data_dir, PROFILES), monthly.PLAN)


def sessions_with_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly: return the sessions with a positive duration."""
    return filters.filter_valid_measure(all_sessions(spark, data_dir), allow_zero=False)


def premium_viewer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly: total watch time and sessions per month and active premium subscriber.

    Each subscriber is counted once, even if they have duplicate profiles.
    """
    eligible_sessions = monthly.counted_sessions(all_sessions(spark, data_dir))
    totals = aggregates.watch_time_totals(
        eligible_sessions, [monthly.PARTITION, "subscriber_id"]
    )
    cohort = monthly.cohort(load(spark, data_dir, PROFILES))
    return joins.restrict_to_cohort(totals, cohort, "subscriber_id")


def monthly_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly: compute watch time and unique viewers per month and title, across all plans."""
    eligible_sessions = monthly.counted_sessions(all_sessions(spark, data_dir))
    return aggregates.watch_time_and_reach(
        eligible_sessions, [monthly.PARTITION, "content_id"]
    )


def monthly_top_titles_of_all_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly: return each month's top 20 without the cohort and catalog joins, for comparison."""
    totals = filters.drop_null_keys(
        monthly_title_reach(spark, data_dir), ["content_id"]
    )
    return ranking.top_n_exact(
        totals,
        "total_watch_time_minutes",
        ["content_id"],
        monthly.TOP_N,
        by=[monthly.PARTITION],
    )


def monthly_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly: return the results of the quality checks each month must pass to be published."""
    tables = load_tables(spark, data_dir, PROFILES, SESSIONS, CATALOG)
    return run_checks(
        monthly.top_premium_content(*tables), monthly.gate(), by=[monthly.PARTITION]
    )


def arrivals_behind_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly: count late-arriving rows, dated in or before each month but ingested the next month."""
    return _count_late_arrivals(all_sessions(spark, data_dir), dates.previous_month)


def _count_late_arrivals(
    sessions: DataFrame, previous_period_fn: Callable[[Column], Column]
) -> DataFrame:
    arrivals = sessions.withColumn(
        "period", previous_period_fn(F.to_date("ingested_at"))
    )
    return arrivals.groupBy("period.period_start", "period.period_end").agg(
        F.count("*").alias("arrived_rows"),
        F.count_if(F.col("session_start_date") < F.col("period.period_end")).alias(
            "rows_behind"
        ),
    )
