"""Entry points that run the audience queries against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showtally.audience import activity, estimates, rankings, related, timelines
from showtally.parameters import REPORTING_HISTORY
from showtally.sinks.partitioned import open_table
from showtally.sources.schemas import CATALOG, PROFILES, SESSIONS
from showtally.sources.tables import load, load_tables
from showtally.workspace import unique_run_folder


def rolling_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers per day and over the trailing 7 and 30 days."""
    return activity.count_rolling_viewers(
        load(spark, data_dir, SESSIONS), REPORTING_HISTORY
    )


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of first-time viewers."""
    return activity.build_retention_cohorts(load(spark, data_dir, SESSIONS))


def returns_after_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who reactivated after more than 30 days of inactivity."""
    return activity.find_reactivations(load(spark, data_dir, SESSIONS))


def churn_history_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed accounts per plan and day by status: never watched, lapsed or recent."""
    profiles, sessions = load_tables(spark, data_dir, PROFILES, SESSIONS)
    return activity.build_churn_history(profiles, sessions, REPORTING_HISTORY)


def last_title_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last title each churned subscriber watched on or before their churn date."""
    profiles, sessions = load_tables(spark, data_dir, PROFILES, SESSIONS)
    return activity.get_last_titles_before_churn(profiles, sessions)


def rank_all_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subscriber's dense rank and row number by total watch time."""
    return rankings.rank_subscribers(load(spark, data_dir, SESSIONS))


def longest_sessions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest sessions."""
    return rankings.get_longest_sessions(load(spark, data_dir, SESSIONS))


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by watch time per genre and month."""
    sessions, catalog = load_tables(spark, data_dir, SESSIONS, CATALOG)
    return rankings.rank_titles_by_genre(sessions, catalog)


def weekly_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's view count and rank week over week."""
    return rankings.compute_rank_changes(load(spark, data_dir, SESSIONS))


def late_session_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leaderboard entries that would change if late-arriving rows were included."""
    profiles, sessions = load_tables(spark, data_dir, PROFILES, SESSIONS)
    return rankings.find_restatements(profiles, sessions)


def watch_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate watch time and exact reach by month, plan and genre, with all subtotals."""
    profiles, sessions, catalog = load_tables(
        spark, data_dir, PROFILES, SESSIONS, CATALOG
    )
    return rankings.build_watch_time_cube(profiles, sessions, catalog)


def viewing_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each subscriber's overlapping or closely spaced sessions into sittings."""
    return timelines.sessionize(load(spark, data_dir, SESSIONS))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per day."""
    return timelines.compute_daily_peak_concurrency(load(spark, data_dir, SESSIONS))


def co_viewed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's top ten co-viewed titles by shared viewer count."""
    return related.find_co_viewed_titles(load(spark, data_dir, SESSIONS))


def watch_next_title_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles by PageRank over the graph of title-to-title transitions."""
    return related.compute_title_pagerank(load(spark, data_dir, SESSIONS))


def approx_weekly_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions per title and week."""
    return estimates.weekly_view_counts(load(spark, data_dir, SESSIONS))


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily viewer sketches and merge them into weekly and monthly reach."""
    summary_table = open_table(spark, unique_run_folder(spark, "daily_reach"), "day")
    estimates.store_daily_reach(load(spark, data_dir, SESSIONS), summary_table)
    return estimates.roll_up_reach(summary_table)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session durations for each title."""
    return estimates.estimate_duration_quantiles(load(spark, data_dir, SESSIONS))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles and subscribers that account for at least 1% of a month's sessions."""
    return estimates.find_heavy_hitters(load(spark, data_dir, SESSIONS))
