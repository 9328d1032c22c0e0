"""Entry points that run the reports on a directory of input tables.

Each function uses a fixed reporting period. Those that publish write to ``folder``, which defaults
to a new directory in the shared workspace. For other periods, call the job modules or use the CLI.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from showtally.parameters import REPORTING_HISTORY, Period
from showtally.plans import churn, daily, monthly, triggers, weekly
from showtally.plans.declared import validate_and_publish
from showtally.quality.suite import CheckSpec
from showtally.sources.schemas import JOB_RUNS
from showtally.sources.tables import ViewingTables, load
from showtally.workspace import unique_run_folder

CHURN_DAY = date(2024, 2, 29)
REPORT_DAY = date(2024, 1, 15)

MONTHLY_CHECKS = (
    CheckSpec("exact_count", expected=20),
    CheckSpec("null_check", "content_id"),
    CheckSpec("null_check", "total_watch_time_minutes"),
    CheckSpec("range_check", "total_watch_time_minutes", min_value=1),
    CheckSpec("range_check", "rank_position", min_value=1, max_value=20),
    CheckSpec("unique_check", "rank_position"),
    CheckSpec("null_check", "month_start_date"),
)
DAILY_CHECKS = (
    CheckSpec("exact_count", expected=10, severity="warn"),
    CheckSpec("unique_check", "subscriber_id"),
    CheckSpec("null_check", "subscriber_name", severity="warn"),
)


def churned_subscribers_daily(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Publish the closed accounts that last watched more than 30 days ago or never watched."""
    tables = ViewingTables.in_folder(spark, data_dir)
    folder = folder or unique_run_folder(spark, "churned_subscribers")
    return churn.publish(tables, folder, CHURN_DAY)


def top_subscribers_daily(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Publish the top 10 subscribers by watch time for one day."""
    tables = ViewingTables.in_folder(spark, data_dir)
    folder = folder or unique_run_folder(spark, "top_subscribers")
    return daily.publish(tables, folder, REPORT_DAY)


def most_watched_weekly(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Publish all titles watched in one week, ranked by distinct session count."""
    tables = ViewingTables.in_folder(spark, data_dir)
    folder = folder or unique_run_folder(spark, "most_watched")
    return weekly.publish(tables, folder, REPORT_DAY)


def top_premium_content_monthly(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Publish the top 20 active titles by premium watch time for one month."""
    tables = ViewingTables.in_folder(spark, data_dir)
    folder = folder or unique_run_folder(spark, "top_premium_content")
    return monthly.publish(tables, folder, REPORT_DAY)


def backfill_top_subscribers(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Backfill the daily leaderboard for every day since the schedule start date."""
    tables = ViewingTables.in_folder(spark, data_dir)
    folder = folder or unique_run_folder(spark, "top_subscribers")
    return daily.backfill(
        tables, folder, daily.SCHEDULE_START, REPORTING_HISTORY.last
    ).rows


def backfill_most_watched_weekly(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Backfill the title ranking for every week in the data."""
    tables = ViewingTables.in_folder(spark, data_dir)
    folder = folder or unique_run_folder(spark, "most_watched")
    return weekly.backfill(tables, folder).rows.select(
        weekly.PARTITION,
        "row_num",
        "view_count_rank",
        "content_id",
        *weekly.TITLE_DETAILS,
        "view_count",
    )


def backfill_top_premium_content(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Backfill the premium top 20 for every month that passes its quality checks."""
    tables = ViewingTables.in_folder(spark, data_dir)
    folder = folder or unique_run_folder(spark, "top_premium_content")
    published = monthly.backfill(tables, folder).rows
    return published.drop("genre", "content_type", "release_year", "run_ts")


def publish_with_declared_checks(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Publish the monthly and daily reports, skipping periods that fail a declared check."""
    tables = ViewingTables.in_folder(spark, data_dir)
    folder = folder or unique_run_folder(spark, "checked_reports")
    date_range = Period.through(daily.SCHEDULE_START, REPORTING_HISTORY.last)

    def publish(name: str, *args) -> DataFrame:
        return validate_and_publish(
            tables, name, f"{folder}/{name}", f"{folder}/{name}_log", *args
        )

    return publish("monthly", MONTHLY_CHECKS).unionByName(
        publish("daily", DAILY_CHECKS, date_range)
    )


def monthly_snapshot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, watch time, viewers and rank range for each month's premium top 20."""
    tables = ViewingTables.in_folder(spark, data_dir)
    return monthly.snapshot_stats(
        monthly.top_premium_content(
            tables.profiles(), tables.sessions(), tables.catalog()
        )
    )


def weekly_top_ranks_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week's top 10 ranks, including ties, using a parameterized SQL query."""
    tables = ViewingTables.in_folder(spark, data_dir)
    return weekly.rank_with_sql(tables, date(2024, 1, 21), top_n=10)


def resolve_run_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity flag and reporting period for each trigger."""
    resolved = triggers.resolve_periods(load(spark, data_dir, JOB_RUNS))
    return resolved.select("run_id", "valid", "period_start", "period_end")


def run_scheduled_jobs(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Run every trigger, publish the results that pass their checks and return the run log."""
    folder = folder or unique_run_folder(spark, "scheduled_jobs")
    return triggers.run_triggers(
        ViewingTables.in_folder(spark, data_dir),
        load(spark, data_dir, JOB_RUNS),
        triggers.build_target_paths(folder),
        f"{folder}/run_log",
    )
