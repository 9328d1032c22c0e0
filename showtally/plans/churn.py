"""Daily churn list of closed accounts with no recent viewing activity, for win-back campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.dates import days_since
from showtally.maintenance.merges import ActivityTable
from showtally.operators.aggregates import last_activity
from showtally.operators.filters import filter_flag, filter_stale_or_never
from showtally.operators.joins import join_large_lookup
from showtally.parameters import parse_date, require_positive
from showtally.plans.publishing import Report
from showtally.quality import checks
from showtally.quality.suite import CheckSpec
from showtally.sinks.partitioned import open_table
from showtally.sources.tables import ViewingTables

PARTITION = "run_date"
INACTIVE_DAYS = 30


def filter_closed_accounts(profiles: DataFrame) -> DataFrame:
    """Return the profile rows that are flagged inactive."""
    return filter_flag(profiles, "is_active", False)


def with_last_watch(profiles: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``last_watch_date``, null if never watched. Sessions are aggregated before the join."""
    last_watch = last_activity(sessions, ["subscriber_id"])
    return join_large_lookup(profiles, last_watch, "subscriber_id", "left")


def churned_subscribers(
    profiles: DataFrame,
    sessions: DataFrame,
    run_dates: Sequence[date | str],
    days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Return, per run date, closed accounts that last watched over ``days`` days ago or never.

    The full history is used, including sessions after the run date, so one pass serves any number
    of dates. Duplicate profile rows produce duplicate output rows.
    """
    accounts = with_last_watch(filter_closed_accounts(profiles), sessions)
    exploded_dates = F.explode(
        F.lit([str(day) for day in run_dates]).cast("array<date>")
    )
    accounts_by_date = accounts.withColumn(PARTITION, exploded_dates)
    return filter_stale_or_never(
        accounts_by_date, "last_watch_date", PARTITION, days
    ).select(
        "subscriber_id",
        "subscription_plan",
        "churn_date",
        "last_watch_date",
        days_since("last_watch_date", PARTITION).alias("days_since_last_watch"),
        PARTITION,
    )


def gate(top_n: Column | int | None = None) -> list[checks.Check]:
    """Return the quality checks: an empty list only warns. With no row limit, ``top_n`` is unused."""
    return [checks.row_count(warn_below=1).named("for no churned subscribers")]


REPORT = Report("churn list", PARTITION, gate, large=True)


def publish(
    tables: ViewingTables,
    target: str,
    run_date: date | str,
    days: int = INACTIVE_DAYS,
    activity: str | None = None,
    declared: Sequence[CheckSpec] = (),
) -> DataFrame:
    """Overwrite one daily partition of the churn list and return the stored rows.

    An empty list is unusual but possible, so it is published with a warning. The partition is
    compacted and then recounted, and the job fails if any rows were lost. If ``activity`` is the
    path of an ``ActivityTable``, the job reads that instead of the full session history.
    """
    day = parse_date(run_date, "run_date")
    require_positive(days, "days")
    table = open_table(tables.spark, target, PARTITION)

    if activity:
        last_watch = ActivityTable(tables.spark, activity).read_loaded()
        sessions = last_watch.withColumnRenamed("last_watch_date", "session_start_date")
    else:
        sessions = tables.sessions()
    churned = churned_subscribers(tables.profiles(), sessions, [day], days)
    return REPORT.publish(table, churned, day, declared=declared)
