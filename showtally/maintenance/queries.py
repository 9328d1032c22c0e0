"""Table maintenance entry points that run on a directory of input tables.

Each function builds its table in a new directory of the shared workspace, runs the maintenance
operation, and returns the result as read back from storage. The merge functions also accept an
``output_dir`` to resume from an earlier run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.maintenance import loads
from showtally.maintenance.loads import DAY_COLUMN, MONTH_COLUMN
from showtally.maintenance.merges import (
    ActivityTable,
    CurrentSessionsTable,
    iter_monthly_loads,
)
from showtally.plans import weekly
from showtally.quality.audits import reconcile_partitions
from showtally.sinks.drift import SchemaDriftPolicy
from showtally.sinks.partitioned import open_table
from showtally.sources.schemas import SESSIONS
from showtally.sources.tables import load
from showtally.workspace import unique_run_folder

DAYS_TO_RELOAD = (date(2024, 1, 15), date(2024, 2, 13))
SECOND_LOAD_DATE = date(2024, 3, 1)
RECONCILED_LOAD_DATE = date(2024, 3, 15)
FIRST_WEEK_WITH_VIEWERS = date(2024, 2, 5)


def replace_day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sessions partitioned by day, then reload two days with invalid durations filtered out."""
    sessions = loads.filter_dated_sessions(load(spark, data_dir, SESSIONS))
    table = open_table(spark, unique_run_folder(spark, "sessions_by_day"), DAY_COLUMN)
    table.overwrite_partitions(sessions)
    loads.reload_clean_days(table, sessions, DAYS_TO_RELOAD)
    return loads.summarize_partitions(table, "session_id", "distinct_sessions")


def overwrite_late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily totals per title in two batches; the second overwrites only affected partitions."""
    sessions = load(spark, data_dir, SESSIONS)
    table = open_table(
        spark, unique_run_folder(spark, "daily_title_totals"), DAY_COLUMN
    )
    loads.refresh_daily_totals(
        table, sessions.where(loads.arrived_before(SECOND_LOAD_DATE)), 1
    )
    loads.refresh_daily_totals(table, sessions, 2, since=SECOND_LOAD_DATE)
    return table.read()


def write_with_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a viewer count to a weekly table's schema without rewriting earlier partitions."""
    sessions = load(spark, data_dir, SESSIONS)
    table = open_table(
        spark, unique_run_folder(spark, "weekly_views"), weekly.PARTITION
    )
    before_cutover = F.col("session_date") < FIRST_WEEK_WITH_VIEWERS
    table.overwrite_partitions(weekly.view_counts(sessions.where(before_cutover)))
    with_viewers_df = loads.weekly_views_and_viewers(sessions.where(~before_cutover))
    table.overwrite_partitions(with_viewers_df, SchemaDriftPolicy.MERGE)
    return table.read()


def reconcile_partition_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an earlier load with the current source to find missing or incomplete partitions."""
    sessions = loads.filter_dated_sessions(load(spark, data_dir, SESSIONS))
    table = open_table(spark, unique_run_folder(spark, "sessions_by_day"), DAY_COLUMN)
    table.overwrite_partitions(
        sessions.where(loads.arrived_before(RECONCILED_LOAD_DATE))
    )
    return reconcile_partitions(sessions, table)


def cluster_sessions_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sessions partitioned by month, cluster them by title and report key range overlaps."""
    table = open_table(
        spark, unique_run_folder(spark, "sessions_by_month"), MONTH_COLUMN
    )
    table.append(loads.with_month_start(load(spark, data_dir, SESSIONS)))
    return loads.cluster_and_report(table, min_files=4)


def merge_last_watch_state(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Build the activity table by merging the sessions month by month."""
    output_dir = output_dir or unique_run_folder(spark, "subscriber_activity")
    table = ActivityTable(spark, output_dir)
    history = load(spark, data_dir, SESSIONS).select(*table.INPUT_COLUMNS)
    for month, sessions in iter_monthly_loads(history, table.finished_loads()):
        table.merge(month, sessions)
    return table.read()


def merge_session_corrections(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Build the current sessions table by upserting session records month by month."""
    output_dir = output_dir or unique_run_folder(spark, "current_sessions")
    table = CurrentSessionsTable(
        spark, f"{output_dir}/sessions", f"{output_dir}/quarantine"
    )
    for month, sessions in iter_monthly_loads(
        load(spark, data_dir, SESSIONS), table.finished_loads()
    ):
        table.merge(month, sessions)
    return table.read()
