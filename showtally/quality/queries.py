"""Query entry points that run the audits on a directory of input tables.

``folder`` is a job's output directory and defaults to a new one in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showtally.parameters import REPORTING_HISTORY
from showtally.quality import audits
from showtally.quality.suite import run_suite
from showtally.sinks.whole import replace_table
from showtally.sources.schemas import CATALOG, PROFILES, QUALITY_CHECKS, SESSIONS
from showtally.sources.tables import ViewingTables, load, load_tables
from showtally.workspace import unique_run_folder


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each viewing table."""
    return audits.row_counts(_load_viewing_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the viewing tables."""
    return audits.null_counts(_load_viewing_tables(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range session durations per day."""
    return audits.audit_duration_ranges(load(spark, data_dir, SESSIONS))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the viewing tables, distinguishing exact duplicates from conflicts."""
    return audits.find_duplicate_keys(_load_viewing_tables(spark, data_dir))


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles and subscribers that have sessions but no catalog or profile row."""
    profiles, sessions, catalog = load_tables(
        spark, data_dir, PROFILES, SESSIONS, CATALOG
    )
    dimensions = {"content_id": catalog, "subscriber_id": profiles}
    return audits.find_orphan_keys(sessions, dimensions)


def source_volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's source rows and check that at least one is valid."""
    sessions = ViewingTables.in_folder(spark, data_dir).sessions()
    return audits.source_volume(sessions, REPORTING_HISTORY)


def leaderboard_size_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's leaderboard size against hard and soft minimums and an exact count."""
    tables = ViewingTables.in_folder(spark, data_dir)
    return audits.leaderboard_sizes(
        tables.profiles(), tables.sessions(), REPORTING_HISTORY
    )


def monthly_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the session rows that the monthly report includes and, by reason, those it excludes."""
    profiles, sessions, catalog = load_tables(
        spark, data_dir, PROFILES, SESSIONS, CATALOG
    )
    return audits.monthly_exclusions(profiles, sessions, catalog)


def run_check_suite(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Evaluate the declared checks and write the report."""
    report = run_suite(
        load(spark, data_dir, QUALITY_CHECKS), _load_viewing_tables(spark, data_dir)
    )
    folder = folder or unique_run_folder(spark, "check_report")
    return replace_table(report, folder)


def _load_viewing_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in (SESSIONS, PROFILES, CATALOG)}
