"""Data quality audits of the viewing tables. Audits report issues but never fail a job."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.dates import month_start
from showtally.operators.aggregates import union_all
from showtally.operators.filters import (
    drop_null_keys,
    filter_period,
    is_on_plan,
    get_start_column,
)
from showtally.operators.joins import join_lookup, fill_missing_days
from showtally.parameters import Period
from showtally.plans import daily, monthly
from showtally.quality import checks
from showtally.quality.checks import FAIL, PASS, WARN
from showtally.sinks.partitioned import PartitionedTable
from showtally.sources.schemas import CATALOG, PROFILES, SESSIONS
from showtally.workspace import materialize

log = logging.getLogger(__name__)

# The expected primary key of each viewing table.
KEYS = {SESSIONS: "session_id", PROFILES: "subscriber_id", CATALOG: "content_id"}

MAX_PLAUSIBLE_MINUTES = 600


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table and log its schema."""
    for name, table in tables.items():
        log.info("%s has the schema %s", name, table.schema.simpleString())
    return union_all(
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls per column in one scan per table. Null keys fail; other nulls warn."""

    def count_nulls(name: str, table: DataFrame) -> DataFrame:
        suite = [
            checks.not_null(column, FAIL if column in KEYS.values() else WARN).named(
                column
            )
            for column in table.columns
        ]
        return checks.run_checks(table, suite).select(
            F.lit(name).alias("table_name"), "*"
        )

    reports = union_all(count_nulls(name, table) for name, table in tables.items())
    return reports.withColumnsRenamed(
        {"check_name": "column_name", "observed": "null_rows"}
    )


def audit_duration_ranges(sessions: DataFrame) -> DataFrame:
    """Count durations per day that are negative, invalid for the monthly report or implausible."""
    column = "duration_minutes"
    suite = [
        checks.in_range(column, 0).named("not_negative"),
        checks.in_range(column, 0, strict_minimum=True, null_fails=True).named(
            "positive"
        ),
        checks.in_range(column, 1, MAX_PLAUSIBLE_MINUTES).named("plausible"),
    ]
    report = checks.run_checks(sessions, suite, by=["session_start_date"])
    return report.withColumnRenamed("observed", "violations")


def find_duplicate_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str] = KEYS
) -> DataFrame:
    """Find duplicate keys, which would cause join fan-out. Null is treated as a key value.

    ``distinct_rows`` is 1 for exact duplicates and greater for conflicting rows. A pass or fail
    status is logged for each table.
    """

    def find_table_duplicates(name: str, table: DataFrame) -> DataFrame:
        distinct_rows = table.groupBy(*table.columns).agg(F.count("*").alias("_copies"))
        per_key = distinct_rows.groupBy(F.col(keys[name]).alias("key_value")).agg(
            F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )
        return per_key.where(F.col("row_count") > 1).select(
            F.lit(name).alias("table_name"), "*"
        )

    duplicates = materialize(
        union_all(find_table_duplicates(name, table) for name, table in tables.items())
    )
    counts = dict(duplicates.groupBy("table_name").count().collect())
    for name in tables:
        level, status = (
            (logging.WARNING, FAIL) if name in counts else (logging.INFO, PASS)
        )
        log.log(
            level, "%s: %s has %d repeated values", status, name, counts.get(name, 0)
        )
    return duplicates


def find_orphan_keys(
    sessions: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find session foreign keys with no dimension row; ``dimensions`` is keyed by join column.

    Sessions are aggregated to one row per key before the join. Orphan counts are logged per column.
    """

    def find_dimension_orphans(key: str, dimension: DataFrame) -> DataFrame:
        session_keys = (
            drop_null_keys(sessions, [key])
            .groupBy(key)
            .agg(
                F.count("*").alias("session_rows"),
                F.min("session_start_date").alias("first_seen"),
                F.max("session_start_date").alias("last_seen"),
            )
        )
        unmatched = session_keys.join(
            dimension.select(key).distinct(), key, "left_anti"
        )
        labelled = unmatched.select(F.lit(key).alias("column_name"), "*")
        return labelled.withColumnRenamed(key, "key_value")

    orphans = materialize(
        union_all(
            find_dimension_orphans(key, table) for key, table in dimensions.items()
        )
    )
    for column, count in orphans.groupBy("column_name").count().collect():
        log.warning(
            "sessions use %d values of %s that are not on record", count, column
        )
    return orphans


def source_volume(sessions: DataFrame, period: Period, min_rows: int = 1) -> DataFrame:
    """Check that each day in ``period`` has at least ``min_rows`` valid source rows."""
    per_day = (
        filter_period(sessions, get_start_column(sessions), period)
        .groupBy(F.col("session_start").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if(F.col("duration_minutes") >= 0).alias("valid_rows"),
        )
    )
    status = checks.row_count(fail_below=min_rows).grade(F.col("valid_rows"))
    return fill_missing_days(per_day, period).withColumn("status", status)


def leaderboard_sizes(
    profiles: DataFrame, sessions: DataFrame, period: Period, top_n: int = daily.TOP_N
) -> DataFrame:
    """Check the leaderboard row count for each day in ``period`` without computing the ranking."""
    eligible_sessions = daily.filter_eligible_sessions(
        filter_period(sessions, get_start_column(sessions), period)
    )
    profile_counts = profiles.groupBy("subscriber_id").count()
    per_day = (
        eligible_sessions.select("run_date", "subscriber_id")
        .distinct()
        .join(profile_counts, "subscriber_id")
        .groupBy("run_date")
        .agg(F.sum("count").alias("candidates"))
    )
    size = F.least("candidates", F.lit(top_n)).cast("int")
    return fill_missing_days(per_day, period).withColumns(
        {
            "leaderboard_rows": size,
            "minimum_status": checks.row_count(fail_below=1, warn_below=top_n).grade(
                size
            ),
            "exact_status": checks.row_count(exact=top_n).grade(size),
        }
    )


def reconcile_partitions(source: DataFrame, table: PartitionedTable) -> DataFrame:
    """Compare per-partition row counts in ``source`` with those read back from ``table``."""
    expected = source.groupBy(table.column).agg(F.count("*").alias("expected_rows"))
    written = table.read().groupBy(table.column).agg(F.count("*").alias("written_rows"))
    compared = expected.join(written, table.column, "left").fillna(0, "written_rows")
    counts_match = F.col("expected_rows") == F.col("written_rows")
    return compared.withColumn("status", F.when(counts_match, PASS).otherwise(FAIL))


def monthly_exclusions(
    profiles: DataFrame,
    sessions: DataFrame,
    catalog: DataFrame,
    plan: str = monthly.PLAN,
) -> DataFrame:
    """Summarize session rows by monthly report outcome: counted, or the first exclusion reason."""
    titles = catalog.groupBy("content_id").agg(
        F.count_if("is_active").alias("active_rows")
    )
    subscribers = profiles.groupBy("subscriber_id").agg(
        F.count_if(F.col("is_active") & is_on_plan(plan)).alias("cohort_rows")
    )
    # Pre-aggregate to a few rows per subscriber so that hot keys cannot skew the profile join.
    per_subscriber = (
        join_lookup(sessions, titles, "content_id", "left")
        .groupBy(
            "subscriber_id",
            month_start("session_start_date").alias("month_start_date"),
            F.coalesce(F.col("duration_minutes") > 0, F.lit(False)).alias("watched"),
            (F.col("active_rows") > 0).alias("title_active"),
        )
        .agg(F.count("*").alias("rows"), F.sum("duration_minutes").alias("minutes"))
    )
    outcome = (
        F.when(F.col("month_start_date").isNull(), "no_date")
        .when(~F.col("watched"), "bad_duration")
        .when(F.col("cohort_rows").isNull(), "unknown_subscriber")
        .when(F.col("cohort_rows") == 0, "not_premium")
        .when(F.col("title_active").isNull(), "unknown_content")
        .when(~F.col("title_active"), "inactive_content")
        .otherwise("counted")
    )
    return (
        per_subscriber.join(subscribers, "subscriber_id", "left")
        .groupBy("month_start_date", outcome.alias("outcome"))
        .agg(
            F.sum("rows").alias("session_rows"), F.sum("minutes").alias("total_minutes")
        )
    )
