"""Monthly report of the top titles by premium subscriber watch time."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.dates import month_start
from showtally.operators.aggregates import watch_time_and_reach
from showtally.operators.filters import (
    drop_null_keys,
    filter_flag,
    filter_isin,
    filter_period,
    filter_plan,
    filter_valid_measure,
)
from showtally.operators.joins import enrich_inner, join_lookup
from showtally.operators.ranking import top_n_exact
from showtally.parameters import Period, parse_date, require_positive, today
from showtally.plans.publishing import BackfillResult, Report, with_run_timestamp
from showtally.plans.weekly import TITLE_DETAILS
from showtally.quality import checks
from showtally.quality.suite import CheckSpec
from showtally.sinks.partitioned import FileLayout, open_table
from showtally.sources.tables import ViewingTables
from showtally.workspace import materialize

log = logging.getLogger(__name__)

PARTITION = "month_start_date"
PLAN = "premium"
TOP_N = 20


def cohort(profiles: DataFrame, plan: str = PLAN) -> DataFrame:
    """Return the active profiles subscribed to ``plan``."""
    return filter_plan(filter_flag(profiles, "is_active", True), plan)


def filter_active_titles(catalog: DataFrame) -> DataFrame:
    """Return the catalog rows flagged as active."""
    return filter_flag(catalog, "is_active", True)


def counted_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions with a positive duration and a start date, and add the partition column."""
    watched_sessions = filter_valid_measure(sessions, allow_zero=False)
    valid_sessions = drop_null_keys(watched_sessions, ["session_start_date"])
    return valid_sessions.withColumn(PARTITION, month_start("session_start_date"))


def top_premium_content(
    profiles: DataFrame,
    sessions: DataFrame,
    catalog: DataFrame,
    plan: str = PLAN,
    top_n: int = TOP_N,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Return the ``top_n`` active titles per month, ranked by the cohort's watch time.

    A session's duration counts once per matching cohort row. The match count is applied as a
    weight, so duplicate profiles cause no join fan-out and sessions from other plans are dropped
    before aggregation.
    """
    weights = (
        cohort(profiles, plan)
        .groupBy("subscriber_id")
        .agg(F.count("*").alias("weight"))
    )
    weighted = join_lookup(
        counted_sessions(sessions), weights, "subscriber_id"
    ).withColumn("duration_minutes", F.col("duration_minutes") * F.col("weight"))
    title_totals = watch_time_and_reach(weighted, [PARTITION, "content_id"])
    enriched = enrich_inner(
        title_totals, filter_active_titles(catalog), "content_id", TITLE_DETAILS
    )
    title_columns = ["content_id", *TITLE_DETAILS]
    return with_run_timestamp(
        top_n_exact(
            enriched, "total_watch_time_minutes", title_columns, top_n, by=[PARTITION]
        ),
        PARTITION,
        F.col("row_num").alias("rank_position"),
        F.col("rank").alias("watch_time_dense_rank"),
        *title_columns,
        "total_watch_time_minutes",
        "unique_viewers",
        run_ts=run_ts,
    )


def snapshot_stats(snapshots: DataFrame) -> DataFrame:
    """Compute row count, watch time, viewers and rank range per month.

    Viewers are summed across titles, so a subscriber counts once per title watched.
    """
    return snapshots.groupBy(PARTITION).agg(
        F.count("*").alias("row_count"),
        F.sum("total_watch_time_minutes").alias("total_platform_watch_time_minutes"),
        F.sum("unique_viewers").alias("total_unique_viewers"),
        F.min("watch_time_dense_rank").alias("min_dense_rank"),
        F.max("watch_time_dense_rank").alias("max_dense_rank"),
    )


def gate(top_n: Column | int = TOP_N) -> list[checks.Check]:
    """Return the data quality checks a month must pass to be published."""
    return [
        checks.row_count(exact=top_n),
        checks.not_null("content_id"),
        checks.not_null(PARTITION),
        checks.in_range(
            "total_watch_time_minutes", 0, strict_minimum=True, null_fails=True
        ),
        checks.in_range("rank_position", 1, top_n),
        checks.unique("rank_position"),
    ]


REPORT = Report(
    "top titles", PARTITION, gate, layout=FileLayout(cluster_by="content_id")
)


def publish(
    tables: ViewingTables,
    target: str,
    month: date | str | None = None,
    plan: str = PLAN,
    top_n: int = TOP_N,
    declared: Sequence[CheckSpec] = (),
) -> DataFrame:
    """Overwrite one month's partition and return the published rows.

    ``month`` is any date in the target month and defaults to the previous month. Nothing is
    written unless the data passes its quality checks and matches the table schema exactly.
    """
    period = (
        Period.month_of(parse_date(month, "month"))
        if month
        else Period.month_before(today())
    )
    require_positive(top_n, "top_n")
    table = open_table(tables.spark, target, PARTITION)

    sessions = filter_period(tables.sessions(), "session_start_date", period)
    top_titles = top_premium_content(
        tables.profiles(), sessions, tables.catalog(), plan, top_n
    )
    published = REPORT.publish(table, top_titles, period.start, top_n, declared)
    log.info("published %s", snapshot_stats(published).first().asDict())
    return published


def backfill(
    tables: ViewingTables, target: str, plan: str = PLAN, top_n: int = TOP_N
) -> BackfillResult:
    """Recompute all months in one pass and publish those that pass their quality checks.

    Failed months are listed in the result, and their existing partitions are left unchanged.
    """
    require_positive(top_n, "top_n")
    table = open_table(tables.spark, target, PARTITION)

    sessions = tables.sessions()
    top_titles = top_premium_content(
        tables.profiles(), sessions, tables.catalog(), plan, top_n
    )
    top_titles = materialize(top_titles)
    check_results = checks.run_checks(top_titles, gate(top_n), by=[PARTITION])
    month_status = check_results.groupBy(PARTITION).agg(
        F.every(F.col("status") != checks.FAIL)
    )
    passed_months = [month for month, passed in month_status.collect() if passed]
    REPORT.store(
        table,
        filter_isin(top_titles, PARTITION, passed_months),
        dict.fromkeys(passed_months, top_n),
    )

    # Months with no candidate titles are absent from the check results but still count as failed.
    all_months = {
        row[0]
        for row in counted_sessions(sessions).select(PARTITION).distinct().collect()
    }
    published = filter_isin(table.read(), PARTITION, passed_months)
    return BackfillResult(
        published, failed=sorted(all_months.difference(passed_months))
    ).logged("monthly")
