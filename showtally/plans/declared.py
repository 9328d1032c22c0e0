"""Publish multiple periods of a report, gating each on caller-declared data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.filters import filter_isin, filter_period, get_start_column
from showtally.parameters import Period
from showtally.plans import churn, daily, monthly, weekly
from showtally.quality import checks
from showtally.quality.suite import CheckSpec
from showtally.sinks.partitioned import open_table
from showtally.sinks.whole import replace_table
from showtally.sources.tables import ViewingTables, validate_location
from showtally.workspace import materialize

REPORTS = {
    "churn": churn.REPORT,
    "daily": daily.REPORT,
    "weekly": weekly.REPORT,
    "monthly": monthly.REPORT,
}


def validate_and_publish(
    tables: ViewingTables,
    report_name: str,
    target: str,
    results_location: str,
    check_specs: Sequence[CheckSpec],
    date_range: Period | None = None,
) -> DataFrame:
    """Validate every non-empty period of a report and publish those with no failed checks.

    Only periods that start within ``date_range`` are built; the churn list requires a range. A
    period that fails a check keeps its existing data. One row per period and check (numbered
    from 1) is written to ``results_location`` and returned, with the ``observed`` value, the
    ``status`` and the period's ``stored_rows``.
    """
    if report_name not in REPORTS or not check_specs:
        raise ValueError(f"declare at least one check for one of {', '.join(REPORTS)}")
    validate_location(results_location)
    partition_col = REPORTS[report_name].partition
    table = open_table(tables.spark, target, partition_col)
    report_df = _build_all_periods(tables, report_name, date_range)
    quality_checks = [
        spec.check_for(report_df.schema).named(str(n))
        for n, spec in enumerate(check_specs, 1)
    ]

    report_df = materialize(
        filter_period(report_df, partition_col, date_range) if date_range else report_df
    )
    check_results = materialize(
        checks.run_checks(report_df, quality_checks, by=[partition_col])
    )
    is_failure = F.col("status") == checks.FAIL
    period_summary = check_results.groupBy(partition_col).agg(
        F.max("row_count"), F.some(is_failure)
    )
    passing_counts = {
        period: count
        for period, count, has_failure in period_summary.collect()
        if not has_failure
    }
    REPORTS[report_name].store(
        table, filter_isin(report_df, partition_col, passing_counts), passing_counts
    )

    results_df = check_results.join(
        table.read().groupBy(partition_col).count(), partition_col, "left"
    ).select(
        F.lit(report_name).alias("report"),
        F.col(partition_col).alias("period_start"),
        F.col("check_name").cast("int").alias("check_number"),
        "observed",
        "status",
        F.coalesce("count", F.lit(0)).alias("stored_rows"),
    )
    return replace_table(results_df, results_location)


def _build_all_periods(
    tables: ViewingTables, report_name: str, date_range: Period | None
) -> DataFrame:
    sessions = tables.sessions()

    def filter_through_period_end(date_col: str, period_of) -> DataFrame:
        return filter_period(
            sessions, date_col, Period(date_range.start, period_of(date_range.last).end)
        )

    if report_name == "churn":
        if not date_range:
            raise ValueError("the churn list needs a span of run dates")
        return churn.churned_subscribers(tables.profiles(), sessions, date_range.days())
    if report_name == "daily":
        sessions = (
            filter_period(sessions, get_start_column(sessions), date_range)
            if date_range
            else sessions
        )
        return daily.top_subscribers(tables.profiles(), sessions)
    if report_name == "weekly":
        sessions = (
            filter_through_period_end("session_date", Period.week_of)
            if date_range
            else sessions
        )
        return weekly.most_watched(sessions, tables.catalog())
    sessions = (
        filter_through_period_end("session_start_date", Period.month_of)
        if date_range
        else sessions
    )
    return monthly.top_premium_content(tables.profiles(), sessions, tables.catalog())
