"""Run the four reports from a trigger table, including retries and manual reruns.

All triggers for a job are processed in a single scan of the sessions table.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions import dates
from showtally.operators.aggregates import latest_per_key, union_all
from showtally.operators.filters import get_start_column
from showtally.operators.joins import broadcast_if_small
from showtally.plans import churn, daily, monthly, weekly
from showtally.plans.publishing import Report, reconcile_write
from showtally.quality.checks import FAIL, WARN, Check, run_checks
from showtally.quality.suite import CheckSpec
from showtally.sinks.partitioned import PartitionedTable, open_table
from showtally.sources.tables import ViewingTables, empty_table
from showtally.workspace import materialize

SUCCEEDED = "succeeded"
WARNED = "warned"
FAILED = "failed"
REJECTED = "rejected"

_LOG_SCHEMA = """
    run_id bigint, job string, partition_date date, status string, rows_written bigint,
    triggered_at timestamp_ntz"""
_NO_ROW_LIMIT = 2**31 - 1


def resolve_periods(triggers: DataFrame) -> DataFrame:
    """Add ``run_day``, ``valid`` and the half-open reporting period to raw triggers.

    Churn and weekly runs require a date. Daily and monthly runs fall back to their trigger time.
    A bad parameter invalidates only its own run and never fails the job.
    """
    run_date_str = F.nullif(F.trim("run_date"), F.lit(""))
    run_day = F.col("run_day")
    trigger_date = F.col("triggered_at").cast("date")
    job = F.col("job")
    explicit_period = (
        F.when(job.isin("churn", "daily"), dates.single_day_period(run_day))
        .when(job == "weekly", dates.previous_iso_week(run_day))
        .when(job == "monthly", dates.previous_month(run_day))
    )
    default_period = F.when(job == "daily", dates.previous_day(trigger_date)).when(
        job == "monthly", dates.previous_month(trigger_date)
    )
    period = (
        F.when(F.col("top_n") < 1, None)
        .when(run_day.isNotNull(), explicit_period)
        .when(run_date_str.isNull(), default_period)
    )
    resolved = triggers.withColumn(
        "run_day", dates.parse_strict_date(run_date_str)
    ).withColumn("period", period)
    is_valid = F.col("period").isNotNull().alias("valid")
    return resolved.select(*triggers.columns, "run_day", is_valid, "period.*")


@dataclass(frozen=True)
class _JobRequest:
    """The periods and the largest top-N limit requested by a job's pending runs.

    Period start dates are kept as strings because a user-supplied date may be outside the range
    that can be converted between Python and the JVM.
    """

    periods: list[str]
    cap: int

    def narrow(
        self,
        sessions: DataFrame,
        date_col: Column,
        to_period_start: Callable,
        period_days: int,
    ) -> DataFrame:
        """Filter sessions to these periods. The scan can push down the range, but not the list."""
        end = F.date_add(F.lit(max(self.periods)), period_days)
        in_range = (date_col >= min(self.periods)) & (date_col < end)
        return sessions.where(in_range & to_period_start(date_col).isin(self.periods))


def _build_churn_rows(tables: ViewingTables, demand: _JobRequest) -> DataFrame:
    return churn.churned_subscribers(
        tables.profiles(), tables.sessions(), demand.periods
    )


def _build_daily_rows(tables: ViewingTables, demand: _JobRequest) -> DataFrame:
    sessions = tables.sessions()
    sessions = demand.narrow(
        sessions, F.to_date(get_start_column(sessions)), F.to_date, 1
    )
    return daily.top_subscribers(tables.profiles(), sessions, demand.cap)


def _build_weekly_rows(tables: ViewingTables, demand: _JobRequest) -> DataFrame:
    sessions = demand.narrow(
        tables.sessions(), F.col("session_date"), dates.week_start, 7
    )
    return weekly.most_watched(sessions, tables.catalog(), demand.cap)


def _build_monthly_rows(tables: ViewingTables, demand: _JobRequest) -> DataFrame:
    sessions = demand.narrow(
        tables.sessions(), F.col("session_start_date"), dates.month_start, 31
    )
    return monthly.top_premium_content(tables.profiles(), sessions, tables.catalog())


@dataclass(frozen=True)
class _JobSpec:
    """Configuration for running a report from triggers.

    A run outputs the rows of its period whose ``position`` column is at most its ``cap``. The cap
    is the run's ``top_n`` if that is set and the report has a position column, and ``default_cap``
    otherwise. ``warns`` is a SQL predicate on the trigger row that flags the run with a warning.
    """

    report: Report
    rows: Callable[[ViewingTables, _JobRequest], DataFrame]
    position: str | None = None
    default_cap: int = _NO_ROW_LIMIT
    warns: str = "false"

    def within(self, cap: Column) -> Column:
        return F.col(self.position) <= cap if self.position else cap.isNotNull()


_JOBS = {
    "churn": _JobSpec(churn.REPORT, _build_churn_rows),
    "daily": _JobSpec(daily.REPORT, _build_daily_rows, "row_num", daily.TOP_N),
    "weekly": _JobSpec(
        weekly.REPORT,
        _build_weekly_rows,
        "view_count_rank",
        warns="weekday(run_day) != 0",
    ),
    "monthly": _JobSpec(monthly.REPORT, _build_monthly_rows, default_cap=monthly.TOP_N),
}


def build_target_paths(folder: str) -> dict[str, str]:
    """Map each of the four jobs to its target table path under ``folder``."""
    return {name: f"{folder}/{name}" for name in _JOBS}


def run_triggers(
    tables: ViewingTables,
    triggers: DataFrame,
    targets: Mapping[str, str],
    run_log: str,
    declared: Mapping[str, Sequence[CheckSpec]] | None = None,
) -> DataFrame:
    """Run the triggers that are not yet in the run log and return the outcome of every trigger.

    A run must pass both its report's quality gate and the checks ``declared`` for its job.
    Rejected and failed runs write nothing. If several passing runs target the same partition, the
    most recently triggered one wins. A run is logged only after its rows are published, so
    rerunning after an interruption is idempotent. If a job raises, the other jobs are completed
    and logged before the error is re-raised.
    """
    spark = tables.spark
    extra_checks = {
        name: _build_declared_checks(tables, name, specs)
        for name, specs in (declared or {}).items()
    }
    gold_tables = {
        name: open_table(spark, targets[name], job.report.partition)
        for name, job in _JOBS.items()
    }
    log_table = open_table(spark, run_log, "logged_at_micros")
    logged_runs = (
        log_table.read() if log_table.schema() else empty_table(spark, _LOG_SCHEMA)
    )
    pending_runs = materialize(
        resolve_periods(triggers.join(logged_runs, "run_id", "left_anti"))
    )

    @inheritable_thread_target(spark)
    def run_job(name: str, demand: _JobRequest) -> DataFrame:
        job = _JOBS[name]
        job_filter = F.col("job") == name
        report_df = materialize(job.rows(tables, demand))
        gate_checks = job.report.gate(F.col("cap")) + extra_checks.get(name, [])
        outcomes = materialize(
            _evaluate_runs(job, pending_runs.where(job_filter), report_df, gate_checks)
        )
        _publish(
            job, gold_tables[name], report_df, outcomes, logged_runs.where(job_filter)
        )
        return _to_log_rows(outcomes)

    with ThreadPoolExecutor(len(_JOBS)) as pool:
        futures = [
            pool.submit(run_job, *job_args)
            for job_args in _collect_job_requests(pending_runs).items()
        ]

    rejected_runs = pending_runs.where(~F.col("valid")).withColumns(
        {"status": F.lit(REJECTED), "rows_written": F.lit(0).cast("bigint")}
    )
    job_logs = [future.result() for future in futures if not future.exception()]
    log_rows = union_all([_to_log_rows(rejected_runs), *job_logs])
    now_micros = F.lit(time.time_ns() // 1000)
    log_table.overwrite_partitions(log_rows.withColumn(log_table.column, now_micros))
    for future in futures:
        future.result()
    outcomes = log_table.read().join(triggers, "run_id", "left_semi")
    return outcomes.select("run_id", "job", "partition_date", "status", "rows_written")


def _build_declared_checks(
    tables: ViewingTables, job_name: str, specs: Sequence[CheckSpec]
) -> list[Check]:
    """Build checks, raising if a spec does not fit the job's schema (the same for any period)."""
    if job_name not in _JOBS:
        raise ValueError(f"checks are declared for the unknown job {job_name!r}")
    schema = _JOBS[job_name].rows(tables, _JobRequest(["2000-01-01"], 1)).schema
    return [spec.check_for(schema) for spec in specs]


def _collect_job_requests(pending_runs: DataFrame) -> dict[str, _JobRequest]:
    requests_df = (
        pending_runs.where("valid")
        .groupBy("job")
        .agg(
            F.collect_set(F.col("period_start").cast("string")).alias("periods"),
            F.max("top_n").alias("top_n"),
            F.some(F.col("top_n").isNull()).alias("uses_default"),
        )
    )
    return {
        row.job: _JobRequest(
            row.periods,
            max(row.top_n or 1, _JOBS[row.job].default_cap if row.uses_default else 1),
        )
        for row in requests_df.collect()
    }


def _evaluate_runs(
    job: _JobSpec, runs: DataFrame, report_df: DataFrame, gate_checks: Sequence[Check]
) -> DataFrame:
    """Run the checks once per distinct (period, cap) and join the outcome back to the runs."""
    cap = (
        F.coalesce("top_n", F.lit(job.default_cap))
        if job.position
        else F.lit(job.default_cap)
    )
    runs = runs.where("valid").withColumn("cap", cap)
    period_caps = runs.select("period_start", "cap").distinct()
    join_condition = (
        F.col(job.report.partition) == F.col("period_start")
    ) & job.within(F.col("cap"))
    requested_df = report_df.join(broadcast_if_small(period_caps), join_condition)
    check_results = run_checks(
        requested_df, gate_checks, period_caps.columns, period_caps
    )
    check_summary = check_results.groupBy(*period_caps.columns).agg(
        F.max("row_count").alias("row_count"),
        F.some(F.col("status") == FAIL).alias("fails"),
        F.some(F.col("status") == WARN).alias("warns"),
    )
    has_failure = F.col("fails")
    has_warning = F.col("warns") | F.expr(job.warns)
    return runs.join(check_summary, period_caps.columns).withColumns(
        {
            "status": F.when(has_failure, FAILED)
            .when(has_warning, WARNED)
            .otherwise(SUCCEEDED),
            "rows_written": F.when(has_failure, 0).otherwise(F.col("row_count")),
        }
    )


def _publish(
    job: _JobSpec,
    table: PartitionedTable,
    report_df: DataFrame,
    outcomes: DataFrame,
    logged_runs: DataFrame,
) -> None:
    previous_runs = logged_runs.withColumnRenamed("partition_date", "period_start")
    passing_runs = outcomes.unionByName(previous_runs, allowMissingColumns=True).where(
        F.col("status").isin(SUCCEEDED, WARNED)
    )
    # Logged runs have a null cap. If one is the latest run for a partition, skip that partition.
    latest_runs = latest_per_key(
        passing_runs, ["period_start"], ["triggered_at", "run_id"]
    )
    runs_to_publish = (
        latest_runs.where("cap IS NOT NULL")
        .select("period_start", "cap", "rows_written")
        .collect()
    )
    if not runs_to_publish:
        return
    row_counts = {run.period_start: run.rows_written for run in runs_to_publish}
    periods = F.lit([str(period) for period in row_counts]).cast("array<date>")
    cap_by_period = F.map_from_arrays(
        periods, F.lit([run.cap for run in runs_to_publish])
    )
    job.report.store(
        table,
        report_df.where(job.within(cap_by_period[F.col(table.column)])),
        row_counts,
    )
    if not job.report.large:
        reconcile_write(table, row_counts)


def _to_log_rows(outcomes: DataFrame) -> DataFrame:
    partition_date = F.col("period_start").alias("partition_date")
    return outcomes.select(
        "run_id", "job", partition_date, "status", "rows_written", "triggered_at"
    )
