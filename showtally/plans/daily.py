"""Daily leaderboard of the top subscribers by watch time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.operators.aggregates import watch_time_totals
from showtally.operators.filters import (
    filter_day,
    filter_period,
    filter_valid_measure,
    get_start_column,
)
from showtally.operators.joins import enrich_inner
from showtally.operators.ranking import top_n_exact
from showtally.parameters import Period, parse_date, require_positive, today
from showtally.plans.publishing import BackfillResult, Report, with_run_timestamp
from showtally.quality import checks
from showtally.quality.suite import CheckSpec
from showtally.sinks.partitioned import open_table
from showtally.sinks.upkeep import cluster_partitions
from showtally.sources.tables import ViewingTables
from showtally.workspace import materialize

PARTITION = "run_date"
TOP_N = 10
SCHEDULE_START = date(2024, 1, 1)

# Sentinel recorded as a day's ``top_n`` while a backfill is overwriting that partition.
_UNFINISHED = 0


def filter_eligible_sessions(sessions: DataFrame) -> DataFrame:
    """Return the valid sessions, with their start date as ``run_date``.

    Zero-length sessions are kept. A session that crosses midnight is attributed entirely to its
    start date.
    """
    valid_sessions = filter_valid_measure(sessions, allow_zero=True)
    return valid_sessions.where(F.col("session_start").isNotNull()).withColumn(
        PARTITION, F.col("session_start").cast("date")
    )


def candidates(profiles: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return daily totals, once per profile row. Subscribers without a profile are excluded."""
    totals = watch_time_totals(
        filter_eligible_sessions(sessions), [PARTITION, "subscriber_id"]
    )
    profile_cols = [F.col("name").alias("subscriber_name"), "subscription_plan"]
    return enrich_inner(totals, profiles, "subscriber_id", profile_cols)


def top_subscribers(
    profiles: DataFrame,
    sessions: DataFrame,
    top_n: int = TOP_N,
    share_ties: bool = True,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Return each day's leaderboard: at most ``top_n`` rows, ranked by watch time and then by id.

    Equal totals share a ``watch_time_rank``; without ``share_ties`` it equals ``row_num``.
    """
    subscriber_cols = ["subscriber_id", "subscriber_name", "subscription_plan"]
    leaderboard = top_n_exact(
        candidates(profiles, sessions),
        "total_watch_time_minutes",
        subscriber_cols,
        top_n,
        by=[PARTITION],
    )
    return with_run_timestamp(
        leaderboard,
        PARTITION,
        F.col("rank" if share_ties else "row_num").alias("watch_time_rank"),
        "row_num",
        *subscriber_cols,
        "total_watch_time_minutes",
        "session_count",
        run_ts=run_ts,
    )


def gate(top_n: Column | int = TOP_N) -> list[checks.Check]:
    """Return the quality checks: fail on an empty leaderboard and warn below ``top_n`` rows."""
    return [checks.row_count(fail_below=1, warn_below=top_n)]


REPORT = Report("board", PARTITION, gate)


def publish(
    tables: ViewingTables,
    target: str,
    run_date: date | str | None = None,
    top_n: int = TOP_N,
    min_source_rows: int = 1,
    cluster: bool = False,
    declared: Sequence[CheckSpec] = (),
) -> DataFrame:
    """Overwrite one day's leaderboard, yesterday's by default, and return the stored rows.

    The job fails without writing if the day's source data is missing or no subscriber qualifies,
    and warns if there are fewer than ``top_n`` rows. With ``cluster``, every partition of the table
    is then sorted by ``subscriber_id``. For sessions written by the session loader, only that
    day's files are read.
    """
    day = parse_date(run_date or Period.day_before(today()).start, "run_date")
    require_positive(top_n, "top_n")
    table = open_table(tables.spark, target, PARTITION)

    sessions = tables.sessions()
    sessions = filter_day(sessions, get_start_column(sessions), day)
    checks.enforce_checks(
        filter_eligible_sessions(sessions).limit(min_source_rows),
        [checks.row_count(fail_below=min_source_rows)],
        f"sessions of {day}",
    )
    leaderboard = top_subscribers(tables.profiles(), sessions, top_n)
    published = REPORT.publish(table, leaderboard, day, top_n, declared)
    if not cluster:
        return published
    cluster_partitions(table, "subscriber_id")
    return table.partitions([day])


def backfill(
    tables: ViewingTables,
    target: str,
    first_day: date | str,
    last_day: date | str,
    top_n: int = TOP_N,
    rebuild: bool = False,
) -> BackfillResult:
    """Publish the leaderboard for every day in a range, in one pass over the sessions.

    Published days are skipped unless ``rebuild`` is set, so rerunning resumes an interrupted
    backfill. Resuming raises ``ValueError`` if they were built with a different ``top_n``. A day
    without candidates fails without affecting other days, and a rebuild clears its existing rows.
    """
    period = Period.through(first_day, last_day)
    require_positive(top_n, "top_n")
    table = open_table(tables.spark, target, PARTITION)

    existing_counts = (
        _count_leaderboard_rows(filter_period(table.read(), PARTITION, period))
        if table.schema()
        else {}
    )
    top_n_by_day = (table.note("backfill") if table.schema() else None) or {}
    completed_counts = {
        day: count
        for day, count in existing_counts.items()
        if top_n_by_day.get(str(day)) != _UNFINISHED
    }
    row_counts = {} if rebuild else completed_counts
    if any(
        count > top_n or top_n_by_day.get(str(day), top_n) != top_n
        for day, count in row_counts.items()
    ):
        raise ValueError(
            f"{target} has days with a top_n other than {top_n}; rebuild them"
        )

    if missing_days := [day for day in period.days() if day not in row_counts]:
        sessions = tables.sessions()
        start_col = get_start_column(sessions)
        scan_period = Period.through(missing_days[0], missing_days[-1])
        sessions = filter_period(sessions, start_col, scan_period)
        if len(missing_days) < scan_period.day_count:
            sessions = sessions.where(F.col(start_col).cast("date").isin(missing_days))
        leaderboards = materialize(top_subscribers(tables.profiles(), sessions, top_n))
        days_to_overwrite = dict.fromkeys(existing_counts.keys() - row_counts.keys(), 0)
        if days_to_overwrite:
            table.add_note(
                "backfill",
                top_n_by_day | dict.fromkeys(map(str, days_to_overwrite), _UNFINISHED),
            )
        new_counts = _count_leaderboard_rows(leaderboards)
        REPORT.store(table, leaderboards, days_to_overwrite | new_counts)
        table.add_note(
            "backfill",
            top_n_by_day
            | dict.fromkeys(map(str, days_to_overwrite | new_counts), top_n),
        )
        row_counts |= new_counts

    failed_days = [day for day in period.days() if day not in row_counts]
    warned_days = sorted(day for day, count in row_counts.items() if count < top_n)
    return BackfillResult(
        filter_period(table.read(), PARTITION, period), failed_days, warned_days
    ).logged("daily")


def _count_leaderboard_rows(leaderboards: DataFrame) -> dict[date, int]:
    return dict(leaderboards.groupBy(PARTITION).count().collect())
