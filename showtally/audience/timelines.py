"""Time-interval analytics on viewing sessions: sessionization and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.dates import start_of_day, minutes, slot_number
from showtally.operators.joins import join_lookup
from showtally.operators.ordered import preceding_rows_window
from showtally.operators.ranking import first_n_per_group
from showtally.operators.skew import find_hot_keys, split_on_keys
from showtally.operators.tasks import bounded_task_count
from showtally.parameters import require_positive
from showtally.workspace import materialize

SITTING_GAP_MINUTES = 30


def sessionize(
    sessions: DataFrame, gap_minutes: int = SITTING_GAP_MINUTES
) -> DataFrame:
    """Group each subscriber's sessions into sittings, split at gaps longer than ``gap_minutes``.

    Non-skewed subscribers are processed with a single window. Hot keys are first pre-aggregated
    to one interval per time slot of ``gap_minutes``, since sessions that start in the same slot
    always belong to the same sitting. Their sessions are then assigned to sittings by a join on
    the slot, which distributes the work across all tasks.
    """
    require_positive(gap_minutes, "gap_minutes")
    valid_df = sessions.select(
        "subscriber_id", "session_start", "session_end", "content_id"
    ).where(
        F.col("subscriber_id").isNotNull()
        & (F.col("session_end") >= F.col("session_start"))
    )
    hot_keys = find_hot_keys(valid_df, "subscriber_id")
    regular_df, skewed_df = split_on_keys(valid_df, "subscriber_id", hot_keys)
    # Repartition once so that deduplication, the window and the aggregation share one shuffle.
    regular_df = regular_df.repartition(bounded_task_count(sessions), "subscriber_id")
    result = _totals(_with_sitting_start(regular_df.distinct(), gap_minutes))
    if not hot_keys:
        return result

    slot_keys = ["subscriber_id", "slot"]
    skewed_df = skewed_df.withColumn(
        "slot", slot_number(F.col("session_start"), gap_minutes)
    )
    intervals = skewed_df.groupBy(*slot_keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    )
    slot_lookup = _with_sitting_start(intervals, gap_minutes).select(
        *slot_keys, "sitting_start"
    )
    return result.unionByName(
        _totals(skewed_df.distinct().join(slot_lookup, slot_keys))
    )


def _with_sitting_start(df: DataFrame, gap_minutes: int) -> DataFrame:
    order_cols = ["session_start", "session_end"]
    prev_max_end = F.max("session_end").over(
        preceding_rows_window(["subscriber_id"], order_cols)
    )
    within_gap = F.col("session_start") <= prev_max_end + minutes(gap_minutes)
    marked = df.withColumn(
        "opens_at", F.when(within_gap, None).otherwise(F.col("session_start"))
    )
    running_window = Window.partitionBy("subscriber_id").orderBy(*order_cols)
    return marked.withColumn("sitting_start", F.max("opens_at").over(running_window))


def _totals(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("subscriber_id", "sitting_start").agg(
        F.max("session_end").alias("sitting_end"),
        F.count("*").alias("session_count"),
        F.count_distinct("content_id").alias("title_count"),
    )


def compute_daily_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent sessions and when it was first reached.

    Events are first aggregated per minute to get an upper bound on each minute's concurrency, so
    individual events only need sorting within the few minutes that could contain the daily peak.
    """
    valid_df = sessions.where(F.col("session_end") > F.col("session_start")).select(
        "session_id", "subscriber_id", "session_start", "session_end"
    )
    carryover_df = materialize(_get_sessions_open_at_midnight(valid_df))
    per_minute = (
        _steps(valid_df.distinct(), carryover_df)
        .groupBy("minute")
        .agg(
            F.to_date(F.min("at")).alias("play_date"),
            F.sum("change").alias("net"),
            F.sum(F.greatest("change", F.lit(0))).alias("starts"),
        )
    )
    by_day = Window.partitionBy("play_date")
    candidate_minutes = materialize(
        per_minute.withColumn("after", F.sum("net").over(by_day.orderBy("minute")))
        .withColumns(
            {
                "before": F.col("after") - F.col("net"),
                "reached": F.max("after").over(by_day),
            }
        )
        .where(F.col("before") + F.col("starts") >= F.col("reached"))
        .select("minute", "play_date", "before")
    )

    concurrency = F.col("before") + F.sum("change").over(
        Window.partitionBy("minute").orderBy("at")
    )
    timeline = (
        join_lookup(_steps(valid_df, carryover_df), candidate_minutes, "minute")
        .distinct()
        .groupBy("at", *candidate_minutes.columns)
        .agg(F.sum("change").alias("change"))
        .select(
            "play_date",
            concurrency.alias("peak_sessions"),
            F.col("at").alias("peak_at"),
        )
    )
    peaks = first_n_per_group(
        timeline, [F.desc("peak_sessions"), "peak_at"], 1, by=["play_date"]
    )
    return peaks.where(F.col("peak_sessions") > 0).drop("row_num")


def _steps(sessions: DataFrame, carryover_df: DataFrame) -> DataFrame:
    """Return one event per ``change`` in concurrency, with its timestamp and minute slot."""
    deltas = sessions.selectExpr(
        "*", "stack(2, session_start, 1L, session_end, -1L) AS (at, change)"
    )
    events = deltas.unionByName(carryover_df, allowMissingColumns=True)
    return events.withColumn("minute", slot_number(F.col("at"), 1))


def _get_sessions_open_at_midnight(sessions: DataFrame) -> DataFrame:
    """Count the sessions still open at each midnight, so days can be processed independently."""
    start_date = F.to_date("session_start")
    end_date = F.to_date("session_end")
    return (
        sessions.where(end_date > start_date)
        .distinct()
        .groupBy(
            F.date_add(start_date, 1).alias("second_day"), end_date.alias("last_day")
        )
        .count()
        .withColumn("day", F.explode(F.sequence("second_day", "last_day")))
        .groupBy(start_of_day("day").alias("at"))
        .agg(F.sum("count").alias("change"))
    )
