"""Low-cost approximate metrics computed from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.dates import month_start, week_start
from showtally.operators.filters import drop_null_keys, filter_valid_measure
from showtally.plans import weekly
from showtally.sinks.partitioned import PartitionedTable

# HyperLogLog with 2^14 registers: at most 8 KB, with a standard error of about 0.8%.
HLL_PRECISION = 14

# Quantile rank error is at most 1 / QUANTILE_ACCURACY of a title's session count.
QUANTILE_ACCURACY = 1000


def weekly_view_counts(sessions: DataFrame) -> DataFrame:
    """Estimate distinct sessions per week and title without shuffling the session IDs."""
    approx_distinct = F.hll_sketch_estimate(
        F.hll_sketch_agg("session_id", HLL_PRECISION)
    )
    return (
        weekly.counted_sessions(sessions)
        .groupBy(weekly.PARTITION, "content_id")
        .agg(
            F.count("*").alias("session_rows"),
            F.least(approx_distinct, F.count("*")).alias("approx_view_count"),
        )
    )


def store_daily_reach(sessions: DataFrame, summary_table: PartitionedTable) -> None:
    """Overwrite each day's partition with its total minutes and an HLL sketch of its viewers."""
    valid_sessions = drop_null_keys(sessions, ["subscriber_id", "session_start_date"])
    summary_table.overwrite_partitions(
        filter_valid_measure(valid_sessions, allow_zero=False)
        .groupBy(F.col("session_start_date").alias(summary_table.column))
        .agg(
            F.sum("duration_minutes").alias("minutes"),
            F.hll_sketch_agg("subscriber_id", HLL_PRECISION).alias("viewers"),
        )
    )


def roll_up_reach(summary_table: PartitionedTable) -> DataFrame:
    """Roll up the stored summaries into minutes and estimated viewers per day, week and month."""
    day = F.col(summary_table.column)
    period_starts = {"day": day, "week": week_start(day), "month": month_start(day)}
    return (
        summary_table.read()
        .withColumns(period_starts)
        .unpivot(["minutes", "viewers"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("minutes").alias("total_watch_time_minutes"),
            F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias(
                "approx_unique_viewers"
            ),
        )
    )


def estimate_duration_quantiles(
    sessions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles for each title."""
    valid_sessions = filter_valid_measure(
        drop_null_keys(sessions, ["content_id"]), allow_zero=False
    )
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = F.percentile_approx(
        "duration_minutes", probabilities, QUANTILE_ACCURACY
    )
    return valid_sessions.groupBy("content_id").agg(
        F.count("*").alias("session_count"),
        *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
    )


def find_heavy_hitters(
    sessions: DataFrame,
    columns: tuple[str, ...] = ("content_id", "subscriber_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find the IDs that account for at least ``min_share`` of a month's rows.

    Uses one frequent-items sketch per month and column, sized to keep the error below 10% of
    ``min_share``. The cutoff is 75% of ``min_share``, so no ID at or above ``min_share`` is missed
    and none below half of it is reported.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    monthly_top_k = (
        drop_null_keys(sessions, ["session_start_date"])
        .groupBy(month_start("session_start_date").alias("month_start_date"))
        .agg(
            F.count("*").alias("month_rows"),
            *(
                F.call_function(
                    "approx_top_k", name, F.lit(top_k), F.lit(max_items_tracked)
                ).alias(name)
                for name in columns
            ),
        )
    )
    return (
        monthly_top_k.unpivot(
            ["month_start_date", "month_rows"], list(columns), "column_name", "top"
        )
        .select("*", F.inline("top").alias("key_value", "approx_rows"))
        .where(F.col("key_value").isNotNull())
        .where(F.col("approx_rows") >= 0.75 * min_share * F.col("month_rows"))
        .select(
            "month_start_date", "column_name", "key_value", "month_rows", "approx_rows"
        )
    )
