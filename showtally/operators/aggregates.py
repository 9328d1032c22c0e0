"""Aggregations for viewing metrics. Each is partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = Sequence[Column | str]


def last_activity(
    sessions: DataFrame, keys: Keys, column: str = "session_start_date"
) -> DataFrame:
    """Return the latest watch date per key as ``last_watch_date``."""
    return sessions.groupBy(*keys).agg(F.max(column).alias("last_watch_date"))


def watch_time_totals(sessions: DataFrame, keys: Keys) -> DataFrame:
    """Return the total minutes watched and the session row count per key."""
    return sessions.groupBy(*keys).agg(
        F.sum("duration_minutes").alias("total_watch_time_minutes"),
        F.count("*").alias("session_count"),
    )


def distinct_view_counts(sessions: DataFrame, keys: Keys) -> DataFrame:
    """Return the exact distinct session count per key.

    Deduplication shuffles on both key and session id, which spreads a hot key across tasks.
    """
    return sessions.groupBy(*keys).agg(
        F.count_distinct("session_id").alias("view_count")
    )


def watch_time_and_reach(sessions: DataFrame, keys: Keys) -> DataFrame:
    """Return the total minutes watched and the exact distinct viewer count per key."""
    return sessions.groupBy(*keys).agg(
        F.sum("duration_minutes").alias("total_watch_time_minutes"),
        F.count_distinct("subscriber_id").alias("unique_viewers"),
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` descending with nulls last.

    Spark applies the window group limit before the shuffle, so a hot key sends one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    ranked_df = df.withColumn("_age", F.row_number().over(window))
    return ranked_df.where(F.col("_age") == 1).drop("_age")


def min_label_per_key(dimension: DataFrame, key: str, column: str) -> DataFrame:
    """Return one lowercase label per key, resolving conflicts by taking the minimum."""
    non_null_df = dimension.where(F.col(key).isNotNull() & F.col(column).isNotNull())
    return non_null_df.groupBy(key).agg(F.min(F.lower(column)).alias(column))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
