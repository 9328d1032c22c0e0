"""Load sessions and session aggregates into partitioned tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.dates import start_of_day, month_start
from showtally.operators.filters import (
    drop_null_keys,
    filter_day,
    filter_isin,
    filter_valid_measure,
)
from showtally.operators.skew import split_on_keys
from showtally.plans import monthly, weekly
from showtally.sinks.partitioned import PartitionedTable, open_table
from showtally.sinks.upkeep import (
    cluster_partitions,
    compact_partitions,
    count_key_overlaps,
    get_partition_sizes,
)
from showtally.sources.schemas import START_DAY
from showtally.workspace import materialize

DAY_COLUMN = "session_start_date"
MONTH_COLUMN = "month_start_date"


def filter_dated_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions with a null start date, since they cannot be assigned to a partition."""
    return drop_null_keys(sessions, [DAY_COLUMN])


def with_month_start(sessions: DataFrame) -> DataFrame:
    """Drop sessions with a null start date and add a column with the first day of the month."""
    return filter_dated_sessions(sessions).withColumn(
        MONTH_COLUMN, month_start(DAY_COLUMN)
    )


def arrived_before(day: date) -> Column:
    """Return a predicate that matches sessions ingested before the start of ``day``."""
    return F.col("ingested_at") < start_of_day(F.lit(day))


def store_sessions(
    sessions: DataFrame, path: str, since: date | None = None
) -> PartitionedTable:
    """Write sessions partitioned by the date of ``session_start``, so daily jobs can prune reads.

    The date is derived here because the source date columns may be null or wrong. If ``since`` is
    given, only partitions with rows ingested on or after that date are overwritten.
    """
    table = open_table(sessions.sparkSession, path, START_DAY)
    df = sessions.withColumn(START_DAY, F.to_date("session_start"))
    if since is not None:
        affected_days = df.where(~arrived_before(since)).select(
            F.col(START_DAY).cast("string")
        )
        _, df = split_on_keys(
            df, START_DAY, [day for (day,) in affected_days.distinct().collect()]
        )
    table.overwrite_partitions(df)
    return table


def reload_clean_days(
    table: PartitionedTable, sessions: DataFrame, days: Iterable[date]
) -> None:
    """Replace each day's partition with its valid-duration sessions, even if there are none."""
    for day in days:
        valid_df = filter_valid_measure(
            filter_day(sessions, DAY_COLUMN, day), allow_zero=True
        )
        table.replace_partition(valid_df, day)


def refresh_daily_totals(
    table: PartitionedTable,
    sessions: DataFrame,
    load_number: int,
    since: date | None = None,
) -> None:
    """Recompute per-title totals for the days with rows ingested on or after ``since``.

    Late-arriving rows can belong to any day, and whole partitions are rebuilt to keep the load
    idempotent. Without ``since``, all days are rebuilt. The collected list is bounded by the number
    of calendar days and enables partition pruning on a source partitioned by day.
    """
    valid_df = filter_valid_measure(
        drop_null_keys(sessions, [DAY_COLUMN, "content_id"]), allow_zero=True
    )
    if since is not None:
        affected_days = (
            valid_df.where(~arrived_before(since))
            .select(DAY_COLUMN)
            .distinct()
            .collect()
        )
        valid_df = filter_isin(
            valid_df, DAY_COLUMN, (row[DAY_COLUMN] for row in affected_days)
        )
    totals = valid_df.groupBy(DAY_COLUMN, "content_id").agg(
        F.count("*").alias("session_count"),
        F.sum("duration_minutes").alias("total_minutes"),
        F.lit(load_number).alias("load_number"),
    )
    table.overwrite_partitions(totals)


def weekly_views_and_viewers(sessions: DataFrame) -> DataFrame:
    """Count distinct sessions and distinct viewers per week and title."""
    return (
        weekly.counted_sessions(sessions)
        .groupBy(weekly.PARTITION, "content_id")
        .agg(
            F.count_distinct("session_id").alias("view_count"),
            F.count_distinct("subscriber_id").alias("unique_viewers"),
        )
    )


def monthly_title_minutes(sessions: DataFrame) -> DataFrame:
    """Sum the minutes watched per month and title."""
    return (
        monthly.counted_sessions(drop_null_keys(sessions, ["content_id"]))
        .groupBy(MONTH_COLUMN, "content_id")
        .agg(F.sum("duration_minutes").alias("total_minutes"))
    )


def compact_and_report(
    table: PartitionedTable, partitions: Sequence[date]
) -> DataFrame:
    """Compact the given partitions, then report statistics and file counts for all partitions."""

    def get_file_counts(alias: str) -> DataFrame:
        return get_partition_sizes(table).select(
            table.column, F.col("files").alias(alias)
        )

    table.recover()
    files_before = materialize(get_file_counts("files_before"))
    compact_partitions(table, partitions)
    summary = summarize_partitions(table, "session_id", "distinct_sessions")
    return summary.join(files_before, table.column).join(
        get_file_counts("files_after"), table.column
    )


def cluster_and_report(table: PartitionedTable, min_files: int) -> DataFrame:
    """Cluster a session table by title and report per-partition statistics and key range overlaps."""
    cluster_partitions(table, "content_id", min_files=min_files)
    summary = summarize_partitions(table, "content_id", "distinct_titles")
    return summary.join(count_key_overlaps(table, "content_id"), table.column)


def summarize_partitions(
    table: PartitionedTable, distinct_column: str, alias: str
) -> DataFrame:
    """Return each partition's row count, distinct count of ``distinct_column`` and total minutes."""
    return (
        table.read()
        .groupBy(table.column)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(distinct_column).alias(alias),
            F.sum("duration_minutes").alias("total_minutes"),
        )
    )
