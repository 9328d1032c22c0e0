"""Keyed tables maintained by incrementally upserting session loads."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.dates import month_start
from showtally.operators.aggregates import latest_per_key
from showtally.operators.filters import drop_null_keys
from showtally.operators.sizes import fits_broadcast
from showtally.sinks.partitioned import open_table
from showtally.sinks.upsert import HASH_BUCKETS, UpsertTable, hash_bucket_expr
from showtally.workspace import materialize, unique_run_folder


def iter_monthly_loads(
    sessions: DataFrame, completed_loads: Sequence[date] = ()
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each ingestion month and its sessions, oldest first, skipping ``completed_loads``.

    Sessions are staged once in the shared workspace, partitioned by month, so each load scans only
    its own partition.
    """
    spark = sessions.sparkSession
    staging_table = open_table(spark, unique_run_folder(spark, "loads"), "load")
    tagged_df = sessions.withColumn("load", month_start(F.to_date("ingested_at")))
    staging_table.append(
        tagged_df.where(~F.col("load").isin([str(month) for month in completed_loads]))
    )
    for month in staging_table.stored_values():
        yield month, staging_table.partitions([month]).drop("load")


class ActivityTable:
    """First and last watch date per subscriber, stored so churn jobs avoid a full history scan."""

    INPUT_COLUMNS = ("subscriber_id", "session_start_date", "ingested_at")
    SCHEMA = """
        subscriber_id bigint, first_watch_date date, last_watch_date date,
        session_rows bigint, last_load date"""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = HASH_BUCKETS
    ) -> None:
        self.path = path
        self._table = UpsertTable(
            spark, path, self.SCHEMA, hash_bucket_expr("subscriber_id", buckets)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def read_loaded(self) -> DataFrame:
        """Like :meth:`read`, but raise if nothing was loaded, so a wrong path is not read as empty."""
        if not self.finished_loads():
            raise FileNotFoundError(f"nothing was ever loaded into {self.path}")
        return self.read()

    def finished_loads(self) -> list[date]:
        return _get_completed_loads(self._table)

    def merge(self, load_date: date, sessions: DataFrame) -> None:
        """Merge one load. Its date is committed together with its rows, so a replay is a no-op."""
        completed_loads = self.finished_loads()
        if load_date in completed_loads:
            return
        activity = drop_null_keys(
            sessions, ["subscriber_id", "session_start_date"]
        ).select(
            "subscriber_id",
            F.col("session_start_date").alias("first_watch_date"),
            F.col("session_start_date").alias("last_watch_date"),
            F.lit(1).alias("session_rows"),
            F.lit(load_date).alias("last_load"),
        )
        self._table.merge(
            activity,
            lambda existing: self._per_subscriber(existing.unionByName(activity)),
            {"loads": sorted(map(str, [*completed_loads, load_date]))},
        )

    @staticmethod
    def _per_subscriber(activity: DataFrame) -> DataFrame:
        return activity.groupBy("subscriber_id").agg(
            F.min("first_watch_date").alias("first_watch_date"),
            F.max("last_watch_date").alias("last_watch_date"),
            F.sum("session_rows").alias("session_rows"),
            F.max("last_load").alias("last_load"),
        )


class CurrentSessionsTable:
    """The latest record per session and title, deduplicated across resends and corrections.

    Keeping the highest-precedence row is idempotent and order-independent, so loads can be replayed
    or applied out of order.

    Each load adds a range bucket for session ids above the previous maximum. When ids increase over
    time, a load rewrites only the recent buckets it updates rather than the full history. Any other
    id order gives the same result at a higher cost.
    """

    KEYS = ("session_id", "content_id")
    PRECEDENCE = ("ingested_at", "duration_minutes", "session_start", "subscriber_id")
    SCHEMA = """
        session_id bigint, content_id bigint, subscriber_id bigint,
        session_start timestamp_ntz, duration_minutes bigint, ingested_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str) -> None:
        self._table = UpsertTable(spark, path, f"{self.SCHEMA}, bucket int", "bucket")
        self.quarantine = open_table(spark, quarantine_path, "load")

    def read(self) -> DataFrame:
        return self._table.read().drop("bucket")

    def finished_loads(self) -> list[date]:
        return _get_completed_loads(self._table)

    def merge(self, load_date: date, sessions: DataFrame) -> None:
        """Upsert one load. Rows with a null key column overwrite the load's quarantine partition."""
        null_key_df = sessions.where(
            F.col("session_id").isNull() | F.col("content_id").isNull()
        )
        self.quarantine.overwrite_partitions(
            null_key_df.withColumn("load", F.lit(load_date))
        )

        updates = drop_null_keys(sessions, self.KEYS).select(
            *self.KEYS, *self.PRECEDENCE
        )
        max_id = updates.agg(F.max("session_id")).first()[0]
        if max_id is None:
            return
        upper_bounds = self._table.properties().get("bucket_tops", [])
        in_existing_bucket = F.col("bucket") < len(upper_bounds)
        upper_bounds = (
            [*upper_bounds, max_id]
            if not upper_bounds or max_id > upper_bounds[-1]
            else upper_bounds
        )
        updates = updates.withColumn(
            "bucket", _range_bucket_index(F.col("session_id"), upper_bounds)
        )
        self._table.merge(
            updates,
            lambda existing: self._corrected(existing, updates, in_existing_bucket),
            {
                "bucket_tops": upper_bounds,
                "loads": sorted(map(str, {*self.finished_loads(), load_date})),
            },
            rebalance=False,
        )

    def _corrected(
        self, existing: DataFrame, updates: DataFrame, in_existing_bucket: Column
    ) -> DataFrame:
        """Apply ``updates`` to ``existing``, keeping the latest row per key.

        Unmatched existing rows skip the shuffle if the matched session ids fit in a broadcast.
        """
        candidate_ids = (
            updates.where(in_existing_bucket).select("session_id").distinct()
        )
        matched_ids = materialize(
            candidate_ids.join(existing, "session_id", "left_semi")
        )
        if not fits_broadcast(matched_ids):
            return latest_per_key(
                existing.unionByName(updates), self.KEYS, self.PRECEDENCE
            )
        matched_df = existing.join(F.broadcast(matched_ids), "session_id", "left_semi")
        latest_df = latest_per_key(
            matched_df.unionByName(updates), self.KEYS, self.PRECEDENCE
        )
        return existing.join(
            F.broadcast(matched_ids), "session_id", "left_anti"
        ).unionByName(latest_df)


def _get_completed_loads(table: UpsertTable) -> list[date]:
    return [
        date.fromisoformat(load_date)
        for load_date in table.properties().get("loads", [])
    ]


def _range_bucket_index(
    value: Column, upper_bounds: Sequence[int], offset: int = 0
) -> Column:
    """Binary search the ascending ``upper_bounds`` for the index of the first bound >= ``value``."""
    if len(upper_bounds) == 1:
        return F.lit(offset)
    mid = len(upper_bounds) // 2
    left = _range_bucket_index(value, upper_bounds[:mid], offset)
    right = _range_bucket_index(value, upper_bounds[mid:], offset + mid)
    return F.when(value <= upper_bounds[mid - 1], left).otherwise(right)
