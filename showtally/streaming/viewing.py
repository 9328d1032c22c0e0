"""Streaming jobs that maintain the viewing reports from the session stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.dates import days_since, minutes, slot_start
from showtally.operators.aggregates import watch_time_totals
from showtally.operators.filters import (
    drop_null_keys,
    filter_stale_or_never,
    filter_valid_measure,
)
from showtally.operators.joins import restrict_to_cohort
from showtally.operators.ranking import top_n_exact
from showtally.plans import churn, daily, monthly, weekly
from showtally.sinks.partitioned import open_table
from showtally.sinks.upsert import BufferedUpsertTable
from showtally.streaming.runner import (
    DeduplicationStore,
    StreamJob,
    increment_totals_idempotently,
)
from showtally.workspace import materialize

MINUTES_COLUMN = "total_watch_time_minutes"


class TopSubscribers(StreamJob):
    """Maintain the daily leaderboard. Only subscribers with a profile are ranked, once each.

    Spark's state store holds the running totals and emits those that changed. Totals never
    decrease, so a day's new leaderboard can be computed from the previous one and the changed
    totals, which keeps the cost of a batch proportional to its size.
    """

    output_mode = "update"
    SCHEMA = f"""
        run_date date, row_num int, watch_time_rank int, subscriber_id bigint,
        {MINUTES_COLUMN} bigint, session_count bigint"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profiles: DataFrame,
        top_n: int = daily.TOP_N,
    ) -> None:
        super().__init__(spark, folder)
        self.profiles, self.top_n = profiles, top_n
        self._boards = self._table("boards", self.SCHEMA, "unix_date(run_date)")

    def prepare(self, stream: DataFrame) -> DataFrame:
        eligible_sessions = daily.filter_eligible_sessions(
            drop_null_keys(stream, ["subscriber_id"])
        )
        return watch_time_totals(eligible_sessions, ["run_date", "subscriber_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def update_leaderboards(existing: DataFrame) -> DataFrame:
            candidates = (
                restrict_to_cohort(batch, self.profiles, "subscriber_id")
                .unionByName(existing.select(*batch.columns))
                .groupBy("run_date", "subscriber_id")
                .agg(
                    F.max(MINUTES_COLUMN).alias(MINUTES_COLUMN),
                    F.max("session_count").alias("session_count"),
                )
            )
            ranked = top_n_exact(
                candidates,
                MINUTES_COLUMN,
                ["subscriber_id"],
                self.top_n,
                by=["run_date"],
            )
            return ranked.withColumnRenamed("rank", "watch_time_rank")

        self._boards.merge(batch, update_leaderboards)

    def read(self) -> DataFrame:
        return self._boards.read()


class WeeklyViewCounts(StreamJob):
    """Count exact distinct sessions per week and title. Seen sessions are partitioned by week."""

    KEYS = (weekly.PARTITION, "content_id")
    SCHEMA = "week_start_date date, content_id bigint, view_count bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = self._table("counts", self.SCHEMA, "unix_date(week_start_date)")
        self._seen = DeduplicationStore(
            spark, f"{folder}/seen", F.col(weekly.PARTITION)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return weekly.counted_sessions(stream).select(*self.KEYS, "session_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_views = self._seen.first_sightings(batch, batch_id)
        increments = new_views.select(*self.KEYS, F.lit(1).alias("view_count"))
        increment_totals_idempotently(self._counts, increments, self.KEYS, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()


class PremiumContentTotals(StreamJob):
    """Maintain month-to-date premium watch time per active title.

    Each batch is pre-aggregated per viewer and title before the profile join, and per title before
    the catalog join, so a hot account or title skews neither join.
    """

    KEYS = (monthly.PARTITION, "content_id")
    SCHEMA = f"month_start_date date, content_id bigint, {MINUTES_COLUMN} bigint, session_count bigint"

    def __init__(
        self, spark: SparkSession, folder: str, profiles: DataFrame, catalog: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.cohort = monthly.cohort(profiles)
        self.titles = monthly.filter_active_titles(catalog)
        self._totals = self._table("totals", self.SCHEMA, "unix_date(month_start_date)")

    def prepare(self, stream: DataFrame) -> DataFrame:
        eligible_sessions = monthly.counted_sessions(stream)
        return eligible_sessions.select(*self.KEYS, "subscriber_id", "duration_minutes")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        per_viewer = watch_time_totals(batch, [*self.KEYS, "subscriber_id"])
        per_title = (
            restrict_to_cohort(per_viewer, self.cohort, "subscriber_id")
            .groupBy(*self.KEYS)
            .agg(
                F.sum(MINUTES_COLUMN).alias(MINUTES_COLUMN),
                F.sum("session_count").alias("session_count"),
            )
        )
        increments = materialize(
            restrict_to_cohort(per_title, self.titles, "content_id")
        )
        increment_totals_idempotently(self._totals, increments, self.KEYS, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read()


class ChurnedSubscribers(StreamJob):
    """Track closed accounts that last watched over ``days`` days ago, or never watched.

    The as-of date is the latest ingestion date in the stream. Spark's state store holds the last
    watch dates, and each batch upserts those it touched along with the as-of date. Days since last
    watch are computed at read time, so advancing the date rewrites no rows. The set of closed
    accounts is fixed when the stream first starts.
    """

    output_mode = "update"
    SCHEMA = "subscriber_id bigint, last_watch_date date"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profiles: DataFrame,
        days: int = churn.INACTIVE_DAYS,
    ) -> None:
        super().__init__(spark, folder)
        closed_accounts = drop_null_keys(
            churn.filter_closed_accounts(profiles), ["subscriber_id"]
        )
        self.closed = closed_accounts.select("subscriber_id").distinct()
        self.days = days
        self._accounts = BufferedUpsertTable(
            spark,
            f"{folder}/accounts",
            self.SCHEMA,
            "subscriber_id",
            ["last_watch_date"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("subscriber_id").agg(
            F.max("session_start_date").alias("last_watch_date"),
            F.max(F.to_date("ingested_at")).alias("last_arrival"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = restrict_to_cohort(
            batch.drop("last_arrival"), self.closed, "subscriber_id"
        )
        if batch_id == 0:
            updates = updates.unionByName(self.closed, allowMissingColumns=True)
        as_of = F.greatest(F.max("last_arrival"), self._as_of()).cast("string")
        self._accounts.add(updates, {"as_of": batch.agg(as_of).first()[0]})

    def read(self) -> DataFrame:
        as_of = self._as_of()
        accounts = self._accounts.read().where(as_of.isNotNull())
        return filter_stale_or_never(
            accounts, "last_watch_date", as_of, self.days
        ).select(
            "subscriber_id",
            "last_watch_date",
            days_since("last_watch_date", as_of).alias("days_since_last_watch"),
            as_of.alias("as_of_date"),
        )

    def _as_of(self) -> Column:
        return F.lit(self._accounts.properties().get("as_of")).cast("date")


class HourlyWatchTime(StreamJob):
    """Sum watch time per start hour, dropping exact duplicates. Count and quarantine late rows.

    Lateness compares a row's ingestion time with its session start, so it does not depend on
    processing time. Seen rows are partitioned by ingestion date, which exact duplicates share.
    """

    SCHEMA = f"hour_start timestamp_ntz, session_count bigint, {MINUTES_COLUMN} bigint, late_rows bigint"

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        self._late = F.col("ingested_at") > F.col("session_start") + minutes(
            60 * late_after_hours
        )
        self._totals = self._table("totals", self.SCHEMA, "year(hour_start)")
        self._seen = DeduplicationStore(
            spark, f"{folder}/seen", F.to_date("ingested_at")
        )
        self.late_rows = open_table(spark, f"{folder}/late_rows", "batch_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        started_sessions = drop_null_keys(stream, ["session_start"])
        return filter_valid_measure(started_sessions, allow_zero=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_rows = self._seen.first_sightings(batch, batch_id)
        is_late = self._late
        late_rows = new_rows.where(is_late).withColumn("batch_id", F.lit(batch_id))
        self.late_rows.overwrite_partitions(late_rows)
        increments = new_rows.select(
            slot_start(F.col("session_start"), 60).alias("hour_start"),
            (~is_late).cast("bigint").alias("session_count"),
            F.when(is_late, 0)
            .otherwise(F.col("duration_minutes"))
            .alias(MINUTES_COLUMN),
            is_late.cast("bigint").alias("late_rows"),
        )
        increment_totals_idempotently(
            self._totals, increments, ["hour_start"], batch_id
        )

    def read(self) -> DataFrame:
        return self._totals.read()
