"""Streaming jobs that maintain the assistant's tables from file saves and agent replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.assistant.replies import BUILDER, QA, parse_replies, verdict
from showtally.functions.dates import minutes, slot_number, week_start
from showtally.operators.skew import SALT_COLUMN, salt_frequent_keys
from showtally.retrieval.chunking import ChunkingConfig, build_entry_array
from showtally.retrieval.index import ENTRY_COLUMNS, SAVE_ORDER, get_latest_saves
from showtally.sinks.upsert import BufferedUpsertTable
from showtally.streaming.runner import StreamJob


class IndexUpserts(StreamJob):
    """Maintain the chunks of each file's latest save, regardless of arrival order.

    Each batch writes the chunks of its own files without reading the index. An emptied file keeps
    a tombstone row with no chunks, so a late-arriving older save cannot restore stale content.
    """

    SCHEMA = """
        filename string, saved_at timestamp_ntz, save_id bigint,
        chunks array<struct<chunk_id: string, chunk_index: int, document: string>>"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        chunking: ChunkingConfig = ChunkingConfig(),
    ) -> None:
        super().__init__(spark, folder)
        self.chunking = chunking
        self._index = BufferedUpsertTable(
            spark, f"{folder}/index", self.SCHEMA, "filename", SAVE_ORDER
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("filename", "content", *SAVE_ORDER)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        chunks = build_entry_array(F.col("filename"), F.col("content"), self.chunking)
        self._index.add(
            get_latest_saves(batch).select(
                "filename", *SAVE_ORDER, chunks.alias("chunks")
            )
        )

    def read(self) -> DataFrame:
        files = self._index.read().withColumn("total_chunks", F.array_size("chunks"))
        return files.select("*", F.inline("chunks")).select(*ENTRY_COLUMNS, "save_id")


class BuildReviewPairs(StreamJob):
    """Pair each build with the reviews in its review window, or mark it ``unreviewed``.

    A late-arriving review must retract an ``unreviewed`` row, which a stream-stream join cannot
    do. Instead, replies are stored without their text, partitioned by week, and each batch
    recomputes the pairs for the weeks it affects.
    """

    STEPS_SCHEMA = """
        reply_id bigint, request_id bigint, fix_round int, replied_at timestamp_ntz,
        verdict string, week int"""
    SCHEMA = """
        build_reply_id bigint, review_reply_id bigint, request_id bigint, fix_round int,
        verdict string, week int"""

    def __init__(
        self, spark: SparkSession, folder: str, within_minutes: int = 30
    ) -> None:
        super().__init__(spark, folder)
        if not 0 < within_minutes <= 24 * 60:
            raise ValueError(
                f"reviews must be due within a day, not {within_minutes} minutes"
            )
        self.within_minutes = within_minutes
        self._steps = self._table("steps", self.STEPS_SCHEMA, "week")
        self._pairs = self._table("pairs", self.SCHEMA, "week")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_review = F.col("agent") == QA
        steps = stream.where(F.col("agent").isin(BUILDER, QA))
        return parse_replies(
            steps.withColumn("reply", F.when(is_review, F.col("reply")))
        ).select(
            "reply_id",
            "request_id",
            "fix_round",
            "replied_at",
            F.when(is_review, verdict()).alias("verdict"),
            _week_start_day(F.col("replied_at")).alias("week"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._steps.merge(
            batch, lambda existing: batch.unionByName(existing).distinct()
        )

        # The review window can cross a week boundary, so pairs may span adjacent weeks.
        replied_at = F.col("replied_at")
        window_start = replied_at - minutes(self.within_minutes)
        affected_weeks = batch.select(
            F.explode(
                F.array(_week_start_day(replied_at), _week_start_day(window_start))
            ).alias("week")
        )
        weeks = {row.week for row in affected_weeks.distinct().collect()}
        builds = self._steps.read(weeks).where("verdict IS NULL")
        next_weeks = {week + 7 for week in weeks}
        reviews = self._steps.read(weeks | next_weeks).where("verdict IS NOT NULL")
        self._pairs.merge(affected_weeks, lambda existing: self._pair(builds, reviews))

    def _pair(self, builds: DataFrame, reviews: DataFrame) -> DataFrame:
        """Left-join builds to reviews on a time-bucketed key, salting hot keys to reduce skew."""
        replied_at = F.col("replied_at")
        review_window = minutes(self.within_minutes)

        def join_key(timestamp: Column) -> Column:
            slot = slot_number(timestamp, self.within_minutes)
            return F.struct("request_id", "fix_round", slot.alias("slot"))

        builds = builds.select(
            join_key(replied_at).alias("build"),
            F.col("reply_id").alias("build_reply_id"),
            replied_at.alias("built_at"),
        )
        reviews = reviews.withColumn(
            "build",
            F.explode(
                F.array(join_key(replied_at), join_key(replied_at - review_window))
            ),
        )
        key_counts = builds.groupBy("build").agg(F.count("*").alias("rows"))
        builds, reviews = salt_frequent_keys(
            builds, reviews, key_counts, "build", "build_reply_id"
        )
        reviews = reviews.withColumnsRenamed(
            {"build": "concerns", SALT_COLUMN: "share"}
        )
        keys_match = (F.col("build") == F.col("concerns")) & (
            F.col(SALT_COLUMN) == F.col("share")
        )
        within_window = replied_at.between(
            F.col("built_at"), F.col("built_at") + review_window
        )
        return builds.join(reviews, keys_match & within_window, "left").select(
            "build_reply_id",
            F.col("reply_id").alias("review_reply_id"),
            "build.request_id",
            "build.fix_round",
            F.coalesce("verdict", F.lit("unreviewed")).alias("verdict"),
            _week_start_day(F.col("built_at")).alias("week"),
        )

    def read(self) -> DataFrame:
        return self._pairs.read().drop("week")


def _week_start_day(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week as days since the Unix epoch."""
    return F.unix_date(week_start(F.to_date(timestamp)))
