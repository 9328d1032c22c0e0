"""Entry points that run the streaming jobs on a folder of input tables.

Each function replays a table as a stream of micro-batches and returns the job's result once all
rows are consumed. Output tables and checkpoints are written to ``folder``, which defaults to a new
folder in the shared workspace. Pass the folder of a stopped run to resume it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showtally.operators.tasks import estimate_partition_count
from showtally.sources.schemas import (
    CATALOG,
    PROFILES,
    REPLIES,
    SAVED_FILES,
    SCHEMAS,
    SESSIONS,
)
from showtally.sources.tables import load, table_path
from showtally.streaming import assistant, viewing
from showtally.streaming.runner import StreamJob, replay_as_stream
from showtally.workspace import unique_run_folder

# The column that gives each table's arrival order.
_ARRIVAL_COLUMNS = {
    SESSIONS: "ingested_at",
    SAVED_FILES: "save_id",
    REPLIES: "reply_id",
}


def stream_top_subscribers(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain the top ten subscribers per day, including late-arriving sessions."""
    profiles = load(spark, data_dir, PROFILES)
    folder = folder or unique_run_folder(spark, "top_subscribers")
    job = viewing.TopSubscribers(spark, folder, profiles)
    return _replay_table_into_job(job, data_dir, SESSIONS)


def stream_weekly_view_counts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain exact weekly view counts per title, deduplicating redelivered sessions."""
    folder = folder or unique_run_folder(spark, "weekly_view_counts")
    job = viewing.WeeklyViewCounts(spark, folder)
    return _replay_table_into_job(job, data_dir, SESSIONS)


def stream_premium_content_totals(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain month-to-date premium watch time per active title."""
    profiles = load(spark, data_dir, PROFILES)
    catalog = load(spark, data_dir, CATALOG)
    folder = folder or unique_run_folder(spark, "premium_totals")
    job = viewing.PremiumContentTotals(spark, folder, profiles, catalog)
    return _replay_table_into_job(job, data_dir, SESSIONS)


def stream_churned_subscribers(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain the list of long-inactive closed accounts as of the latest ingestion date."""
    profiles = load(spark, data_dir, PROFILES)
    folder = folder or unique_run_folder(spark, "churned_subscribers")
    job = viewing.ChurnedSubscribers(spark, folder, profiles)
    return _replay_table_into_job(job, data_dir, SESSIONS)


def stream_hourly_watch_time(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Sum watch time per hour, dropping duplicates and quarantining rows over a day late."""
    folder = folder or unique_run_folder(spark, "hourly_watch_time")
    job = viewing.HourlyWatchTime(spark, folder)
    return _replay_table_into_job(job, data_dir, SESSIONS)


def stream_index_upserts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain a chunk index from file saves that may arrive out of order."""
    folder = folder or unique_run_folder(spark, "index_upserts")
    job = assistant.IndexUpserts(spark, folder)
    return _replay_table_into_job(job, data_dir, SAVED_FILES)


def stream_build_review_pairs(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Match builds with their reviews and flag builds not reviewed within 30 minutes."""
    folder = folder or unique_run_folder(spark, "build_review_pairs")
    job = assistant.BuildReviewPairs(spark, folder)
    return _replay_table_into_job(job, data_dir, REPLIES)


def _replay_table_into_job(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    path = table_path(data_dir, table_name)
    landing_path = f"{job.folder}/landing"
    stream = replay_as_stream(
        job.spark, path, SCHEMAS[table_name], _ARRIVAL_COLUMNS[table_name], landing_path
    )
    return job.catch_up(
        stream, estimate_partition_count(load(job.spark, data_dir, table_name))
    )
