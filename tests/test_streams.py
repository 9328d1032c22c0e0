"""Tests that streaming results are independent of batching, arrival order and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from showtally.sources.schemas import (
    CATALOG,
    PROFILES,
    REPLIES,
    SAVED_FILES,
    SCHEMAS,
    SESSIONS,
)
from showtally.sources.tables import load, table_path
from showtally.streaming import assistant, duckdb_sql, viewing
from showtally.streaming.runner import (
    DeduplicationStore,
    read_parquet_stream,
    replay_as_stream,
)
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    make_df,
    profile,
    session,
    tuples,
)

JOBS = [
    (viewing.TopSubscribers, SESSIONS, [PROFILES], duckdb_sql.STREAM_TOP_SUBSCRIBERS),
    (viewing.WeeklyViewCounts, SESSIONS, [], duckdb_sql.STREAM_WEEKLY_VIEW_COUNTS),
    (
        viewing.PremiumContentTotals,
        SESSIONS,
        [PROFILES, CATALOG],
        duckdb_sql.STREAM_PREMIUM_CONTENT_TOTALS,
    ),
    (
        viewing.ChurnedSubscribers,
        SESSIONS,
        [PROFILES],
        duckdb_sql.STREAM_CHURNED_SUBSCRIBERS,
    ),
    (viewing.HourlyWatchTime, SESSIONS, [], duckdb_sql.STREAM_HOURLY_WATCH_TIME),
    (assistant.IndexUpserts, SAVED_FILES, [], duckdb_sql.STREAM_INDEX_UPSERTS),
    (assistant.BuildReviewPairs, REPLIES, [], duckdb_sql.STREAM_BUILD_REVIEW_PAIRS),
]


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def deliver(spark, feed):
    """Return a helper that writes rows to a new input file and runs a job on the pending data."""

    def write_and_process(job, table_name, *rows):
        pq.write_table(
            make_arrow_table(table_name, rows),
            feed / f"{len(list(feed.iterdir()))}.parquet",
        )
        return job.catch_up(
            read_parquet_stream(spark, str(feed), SCHEMAS[table_name], 1)
        )

    return write_and_process


@pytest.mark.parametrize(
    ("kind", "table", "static", "sql"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_out_of_order_stream_recovers_from_failure_after_batch_write(
    spark, datasets, tmp_path, feed, kind, table, static, sql
):
    data_dir = datasets["odd"]
    rows = pq.read_table(table_path(data_dir, table))
    for part in range(3):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), feed / f"{part}.parquet"
        )
    job_args = (
        spark,
        str(tmp_path / "job"),
        *(load(spark, data_dir, name) for name in static),
    )
    stream_df = read_parquet_stream(spark, str(feed), SCHEMAS[table], 1)

    class InterruptedJob(kind):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        InterruptedJob(*job_args).catch_up(stream_df)
    job = kind(*job_args)
    assert_matches_sql(job.catch_up(stream_df), sql, data_dir)

    if kind is viewing.HourlyWatchTime:
        late_rows_sql = """SELECT DISTINCT * FROM viewing_sessions
                  WHERE duration_minutes >= 0 AND ingested_at > session_start + INTERVAL 1 DAY"""
        assert_matches_sql(
            job.late_rows.read().drop("batch_id"), late_rows_sql, data_dir
        )


def test_deduplication_reads_only_partitions_present_in_batch(spark, tmp_path):
    dedup_store = DeduplicationStore(spark, str(tmp_path), F.col("day"))

    def deduplicate(batch_id, *rows):
        return tuples(
            dedup_store.first_sightings(
                make_df(spark, "day date, n int", rows), batch_id
            )
        )

    early_row = ("1970-01-02", None)
    later_row = ("1970-01-09", 1)
    undated_row = (None, 1)
    assert deduplicate(0, early_row, early_row, later_row, undated_row) == [
        undated_row,
        early_row,
        later_row,
    ]
    # Corrupt the other partition so that reading it would fail the batch.
    (partition_file,) = tmp_path.glob("seen_day=8/*.parquet")
    partition_file.write_bytes(b"not parquet")
    for _ in range(2):
        assert deduplicate(1, early_row, ("1970-01-02", 2), undated_row) == [
            ("1970-01-02", 2)
        ]


def test_churn_output_adds_and_removes_subscribers_as_sessions_arrive(
    spark, tmp_path, deliver
):
    profiles_df = make_df(spark, PROFILES, [profile(1, is_active=False)])
    job = viewing.ChurnedSubscribers(spark, str(tmp_path / "job"), profiles_df)
    assert tuples(deliver(job, SESSIONS, session("2024-01-01", 1))) == []
    churned_df = deliver(job, SESSIONS, session("2024-02-01", None))
    assert tuples(churned_df) == [(1, "2024-01-01", 31, "2024-02-01")]
    assert tuples(deliver(job, SESSIONS, session("2024-01-02", 1))) == []


def test_out_of_order_save_does_not_restore_emptied_file(spark, tmp_path, deliver):
    job = assistant.IndexUpserts(spark, str(tmp_path / "job"))
    assert (
        deliver(job, SAVED_FILES, (1, 1, "a.sql", "first", "2024-01-01")).count() == 1
    )
    assert deliver(job, SAVED_FILES, (2, 1, "a.sql", " ", "2024-01-03")).isEmpty()
    assert deliver(job, SAVED_FILES, (3, 1, "a.sql", "second", "2024-01-02")).isEmpty()


def test_late_review_retracts_unreviewed_row(spark, tmp_path, deliver):
    job = assistant.BuildReviewPairs(spark, str(tmp_path / "job"))
    # These replies are synthetic test data.
    build = (1, 9, "builder", 0, None, "2024-01-07 23:45")
    reviews = [
        (2, 9, "qa", 0, "{}", "2024-01-08 00:15"),
        (3, 9, "qa", 0, "{}", "2024-01-08 00:16"),
    ]
    assert tuples(deliver(job, REPLIES, build)) == [(1, None, 9, 0, "unreviewed")]
    assert tuples(deliver(job, REPLIES, *reviews)) == [(1, 2, 9, 0, "pass")]
    assert tuples(deliver(job, REPLIES, build)) == [(1, 2, 9, 0, "pass")]


@pytest.mark.parametrize("files", [1, 6])
def test_replays_table_in_multiple_micro_batches(spark, tmp_path, files):
    path = str(tmp_path / "table")
    landing_dir = tmp_path / "landing"
    spark.range(600, numPartitions=files).write.parquet(path)
    batch_sizes = []
    stream_df = replay_as_stream(spark, path, "id bigint", "id", str(landing_dir))
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes), landing_dir.exists()) == (
        3,
        600,
        files == 1,
    )
