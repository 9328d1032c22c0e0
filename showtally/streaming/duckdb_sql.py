"""DuckDB reference queries that the tests compare with the streaming jobs' final results."""

from showtally.assistant.duckdb_sql import LOAD_REVIEW_VERDICTS
from showtally.plans.duckdb_sql import WEEKLY_VIEW_COUNTS
from showtally.retrieval.duckdb_sql import CURRENT_FILE_ENTRIES

STREAM_TOP_SUBSCRIBERS = """
    SELECT run_date,
           row_number() OVER (PARTITION BY run_date ORDER BY minutes DESC, subscriber_id)::INT
               AS row_num,
           dense_rank() OVER (PARTITION BY run_date ORDER BY minutes DESC)::INT AS watch_time_rank,
           subscriber_id, minutes AS total_watch_time_minutes, session_count
    FROM (
        SELECT session_start::DATE AS run_date, subscriber_id,
               sum(duration_minutes)::BIGINT AS minutes, count(*) AS session_count
        FROM viewing_sessions SEMI JOIN subscriber_profiles USING (subscriber_id)
        WHERE session_start IS NOT NULL AND duration_minutes >= 0 GROUP BY ALL
    ) QUALIFY row_num <= 10"""

STREAM_WEEKLY_VIEW_COUNTS = WEEKLY_VIEW_COUNTS

STREAM_PREMIUM_CONTENT_TOTALS = """
    SELECT date_trunc('month', session_start_date)::DATE AS month_start_date, content_id,
           sum(duration_minutes)::BIGINT AS total_watch_time_minutes, count(*) AS session_count
    FROM viewing_sessions
    WHERE session_start_date IS NOT NULL AND duration_minutes > 0
      AND content_id IN (SELECT content_id FROM content_catalog WHERE is_active)
      AND subscriber_id IN (SELECT subscriber_id FROM subscriber_profiles
                            WHERE is_active AND lower(subscription_plan) = 'premium')
    GROUP BY ALL"""

STREAM_CHURNED_SUBSCRIBERS = """
    SELECT subscriber_id, last_watch_date,
           (as_of_date - last_watch_date)::INT AS days_since_last_watch, as_of_date
    FROM (
        SELECT subscriber_id, max(session_start_date) AS last_watch_date,
               (SELECT max(ingested_at)::DATE FROM viewing_sessions) AS as_of_date
        FROM subscriber_profiles LEFT JOIN viewing_sessions USING (subscriber_id)
        WHERE NOT is_active AND subscriber_id IS NOT NULL GROUP BY subscriber_id
    )
    WHERE as_of_date IS NOT NULL AND coalesce(as_of_date - last_watch_date > 30, true)"""

STREAM_HOURLY_WATCH_TIME = """
    SELECT date_trunc('hour', session_start) AS hour_start,
           count(*) FILTER (NOT late) AS session_count,
           coalesce(sum(duration_minutes) FILTER (NOT late), 0)::BIGINT AS total_watch_time_minutes,
           count(*) FILTER (late) AS late_rows
    FROM (
        SELECT DISTINCT *, ingested_at > session_start + INTERVAL 24 HOUR AS late
        FROM viewing_sessions WHERE session_start IS NOT NULL AND duration_minutes >= 0
    ) GROUP BY ALL"""

STREAM_INDEX_UPSERTS = CURRENT_FILE_ENTRIES

STREAM_BUILD_REVIEW_PAIRS = f"""
    WITH replies AS (SELECT DISTINCT * EXCLUDE (reply) FROM agent_replies)
    SELECT b.reply_id AS build_reply_id, r.reply_id AS review_reply_id, b.request_id, b.fix_round,
           coalesce(v.verdict, 'unreviewed') AS verdict
    FROM replies b
    LEFT JOIN replies r ON r.agent = 'qa' AND r.request_id = b.request_id
        AND r.fix_round = b.fix_round
        AND r.replied_at BETWEEN b.replied_at AND b.replied_at + INTERVAL 30 MINUTE
    LEFT JOIN ({LOAD_REVIEW_VERDICTS}) v ON v.reply_id = r.reply_id
    WHERE b.agent = 'builder'"""
