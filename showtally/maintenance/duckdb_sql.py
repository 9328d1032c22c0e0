"""DuckDB reference queries for the final state of the maintained tables, used by the tests."""

REPLACE_DAY_PARTITION = """
    SELECT session_start_date, count(*) AS row_count,
           count(DISTINCT session_id) AS distinct_sessions,
           sum(duration_minutes)::BIGINT AS total_minutes
    FROM viewing_sessions
    WHERE session_start_date IS NOT NULL
      AND (session_start_date NOT IN ('2024-01-15', '2024-02-13') OR duration_minutes >= 0)
    GROUP BY ALL"""

OVERWRITE_LATE_PARTITIONS = """
    SELECT session_start_date, content_id, count(*) AS session_count,
           sum(duration_minutes)::BIGINT AS total_minutes,
           if(max(max(ingested_at)) OVER (PARTITION BY session_start_date) >= '2024-03-01', 2, 1)
               AS load_number
    FROM viewing_sessions
    WHERE session_start_date IS NOT NULL AND content_id IS NOT NULL AND duration_minutes >= 0
    GROUP BY session_start_date, content_id"""

WRITE_WITH_SCHEMA_MERGE = """
    SELECT date_trunc('week', session_date)::DATE AS week_start_date, content_id,
           count(DISTINCT session_id) AS view_count,
           if(min(session_date) >= '2024-02-05', count(DISTINCT subscriber_id), NULL)
               AS unique_viewers
    FROM viewing_sessions
    WHERE session_date IS NOT NULL AND session_id IS NOT NULL AND content_id IS NOT NULL
    GROUP BY ALL"""

RECONCILE_PARTITION_WRITES = """
    SELECT session_start_date, count(*) AS expected_rows,
           count(*) FILTER (ingested_at < '2024-03-15') AS written_rows,
           if(expected_rows = written_rows, 'pass', 'fail') AS status
    FROM viewing_sessions WHERE session_start_date IS NOT NULL GROUP BY session_start_date"""

# The part of the ``cluster_sessions_by_content`` output that does not depend on file boundaries.
TITLES_PER_MONTH = """
    SELECT date_trunc('month', session_start_date)::DATE AS month_start_date,
           count(*) AS row_count, count(DISTINCT content_id) AS distinct_titles,
           sum(duration_minutes)::BIGINT AS total_minutes, 0::BIGINT AS overlapping_file_pairs
    FROM viewing_sessions WHERE session_start_date IS NOT NULL GROUP BY 1"""

MERGE_LAST_WATCH_STATE = """
    SELECT subscriber_id, min(session_start_date) AS first_watch_date,
           max(session_start_date) AS last_watch_date, count(*) AS session_rows,
           date_trunc('month', max(ingested_at))::DATE AS last_load
    FROM viewing_sessions WHERE subscriber_id IS NOT NULL AND session_start_date IS NOT NULL
    GROUP BY ALL"""

MERGE_SESSION_CORRECTIONS = """
    SELECT session_id, content_id, subscriber_id, session_start, duration_minutes, ingested_at
    FROM viewing_sessions WHERE session_id IS NOT NULL AND content_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id, content_id
        ORDER BY ingested_at DESC, duration_minutes DESC, session_start DESC, subscriber_id DESC
    ) = 1"""
