"""What the report queries return, stated in DuckDB SQL. The tests compare the two."""


def _churned_subscribers_sql(run_dates: str) -> str:
    return f"""
    SELECT subscriber_id, subscription_plan, churn_date, last_watch_date,
           (run_date - last_watch_date)::INT AS days_since_last_watch, run_date
    FROM (
        SELECT *, (SELECT max(session_start_date) FROM viewing_sessions s
                   WHERE s.subscriber_id = p.subscriber_id) AS last_watch_date,
               unnest({run_dates}) AS run_date
        FROM subscriber_profiles p WHERE NOT is_active
    )
    WHERE last_watch_date IS NULL OR run_date - last_watch_date > 30"""


DAILY_RANKING = """
    SELECT run_date,
           dense_rank() OVER (PARTITION BY run_date ORDER BY minutes DESC)::INT AS watch_time_rank,
           row_number() OVER (
               PARTITION BY run_date
               ORDER BY minutes DESC, subscriber_id, name NULLS FIRST, subscription_plan NULLS FIRST
           )::INT AS row_num,
           subscriber_id, name AS subscriber_name, subscription_plan,
           minutes AS total_watch_time_minutes, session_count
    FROM (
        SELECT session_start::DATE AS run_date, subscriber_id,
               sum(duration_minutes)::BIGINT AS minutes, count(*) AS session_count
        FROM viewing_sessions WHERE duration_minutes >= 0 AND session_start IS NOT NULL
        GROUP BY ALL
    ) JOIN subscriber_profiles USING (subscriber_id)"""

WEEKLY_VIEW_COUNTS = """
    SELECT date_trunc('week', session_date)::DATE AS week_start_date, content_id,
           count(DISTINCT session_id) AS view_count
    FROM viewing_sessions
    WHERE session_date IS NOT NULL AND session_id IS NOT NULL AND content_id IS NOT NULL
    GROUP BY ALL"""

BACKFILL_MOST_WATCHED_WEEKLY = f"""
    SELECT week_start_date,
           row_number() OVER (
               PARTITION BY week_start_date
               ORDER BY view_count DESC, content_id, title NULLS FIRST, genre NULLS FIRST,
                        content_type NULLS FIRST, release_year NULLS FIRST
           )::INT AS row_num,
           dense_rank() OVER (PARTITION BY week_start_date ORDER BY view_count DESC)::INT
               AS view_count_rank,
           content_id, title, genre, content_type, release_year, view_count
    FROM ({WEEKLY_VIEW_COUNTS}) LEFT JOIN content_catalog USING (content_id)"""

MONTHLY_TOP_TWENTY = """
    SELECT month_start_date,
           row_number() OVER (
               PARTITION BY month_start_date
               ORDER BY minutes DESC, content_id, title NULLS FIRST, genre NULLS FIRST,
                        content_type NULLS FIRST, release_year NULLS FIRST
           )::INT AS rank_position,
           dense_rank() OVER (PARTITION BY month_start_date ORDER BY minutes DESC)::INT
               AS watch_time_dense_rank,
           content_id, title, genre, content_type, release_year,
           minutes AS total_watch_time_minutes, unique_viewers
    FROM (
        SELECT date_trunc('month', session_start_date)::DATE AS month_start_date, content_id,
               sum(duration_minutes)::BIGINT AS minutes,
               count(DISTINCT subscriber_id) AS unique_viewers
        FROM viewing_sessions JOIN subscriber_profiles USING (subscriber_id)
        WHERE is_active AND lower(subscription_plan) = 'premium'
          AND duration_minutes > 0 AND session_start_date IS NOT NULL
        GROUP BY ALL
    ) JOIN content_catalog USING (content_id)
    WHERE is_active
    QUALIFY rank_position <= 20"""

_FULL_MONTHS = f"""
    SELECT * FROM ({MONTHLY_TOP_TWENTY})
    QUALIFY count(*) OVER (PARTITION BY month_start_date) = 20"""

CHURNED_SUBSCRIBERS_DAILY = _churned_subscribers_sql("[DATE '2024-02-29']")

TOP_SUBSCRIBERS_DAILY = f"""
    SELECT *, now() AS run_ts FROM ({DAILY_RANKING})
    WHERE run_date = '2024-01-15' AND row_num <= 10"""

BACKFILL_TOP_SUBSCRIBERS = f"""
    SELECT *, now() AS run_ts FROM ({DAILY_RANKING})
    WHERE run_date BETWEEN '2024-01-01' AND '2024-03-31' AND row_num <= 10"""

MOST_WATCHED_WEEKLY = f"""
    SELECT content_id, title, genre, content_type, release_year,
           view_count, view_count_rank, row_num, week_start_date
    FROM ({BACKFILL_MOST_WATCHED_WEEKLY}) WHERE week_start_date = '2024-01-08'"""

WEEKLY_TOP_RANKS_FROM_SQL = f"""
    SELECT week_start_date, row_num, view_count_rank, content_id, title, view_count
    FROM ({MOST_WATCHED_WEEKLY}) WHERE view_count_rank <= 10"""

TOP_PREMIUM_CONTENT_MONTHLY = f"""
    SELECT *, now() AS run_ts FROM ({_FULL_MONTHS}) WHERE month_start_date = '2024-01-01'"""

BACKFILL_TOP_PREMIUM_CONTENT = f"""
    SELECT * EXCLUDE (genre, content_type, release_year) FROM ({_FULL_MONTHS})"""

PUBLISH_WITH_DECLARED_CHECKS = f"""
    WITH boards AS (
        SELECT 'monthly' AS report, month_start_date AS period_start, count(*) AS size,
               [count(*), count(*) - count(content_id), count(*) - count(total_watch_time_minutes),
                count(*) FILTER (total_watch_time_minutes < 1),
                count(*) FILTER (rank_position NOT BETWEEN 1 AND 20),
                count(*) - count(DISTINCT rank_position), 0] AS counts,
               20 AS full_size, []::INT[] AS warnings
        FROM ({MONTHLY_TOP_TWENTY}) GROUP BY month_start_date
        UNION ALL
        SELECT 'daily', run_date, count(*),
               [count(*), count(DISTINCT subscriber_id) FILTER (copies > 1),
                count(*) - count(subscriber_name)],
               10, [1, 3]
        FROM (SELECT *, count(*) OVER (PARTITION BY run_date, subscriber_id) AS copies
              FROM ({BACKFILL_TOP_SUBSCRIBERS}))
        GROUP BY run_date
    ), graded AS (
        SELECT *, CASE WHEN observed = if(check_number = 1, full_size, 0) THEN 'pass'
                       WHEN list_contains(warnings, check_number) THEN 'warn'
                       ELSE 'fail' END AS status
        FROM (SELECT *, unnest(counts) AS observed,
                     generate_subscripts(counts, 1)::INT AS check_number FROM boards)
    )
    SELECT report, period_start, check_number, observed, status,
           if(bool_or(status = 'fail') OVER (PARTITION BY report, period_start), 0, size)
               AS stored_rows
    FROM graded"""

MONTHLY_SNAPSHOT_STATS = f"""
    SELECT month_start_date, count(*) AS row_count,
           sum(total_watch_time_minutes)::BIGINT AS total_platform_watch_time_minutes,
           sum(unique_viewers)::BIGINT AS total_unique_viewers,
           min(watch_time_dense_rank) AS min_dense_rank,
           max(watch_time_dense_rank) AS max_dense_rank
    FROM ({MONTHLY_TOP_TWENTY}) GROUP BY ALL"""

_RESOLVED_RUNS = """
    WITH typed AS (
        SELECT *, nullif(trim(run_date, ' '), '') AS text,
               CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
                    THEN TRY_CAST(text AS DATE) END AS run_day
        FROM job_runs
    )
    SELECT *,
           CASE WHEN top_n < 1 OR (text IS NOT NULL AND run_day IS NULL) THEN NULL
                WHEN job = 'churn' THEN run_day
                WHEN job = 'daily' THEN coalesce(run_day, triggered_at::DATE - 1)
                WHEN job = 'weekly' THEN date_trunc('week', run_day)::DATE - 7
                WHEN job = 'monthly'
                THEN (date_trunc('month', coalesce(run_day, triggered_at)) - INTERVAL 1 MONTH)::DATE
           END AS period_start
    FROM typed"""

RESOLVE_RUN_PERIODS = f"""
    SELECT run_id, period_start IS NOT NULL AS valid, period_start,
           CASE job WHEN 'weekly' THEN period_start + 7
                    WHEN 'monthly' THEN (period_start + INTERVAL 1 MONTH)::DATE
                    ELSE period_start + 1 END AS period_end
    FROM ({_RESOLVED_RUNS})"""

RUN_SCHEDULED_JOBS = f"""
    WITH runs AS ({_RESOLVED_RUNS}),
    churn AS ({_churned_subscribers_sql("(SELECT list(DISTINCT period_start) FROM runs WHERE job = 'churn')")}),
    daily AS ({DAILY_RANKING}),
    weekly AS ({BACKFILL_MOST_WATCHED_WEEKLY}),
    monthly AS ({_FULL_MONTHS}),
    sized AS (
        SELECT *, CASE job
            WHEN 'churn' THEN (SELECT count(*) FROM churn c WHERE c.run_date = period_start)
            WHEN 'daily' THEN (SELECT count(*) FROM daily d WHERE d.run_date = period_start
                               AND row_num <= coalesce(top_n, 10))
            WHEN 'weekly' THEN (SELECT count(*) FROM weekly WHERE week_start_date = period_start
                                AND (top_n IS NULL OR view_count_rank <= top_n))
            WHEN 'monthly' THEN (SELECT count(*) FROM monthly WHERE month_start_date = period_start)
            ELSE 0 END AS rows_written
        FROM runs
    )
    SELECT run_id, job, period_start AS partition_date,
           CASE WHEN period_start IS NULL THEN 'rejected'
                WHEN rows_written = 0 THEN if(job = 'churn', 'warned', 'failed')
                WHEN job = 'daily' AND rows_written < coalesce(top_n, 10) THEN 'warned'
                WHEN job = 'weekly' AND isodow(run_day) <> 1 THEN 'warned'
                ELSE 'succeeded' END AS status,
           rows_written
    FROM sized"""

ALL_SESSIONS = "FROM viewing_sessions"
SESSIONS_OF_REPORT_DAY = (
    "FROM viewing_sessions WHERE session_start::DATE = '2024-01-15'"
)
SESSIONS_WITH_WATCH_TIME = "FROM viewing_sessions WHERE duration_minutes > 0"
CLOSED_PROFILES = "FROM subscriber_profiles WHERE NOT is_active"
PREMIUM_PROFILES = "FROM subscriber_profiles WHERE lower(subscription_plan) = 'premium'"
UNPUBLISHED_CHURN_LIST = CHURNED_SUBSCRIBERS_DAILY

SESSIONS_OF_REPORT_WEEK = """
    FROM viewing_sessions WHERE session_date BETWEEN '2024-01-08' AND '2024-01-14'"""

SESSIONS_WITH_VIEW_KEYS = """
    FROM viewing_sessions WHERE session_id IS NOT NULL AND content_id IS NOT NULL"""

PREMIUM_VIEWER_TOTALS = f"""
    SELECT date_trunc('month', session_start_date)::DATE AS month_start_date, subscriber_id,
           sum(duration_minutes)::BIGINT AS total_watch_time_minutes, count(*) AS session_count
    FROM viewing_sessions SEMI JOIN ({PREMIUM_PROFILES} AND is_active) USING (subscriber_id)
    WHERE duration_minutes > 0 AND session_start_date IS NOT NULL GROUP BY ALL"""

LAST_WATCH_DATES = """
    SELECT subscriber_id, max(session_start_date) AS last_watch_date
    FROM viewing_sessions GROUP BY ALL"""

DAYS_WITHOUT_VIEWING = f"""
    SELECT *, (DATE '2024-02-29' - last_watch_date)::INT AS days_since_last_watch
    FROM ({LAST_WATCH_DATES})"""

DORMANT_PROFILES = f"""
    FROM subscriber_profiles LEFT JOIN ({LAST_WATCH_DATES}) USING (subscriber_id)
    WHERE last_watch_date IS NULL OR last_watch_date < '2024-01-30'"""

DAILY_TOTALS = """
    SELECT session_start::DATE AS run_date, subscriber_id,
           sum(duration_minutes)::BIGINT AS total_watch_time_minutes, count(*) AS session_count
    FROM viewing_sessions WHERE duration_minutes >= 0 AND session_start IS NOT NULL GROUP BY ALL"""

STAMPED_DAILY_TOTALS = f"SELECT *, now() AS run_ts FROM ({DAILY_TOTALS})"

DAILY_CANDIDATES = f"""
    SELECT t.*, name AS subscriber_name, subscription_plan
    FROM ({DAILY_TOTALS}) t JOIN subscriber_profiles USING (subscriber_id)"""

VIEWS_WITH_RUN_PARAMETERS = f"""
    SELECT *, DATE '2024-01-15' AS execution_date, DATE '2024-01-15' AS week_end
    FROM ({WEEKLY_VIEW_COUNTS}) WHERE week_start_date = '2024-01-08'"""

WEEKLY_VIEWS_WITH_TITLES = f"""
    SELECT * EXCLUDE (is_active)
    FROM ({WEEKLY_VIEW_COUNTS}) LEFT JOIN content_catalog USING (content_id)"""

_WEEKLY_RANKING = f"""
    SELECT *, dense_rank() OVER (PARTITION BY week_start_date ORDER BY view_count DESC) AS rank,
           row_number() OVER (PARTITION BY week_start_date ORDER BY view_count DESC, content_id)
               AS row_num
    FROM ({WEEKLY_VIEW_COUNTS})"""

WEEKLY_TITLE_RANKS = f"SELECT * EXCLUDE (row_num) FROM ({_WEEKLY_RANKING})"
WEEKLY_TITLE_POSITIONS = f"SELECT * EXCLUDE (rank) FROM ({_WEEKLY_RANKING})"

WEEKLY_TOP_FIVE_RANKS = f"""
    SELECT * REPLACE (rank::INT AS rank, row_num::INT AS row_num)
    FROM ({_WEEKLY_RANKING}) WHERE rank <= 5"""

MONTHLY_TITLE_REACH = """
    SELECT date_trunc('month', session_start_date)::DATE AS month_start_date, content_id,
           sum(duration_minutes)::BIGINT AS total_watch_time_minutes,
           count(DISTINCT subscriber_id) AS unique_viewers
    FROM viewing_sessions WHERE duration_minutes > 0 AND session_start_date IS NOT NULL
    GROUP BY ALL"""

MONTHLY_TOP_TITLES_OF_ALL_PLANS = f"""
    SELECT *, dense_rank() OVER (month ORDER BY total_watch_time_minutes DESC)::INT AS rank,
           row_number() OVER (month ORDER BY total_watch_time_minutes DESC, content_id)::INT
               AS row_num
    FROM ({MONTHLY_TITLE_REACH}) WHERE content_id IS NOT NULL
    WINDOW month AS (PARTITION BY month_start_date)
    QUALIFY row_num <= 20"""

MONTHLY_GATE_REPORT = f"""
    SELECT month_start_date, check_name, size AS row_count, observed,
           if(observed = if(check_name = 'row_count', 20, 0), 'pass', 'fail') AS status
    FROM (
        SELECT month_start_date, count(*) AS size, count(*) AS row_count,
               count(*) - count(content_id) AS content_id_not_null,
               count(*) - count(month_start_date) AS month_start_date_not_null,
               count(*) FILTER (total_watch_time_minutes <= 0) AS total_watch_time_minutes_in_range,
               count(*) FILTER (rank_position NOT BETWEEN 1 AND 20) AS rank_position_in_range,
               count(*) - count(DISTINCT rank_position) AS rank_position_unique
        FROM ({MONTHLY_TOP_TWENTY}) GROUP BY month_start_date
    ) UNPIVOT (observed FOR check_name IN (COLUMNS(* EXCLUDE (month_start_date, size))))"""


def _late_arrivals_sql(unit: str) -> str:
    return f"""
    SELECT (period_end - INTERVAL 1 {unit})::DATE AS period_start, period_end,
           count(*) AS arrived_rows,
           count(*) FILTER (session_start_date < period_end) AS rows_behind
    FROM (SELECT *, date_trunc('{unit}', ingested_at)::DATE AS period_end FROM viewing_sessions)
    GROUP BY period_end"""


ARRIVALS_BEHIND_DAILY_RUN = _late_arrivals_sql("day")
ARRIVALS_BEHIND_WEEKLY_RUN = _late_arrivals_sql("week")
ARRIVALS_BEHIND_MONTHLY_RUN = _late_arrivals_sql("month")
