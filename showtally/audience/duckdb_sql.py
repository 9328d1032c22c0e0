"""What the audience queries return, stated in DuckDB SQL. The tests compare the two."""

from showtally.plans.duckdb_sql import WEEKLY_VIEW_COUNTS
from showtally.quality.duckdb_sql import REPORTING_DAYS

_WATCH_DAYS = """
    SELECT DISTINCT subscriber_id, session_start_date AS day FROM viewing_sessions
    WHERE subscriber_id IS NOT NULL AND session_start_date IS NOT NULL"""

_MONTHLY_SESSIONS = """
    SELECT *, date_trunc('month', session_start_date)::DATE AS month_start_date
    FROM viewing_sessions WHERE session_start_date IS NOT NULL AND duration_minutes > 0"""

TITLE_GENRES = """
    SELECT content_id, min(lower(genre)) AS genre FROM content_catalog
    WHERE genre IS NOT NULL GROUP BY ALL"""

ROLLING_ACTIVE_VIEWERS = f"""
    SELECT run_date,
           count(DISTINCT subscriber_id) FILTER (day = run_date) AS viewers_1d,
           count(DISTINCT subscriber_id) FILTER (day >= run_date - 6) AS viewers_7d,
           count(DISTINCT subscriber_id) AS viewers_30d
    FROM ({REPORTING_DAYS}) LEFT JOIN ({_WATCH_DAYS}) ON day BETWEEN run_date - 29 AND run_date
    GROUP BY ALL"""

WEEKLY_RETENTION_COHORTS = f"""
    WITH days AS ({_WATCH_DAYS}),
    cohorts AS (
        SELECT subscriber_id, date_trunc('week', min(day))::DATE AS cohort_week,
               count(*) OVER (PARTITION BY cohort_week) AS cohort_size
        FROM days GROUP BY subscriber_id
    )
    SELECT cohort_week, ((day - cohort_week) // 7)::INT AS weeks_since, cohort_size,
           count(DISTINCT subscriber_id) AS active_viewers,
           active_viewers / cohort_size AS retention
    FROM days JOIN cohorts USING (subscriber_id) GROUP BY 1, 2, 3"""

RETURNS_AFTER_INACTIVITY = f"""
    SELECT subscriber_id, day AS return_date,
           lag(day) OVER (PARTITION BY subscriber_id ORDER BY day) AS last_watch_date,
           (day - last_watch_date)::INT AS gap_days
    FROM ({_WATCH_DAYS}) QUALIFY gap_days > 30"""

CHURN_HISTORY_POINT_IN_TIME = f"""
    SELECT run_date, subscription_plan,
           count(*) FILTER (day IS NULL) AS never_watched,
           count(*) FILTER (run_date - day > 30) AS lapsed,
           count(*) FILTER (run_date - day <= 30) AS recent
    FROM (
        SELECT *, unnest((SELECT list(run_date) FROM ({REPORTING_DAYS}))) AS run_date
        FROM subscriber_profiles WHERE NOT is_active
    ) p
    ASOF LEFT JOIN ({_WATCH_DAYS}) d ON p.subscriber_id = d.subscriber_id AND run_date >= day
    GROUP BY ALL"""

LAST_TITLE_BEFORE_CHURN = """
    SELECT p.subscriber_id, churn_date, content_id, session_start AS last_session_start,
           (churn_date - session_start::DATE)::INT AS days_before_churn
    FROM subscriber_profiles p
    LEFT JOIN viewing_sessions s ON s.subscriber_id = p.subscriber_id
        AND content_id IS NOT NULL AND session_start::DATE <= churn_date
    WHERE NOT is_active AND p.subscriber_id IS NOT NULL AND churn_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.subscriber_id, churn_date ORDER BY session_start DESC, content_id
    ) = 1"""

RANK_ALL_SUBSCRIBERS = """
    SELECT subscriber_id, sum(duration_minutes)::BIGINT AS total_watch_time_minutes,
           count(*) AS session_count,
           dense_rank() OVER (ORDER BY total_watch_time_minutes DESC) AS watch_time_rank,
           row_number() OVER (ORDER BY total_watch_time_minutes DESC, subscriber_id) AS row_num
    FROM viewing_sessions WHERE subscriber_id IS NOT NULL AND duration_minutes >= 0
    GROUP BY subscriber_id"""

LONGEST_SESSIONS_PREVIEW = """
    SELECT row_number() OVER (
               ORDER BY duration_minutes DESC, session_start, session_id, subscriber_id, content_id
           )::INT AS row_num,
           duration_minutes, session_start, session_id, subscriber_id, content_id
    FROM viewing_sessions QUALIFY row_num <= 10"""

TOP_TITLES_PER_GENRE = f"""
    SELECT month_start_date, genre,
           row_number() OVER (genre_month ORDER BY minutes DESC, content_id)::INT AS rank_position,
           dense_rank() OVER (genre_month ORDER BY minutes DESC)::INT AS watch_time_dense_rank,
           content_id, minutes AS total_watch_time_minutes, unique_viewers
    FROM (
        SELECT month_start_date, genre, content_id, sum(duration_minutes)::BIGINT AS minutes,
               count(DISTINCT subscriber_id) AS unique_viewers
        FROM ({_MONTHLY_SESSIONS}) JOIN ({TITLE_GENRES}) USING (content_id) GROUP BY ALL
    )
    WINDOW genre_month AS (PARTITION BY month_start_date, genre)
    QUALIFY rank_position <= 10"""

WEEKLY_RANK_MOVERS = f"""
    WITH ranked AS (
        SELECT *, dense_rank() OVER (PARTITION BY week_start_date ORDER BY view_count DESC)::INT
                      AS view_count_rank
        FROM ({WEEKLY_VIEW_COUNTS})
    )
    SELECT w.*, p.view_count AS previous_view_count, p.view_count_rank AS previous_rank,
           p.view_count_rank - w.view_count_rank AS rank_gain,
           CASE WHEN w.week_start_date = min(w.week_start_date) OVER (PARTITION BY w.content_id)
                    THEN 'new'
                WHEN rank_gain IS NULL THEN 'back'
                WHEN rank_gain > 0 THEN 'up' WHEN rank_gain < 0 THEN 'down' ELSE 'same'
           END AS movement
    FROM ranked w LEFT JOIN ranked p
        ON p.content_id = w.content_id AND p.week_start_date = w.week_start_date - 7"""


def _leaderboard_sql(name: str, condition: str) -> str:
    return f"""
    SELECT session_start::DATE AS run_date, subscriber_id,
           row_number() OVER (
               PARTITION BY run_date ORDER BY sum(duration_minutes) DESC, subscriber_id
           )::INT AS {name}_position,
           sum(duration_minutes)::BIGINT AS {name}_minutes
    FROM viewing_sessions SEMI JOIN subscriber_profiles USING (subscriber_id)
    WHERE session_start IS NOT NULL AND duration_minutes >= 0 AND {condition}
    GROUP BY 1, 2 QUALIFY {name}_position <= 10"""


LATE_SESSION_RESTATEMENTS = f"""
    WITH first_board AS ({_leaderboard_sql("first", "ingested_at < session_start::DATE + INTERVAL 31 HOUR")}),
    final_board AS ({_leaderboard_sql("final", "true")})
    SELECT * FROM first_board FULL JOIN final_board USING (run_date, subscriber_id)
    WHERE first_position IS DISTINCT FROM final_position
       OR first_minutes IS DISTINCT FROM final_minutes"""

WATCH_TIME_CUBE = f"""
    SELECT month_start_date, subscription_plan, genre, count(*) AS session_count,
           sum(duration_minutes)::BIGINT AS total_watch_time_minutes,
           count(DISTINCT subscriber_id) AS unique_viewers
    FROM (
        SELECT month_start_date, subscriber_id, duration_minutes,
               coalesce(plan, 'unknown') AS subscription_plan, coalesce(genre, 'unknown') AS genre
        FROM ({_MONTHLY_SESSIONS})
        LEFT JOIN ({TITLE_GENRES}) USING (content_id)
        LEFT JOIN (SELECT subscriber_id, min(lower(subscription_plan)) AS plan
                   FROM subscriber_profiles GROUP BY ALL) USING (subscriber_id)
    )
    GROUP BY CUBE (month_start_date, subscription_plan, genre) HAVING count(*) > 0"""

VIEWING_SITTINGS = """
    WITH played AS (
        SELECT DISTINCT subscriber_id, session_start, session_end, content_id
        FROM viewing_sessions WHERE subscriber_id IS NOT NULL AND session_end >= session_start
    ), flagged AS (
        SELECT *, session_start > max(session_end) OVER (
                      PARTITION BY subscriber_id ORDER BY session_start
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                  ) + INTERVAL 30 MINUTE AS after_pause
        FROM played
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause)
                      OVER (PARTITION BY subscriber_id ORDER BY session_start) AS sitting
        FROM flagged
    )
    SELECT subscriber_id, min(session_start) AS sitting_start, max(session_end) AS sitting_end,
           count(*) AS session_count, count(DISTINCT content_id) AS title_count
    FROM numbered GROUP BY subscriber_id, sitting"""

PEAK_CONCURRENT_SESSIONS = """
    WITH played AS (
        SELECT DISTINCT session_id, subscriber_id, session_start, session_end
        FROM viewing_sessions WHERE session_end > session_start
    ), steps AS (
        SELECT session_start AS instant, 1 AS change FROM played
        UNION ALL SELECT session_end, -1 FROM played
        UNION ALL SELECT unnest(range(session_start::DATE, session_end, INTERVAL 1 DAY)), 0
                  FROM played
    ), levels AS (
        SELECT instant, sum(sum(change)) OVER (ORDER BY instant)::BIGINT AS playing
        FROM steps GROUP BY instant
    )
    SELECT instant::DATE AS play_date, playing AS peak_sessions, instant AS peak_at
    FROM levels WHERE playing > 0
    QUALIFY row_number() OVER (PARTITION BY play_date ORDER BY playing DESC, instant) = 1"""

CO_VIEWED_TITLES = """
    WITH views AS (
        SELECT subscriber_id, content_id, count(*) OVER (PARTITION BY content_id) AS audience
        FROM viewing_sessions
        WHERE subscriber_id IS NOT NULL AND content_id IS NOT NULL AND duration_minutes > 0
        GROUP BY subscriber_id, content_id
    )
    SELECT a.content_id,
           row_number() OVER (PARTITION BY a.content_id ORDER BY count(*) DESC, b.content_id)::INT
               AS row_num,
           b.content_id AS other_content_id, count(*) AS shared_viewers,
           count(*) / (a.audience + b.audience - count(*)) AS overlap
    FROM views a JOIN views b ON a.subscriber_id = b.subscriber_id AND a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, a.audience, b.audience
    QUALIFY row_num <= 10"""
