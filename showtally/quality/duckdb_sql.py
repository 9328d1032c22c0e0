"""What the audit queries return, stated in DuckDB SQL. The tests compare the two."""

from showtally.quality.audits import KEYS

REPORTING_DAYS = """
    SELECT unnest(generate_series(DATE '2023-12-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE
        AS run_date"""


def _union_per_table(template: str) -> str:
    return " UNION ALL ".join(
        template.format(table=table, key=key) for table, key in KEYS.items()
    )


# Every cell of the viewing tables as (table_name, column_name, value).
_UNPIVOTED_VALUES = _union_per_table("""
    SELECT '{table}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))""")

TABLE_ROW_COUNTS = _union_per_table(
    "SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
)

CHECK_NOT_NULL = f"""
    SELECT table_name, column_name, count(cell) AS row_count,
           count(cell) - count(value) AS null_rows,
           CASE WHEN null_rows = 0 THEN 'pass'
                WHEN column_name IN ('session_id', 'subscriber_id', 'content_id') THEN 'fail'
                ELSE 'warn' END AS status
    FROM ({_union_per_table("SELECT '{table}' AS table_name, column_name FROM (DESCRIBE {table})")})
    LEFT JOIN (SELECT *, true AS cell FROM ({_UNPIVOTED_VALUES})) USING (table_name, column_name)
    GROUP BY table_name, column_name"""

CHECK_RANGES = """
    SELECT session_start_date, check_name, row_count, violations,
           if(violations = 0, 'pass', 'fail') AS status
    FROM (
        SELECT session_start_date, count(*) AS row_count,
               count(*) FILTER (duration_minutes < 0) AS not_negative,
               count(*) FILTER (coalesce(duration_minutes, 0) <= 0) AS positive,
               count(*) FILTER (duration_minutes NOT BETWEEN 1 AND 600) AS plausible
        FROM viewing_sessions GROUP BY ALL
    ) UNPIVOT (violations FOR check_name IN (not_negative, positive, plausible))"""

CHECK_UNIQUE_KEYS = _union_per_table("""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows
    FROM {table} t GROUP BY {key} HAVING count(*) > 1""")

CHECK_ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS column_name, {key} AS key_value, count(*) AS session_rows,
           min(session_start_date) AS first_seen, max(session_start_date) AS last_seen
    FROM viewing_sessions ANTI JOIN {table} USING ({key})
    WHERE {key} IS NOT NULL GROUP BY {key}"""
    for table, key in (
        ("content_catalog", "content_id"),
        ("subscriber_profiles", "subscriber_id"),
    )
)

SOURCE_VOLUME_GATE = f"""
    SELECT run_date, count(session_start) AS source_rows,
           count(*) FILTER (duration_minutes >= 0) AS valid_rows,
           if(valid_rows < 1, 'fail', 'pass') AS status
    FROM ({REPORTING_DAYS}) LEFT JOIN viewing_sessions ON session_start::DATE = run_date
    GROUP BY run_date"""

LEADERBOARD_SIZE_GATE = f"""
    SELECT run_date, count(subscriber_id) AS candidates,
           least(candidates, 10)::INT AS leaderboard_rows,
           CASE WHEN candidates = 0 THEN 'fail' WHEN candidates < 10 THEN 'warn' ELSE 'pass' END
               AS minimum_status,
           if(candidates >= 10, 'pass', 'fail') AS exact_status
    FROM ({REPORTING_DAYS}) LEFT JOIN (
        (SELECT DISTINCT session_start::DATE AS run_date, subscriber_id
         FROM viewing_sessions WHERE duration_minutes >= 0)
        JOIN subscriber_profiles USING (subscriber_id)
    ) USING (run_date)
    GROUP BY run_date"""

MONTHLY_EXCLUSION_AUDIT = """
    SELECT date_trunc('month', session_start_date)::DATE AS month_start_date, outcome,
           count(*) AS session_rows, sum(duration_minutes)::BIGINT AS total_minutes
    FROM (
        SELECT *, CASE
            WHEN session_start_date IS NULL THEN 'no_date'
            WHEN coalesce(duration_minutes, 0) <= 0 THEN 'bad_duration'
            WHEN NOT EXISTS (FROM subscriber_profiles p WHERE p.subscriber_id = s.subscriber_id)
                THEN 'unknown_subscriber'
            WHEN NOT EXISTS (FROM subscriber_profiles p WHERE p.subscriber_id = s.subscriber_id
                             AND is_active AND lower(subscription_plan) = 'premium')
                THEN 'not_premium'
            WHEN NOT EXISTS (FROM content_catalog c WHERE c.content_id = s.content_id)
                THEN 'unknown_content'
            WHEN NOT EXISTS (FROM content_catalog c WHERE c.content_id = s.content_id AND is_active)
                THEN 'inactive_content'
            ELSE 'counted' END AS outcome
        FROM viewing_sessions s
    ) GROUP BY ALL"""

RUN_CHECK_SUITE = f"""
    WITH tallies AS (SELECT *, count(*) AS n FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL),
    types AS ({_union_per_table("SELECT '{table}' AS table_name, * FROM (DESCRIBE {table})")}),
    measured AS (
        SELECT check_id,
               coalesce(sum(n) FILTER (value IS NULL), 0) AS null_rows,
               count(*) FILTER (n > 1) AS repeated,
               coalesce(sum(n) FILTER (TRY_CAST(value AS BIGINT) < min_value
                                       OR TRY_CAST(value AS BIGINT) > max_value), 0) AS outside
        FROM quality_checks LEFT JOIN tallies USING (table_name, column_name) GROUP BY ALL
    )
    SELECT check_id, check_name,
           CASE WHEN check_type = 'exact_count' AND expected IS NOT NULL THEN row_count
                WHEN column_type IS NULL THEN NULL
                WHEN check_type = 'null_check' THEN null_rows
                WHEN check_type = 'unique_check' THEN repeated
                WHEN check_type = 'range_check' AND column_type IN ('INTEGER', 'BIGINT')
                THEN outside END::BIGINT AS observed,
           CASE WHEN observed IS NULL THEN 'error'
                WHEN observed = if(check_type = 'exact_count', expected, 0) THEN 'pass'
                WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
    FROM quality_checks JOIN measured USING (check_id)
    LEFT JOIN types USING (table_name, column_name)
    LEFT JOIN ({TABLE_ROW_COUNTS}) USING (table_name)"""
