"""What the reply queries return, stated in DuckDB SQL. The tests compare the two.

DuckDB reads JSON more leniently than the standard does, and takes the first of a repeated member
name. The helpers at the top make up for both.
"""

from showtally.retrieval.duckdb_sql import LATEST_SAVES, WORD_PATTERN


def _json_field(value: str, name: str) -> str:
    return f"""(SELECT last(value ORDER BY id) FROM json_each({value})
                WHERE key = '{name}' AND json_type({value}) = 'OBJECT')"""


def _as_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def _as_array(value: str) -> str:
    return (
        f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END"
    )


def _as_string_array(value: str) -> str:
    return f"list_transform({_as_array(value)}, lambda item: {_as_string('item')})"


_PARSED = r"""
    SELECT *, CASE WHEN json_valid(span) AND NOT regexp_matches(
                  regexp_replace(span, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
              THEN span::JSON END AS object
    FROM (SELECT DISTINCT *, nullif(regexp_extract(reply, '(?s)\{.*\}'), '') AS span
          FROM agent_replies)"""


def _agent_replies_sql(agent: str, *members: str) -> str:
    """One agent's replies, with each named member as raw JSON in a column ``m_<name>``."""
    columns = ", ".join(
        f"{_json_field('object', name)} AS m_{name}" for name in members
    )
    return f"(SELECT *, {columns} FROM ({_PARSED}) WHERE agent = '{agent}')"


_SPEC_STRING_FIELDS = ("output_table", "schedule", "logic", "language", "existing_file")
_ANALYST = _agent_replies_sql(
    "analyst",
    "type",
    "pipeline_name",
    "input_tables",
    *_SPEC_STRING_FIELDS,
    "assumptions",
    "explanation",
)
_BUILDER = _agent_replies_sql(
    "builder", "status", "pipeline_name", "files_created", "summary", "error"
)
_QA = _agent_replies_sql(
    "qa",
    "overall_status",
    "pipeline_name",
    "summary",
    "critical",
    "warnings",
    "suggestions",
)
_LATEST_FIRST = "replied_at DESC, reply_id DESC"
_REPLY_TIMES = (
    "(SELECT DISTINCT reply_id, fix_round AS attempt, replied_at FROM agent_replies)"
)

EXTRACT_JSON_REPLIES = rf"""
    SELECT reply_id, agent,
           CASE WHEN span IS NULL THEN 'no_json' WHEN object IS NULL THEN 'malformed'
                WHEN trim(reply, e' \t\n\r') = span THEN 'ok' ELSE 'recovered' END AS parse_status,
           if(object IS NULL, NULL, span) AS json_text, reply
    FROM ({_PARSED})"""

LOAD_JOB_SPECS = f"""
    SELECT reply_id, request_id, {_as_string("m_type")} AS spec_type,
           {_as_string("m_pipeline_name")} AS job_name, {_as_string_array("m_input_tables")} AS input_tables,
           {", ".join(f"{_as_string('m_' + name)} AS {name}" for name in _SPEC_STRING_FIELDS)},
           {_as_string_array("m_assumptions")} AS assumptions, {_as_string("m_explanation")} AS explanation,
           if(object IS NULL, 'Could not parse analyst response', NULL) AS error,
           if(object IS NULL, reply, NULL) AS raw
    FROM {_ANALYST}"""

LOAD_BUILD_RESULTS = f"""
    SELECT reply_id, request_id, fix_round,
           if(object IS NULL, 'error', {_as_string("m_status")}) AS status,
           if(object IS NULL, '', {_as_string("m_pipeline_name")}) AS job_name,
           if(object IS NULL, [], {_as_string_array("m_files_created")}) AS files_created,
           if(object IS NULL, '', {_as_string("m_summary")}) AS summary,
           CASE WHEN span IS NULL THEN 'No JSON found in builder response'
                WHEN object IS NULL THEN 'Could not parse builder response'
                ELSE {_as_string("m_error")} END AS error
    FROM {_BUILDER}"""

LOAD_REVIEW_VERDICTS = f"""
    SELECT reply_id, request_id, fix_round, job_name,
           CASE WHEN object IS NULL THEN 'error' WHEN critical_count > 0 THEN 'fail' ELSE 'pass' END
               AS verdict,
           stated_status, stated_status IS NOT DISTINCT FROM verdict AS agrees,
           critical_count, warning_count, suggestion_count, summary
    FROM (
        SELECT *, {_as_string("m_pipeline_name")} AS job_name,
               if(object IS NULL, 'error', {_as_string("m_overall_status")}) AS stated_status,
               coalesce(json_array_length(m_critical), 0)::INT AS critical_count,
               coalesce(json_array_length(m_warnings), 0)::INT AS warning_count,
               coalesce(json_array_length(m_suggestions), 0)::INT AS suggestion_count,
               if(object IS NULL, reply, {_as_string("m_summary")}) AS summary
        FROM {_QA}
    )"""

FLATTEN_FINDINGS = f"""
    WITH lists AS (
        SELECT *, unnest(['critical', 'warning', 'suggestion']) AS severity,
               unnest([m_critical, m_warnings, m_suggestions]) AS listed
        FROM {_QA}
    ), items AS (
        SELECT *, unnest({_as_array("listed")}) AS finding,
               generate_subscripts({_as_array("listed")}, 1) AS place
        FROM lists
    ), members AS (
        SELECT *, {_json_field("finding", "file")} AS m_file, {_json_field("finding", "issue")} AS m_issue,
               {_json_field("finding", "suggestion")} AS m_suggestion
        FROM items
    )
    SELECT reply_id, severity, (place - 1)::INT AS finding_index, request_id,
           {_as_string("m_pipeline_name")} AS job_name,
           coalesce({_as_string("m_file")}, '') AS file, coalesce({_as_string("m_issue")}, '') AS issue,
           coalesce({_as_string("m_suggestion")}, '') AS suggestion
    FROM members"""


def _latest_per_request_sql(table: str, column: str) -> str:
    return f"""
    (SELECT request_id, {column} FROM ({table}) JOIN {_REPLY_TIMES} USING (reply_id)
     QUALIFY row_number() OVER (
         PARTITION BY request_id ORDER BY attempt DESC, {_LATEST_FIRST}
     ) = 1)"""


REQUEST_OUTCOMES = f"""
    SELECT request_id, job_name, status AS build_status, verdict,
           count(DISTINCT reply_id) AS reply_count, coalesce(max(fix_round), 0) AS fix_rounds,
           max(replied_at) AS last_reply_at
    FROM build_requests
    LEFT JOIN {_latest_per_request_sql(LOAD_JOB_SPECS, "job_name")} USING (request_id)
    LEFT JOIN {_latest_per_request_sql(LOAD_BUILD_RESULTS, "status")} USING (request_id)
    LEFT JOIN {_latest_per_request_sql(LOAD_REVIEW_VERDICTS, "verdict")} USING (request_id)
    LEFT JOIN agent_replies USING (request_id)
    GROUP BY ALL"""

FIX_ROUND_PROGRESS = f"""
    WITH kept AS (
        SELECT request_id, fix_round, coalesce(faults, []) AS faults
        FROM {_QA} LEFT JOIN (
            SELECT reply_id, list(DISTINCT [file, issue]) AS faults
            FROM ({FLATTEN_FINDINGS}) WHERE severity = 'critical' GROUP BY ALL
        ) USING (reply_id)
        WHERE object IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_id, fix_round ORDER BY {_LATEST_FIRST}) = 1
    )
    SELECT k.request_id, k.fix_round, p.fix_round AS previous_round,
           (len(p.faults) - len(list_intersect(k.faults, p.faults)))::INT AS resolved,
           len(list_intersect(k.faults, p.faults))::INT AS remaining,
           (len(k.faults) - len(list_intersect(k.faults, p.faults)))::INT AS introduced
    FROM kept k ASOF JOIN kept p ON k.request_id = p.request_id AND k.fix_round > p.fix_round"""

AUDIT_CLAIMED_FILES = f"""
    SELECT reply_id, c.filename, save_id,
           CASE WHEN save_id IS NULL THEN 'missing' WHEN content = '' THEN 'empty'
                WHEN s.request_id = c.request_id THEN 'saved' ELSE 'other_request' END AS status
    FROM (
        SELECT reply_id, request_id, replied_at,
               unnest(list_distinct({_as_string_array("m_files_created")})) AS filename
        FROM {_BUILDER}
    ) c LEFT JOIN saved_files s ON s.filename = c.filename AND saved_at <= replied_at
    QUALIFY row_number() OVER (
        PARTITION BY reply_id, c.filename ORDER BY saved_at DESC, save_id DESC
    ) = 1"""

LIST_SAVED_FILES = """
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY filename) AS row_num
    FROM (
        SELECT CASE WHEN ends_with(filename, '_notebook.py') THEN 'notebooks'
                    WHEN ends_with(filename, '.yml') THEN 'configs' ELSE 'pipelines' END AS folder,
               filename, count(*) AS save_count, max(saved_at) AS last_saved_at
        FROM saved_files GROUP BY ALL
    )"""

# What an inspection of the saved jobs finds, apart from syntax errors.
JOB_FAULTS = rf"""
    WITH specs AS (
        SELECT * FROM ({LOAD_JOB_SPECS}) JOIN {_REPLY_TIMES} USING (reply_id) WHERE job_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY {_LATEST_FIRST}) = 1
    ), files AS (
        SELECT job_name, wanted, content
        FROM (SELECT *, job_name || unnest(['.sql', '_dag.py', '_config.yml', '_notebook.py'])
                            AS wanted FROM specs)
        LEFT JOIN {LATEST_SAVES} ON filename = wanted AND regexp_full_match(job_name, '\w+')
    ), jobs AS (
        SELECT *, regexp_extract_all(text, '\w+(\.\w+)*') AS names
        FROM specs JOIN (SELECT job_name, coalesce(string_agg(content, chr(10)), '') AS text
                         FROM files GROUP BY ALL) USING (job_name)
    )
    SELECT job_name, 'critical' AS severity, 'missing_file' AS rule, wanted AS subject
        FROM files WHERE content IS NULL
    UNION SELECT job_name, 'critical', 'blank_file', wanted
        FROM files WHERE NOT regexp_matches(content, {WORD_PATTERN})
    UNION SELECT job_name, 'critical', 'output_not_named', output_table
        FROM jobs WHERE NOT list_contains(names, output_table)
    UNION SELECT job_name, 'warning', 'input_not_named', input
        FROM (SELECT *, unnest(input_tables) AS input FROM jobs)
        WHERE NOT list_contains(names, input)
    UNION SELECT job_name, 'warning', 'schedule_not_named', schedule
        FROM jobs WHERE NOT contains(text, schedule)
    UNION SELECT job_name, 'suggestion', 'selects_all_columns', wanted
        FROM files WHERE regexp_matches(content, '(?i)select[ \t\r\n]+\*')"""

RECURRING_FINDINGS = rf"""
    SELECT severity,
           row_number() OVER (
               PARTITION BY severity ORDER BY count(DISTINCT request_id) DESC, count(*) DESC, folded
           )::INT AS row_num,
           folded AS issue, count(DISTINCT request_id) AS request_count, count(*) AS finding_count
    FROM (
        SELECT *, trim(regexp_replace(
            translate(issue, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[ \t\n\r]+', ' ', 'g'), ' ') AS folded
        FROM ({FLATTEN_FINDINGS})
    )
    WHERE folded <> '' GROUP BY severity, folded QUALIFY row_num <= 20"""

_LINEAGE = f"""
    WITH RECURSIVE specs AS MATERIALIZED (
        SELECT * FROM ({LOAD_JOB_SPECS}) JOIN {_REPLY_TIMES} USING (reply_id)
        WHERE output_table IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY output_table ORDER BY {_LATEST_FIRST}) = 1
    ), edges AS MATERIALIZED (
        SELECT DISTINCT * FROM (SELECT unnest(input_tables) AS source, output_table AS target
                                FROM specs)
        WHERE source <> target
    ), nodes AS (SELECT output_table AS node FROM specs UNION SELECT source FROM edges)"""

TABLE_LINEAGE_CLOSURE = f"""
    {_LINEAGE}, paths(source, target, hops) USING KEY (source, target) AS (
        SELECT source, target, 1 FROM edges
        UNION ALL
        SELECT DISTINCT p.source, e.target, p.hops + 1
        FROM paths p JOIN edges e ON e.source = p.target
        WHERE NOT EXISTS (FROM recurring.paths r WHERE r.source = p.source AND r.target = e.target)
    )
    SELECT source AS upstream_table, target AS downstream_table, hops
    FROM paths WHERE source <> target"""

# Only a loop can give a walk as many edges as there are tables.
TABLE_REFRESH_ORDER = f"""
    {_LINEAGE}, walks(node, length) AS (
        SELECT node, 0 FROM nodes
        UNION
        SELECT target, length + 1 FROM walks JOIN edges ON source = node
        WHERE length < (SELECT count(*) FROM nodes)
    ), longest AS (
        SELECT node, max(length) AS length, max(length) = (SELECT count(*) FROM nodes) AS blocked
        FROM walks GROUP BY node
    )
    SELECT node AS table_name,
           (SELECT count(*) FROM edges WHERE target = node)::INT AS input_count,
           if(blocked, NULL, length) AS wave, blocked
    FROM longest"""
