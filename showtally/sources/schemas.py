"""Declared schemas of the input tables.

Timestamps are timezone-naive and represent UTC. The three viewing tables have no upstream
constraints: any of their keys may be null or duplicated.
"""

SESSIONS = "viewing_sessions"
PROFILES = "subscriber_profiles"
CATALOG = "content_catalog"
JOB_RUNS = "job_runs"
QUALITY_CHECKS = "quality_checks"
REQUESTS = "build_requests"
REPLIES = "agent_replies"
SAVED_FILES = "saved_files"
CHUNKS = "kb_chunks"
SEARCHES = "search_queries"
SENTENCE_MODELS = "sentence_models"
DOCUMENTS = "documents"

# Partition column written by the session loader: the date of ``session_start``.
START_DAY = "start_day"

SCHEMAS = {
    SESSIONS: """
        session_id bigint, subscriber_id bigint, content_id bigint,
        session_start timestamp_ntz, session_end timestamp_ntz,
        session_start_date date, session_date date,
        duration_minutes bigint, ingested_at timestamp_ntz""",
    PROFILES: """
        subscriber_id bigint, name string, subscription_plan string,
        is_active boolean, churn_date date""",
    CATALOG: """
        content_id bigint, title string, genre string, content_type string,
        release_year int, is_active boolean""",
    JOB_RUNS: "run_id bigint, job string, run_date string, top_n int, triggered_at timestamp_ntz",
    QUALITY_CHECKS: """
        check_id bigint, check_name string, table_name string, check_type string,
        column_name string, expected bigint, min_value bigint, max_value bigint,
        severity string""",
    REQUESTS: "request_id bigint, request_text string, requested_at timestamp_ntz",
    REPLIES: """
        reply_id bigint, request_id bigint, agent string, fix_round int,
        reply string, replied_at timestamp_ntz""",
    SAVED_FILES: """
        save_id bigint, request_id bigint, filename string, content string,
        saved_at timestamp_ntz""",
    CHUNKS: """
        chunk_id string, filename string, chunk_index int, total_chunks int,
        document string, embedding array<float>""",
    SEARCHES: "query_id bigint, query_text string, embedding array<float>",
    SENTENCE_MODELS: "model_id bigint, tokenizer_json string, model_onnx binary",
    DOCUMENTS: "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
