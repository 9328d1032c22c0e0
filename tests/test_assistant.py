"""All replies and requests in this module are synthetic test data."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from showtally.assistant import changes, progress, replies, saved_jobs
from tests.support import make_df, tuples


def make_replies_df(spark, agent, texts):
    rows = [
        (reply_id, 1, agent, 0, text, "2024-01-01")
        for reply_id, text in enumerate(texts)
    ]
    return make_df(spark, "agent_replies", rows * 2)


def test_parse_status_follows_strict_json_rules(spark):
    expected = {
        '{"a":1}': "ok",
        ' \r\n{"a":1,"a":{"b":1,"b":2}}\t': "ok",
        'Sure: {"a":1} done': "recovered",
        '[{"a":"}"}]': "recovered",
        '\x0c{"a":1}': "recovered",
        '{"a":1} {"a":2}': "malformed",
        '{"a":1},{"a":2}': "malformed",
        '{"a":1}] [{"a":2}': "malformed",
        '{"a":1,}': "malformed",
        "{'a':1}": "malformed",
        '{"a":NaN}': "malformed",
        '{"a":01}': "malformed",
        '{"a":"line\nend"}': "malformed",
        "{" * 200_000: "no_json",
        "} {": "no_json",
        None: "no_json",
    }
    labelled_df = replies.label_parse_status(make_replies_df(spark, "qa", expected))
    assert dict(tuples(labelled_df, "reply", "parse_status")) == expected


def test_json_fields_are_not_coerced_and_last_duplicate_key_wins(spark):
    text = r"""{"type": 7, "pipeline_name": "a", "pipeline_name": "é\n", "Logic": "x",
                "input_tables": ["t", 1, null, ["u"], "t"], "assumptions": "[\"v\"]"}"""
    specs_df = replies.job_specs(make_replies_df(spark, "analyst", [text]))
    actual = tuples(
        specs_df,
        "spec_type",
        "job_name",
        "logic",
        "input_tables",
        "assumptions",
        "error",
    )
    assert actual == [(None, "é\n", None, ["t", None, None, None, "t"], None, None)]


def test_verdict_is_derived_from_findings_not_reported_status(spark):
    texts = [
        '{"overall_status": "pass", "critical": [7]}',
        '{"warnings": [{}], "critical": "x"}',
        "",
    ]
    verdicts_df = replies.review_verdicts(make_replies_df(spark, "qa", texts))
    actual = tuples(verdicts_df, "reply_id", "verdict", "agrees")
    assert actual == [(0, "fail", False), (1, "pass", False), (2, "error", True)]


def logged(spark, *rows):
    """Build replies from (request_id, agent, fix_round, minute, body) tuples, with descending IDs."""
    return make_df(
        spark,
        "agent_replies",
        [
            (
                -i,
                request_id,
                agent,
                fix_round,
                json.dumps(body),
                f"2024-01-01 00:{minute:02}",
            )
            for i, (request_id, agent, fix_round, minute, body) in enumerate(rows)
        ],
    )


def make_saves_df(spark, *rows):
    """Build a saved_files DataFrame from (save_id, filename, content, minute) tuples."""
    records = [
        (save_id, 1, filename, content, f"2024-01-01 00:{minute:02}")
        for save_id, filename, content, minute in rows
    ]
    return make_df(spark, "saved_files", records)


def test_outcome_uses_last_fix_round_regardless_of_reply_time(spark):
    replies_df = logged(
        spark,
        (1, "analyst", 0, 1, {"pipeline_name": "by id"}),
        (1, "analyst", 0, 1, {"pipeline_name": "smaller id"}),
        (1, "builder", 1, 3, "unreadable"),
        (1, "qa", 1, 4, {"critical": [{}]}),
        (1, "qa", 0, 9, {}),
    )
    requests_df = make_df(spark, "build_requests", [(1,), (2,)])
    assert tuples(
        progress.get_request_outcomes(requests_df, replies_df.union(replies_df))
    ) == [
        (1, "by id", "error", "fail", 5, 1, "2024-01-01 00:09:00"),
        (2, None, None, None, 0, 0, None),
    ]


def test_fix_progress_compares_against_previous_parseable_review(spark):
    def make_review(*findings):
        return {
            "critical": [{"file": file, "issue": issue} for file, issue in findings]
        }

    replies_df = logged(
        spark,
        (1, "qa", 0, 1, make_review("ax", "ax", "ay", "bx")),
        (1, "qa", 1, 2, "unreadable"),
        (1, "qa", 2, 3, make_review("ax", "aX")),
        (1, "qa", 2, 4, "unreadable"),
        (2, "qa", 1, 1, make_review("ax")),
    )
    assert tuples(progress.compute_fix_progress(replies_df)) == [(1, 2, 0, 2, 1, 1)]


def test_claimed_files_match_saves_at_or_before_reply_time(spark):
    claims = {"files_created": ["now", "now", "later", "wiped"]}
    other_request_claims = {"files_created": ["now"]}
    replies_df = logged(
        spark, (1, "builder", 0, 5, claims), (2, "builder", 0, 5, other_request_claims)
    )
    saves = [
        (1, "now", "x", 5),
        (2, "later", "x", 6),
        (3, "wiped", "x", 1),
        (4, "wiped", "", 1),
    ]
    assert tuples(
        progress.verify_claimed_files(replies_df, make_saves_df(spark, *saves))
    ) == [
        (-1, "now", 1, "other_request"),
        (0, "later", None, "missing"),
        (0, "now", 1, "saved"),
        (0, "wiped", 4, "empty"),
    ]


def test_validate_jobs_checks_latest_files_against_latest_spec(spark):
    spec = {
        "pipeline_name": "j",
        "output_table": "gold.out",
        "input_tables": ["src", "other"],
    }
    replies_df = logged(
        spark,
        (1, "analyst", 0, 1, {"pipeline_name": "j", "output_table": "older"}),
        (1, "analyst", 0, 2, spec | {"schedule": "0 7 * * *"}),
    )
    saves_df = make_saves_df(
        spark,
        (1, "j.sql", "SELECT\n* FROM src -- gold.outs", 1),
        (2, "j_dag.py", "run(other", 1),
        (3, "j_dag.py", "run(", 1),
        (4, "j_config.yml", "a: [1", 1),
    )
    assert tuples(
        saved_jobs.validate_jobs(replies_df, saves_df), "rule", "subject"
    ) == [
        ("input_not_named", "other"),
        ("missing_file", "j_notebook.py"),
        ("output_not_named", "gold.out"),
        ("schedule_not_named", "0 7 * * *"),
        ("selects_all_columns", "j.sql"),
        ("syntax_error", "j_config.yml"),
        ("syntax_error", "j_dag.py"),
    ]


def test_file_changes_diff_lines_against_previous_save(spark, any_limits):
    saves_df = make_saves_df(
        spark,
        (9, "a", "x\r\ny\n\nx\n", 1),
        (2, "a", "x\ny\n\nx", 2),
        (3, "a", "new\nx\ny\n\nx\r", 2),
        (4, "a", "", 3),
        (5, "a", "\n", 4),
        (6, "A", "x\x0by\u2028z", 5),
    )
    columns = (
        "save_id",
        "previous_save_id",
        "lines_kept",
        "lines_added",
        "lines_removed",
    )
    assert tuples(changes.compute_file_changes(saves_df), *columns) == [
        (2, 9, 4, 0, 0),
        (3, 2, 3, 2, 1),
        (4, 3, 0, 0, 5),
        (5, 4, 0, 1, 0),
        (6, None, 0, 1, 0),
        (9, None, 0, 4, 0),
    ]


@given(st.text("abc"), st.text("abc"), st.integers(1, 9))
def test_lcs_length_matches_dynamic_programming_reference(old, new, block_size):
    row = [0] * (len(new) + 1)
    for old_line in old:
        prev_row, row = row, [0]
        for i, new_line in enumerate(new):
            row.append(
                prev_row[i] + 1
                if old_line == new_line
                else max(prev_row[i + 1], row[i])
            )
    assert (
        changes.common_subsequence_length(list(old), list(new), block_size) == row[-1]
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", ["audit_file_changes"])
def test_diff_counts_reconcile_with_current_and_previous_line_counts(ask):
    expected_sql = """
        SELECT save_id, lag(save_id) OVER saves AS previous_save_id,
               len(string_split(content, chr(10))) - (content[-1] IN ('', chr(10)))::INT AS lines,
               lag(lines, 1, 0) OVER saves AS lines_before
        FROM saved_files WINDOW saves AS (PARTITION BY filename ORDER BY saved_at, save_id)"""
    actual_sql = """
        SELECT save_id, previous_save_id, lines_kept + lines_added AS lines,
               lines_kept + lines_removed AS lines_before
        FROM result"""
    assert ask(f"{actual_sql} ORDER BY 1") == ask(f"{expected_sql} ORDER BY 1")
