"""All requests, files and model responses in this module are synthetic test data."""

import json

import pytest

from showtally.assistant.agents import ModelAgents
from showtally.assistant.workflow import handle_requests, job_files
from showtally.retrieval.index import KnowledgeIndex
from tests.support import make_df, tuples

LONG_FILE = "-- keep this line\n" * 400 + "limit 10\n"
STORED_FILES = {
    f"{job}.sql": LONG_FILE for job in ("job_a", "job_b", "job_c", "job_d", "job_e")
}
STORED_FILES["job_a_dag.py"] = "run()"

# (request text, mock spec scenario, mock build scenario, expected status, expected reason substring)
WORKFLOW_STEPS = [
    ("Raise the limit in job_a.sql", "existing job_a", "edit", "applied", None),
    (
        "Also lower it in JOB_A",
        "existing job_a",
        "edit",
        "conflict",
        "request 0 concerns",
    ),
    ("Change job_b", "existing job_c", "edit", "unresolved", "name the job"),
    ("Rewrite job_b", "existing job_b", "create", "failed", "replaces a whole file"),
    ("Tidy job_c", "existing job_c", "vague edit", "failed", "exactly one place"),
    ("Extend job_d by what is unmet", "existing job_d", "edit", "failed", "not met"),
    (
        "Change indexed_only",
        "existing indexed_only",
        "edit",
        "unresolved",
        "not stored",
    ),
    ("A fresh report", "new job_e", "create", "conflict", "name is taken"),
    ("Another report", "new fresh", "broken python", "applied", None),
    ("A stray report", "new stray", "foreign", "failed", "not the job's"),
    ("A crashing report", "new crash", "nothing", "failed", "did not succeed"),
    ("Something nice", "question", "create", "unresolved", "Which table?"),
    ("Gibberish", "unreadable", "create", "unresolved", "no usable specification"),
    (" ", "new blank", "create", "unresolved", "blank"),
]


@pytest.fixture(scope="module")
def agents():
    scenarios = {text: (spec, build) for text, spec, build, *_ in WORKFLOW_STEPS}

    def mock_spec_response(task):
        spec, build = scenarios[task["request_text"]]
        if " " not in spec:
            return (
                {"questions": ["Which table?"]} if spec == "question" else "I cannot."
            )
        return dict(zip(("type", "pipeline_name"), spec.split()), logic=build)

    def mock_build_response(task):
        job_name = task["spec"]["job_name"]
        scenario = task["spec"]["logic"]
        sql_file = f"{job_name}.sql"
        dag_file = f"{job_name}_dag.py"
        changes = {
            "edit": {
                "edits": [{"filename": sql_file, "old": "limit 1", "new": "limit 11"}]
            },
            "vague edit": {"edits": [{"filename": sql_file, "old": "keep", "new": ""}]},
            "create": {"files": [{"filename": sql_file, "content": "select 1"}]},
            "foreign": {"files": [{"filename": "job_e_dag.py", "content": "run()"}]},
            "broken python": {"files": [{"filename": dag_file, "content": "run("}]},
        }
        if scenario == "broken python" and task["faults"]:
            changes[scenario] = {
                "edits": [{"filename": dag_file, "old": "(", "new": "()"}]
            }
        return (
            {"status": "success", **changes[scenario]} if scenario in changes else None
        )

    def mock_model_response(prompt):
        task = json.loads(prompt.rpartition("\n\n")[2])
        if "spec" not in task:
            return mock_spec_response(task)
        if "faults" in task:
            return mock_build_response(task)
        return {"meets_request": "unmet" not in task["request_text"]}

    return ModelAgents(
        lambda prompts: [json.dumps(mock_model_response(prompt)) for prompt in prompts]
    )


def test_applies_only_validated_requests_to_their_target_files(spark, tmp_path, agents):
    files_table = job_files(spark, f"{tmp_path}/files", 2)
    index = KnowledgeIndex(spark, f"{tmp_path}/kb")
    schema = "filename string, content string, request_id bigint"
    files_table.upsert(make_df(spark, schema, STORED_FILES.items()), ["filename"])
    index.replace_files(
        make_df(
            spark, schema, [*STORED_FILES.items(), ("indexed_only.sql", "select 2")]
        )
    )
    unchanged_filter = "filename NOT IN ('job_a.sql', 'fresh_dag.py')"
    index_rows_before = tuples(index.read().where(unchanged_filter))

    rows = [
        (request_id, text, "2024-01-01")
        for request_id, (text, *_) in enumerate(WORKFLOW_STEPS)
    ]
    requests_df = make_df(spark, "build_requests", rows)
    outcomes = sorted(
        handle_requests(requests_df, agents, index, files_table, max_fixes=1).collect()
    )
    for outcome, (*_, status, reason) in zip(outcomes, WORKFLOW_STEPS, strict=True):
        assert outcome.status == status and (reason or "") in (
            outcome.reason or ""
        ), outcome
    assert [(outcomes[i].fix_rounds, outcomes[i].files_changed) for i in (0, 5, 8)] == [
        (0, ["job_a.sql"]),
        (1, None),
        (1, ["fresh_dag.py"]),
    ]
    expected = STORED_FILES | {
        "job_a.sql": LONG_FILE.replace("10", "110"),
        "fresh_dag.py": "run()",
    }
    assert dict(tuples(files_table.read(), "filename", "content")) == expected
    assert tuples(index.read().where(unchanged_filter)) == index_rows_before
    assert (
        index.read().where("document LIKE ANY ('%limit 110', '%fresh_dag%')").count()
        == 2
    )

    rerun_df = handle_requests(
        requests_df.where("request_id < 2"), agents, index, files_table, max_fixes=0
    )
    assert tuples(rerun_df, "request_id", "status") == [(0, "conflict"), (1, "applied")]
