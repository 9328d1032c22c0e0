from pathlib import Path

import pytest

from showtally import cli
from showtally.registry import discover_queries
from tests.support import (
    read_data_files,
    make_df,
    profile,
    session,
    tuples,
    write_tables,
)


@pytest.fixture
def run(spark, datasets, tmp_path):
    def run_cli(*args):
        return cli.main(
            [*args, "--data", datasets["odd"], "--target", str(tmp_path / "out")]
        )

    return run_cli


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())


def test_report_is_published_with_cli_options(spark, tmp_path, run):
    assert run("daily", "--run-date", "2024-01-15", "--top-n", "2", "--cluster") == 0
    leaderboard_df = spark.read.parquet(str(tmp_path / "out"))
    assert tuples(leaderboard_df, "run_date", "row_num") == [
        ("2024-01-15", 1),
        ("2024-01-15", 2),
    ]


def test_query_writes_result_to_target(spark, tmp_path, run):
    assert run("query", "table_row_counts") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


@pytest.mark.parametrize("name", ["load_job_specs", "reindex_and_prune_files"])
def test_query_rerun_in_same_folder_is_idempotent(spark, tmp_path, run, name):
    results = []
    for _ in range(2):
        assert run("query", name, "--folder", str(tmp_path / "kept")) == 0
        results.append(tuples(spark.read.parquet(str(tmp_path / "out"))))
    assert results[0] == results[1] and list((tmp_path / "kept").rglob("*.parquet"))
    assert run("query", "table_row_counts", "--folder", str(tmp_path / "kept")) == 2


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    for name, query in discover_queries().items():
        assert f"`{name}`" in readme or query.__module__ == "showtally.plans.stages"


def test_exit_codes_distinguish_quality_failures_from_invalid_parameters(tmp_path, run):
    assert run("weekly", "--execution-date", "2030-01-07") == 3
    assert run("churn", "--run-date", "2024-02-30") == 2
    assert not read_data_files(tmp_path)


def test_failing_or_invalid_checks_file_blocks_report(tmp_path, run):
    checks_path = tmp_path / "checks.json"
    checks_path.write_text('{"daily": [{"check_type": "exact_count", "expected": 11}]}')
    assert run("daily", "--run-date", "2024-01-15", "--checks", str(checks_path)) == 3
    checks_path.write_text('{"daily": [{"kind": "exact_count"}]}')
    assert run("daily", "--run-date", "2024-01-15", "--checks", str(checks_path)) == 2
    assert not read_data_files(tmp_path)


def test_target_with_unrelated_files_is_not_overwritten(tmp_path, run):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").write_text("keep me")
    assert run("query", "table_row_counts") == 2
    assert (tmp_path / "out" / "notes.txt").exists()


def test_churn_can_run_from_merged_activity_instead_of_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        viewing_sessions=[session("2024-01-05", 1), session("2024-01-31", 2)],
        subscriber_profiles=[
            profile(subscriber_id, is_active=False) for subscriber_id in (1, 2)
        ],
    )
    churn_args = [
        "churn",
        "--data",
        data_dir,
        "--sessions",
        "unused",
        "--run-date",
        "2024-02-29",
    ]
    churn_args += [
        "--target",
        f"{tmp_path}/churn",
        "--activity",
        f"{tmp_path}/activity",
    ]
    assert cli.main(churn_args) == 2
    assert (
        cli.main(
            ["merge", "--data", data_dir, f"--target={tmp_path}", "--month=2024-01-01"]
        )
        == 0
    )
    assert cli.main(churn_args) == 0
    assert tuples(spark.read.parquet(f"{tmp_path}/churn"), "subscriber_id") == [(1,)]
    tidy_args = [
        "tidy",
        "--target",
        f"{tmp_path}/churn",
        "--partition-column",
        "run_date",
    ]
    assert (
        cli.main(tidy_args)
        == cli.main([*tidy_args, "--cluster-by", "subscriber_id"])
        == 0
    )


def test_saved_files_can_be_indexed_and_searched(spark, tmp_path):
    file_contents = {
        "churn.sql": "closed accounts lapse",
        "genres.sql": "minutes per genre",
    }
    data_dir = write_tables(
        tmp_path / "input",
        saved_files=[
            (save_id, 1, *file, "2024-01-01")
            for save_id, file in enumerate(file_contents.items())
        ],
        search_queries=[(1, "Which accounts lapse?", None)],
    )
    index_arg = f"--index={tmp_path}/index"
    assert (
        cli.main(["index", index_arg, f"--saves={data_dir}/saved_files.parquet"]) == 0
    )
    searches_arg = f"--searches={data_dir}/search_queries.parquet"
    assert (
        cli.main(["search", index_arg, searches_arg, f"--target={tmp_path}/answers"])
        == 0
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/answers"), "best_file") == [
        ("churn.sql",)
    ]


def test_stream_processes_available_data_and_exits(spark, tmp_path, run, capsys):
    feed_dir = str(tmp_path / "feed")
    make_df(spark, "viewing_sessions", [session("2024-01-05", 1)]).coalesce(
        1
    ).write.parquet(feed_dir)
    assert run("stream", "--job", "churned-subscribers", "--feed", feed_dir) == 0
    assert "2024-01-05" in capsys.readouterr().out
    assert run("stream", "--job", "other", "--feed", feed_dir) == 2
