from itertools import product

import pytest

from showtally.plans import triggers, weekly
from showtally.quality.suite import CheckSpec
from showtally.sources.tables import ViewingTables
from tests.support import (
    Stopped,
    read_data_files,
    make_df,
    profile,
    session,
    stop,
    tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs (run_id, job, run_date, top_n, hour) triggers on shared tables."""
    sessions = [
        session("2024-01-10", sub_id, sub_id % 2, minutes=sub_id)
        for sub_id in (1, 2, 3)
    ]
    profiles = [profile(1), profile(2), profile(3, is_active=False)]
    write_tables(
        tmp_path / "input", viewing_sessions=sessions, subscriber_profiles=profiles
    )

    def run_jobs(*rows, **checks_by_job):
        timestamped_rows = [(*row[:-1], f"2024-03-01 {row[-1]:02}:00") for row in rows]
        results_df = triggers.run_triggers(
            ViewingTables.in_folder(spark, str(tmp_path / "input")),
            make_df(spark, "job_runs", timestamped_rows),
            triggers.build_target_paths(str(tmp_path)),
            str(tmp_path / "log"),
            checks_by_job,
        )
        return tuples(results_df, "run_id", "status", "rows_written")

    return run_jobs


def test_partition_keeps_output_of_latest_successful_run(spark, tmp_path, run):
    day = "2024-01-10"
    rows = [(1, "daily", day, 1, 9), (2, "daily", day, 2, 9), (3, "daily", day, 0, 10)]
    assert run(*rows) == [(1, "succeeded", 1), (2, "succeeded", 2), (3, "rejected", 0)]
    published_files = read_data_files(tmp_path / "daily")
    assert spark.read.parquet(str(tmp_path / "daily")).count() == 2

    late_trigger = (4, "daily", day, None, 8)
    assert run(*rows, late_trigger)[2:] == [(3, "rejected", 0), (4, "warned", 3)]
    assert read_data_files(tmp_path / "daily") == published_files


def test_failed_and_rejected_runs_write_nothing(tmp_path, run):
    results = run(
        (1, "daily", "2024-01-11", None, 1),
        (2, "monthly", "2024-02-01", None, 1),
        (3, "weekly", None, None, 1),
        (4, None, "2024-01-10", None, 1),
    )
    assert results == [
        (1, "failed", 0),
        (2, "failed", 0),
        (3, "rejected", 0),
        (4, "rejected", 0),
    ]
    assert {path.name for path in tmp_path.iterdir()} == {"input", "log"}


def test_declared_checks_apply_per_run_and_block_write_on_failure(spark, tmp_path, run):
    results = run(
        (1, "daily", "2024-01-10", 2, 1),
        (2, "daily", "2024-01-10", 3, 2),
        (3, "churn", "2024-02-29", None, 1),
        (4, "weekly", "2024-01-15", None, 1),
        daily=[CheckSpec("range_check", "total_watch_time_minutes", min_value=2)],
        churn=[CheckSpec("null_check", "churn_date")],
        weekly=[CheckSpec("unique_check", "title", severity="warn")],
    )
    assert results == [
        (1, "succeeded", 2),
        (2, "failed", 0),
        (3, "failed", 0),
        (4, "warned", 2),
    ]
    assert spark.read.parquet(str(tmp_path / "daily")).count() == 2
    assert not (tmp_path / "churn").exists()


def test_rejects_invalid_check_spec_before_any_job_writes(tmp_path, run):
    with pytest.raises(ValueError, match="cannot be checked"):
        run(
            (1, "daily", "2024-01-10", 2, 1),
            weekly=[CheckSpec("null_check", "no_such_column")],
        )
    assert {path.name for path in tmp_path.iterdir()} == {"input"}


def test_handles_min_and_max_run_dates(run):
    cases = product(["churn", "weekly", "monthly"], ["0001-01-01", "9999-12-31"])
    results = run(
        *((run_id, job, day, None, 1) for run_id, (job, day) in enumerate(cases))
    )
    assert [status for _, status, _ in results] == [
        "warned",
        "succeeded",
        *["failed"] * 4,
    ]


def test_empty_churn_run_clears_previously_published_rows(spark, tmp_path, run):
    first_trigger = (1, "churn", "2024-02-29", None, 1)
    assert run(first_trigger) == [(1, "succeeded", 1)]
    write_tables(tmp_path / "input")
    second_trigger = (2, "churn", "2024-02-29", None, 2)
    assert run(first_trigger, second_trigger) == [(1, "succeeded", 1), (2, "warned", 0)]
    assert spark.read.parquet(str(tmp_path / "churn")).isEmpty()


def test_crashed_job_does_not_block_others_and_resumes_on_rerun(
    spark, tmp_path, run, monkeypatch
):
    rows = [(1, "weekly", "2024-01-16", 2, 1), (2, "daily", "2024-01-10", 3, 1)]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(weekly, "most_watched", stop)
        run(*rows)
    published_files = read_data_files(tmp_path / "daily")

    assert run(*rows) == [(1, "warned", 2), (2, "succeeded", 3)]
    assert published_files and read_data_files(tmp_path / "daily") == published_files
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2
