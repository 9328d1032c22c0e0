from datetime import date

import pytest

from showtally.maintenance import loads
from showtally.maintenance.merges import (
    ActivityTable,
    CurrentSessionsTable,
    iter_monthly_loads,
)
from showtally.sinks.partitioned import open_table
from showtally.sources.folders import Folder
from tests.support import (
    Stopped,
    read_data_files,
    make_df,
    session,
    get_shuffle_file_sizes,
    stop,
    tuples,
)


@pytest.fixture
def sessions(spark):
    """Return sessions whose February load has a correction, a late-arriving row and a null ID."""
    rows = [
        session("2024-01-20", 1, session_id=1),
        session("2024-01-25", 2, session_id=2),
        session(
            "2024-01-20", 1, session_id=1, minutes=None, ingested_at="2024-02-01 00:00"
        ),
        session("2024-01-05", 1, session_id=3, ingested_at="2024-02-02 00:00"),
        session("2024-02-03", None, session_id=None),
    ]
    return make_df(spark, "viewing_sessions", rows)


def test_incremental_refresh_rewrites_only_affected_partitions(
    spark, sessions, tmp_path
):
    table = open_table(spark, str(tmp_path), loads.DAY_COLUMN)
    loads.refresh_daily_totals(
        table, sessions.where(loads.arrived_before(date(2024, 2, 1))), 1
    )
    initial_files = read_data_files(tmp_path)
    loads.refresh_daily_totals(table, sessions, 2, since=date(2024, 2, 1))
    refreshed_files = read_data_files(tmp_path)
    loads.refresh_daily_totals(table, sessions, 3, since=date(2024, 3, 1))

    assert (
        initial_files.items() < refreshed_files.items()
        and read_data_files(tmp_path) == refreshed_files
    )
    assert [
        load for _, load in tuples(table.read(), loads.DAY_COLUMN, "load_number")
    ] == [2, 1, 1, 2]


def test_store_sessions_rewrites_only_partitions_with_new_rows(sessions, tmp_path):
    february = date(2024, 2, 1)
    loads.store_sessions(sessions.where(loads.arrived_before(february)), str(tmp_path))
    initial_files = read_data_files(tmp_path / "start_day=2024-01-25")
    table = loads.store_sessions(sessions, str(tmp_path), since=february)
    assert tuples(table.read().drop("start_day")) == tuples(sessions)
    assert (
        initial_files
        and read_data_files(tmp_path / "start_day=2024-01-25") == initial_files
    )


def test_iter_monthly_loads_skips_completed_loads(sessions):
    assert [month for month, _ in iter_monthly_loads(sessions, [date(2024, 1, 1)])] == [
        date(2024, 2, 1)
    ]


def test_activity_merge_resumes_idempotently_after_failure(
    spark, sessions, tmp_path, monkeypatch
):
    january, february = iter_monthly_loads(sessions)
    table = ActivityTable(spark, str(tmp_path))
    table.merge(*january)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "add_note", stop)
        table.merge(*february)
    assert table.finished_loads() == [date(2024, 1, 1)]

    table = ActivityTable(spark, str(tmp_path))
    for load in (january, february, february, january):
        table.merge(*load)
    assert tuples(table.read()) == [
        (1, "2024-01-05", "2024-01-20", 3, "2024-02-01"),
        (2, "2024-01-25", "2024-01-25", 1, "2024-01-01"),
    ]


def test_out_of_order_upserts_keep_latest_and_quarantine_null_keys(
    spark, sessions, tmp_path
):
    january, february = iter_monthly_loads(sessions)
    table = CurrentSessionsTable(
        spark, str(tmp_path / "sessions"), str(tmp_path / "quarantine")
    )
    for load in (february, january, february):
        table.merge(*load)
    assert tuples(table.read(), "session_id", "duration_minutes") == [
        (1, None),
        (2, 10),
        (3, 10),
    ]
    assert tuples(table.quarantine.read(), "session_id", "load") == [
        (None, "2024-02-01")
    ]


def test_upsert_does_not_shuffle_unchanged_sessions(spark, tmp_path):
    rows = [session("2024-01-20", i, session_id=i) for i in range(20_000)]
    correction = session(
        "2024-01-20", 7, session_id=7, minutes=99, ingested_at="2024-02-01 00:00"
    )
    table = CurrentSessionsTable(
        spark, str(tmp_path / "sessions"), str(tmp_path / "quarantine")
    )
    table.merge(date(2024, 1, 1), make_df(spark, "viewing_sessions", rows))
    files_before = get_shuffle_file_sizes(spark)
    table.merge(date(2024, 2, 1), make_df(spark, "viewing_sessions", [correction]))
    assert (
        sum(
            size
            for path, size in get_shuffle_file_sizes(spark).items()
            if path not in files_before
        )
        < 20_000
    )
    expected = [(i, 99 if i == 7 else 10) for i in range(20_000)]
    assert tuples(table.read(), "session_id", "duration_minutes") == expected
