"""Edge-case tests for the audience rankings, with hand-computed expected results."""

from pyspark.sql import functions as F

from showtally.audience import rankings, timelines
from showtally.settings import TASK_ROWS, overridden
from tests.support import make_df, profile, session, task_counts, title, tuples


def test_rank_changes_compare_only_consecutive_weeks(spark):
    views = {"2024-01-07": [1, 1, 2, 3], "2024-01-08": [1, 2, 2], "2024-01-15": [2, 3]}
    rows = [
        session(day, 1, content_id, session_id=i)
        for day in views
        for i, content_id in enumerate(views[day])
    ]
    rank_changes_df = rankings.compute_rank_changes(
        make_df(spark, "viewing_sessions", rows)
    )
    assert tuples(
        rank_changes_df, "week_start_date", "content_id", "rank_gain", "movement"
    ) == [
        *(("2024-01-01", content_id, None, "new") for content_id in (1, 2, 3)),
        ("2024-01-08", 1, -1, "down"),
        ("2024-01-08", 2, 1, "up"),
        ("2024-01-15", 2, 0, "same"),
        ("2024-01-15", 3, None, "back"),
    ]


def test_row_ingested_exactly_at_run_time_causes_restatement(spark):
    rows = [
        session("2024-01-01", 1, minutes=5, ingested_at="2024-01-02 06:59:59"),
        session("2024-01-01", 2, minutes=9, ingested_at="2024-01-02 07:00"),
        session("2024-01-01", 3, minutes=20),
    ]
    profiles_df = make_df(spark, "subscriber_profiles", map(profile, (1, 2, 3)))
    restatements_df = rankings.find_restatements(
        profiles_df, make_df(spark, "viewing_sessions", rows), 2, hour=7
    )
    assert tuples(restatements_df.drop("run_date")) == [
        (1, 2, 5, None, None),
        (2, None, None, 2, 9),
    ]


def test_cube_counts_distinct_viewers_and_separates_unknowns_from_subtotals(spark):
    rows = [
        session("2024-01-31", 1),
        session("2024-02-01", 1, 9),
        session("2024-02-01", None),
    ]
    cube_df = rankings.build_watch_time_cube(
        make_df(
            spark,
            "subscriber_profiles",
            [profile(1), profile(1, subscription_plan="Basic")],
        ),
        make_df(spark, "viewing_sessions", rows),
        make_df(spark, "content_catalog", [title(1, genre="Drama")]),
    )
    columns = ("subscription_plan", "genre", "session_count", "unique_viewers")
    assert tuples(cube_df.where("month_start_date IS NULL"), *columns) == sorted(
        [
            (None, None, 3, 1),
            (None, "drama", 2, 1),
            (None, rankings.UNKNOWN, 1, 1),
            ("basic", None, 2, 1),
            ("basic", "drama", 1, 1),
            ("basic", rankings.UNKNOWN, 1, 1),
            (rankings.UNKNOWN, None, 1, 0),
            (rankings.UNKNOWN, "drama", 1, 0),
        ],
        key=lambda row: [label or "" for label in row[:2]],
    )


def test_restatement_task_count_scales_with_input_size(spark):
    rows = [
        session("2024-01-01", subscriber_id, minutes=subscriber_id)
        for subscriber_id in range(399)
    ]
    rows.append(session("2024-01-01", 1, minutes=500, ingested_at="2024-01-03 00:00"))
    profiles_df = make_df(spark, "subscriber_profiles", map(profile, [1, *range(399)]))
    sessions_df = make_df(spark, "viewing_sessions", rows)
    with overridden(spark, {TASK_ROWS.key: "10"}), task_counts(
        spark
    ) as tasks_per_stage:
        restatements = tuples(
            rankings.find_restatements(profiles_df, sessions_df, 1).drop("run_date")
        )
    assert restatements == [(1, None, None, 1, 501), (398, 1, 398, None, None)]
    assert max(tasks_per_stage) >= 40


def test_sessionize_bounds_rows_per_partition(spark):
    rows = [
        session("2024-01-01", subscriber_id, session_end="2024-01-01 12:10")
        for subscriber_id in range(2000)
    ]
    with overridden(spark, {TASK_ROWS.key: "50"}):
        sessionized_df = timelines.sessionize(make_df(spark, "viewing_sessions", rows))
    partition_sizes = [
        count
        for _, count in tuples(sessionized_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 100
