"""Tests for the business rules and publishing behavior of the four report jobs."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from showtally.maintenance.loads import store_sessions
from showtally.parameters import Period, today
from showtally.plans import churn, daily, monthly, publishing, stages, weekly
from showtally.plans.declared import validate_and_publish
from showtally.quality.checks import QualityError
from showtally.quality.suite import CheckSpec
from showtally.sinks.drift import SchemaDriftError
from showtally.sinks.partitioned import open_table
from showtally.sources.tables import ViewingTables
from tests.support import (
    read_data_files,
    profile,
    count_scanned_rows,
    session,
    title,
    tuples,
    write_tables,
)


@pytest.fixture
def tables(spark, tmp_path_factory):
    def build_tables(sessions=(), profiles=(), catalog=()):
        folder = write_tables(
            tmp_path_factory.mktemp("input"),
            viewing_sessions=sessions,
            subscriber_profiles=profiles,
            content_catalog=catalog,
        )
        return ViewingTables.in_folder(spark, folder)

    return build_tables


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "gold")


@pytest.mark.parametrize(
    "job",
    [
        lambda tables: churn.publish(tables, "gold", "28/02/2024"),
        lambda tables: churn.publish(tables, "gold; select 1", "2024-02-28"),
        lambda tables: daily.publish(tables, "gold", "2024-02-30"),
        lambda tables: daily.backfill(tables, "gold", "2024-01-02", "2024-01-01"),
        lambda tables: daily.backfill(
            tables, "gold", "2024-01-01", "2024-01-02", top_n=0
        ),
        lambda tables: weekly.publish(tables, "gold", "2024-01-15", top_n=0),
        lambda tables: weekly.rank_with_sql(tables, "2024-01-15' OR 1 = 1"),
        lambda tables: monthly.publish(tables, "gold", "2024-02"),
    ],
)
def test_rejects_invalid_parameters_before_reading(spark, tmp_path, job):
    with pytest.raises(ValueError):
        job(ViewingTables.in_folder(spark, str(tmp_path / "missing")))


def test_rejects_source_with_missing_column(spark, tables, target, tmp_path):
    source = tables([session("2024-02-28", 1)], [profile(1, is_active=False)])
    source.sessions().drop("session_start_date").write.parquet(
        str(tmp_path / "renamed")
    )
    source = replace(source, sessions_location=str(tmp_path / "renamed"))
    with pytest.raises(ValueError, match="lacks the columns session_start_date"):
        churn.publish(source, target, "2024-02-29")


class TestChurn:
    def test_requires_over_thirty_inactive_days_or_no_sessions(self, tables, target):
        last_watched = {
            1: "2024-01-29",
            2: "2024-01-30",
            3: "2024-03-05",
            None: "2024-02-28",
        }
        inactive_profiles = [
            profile(sub_id, is_active=False) for sub_id in (1, 1, 2, 3, 4, None)
        ]
        source = tables(
            [
                session(day, sub_id, minutes=None)
                for sub_id, day in last_watched.items()
            ],
            [*inactive_profiles, profile(5), profile(6, is_active=None)],
        )
        for _ in range(2):
            published_df = churn.publish(source, target, "2024-02-29")
            gaps = tuples(published_df, "subscriber_id", "days_since_last_watch")
            assert gaps == [(None, None), (1, 31), (1, 31), (4, None)]

    def test_empty_result_warns_and_clears_only_its_partition(
        self, spark, tables, target, caplog
    ):
        source = tables([], [profile(1, is_active=False)])
        for day in ("2024-02-28", "2024-02-29"):
            churn.publish(source, target, day)
        assert churn.publish(tables(), target, "2024-02-29").isEmpty()
        assert "no churned subscribers" in caplog.text
        assert tuples(spark.read.parquet(target), "run_date") == [("2024-02-28",)]

    def test_fails_on_row_count_mismatch_after_write(self, tables, target, monkeypatch):
        def clear_partition(table, days):
            table._clear(days[0])

        monkeypatch.setattr(publishing, "compact_partitions", clear_partition)
        with pytest.raises(
            QualityError, match="has 0 rows for 2024-02-29, but 1 were computed"
        ):
            churn.publish(
                tables([], [profile(1, is_active=False)]), target, "2024-02-29"
            )

    def test_supports_catalog_tables_as_sources_and_target(self, spark, tables):
        spark.sql("CREATE SCHEMA viewing")
        source = tables([], [profile(1, is_active=False)])
        source.sessions().write.saveAsTable("viewing.viewing_sessions")
        source.profiles().write.saveAsTable("viewing.subscriber_profiles")
        for day in ("2024-02-28", "2024-02-29", "2024-02-29"):
            churn.publish(
                ViewingTables.in_schema(spark, "viewing"), "viewing.churn", day
            )
        run_dates = tuples(spark.table("viewing.churn"), "run_date")
        assert run_dates == [("2024-02-28",), ("2024-02-29",)]


class TestDaily:
    def test_counts_zero_minute_sessions_and_skips_unmatched_viewers(
        self, tables, target, caplog
    ):
        sessions = [
            session("2024-01-15", 1, minutes=minutes) for minutes in (10, 0, -5, None)
        ]
        source = tables([*sessions, session("2024-01-15", 9, minutes=99)], [profile(1)])
        leaderboard_df = daily.publish(source, target, "2024-01-15", cluster=True)
        columns = (
            "row_num",
            "subscriber_id",
            "total_watch_time_minutes",
            "session_count",
        )
        assert tuples(leaderboard_df, *columns) == [(1, 1, 10, 2)]
        assert "board of 2024-01-15: check row_count observed 1" in caplog.text

    @pytest.mark.parametrize(
        ("share_ties", "ranks"), [(True, [(1,), (1,)]), (False, [(1,), (2,)])]
    )
    def test_tied_totals_optionally_share_rank(self, tables, share_ties, ranks):
        source = tables(
            [session("2024-01-15", sub_id) for sub_id in (1, 2)],
            [profile(1), profile(2)],
        )
        leaderboard_df = daily.top_subscribers(
            source.profiles(),
            source.sessions(),
            10,
            share_ties,
            run_ts=datetime(2024, 1, 16),
        )
        assert tuples(leaderboard_df, "watch_time_rank") == ranks
        assert set(tuples(leaderboard_df, "run_ts")) == {("2024-01-16 00:00:00",)}

    def test_prunes_session_partitions_without_losing_rows(self, spark, tables, target):
        start_dates = {1: "2024-01-15", 2: None, 3: "2024-01-16"}
        sessions = [
            session("2024-01-15", sub_id, session_start_date=start_dates[sub_id])
            for sub_id in start_dates
        ]
        sessions += [session(f"2024-02-{day:02}", 1) for day in range(1, 20)]
        sessions.append(session("2024-01-15", 1, session_start=None))
        source = tables(sessions, map(profile, start_dates))
        folder = f"{target}-loaded"
        sessions_table = store_sessions(
            source.sessions(), f"{folder}/viewing_sessions.parquet"
        )
        assert sessions_table.read().count() == len(sessions)
        assert count_scanned_rows(stages.sessions_of_report_day(spark, folder)) == 3

        # Corrupt the other partitions so that reading any of them would fail the jobs.
        for path in Path(sessions_table.location).glob("start_day=2024-02-*/*.parquet"):
            path.write_bytes(b"not parquet")
        source = replace(source, sessions_location=sessions_table.location)
        assert daily.publish(source, target, "2024-01-15").count() == 3
        assert (
            daily.backfill(
                source, target, "2024-01-01", "2024-01-31", 5, True
            ).rows.count()
            == 3
        )

    def test_run_date_defaults_to_yesterday(self, tables, target):
        yesterday = str(today() - timedelta(days=1))
        leaderboard_df = daily.publish(
            tables([session(yesterday, 1)], [profile(1)]), target
        )
        assert tuples(leaderboard_df, "run_date") == [(yesterday,)]

    @pytest.mark.parametrize(
        ("minutes", "gate"), [(None, "sessions of"), (5, "board of")]
    )
    def test_writes_nothing_without_valid_sessions_or_profiles(
        self, tables, target, minutes, gate
    ):
        with pytest.raises(QualityError, match=gate):
            daily.publish(
                tables([session("2024-01-15", 1, minutes=minutes)]),
                target,
                "2024-01-15",
            )
        assert not read_data_files(target)

    def test_backfill_writes_only_missing_partitions(self, spark, tables, target):
        days = ["2023-12-31", "2024-01-01", "2024-01-02", "2024-01-04"]
        sessions = [*(session(day, 1) for day in days), session("2024-01-04", 2)]
        source = tables(sessions, [profile(1), profile(2)])
        for day in ("2023-12-31", "2024-01-02"):
            daily.publish(source, target, day)
        files_before = read_data_files(target)

        result = daily.backfill(source, target, "2024-01-01", "2024-01-04", top_n=2)
        assert result.failed == [date(2024, 1, 3)]
        assert result.warned == [date(2024, 1, 1), date(2024, 1, 2)]
        assert (result.rows.count(), spark.read.parquet(target).count()) == (4, 5)
        assert files_before.items() <= read_data_files(target).items()
        rebuilt = daily.backfill(
            source, target, "2024-01-04", "2024-01-04", top_n=1, rebuild=True
        )
        assert rebuilt.rows.count() == 1

    def test_rebuild_clears_empty_days_and_resume_requires_same_top_n(
        self, tables, target
    ):
        days = ("2024-01-01", "2024-01-02")
        profiles = [profile(1), profile(2)]
        source = tables(
            [session(day, sub_id) for day in days for sub_id in (1, 2)], profiles
        )
        daily.backfill(source, target, *days, top_n=2)
        for other_top_n in (1, 3):
            with pytest.raises(ValueError, match="rebuild"):
                daily.backfill(source, target, *days, top_n=other_top_n)
        result = daily.backfill(
            tables([session(days[0], 1)], profiles), target, *days, 2, True
        )
        assert (result.failed, result.warned) == (
            [date(2024, 1, 2)],
            [date(2024, 1, 1)],
        )
        assert tuples(result.rows, "run_date") == [(days[0],)]

    def test_clustering_also_sorts_existing_partitions(self, tables, target):
        days = ("2024-01-01", "2024-01-02")
        sessions = [
            session(day, sub_id, minutes=sub_id) for day in days for sub_id in (1, 2, 3)
        ]
        source = tables(sessions, map(profile, (1, 2, 3)))
        daily.publish(source, target, days[0])
        daily.publish(source, target, days[1], cluster=True)
        arrow_tables = [
            pq.ParquetFile(f"{target}/{name}").read()
            for name in read_data_files(target)
        ]
        assert [table["subscriber_id"].to_pylist() for table in arrow_tables] == [
            [1, 2, 3]
        ] * 2


class TestWeekly:
    @pytest.fixture
    def source(self, tables):
        views = [("2024-01-08", 1, 7), ("2024-01-08", 1, 7), ("2024-01-14", 2, 8)]
        views += [("2024-01-07", 3, 8), ("2024-01-15", 4, 8), ("2024-01-09", None, 8)]
        sessions = [
            session(day, 1, content_id, session_id=n) for day, n, content_id in views
        ]
        return tables(sessions, [], [title(8)])

    def test_deduplicates_sessions_and_keeps_unmatched_titles(
        self, source, target, caplog
    ):
        ranking_df = weekly.publish(source, target, "2024-01-21", top_n=1)
        columns = ("content_id", "title", "view_count", "view_count_rank", "row_num")
        assert tuples(ranking_df, *columns) == [
            (7, None, 1, 1, 1),
            (8, "Title 8", 1, 1, 2),
        ]
        assert "2024-01-21 is not a Monday" in caplog.text

    def test_rerun_removes_stale_files(self, source, target):
        weekly.publish(source, target, "2024-01-15")
        files_before = read_data_files(target)
        assert weekly.publish(source, target, "2024-01-15").count() == 2
        assert not files_before.keys() & read_data_files(target).keys()

    def test_empty_week_writes_nothing(self, source, target):
        with pytest.raises(QualityError):
            weekly.publish(source, target, "2025-01-06")
        assert not read_data_files(target)

    def test_backfill_evolves_schema_and_keeps_existing_partitions(
        self, spark, source, target
    ):
        legacy_df = spark.sql(
            "SELECT 5L AS content_id, DATE'2020-01-06' AS week_start_date"
        )
        open_table(spark, target, weekly.PARTITION).overwrite_partitions(legacy_df)
        rows = tuples(weekly.backfill(source, target).rows, "content_id", "view_count")
        assert rows == [(5, None), (7, 1), (8, 1), (8, 1), (8, 1)]

    def test_sql_binds_typed_parameters_and_drops_temp_views(self, spark, source):
        assert weekly.rank_with_sql(source, "2024-01-15").count() == 2
        query = "SELECT typeof(:week_end), :top_n, count(*) FROM IDENTIFIER(:sessions)"
        assert tuples(weekly.rank_with_sql(source, "2024-01-15", 3, query)) == [
            ("date", 3, 6)
        ]
        assert not [view for view in spark.catalog.listTables() if view.isTemporary]


class TestMonthly:
    @pytest.fixture
    def source(self, tables):
        """Build sources with two qualifying titles in January, one in February, none in March."""
        days = ["2023-12-31", "2024-01-01", "2024-01-31", "2024-02-01"]
        sessions = [session(day, 1, 7) for day in days] + [session("2024-03-01", 2, 7)]
        sessions += [session("2024-01-10", sub_id, 8) for sub_id in (1, 2, 3, 4)]
        sessions.append(session("2024-01-10", 5, 8, minutes=0))
        sessions.append(session("2024-01-10", 1, 9, minutes=99))
        plans = ["PREMIUM", " premium", "premium_plus", None, "premium"]
        profiles = [
            profile(sub_id, subscription_plan=plan)
            for sub_id, plan in enumerate(plans, start=1)
        ]
        return tables(
            sessions, profiles, [title(7), title(8), title(9, is_active=False)]
        )

    def test_aggregates_only_premium_watch_time_over_full_month(
        self, source, target, caplog
    ):
        caplog.set_level("INFO", "showtally")
        ranking_df = monthly.publish(source, target, "2024-01-01", top_n=2)
        columns = (
            "rank_position",
            "content_id",
            "total_watch_time_minutes",
            "unique_viewers",
        )
        assert tuples(ranking_df, *columns) == [(1, 7, 20, 1), (2, 8, 10, 1)]
        assert "'total_platform_watch_time_minutes': 30" in caplog.text

    def test_sparse_month_writes_nothing_and_default_is_previous_month(
        self, source, target
    ):
        with pytest.raises(QualityError, match="row_count observed 2"):
            monthly.publish(source, target, "2024-01-01")
        with pytest.raises(
            QualityError, match=f"{Period.month_before(today()).start:%Y-%m}"
        ):
            monthly.publish(source, target)
        assert not read_data_files(target)

    def test_schema_drift_leaves_table_unchanged(self, spark, source, target):
        legacy_df = spark.sql(
            "SELECT 5L AS content_id, DATE'2024-01-01' AS month_start_date"
        )
        open_table(spark, target, monthly.PARTITION).overwrite_partitions(legacy_df)
        files_before = read_data_files(target)
        with pytest.raises(SchemaDriftError):
            monthly.publish(source, target, "2024-01-01", top_n=2)
        assert read_data_files(target) == files_before

    def test_backfill_publishes_only_months_that_pass_checks(self, source, target):
        for _ in range(2):
            result = monthly.backfill(source, target, top_n=2)
            assert tuples(result.rows, "month_start_date") == [("2024-01-01",)] * 2
            assert result.failed == [
                date(2023, 12, 1),
                date(2024, 2, 1),
                date(2024, 3, 1),
            ]
        top_3_result = monthly.backfill(source, target, top_n=3)
        assert top_3_result.rows.isEmpty() and date(2024, 1, 1) in top_3_result.failed


class TestDeclaredChecks:
    @pytest.fixture
    def source(self, tables):
        sessions = [
            session("2024-01-10", 1),
            session("2024-02-10", 1),
            session("2024-02-10", 2, 2),
        ]
        profiles = [profile(1), profile(2), profile(3, is_active=False)]
        return tables(sessions, profiles, [title(1), title(2)])

    @pytest.mark.parametrize(
        ("job", "arguments"),
        [
            (churn, ["2024-02-29"]),
            (daily, ["2024-01-10"]),
            (weekly, ["2024-01-15"]),
            (monthly, ["2024-01-01", "premium", 1]),
        ],
    )
    def test_failed_check_leaves_table_unchanged(self, source, target, job, arguments):
        def publish(*check_args, **check_kwargs):
            check_specs = [CheckSpec(*check_args, **check_kwargs)]
            return job.publish(source, target, *arguments, declared=check_specs)

        assert publish("exact_count", expected=2, severity="warn").count() == 1
        files_before = read_data_files(target)
        with pytest.raises(QualityError, match="row_count observed 1"):
            publish("exact_count", expected=2)
        for invalid_args in (("null_check", "no_such_column"), ("no_such_type",)):
            with pytest.raises(ValueError, match="cannot be checked"):
                publish(*invalid_args)
        assert read_data_files(target) == files_before

    @pytest.mark.parametrize("report", ["daily", "weekly", "monthly"])
    def test_failed_period_keeps_existing_rows_and_others_publish(
        self, source, target, report
    ):
        def publish(expected_count: int):
            check_specs = [CheckSpec("exact_count", expected=expected_count)]
            period = Period.through("2024-01-01", "2024-02-10")
            results_df = validate_and_publish(
                source, report, target, f"{target}-checks", check_specs, period
            )
            return tuples(results_df, "observed", "status", "stored_rows")

        assert publish(1) == [(1, "pass", 1), (2, "fail", 0)]
        files_before = read_data_files(target)
        assert publish(2) == [(1, "fail", 1), (2, "pass", 2)]
        assert files_before.items() < read_data_files(target).items()
