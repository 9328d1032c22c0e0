"""Check that physical plans include the optimizations needed to scale to large inputs."""

import re

import pytest

from showtally.registry import discover_queries
from showtally.settings import overridden
from tests.support import get_executed_plan


@pytest.fixture
def plan(spark, datasets):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda query: get_executed_plan(
            discover_queries()[query](spark, datasets["sf0.01"])
        )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        ("sessions_of_report_day", "GreaterThanOrEqual(session_start,"),
        ("sessions_of_report_week", "LessThan(session_date,2024-01-15)"),
        ("weekly_top_ranks_from_sql", "GreaterThanOrEqual(session_date,2024-01-08)"),
        ("sessions_with_view_keys", "IsNotNull(content_id)"),
        ("monthly_snapshot_stats", "GreaterThan(duration_minutes,0)"),
        ("flatten_findings", "EqualTo(agent,qa)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, query, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(r"PushedFilters: \[.*?\]", plan(query))
    )


def test_churn_prunes_session_scan_to_two_columns(plan):
    assert "struct<subscriber_id:bigint,session_start_date:date>" in plan(
        "unpublished_churn_list"
    )


@pytest.mark.parametrize(
    "query",
    [
        "monthly_snapshot_stats",
        "late_session_restatements",
        "search_top_k",
        "weekly_top_five_ranks",
    ],
)
def test_top_n_applies_window_group_limit_before_shuffle(plan, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan(query))


def test_preview_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("longest_sessions_preview")


@pytest.mark.parametrize(
    "query",
    [
        "rank_all_subscribers",
        "list_indexed_files",
        "peak_concurrent_sessions",
        "rolling_active_viewers",
        "churn_history_point_in_time",
        "search_top_k",
        "search_saved_files_by_text",
        "co_viewed_titles",
    ],
)
def test_plan_avoids_single_partition_cartesian_product_and_nested_loop_join(
    plan, query
):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan(query))


@pytest.mark.parametrize(
    "query", ["flatten_findings", "request_outcomes", "recurring_findings"]
)
def test_replies_are_parsed_once_and_only_oversized_ones_use_python_udf(plan, query):
    plan_text = plan(query)
    assert plan_text.count("parseJson") == plan_text.count("Python") == 1
    assert "ArrowEvalPython [_shrink_all(CASE WHEN ((length(span" in plan_text


def test_cohort_is_broadcast_joined_before_sessions_are_shuffled(plan):
    plan_above_scan = plan("monthly_snapshot_stats").partition(
        "viewing_sessions.parquet"
    )[0]
    assert (
        "BroadcastHashJoin [subscriber_id" in plan_above_scan.rpartition("Exchange")[2]
    )


@pytest.mark.parametrize("query", ["viewing_sittings", "search_top_k"])
def test_plan_has_single_shuffle(plan, query):
    assert plan(query).count("Exchange") == 1
