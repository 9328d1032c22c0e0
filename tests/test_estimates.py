"""Check approximate and iterative query results against exact references, within error bounds."""

import numpy as np
import pytest

from showtally.plans.duckdb_sql import WEEKLY_VIEW_COUNTS
from showtally.retrieval.duckdb_sql import ALL_SIMILARITIES, SEARCH_TOP_K

pytestmark = pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd", "empty"])


@pytest.mark.parametrize("query", ["approx_weekly_view_counts"])
def test_approx_view_counts_are_within_tolerance(ask):
    rows = ask(f"""
        SELECT view_count, approx_view_count FROM ({WEEKLY_VIEW_COUNTS})
        FULL JOIN result USING (week_start_date, content_id)""")
    for row in rows:
        assert row["approx_view_count"] >= 1
        assert abs(row["approx_view_count"] - row["view_count"]) <= max(
            0.05 * row["view_count"], 2
        )
    assert not ask("""
        SELECT date_trunc('week', session_date), content_id, count(*) FROM viewing_sessions
        WHERE session_date IS NOT NULL AND session_id IS NOT NULL AND content_id IS NOT NULL
        GROUP BY ALL
        EXCEPT SELECT week_start_date, content_id, session_rows FROM result""")


@pytest.mark.parametrize("query", ["approx_reach_rollup"])
def test_approx_reach_is_within_tolerance_and_minutes_are_exact(ask):
    rows = ask("""
        SELECT * FROM (
            SELECT grain, date_trunc(grain, session_start_date)::DATE AS period_start,
                   sum(duration_minutes) AS minutes, count(DISTINCT subscriber_id) AS viewers
            FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM viewing_sessions)
            WHERE subscriber_id IS NOT NULL AND period_start IS NOT NULL AND duration_minutes > 0
            GROUP BY ALL
        ) FULL JOIN result USING (grain, period_start)""")
    for row in rows:
        assert row["total_watch_time_minutes"] == row["minutes"]
        assert abs(row["approx_unique_viewers"] - row["viewers"]) <= max(
            0.05 * row["viewers"], 2
        )


@pytest.mark.parametrize("query", ["approx_duration_quantiles"])
def test_approx_quantiles_are_within_rank_error(ask):
    rows = ask("""
        SELECT * FROM (
            SELECT content_id, list(duration_minutes ORDER BY duration_minutes) AS durations
            FROM viewing_sessions WHERE content_id IS NOT NULL AND duration_minutes > 0 GROUP BY 1
        ) FULL JOIN result USING (content_id)""")
    for row in rows:
        n = len(row["durations"])
        assert row["session_count"] == n and row["p50"] <= row["p90"] <= row["p99"]
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(int((q - 0.005) * n), 1)
            max_rank = int(np.ceil((q + 0.005) * n)) + 1
            assert row[name] in row["durations"][min_rank - 1 : max_rank]


@pytest.mark.parametrize("query", ["approx_heavy_keys"])
def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(ask):
    rows = ask("""
        WITH dated AS (
            SELECT date_trunc('month', session_start_date)::DATE AS month_start_date,
                   count(*) OVER (PARTITION BY month_start_date) AS total, content_id, subscriber_id
            FROM viewing_sessions WHERE session_start_date IS NOT NULL
        )
        SELECT * FROM (
            SELECT *, count(*) AS exact
            FROM dated UNPIVOT (key_value FOR column_name IN (content_id, subscriber_id))
            GROUP BY ALL
        ) FULL JOIN result USING (month_start_date, column_name, key_value)
        WHERE approx_rows IS NOT NULL OR exact >= 0.01 * total""")
    for row in rows:
        assert (
            row["month_rows"] == row["total"] and row["exact"] >= 0.005 * row["total"]
        )
        assert abs(row["approx_rows"] - row["exact"]) <= 0.005 * row["total"]


@pytest.mark.parametrize("query", ["approx_search_top_k"])
def test_approx_search_meets_recall_threshold(ask):
    rows = ask(f"""
        SELECT result.score, exact.score AS true_score, bar, hit_rank,
               row_number() OVER (PARTITION BY query_id ORDER BY result.score DESC, chunk_id)
                   AS place
        FROM result LEFT JOIN ({ALL_SIMILARITIES}) exact USING (query_id, chunk_id)
        LEFT JOIN (SELECT query_id, min(score) AS bar FROM ({SEARCH_TOP_K}) GROUP BY 1)
            USING (query_id)""")
    hit_counts_sql = (
        "SELECT query_id, count(DISTINCT chunk_id) FROM ({}) GROUP BY 1 ORDER BY 1"
    )
    assert ask(hit_counts_sql.format("FROM result")) == ask(
        hit_counts_sql.format(SEARCH_TOP_K)
    )
    for row in rows:
        assert (
            row["hit_rank"] == row["place"]
            and abs(row["score"] - row["true_score"]) <= 1e-5
        )
    assert sum(row["score"] >= row["bar"] - 1e-5 for row in rows) >= 0.9 * len(rows)


@pytest.mark.parametrize("query", ["watch_next_title_rank"])
def test_title_scores_match_page_rank_power_iteration(ask):
    steps = ask("""
        SELECT lag(content_id) OVER (PARTITION BY subscriber_id ORDER BY session_start, content_id)
                   AS source,
               content_id AS target
        FROM (SELECT DISTINCT subscriber_id, session_start, content_id FROM viewing_sessions)
        WHERE COLUMNS(*) IS NOT NULL""")
    actual = ask("FROM result ORDER BY content_id")
    content_ids = sorted({step["target"] for step in steps})
    assert [row["content_id"] for row in actual] == content_ids
    if not content_ids:
        return

    edges = [
        tuple(step.values())
        for step in steps
        if step["source"] not in (None, step["target"])
    ]
    sources, targets = np.searchsorted(content_ids, edges).T
    n = len(content_ids)
    out_degree = np.bincount(sources, minlength=n)
    scores = np.full(n, 1 / n)
    for _ in range(300):
        contributions = np.bincount(targets, scores[sources] / out_degree[sources], n)
        scores = 0.15 / n + 0.85 * (scores[out_degree == 0].sum() / n + contributions)
    assert [row["moves_in"] for row in actual] == np.bincount(
        targets, minlength=n
    ).tolist()
    assert [row["score"] for row in actual] == pytest.approx(scores, rel=1e-6)
