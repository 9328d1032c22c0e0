"""Check that the models score the expected rows and meet quality thresholds on holdout periods."""

import numpy as np
import pandas as pd
import pytest

from showtally.assistant.duckdb_sql import FLATTEN_FINDINGS, LOAD_JOB_SPECS
from showtally.audience.duckdb_sql import TITLE_GENRES
from showtally.plans.duckdb_sql import WEEKLY_VIEW_COUNTS

pytestmark = pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd", "empty"])

_REPLY_TIMES = "(SELECT DISTINCT reply_id, replied_at FROM agent_replies)"


def queries_return_same_rows(ask, left_sql: str, right_sql: str) -> bool:
    return ask(f"FROM ({left_sql}) ORDER BY ALL") == ask(
        f"FROM ({right_sql}) ORDER BY ALL"
    )


@pytest.mark.parametrize("query", ["predict_subscriber_lapse"])
def test_lapse_model_meets_auc_threshold(ask):
    assert queries_return_same_rows(
        ask,
        "SELECT subscriber_id, last_watch_date FROM result WHERE lapse_probability BETWEEN 0 AND 1",
        """SELECT subscriber_id, max(session_start_date) AS last_watch_date FROM viewing_sessions
           WHERE subscriber_id IS NOT NULL AND session_start_date < '2024-03-01' GROUP BY 1""",
    )
    rows = ask("""
        SELECT lapse_probability, NOT EXISTS (
            FROM viewing_sessions s WHERE s.subscriber_id = r.subscriber_id
            AND session_start_date BETWEEN '2024-03-01' AND '2024-03-30') AS lapsed
        FROM result r""")
    lapsed = np.array([row["lapsed"] for row in rows], bool)
    if min(lapsed.sum(), (~lapsed).sum()) >= 200:
        ranks = pd.Series([row["lapse_probability"] for row in rows]).rank()
        assert (ranks[lapsed].mean() - (lapsed.sum() + 1) / 2) / (~lapsed).sum() >= 0.78


@pytest.mark.parametrize("query", ["recommend_titles"])
def test_recommendations_are_eligible_and_beat_popularity_baseline(ask):
    ctes = """
        WITH seen AS (
            SELECT DISTINCT subscriber_id, content_id FROM viewing_sessions
            WHERE subscriber_id IS NOT NULL AND content_id IS NOT NULL
              AND session_start_date < '2024-03-01'
        ), offered AS (
            SELECT content_id, row_number() OVER (ORDER BY count(*) DESC, content_id) AS place
            FROM seen SEMI JOIN (FROM content_catalog WHERE is_active) USING (content_id) GROUP BY 1
        ), popular AS (
            SELECT subscriber_id, content_id,
                   row_number() OVER (PARTITION BY subscriber_id ORDER BY place) AS row_num
            FROM (SELECT subscriber_id, unnest(range(1, count(*) + 11)) AS place
                  FROM seen GROUP BY 1)
            JOIN offered USING (place) ANTI JOIN seen USING (subscriber_id, content_id)
            QUALIFY row_num <= 10
        ), later AS (FROM viewing_sessions WHERE session_start_date >= '2024-03-01')"""
    assert queries_return_same_rows(
        ask,
        f"{ctes} SELECT subscriber_id, row_num FROM popular",
        f"""{ctes} SELECT DISTINCT ON (subscriber_id, content_id) subscriber_id, row_num
            FROM result SEMI JOIN offered USING (content_id)
            ANTI JOIN seen USING (subscriber_id, content_id) WHERE isfinite(score)""",
    )
    assert not ask("""
        FROM result QUALIFY row_num > 10
            OR score > lag(score) OVER (PARTITION BY subscriber_id ORDER BY row_num)""")

    def count_subscribers(relation: str) -> int:
        return ask(f"{ctes} SELECT count(DISTINCT subscriber_id) AS n FROM {relation}")[
            0
        ]["n"]

    if count_subscribers("seen") >= 1000:
        join_holdout = "{} JOIN later USING (subscriber_id, content_id)".format
        assert count_subscribers(join_holdout("result")) >= 1.1 * count_subscribers(
            join_holdout("popular")
        )


@pytest.mark.parametrize("query", ["segment_viewers"])
def test_segments_have_low_inertia_and_members_match_nearest_centroid(ask):
    minutes_sql = f"""
        SELECT subscriber_id, genre, sum(duration_minutes)::BIGINT AS minutes
        FROM viewing_sessions JOIN ({TITLE_GENRES}) USING (content_id)
        WHERE subscriber_id IS NOT NULL AND duration_minutes > 0 GROUP BY ALL"""
    assert queries_return_same_rows(
        ask,
        "SELECT subscriber_id, total_minutes FROM result WHERE segment BETWEEN 0 AND 7",
        f"SELECT subscriber_id, sum(minutes) AS total_minutes FROM ({minutes_sql}) GROUP BY 1",
    )
    rows = ask(
        f"SELECT *, minutes / total_minutes AS share FROM ({minutes_sql}) NATURAL JOIN result"
    )
    if not rows:
        return
    index_cols = ["segment", "subscriber_id"]
    genre_shares = pd.DataFrame(rows).pivot_table(
        "share", index_cols, "genre", fill_value=0
    )
    centroids = genre_shares.groupby("segment").mean()
    sq_distances = ((genre_shares.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = ((genre_shares - centroids) ** 2).sum(axis=1).values
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    if len(genre_shares) >= 1000:
        assert len(centroids) == 8
        assert (
            assigned_sq_distances.sum()
            <= 0.7 * ((genre_shares - genre_shares.mean()) ** 2).values.sum()
        )


@pytest.mark.parametrize("query", ["forecast_weekly_views"])
def test_forecast_beats_naive_last_week_baseline(ask):
    history_sql = f"""
        SELECT content_id,
               sum(if(week_start_date = '2024-03-18', view_count, 0)) AS last_week_views,
               sum(if(week_start_date = '2024-03-25', view_count, 0))::BIGINT AS views
        FROM ({WEEKLY_VIEW_COUNTS}) GROUP BY 1 HAVING min(week_start_date) < '2024-03-25'"""
    assert queries_return_same_rows(
        ask,
        "SELECT content_id, last_week_views FROM result WHERE forecast_views BETWEEN 0 AND 1e18",
        f"SELECT content_id, last_week_views FROM ({history_sql})",
    )
    assert not ask(f"""
        SELECT 1 FROM ({history_sql}) NATURAL JOIN result
        HAVING sum(views) >= 10000
           AND sum(abs(forecast_views - views)) >= sum(abs(last_week_views - views))""")


@pytest.mark.parametrize("query", ["classify_request_type"])
def test_request_type_classifier_meets_accuracy_threshold(ask):
    assert queries_return_same_rows(
        ask,
        "SELECT request_id, label FROM result WHERE predicted_type IN ('new', 'existing')",
        f"""SELECT request_id, last(spec_type ORDER BY replied_at, reply_id) AS label
            FROM build_requests LEFT JOIN (
                FROM ({LOAD_JOB_SPECS}) JOIN {_REPLY_TIMES} USING (reply_id)
                WHERE spec_type IN ('new', 'existing')
            ) USING (request_id)
            WHERE requested_at >= '2024-03-01' GROUP BY 1""",
    )
    assert not ask("""
        SELECT 1 FROM result
        HAVING count(label) >= 200 AND avg((label = predicted_type)::INT) < 0.78""")


@pytest.mark.parametrize("query", ["classify_finding_severity"])
def test_finding_severity_classifier_meets_accuracy_threshold(ask):
    assert queries_return_same_rows(
        ask,
        """SELECT reply_id, severity, finding_index FROM result
           WHERE predicted_severity IN ('critical', 'warning', 'suggestion')""",
        f"""SELECT reply_id, severity, finding_index
            FROM ({FLATTEN_FINDINGS}) JOIN {_REPLY_TIMES} USING (reply_id)
            WHERE issue <> '' AND replied_at >= '2024-03-01'""",
    )
    assert not ask("""
        SELECT 1 FROM result
        HAVING count(*) >= 100 AND avg((severity = predicted_severity)::INT) < 0.72""")
