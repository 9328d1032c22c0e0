"""Test the models for data leakage, scoring behavior and persisted artifacts."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from showtally.learning.forecast import ViewForecast
from showtally.learning.lapse import LapseModel
from showtally.learning.recommend import Recommender
from showtally.learning.segments import Segmentation
from showtally.learning.text_classes import TextClassifier
from showtally.plans import weekly
from showtally.settings import TASK_ROWS, overridden
from showtally.sources.folders import Folder
from showtally.sources.tables import load
from tests.support import make_df, session, title, tuples

CUTOFF = date(2024, 2, 5)


@pytest.fixture
def sessions(spark, datasets):
    return load(spark, datasets["odd"], "viewing_sessions")


@pytest.mark.parametrize(
    ("kind", "day", "prepare"),
    [
        (LapseModel, "session_start_date", None),
        (ViewForecast, "session_date", weekly.view_counts),
    ],
)
def test_scores_ignore_rows_on_or_after_cutoff(
    spark, sessions, tmp_path, kind, day, prepare
):
    scores = []
    for df in (sessions.where(F.col(day) < CUTOFF), sessions):
        df = prepare(df) if prepare else df
        kind(spark, str(tmp_path)).train(df, CUTOFF)
        scored_df = kind(spark, str(tmp_path)).score(df, CUTOFF)
        scores.append({row[0]: row[-1] for row in scored_df.collect()})
    assert scores[0] == pytest.approx(scores[1]) and len(set(scores[0].values())) > 1

    metrics = kind(spark, str(tmp_path)).evaluate(scored_df, df, CUTOFF)
    assert (
        kind(spark, str(tmp_path)).quality() == metrics and None not in metrics.values()
    )


def test_scoring_without_trained_model_raises(spark, sessions, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished model"):
        LapseModel(spark, str(tmp_path)).score(sessions, CUTOFF)


def test_recommendations_match_brute_force_scoring(spark, tmp_path):
    genres = {item: f"genre {item % 4}" for item in range(30)}
    views = {
        (user, (user * step + 4 * step * step) % 30)
        for user in range(20)
        for step in range(user)
    }
    rows = [session("2024-01-01", *view) for view in views] + [
        session(str(CUTOFF), 1, 29)
    ] * 50
    titles = [title(item, genre=genres[item], is_active=item != 4) for item in genres]
    catalog_df = make_df(spark, "content_catalog", titles)
    model = Recommender(spark, str(tmp_path))
    model.train(make_df(spark, "viewing_sessions", rows), catalog_df, CUTOFF)

    prior_strength = Folder(spark, model.model_path).note("prior")["strength"]
    item_views = Counter(item for _, item in views)
    genre_views = Counter(genres[item] for _, item in views)
    user_genre_views = Counter((user, genres[item]) for user, item in views)

    def score(user, item):
        affinity = user_genre_views[user, genres[item]] * (
            item_views[item] / genre_views[genres[item]]
        )
        return affinity + prior_strength * (item_views[item] / len(views))

    expected = []
    for user in range(1, 20):
        eligible = [
            item
            for item in sorted(item_views)
            if item != 4 and (user, item) not in views
        ]
        top_items = sorted(eligible, key=lambda item: -score(user, item))[:5]
        expected += [
            (user, row_num, item) for row_num, item in enumerate(top_items, start=1)
        ]
    assert (
        tuples(model.recommend(5), "subscriber_id", "row_num", "content_id") == expected
    )


def test_segmentation_persists_sizes_and_centroids_with_few_distinct_points(
    spark, tmp_path
):
    rows = [
        session("2024-01-01", *view) for view in [(1, 1), (2, 1), (3, 1), (3, 2, 30)]
    ]
    catalog_df = make_df(
        spark, "content_catalog", [title(1, genre="Drama"), title(2, genre="news")]
    )
    model = Segmentation(spark, str(tmp_path))
    model.assign(make_df(spark, "viewing_sessions", rows), catalog_df)
    centroids_by_size = {row["size"]: row.centre for row in model.segments().collect()}
    assert centroids_by_size == {
        2: {"drama": 1, "news": 0},
        1: {"drama": 0.25, "news": 0.75},
    }
    single_subscriber_df = model.assign(
        make_df(spark, "viewing_sessions", rows[2:]), catalog_df
    )
    assert tuples(single_subscriber_df) == [(3, 40, 0)]


def test_classifier_trained_on_one_class_predicts_it_for_any_text(spark, tmp_path):
    model = TextClassifier(spark, str(tmp_path), "text", "kind", ["new", "existing"])
    model.train(
        make_df(spark, "text string, kind string", [("change it", "existing")] * 3)
    )
    unseen_df = make_df(spark, "text string", [("",), (None,), ("日本語",)])
    assert tuples(model.predict(unseen_df, "guess"), "guess") == [("existing",)] * 3


def test_recommender_limits_candidates_per_task(spark, tmp_path):
    rows = [session("2024-01-01", user, user % 20) for user in range(2000)]
    catalog_df = make_df(
        spark, "content_catalog", [title(item, genre="drama") for item in range(20)]
    )
    model = Recommender(spark, str(tmp_path))
    model.train(make_df(spark, "viewing_sessions", rows), catalog_df, CUTOFF)
    with overridden(spark, {TASK_ROWS.key: "1000"}):
        recs_df = model.recommend()
    partition_sizes = [
        count for _, count in tuples(recs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 1000
