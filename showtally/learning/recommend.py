"""Recommending titles that a subscriber has not watched yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.learning.store import StoredModel
from showtally.operators.filters import drop_null_keys
from showtally.operators.joins import broadcast_if_small, join_lookup
from showtally.operators.ranking import first_n_per_group, rank_position
from showtally.operators.tasks import bounded_task_count
from showtally.sinks.whole import replace_table
from showtally.sources.folders import Folder
from showtally.sources.tables import scan_table
from showtally.workspace import materialize

TOP_N = 10

# Genres are lowercased, so these uppercase sentinels cannot collide with a real genre.
_ALL_TITLES, _NO_GENRE = "ALL", "NONE"

_WEAKEST_PRIOR, _STRONGEST_PRIOR = 0.1, 1000.0

_VIEW_KEY = ["subscriber_id", "content_id"]
_GENRE_RANKING_SCHEMA = (
    "shelf string, place int, content_id bigint, share double, popularity double"
)
_PREFERENCE_SCHEMA = (
    "subscriber_id bigint, shelf string, titles bigint, watched array<int>"
)


class Recommender(StoredModel):
    """Scores titles by a subscriber's genre preference and the title's popularity in its genre.

    Genre preference is the genre distribution of the titles a subscriber watched, smoothed towards
    the global distribution by a Dirichlet prior whose strength is estimated from the data. The
    model is stored as two tables. ``shelves`` ranks active titles by viewer count, per genre and
    overall, with ``shelf`` identifying the ranking and ``place`` the rank. ``tastes`` holds the
    number of titles each subscriber watched in each ranking, and their ranks.
    """

    def train(self, sessions: DataFrame, catalog: DataFrame, cutoff: date) -> None:
        """Train on the sessions before ``cutoff``."""
        train_df = drop_null_keys(sessions, _VIEW_KEY).where(
            F.col("session_start_date") < cutoff
        )
        views = materialize(train_df.select(*_VIEW_KEY).distinct())
        rankings = materialize(_build_genre_rankings(views, catalog))
        ranks_by_title = rankings.groupBy("content_id").agg(
            F.collect_list(F.struct("shelf", "place")).alias("places")
        )
        # The collected list of watched ranks is bounded by the size of the active catalog.
        preferences = (
            join_lookup(views, ranks_by_title, "content_id")
            .select("subscriber_id", F.inline("places"))
            .groupBy("subscriber_id", "shelf")
            .agg(F.count("*").alias("titles"), F.collect_list("place").alias("watched"))
        )
        with self._new_version() as path:
            replace_table(drop_null_keys(rankings, ["place"]), f"{path}/shelves")
            prior_strength = _estimate_prior_strength(
                replace_table(preferences, f"{path}/tastes")
            )
            Folder(self.spark, path).add_note("prior", {"strength": prior_strength})

    def recommend(self, top_n: int = TOP_N) -> DataFrame:
        """Return the exact ``top_n`` highest-scoring unwatched active titles per subscriber.

        Title order is the same for all subscribers within a genre, and also across the genres a
        subscriber never watched. Only the top unwatched titles in each of their rankings are
        therefore candidates, so the cost does not grow with the catalog size.
        """
        prior_strength = Folder(self.spark, self.model_path).note("prior")["strength"]
        title_count = F.max("titles").over(Window.partitionBy("subscriber_id"))
        preferences = self._tastes()
        preferences = preferences.repartition(
            bounded_task_count(preferences, top_n), "subscriber_id"
        )
        preferences = preferences.withColumn("evidence", title_count + prior_strength)
        genre_count = F.when(F.col("shelf") == _ALL_TITLES, 0).otherwise(
            F.col("titles")
        )
        score = (
            genre_count * F.col("share") + prior_strength * F.col("popularity")
        ) / F.col("evidence")
        scored = (
            self._unwatched(preferences, top_n)
            .groupBy(*_VIEW_KEY)
            .agg(F.max(score).alias("score"))
        )
        top_df = first_n_per_group(
            scored, [F.desc("score"), "content_id"], top_n, by=["subscriber_id"]
        )
        return top_df.select("subscriber_id", "row_num", "content_id", "score")

    def evaluate(
        self,
        recommendations: DataFrame,
        sessions: DataFrame,
        cutoff: date,
        top_n: int = TOP_N,
    ) -> dict:
        """Report how many subscribers later watched a recommendation, vs. a popularity baseline."""
        viewers = self._tastes().where(F.col("shelf") == _ALL_TITLES)
        baseline_df = self._unwatched(viewers, top_n)
        combined_df = recommendations.select(
            *_VIEW_KEY, F.lit("hits").alias("figure")
        ).union(baseline_df.select(*_VIEW_KEY, F.lit("popularity_hits")))
        test_df = sessions.where(F.col("session_start_date") >= cutoff).select(
            *_VIEW_KEY
        )
        num_partitions = max(
            bounded_task_count(viewers, 2 * top_n), bounded_task_count(test_df)
        )
        combined_df = combined_df.repartition(num_partitions, *_VIEW_KEY)
        test_df = test_df.repartition(num_partitions, *_VIEW_KEY).distinct()
        hits = (
            combined_df.join(test_df, _VIEW_KEY)
            .groupBy("figure")
            .agg(F.count_distinct("subscriber_id"))
        )
        return self._report(**{"hits": 0, "popularity_hits": 0, **dict(hits.collect())})

    def _tastes(self) -> DataFrame:
        return scan_table(self.spark, f"{self.model_path}/tastes", _PREFERENCE_SCHEMA)

    def _unwatched(self, preferences: DataFrame, top_n: int) -> DataFrame:
        """Return the first ``top_n`` unwatched titles in each of a subscriber's rankings."""
        rankings = scan_table(
            self.spark, f"{self.model_path}/shelves", _GENRE_RANKING_SCHEMA
        )
        candidate_ranks = F.sequence(F.lit(1), F.array_size("watched") + top_n)
        unwatched_ranks = F.slice(F.array_except(candidate_ranks, "watched"), 1, top_n)
        candidates = preferences.withColumn("place", F.explode(unwatched_ranks)).drop(
            "watched"
        )
        return candidates.join(broadcast_if_small(rankings), ["shelf", "place"])


def _build_genre_rankings(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank each watched title in its genre and overall, with its share of ranking and total views.

    Inactive titles get a null rank but still count towards their viewers' genre preferences.
    """
    title_attributes = catalog.groupBy("content_id").agg(
        F.min(F.lower("genre")).alias("genre"), F.some("is_active").alias("active")
    )
    title_counts = materialize(
        views.groupBy("content_id")
        .agg(F.count("*").alias("viewers"))
        .join(title_attributes, "content_id", "left")
        .fillna({"genre": _NO_GENRE, "active": False})
        .withColumn("shelf", F.explode(F.array("genre", F.lit(_ALL_TITLES))))
    )
    total_views = (
        title_counts.where(F.col("shelf") == _ALL_TITLES)
        .agg(F.sum("viewers"))
        .first()[0]
    )
    genre_totals = title_counts.groupBy("shelf").agg(
        F.sum("viewers").alias("shelf_views")
    )
    ranked_df = rank_position(
        title_counts, "viewers", ["content_id"], by=["shelf", "active"]
    )
    return join_lookup(ranked_df, genre_totals, "shelf").select(
        "shelf",
        F.when(F.col("active"), F.col("row_num").cast("int")).alias("place"),
        "content_id",
        (F.col("viewers") / F.col("shelf_views")).alias("share"),
        (F.col("viewers") / (total_views or 1)).alias("popularity"),
    )


def _estimate_prior_strength(preferences: DataFrame) -> float:
    """Estimate the strength of the Dirichlet prior by the method of moments.

    Measures how much more often than chance two titles watched by the same subscriber share a
    genre. With a prior of strength ``s``, that excess is ``1 / (1 + s)`` of its possible maximum.
    """
    title_count = F.col("titles").cast("double")
    pair_counts = preferences.groupBy("shelf").agg(
        F.sum(title_count * (title_count - 1)).alias("own_pairs"),
        (F.sum(title_count) ** 2).alias("all_pairs"),
    )

    def same_genre_rate(pairs: Column) -> Column:
        is_overall = F.col("shelf") == _ALL_TITLES
        return F.try_divide(
            F.sum(F.when(~is_overall, pairs)), F.sum(F.when(is_overall, pairs))
        )

    rates = pair_counts.agg(
        same_genre_rate(F.col("own_pairs")), same_genre_rate(F.col("all_pairs"))
    )
    observed, expected = rates.first()
    if observed is None or observed <= expected:
        return _STRONGEST_PRIOR
    return min(
        max((1 - observed) / (observed - expected), _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )
