"""Segment subscribers by the distribution of their watch time across genres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.learning.store import StoredModel
from showtally.operators.aggregates import min_label_per_key
from showtally.operators.clustering import fit_k_means
from showtally.operators.filters import drop_null_keys, filter_valid_measure
from showtally.operators.joins import join_lookup
from showtally.sinks.whole import replace_table
from showtally.sources.tables import scan_table
from showtally.workspace import materialize

SEGMENTS = 8


class Segmentation(StoredModel):
    """K-means clustering of subscribers, using each genre's share of watch time as features."""

    def assign(
        self,
        sessions: DataFrame,
        catalog: DataFrame,
        num_segments: int = SEGMENTS,
        seed: int = 0,
    ) -> DataFrame:
        """Fit and save the segments, and return each subscriber's total minutes and segment."""
        title_genres = min_label_per_key(catalog, "content_id", "genre")
        genres = _all_genres(title_genres)
        profiles = materialize(_tastes(sessions, title_genres, genres))
        if profiles.isEmpty():
            assigned = profiles.withColumn("segment", F.lit(0))
        else:
            self._save(
                fit_k_means(
                    profiles, num_segments, "segment", seed=seed, maxIter=40, tol=2e-3
                )
            )
            assigned = KMeansModel.load(self.model_path).transform(profiles)

        centroid = F.map_from_arrays(
            genres, vector_to_array(Summarizer.mean(F.col("features")))
        )
        summary = assigned.groupBy("segment").agg(
            F.count("*").alias("size"), centroid.alias("centre")
        )
        replace_table(summary, f"{self.folder.path}/segments")
        return assigned.drop("features")

    def segments(self) -> DataFrame:
        """Return each segment's ``size`` and ``centre`` (its members' mean share per genre)."""
        return scan_table(self.spark, f"{self.folder.path}/segments")


def _all_genres(title_genres: DataFrame) -> Column:
    """Return the sorted distinct genres, which define the feature dimensions.

    The number of genres is not capped; the stored centroids have one entry per genre as well.
    """
    genres_json = title_genres.agg(
        F.to_json(F.sort_array(F.collect_set("genre")))
    ).first()[0]
    return F.from_json(F.lit(genres_json), "array<string>")


def _tastes(sessions: DataFrame, title_genres: DataFrame, genres: Column) -> DataFrame:
    valid_df = filter_valid_measure(
        drop_null_keys(sessions, ["subscriber_id"]), allow_zero=False
    )
    minutes = F.col("minutes")
    total = F.col("total_minutes")
    shares = F.transform(
        genres, lambda genre: F.coalesce(minutes[genre], F.lit(0)) / total
    )
    return (
        join_lookup(valid_df, title_genres, "content_id")
        .groupBy("subscriber_id", "genre")
        .agg(F.sum("duration_minutes").alias("minutes"))
        .groupBy("subscriber_id")
        .agg(
            F.sum(minutes).alias("total_minutes"),
            F.map_from_entries(F.collect_list(F.struct("genre", minutes))).alias(
                "minutes"
            ),
        )
        .select("subscriber_id", total, array_to_vector(shares).alias("features"))
    )
