"""K-means clustering helper shared by the jobs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame


def fit_k_means(points: DataFrame, k: int, name: str, **options) -> KMeansModel:
    """Fit up to ``k`` clusters on the ``features`` column, with ``name`` as the prediction column.

    The row solver is forced because the block solver, which Spark may select automatically, fails
    when there are fewer than ``k`` distinct points.
    """
    return KMeans(k=k, predictionCol=name, solver="row", **options).fit(points)
