"""Forecasting each title's views in the coming week."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.dates import days_since
from showtally.learning.store import StoredModel
from showtally.plans import weekly

_MOVING_AVERAGE_WEEKS = (1, 4, 13)
_TRAINING_WEEKS = 4


class ViewForecast(StoredModel):
    """Linear regression on a title's short-, medium- and long-term moving averages.

    All methods take the weekly view counts, and ``week`` is the Monday of the week to forecast.
    """

    def train(self, views: DataFrame, week: date) -> None:
        """Fit the model on the last few weeks before ``week``, using point-in-time features.

        The variance of a count is roughly its mean, so examples are weighted inversely to their
        view level.
        """
        examples = _build_examples(views, week, range(1, _TRAINING_WEEKS + 1))
        weighted = examples.withColumn("weight", 1 / (1 + F.array_max("features")))
        # Prior that views stay constant, weighted as one observation. It covers the cold start.
        prior = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit([0.0, 1.0])).alias("label"), F.lit(0.5).alias("weight")
        )
        prior = prior.withColumn(
            "features", F.array_repeat("label", len(_MOVING_AVERAGE_WEEKS))
        )
        train_df = weighted.select(*prior.columns).unionByName(prior)
        regression = LinearRegression(
            weightCol="weight", fitIntercept=False, regParam=1e-6, solver="normal"
        )
        self._save(
            regression.fit(train_df.withColumn("features", array_to_vector("features")))
        )

    def score(self, views: DataFrame, week: date) -> DataFrame:
        """Forecast views for every title with views before ``week``.

        The forecast is the median, which minimizes absolute error. The Poisson median is
        approximated as ``floor(mean + 1/3)`` (Choi, 1994).
        """
        features = _build_examples(views, week, [0]).withColumn(
            "last_week_views", F.col("features")[0]
        )
        model = LinearRegressionModel.load(self.model_path)
        scored = model.transform(
            features.withColumn("features", array_to_vector("features"))
        )
        median = F.floor(F.greatest("prediction", F.lit(0.0)) + 1 / 3).cast("double")
        return scored.select(
            "content_id",
            F.col("last_week_views").cast("bigint"),
            median.alias("forecast_views"),
        )

    def evaluate(self, forecasts: DataFrame, views: DataFrame, week: date) -> dict:
        """Report the total absolute error of the forecast and of a naive previous-week baseline."""
        actuals = views.where(F.col(weekly.PARTITION) == week)
        joined_df = forecasts.join(actuals, "content_id", "left").fillna(
            0, "view_count"
        )
        metrics = joined_df.agg(
            F.sum("view_count").alias("views"),
            F.expr("sum(abs(forecast_views - view_count))").alias("absolute_error"),
            F.expr("sum(abs(last_week_views - view_count))").alias(
                "last_week_absolute_error"
            ),
        )
        return self._report(**metrics.first().asDict())


def _build_examples(
    views: DataFrame, week: date, weeks_back: Iterable[int]
) -> DataFrame:
    """Build moving-average features and a view count label per title and ``weeks_back`` offset.

    Each offset from ``week`` only includes titles that had views before the offset week.
    """
    if week.weekday():
        raise ValueError(f"a week starts on a Monday, which {week} is not")
    weeks_before = (days_since(weekly.PARTITION, F.lit(week)) / 7).cast("int")
    age, count = F.col("age"), F.col("view_count")
    lagged_df = (
        views.where(F.col(weekly.PARTITION) < week)
        .withColumn("weeks_back", F.explode(F.lit(list(weeks_back))))
        .withColumn("age", weeks_before - F.col("weeks_back"))
    )
    moving_avgs = [
        F.sum(F.when(age.between(1, n), count).otherwise(0)) / n
        for n in _MOVING_AVERAGE_WEEKS
    ]
    examples = lagged_df.groupBy("content_id", "weeks_back").agg(
        F.array(*moving_avgs).alias("features"),
        F.sum(F.when(age == 0, count).otherwise(0)).cast("double").alias("label"),
        F.max(age).alias("oldest"),
    )
    return examples.where(F.col("oldest") >= 1)
