"""Predicting which subscribers will be inactive for the next 30 days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.dates import days_since
from showtally.learning.store import StoredModel
from showtally.operators.filters import drop_null_keys, filter_period
from showtally.parameters import Period
from showtally.plans.churn import INACTIVE_DAYS
from showtally.workspace import materialize

_LOOKBACK_DAYS = (7, 14, 30, 60)
_FEATURE_COUNT = len(_LOOKBACK_DAYS) + 3


class LapseModel(StoredModel):
    """Logistic regression on a subscriber's viewing recency and frequency."""

    def train(self, sessions: DataFrame, cutoff: date) -> None:
        """Train on labels from the 30 days before ``cutoff``, with features as of their start."""
        label_start = cutoff - timedelta(days=INACTIVE_DAYS)
        examples = _with_label(
            _build_features(sessions, label_start), sessions, label_start
        )
        # Add-one smoothing keeps the odds finite when the training data has one class or is empty.
        prior = self.spark.range(2, numPartitions=1).select(
            F.array_repeat(F.lit(0.0), _FEATURE_COUNT).alias("features"),
            F.col("id").alias("label"),
        )
        train_df = materialize(examples.select(*prior.columns).unionByName(prior))
        regression = LogisticRegression(regParam=1e-3, maxIter=25)
        self._save(
            regression.fit(train_df.withColumn("features", array_to_vector("features")))
        )

    def score(self, sessions: DataFrame, cutoff: date) -> DataFrame:
        """Predict the 30-day lapse probability of each subscriber who watched before ``cutoff``."""
        features = _build_features(sessions, cutoff).withColumn(
            "features", array_to_vector("features")
        )
        scored = LogisticRegressionModel.load(self.model_path).transform(features)
        probability = vector_to_array("probability")[1].alias("lapse_probability")
        return scored.select("subscriber_id", "last_watch_date", probability)

    def evaluate(self, scores: DataFrame, sessions: DataFrame, cutoff: date) -> dict:
        """Report the area under the ROC curve against actual outcomes from ``cutoff`` onward."""
        labeled_df = materialize(_with_label(scores, sessions, cutoff))
        total, lapsed = labeled_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability")
        auc = evaluator.evaluate(labeled_df) if 0 < lapsed < total else None
        return self._report(subscribers=total, lapsed=lapsed, area_under_roc=auc)


def _build_features(sessions: DataFrame, cutoff: date) -> DataFrame:
    """Build recency, frequency and tenure features per subscriber as of ``cutoff``.

    Durations are capped at the longest lookback so that they are comparable across cutoffs.
    """
    watch_date = F.col("session_start_date")
    days_ago = days_since(watch_date, F.lit(cutoff))
    max_lookback = max(_LOOKBACK_DAYS)
    history = (
        drop_null_keys(sessions, ["subscriber_id"])
        .where(watch_date < cutoff)
        .select("subscriber_id", watch_date)
        .distinct()
        .groupBy("subscriber_id")
        .agg(
            F.max(watch_date).alias("last_watch_date"),
            F.least(F.min(days_ago), F.lit(max_lookback)).alias("silence"),
            F.least(F.max(days_ago), F.lit(max_lookback)).alias("tenure"),
            *(
                F.count_if(days_ago <= days).alias(f"days_of_{days}")
                for days in _LOOKBACK_DAYS
            ),
        )
    )
    activity_rate = F.col(f"days_of_{max_lookback}") / (
        F.col("tenure") - F.col("silence") + 7
    )
    missed_days = activity_rate * F.col("silence")
    feature_cols = [
        *(f"days_of_{days}" for days in _LOOKBACK_DAYS),
        "silence",
        "tenure",
        missed_days,
    ]
    features = F.array(*map(F.log1p, feature_cols)).alias("features")
    return history.select("subscriber_id", "last_watch_date", features)


def _with_label(
    subscribers: DataFrame, sessions: DataFrame, start_date: date
) -> DataFrame:
    label_period = Period(start_date, start_date + timedelta(days=INACTIVE_DAYS))
    period_sessions = filter_period(sessions, "session_start_date", label_period)
    retained_df = period_sessions.select(
        "subscriber_id", F.lit(0).alias("label")
    ).distinct()
    return subscribers.join(retained_df, "subscriber_id", "left").fillna({"label": 1})
