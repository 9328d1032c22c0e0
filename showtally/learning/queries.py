"""Entry points that run each model on a folder of input tables.

Each function trains on the rows before a cutoff, saves the model, scores with the saved model and
evaluates on the rows from the cutoff onward. The model and its metrics are written to ``folder``,
which defaults to a new folder in the shared workspace.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.assistant.replies import FINDING_FIELDS_BY_SEVERITY, explode_findings
from showtally.learning.forecast import ViewForecast
from showtally.learning.lapse import LapseModel
from showtally.learning.recommend import Recommender
from showtally.learning.segments import Segmentation
from showtally.learning.text_classes import (
    REQUEST_TYPES,
    TextClassifier,
    label_requests,
)
from showtally.plans import weekly
from showtally.sources.schemas import CATALOG, REPLIES, REQUESTS, SESSIONS
from showtally.sources.tables import load
from showtally.workspace import materialize, unique_run_folder

CUTOFF = date(2024, 3, 1)
FORECAST_WEEK = date(2024, 3, 25)


def predict_subscriber_lapse(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Predict the probability that each subscriber is inactive for the next 30 days."""
    sessions = load(spark, data_dir, SESSIONS)
    model = LapseModel(spark, folder or unique_run_folder(spark, "lapse_model"))
    model.train(sessions, CUTOFF)
    scores = materialize(model.score(sessions, CUTOFF))
    model.evaluate(scores, sessions, CUTOFF)
    return scores


def recommend_titles(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Recommend ten active, unwatched titles for each subscriber."""
    sessions = load(spark, data_dir, SESSIONS)
    model = Recommender(spark, folder or unique_run_folder(spark, "recommender"))
    model.train(sessions, load(spark, data_dir, CATALOG), CUTOFF)
    recommendations = materialize(model.recommend())
    model.evaluate(recommendations, sessions, CUTOFF)
    return recommendations


def segment_viewers(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Assign each subscriber to one of eight segments by their share of watch time per genre."""
    model = Segmentation(spark, folder or unique_run_folder(spark, "segmentation"))
    return model.assign(load(spark, data_dir, SESSIONS), load(spark, data_dir, CATALOG))


def forecast_weekly_views(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Forecast each title's views for the coming week."""
    views = materialize(weekly.view_counts(load(spark, data_dir, SESSIONS)))
    model = ViewForecast(spark, folder or unique_run_folder(spark, "view_forecast"))
    model.train(views, FORECAST_WEEK)
    forecasts = materialize(model.score(views, FORECAST_WEEK))
    model.evaluate(forecasts, views, FORECAST_WEEK)
    return forecasts


def classify_request_type(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Classify each holdout request as a new job or a change to an existing one."""
    requests = label_requests(
        load(spark, data_dir, REQUESTS), load(spark, data_dir, REPLIES)
    )
    folder = folder or unique_run_folder(spark, "request_types")
    model = TextClassifier(spark, folder, "request_text", "label", REQUEST_TYPES)
    predictions = _predict_later_rows(model, requests, "requested_at", "predicted_type")
    return predictions.select("request_id", "label", "predicted_type")


def classify_finding_severity(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Predict the severity of each holdout finding from its text."""
    issues = explode_findings(
        load(spark, data_dir, REPLIES), "issue", "replied_at"
    ).where("issue != ''")
    folder = folder or unique_run_folder(spark, "finding_severities")
    model = TextClassifier(
        spark, folder, "issue", "severity", list(FINDING_FIELDS_BY_SEVERITY)
    )
    predictions = _predict_later_rows(model, issues, "replied_at", "predicted_severity")
    return predictions.select(
        "reply_id", "severity", "finding_index", "predicted_severity"
    )


def _predict_later_rows(
    model: TextClassifier, df: DataFrame, time_col: str, output_col: str
) -> DataFrame:
    df = materialize(df)
    is_before_cutoff = F.col(time_col).cast("date") < CUTOFF
    model.train(df.where(is_before_cutoff))
    predictions = model.predict(df.where(~is_before_cutoff), output_col)
    model.evaluate(predictions, output_col)
    return predictions
