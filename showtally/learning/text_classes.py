"""Text classification for requests and findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.assistant.replies import ANALYST, REPLY_ORDER, parse_replies
from showtally.functions.json_values import get_string_field
from showtally.functions.text import tokens
from showtally.learning.store import StoredModel
from showtally.operators.aggregates import latest_per_key
from showtally.workspace import materialize

REQUEST_TYPES = ("new", "existing")

_NUM_HASHED_FEATURES = 2**13

# Precision of the Gaussian prior on each token weight. Regularization weakens with more examples.
_PRIOR_PRECISION = 5.0


class TextClassifier(StoredModel):
    """Logistic regression on binary bag-of-words features from the ``text`` column.

    Feature hashing avoids building a vocabulary and keeps the model size fixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        text: str,
        label: str,
        classes: Sequence[str],
    ) -> None:
        super().__init__(spark, folder)
        self.text = text
        self.label = label
        self.classes = list(classes)

    def train(self, examples: DataFrame) -> None:
        """Train on rows labelled with a known class, collapsing duplicates into sample weights."""
        labelled = examples.where(F.col(self.label).isin(self.classes))
        class_index = F.array_position(F.lit(self.classes), F.col(self.label)) - 1
        # Add-one smoothing keeps every class represented, even with very few examples.
        prior = self.spark.range(len(self.classes), numPartitions=1).select(
            F.lit(""), "id"
        )
        weighted = (
            labelled.select(self.text, class_index.alias("number"))
            .union(prior)
            .groupBy(self.text, "number")
            .agg(F.count("*").alias("weight"))
        )
        train_df = materialize(self._with_features(weighted).drop(self.text))
        estimator = LogisticRegression(
            labelCol="number",
            weightCol="weight",
            regParam=_PRIOR_PRECISION / train_df.agg(F.sum("weight")).first()[0],
            standardization=False,
            maxIter=25,
        )
        self._save(estimator.fit(train_df))

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the predicted class as ``prediction_col``."""
        scored = LogisticRegressionModel.load(self.model_path).transform(
            self._with_features(df)
        )
        predicted = F.lit(self.classes)[F.col("prediction").cast("int")]
        return scored.select(*df.columns, predicted.alias(prediction_col))

    def evaluate(self, predictions: DataFrame, prediction_col: str) -> dict:
        """Record and return the accuracy of ``prediction_col`` on the labelled rows."""
        is_correct = (F.col(prediction_col) == F.col(self.label)).cast("int")
        num_labelled, accuracy = predictions.agg(
            F.count(is_correct), F.avg(is_correct)
        ).first()
        return self._report(labelled=num_labelled, accuracy=accuracy)

    def _with_features(self, df: DataFrame) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        )
        token_list = F.coalesce(tokens(self.text), F.array())
        return hashing_tf.transform(df.withColumn("tokens", token_list)).drop("tokens")


def label_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Add a ``label`` column with the latest valid type assigned by the analyst, or null."""
    labels = parse_replies(replies, ANALYST).select(
        "request_id", *REPLY_ORDER, get_string_field("object", "type").alias("label")
    )
    valid_labels = labels.where(F.col("label").isin(*REQUEST_TYPES))
    latest_labels = latest_per_key(valid_labels, ["request_id"], REPLY_ORDER)
    return requests.join(
        latest_labels.select("request_id", "label"), "request_id", "left"
    )
