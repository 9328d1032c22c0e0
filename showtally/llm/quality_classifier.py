"""Text quality classification with regularized quadratic discriminant analysis (Friedman, 1989).

Each class is modeled as a Gaussian over transformed text features. Fitting needs only the count,
sum and sum of products per class, which Spark aggregates over all labeled rows.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.llm.batches import RaggedArray, matrix_to_ragged
from showtally.llm.tables import prepare_for_python_tasks, prefilter_by_doc_ids
from showtally.llm.words import shingles, split_words
from showtally.operators.slices import slice_bounds
from showtally.workspace import materialize

FEATURE_NAMES = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "stops",
    "exclamations",
    "symbols",
    "short_words",
    "long_words",
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
)

# ASCII characters counted by the capitals, digits, stops, exclamations and symbols features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*<>[\\]^{|}~",
)

# Additive smoothing: count a few extra plain words per text so very short texts are not outliers.
_PADDING_WORDS, _PADDING_BYTES = 4, 20

# Prevents a feature that is constant in the training data from making the covariance singular.
_VARIANCE_FLOOR = 1e-4


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order.

    Sizes are log-transformed, and proportions use the arcsine square root transform.
    """
    chunks = [_compute_features(texts[start:end]) for start, end in slice_bounds(texts)]
    return np.concatenate([np.empty((0, len(FEATURE_NAMES))), *chunks])


def _compute_features(texts: pa.Array) -> np.ndarray:
    text, starts, ends, words = split_words(texts)
    word_count = words.lengths + _PADDING_WORDS
    byte_count = text.lengths + _PADDING_BYTES
    word_lengths = ends - starts
    total_word_bytes = np.diff(
        np.concatenate([[0], np.cumsum(word_lengths)])[words.offsets]
    )

    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_lookup[list(characters.encode())] = class_id
    char_classes = RaggedArray(class_lookup[text.values], text.offsets)
    char_classes = char_classes.where(char_classes.values > 0)
    trigrams = shingles(words, 3)
    ratios = [
        *(
            (char_classes.count(char_classes.values == k + 1), byte_count)
            for k in range(len(_CHARACTER_CLASSES))
        ),
        (words.count((word_lengths >= 2) & (word_lengths <= 3)), word_count),
        (words.count(word_lengths >= 12), word_count),
        (words.lengths - words.distinct().lengths, word_count),
        (words.count(~words.changes()), word_count),
        (trigrams.lengths - trigrams.distinct().lengths, word_count),
    ]
    return np.column_stack(
        [
            np.log(word_count),
            np.log((total_word_bytes + _PADDING_BYTES) / word_count),
            *(np.arcsin(np.sqrt(count / total)) for count, total in ratios),
        ]
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian, weighted by its prior.

    ``whitening`` is the inverse Cholesky factor of the covariance, and ``log_weight`` is the log
    prior minus half the log-determinant of the covariance.
    """

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        sq_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - sq_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier whose Cholesky factors are precomputed and serialized with each task."""

    poor: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good quality. Null is scored as empty."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(extract_document_features(texts)))

        # Marked nondeterministic so that a filter on the score does not evaluate the UDF twice.
        return quality.asNondeterministic()(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.25, shrinkage: float = 0.1
) -> QualityModel:
    """Fit a model on every document whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward the
    diagonal of overall variances by ``shrinkage``. Null or conflicting labels are ignored, and
    documents are not deduplicated. A class with no examples falls back to the overall mean and
    covariance, so every text then scores the smoothed fraction of good labels (0.5 if there are no
    labels).
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_class_moments(docs, labels)
    total_count, overall_mean, overall_cov = _mean_and_covariance(moments.sum(axis=0))
    class_stats = [
        _mean_and_covariance(m) if m[0, 0] else (0, overall_mean, overall_cov)
        for m in moments
    ]
    pooled_cov = sum(count * covariance for count, _, covariance in class_stats) / max(
        total_count, 1
    )
    shrinkage_target = np.diag(overall_cov.diagonal() + _VARIANCE_FLOOR)

    def fit_regularized_gaussian(
        count: float, mean: np.ndarray, covariance: np.ndarray
    ) -> Gaussian:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        prior = (count + 1) / (total_count + 2)
        return Gaussian.of(
            prior, mean, (1 - shrinkage) * blended_cov + shrinkage * shrinkage_target
        )

    return QualityModel(*(fit_regularized_gaussian(*stats) for stats in class_stats))


def _mean_and_covariance(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    count = moments[0, 0]
    mean = moments[0, 1:] / max(count, 1)
    second_moment = moments[1:, 1:] / max(count, 1)
    return count, mean, second_moment - np.outer(mean, mean)


def _compute_class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer product of ``(1, features)`` with itself over the rows of each class."""
    dim = len(FEATURE_NAMES) + 1
    labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where(F.col("quality").isin(0, 1))
    )
    texts = prefilter_by_doc_ids(
        prepare_for_python_tasks(docs.select("doc_id", "text")), labels
    )

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return matrix_to_ragged(
            np.insert(extract_document_features(texts), 0, 1, axis=1)
        ).to_lists()

    def sum_outer_products(batches):
        sums = np.zeros((2, dim, dim))
        for batch in batches:
            features = batch["point"].flatten().to_numpy().reshape(-1, dim)
            for label in (0, 1):
                class_features = features[batch["quality"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    training_df = texts.select("doc_id", featurize("text").alias("point")).join(
        labels, "doc_id"
    )
    # Materialize so the two Python steps never share a task, which would need two Python workers.
    partial_sums = materialize(training_df).mapInArrow(
        sum_outer_products, "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").sum("value")
    moments = np.zeros(2 * dim * dim)
    for flat_index, value in totals.collect():
        moments[flat_index] = value
    return moments.reshape(2, dim, dim)


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    The score depends only on the text, which can be any length. Duplicate rows and null ids are
    scored normally, extra columns are ignored, and empty input returns an empty result.
    """
    scored = prepare_for_python_tasks(docs).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, keeping all columns."""
    return prepare_for_python_tasks(docs).where(model.score("text") >= threshold)
