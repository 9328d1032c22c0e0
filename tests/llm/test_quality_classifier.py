import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showtally.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    filter_by_quality_score,
    score_documents,
)
from showtally.llm.queries import quality_scores
from showtally.llm.tables import load
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    text,
    with_conflicting_columns,
)
from tests.support import make_df, tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    kinds = ["symbols", "shouting", "listing", "stutter"] * (count // 8)
    negative_examples = [
        (generate_low_quality_text(rng, rng.randint(30, 400), kind), 0)
        for kind in kinds
    ]
    return negative_examples + [(text(rng, rng.randint(10, 400)), 1) for _ in kinds]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_examples(0, 240))
    docs_df = documents(
        spark, [*enumerate(texts), (900, "x"), (901, "y"), (902, None), (None, "z")]
    )
    invalid_labels = [(900, 0), (900, 1), (901, None), (None, 1), (999, 1)]
    return fit_quality_model(
        docs_df,
        make_df(spark, LABELS_SCHEMA, [*enumerate(labels), (0, 0), *invalid_labels]),
    )


def test_log_odds_match_regularized_discriminant_analysis_formula(model):
    texts, labels = zip(*generate_labelled_examples(0, 240))
    features = extract_document_features(pa.array(texts))
    features_by_class = [features[np.array(labels) == label] for label in (0, 1)]
    covariances = [
        np.cov(class_features.T, bias=True) for class_features in features_by_class
    ]
    log_densities = []
    for class_features, class_covariance in zip(features_by_class, covariances):
        shrunk_covariance = 0.75 * class_covariance + 0.25 * np.mean(
            covariances, axis=0
        )
        covariance = 0.9 * shrunk_covariance + 0.1 * np.diag(
            features.var(axis=0) + 1e-4
        )
        centered = features - class_features.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        log_densities.append(-(mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2)
    log_odds = model.good.log_density(features) - model.poor.log_density(features)
    assert log_odds == pytest.approx(log_densities[1] - log_densities[0], rel=1e-6)


def test_filter_classifies_unseen_documents_and_preserves_columns(spark, model):
    texts, labels = zip(*generate_labelled_examples(1, 160))
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "predicted"
    )
    filtered_df = filter_by_quality_score(docs_df, model)
    expected_ids = {(doc_id,) for doc_id, label in enumerate(labels) if label}
    assert (
        filtered_df.columns == docs_df.columns
        and len(set(tuples(filtered_df, "doc_id")) ^ expected_ids) <= 2
    )


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, " "),
        (3, "x" * 3_000_000),
        (4, "ab cd " * 400_000),
    ]
    scores = tuples(
        score_documents(
            with_conflicting_columns(documents(spark, rows), "score"), model
        )
    )
    assert len(scores) == len(rows) and scores[1][1:] == scores[2][1:] == scores[3][1:]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores
    )
    assert score_documents(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs_df = documents(spark, enumerate(["some words", "other words here", "###"]))
    scores_df = score_documents(
        docs_df, fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert [score for (score,) in tuples(scores_df, "score")] == pytest.approx(
        [share] * 3
    )


def test_query_is_accurate_on_held_out_labels(spark, datasets):
    scores_df = quality_scores(spark, datasets["sf0.1"])
    held_out_df = scores_df.where("held_out").join(
        load(spark, datasets["sf0.1"], "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.05 and positive_rate_by_label[1] > 0.99
