import math

import numpy as np
import pyarrow as pa

from showtally.llm.pivot_search import PivotIndex, Shard, quantize
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(vectors: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query in vectors.items():
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        )
        scored = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


def test_search_is_exact_with_clusters_varying_norms_and_skew(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 6)) * rng.uniform(20, 200, size=(8, 1))
    points = (
        centroids[rng.integers(8, size=500)] + rng.normal(size=(500, 6)) * 5
    ).astype(int)
    points = [*points.tolist(), *[points[0].tolist()] * 250, [0] * 6]
    vectors = dict(zip(rng.permutation(len(points)).tolist(), points))
    vectors_df = make_df(spark, "vec_id bigint, vector array<bigint>", vectors.items())
    index = PivotIndex.build(
        vectors_df, pivot_count=12, sample_rows=200, shard_rows=100
    )
    assert index.shard_counts.max() >= 3
    assert tuples(index.search(vectors_df, 5, skip_own_id=True)) == brute_force_top_k(
        vectors, 5
    )


def test_search_excludes_invalid_vectors_and_is_exact_for_large_values_and_short_vectors(
    spark,
):
    valid_embeddings = {
        1: [0.5, -0.001],
        2: [1.0],
        3: [],
        4: [4e6, 3.0, 1.0],
        5: [4e6 + 1, 1 / 256],
    }
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = make_df(
        spark, EMBEDDINGS_SCHEMA, [*valid_embeddings.items(), (2, [1.0]), *invalid_rows]
    )
    index = PivotIndex.build(
        quantize(with_conflicting_columns(embeddings_df, "vector", "cell", "score"))
    )
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in valid_embeddings.items()
    }
    assert tuples(
        index.search(index.entries, 5, skip_own_id=True)
    ) == brute_force_top_k(vectors, 5)


def test_empty_index_returns_no_hits(spark):
    index = PivotIndex.build(quantize(make_df(spark, EMBEDDINGS_SCHEMA, [])))
    assert index.search(
        quantize(make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])), 5
    ).isEmpty()


def test_search_prunes_annuli_that_cannot_improve_top_k():
    angles = np.linspace(0, np.pi, 20_000)
    points = (10_000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    batch = pa.record_batch(
        {
            "vec_id": np.arange(len(points)),
            "vector": points.tolist(),
            "distance": np.linalg.norm(points - points[0], axis=1),
            "floor": pa.nulls(len(points), pa.int64()),
            "floor_id": pa.nulls(len(points), pa.int64()),
        }
    )
    shard = Shard(batch)
    hits = shard.search(batch[7000:7001], 3, skip_own_id=False)
    expected_ids = np.argsort(-(points @ points[7000]), kind="stable")[:3]
    assert (
        hits["vec_id"].to_pylist() == expected_ids.tolist()
        and shard.scored_pairs < 1000
    )
