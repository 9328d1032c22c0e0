"""Exact top-k inner product search using a pivot distance index.

Every vector is keyed by its nearest pivot and its distance to that pivot, as in iDistance
(Jagadish et al., 2005). The triangle inequality gives a lower bound on the distance from a query to
any vector in an annulus around a pivot, and ``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` converts that
into an upper bound on scores.

Each query first probes its own cell. The k-th best score found there is the threshold used to prune
the other cells and their annuli. On unclustered data the bounds are loose, and the search costs as
much as a blocked full scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.ranking import first_n_per_group
from showtally.parameters import require_positive
from showtally.settings import SHUFFLE_PARTITIONS
from showtally.workspace import materialize

_ANNULUS_ROWS = 256
_QUERY_BATCH_SIZE = 1024
_PIVOT_REFINEMENTS = 8
_INT64_INFO = np.iinfo(np.int64)

# Bounds are widened by this fraction of the squared norms, which far exceeds any rounding error.
_ROUNDING_MARGIN = 1e-6


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each valid ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    valid_df = embeddings.where(is_finite & F.col("vec_id").isNotNull())
    valid_df = valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


class Annuli(NamedTuple):
    """The inner radius, outer radius and maximum squared norm of each annulus around a pivot."""

    inner: np.ndarray
    outer: np.ndarray
    squared_length: np.ndarray

    def best_possible(self, queries: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        min_distances = np.maximum(
            np.maximum(self.inner - distances, distances - self.outer), 0
        )
        sq_norm_sums = _squared_norms(queries)[:, None] + self.squared_length
        return (
            (sq_norm_sums - min_distances**2) / 2
            + _ROUNDING_MARGIN * (sq_norm_sums + distances**2)
            + 1
        )


@dataclass(frozen=True)
class PivotIndex:
    """Materialized ``entries`` keyed by ``cell`` and ``distance``, with per-cell statistics."""

    entries: DataFrame
    pivots: np.ndarray
    cells: Annuli
    shard_counts: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivot_count: int = 64,
        sample_rows: int = 8192,
        shard_rows: int = 65_536,
    ) -> PivotIndex:
        """Index ``vectors``, which must have a unique ``vec_id`` and an integer ``vector``.

        Pivots are k-means centroids of at most ``sample_rows`` rows; they affect search speed but
        never the results. Each cell is split into shards of about ``shard_rows`` rows, and a task
        holds one shard in memory at a time. Shorter vectors are treated as zero-padded.
        """
        vectors = materialize(vectors.select("vec_id", "vector"))
        row_count, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        sample = vectors.sample(
            min(1.0, sample_rows / max(row_count, 1)), seed=0
        ).limit(sample_rows)
        points = _to_matrix(sample.toArrow()["vector"].combine_chunks(), dim or 0)
        pivots = _choose_pivots(points, require_positive(pivot_count, "pivot_count"))
        entries = materialize(_with_index_keys(vectors, pivots))

        cell_stats = np.zeros((4, len(pivots)))
        agg_exprs = (
            F.count("*"),
            F.min("distance"),
            F.max("distance"),
            F.max("squared_length"),
        )
        for cell, *values in entries.groupBy("cell").agg(*agg_exprs).collect():
            cell_stats[:, cell] = values
        shard_counts = np.ceil(
            cell_stats[0] / require_positive(shard_rows, "shard_rows")
        )
        return cls(entries, pivots, Annuli(*cell_stats[1:]), shard_counts.astype(int))

    def search(
        self, queries: DataFrame, k: int, skip_own_id: bool = False
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

        ``queries`` has the same columns as the indexed vectors. Ties are broken by the smaller id.
        A query returns all entries if there are fewer than ``k``, and no rows if the index is
        empty. Scores are exact, except that values outside the range of a long are clamped.
        """
        require_positive(k, "k")
        shard_count = F.lit(self.shard_counts.tolist())[F.col("cell")]
        shard_id = F.pmod(F.hash("vec_id"), F.greatest(shard_count, F.lit(1)))
        entries = self.entries.withColumn("shard", shard_id).drop("squared_length")
        queries = _with_index_keys(
            queries.select("vec_id", "vector"), self.pivots
        ).drop("squared_length")
        queries = materialize(queries.withColumn("shard", shard_id))
        rank_order = [F.desc("score"), "vec_id"]

        initial_hits = materialize(_probe_shards(entries, queries, k, skip_own_id))
        kth_hits = first_n_per_group(initial_hits, rank_order, k, ["query_id"]).where(
            F.col("row_num") == k
        )
        thresholds = kth_hits.select("query_id", "score", "vec_id").toDF(
            "vec_id", "floor", "floor_id"
        )
        queries_to_route = queries.select(
            "vec_id", "vector", F.struct("cell", "shard").alias("home")
        )
        probes = queries_to_route.join(thresholds, "vec_id", "left").mapInArrow(
            partial(_route_queries, self.pivots, self.cells, self.shard_counts > 0),
            "vec_id long, vector array<long>, home struct<cell: int, shard: int>,"
            " floor long, floor_id long, cell int, distance double",
        )
        probes = probes.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), shard_count - 1))
        )
        probes = probes.where(F.col("home") != F.struct("cell", "shard")).drop("home")

        hits = initial_hits.union(_probe_shards(entries, probes, k, skip_own_id))
        ranked = first_n_per_group(hits, rank_order, k, ["query_id"])
        return ranked.select(
            "query_id", F.col("row_num").alias("rank"), "vec_id", "score"
        )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to ``dim`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=np.float64).sum(axis=1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        _squared_norms(points)[:, None]
        - 2 * (points @ pivots.T)
        + _squared_norms(pivots)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _choose_pivots(sample: np.ndarray, pivot_count: int) -> np.ndarray:
    if not sample.size:
        return np.zeros((1, sample.shape[1]))
    points = (
        np.random.default_rng(0)
        .permutation(np.unique(sample, axis=0))
        .astype(np.float64)
    )
    pivots = points[:pivot_count]
    for _ in range(_PIVOT_REFINEMENTS):
        nearest = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [points[nearest == cell].mean(axis=0) for cell in np.unique(nearest)]
        )
    return pivots


def _with_index_keys(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"], pivots.shape[1])
            distances = _pairwise_distances(points, pivots)
            yield (
                batch.append_column(
                    "cell", pa.array(distances.argmin(axis=1), pa.int32())
                )
                .append_column("distance", pa.array(distances.min(axis=1)))
                .append_column("squared_length", pa.array(_squared_norms(points)))
            )

    schema = "vec_id long, vector array<long>, cell int, distance double, squared_length double"
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.mapInArrow(add_keys, schema)


def _route_queries(
    pivots: np.ndarray,
    cells: Annuli,
    occupied: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to the non-empty cells whose score bound meets its ``floor``."""
    chunk_size = max(_QUERY_BATCH_SIZE * 16 // len(pivots), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            points = _to_matrix(chunk["vector"], pivots.shape[1])
            distances = _pairwise_distances(points, pivots)
            thresholds = pc.fill_null(chunk["floor"], _INT64_INFO.min).to_numpy()
            upper_bounds = np.maximum(
                cells.best_possible(points, distances), _INT64_INFO.min
            )
            query_idx, cell_idx = np.nonzero(
                occupied & (upper_bounds >= thresholds[:, None])
            )
            probes = chunk.take(query_idx).append_column(
                "cell", pa.array(cell_idx, pa.int32())
            )
            yield probes.append_column(
                "distance", pa.array(distances[query_idx, cell_idx])
            )


def _probe_shards(
    entries: DataFrame, queries: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Co-partition entries and queries by shard, then search each shard.

    Entries sort first, by distance, so each shard is loaded before its queries are streamed.
    """
    entries = entries.withColumns(
        dict.fromkeys(("floor", "floor_id"), F.lit(None).cast("long"))
    )
    combined = entries.withColumn("is_query", F.lit(0)).unionByName(
        queries.withColumn("is_query", F.lit(1)), allowMissingColumns=True
    )
    combined = combined.repartition(
        SHUFFLE_PARTITIONS.of(combined.sparkSession), "cell", "shard"
    )
    return combined.sortWithinPartitions(
        "cell", "shard", "is_query", "distance", "vec_id"
    ).mapInArrow(
        partial(_search_shards, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, int, pa.RecordBatch]]:
    """Yield runs of consecutive rows with the same ``cell``, ``shard`` and ``is_query``."""
    for batch in batches:
        keys = np.column_stack([batch[name] for name in ("cell", "shard", "is_query")])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in pairwise([*starts, len(batch)]):
            yield tuple(keys[start, :2]), keys[start, 2], batch[start:end]


def _search_shards(
    k: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for _, runs in groupby(_iter_shard_runs(batches), key=lambda run: run[0]):
        entries, shard = [], None
        for _, is_query, rows in runs:
            if not is_query:
                entries.append(rows)
            elif entries:
                shard = shard or Shard(pa.concat_batches(entries))
                for start in range(0, len(rows), _QUERY_BATCH_SIZE):
                    yield shard.search(
                        rows[start : start + _QUERY_BATCH_SIZE], k, skip_own_id
                    )


class Shard:
    """Entries from one cell, sorted by distance to its pivot and split into annuli."""

    def __init__(self, entries: pa.RecordBatch) -> None:
        self.ids = entries["vec_id"].to_numpy()
        dim = pc.max(pc.list_value_length(entries["vector"])).as_py()
        self.points = _to_matrix(entries["vector"], dim)
        self.starts = np.arange(0, len(entries), _ANNULUS_ROWS)
        distances = entries["distance"].to_numpy()
        self.annuli = Annuli(
            distances[self.starts],
            np.maximum.reduceat(distances, self.starts),
            np.maximum.reduceat(_squared_norms(self.points), self.starts),
        )
        self.scored_pairs = 0

    def search(
        self, queries: pa.RecordBatch, k: int, skip_own_id: bool
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` entries among those ranking above its ``floor``."""
        query_ids = queries["vec_id"].to_numpy()
        distances = queries["distance"].to_numpy()
        points = _to_matrix(queries["vector"], self.points.shape[1])
        thresholds = pc.fill_null(queries["floor"], _INT64_INFO.min).to_numpy()[:, None]
        threshold_ids = pc.fill_null(queries["floor_id"], _INT64_INFO.min).to_numpy()[
            :, None
        ]
        top_scores = np.repeat(thresholds, k, axis=1)
        top_ids = np.repeat(threshold_ids, k, axis=1)

        # Queries are also sorted by distance, so one scan order works for the whole batch.
        scan_order = np.argsort(
            np.abs(self.annuli.inner - np.median(distances)), kind="stable"
        )
        upper_bounds = np.maximum(
            self.annuli.best_possible(points, distances[:, None]), _INT64_INFO.min
        )
        for annulus in scan_order:
            active = np.flatnonzero(upper_bounds[:, annulus] >= top_scores[:, -1])
            if not len(active):
                continue
            rows = slice(self.starts[annulus], self.starts[annulus] + _ANNULUS_ROWS)
            ids = self.ids[rows]
            scores = _inner_products(points[active], self.points[rows])
            self.scored_pairs += scores.size
            if skip_own_id:
                scores[query_ids[active, None] == ids] = _INT64_INFO.min
            improves = _ranks_higher(
                scores, ids, top_scores[active, -1:], top_ids[active, -1:]
            ).any(axis=1)
            active = active[improves]
            scores = scores[improves]
            ids = np.hstack([top_ids[active], np.broadcast_to(ids, scores.shape)])
            scores = np.hstack([top_scores[active], scores])
            order = np.lexsort((ids, ~scores))[:, :k]
            top_scores[active] = np.take_along_axis(scores, order, axis=1)
            top_ids[active] = np.take_along_axis(ids, order, axis=1)

        hit_idx = np.nonzero(
            _ranks_higher(top_scores, top_ids, thresholds, threshold_ids)
        )
        return pa.record_batch(
            {
                "query_id": query_ids[hit_idx[0]],
                "vec_id": top_ids[hit_idx],
                "score": top_scores[hit_idx],
            }
        )


def _ranks_higher(scores, ids, other_scores, other_ids) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 if provably exact, else in arbitrary-precision integers."""
    a = left.astype(np.float64)
    b = right.astype(np.float64)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, -_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
