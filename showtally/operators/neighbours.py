"""Nearest neighbour search, by default using cosine similarity on an ``embedding`` column.

Each task scores a block of queries against a block of entries and emits only the top k hits per
query, so the remaining pairs are never materialized as rows. Scores are rounded to six decimals,
and ties are broken by ascending entry key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showtally.operators.ranking import first_n_per_group
from showtally.operators.sizes import required_block_count
from showtally.operators.tasks import register_pickle_by_value
from showtally.settings import BROADCAST_VECTORS

register_pickle_by_value(__name__)

EMBEDDING = "embedding"

_MAX_SCORES_PER_BATCH = 1_000_000

# Each item is a slice of query rows and its score matrix against all entries.
ScoreBatches = Iterator[tuple[slice, np.ndarray]]


def is_valid_embedding(dimensions: int) -> Column:
    """Check that the embedding has exactly ``dimensions`` finite values and is not all zeros."""
    max_abs = F.greatest(F.array_max(EMBEDDING), -F.array_min(EMBEDDING))
    # Spark sorts nulls first, and NaN above infinity.
    has_no_nulls = F.get(F.sort_array(EMBEDDING), 0).isNotNull()
    return (
        (F.array_size(EMBEDDING) == dimensions)
        & (max_abs > 0)
        & (max_abs < math.inf)
        & has_no_nulls
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid embeddings to a matrix with L2-normalized rows."""
    matrix = vectors_to_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def concat_columns(left: pa.Table, right: pa.Table) -> pa.Table:
    """Concatenate two tables of equal length column-wise."""
    return pa.table(
        left.columns + right.columns, names=left.column_names + right.column_names
    )


def iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that bound the size of a score matrix with ``num_columns`` columns."""
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(num_columns, 1))
    return (
        slice(start, min(start + batch_size, num_rows))
        for start in range(0, num_rows, batch_size)
    )


def pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``k`` scores.

    Ties go to the lowest index. Mutates ``scores``: selected values are set to ``-inf``.
    """
    row_indices = np.arange(len(scores))
    top_indices = np.empty((len(scores), min(k, scores.shape[1])), np.int64)
    top_scores = np.empty(top_indices.shape)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = max_indices = scores.argmax(axis=1)
        top_scores[:, rank] = scores[row_indices, max_indices]
        scores[row_indices, max_indices] = -np.inf
    return top_indices, top_scores


def _cosine_scores(queries: pa.ChunkedArray, entries: pa.ChunkedArray) -> ScoreBatches:
    query_matrix = to_normalized_matrix(queries)
    entry_matrix = to_normalized_matrix(entries)
    return (
        (row_slice, query_matrix[row_slice] @ entry_matrix.T)
        for row_slice in iter_row_slices(len(query_matrix), len(entry_matrix))
    )


class Similarity(NamedTuple):
    """A similarity metric: the column to compare and a function scoring queries against entries."""

    column: str
    scores: Callable[[pa.ChunkedArray, pa.ChunkedArray], ScoreBatches]


COSINE = Similarity(EMBEDDING, _cosine_scores)


def find_nearest_neighbours(
    queries: DataFrame, entries: DataFrame, k: int, similarity: Similarity = COSINE
) -> DataFrame:
    """Return the exact ``k`` nearest entries for each query, with ``score`` and ``hit_rank``.

    The first column of each input is its key, and its other columns are passed through. If the
    queries are small enough, they are broadcast to avoid shuffling the entries. Otherwise both
    inputs are split into blocks, and each pair of blocks is scored as a separate group.
    """
    spark = queries.sparkSession
    if (query_blocks := required_block_count(queries, BROADCAST_VECTORS)) > 1:
        block_counts = {
            "query_blocks": F.lit(query_blocks),
            "entry_blocks": F.lit(required_block_count(entries, BROADCAST_VECTORS)),
        }
        queries = queries.withColumns(block_counts)
        entries = entries.withColumns(block_counts)
        return find_nearest_neighbours_by_group(queries, entries, [], k, similarity)

    broadcast_queries = spark.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_hits(
                broadcast_queries.value, pa.table(batch), k, similarity
            ).to_batches()

    hits = entries.mapInArrow(
        search_partition, _hit_schema(queries, entries, [similarity.column])
    )
    return _rank_hits(hits, queries, entries, k)


def find_nearest_neighbours_by_group(
    queries: DataFrame,
    entries: DataFrame,
    by: Sequence[str],
    k: int,
    similarity: Similarity = COSINE,
) -> DataFrame:
    """Like :func:`find_nearest_neighbours`, but only compare rows that match on the ``by`` columns.

    Both inputs must have ``query_blocks`` and ``entry_blocks`` columns with their group's block
    counts.
    """
    group_keys = [*by, "query_block", "entry_block"]
    queries = _replicate_across_blocks(queries, "query", "entry")
    entries = _replicate_across_blocks(entries, "entry", "query")

    def search_group(query_block: pa.Table, entry_block: pa.Table) -> pa.Table:
        return _top_k_hits(
            query_block.drop_columns(group_keys),
            entry_block.drop_columns(group_keys),
            k,
            similarity,
        )

    cogrouped = queries.groupBy(*group_keys).cogroup(entries.groupBy(*group_keys))
    hits = cogrouped.applyInArrow(
        search_group, _hit_schema(queries, entries, [*group_keys, similarity.column])
    )
    return _rank_hits(hits, queries, entries, k)


def _replicate_across_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each row to one block of ``side`` and replicate it for every block of ``other_side``."""
    block_id = F.pmod(F.xxhash64(df.columns[0]), F.col(f"{side}_blocks")).cast("int")
    other_block_ids = F.explode(
        F.sequence(F.lit(0), F.col(f"{other_side}_blocks").cast("int") - 1)
    )
    replicated = df.withColumn(f"{side}_block", block_id).withColumn(
        f"{other_side}_block", other_block_ids
    )
    return replicated.drop("query_blocks", "entry_blocks")


def _top_k_hits(
    queries: pa.Table, entries: pa.Table, k: int, similarity: Similarity
) -> pa.Table:
    feature_col = similarity.column
    hits_per_query = min(k, entries.num_rows)
    top_indices = np.empty((queries.num_rows, hits_per_query), np.int64)
    scaled_scores = np.empty(top_indices.shape)
    if top_indices.size:
        entries = entries.sort_by(entries.column_names[0])
        for row_slice, scores in similarity.scores(
            queries[feature_col], entries[feature_col]
        ):
            rounded = np.trunc(scores * 1e6 + np.copysign(0.5, scores))
            top_indices[row_slice], scaled_scores[row_slice] = pop_top_k(rounded, k)

    left = queries.drop_columns(feature_col).take(
        np.arange(queries.num_rows).repeat(hits_per_query)
    )
    right = entries.drop_columns(feature_col).take(top_indices.ravel())
    # Adding 0.0 normalizes -0.0 to 0.0.
    return concat_columns(left, right).append_column(
        "score", [scaled_scores.ravel() / 1e6 + 0.0]
    )


def _hit_schema(
    queries: DataFrame, entries: DataFrame, drop_cols: list[str]
) -> StructType:
    fields = (
        queries.drop(*drop_cols).schema.fields + entries.drop(*drop_cols).schema.fields
    )
    return StructType(fields).add("score", "double").toNullable()


def _rank_hits(
    hits: DataFrame, queries: DataFrame, entries: DataFrame, k: int
) -> DataFrame:
    top_hits = first_n_per_group(
        hits, [F.desc("score"), entries.columns[0]], k, by=queries.columns[:1]
    )
    return top_hits.withColumnRenamed("row_num", "hit_rank")
