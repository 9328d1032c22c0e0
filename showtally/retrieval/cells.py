"""Approximate nearest neighbour search with an inverted file (IVF) index of clustered chunks.

Each query is scored only against the cells (clusters) likely to contain its top hits. The number
of probed cells adapts to the data: few when the chunks cluster well by topic, more otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showtally.operators.clustering import fit_k_means
from showtally.operators.neighbours import (
    EMBEDDING,
    vectors_to_matrix,
    is_valid_embedding,
    find_nearest_neighbours_by_group,
    concat_columns,
    iter_row_slices,
    to_normalized_matrix,
)
from showtally.operators.tasks import register_pickle_by_value
from showtally.retrieval.search import DIMENSIONS, DEFAULT_TOP_K
from showtally.settings import BROADCAST_VECTORS
from showtally.sources.folders import Folder
from showtally.sources.tables import scan_table
from showtally.workspace import materialize

register_pickle_by_value(__name__)

_ENTRIES_PER_FOLDER = 250_000
_ENTRY_SCHEMA = "chunk_id string, embedding array<float>, cell int, folder int"
_CELL_SCHEMA = "cell int, folder int, size bigint, centre array<double>"


class IvfIndex:
    """A persisted vector index that can be reused across query batches.

    Each build writes a new version, which becomes current only once it is fully written.
    """

    def __init__(
        self, spark: SparkSession, path: str, dimensions: int = DIMENSIONS
    ) -> None:
        self.spark = spark
        self.dimensions = dimensions
        self._folder = Folder(spark, path)

    def is_built(self) -> bool:
        return self._folder.note("index") is not None

    def build(
        self, chunks: DataFrame, cell_count: int | None = None, seed: int = 0
    ) -> IvfIndex:
        """Write all valid embeddings sorted by cell, along with each cell's size and centroid.

        The clustering is fitted on all vectors. ``cell_count`` defaults to the square root of the
        vector count, and is also the number of centroids broadcast at search time. Large cells get
        their own partition directory, so a search can prune those it does not probe.
        """
        valid_chunks = chunks.where(is_valid_embedding(self.dimensions)).select(
            "chunk_id", F.col(EMBEDDING).cast("array<float>")
        )
        vector_count = valid_chunks.count()
        cell_count = min(cell_count or math.isqrt(vector_count), vector_count)
        partition_count = max(1, min(cell_count, vector_count // _ENTRIES_PER_FOLDER))
        entries = (
            _assign_cells(valid_chunks, cell_count, seed)
            .withColumn("folder", F.col("cell") % partition_count)
            .hint("rebalance", "cell")
            .sortWithinPartitions("folder", "cell")
        )
        centroid = vector_to_array(Summarizer.mean(F.col("features")))
        with self._folder.new_version("index") as path:
            entries.write.partitionBy("folder").parquet(f"{path}/entries")
            by_cell = _with_features(self._entries(path)).groupBy("cell", "folder")
            cell_stats = by_cell.agg(
                F.count("*").alias("size"), centroid.alias("centre")
            )
            cell_stats.write.parquet(f"{path}/cells")
        return self

    def probes(self, queries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return one row per valid query and probed cell, with the cell's partition and size."""
        return self._probes(self._folder.current_version("index"), queries, k)

    def search(self, queries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the approximate top ``k`` chunks for each query, with exact scores.

        To mitigate skew, a cell with many entries or many queries is split into blocks that are
        spread over several tasks.
        """
        path = self._folder.current_version("index")
        block_size = BROADCAST_VECTORS.of(self.spark)
        probes = materialize(self._probes(path, queries, k))
        partitions = [
            row.folder for row in probes.select("folder").distinct().collect()
        ]
        entries = self._entries(path).where(F.col("folder").isin(partitions))
        # Small enough to broadcast: one row per cell.
        block_counts = F.broadcast(
            probes.groupBy("cell").agg(
                F.ceil(F.count("*") / block_size).alias("query_blocks"),
                F.ceil(F.max("size") / block_size).alias("entry_blocks"),
            )
        )
        hits = find_nearest_neighbours_by_group(
            probes.join(block_counts, "cell").select(
                "query_id", EMBEDDING, *block_counts.columns
            ),
            entries.join(block_counts, "cell").select(
                "chunk_id", EMBEDDING, *block_counts.columns
            ),
            ["cell"],
            k,
        )
        return hits.select("query_id", "hit_rank", "chunk_id", "score")

    def _entries(self, path: str) -> DataFrame:
        return scan_table(self.spark, f"{path}/entries", _ENTRY_SCHEMA)

    def _probes(self, path: str, queries: DataFrame, k: int) -> DataFrame:
        cells = scan_table(self.spark, f"{path}/cells", _CELL_SCHEMA)
        broadcast_cells = self.spark.sparkContext.broadcast(cells.toArrow())

        def select_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _select_probe_cells(
                    pa.table(batch), broadcast_cells.value, k
                )

        valid_queries = queries.where(is_valid_embedding(self.dimensions)).select(
            "query_id", EMBEDDING
        )
        fields = valid_queries.schema.fields + cells.drop("centre").schema.fields
        return valid_queries.mapInArrow(select_probes, StructType(fields).toNullable())


def _with_features(entries: DataFrame) -> DataFrame:
    vectors = entries.withColumn("vector", array_to_vector(EMBEDDING))
    return Normalizer(inputCol="vector", outputCol="features").transform(vectors)


def _assign_cells(entries: DataFrame, cell_count: int, seed: int) -> DataFrame:
    """Fit k-means and assign each entry to the cell with the nearest centroid."""
    if cell_count < 2:
        return entries.withColumn("cell", F.lit(0))
    options = {"initMode": "random", "maxIter": 5, "seed": seed}
    model = fit_k_means(_with_features(entries), cell_count, "cell", **options)
    return model.transform(_with_features(entries)).select(*entries.columns, "cell")


def _select_probe_cells(
    queries: pa.Table, cells: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Pair each query with the cells it should probe.

    Scores within a cell are distributed around the centroid's score. A query probes the nearest
    cells until they cover ``2 * k`` entries, and the lowest of their centroid scores becomes the
    threshold. It also probes every cell whose expected maximum score, estimated from the cell's
    standard deviation and size, reaches that threshold.
    """
    if not cells.num_rows:
        return
    centroids = vectors_to_matrix(cells["centre"])
    sizes = cells["size"].to_numpy()
    score_std = np.sqrt(
        np.maximum(1 - (centroids**2).sum(axis=1), 0) / centroids.shape[1]
    )
    score_margin = score_std * (np.sqrt(2 * np.log(sizes)) + 0.5)
    query_matrix = to_normalized_matrix(queries[EMBEDDING])
    for row_slice in iter_row_slices(len(query_matrix), len(centroids)):
        mean_scores = query_matrix[row_slice] @ centroids.T
        order = np.argsort(-mean_scores, axis=1, kind="stable")
        mean_scores = np.take_along_axis(mean_scores, order, axis=1)
        is_required = np.cumsum(sizes[order], axis=1) - sizes[order] < 2 * k
        threshold = np.where(is_required, mean_scores, np.inf).min(
            axis=1, keepdims=True
        )
        is_candidate = mean_scores + score_margin[order] >= threshold
        rows, ranks = np.nonzero(is_required | is_candidate)
        probed_cells = cells.drop_columns("centre").take(order[rows, ranks])
        yield from concat_columns(
            queries.take(rows + row_slice.start), probed_cells
        ).to_batches()
