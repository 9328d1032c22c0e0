"""Compute the exact top-k co-occurring items for each item without a self-join.

The co-occurrence matrix is A^T A, where A is the basket-item incidence matrix. It is computed as a
sum over shards of baskets and split into row bands that each fit in one task:

1. Each shard aggregates its small baskets and emits the nonzero partial counts for each band.
2. A large basket would produce too many cells, so it is emitted as an item list instead.
3. Each band sums its partial counts one batch at a time and keeps the top k cells of each row.

To limit skew, a popular item is spread across all shards and a large basket across all bands. Only
pairs that appear in the result are materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.joins import join_lookup
from showtally.operators.ranking import rank_position
from showtally.operators.tasks import register_pickle_by_value
from showtally.settings import SHARD_ROWS
from showtally.workspace import materialize

register_pickle_by_value(__name__)

LARGE_BASKET_THRESHOLD = 1000

_MAX_UPDATES_PER_BATCH = 2_000_000
_PARTIAL_COUNTS_SCHEMA = "band int, cells binary, counts binary, basket binary"
_PARTNER_SCHEMA = "number bigint, row_num int, partner_number bigint, shared bigint"


def top_cooccurring_items(
    df: DataFrame,
    basket: str,
    item: str,
    k: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return up to ``k`` co-occurring items per item, ranked by ``shared`` descending, then ``partner``.

    Duplicate input rows are ignored. ``shared`` counts the baskets containing both items, while
    ``baskets`` and ``partner_baskets`` are each item's own basket count. Similarity metrics can be
    derived from these counts.
    """
    spark = df.sparkSession
    basket_items = materialize(
        df.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
        .dropna()
        .distinct()
    )
    basket_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    ranked_df = rank_position(basket_counts, None, ["item"])
    items = materialize(
        ranked_df.select("item", "baskets", (F.col("row_num") - 1).alias("number"))
    )
    item_count, row_count = items.agg(F.count("*"), F.sum("baskets")).first()

    rows_per_task = SHARD_ROWS.of(spark)
    parallelism = spark.sparkContext.defaultParallelism
    width = max(item_count, 1)
    num_shards = max(parallelism, math.ceil((row_count or 0) / rows_per_task))
    # More shards emit more partial counts, so the band height shrinks, down to a single row.
    band_height = max(1, min(rows_per_task // width, math.ceil(width / num_shards)))
    num_bands = math.ceil(width / band_height)
    matrix = _CooccurrenceMatrix(width, band_height, large_basket_threshold, k)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from matrix.terms(batches)

    def aggregate_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield matrix.best_cells(batches)

    top_pairs = (
        join_lookup(basket_items, items.select("item", "number"), "item")
        .select("basket", "number")
        .repartition(num_shards, "basket")
        .mapInArrow(aggregate_shard, _PARTIAL_COUNTS_SCHEMA)
        .repartition(min(num_bands, 4 * num_shards), "band")
        .groupBy("band")
        .applyInArrow(aggregate_band, _PARTNER_SCHEMA)
    )
    partners = items.toDF("partner", "partner_baskets", "partner_number")
    return (
        top_pairs.join(items, "number")
        .join(partners, "partner_number")
        .select("item", "row_num", "partner", "shared", "baskets", "partner_baskets")
    )


@dataclass(frozen=True)
class _CooccurrenceMatrix:
    """A ``width`` x ``width`` co-occurrence matrix, split into bands of ``height`` rows."""

    width: int
    height: int
    large_basket: int
    k: int

    def terms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one shard's partial counts and large-basket item lists for each band."""
        if not (input_batches := list(batches)):
            return
        shard = pa.Table.from_batches(input_batches).combine_chunks()
        baskets = shard["basket"].chunk(0).dictionary_encode().indices.to_numpy()
        sort_order = np.argsort(baskets, kind="stable")
        baskets = baskets[sort_order]
        items = shard["number"].to_numpy()[sort_order].astype(np.int32)
        sizes = np.bincount(baskets)
        starts = np.cumsum(sizes) - sizes

        for basket_id in np.flatnonzero(sizes > self.large_basket):
            basket_items = items[
                starts[basket_id] : starts[basket_id] + sizes[basket_id]
            ]
            for band in np.unique(basket_items // self.height):
                yield _build_partial_counts_batch(band, basket=basket_items)

        small_basket_idx = np.flatnonzero(sizes[baskets] <= self.large_basket)
        small_basket_idx = small_basket_idx[
            np.argsort(items[small_basket_idx], kind="stable")
        ]
        bands, band_starts = np.unique(
            items[small_basket_idx] // self.height, return_index=True
        )
        for band, indices in zip(bands, np.split(small_basket_idx, band_starts[1:])):
            rows = items[indices] % self.height
            basket_ids = baskets[indices]
            counts = self._count(rows, starts[basket_ids], sizes[basket_ids], items)
            cells = np.flatnonzero(counts != 0)
            yield _build_partial_counts_batch(band, cells=cells, counts=counts[cells])

    def _count(
        self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Count ``items[start : start + size]`` into each given band row, batching to bound memory."""
        counts = np.zeros(self.height * self.width, np.int32)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // _MAX_UPDATES_PER_BATCH)) + 1
        )
        for row, start, size in zip(
            *(np.split(array, split_points) for array in (rows, starts, sizes))
        ):
            positions = np.repeat(start - np.cumsum(size) + size, size) + np.arange(
                size.sum()
            )
            np.add.at(
                counts,
                np.repeat(row * self.width, size) + items[positions],
                np.int32(1),
            )
        return counts

    def best_cells(self, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """Sum one band's partial counts and return the top ``k`` cells of each row."""
        counts = np.zeros((self.height, self.width), np.int64)
        for record in (record for batch in batches for record in batch.to_pylist()):
            offset = record["band"] * self.height
            cells, partial_counts, basket_items = (
                np.frombuffer(record[name], np.int32)
                for name in ("cells", "counts", "basket")
            )
            counts.ravel()[cells] += partial_counts
            if basket_items.size:
                band_items = basket_items[
                    (basket_items >= offset) & (basket_items < offset + self.height)
                ]
                counts[band_items - offset] += np.bincount(
                    basket_items, minlength=self.width
                )

        rows = np.arange(min(self.height, self.width - offset))
        counts[rows, offset + rows] = 0
        results = []
        for row_num in range(1, self.k + 1):
            # Items are indexed in sort order, so ``argmax`` breaks ties by the smallest item.
            partners = counts[: rows.size].argmax(axis=1)
            ranks = np.full(rows.size, row_num)
            results.append([offset + rows, ranks, partners, counts[rows, partners]])
            counts[rows, partners] = 0
        columns = np.concatenate(results, axis=1)
        item_idx, row_num, partner_idx, shared_counts = columns[:, columns[3] > 0]
        return pa.record_batch(
            [item_idx, row_num.astype(np.int32), partner_idx, shared_counts],
            names=["number", "row_num", "partner_number", "shared"],
        )


def _build_partial_counts_batch(
    band: int, cells=(), counts=(), basket=()
) -> pa.RecordBatch:
    arrays = {"cells": cells, "counts": counts, "basket": basket}
    serialized = {
        name: [np.asarray(array, np.int32).tobytes()] for name, array in arrays.items()
    }
    return pa.record_batch({"band": pa.array([band], pa.int32()), **serialized})
