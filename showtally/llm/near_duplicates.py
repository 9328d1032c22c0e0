"""Near-duplicate detection using HyperMinHash LSH, verified against the full shingle sets.

1. Documents with identical shingle sets are deduplicated, so exact duplicates cost one row each.
2. Sets that share an LSH bucket (a band of registers) with another set are candidates. They are
   partitioned into blocks of bounded size, keeping each small group within a single block.
3. A tile is one or two blocks processed in a task. Within a tile, pairs that share a bucket and are
   not yet connected are filtered by estimated similarity and then verified exactly. The task
   outputs only a spanning forest.
4. The blocks of a large bucket are first compared in a chain, which connects a large group of near
   duplicates in linear time. Documents still outside the bucket's dominant component are then
   compared with the whole bucket, so bucket sizes are not capped and no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.llm.batches import RaggedArray, matrix_to_ragged, split_batches
from showtally.llm.components import connected_components
from showtally.llm.hyperminhash import (
    NUM_BUCKETS,
    band_keys,
    choose_band_width,
    estimate_jaccard,
    compute_registers,
    leading_zero_probabilities,
)
from showtally.llm.tables import (
    prepare_for_python_tasks,
    select_texts_with_id,
    join_texts,
)
from showtally.llm.words import shingle_sets, split_words
from showtally.operators.joins import broadcast_if_small
from showtally.operators.skew import join_summary
from showtally.parameters import require_positive
from showtally.settings import SHUFFLE_PARTITIONS
from showtally.workspace import materialize

# A pair is pruned only if its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5

# Each document uses one block slot, plus one more for every this many shingles.
_SHINGLES_PER_BLOCK_SLOT = 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                f"{self} needs a threshold in (0, 1] and at least one word"
            )

    def reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check the threshold using integer arithmetic, so that a pair exactly at it matches."""
        ratio = Fraction(round(self.threshold * 10**6), 10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 1024,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Word
    comparison is case-insensitive for A-Z. A text shorter than one shingle forms a single shingle;
    a null or blank text has none and matches nothing. Rows with a null id are excluded. The
    ``n_rows`` rows that share an id are treated as one document, with the matches of all its texts
    and the shingle count of the largest. Extra columns are ignored, and empty input returns an
    empty result.

    There are no false positives. The false negative rate is below 1 in 100,000 for a pair exactly
    at the threshold, and far lower for more similar pairs. ``block_size`` affects the execution
    plan but not the result.
    """
    sketches = materialize(
        prepare_for_python_tasks(select_texts_with_id(docs)).mapInArrow(
            partial(_summarize_batches, similarity),
            "doc_id long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    exact_duplicates = materialize(_find_exact_duplicates(sketches))
    unique_sketches = sketches.join(
        broadcast_if_small(exact_duplicates.select("doc_id", "digest")),
        ["doc_id", "digest"],
        "left_anti",
    )
    find_edges = partial(_compare_tiles, docs, similarity)

    candidates = materialize(
        _assign_blocks_by_neighbourhood(_find_candidates(unique_sketches), block_size)
    )
    edges = find_edges(
        candidates.withColumn("component", F.col("doc_id")),
        _build_chained_tiles(candidates),
    )
    components = connected_components(
        edges.union(exact_duplicates.select("doc_id", "original"))
    )

    unresolved = materialize(
        _find_unresolved_candidates(_with_component(candidates, components))
    )
    if not unresolved.isEmpty():
        unresolved = materialize(_assign_blocks_by_component(unresolved, block_size))
        edges = find_edges(unresolved, _build_remaining_tiles(unresolved))
        components = connected_components(edges.union(components))

    doc_stats = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    )
    return _with_component(doc_stats, components).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("component") == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row with all columns for each group's kept document, even if its id is repeated.

    Rows with a null id belong to no group and are retained.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    affected_ids = materialize(
        groups.where("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    kept_docs = docs.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = affected_ids.where("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        representative_row = F.max_by(
            F.struct("*"), F.coalesce("text", F.lit(""))
        ).alias("row")
        deduplicated = (
            docs.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(representative_row)
        )
        kept_docs = kept_docs.unionByName(deduplicated.select("row.*"))
    return kept_docs.select(*docs.columns)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as an ``original`` that has a smaller id."""
    digests = sketches.where("n_shingles > 0").select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("original"), _rows())
    return join_summary(digests, groups.where("rows > 1"), "digest", "doc_id").where(
        "doc_id != original"
    )


def _find_candidates(unique_sketches: DataFrame) -> DataFrame:
    """Return documents with shared LSH ``buckets``; ``home`` is the smallest id in any of them."""
    members = unique_sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(F.min("doc_id").alias("home"), _rows())
    collisions = join_summary(
        members, bucket_stats.where("rows > 1"), "bucket", "doc_id"
    )
    return materialize(
        collisions.groupBy("doc_id").agg(
            (1 + F.floor(F.max("n_shingles") / _SHINGLES_PER_BLOCK_SLOT)).alias(
                "places"
            ),
            F.min("home").alias("home"),
            F.collect_set("bucket").alias("buckets"),
        )
    )


def _rows() -> Column:
    return F.count("*").alias("rows")


def _assign_blocks_by_neighbourhood(
    candidates: DataFrame, block_size: int
) -> DataFrame:
    """Assign blocks per ``region``, which is the ``home`` of a candidate's ``home`` document."""
    home_stats = candidates.groupBy("home").agg(_rows(), F.sum("places").alias("load"))
    regions = candidates.select(
        F.col("doc_id").alias("home"), F.col("home").alias("region")
    )
    return _assign_blocks(
        candidates, home_stats.join(regions, "home"), "home", ["region"], block_size
    )


def _assign_blocks_by_component(unresolved: DataFrame, block_size: int) -> DataFrame:
    """Assign dedicated blocks to large components (``bulk``); small ones share their region's."""
    is_large = F.count("*") > max(block_size // 16, 1)
    component_stats = unresolved.groupBy("component").agg(
        _rows(),
        F.sum("places").alias("load"),
        F.min("region").alias("region"),
        F.when(is_large, F.col("component")).alias("bulk"),
    )
    return _assign_blocks(
        unresolved.drop("region"),
        component_stats,
        "component",
        ["region", "bulk"],
        block_size,
    )


def _assign_blocks(
    members: DataFrame,
    group_stats: DataFrame,
    join_key: str,
    partition_cols: list[str],
    block_size: int,
) -> DataFrame:
    """Hash each member to a ``block``, with enough blocks per partition for its total load."""
    partition_load = F.sum("load").over(Window.partitionBy(*partition_cols))
    num_blocks = F.ceil(partition_load / require_positive(block_size, "block_size"))
    joined = join_summary(
        members,
        group_stats.withColumn("blocks", num_blocks).drop("load"),
        join_key,
        "doc_id",
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("share")
    return joined.withColumn(
        "block", F.xxhash64(F.to_json(F.struct(*partition_cols, salt)))
    ).drop("blocks")


def _build_chained_tiles(candidates: DataFrame) -> DataFrame:
    """Pair each block with itself and with the previous block in each of its buckets."""
    bucket_blocks = candidates.select(
        "block", F.explode("buckets").alias("bucket")
    ).distinct()
    previous_block = F.lag("block").over(Window.partitionBy("bucket").orderBy("block"))
    partners = bucket_blocks.withColumn(
        "partners", F.array_compact(F.array("block", previous_block))
    )
    return partners.select("bucket", "block", F.explode("partners").alias("partner"))


def _find_unresolved_candidates(candidates: DataFrame) -> DataFrame:
    """Return members of buckets that have multiple components and block pairs not yet compared."""
    members = candidates.withColumn("bucket", F.explode("buckets")).drop(
        "buckets", "home"
    )
    bucket_stats = members.groupBy("bucket").agg(
        _rows(),
        (
            (F.min("component") < F.max("component")) & (F.count_distinct("block") > 2)
        ).alias("open"),
    )
    unresolved = join_summary(
        members, bucket_stats.where("open").drop("open"), "bucket", "doc_id"
    )
    return unresolved.groupBy("doc_id", "places", "region", "component").agg(
        F.collect_list("bucket").alias("buckets")
    )


def _build_remaining_tiles(unresolved: DataFrame) -> DataFrame:
    """Pair each block outside a bucket's largest ``bulk`` component with all the bucket's blocks."""
    bucket_blocks = unresolved.select(
        "block", "bulk", F.explode("buckets").alias("bucket")
    ).distinct()
    bucket_blocks = bucket_blocks.withColumn(
        "size", F.count("bulk").over(Window.partitionBy("bucket", "bulk"))
    )
    largest_component = F.max_by("bulk", F.struct("size", "bulk")).over(
        Window.partitionBy("bucket")
    )
    remaining_blocks = bucket_blocks.withColumn("largest", largest_component).where(
        "(bulk = largest) IS NOT TRUE"
    )
    partners = bucket_blocks.select("bucket", F.col("block").alias("partner"))
    return remaining_blocks.join(partners, "bucket").select(
        "bucket", "block", "partner"
    )


def _compare_tiles(
    docs: DataFrame, similarity: SimilarityConfig, members: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return edges between the components of ``members`` by comparing blocks that share a bucket.

    For a pair of different blocks, only documents in one of the shared buckets are shuffled.
    """
    tile_key = F.sort_array(F.array("block", "partner")).alias("tile")
    shared_buckets = F.collect_set(
        F.when(F.col("block") != F.col("partner"), F.col("bucket"))
    )
    tiles = tiles.groupBy(tile_key).agg(shared_buckets.alias("between"))
    tile_blocks = tiles.withColumn("block", F.explode(F.array_distinct("tile")))
    texts = join_texts(members.select("doc_id", "component", "block"), docs).distinct()
    sketches = texts.mapInArrow(
        partial(_sketch_block_members, similarity),
        "component long, block long, shingles binary, registers binary, buckets array<long>",
    )
    needs_comparison = (F.size("between") == 0) | F.arrays_overlap("buckets", "between")
    tile_members = (
        sketches.join(tile_blocks, "block").where(needs_comparison).drop("between")
    )
    # This stage is compute-heavy for its data size, so fix the partition count to avoid coalescing.
    tile_members = tile_members.repartition(
        SHUFFLE_PARTITIONS.of(docs.sparkSession), "tile"
    )
    return tile_members.groupBy("tile").applyInArrow(
        lambda rows: _link_tile(similarity, rows), "component long, linked long"
    )


def _compute_sketches(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    shingles = shingle_sets(
        split_words(texts, fold_case=True).hashes, similarity.shingle_words
    )
    registers = compute_registers(shingles)
    return (
        shingles,
        registers,
        band_keys(registers, choose_band_width(similarity.threshold)),
    )


def _summarize_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in split_batches(batches):
        shingles, _, lsh_keys = _compute_sketches(similarity, batch["text"])
        # If one extra shingle takes a set below the threshold, it can only match exact duplicates.
        can_have_near_duplicates = similarity.reached(
            shingles.lengths, shingles.lengths + 1
        )
        buckets = matrix_to_ragged(lsh_keys).where(
            np.repeat(can_have_near_duplicates, lsh_keys.shape[1])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingles.lengths,
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingles.rows()), pa.binary()
                ),
                "buckets": buckets.to_lists(),
            }
        )


def _sketch_block_members(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in split_batches(batches):
        shingles, registers, lsh_keys = _compute_sketches(similarity, batch["text"])
        yield pa.record_batch(
            {
                "component": batch["component"],
                "block": batch["block"],
                "shingles": shingles.to_binary(),
                "registers": matrix_to_ragged(registers).to_binary(),
                "buckets": matrix_to_ragged(lsh_keys).to_lists(),
            }
        )


def _link_tile(similarity: SimilarityConfig, rows: pa.Table) -> pa.Table:
    """Merge matching components in a tile and return one edge per component merged into another."""
    tile = _Tile(similarity, rows)
    blocks = rows["block"].to_numpy()
    first_block = np.flatnonzero(blocks == blocks[0])
    second_block = np.flatnonzero(blocks != blocks[0])
    if len(second_block):
        smaller_block, larger_block = sorted((first_block, second_block), key=len)
        for query in smaller_block:
            tile.link(query, larger_block)
    else:
        for query in first_block[:-1]:
            tile.link(query, first_block[query + 1 :])
    old_ids, first_indices = np.unique(rows["component"].to_numpy(), return_index=True)
    new_ids = tile.components[first_indices]
    return pa.table(
        {
            "component": old_ids[old_ids != new_ids],
            "linked": new_ids[old_ids != new_ids],
        }
    )


class _Tile:
    """The documents of one or two blocks and their current component assignments."""

    def __init__(self, similarity: SimilarityConfig, rows: pa.Table) -> None:
        self.similarity = similarity
        self.components = rows["component"].to_numpy().copy()
        self.registers = RaggedArray.from_bytes(
            rows["registers"], np.uint16
        ).values.reshape(-1, NUM_BUCKETS)
        self.buckets = (
            pc.list_flatten(rows["buckets"]).to_numpy().reshape(len(rows), -1)
        )
        shingles = RaggedArray.from_bytes(rows["shingles"], np.uint64)
        self.sizes = shingles.lengths
        self.odds = leading_zero_probabilities(shingles.lengths)
        vocabulary, shingle_ids = np.unique(shingles.values, return_inverse=True)
        self.sets = RaggedArray(shingle_ids, shingles.offsets)
        self.marks = np.zeros(len(vocabulary), bool)

    def link(self, query: int, candidates: np.ndarray) -> None:
        """Merge the component of ``query`` with those of its near duplicates in ``candidates``."""
        candidates = self._apart(query, candidates)
        candidates = candidates[
            (self.buckets[candidates] == self.buckets[query]).any(axis=1)
        ]
        if not len(candidates):
            return
        threshold = self.similarity.threshold
        estimates, buckets_used = estimate_jaccard(
            self.registers, self.odds, query, candidates
        )
        standard_errors = np.sqrt(threshold * (1 - threshold) / buckets_used)
        upper_bounds = estimates + _STANDARD_ERRORS * standard_errors
        ranked_indices = np.argsort(-upper_bounds)[
            : np.count_nonzero(upper_bounds >= threshold)
        ]
        candidates = candidates[ranked_indices]
        # One match is enough to merge a component, so verify its top-ranked candidate first.
        top_per_component = np.unique(self.components[candidates], return_index=True)[1]
        self._confirm(query, candidates[top_per_component])
        self._confirm(
            query, self._apart(query, np.delete(candidates, top_per_component))
        )

    def _apart(self, query: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[self.components[candidates] != self.components[query]]

    def _confirm(self, query: int, candidates: np.ndarray) -> None:
        if not len(candidates):
            return
        query_set = self.sets.row(query)
        candidate_sets = self.sets.take(candidates)
        self.marks[query_set] = True
        overlap = candidate_sets.lengths - candidate_sets.count(
            ~self.marks[candidate_sets.values]
        )
        self.marks[query_set] = False
        is_match = self.similarity.reached(
            overlap, self.sizes[query] + self.sizes[candidates] - overlap
        )
        if is_match.any():
            merged_ids = self.components[np.append(candidates[is_match], query)]
            self.components[np.isin(self.components, merged_ids)] = merged_ids.min()
