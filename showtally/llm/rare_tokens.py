"""Candidate generation for similar subsequences by prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Tokens are ordered from rarest to most frequent. For two sets to be similar, both must have enough
tokens remaining from their first shared token onwards. The filter has no false negatives, and
documents that share only a frequent line never become a candidate pair.

At the boundary of a frequent passage that is already settled, only a source containing one of the
few rarer tokens can extend the match. Such a subsequence is paired with the documents that contain
one of those tokens anywhere, rather than with every document containing the passage. Probes and
postings both mark this case with a size of 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.llm.batches import RaggedArray, find_sorted_indices
from showtally.llm.tables import (
    find_cross_document_keys,
    filter_cross_document_rows_unskewed,
)
from showtally.operators.joins import join_lookup
from showtally.operators.skew import join_summary, likely_hot_keys, split_on_keys
from showtally.workspace import materialize

# Floating-point tolerance, so that rounding cannot prune a pair exactly at the threshold.
SLACK = 1e-9

_SUBSEQUENCES_AT_ONCE = 4096
_FREQUENT_ABOVE = 8
_HELD = ("token", "size", "left")
_ASKED = (*_HELD, "first", "last", "low", "high")


def rare_token_buckets(
    regions: DataFrame,
    coverage: DataFrame,
    vocabularies: DataFrame,
    width: int,
    similarity: float,
) -> tuple[DataFrame, DataFrame]:
    """Return probes and postings that share a ``bucket`` if their subsequences may be similar.

    ``regions`` must be materialized. Each numbered ``region`` has the ``tokens`` of a ``doc_id``
    and ``version``, starting at offset ``first``. ``coverage`` has the ``settled`` token ranges of
    those documents, and ``vocabularies`` the ``tokens`` of their full texts. A probe covers the
    subsequences ``first`` to ``last``, can settle at most the tokens ``low`` to ``high``, and has
    its bucket's posting count in ``holders``. A posting identifies a ``source`` document.
    """
    posting_fields, probe_fields = (
        ", ".join(f"{name}: long" for name in names) for names in (_HELD, _ASKED)
    )
    schema = f"doc_id long, version long, held array<struct<{posting_fields}>>, asked array<struct<{probe_fields}>>"
    settled_df = regions.join(coverage, ["doc_id", "version"]).select(
        "region", "settled"
    )
    frequencies_df, hot = _shared_token_frequencies(regions)
    enriched_df = regions.join(frequencies_df, "region", "left").join(
        settled_df, "region", "left"
    )
    prefixes_df = materialize(
        enriched_df.mapInArrow(
            partial(_compute_prefix_tokens, hot, width, similarity), schema
        )
    )
    probes_df = prefixes_df.select("doc_id", "version", F.inline("asked"))
    postings_df = prefixes_df.select(F.col("doc_id").alias("source"), F.inline("held"))
    postings_df = postings_df.unionByName(
        _boundary_token_postings(vocabularies, probes_df)
    )
    postings_df = postings_df.withColumn("bucket", F.xxhash64(*_HELD))

    buckets_df = postings_df.groupBy(*_HELD, "bucket").agg(
        F.min("source").alias("earliest"), F.count("*").alias("holders")
    )
    bucket_stats = F.struct("size", "left", "bucket", "earliest", "holders")
    buckets_df = buckets_df.groupBy("token").agg(
        F.collect_list(bucket_stats).alias("kinds")
    )
    buckets_df = buckets_df.join(
        probes_df.groupBy("token").agg(F.count("*").alias("rows")), "token"
    )

    def is_candidate(bucket: Column) -> Column:
        max_overlap = F.least("left", bucket["left"])
        meets_threshold = (
            max_overlap
            >= similarity * (F.col("size") + bucket["size"] - max_overlap) - SLACK
        )
        return meets_threshold & (bucket["earliest"] < F.col("doc_id"))

    candidates_df = join_summary(probes_df, buckets_df, "token", "doc_id")
    candidates_df = candidates_df.withColumn(
        "kind", F.explode(F.filter("kinds", is_candidate))
    )
    columns = [
        "doc_id",
        "version",
        "first",
        "last",
        "low",
        "high",
        "kind.bucket",
        "kind.holders",
    ]
    return candidates_df.select(*columns), postings_df.select("bucket", "source")


def _shared_token_frequencies(regions: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return exact counts of the tokens found in multiple documents, split into non-hot and hot.

    Each region's ``shared`` column lists the positions and counts of its non-hot tokens; a count is
    negated in the first document containing the token. Hot tokens can occupy most positions, but
    there is at most one per shuffle partition, so tasks look them up in a sorted matrix of
    (token, first document, count) instead.
    """
    positions_df = regions.select(
        "region", "doc_id", F.posexplode("tokens").alias("place", "token")
    )
    non_hot_df, hot_df = split_on_keys(
        positions_df, "token", likely_hot_keys(positions_df, "token")
    )
    hot_rows = sorted(
        find_cross_document_keys(hot_df, "token")
        .select("token", "source", "rows")
        .collect()
    )
    signed_count = F.when(F.col("source") < F.col("doc_id"), F.col("rows")).otherwise(
        -F.col("rows")
    )
    shared_df = filter_cross_document_rows_unskewed(non_hot_df, "token").select(
        "region", "place", signed_count.alias("count")
    )
    position_counts = F.collect_list(F.struct("place", "count")).alias("shared")
    shared_df = shared_df.repartition("region").groupBy("region").agg(position_counts)
    return shared_df, np.array(hot_rows, np.int64).reshape(-1, 3)


def _boundary_token_postings(
    vocabularies: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return all postings for the tokens probed at the boundary of a settled passage."""
    doc_tokens_df = vocabularies.selectExpr(
        "doc_id AS source", "explode(tokens) AS token"
    )
    postings_df = join_lookup(
        doc_tokens_df, questions.where("size = 0").select("token").distinct(), "token"
    )
    return materialize(
        postings_df.selectExpr("source", "token", "0L AS size", "0L AS `left`")
    )


def _compute_prefix_tokens(
    hot: np.ndarray, width: int, similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        regions = _RegionBatch(batch, hot, width, similarity)
        keys = batch.select(["doc_id", "version"])
        yield keys.append_column("held", regions.held()).append_column(
            "asked", regions.asked()
        )


class _RegionBatch:
    """A batch of concatenated regions, with each region's tokens ranked rarest first.

    A *kind* is a composite key that packs a token's rank, a subsequence's size and the number of
    tokens remaining in that subsequence into one integer.
    """

    def __init__(
        self, batch: pa.RecordBatch, hot: np.ndarray, width: int, similarity: float
    ) -> None:
        tokens = _lists_to_matrices(batch["tokens"])
        shared = _lists_to_matrices(batch["shared"])
        self.width, self.similarity = width, similarity
        self.tokens = tokens.values[:, 0]
        self.owners = tokens.owners()
        self.offsets = tokens.offsets
        self.shifts = batch["first"].to_numpy() - tokens.offsets[:-1]
        self.counts = self._hot_counts(hot, batch["doc_id"].to_numpy())
        self.counts[self.offsets[shared.owners()] + shared.values[:, 0]] = (
            shared.values[:, 1]
        )
        self.counted = first_occurrence_window_starts(self.tokens, width)
        self.sizes = count_distinct_per_window(self.counted, self.counted >= 0, width)
        self.reached = self._reached(_lists_to_matrices(batch["settled"]))

        order = np.lexsort([self.tokens, np.abs(self.counts), self.owners])
        is_new_token = RaggedArray(self.tokens[order], self.offsets).changes()
        self.places = order[is_new_token]
        self.ranks = np.empty(len(order), np.int32)
        self.ranks[order] = np.cumsum(is_new_token) - 1
        self.kind_shape = len(self.places), width + 1, width + 1

    def held(self) -> pa.Array:
        """Return the prefix-token postings for each region."""
        chunks = [np.empty(0, np.int64)]
        for starts, ranks, remaining in self._prefix_rows(self.counts != 0):
            kinds = np.ravel_multi_index(
                (ranks, self.sizes[starts], remaining), self.kind_shape
            )
            chunks.append(self._leaving_most(kinds))
        return self._lists(_HELD, self._leaving_most(np.concatenate(chunks)))

    def asked(self) -> pa.Array:
        """Return each region's probes, for unsettled tokens that occur in earlier documents."""
        in_earlier_doc = self.counts > 0
        positions = np.arange(len(self.tokens))
        low = np.minimum.accumulate(
            np.where(in_earlier_doc, positions, len(positions) - 1)[::-1]
        )[::-1]
        high = np.maximum.accumulate(np.where(in_earlier_doc, positions, -1))[
            self.width - 1 :
        ]
        is_unsettled = high > self.reached[low[: len(high)]]
        earlier_ranks = np.where(in_earlier_doc, self.ranks, -1)
        chunks = [np.empty((3, 0), np.int64)]
        for starts, ranks, remaining in self._prefix_rows(in_earlier_doc, is_unsettled):
            settled_counts = self._settled_left(earlier_ranks, starts, ranks, remaining)
            fields = np.where(settled_counts > 0, 0, [self.sizes[starts], remaining])
            kinds = np.ravel_multi_index((ranks, *fields), self.kind_shape)
            chunks.append(
                _merge_adjacent_runs(
                    np.stack([kinds, starts, starts])[:, remaining > settled_counts]
                )
            )
        kinds, first_starts, last_starts = _merge_adjacent_runs(
            np.concatenate(chunks, axis=1)
        )
        return self._lists(
            _ASKED,
            kinds,
            first_starts,
            last_starts,
            low[first_starts],
            high[last_starts],
        )

    def _hot_counts(self, hot: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return each position's hot-token count (negated in its first document), or 0."""
        hot_indices = find_sorted_indices(hot[:, 0], self.tokens)
        counts = np.zeros(len(self.tokens), np.int64)
        positions = np.flatnonzero(hot_indices >= 0)
        _, first_doc_ids, frequencies = hot[hot_indices[positions]].T
        counts[positions] = np.where(
            first_doc_ids < doc_ids[self.owners[positions]], frequencies, -frequencies
        )
        return counts

    def _reached(self, settled_ranges: RaggedArray) -> np.ndarray:
        """Return the end of the last settled range starting at or before each position, or -1."""
        region_indices = settled_ranges.owners()
        ends = np.full(len(self.tokens), -1)
        range_starts = np.maximum(
            settled_ranges.values[:, 0] - self.shifts[region_indices],
            self.offsets[region_indices],
        )
        range_ends = np.minimum(
            settled_ranges.values[:, 1] - self.shifts[region_indices],
            self.offsets[region_indices + 1] - 1,
        )
        ends[range_starts[range_starts <= range_ends]] = range_ends[
            range_starts <= range_ends
        ]
        return np.maximum.accumulate(ends)

    def _prefix_rows(
        self, token_mask: np.ndarray, window_mask: np.ndarray | bool = True
    ) -> Iterator:
        """Yield chunks of (start, rank, remaining eligible tokens) for every prefix token."""
        width = self.width
        min_overlap = self.similarity * self.sizes - SLACK
        distinct_counts = count_distinct_per_window(self.counted, token_mask, width)
        in_one_region = self.owners[: len(distinct_counts)] == self.owners[width - 1 :]
        candidate_starts = np.flatnonzero(
            window_mask & in_one_region & (distinct_counts >= min_overlap)
        )
        ranks = np.where(token_mask, self.ranks, len(self.places))
        for offset in range(0, len(candidate_starts), _SUBSEQUENCES_AT_ONCE):
            starts = candidate_starts[offset : offset + _SUBSEQUENCES_AT_ONCE]
            sorted_ranks = np.sort(sliding_window_view(ranks, width)[starts], axis=1)
            sorted_ranks[:, 1:][sorted_ranks[:, 1:] == sorted_ranks[:, :-1]] = len(
                self.places
            )
            sorted_ranks.sort(axis=1)
            remaining = distinct_counts[starts, None] - np.arange(
                int((distinct_counts[starts] - min_overlap[starts]).max()) + 1
            )
            row, column = np.nonzero(remaining >= min_overlap[starts, None])
            yield starts[row], sorted_ranks[row, column], remaining[row, column]

    def _settled_left(
        self,
        earlier_ranks: np.ndarray,
        starts: np.ndarray,
        ranks: np.ndarray,
        left: np.ndarray,
    ) -> np.ndarray:
        """Count, per row, the subsequence's most frequent tokens that lie in one settled passage.

        The count is 0 unless the passage is frequent and is by itself enough for every document
        containing it to pass the filter.
        """
        meets_threshold = (
            left >= self.similarity * (2 * self.sizes[starts] - left) - SLACK
        )
        rows = np.flatnonzero(
            meets_threshold & (self.counts[self.places[ranks]] > _FREQUENT_ABOVE)
        )
        suffix_mask = (
            sliding_window_view(earlier_ranks, self.width)[starts[rows]]
            >= ranks[rows, None]
        )
        low = starts[rows] + suffix_mask.argmax(axis=1)
        high = starts[rows] + self.width - 1 - suffix_mask[:, ::-1].argmax(axis=1)
        rows = rows[high <= self.reached[low]]
        first_rows = np.searchsorted(starts, starts)
        max_settled = np.zeros_like(left)
        np.maximum.at(max_settled, first_rows[rows], left[rows])
        return max_settled[first_rows]

    def _leaving_most(self, kinds: np.ndarray) -> np.ndarray:
        """Deduplicate kinds by token and size, keeping the one with the most remaining tokens."""
        kinds = np.sort(kinds)
        return kinds[np.diff(kinds // (self.width + 1), append=-1) != 0]

    def _lists(
        self, names: tuple[str, ...], kinds: np.ndarray, *positions: np.ndarray
    ) -> pa.Array:
        """Unpack sorted kinds into a struct list per region, with document-relative positions."""
        ranks, sizes, remaining = np.unravel_index(kinds, self.kind_shape)
        tokens = self.tokens[self.places[ranks]]
        region_indices = self.owners[self.places[ranks]]
        fields = [
            tokens,
            sizes,
            remaining,
            *(position + self.shifts[region_indices] for position in positions),
        ]
        lengths = np.bincount(region_indices, minlength=len(self.shifts))
        return RaggedArray.from_lengths(
            pa.StructArray.from_arrays(fields, names), lengths
        ).to_lists()


def _merge_adjacent_runs(runs: np.ndarray) -> np.ndarray:
    """Sort (kind, first start, last start) columns and merge adjacent runs of the same kind."""
    kinds, first_starts, last_starts = runs[:, np.lexsort(runs[1::-1])]
    is_run_start = np.ones(len(kinds), bool)
    is_run_start[1:] = (kinds[1:] != kinds[:-1]) | (
        first_starts[1:] != last_starts[:-1] + 1
    )
    return np.stack(
        [
            kinds[is_run_start],
            first_starts[is_run_start],
            last_starts[np.roll(is_run_start, -1)],
        ]
    )


def first_occurrence_window_starts(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return, per position, the earliest window in which it is its token's first occurrence."""
    starts = np.maximum(np.arange(len(tokens)) - width + 1, 0)
    order = np.argsort(tokens, kind="stable")
    repeat_indices = np.flatnonzero(tokens[order[1:]] == tokens[order[:-1]])
    starts[order[repeat_indices + 1]] = np.maximum(
        starts[order[repeat_indices + 1]], order[repeat_indices] + 1
    )
    return starts


def count_distinct_per_window(
    starts: np.ndarray, mask: np.ndarray, width: int
) -> np.ndarray:
    """Count each window's distinct tokens in ``mask``, given ``first_occurrence_window_starts``."""
    deltas = np.bincount(starts[mask], minlength=len(starts))
    deltas[1:] -= mask[:-1]
    return np.cumsum(deltas)[: max(len(starts) - width + 1, 0)]


def _lists_to_matrices(lists: pa.Array) -> RaggedArray:
    """Convert each list of numbers or structs to a matrix with one row per element."""
    values = lists.flatten()
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return RaggedArray.from_lengths(np.column_stack(fields), lengths)
