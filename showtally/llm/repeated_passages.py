"""Remove passages that are exact or near duplicates of text in an earlier document.

A document's tokens are its word shingles. A subsequence of ``min_words`` words is a duplicate if a
document with a smaller id contains one with nearly the same set of tokens.

1. Compact windows group the subsequences of a document by their MinHash under a few hash functions.
2. A window whose signature occurs in an earlier document is paired with the first such document,
   its source. A passage in a million documents thus yields a million candidates, not all pairs.
3. An interval join finds where candidates with the same source overlap under enough hash functions.
4. Those subsequences are aligned with the source and verified by their exact Jaccard similarity.
5. The first document with a signature may contain only part of a passage, or a variant of it.
   Unverified candidates are therefore compared with the other earlier documents that pass a
   rare-token filter, in increasingly large rounds, until they are verified or no source remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.llm.batches import (
    RaggedArray,
    find_sorted_indices,
    split_batches,
    gather_slices,
)
from showtally.llm.compact_windows import compact_windows
from showtally.llm.rare_tokens import (
    SLACK,
    first_occurrence_window_starts,
    rare_token_buckets,
    count_distinct_per_window,
)
from showtally.llm.tables import (
    prepare_for_python_tasks,
    select_texts_with_id,
    filter_cross_document_rows,
    prefilter_by_doc_ids,
    join_texts,
)
from showtally.llm.words import shingles, split_words, word_bounds
from showtally.operators.joins import broadcast_if_small
from showtally.operators.skew import (
    SALT_COLUMN,
    join_summary,
    salt_frequent_keys,
    salt_combined_rows,
)
from showtally.settings import SHUFFLE_PARTITIONS
from showtally.workspace import (
    materialize,
    release_driver_resources,
    unique_run_folder,
    eager_shuffle_cleanup,
    temporary_table,
)

_SUBSEQUENCES_AT_ONCE = 4096
_CELLS_AT_ONCE = 2**20
_SPANS = "array<struct<start: int, end: int>>"
_KEYS = ["doc_id", "version"]

# A frequent passage matches one of its first few candidate sources, so the rest can be skipped.
_FIRST_HOLDERS = 8
_HOLDER_GROWTH = 32


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for a duplicate passage, including how many hash functions must agree.

    With the defaults, one word in fifty may differ.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    min_votes: int = 2

    def __post_init__(self) -> None:
        in_bounds = (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_votes <= self.hashes
        )
        if not in_bounds or not 0 < self.similarity <= 1:
            raise ValueError(f"{self} is not a possible rule")

    @property
    def tokens(self) -> int:
        return self.min_words - self.shingle_words + 1


def find_repeated_spans(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, ``version`` (a text hash) and ``spans`` for documents with duplicates.

    The spans are sorted ranges of word indices, with an inclusive start and an exclusive end.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        shared_windows = _find_shared_windows(docs, rule)
        candidates = shared_windows.where("source < doc_id").repartition("doc_id")
        matches = _merged(
            _verify(
                docs,
                find_overlap_ranges(candidates, ["doc_id", "source"], rule.min_votes),
                rule,
            )
        )
        release_driver_resources(docs.sparkSession)
        matches = _add_matches_from_other_sources(docs, shared_windows, matches, rule)
    long_spans = F.filter(
        "spans", lambda span: span["end"] - span["start"] >= rule.min_words
    )
    return matches.withColumn("spans", long_spans).where(F.size("spans") > 0)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return every row of ``docs`` with duplicate passages removed from its ``text``.

    ``removed_spans`` holds the removed word ranges in the original text and ``removed_words`` their
    total length. Existing columns with these names are replaced and all others are preserved.

    The document with the smallest id keeps a passage, and repeats within one document are not
    removed. Whitespace after a passage is removed with it, and a fully duplicated text becomes
    empty. Null texts, short texts and rows with a null id are returned unchanged. Rows that share
    an id are not deduplicated against each other: identical ones lose the same spans, and differing
    ones lose only spans verified against their own text. Empty input gives an empty result.
    """
    spans = broadcast_if_small(materialize(find_repeated_spans(docs, rule)))
    join_keys = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias(
        "version"
    )
    joined = docs.select(F.struct("*").alias("row"), *join_keys).join(
        spans, ["doc_id", "version"], "left"
    )
    # Send only texts that have spans to remove to the Python UDF.
    affected_text = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    removed_spans = F.coalesce("spans", F.array().cast(_SPANS))
    removed_words = F.aggregate(
        removed_spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    updated_columns = {
        "text": F.coalesce(
            F.arrow_udf(_remove_spans_from_texts, "string")(
                affected_text, removed_spans
            ),
            "row.text",
        ),
        "removed_words": removed_words.cast("long"),
        "removed_spans": removed_spans,
    }
    input_columns = {
        name.lower(): F.col("row")[name].alias(name) for name in docs.columns
    }
    columns = input_columns | {
        name: column.alias(name) for name, column in updated_columns.items()
    }
    return joined.select(*columns.values())


def _windows(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Compute compact windows as per-document arrays, which are far smaller than a row each."""

    def compute_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = shingles(split_words(batch["text"]).hashes, rule.shingle_words)
            windows = compact_windows(tokens, rule.tokens, rule.hashes)
            offsets = np.searchsorted(windows.row, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "signature": RaggedArray(windows.signature, offsets).to_lists(),
                    "first": RaggedArray(
                        windows.first.astype(np.int32), offsets
                    ).to_lists(),
                    "last": RaggedArray(
                        windows.last.astype(np.int32), offsets
                    ).to_lists(),
                }
            )

    schema = "doc_id long, signature array<long>, first array<int>, last array<int>"
    return prepare_for_python_tasks(select_texts_with_id(docs)).mapInArrow(
        compute_windows, schema
    )


def _find_shared_windows(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return windows whose signature occurs in multiple documents; ``source`` is the earliest."""
    with temporary_table(_windows(docs, rule)) as window_arrays:
        windows = window_arrays.select(
            "doc_id", F.inline(F.arrays_zip("signature", "first", "last"))
        )
        return materialize(
            filter_cross_document_rows(windows, "signature").drop("rows")
        )


def _merged(verified: DataFrame) -> DataFrame:
    """Materialize one row per text, with ``spans`` sorted and merged if overlapping or adjacent."""
    spans = verified.select(*_KEYS, F.inline("spans"))
    merged = find_overlap_ranges(
        spans.selectExpr(*_KEYS, "start AS first", "end - 1 AS last"), _KEYS, 1
    )
    span = F.struct(F.col("first").alias("start"), (F.col("last") + 1).alias("end"))
    sorted_spans = F.sort_array(F.collect_list(span)).alias("spans")
    return materialize(merged.groupBy(*_KEYS).agg(sorted_spans))


def _add_matches_from_other_sources(
    docs: DataFrame, shared_windows: DataFrame, matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Extend ``matches`` by checking earlier documents other than each signature's first source."""
    covered = matches.select(
        *_KEYS, _ngram_start_bounds(rule.shingle_words).alias("settled")
    )
    regions = _find_unresolved_regions(docs, shared_windows, matches, rule)
    release_driver_resources(docs.sparkSession)
    queries, postings = rare_token_buckets(
        regions,
        covered,
        _document_vocabularies(docs, regions, rule),
        rule.tokens,
        rule.similarity,
    )
    end = F.col("high") + rule.shingle_words
    is_resolved = F.exists(
        "spans", lambda span: (span["start"] <= F.col("low")) & (end <= span["end"])
    )
    max_sources = _FIRST_HOLDERS
    while not (queries := _materialize_with_stats(queries)).isEmpty():
        verified = _verify(
            docs, _pair_with_sources(queries, postings, max_sources), rule
        )
        release_driver_resources(docs.sparkSession)
        matches = _merged(matches.unionByName(verified))
        queries = queries.where(F.col("holders") > max_sources).join(
            matches, _KEYS, "left"
        )
        queries = queries.where(F.col("spans").isNull() | ~is_resolved).drop("spans")
        max_sources *= _HOLDER_GROWTH
    return matches


def _materialize_with_stats(df: DataFrame) -> DataFrame:
    """Round-trip ``df`` through Parquet to get accurate size statistics.

    A checkpoint would keep the size estimate, which each join multiplies.
    """
    path = unique_run_folder(df.sparkSession, "questions")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _pair_with_sources(
    questions: DataFrame, postings: DataFrame, max_sources: int
) -> DataFrame:
    """Pair each query range in ``questions`` with the candidate sources in its bucket.

    A bucket with more than ``max_sources`` sources is hashed into that many shards, and only the
    earliest source in each shard is used.
    """
    query_counts = materialize(
        questions.groupBy("bucket", "holders").agg(F.count("*").alias("rows"))
    )
    shard = F.pmod(F.xxhash64("source"), F.lit(max_sources))
    shard = (
        F.when(F.col("holders") > max_sources, shard)
        .otherwise(F.col("source"))
        .alias("share")
    )
    bucket_sizes = query_counts.withColumn("rows", F.col("holders"))
    postings, buckets = salt_frequent_keys(
        postings, query_counts.drop("rows"), bucket_sizes, "bucket", "source"
    )
    sources = postings.join(buckets, ["bucket", SALT_COLUMN])
    sources = sources.groupBy("bucket", shard).agg(F.min("source").alias("source"))
    questions = find_overlap_ranges(questions, ["doc_id", "bucket"], 1)
    questions, sources = salt_frequent_keys(
        questions, sources, query_counts, "bucket", "doc_id"
    )
    pairs = questions.join(sources, ["bucket", SALT_COLUMN]).where("source < doc_id")
    return pairs.select("doc_id", "source", "first", "last").repartition("doc_id")


def _find_unresolved_regions(
    docs: DataFrame, shared_windows: DataFrame, matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the tokens of candidate subsequences outside ``matches`` and of possible sources."""
    candidates = shared_windows.where("source < doc_id").repartition("doc_id")
    candidate_ranges = materialize(
        find_overlap_ranges(candidates, ["doc_id"], rule.min_votes)
    )
    versions = prefilter_by_doc_ids(select_texts_with_id(docs), candidate_ranges)
    versions = versions.select("doc_id", F.xxhash64("text").alias("version")).distinct()
    matched_ranges = matches.select(
        *_KEYS, F.inline(_ngram_start_bounds(rule.min_words))
    ).where("first <= last")
    ranges = candidate_ranges.join(versions, "doc_id").withColumn("weight", F.lit(1))
    ranges = ranges.unionByName(matched_ranges.withColumn("weight", F.lit(-1)))
    ranges = _collect_ranges(
        find_overlap_ranges(ranges, _KEYS, 1, F.col("weight")), "first", "last"
    )

    def overlaps_window(interval: Column) -> Column:
        return (interval["first"] <= F.col("last")) & (
            F.col("first") <= interval["last"]
        )

    is_unresolved = F.coalesce(F.exists("ranges", overlaps_window), F.lit(False))
    latest = F.max(F.when(is_unresolved, F.col("doc_id"))).alias("latest")
    unresolved_signatures = candidates.join(ranges, "doc_id", "left").groupBy(
        "signature"
    )
    unresolved_signatures = unresolved_signatures.agg(
        latest, F.count("*").alias("rows")
    ).dropna()
    windows = join_summary(
        shared_windows, unresolved_signatures, "signature", "doc_id"
    ).where("doc_id <= latest")
    regions = _collect_ranges(
        find_overlap_ranges(windows, ["doc_id"], rule.min_votes), "first", "last"
    )
    texts = join_texts(materialize(regions), docs).withColumn(
        "version", F.xxhash64("text")
    )

    def tokenize_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(partial(_extract_passages, rule), split_batches(batches)):
            tokens = shingles(
                RaggedArray.from_bytes(batch["words"], np.uint64), rule.shingle_words
            )
            token_lists = RaggedArray(
                tokens.values.view(np.int64), tokens.offsets
            ).to_lists()
            yield batch.drop_columns("words").append_column("tokens", token_lists)

    schema = "doc_id long, version long, first int, tokens array<long>"
    regions = texts.mapInArrow(tokenize_regions, schema)
    return materialize(regions.withColumn("region", F.monotonically_increasing_id()))


def _document_vocabularies(
    docs: DataFrame, regions: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the distinct ``tokens`` in the full text of each document that has a region."""

    def extract_distinct_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = shingles(
                split_words(batch["text"]).hashes, rule.shingle_words
            ).distinct()
            token_lists = RaggedArray(
                tokens.values.view(np.int64), tokens.offsets
            ).to_lists()
            yield batch.select(["doc_id"]).append_column("tokens", token_lists)

    texts = prefilter_by_doc_ids(select_texts_with_id(docs), regions)
    return texts.mapInArrow(extract_distinct_tokens, "doc_id long, tokens array<long>")


def _ngram_start_bounds(words: int) -> Column:
    """Map ``spans`` to the start indices of their ``first`` and ``last`` ``words``-word n-grams."""

    def to_start_bounds(span: Column) -> Column:
        return F.struct(
            span["start"].alias("first"), (span["end"] - words).alias("last")
        )

    return F.transform("spans", to_start_bounds)


def _collect_ranges(ranges: DataFrame, *fields: str) -> DataFrame:
    return ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("ranges")
    )


def find_overlap_ranges(
    intervals: DataFrame, by: list[str], min_weight: int, weight: Column | int = 1
) -> DataFrame:
    """Return maximal ``first`` to ``last`` ranges covered by at least ``min_weight`` total weight.

    Uses a sweep line over the interval endpoints in each group, which avoids a pairwise join.
    """
    start_event = F.struct(F.col("first").alias("at"), F.lit(weight).alias("step"))
    end_event = F.struct((F.col("last") + 1).alias("at"), F.lit(-weight).alias("step"))
    sweep_window = Window.partitionBy(*by).orderBy("at")
    events = intervals.select(*by, F.inline(F.array(start_event, end_event)))
    events = events.withColumn(
        "covered", F.sum("step").over(sweep_window) >= min_weight
    )
    transitions = events.withColumn(
        "before", F.lag("covered", default=False).over(sweep_window)
    )
    transitions = transitions.where("covered != before").withColumn(
        "last", F.lead("at").over(sweep_window) - 1
    )
    return transitions.where("covered").select(*by, F.col("at").alias("first"), "last")


def _verify(docs: DataFrame, ranges: DataFrame, rule: PassageRule) -> DataFrame:
    """Verify candidate ranges against their source text, which is sorted ahead of them."""
    # Pad the ranges so that verification extends across gaps where too few hashes agree.
    padded_bounds = {
        "first": F.col("first") - rule.tokens,
        "last": F.col("last") + rule.tokens,
    }
    padded_ranges = find_overlap_ranges(
        ranges.withColumns(padded_bounds), ["doc_id", "source"], 1
    )
    ranges_by_doc = materialize(_group_ranges_by_document(padded_ranges))
    texts = join_texts(ranges_by_doc, docs).withColumn("version", F.xxhash64("text"))
    rows = texts.mapInArrow(
        partial(_extract_passages_and_sources, rule),
        "doc_id long, version long, source long, first int, words binary, text string",
    )
    source_counts = ranges_by_doc.select(F.col("doc_id").alias("source"), "rows")
    rows = salt_combined_rows(
        rows, F.col("doc_id").isNull(), source_counts, "source", "doc_id"
    )
    num_partitions = SHUFFLE_PARTITIONS.of(docs.sparkSession)
    rows = rows.repartition(num_partitions, "source", SALT_COLUMN)
    return rows.sortWithinPartitions("source", F.asc_nulls_first("doc_id")).mapInArrow(
        partial(_verify_passages, rule), f"doc_id long, version long, spans {_SPANS}"
    )


def _group_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's own ``ranges`` and count the ``rows`` that have it as their source.

    With both sides of every comparison in one table, one scan and one join fetch all their texts.
    """
    both_sides = ranges.withColumn("doc_id", F.explode(F.array("doc_id", "source")))
    is_source = F.col("doc_id") == F.col("source")
    own_ranges = F.collect_list(F.when(~is_source, F.struct("source", "first", "last")))
    return both_sides.groupBy("doc_id").agg(
        own_ranges.alias("ranges"), F.count_if(is_source).alias("rows")
    )


def _extract_passages_and_sources(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Yield a row with the ``words`` of each range and a row with the ``text`` of each source."""
    for batch in split_batches(batches):
        docs_with_ranges = batch.filter(
            pc.greater(pc.list_value_length(batch["ranges"]), 0)
        )
        if len(docs_with_ranges):
            passages = _extract_passages(rule, docs_with_ranges)
            yield passages.append_column(
                "text", pa.nulls(len(passages), batch["text"].type)
            )
        sources = batch.select(["doc_id", "text"]).filter(pc.greater(batch["rows"], 0))
        nulls = partial(pa.nulls, len(sources))
        yield pa.record_batch(
            {
                "doc_id": nulls(pa.int64()),
                "version": nulls(pa.int64()),
                "source": sources["doc_id"],
                "first": nulls(pa.int32()),
                "words": nulls(pa.binary()),
                "text": sources["text"],
            }
        )


def _extract_passages(rule: PassageRule, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each range's word hashes and other fields, clipping ranges to their text."""
    words = split_words(batch["text"]).hashes
    parent_rows = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["ranges"])
    )
    ranges = pa.RecordBatch.from_struct_array(batch["ranges"].flatten())
    subsequence_counts = np.maximum(words.lengths - rule.min_words + 1, 0)[
        parent_rows, None
    ]
    bounds = np.column_stack([ranges["first"], ranges["last"].to_numpy() + 1]).clip(
        0, subsequence_counts
    )
    non_empty = np.flatnonzero(bounds[:, 0] < bounds[:, 1])
    rows = parent_rows[non_empty]
    extra_fields = ranges.take(non_empty).drop_columns(["first", "last"])
    starts, stops = (bounds[non_empty] + words.offsets[rows, None]).T
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "version": batch["version"].take(rows),
            **dict(zip(extra_fields.column_names, extra_fields.columns)),
            "first": bounds[non_empty, 0].astype(np.int32),
            "words": gather_slices(
                words.values, starts, stops + rule.min_words - 1
            ).to_binary(),
        }
    )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _verify_passages(rule: PassageRule, batches: Iterator[pa.RecordBatch]) -> Iterator:
    source_id = source_index = None
    for batch in split_batches(split_batches(batches), "words"):
        spans = []
        texts = split_words(batch["text"]).hashes
        passages = RaggedArray.from_bytes(batch["words"], np.uint64)
        source_rows, passage_rows = (
            zip(
                *(
                    shingles(words, size).rows()
                    for size in (rule.shingle_words, rule.min_words)
                )
            )
            for words in (texts, passages)
        )
        keys = zip(batch["source"].to_pylist(), batch["first"].to_pylist())
        for (row_source_id, first), source_hashes, (tokens, digests) in zip(
            keys, source_rows, passage_rows
        ):
            if first is None:
                source_id = row_source_id
                source_index = _SourceIndex(rule, *source_hashes)
                continue
            has_source = row_source_id == source_id
            matches = (
                source_index.match(tokens, digests)
                if has_source
                else np.empty((0, 2), np.int64)
            )
            spans.append(matches + first)
        if spans:
            yield batch.select(_KEYS).drop_null().append_column(
                "spans", _to_span_arrays(spans)
            )


def _to_span_arrays(rows: list[np.ndarray]) -> pa.Array:
    """Convert two-column matrices to Arrow lists of ``start`` and ``end`` structs."""
    fields = list(np.concatenate(rows).astype(np.int32).T)
    structs = pa.StructArray.from_arrays(fields, ["start", "end"])
    return RaggedArray.from_lengths(structs, list(map(len, rows))).to_lists()


class _SourceIndex:
    """Index of a source document's tokens and subsequence digests."""

    def __init__(
        self, rule: PassageRule, tokens: np.ndarray, digests: np.ndarray
    ) -> None:
        self.rule = rule
        self.tokens = tokens
        self.digests = np.sort(digests)
        self.vocabulary, self.first_places = np.unique(tokens, return_index=True)

    def match(self, tokens: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """Return the spans of a passage that match this document exactly or approximately."""
        min_words = self.rule.min_words
        is_exact = find_sorted_indices(self.digests, digests) >= 0
        spans = [_find_true_runs(is_exact) + [0, min_words - 1]]
        if len(self.digests) and not is_exact.all():
            spans.extend(self._near_spans(tokens, digests, ~is_exact))
        return _merge_spans(np.concatenate(spans))

    def _near_spans(
        self, tokens: np.ndarray, digests: np.ndarray, is_unmatched: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the word span from the first to the last shared token of each near duplicate."""
        width = self.rule.tokens
        threshold = self.rule.similarity
        vocab_indices = find_sorted_indices(self.vocabulary, tokens)
        window_starts = first_occurrence_window_starts(tokens, width)
        sizes, max_overlap = (
            count_distinct_per_window(window_starts, indices >= 0, width)
            for indices in (window_starts, vocab_indices)
        )
        candidates = np.flatnonzero(is_unmatched & (max_overlap / sizes >= threshold))
        shared_positions = np.flatnonzero(vocab_indices >= 0)
        shifts = self.first_places[vocab_indices[shared_positions]] - shared_positions
        for offset in range(0, len(candidates), _SUBSEQUENCES_AT_ONCE):
            starts = candidates[offset : offset + _SUBSEQUENCES_AT_ONCE]
            lows = np.searchsorted(shared_positions, starts)
            highs = np.searchsorted(shared_positions, starts + width)
            # Most subsequences match when aligned on the first occurrence of their middle shared token.
            aligned_starts = starts + shifts[(lows + highs) // 2]
            query_windows = sliding_window_view(tokens, width)[starts]
            source_windows = sliding_window_view(self.tokens, width)[
                aligned_starts.clip(0, len(self.digests) - 1)
            ]
            union = _count_distinct_per_row(np.hstack([query_windows, source_windows]))
            is_similar = (
                sizes[starts] + _count_distinct_per_row(source_windows) - union
            ) / union >= threshold
            min_union = sizes[starts] + np.maximum(
                self._least_size - max_overlap[starts], 0
            )
            retry_rows = np.flatnonzero(
                ~is_similar & (max_overlap[starts] / min_union >= threshold)
            )
            if len(retry_rows):
                is_similar[retry_rows] = self._similar_elsewhere(
                    query_windows[retry_rows], digests[starts[retry_rows]]
                )
            ends = shared_positions[highs[is_similar] - 1] + self.rule.shingle_words
            yield np.column_stack([shared_positions[lows[is_similar]], ends])

    def _similar_elsewhere(
        self, query_windows: np.ndarray, digests: np.ndarray
    ) -> np.ndarray:
        """Test each distinct window at every alignment, batching adjacent windows in one sweep."""
        _, unique_rows, inverse = np.unique(
            digests, return_index=True, return_inverse=True
        )
        batch_size = min(max(_CELLS_AT_ONCE // len(self.tokens), 1), self.rule.tokens)
        is_similar = np.zeros(len(query_windows), bool)
        for rows in np.split(
            np.sort(unique_rows), np.arange(batch_size, len(unique_rows), batch_size)
        ):
            is_similar[rows] = self._have_similar(query_windows[rows])
        return is_similar[unique_rows][inverse]

    def _have_similar(self, query_windows: np.ndarray) -> np.ndarray:
        """Flag the windows similar to any source subsequence, by sweeping over token positions."""
        threshold, (sort_order, sorted_tokens) = self.rule.similarity, self._places
        unique_tokens, inverse = np.unique(query_windows, return_inverse=True)
        membership = np.zeros((len(query_windows), len(unique_tokens)), bool)
        np.put_along_axis(
            membership, inverse.reshape(query_windows.shape), True, axis=1
        )
        sizes = membership.sum(axis=1, keepdims=True)
        bounds = (
            np.searchsorted(sorted_tokens, unique_tokens, side)
            for side in ("left", "right")
        )
        last_starts = np.sort(gather_slices(sort_order, *bounds).values)
        first_start_order = np.argsort(self._counted[last_starts])
        first_starts = self._counted[last_starts[first_start_order]]
        min_overlap = max(int(np.ceil(threshold * sizes.min() - SLACK)), 1)
        lows = first_starts[min_overlap - 1 :]
        highs = np.minimum(last_starts[: len(lows)] + 1, len(self.digests))
        ranges = _merge_spans(np.column_stack([lows, highs])[lows < highs])
        starts = np.concatenate(
            [last_starts[:0], *(np.arange(low, high) for low, high in ranges)]
        )
        in_query = membership[
            :, np.searchsorted(unique_tokens, self.tokens[last_starts])
        ]
        entry_counts, exit_counts = np.zeros(
            (2, len(query_windows), len(last_starts) + 1), np.int64
        )
        entry_counts[:, 1:], exit_counts[:, 1:] = in_query[:, first_start_order].cumsum(
            axis=1
        ), in_query.cumsum(axis=1)
        overlap = entry_counts[:, np.searchsorted(first_starts, starts, "right")]
        overlap -= exit_counts[:, np.searchsorted(last_starts, starts)]
        return (overlap / (sizes + self._sizes[starts] - overlap) >= threshold).any(
            axis=1
        )

    @cached_property
    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        sort_order = np.argsort(self.tokens)
        return sort_order, self.tokens[sort_order]

    @cached_property
    def _counted(self) -> np.ndarray:
        return first_occurrence_window_starts(self.tokens, self.rule.tokens)

    @cached_property
    def _sizes(self) -> np.ndarray:
        return count_distinct_per_window(
            self._counted, self._counted >= 0, self.rule.tokens
        )

    @cached_property
    def _least_size(self) -> int:
        return self._sizes.min()


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort ``(start, end)`` rows and merge those that overlap or are adjacent."""
    starts = np.sort(spans[:, 0])
    ends = np.sort(spans[:, 1])
    is_new_span = np.ones(len(spans), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_new_span], ends[np.roll(is_new_span, -1)]])


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = [None] * len(texts)
    span_counts = pc.list_value_length(spans).to_numpy()
    spans_by_row = RaggedArray.from_lengths(
        np.column_stack(spans.flatten().flatten()), span_counts
    )
    text_bytes = RaggedArray.from_bytes(texts)
    for row in np.flatnonzero(span_counts):
        text = text_bytes.row(row)
        bounds = word_bounds(RaggedArray(text, np.array([0, len(text)])))
        cleaned[row] = _remove_spans(text, *bounds, spans_by_row.row(row))
    return pa.array(cleaned, pa.string())


def _remove_spans(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray, spans: np.ndarray
) -> str:
    keep_mask = np.ones(len(text), bool)
    for start_word, end_word in spans:
        if end_word < len(starts):
            keep_mask[starts[start_word] : starts[end_word]] = False
        else:
            keep_mask[ends[start_word - 1] if start_word else 0 :] = False
    return text[keep_mask].tobytes().decode(errors="replace")
