"""The persisted knowledge base index and its incremental updates from saved files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.text import words
from showtally.operators.aggregates import latest_per_key
from showtally.operators.joins import join_lookup
from showtally.operators.ranking import rank_position
from showtally.operators.tasks import ensure_min_parallelism
from showtally.retrieval.cells import IvfIndex
from showtally.retrieval.chunking import ChunkingConfig, chunk_id, build_file_entries
from showtally.retrieval.embedding import Embedder, HashingEmbedder, embed_text
from showtally.retrieval.search import assemble_context, find_nearest_chunks
from showtally.sinks.upsert import HASH_BUCKETS, UpsertTable, hash_bucket_expr
from showtally.sources.schemas import CHUNKS, SCHEMAS
from showtally.workspace import materialize

ENTRY_COLUMNS = ("chunk_id", "filename", "chunk_index", "total_chunks", "document")
SAVE_ORDER = ("saved_at", "save_id")

# Bucket for entries whose ID is not derived from their filename. Any update may replace one.
_IRREGULAR_BUCKET = -1


def get_latest_saves(saves: DataFrame) -> DataFrame:
    """Return the latest save of each file. Filenames are matched exactly."""
    return latest_per_key(saves, ["filename"], SAVE_ORDER)


class KnowledgeIndex:
    """A table of file chunks and their embeddings. Updates are atomic and idempotent.

    The embedder is fixed when the index is created, and any other is rejected. With ``None`` the
    index stores text only. The number of ``buckets`` is also fixed at creation; an update rewrites
    the buckets that contain its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        embedder: Embedder | None = HashingEmbedder(),
        chunking: ChunkingConfig = ChunkingConfig(),
        buckets: int = HASH_BUCKETS,
    ) -> None:
        self.embedder = embedder
        self.chunking = chunking
        self._table = UpsertTable(
            spark, path, f"{SCHEMAS[CHUNKS]}, bucket int", "bucket"
        )
        model = embedder.name if embedder else None
        initial_properties = {
            "model": model,
            "file_bucket": hash_bucket_expr("filename", buckets),
        }
        self._fixed = self._table.properties() or initial_properties
        if self._fixed["model"] != model:
            raise ValueError(
                f"{path} holds vectors from {self._fixed['model']}, not from {model}"
            )

    def read(self) -> DataFrame:
        return self._table.read().drop("bucket")

    def answer(
        self, queries: DataFrame, ivf_index: IvfIndex | None = None
    ) -> DataFrame:
        """Retrieve the context for each ``query_id`` by embedding its ``query_text``.

        Queries use the same embedder as the chunks, and the search is exact for any batch size.
        For a cheaper approximate search, pass an ``ivf_index`` built from this index.
        """
        if not self.embedder:
            raise ValueError("an index without vectors can only be searched by text")
        chunks = self.read()
        embedded = embed_text(
            ensure_min_parallelism(queries), "query_text", self.embedder
        )
        query_vectors = materialize(embedded.select("query_id", "embedding"))
        if ivf_index:
            hits = ivf_index.search(query_vectors)
        else:
            dimensions = query_vectors.agg(F.max(F.array_size("embedding"))).first()[0]
            hits = find_nearest_chunks(
                chunks, query_vectors, dimensions=dimensions or 0
            )
        return assemble_context(chunks, query_vectors, hits)

    def start_from(self, entries: DataFrame) -> None:
        """Bootstrap a new index from another index's entries, recomputing their embeddings.

        This is a no-op if the index is already initialized, so a rerun does not undo its updates.
        """
        if not self._table.properties():
            self._update(
                entries, ensure_min_parallelism(entries), lambda existing: existing
            )

    def upsert_saves(self, saves: DataFrame) -> None:
        """Upsert the chunks of each save by ``chunk_id``, as if applying the saves in order.

        A shortened file therefore keeps its stale trailing chunks. Entries are deduplicated before
        they are embedded.
        """
        entries = build_file_entries(ensure_min_parallelism(saves), self.chunking)
        entries = materialize(latest_per_key(entries, ["chunk_id"], SAVE_ORDER))
        self._update(
            saves,
            entries,
            lambda existing: existing.join(entries, "chunk_id", "left_anti"),
        )

    def replace_files(self, files: DataFrame) -> None:
        """Replace all entries of each file with the chunks of its ``content``, if any.

        ``files`` must have one row per filename.
        """
        files = materialize(files.select("filename", "content"))
        entries = build_file_entries(files, self.chunking)

        def drop_replaced_entries(existing: DataFrame) -> DataFrame:
            other_entries = existing.join(files, "filename", "left_anti")
            is_irregular = F.col("bucket") == _IRREGULAR_BUCKET
            if existing.where(is_irregular).isEmpty():
                return other_entries
            non_conflicting = other_entries.where(is_irregular).join(
                entries, "chunk_id", "left_anti"
            )
            return other_entries.where(~is_irregular).unionByName(non_conflicting)

        self._update(files, entries, drop_replaced_entries)

    def _update(
        self,
        files: DataFrame,
        entries: DataFrame,
        filter_existing: Callable[[DataFrame], DataFrame],
    ) -> None:
        has_derived_id = F.col("chunk_id") == chunk_id("filename", "chunk_index")
        file_bucket = F.expr(self._fixed["file_bucket"])
        bucket = F.when(has_derived_id, file_bucket).otherwise(_IRREGULAR_BUCKET)
        new_entries = entries.select(*ENTRY_COLUMNS, bucket.alias("bucket"))
        if self.embedder:
            new_entries = embed_text(new_entries, "document", self.embedder)
        affected_buckets = F.explode(F.array(file_bucket, F.lit(_IRREGULAR_BUCKET)))
        self._table.merge(
            files.select(affected_buckets.alias("bucket")),
            lambda existing: filter_existing(existing).unionByName(
                new_entries, allowMissingColumns=True
            ),
            self._fixed,
        )


def summarize_indexed_files(entries: DataFrame) -> DataFrame:
    """Return each indexed file with its chunk count, numbered by filename in code point order."""
    counts = entries.groupBy("filename").agg(F.count("*").alias("chunk_count"))
    return rank_position(counts, None, ["filename"]).select(
        "filename", "row_num", "chunk_count"
    )


def compute_index_freshness(
    saves: DataFrame, entries: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the expected, indexed and stale chunk counts for each file.

    For a file found only in the index, the expected count is its first entry's ``total_chunks``.
    """
    saved_counts = get_latest_saves(saves).select(
        "filename", chunking.count(words("content")).alias("saved_chunks")
    )
    indexed_counts = entries.groupBy("filename").agg(
        F.count("*").alias("indexed_chunks"),
        F.min_by("total_chunks", F.struct("chunk_index", "chunk_id")).alias(
            "stated_chunks"
        ),
    )
    found_in = (
        F.when(F.col("indexed_chunks").isNull(), "saved")
        .when(F.col("saved_chunks").isNull(), "index")
        .otherwise("both")
    )
    files = materialize(
        saved_counts.join(indexed_counts, "filename", "full").select(
            "filename",
            found_in.alias("found_in"),
            "indexed_chunks",
            F.coalesce("saved_chunks", "stated_chunks").alias("needed_chunks"),
        )
    )
    stale_counts = (
        join_lookup(entries, files.select("filename", "needed_chunks"), "filename")
        .where(F.col("chunk_index") >= F.col("needed_chunks"))
        .groupBy("filename")
        .agg(F.count("*").alias("stale_chunks"))
    )
    return files.join(stale_counts, "filename", "left").fillna(0)
