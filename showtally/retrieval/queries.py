"""Knowledge base job entry points, each run against a directory of input tables.

``folder`` is a job's output directory, and defaults to a new one in the shared workspace.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.tasks import ensure_min_parallelism
from showtally.retrieval import index, search
from showtally.retrieval.cells import IvfIndex
from showtally.retrieval.chunking import chunk_texts, build_file_entries
from showtally.retrieval.embedding import (
    HashingEmbedder,
    SentenceModel,
    embed_chunks_and_queries,
    embed_text,
)
from showtally.retrieval.index import KnowledgeIndex, get_latest_saves
from showtally.sinks.whole import replace_table
from showtally.sources.file_tree import save_files, scan_text_corpus
from showtally.sources.schemas import (
    CHUNKS,
    DOCUMENTS,
    REQUESTS,
    SAVED_FILES,
    SEARCHES,
    SENTENCE_MODELS,
)
from showtally.sources.tables import load
from showtally.workspace import unique_run_folder

log = logging.getLogger(__name__)


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into 500-word chunks with a 50-word overlap."""
    return chunk_texts(
        ensure_min_parallelism(
            load(spark, data_dir, DOCUMENTS).select("doc_id", "text")
        ),
        "text",
    )


def current_file_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index entries for the latest save of each file."""
    entries = build_file_entries(get_latest_saves(load(spark, data_dir, SAVED_FILES)))
    return entries.select(*index.ENTRY_COLUMNS)


def embed_request_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed requests with feature hashing, for searching an index built with the same embedder."""
    requests = load(spark, data_dir, REQUESTS).select("request_id", "request_text")
    return embed_text(requests, "request_text")


def embed_chunks_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every indexed chunk with feature hashing, which needs no model."""
    hashed = HashingEmbedder().with_token_count(F.col("document"))
    chunks = ensure_min_parallelism(load(spark, data_dir, CHUNKS))
    return chunks.withColumn("hashed", hashed).select("chunk_id", "hashed.*")


def embed_chunks_semantic(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Embed every chunk and query with a pretrained sentence model.

    Uses the model in ``model_dir`` if given, otherwise the latest one in the sentence models table.
    """
    if model_dir:
        model = SentenceModel.from_folder(spark, model_dir)
    else:
        model = SentenceModel.from_table(load(spark, data_dir, SENTENCE_MODELS))
    chunks = load(spark, data_dir, CHUNKS)
    queries = load(spark, data_dir, SEARCHES)
    return embed_chunks_and_queries(chunks, queries, model)


def index_knowledge_base(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Chunk and embed every saved file, and upsert the entries into the knowledge base."""
    folder = folder or unique_run_folder(spark, "knowledge_base")
    knowledge_index = KnowledgeIndex(spark, folder)
    knowledge_index.start_from(load(spark, data_dir, CHUNKS))
    knowledge_index.upsert_saves(load(spark, data_dir, SAVED_FILES))
    return knowledge_index.read()


def reindex_and_prune_files(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Replace each saved file's index entries, so that shortened files leave no stale chunks."""
    folder = folder or unique_run_folder(spark, "knowledge_base")
    knowledge_index = KnowledgeIndex(spark, folder, embedder=None)
    knowledge_index.start_from(load(spark, data_dir, CHUNKS))
    knowledge_index.replace_files(get_latest_saves(load(spark, data_dir, SAVED_FILES)))
    return knowledge_index.read().drop("embedding")


def list_indexed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the knowledge base, numbered in filename order."""
    return index.summarize_indexed_files(load(spark, data_dir, CHUNKS))


def audit_index_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that were never indexed and stale chunks left by longer file versions."""
    return index.compute_index_freshness(
        load(spark, data_dir, SAVED_FILES), load(spark, data_dir, CHUNKS)
    )


def scan_file_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest files to a directory tree and read them back as whole documents."""
    folder = unique_run_folder(spark, "job_files")
    rejected_files = save_files(
        get_latest_saves(load(spark, data_dir, SAVED_FILES)), f"{folder}/tree"
    )
    if count := replace_table(rejected_files, f"{folder}/unsafe_names").count():
        log.warning(
            "%d files were not saved; their names are in %s/unsafe_names", count, folder
        )
    return scan_text_corpus(spark, f"{folder}/tree")


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top three chunks for each query, with their scores."""
    return search.find_nearest_chunks(
        load(spark, data_dir, CHUNKS), load(spark, data_dir, SEARCHES)
    )


def search_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt context for each query from its three nearest chunks."""
    chunks = load(spark, data_dir, CHUNKS)
    queries = load(spark, data_dir, SEARCHES)
    hits = search.find_nearest_chunks(chunks, queries)
    return search.assemble_context(chunks, queries, hits).drop("best_file")


def search_saved_files_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the latest files and rank the chunks by lexical similarity to each query."""
    chunks = current_file_chunks(spark, data_dir)
    return search.search_by_text(chunks, load(spark, data_dir, SEARCHES))


def approx_search_top_k(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the approximate top three chunks per query, building the IVF index if needed."""
    folder = folder or unique_run_folder(spark, "vector_index")
    ivf_index = IvfIndex(spark, folder)
    if not ivf_index.is_built():
        ivf_index.build(load(spark, data_dir, CHUNKS))
    return ivf_index.search(load(spark, data_dir, SEARCHES))
