"""Exact top-k search of the knowledge base for a batch of queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.text import tokens
from showtally.operators.joins import broadcast_if_small
from showtally.operators.neighbours import (
    EMBEDDING,
    Similarity,
    is_valid_embedding,
    find_nearest_neighbours,
)
from showtally.retrieval.terms import text_cosines
from showtally.workspace import materialize

DEFAULT_TOP_K = 3
DIMENSIONS = 64

# Templates and fallback messages for the prompt context.
CONTEXT_HEADER = "Relevant context from knowledge base:\n\n"
HIT_FORMAT = "--- Source: %s ---\n%s\n\n"
EMPTY_INDEX_MESSAGE = "Knowledge base is empty. No files indexed yet."
NO_HITS_MESSAGE = "No relevant documents found."


def find_nearest_chunks(
    chunks: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the top ``k`` chunks for each query by cosine similarity.

    There is no score threshold, and several hits may come from the same file. Chunks and queries
    with invalid embeddings are ignored.
    """
    is_valid = is_valid_embedding(dimensions)
    hits = find_nearest_neighbours(
        queries.where(is_valid).select("query_id", EMBEDDING),
        chunks.where(is_valid).select("chunk_id", "filename", EMBEDDING),
        k,
    )
    return hits.select("query_id", "hit_rank", "chunk_id", "filename", "score")


def assemble_context(
    chunks: DataFrame, queries: DataFrame, hits: DataFrame
) -> DataFrame:
    """Build each query's context from its hits in rank order, or a fallback message if it has none.

    Chunk text is joined in only at this stage, and only for the hits.
    """
    hits = materialize(hits.select("query_id", "hit_rank", "chunk_id"))
    text = F.format_string(HIT_FORMAT, "filename", "document")
    passage = F.struct("hit_rank", "filename", text.alias("text"))
    passages = (
        chunks.join(broadcast_if_small(hits), "chunk_id")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(passage)).alias("quotes"))
    )
    context = F.concat(F.lit(CONTEXT_HEADER), F.array_join("quotes.text", ""))
    fallback_message = EMPTY_INDEX_MESSAGE if chunks.isEmpty() else NO_HITS_MESSAGE
    return queries.join(passages, "query_id", "left").select(
        "query_id",
        F.coalesce(F.array_size("quotes"), F.lit(0)).alias("hit_count"),
        F.coalesce(context, F.lit(fallback_message)).alias("context"),
        F.col("quotes.filename")[0].alias("best_file"),
    )


def search_by_text(
    chunks: DataFrame, queries: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` chunks for each query by cosine similarity of term frequencies.

    No embeddings are needed. There is no score threshold, so a hit may score 0, but a query with
    no tokens has no hits.
    """
    valid_queries = queries.where(F.array_size(tokens("query_text")) > 0)
    hits = find_nearest_neighbours(
        valid_queries.select("query_id", F.col("query_text").alias("text")),
        chunks.select("chunk_id", F.col("document").alias("text")),
        k,
        Similarity("text", text_cosines),
    )
    return hits.select("query_id", "hit_rank", "chunk_id", "score")
