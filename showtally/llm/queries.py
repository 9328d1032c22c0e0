"""Predefined queries over a directory of corpus tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.llm.host_reputation import (
    UrlRule,
    fit_reputation,
    classify_urls,
    extract_path,
)
from showtally.llm.licences import scan_licences, load_standard_licences
from showtally.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from showtally.llm.packing import pack_pieces, tokenize_into_pieces
from showtally.llm.pivot_search import PivotIndex, quantize
from showtally.llm.quality_classifier import fit_quality_model, score_documents
from showtally.llm.quality_rules import evaluate_documents, language_references
from showtally.llm.repeated_passages import remove_repeated_passages
from showtally.llm.sentence_pieces import SentencePieceTokenizer
from showtally.llm.tables import load
from showtally.llm.token_cache import resolve_tokenizer_path
from showtally.operators.joins import join_lookup

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def is_holdout() -> Column:
    """Return true for the 20% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at similarity 0.85 and whether it is kept."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the static URL rules, falling back to host reputation.

    A page's URL path ends in the id of its document. The page counts as bad if that document is
    labelled as low quality or toxic.
    """
    pages_df = load(spark, data_dir, "pages")
    doc_id = F.regexp_extract(extract_path("url"), r"/(\d+)(?:\.html?|/)?$", 1)
    is_bad = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1))
    labels_df = (
        load(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad.alias("bad"))
    )
    page_docs_df = pages_df.select("url", doc_id.try_cast("long").alias("doc_id"))
    return classify_urls(
        pages_df,
        fit_reputation(join_lookup(page_docs_df, labels_df, "doc_id")),
        URL_RULES,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the holdout labels."""
    docs = load(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, load(spark, data_dir, "labels").where(~is_holdout())
    )
    scores_df = score_documents(docs, model)
    return scores_df.select(
        "doc_id", is_holdout().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and its language's reference distribution."""
    docs = load(spark, data_dir, "documents")
    return evaluate_documents(docs, language_references(docs))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, with parity and round-trip checks."""
    tokenizer = SentencePieceTokenizer(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return tokenizer.encode(load(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_pieces(
        tokenize_into_pieces(
            load(spark, data_dir, "documents"), tokenizer_path, keep_ids=False
        )
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences in each document, either as full text or as a licence notice."""
    return scan_licences(
        load(spark, data_dir, "documents"), load_standard_licences(spark)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    index = PivotIndex.build(quantize(load(spark, data_dir, "embeddings")))
    return index.search(
        index.entries.where(F.col("vec_id") % 50 == 0), k=5, skip_own_id=True
    )
