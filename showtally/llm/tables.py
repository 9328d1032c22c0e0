"""Schemas of the corpus tables, and helpers to load, filter and join them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.operators.skew import likely_hot_keys, split_on_keys
from showtally.operators.tasks import ensure_min_parallelism
from showtally.sources.tables import scan_table, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A prime, so that ids with a pattern in their low bits do not collide. The bitmap takes 8 MiB.
_BITMAP_BITS = 2**26 - 5


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` with its stored schema."""
    return scan_table(spark, table_path(data_dir, table))


def prepare_for_python_tasks(docs: DataFrame) -> DataFrame:
    """Prepare documents for Python tasks: partition them across all cores and use small batches.

    Both the JVM and the Python workers buffer several batches off-heap, so this lowers the
    session's Arrow batch size unless it has been set explicitly.
    """
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, "4m"))
    return ensure_min_parallelism(docs)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id."""
    return docs.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNotNull()
    )


def prefilter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids in ``doc_ids`` without shuffling it, allowing false positives.

    The ids are hashed into a bounded-size bitmap, which is broadcast. The filter is exact when the
    id range is smaller than the number of bits, and false positives increase as the bitmap fills.
    """
    position = F.pmod(F.col("doc_id").cast("long"), F.lit(_BITMAP_BITS))
    word_index = F.shiftright(position, 6).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (position % 64).cast("int")
    )
    bitmap = F.broadcast(
        doc_ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    filtered = (
        docs.select("*", word_index)
        .join(bitmap, "_word")
        .where(F.col("_bits").bitwiseAND(bit_mask) != 0)
    )
    return filtered.select(*docs.columns)


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialized ``df``, prefiltering ``docs`` to reduce the shuffle."""
    return df.join(prefilter_by_doc_ids(select_texts_with_id(docs), df), "doc_id")


def filter_cross_document_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of a materialized ``df`` whose ``key`` occurs in multiple documents.

    Adds ``source``, the key's smallest ``doc_id``, and ``rows``, its row count. Both are exact.
    Rows with a regular key are shuffled once, and rows with a hot key are never shuffled.
    """
    hot_keys = likely_hot_keys(df, key)
    regular_rows, hot_rows = split_on_keys(df, key, hot_keys)
    result = filter_cross_document_rows_unskewed(regular_rows, key)
    if hot_keys:
        result = result.unionByName(
            hot_rows.join(F.broadcast(find_cross_document_keys(hot_rows, key)), key)
        )
    return result


def filter_cross_document_rows_unskewed(df: DataFrame, key: str) -> DataFrame:
    """Variant of :func:`filter_cross_document_rows` for data without hot keys."""
    key_window = Window.partitionBy(key)
    with_stats = df.withColumns(
        {name: agg.over(key_window) for name, agg in _key_aggregates().items()}
    )
    return with_stats.where("source < latest").drop("latest")


def find_cross_document_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` in multiple documents, with its first ``source`` and ``rows`` count."""
    key_stats = df.groupBy(key).agg(
        *(agg.alias(name) for name, agg in _key_aggregates().items())
    )
    return key_stats.where("source < latest").drop("latest")


def _key_aggregates() -> dict[str, Column]:
    return {"source": F.min("doc_id"), "latest": F.max("doc_id"), "rows": F.count("*")}
