"""Split text into overlapping word windows. None of these transformations shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.text import bind, words

# Formats for an index entry's ID and for its text, which is prefixed with the source filename.
CHUNK_ID_FORMAT = "%s_chunk_%s"
DOCUMENT_FORMAT = "From file: %s\n\n%s"


@dataclass(frozen=True)
class ChunkingConfig:
    """Sliding window settings: ``size`` words per chunk, ``overlap`` shared with the next chunk."""

    size: int = 500
    overlap: int = 50

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"overlap must be from 0 to {self.size - 1}, not {self.overlap}"
            )

    @property
    def step(self) -> int:
        return self.size - self.overlap

    def count(self, word_list: Column | str) -> Column:
        """Return the number of chunks for an array of words."""
        return F.ceil(F.array_size(word_list) / self.step)


def chunk_texts(
    df: DataFrame, column: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Explode a text column into one row per chunk. Null and blank texts produce no rows.

    A chunk starts every ``step`` words, so the last may be fully contained in the previous one.
    """
    other_columns = [name for name in df.columns if name != column]
    total_chunks = chunking.count("_words").cast("int")
    chunk_indices = F.when(total_chunks > 0, F.sequence(F.lit(0), total_chunks - 1))
    offset = F.col("chunk_index") * chunking.step
    return (
        df.select(*other_columns, words(column).alias("_words"))
        .withColumn("chunk_index", F.explode(chunk_indices))
        .select(
            *other_columns,
            "chunk_index",
            total_chunks.alias("total_chunks"),
            F.least(F.array_size("_words") - offset, F.lit(chunking.size)).alias(
                "word_count"
            ),
            F.array_join(F.slice("_words", offset + 1, chunking.size), " ").alias(
                "chunk_text"
            ),
        )
    )


def chunk_id(filename: Column | str, chunk_index: Column | str) -> Column:
    """Build a chunk ID from the filename and chunk index."""
    return F.format_string(CHUNK_ID_FORMAT, filename, chunk_index)


def contextualize_chunks(chunks: DataFrame) -> DataFrame:
    """Add ``chunk_id`` and ``document``, the chunk text prefixed with its source filename."""
    new_columns = {
        "chunk_id": chunk_id("filename", "chunk_index"),
        "document": F.format_string(DOCUMENT_FORMAT, "filename", "chunk_text"),
    }
    return chunks.withColumns(new_columns).drop("word_count", "chunk_text")


def build_file_entries(
    files: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Chunk each file's ``content`` into index entries, preserving the other columns."""
    return contextualize_chunks(chunk_texts(files, "content", chunking))


def build_entry_array(
    filename: Column, content: Column, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Build a file's entries as an array of (``chunk_id``, ``chunk_index``, ``document``)."""

    def build_entries(word_list: Column) -> Column:
        def build_entry(_: Column, index: Column) -> Column:
            text = F.array_join(
                F.slice(word_list, index * chunking.step + 1, chunking.size), " "
            )
            return F.struct(
                chunk_id(filename, index).alias("chunk_id"),
                index.alias("chunk_index"),
                F.format_string(DOCUMENT_FORMAT, filename, text).alias("document"),
            )

        return F.transform(
            F.array_repeat(F.lit(0), chunking.count(word_list).cast("int")), build_entry
        )

    return bind(words(content), build_entries)
