"""Write job files from a DataFrame to a directory tree, and read them back."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.settings import SHUFFLE_PARTITIONS
from showtally.sources.folders import Folder
from showtally.sources.tables import empty_table
from showtally.sources.task_files import resolve_filesystem

log = logging.getLogger(__name__)

# Maps a filename suffix to its target folder.
FOLDER_BY_SUFFIX = {"_notebook.py": "notebooks", ".yml": "configs"}
DEFAULT_FOLDER = "pipelines"

# Prevents path traversal and rejects a leading dot or underscore, which hides files from Spark.
_SAFE_FILENAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,199}\z"

_SCHEMA = "filename string, folder string, content string, size_bytes bigint"


def folder_for_filename(filename: Column) -> Column:
    """Return the target folder for ``filename``. Suffix matching is case-sensitive."""
    matches = [
        F.when(filename.endswith(suffix), folder)
        for suffix, folder in FOLDER_BY_SUFFIX.items()
    ]
    return F.coalesce(*matches, F.lit(DEFAULT_FOLDER))


def save_files(files_df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``filename`` as UTF-8, and return names skipped as unsafe.

    Tasks write in parallel. Each file is written to a temporary path and then renamed, so a failed
    task leaves no partial output file and is safe to retry.
    """
    root_uri = Folder(files_df.sparkSession, root).uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_filesystem(root_uri)
        for batch in batches:
            for folder in batch["folder"].unique().to_pylist():
                filesystem.create_dir(f"{root_path}/{folder}")
            for folder, filename, content in zip(*batch.to_pydict().values()):
                temp_path = f"{root_path}/{folder}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content)
                filesystem.move(temp_path, f"{root_path}/{folder}/{filename}")
            yield pa.record_batch({"saved": [batch.num_rows]})

    filename_col = F.col("filename")
    valid_df = files_df.where(filename_col.rlike(_SAFE_FILENAME_PATTERN)).select(
        folder_for_filename(filename_col).alias("folder"),
        filename_col,
        F.col("content").cast("binary"),
    )
    saved_count = (
        valid_df.mapInArrow(write_files, "saved bigint").agg(F.sum("saved")).first()[0]
    )
    log.info("saved %d files under %s", saved_count or 0, root)
    return files_df.where(~filename_col.rlike(_SAFE_FILENAME_PATTERN)).select(
        filename_col
    )


def scan_text_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Read each non-empty file under ``root`` into one row, preserving its exact content."""
    root_folder = Folder(spark, root)
    if not root_folder.names():
        return empty_table(spark, _SCHEMA)
    listed_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    files_df = listed_df.select("path", "content", "length").union(
        _read_unlisted_files(spark, root_folder)
    )
    path_parts = F.split("path", "/")
    return files_df.where(F.col("length") > 0).select(
        F.element_at(path_parts, -1).alias("filename"),
        F.element_at(path_parts, -2).alias("folder"),
        F.col("content").cast("string"),
        F.col("length").alias("size_bytes"),
    )


def _read_unlisted_files(spark: SparkSession, root_folder: Folder) -> DataFrame:
    """Read the ``._COPYING_`` files that Spark's listing skips, parallelized by subfolder."""
    root_uri = root_folder.uri
    entry_names = root_folder.names()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_filesystem(root_uri)
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            entries = filesystem.get_file_info([f"{root_path}/{entry_names[index]}"])
            if not entries[0].is_file:
                entries = filesystem.get_file_info(
                    FileSelector(entries[0].path, recursive=True)
                )
            for entry in entries:
                is_hidden = re.search(
                    r"/[._]", entry.path.removeprefix(root_path.rstrip("/"))
                )
                if (
                    entry.is_file
                    and entry.path.endswith("._COPYING_")
                    and not is_hidden
                ):
                    with filesystem.open_input_stream(
                        entry.path, compression=None
                    ) as stream:
                        row = {
                            "path": entry.path,
                            "content": stream.read(),
                            "length": entry.size,
                        }
                    yield pa.RecordBatch.from_pylist([row])

    indices_df = spark.range(
        len(entry_names),
        numPartitions=min(len(entry_names), SHUFFLE_PARTITIONS.of(spark)),
    )
    return indices_df.mapInArrow(
        read_files, "path string, content binary, length bigint"
    )
