"""File compaction and clustering for partitioned tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from showtally.operators.ordered import preceding_rows_window
from showtally.sinks.partitioned import FileLayout, PartitionedTable, PartitionValue

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Limits the backup size and the amount of work lost if the job is interrupted.
_PARTITIONS_PER_REWRITE = 8


def get_partition_sizes(
    table: PartitionedTable, partition_values: Sequence[PartitionValue] | None = None
) -> DataFrame:
    """Return the data file count and total bytes of each given partition (default: all)."""
    df = (
        table.read() if partition_values is None else table.partitions(partition_values)
    )
    files_df = df.select(
        table.column, "_metadata.file_name", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(table.column).agg(
        F.count("*").cast("int").alias("files"), F.sum("file_size").alias("bytes")
    )


def count_key_overlaps(table: PartitionedTable, key: str) -> DataFrame:
    """Count the files, and the file pairs with overlapping ``key`` ranges, in each partition.

    Ranges that only share a boundary do not overlap, since a skewed key may span adjacent files.
    A sweep line over the range endpoints counts the pairs without materializing them.
    """
    key_ranges_df = (
        table.read()
        .groupBy(table.column, "_metadata.file_name")
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
    )
    # On equal keys, range ends (-1) sort first, then single-key files (0), then range starts (+1).
    is_multi_key = (F.col("low") < F.col("high")).cast("int")
    start = F.struct(
        F.col("low").alias("key"), F.coalesce(is_multi_key, F.lit(0)).alias("change")
    )
    end = F.struct(F.col("high").alias("key"), F.lit(-1).alias("change"))
    endpoints_df = key_ranges_df.select(
        table.column,
        F.inline(
            F.when(is_multi_key == 1, F.array(start, end)).otherwise(F.array(start))
        ),
    )
    open_range_count = F.sum("change").over(
        preceding_rows_window([table.column], ["key", "change"])
    )
    starts_df = endpoints_df.withColumn(
        "open", F.coalesce(open_range_count, F.lit(0))
    ).where(F.col("change") >= 0)
    return starts_df.groupBy(table.column).agg(
        F.count("*").cast("int").alias("file_count"),
        F.sum("open").alias("overlapping_file_pairs"),
    )


def compact_partitions(
    table: PartitionedTable,
    partition_values: Sequence[PartitionValue] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[PartitionValue]:
    """Compact the given partitions (default: all) into files of about ``target_file_bytes``.

    Partitions already at or below their target file count are skipped. Returns the values of the
    rewritten partitions.
    """
    layouts = {
        stats[table.column]: FileLayout(files=target_file_count)
        for stats in _collect_partition_sizes(table, partition_values)
        if stats.files
        > (target_file_count := math.ceil(stats.bytes / target_file_bytes))
    }
    _rewrite_partitions(table, layouts)
    return sorted(layouts)


def cluster_partitions(
    table: PartitionedTable,
    key: str,
    partition_values: Sequence[PartitionValue] | None = None,
    min_files: int = 1,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite partitions sorted by ``key``, so that key lookups can skip most files."""
    layouts = {
        stats[table.column]: FileLayout(
            key, max(min_files, math.ceil(stats.bytes / target_file_bytes))
        )
        for stats in _collect_partition_sizes(table, partition_values)
    }
    _rewrite_partitions(table, layouts)


def _rewrite_partitions(
    table: PartitionedTable, layouts: dict[PartitionValue, FileLayout]
) -> None:
    for batch in batched(layouts.items(), _PARTITIONS_PER_REWRITE):
        table.rewrite(dict(batch))


def _collect_partition_sizes(
    table: PartitionedTable, partition_values: Sequence[PartitionValue] | None
) -> list[Row]:
    table.recover()
    return get_partition_sizes(table, partition_values).collect()
