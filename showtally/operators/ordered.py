"""Ordered scans over groups that may be too large for one task.

A window function sorts each group in a single task. This module instead range-partitions the rows
into consecutive slices of the sort order. Each slice is scanned independently, and a summary with
about one row per slice supplies the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from showtally.operators.skew import find_hot_keys, split_on_keys
from showtally.workspace import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` evenly by ``order_by`` and add the partition id as ``SLICE_COLUMN``.

    Range bounds are sampled, so the result is materialized to give all consumers the same slices.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_max(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Deduplicate rows and add the maximum ``value`` over the preceding rows with the same key.

    If ``value`` is a struct that starts with the ordering columns, this gives the latest preceding
    row that has a value, which covers both ``lag`` and as-of lookups. Only hot keys incur the cost
    of range partitioning.
    """
    hot_keys = find_hot_keys(df, key)
    regular_rows, hot_rows = split_on_keys(df, key, hot_keys)
    max_within_key = F.max(value).over(preceding_rows_window([key], order_by))
    regular_result = (
        regular_rows.repartition(key).distinct().withColumn(output_col, max_within_key)
    )
    if not hot_keys:
        return regular_result

    # Wrapping the join key in a struct makes the join below null-safe on ``key``.
    sliced = assign_range_slices(hot_rows.distinct(), [key, *order_by])
    keyed = sliced.withColumn("_piece", F.struct(key, SLICE_COLUMN))
    preceding_slices = preceding_rows_window(
        [f"_piece.{key}"], [f"_piece.{SLICE_COLUMN}"]
    )
    slice_prefix_max = (
        keyed.groupBy("_piece")
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_slices))
    )
    preceding_max = F.greatest(
        "_carried", F.max(value).over(preceding_rows_window(["_piece"], order_by))
    )
    # Safe to broadcast: ``slice_prefix_max`` has at most one row per slice plus one per hot key.
    hot_result = keyed.join(F.broadcast(slice_prefix_max), "_piece").select(
        *df.columns, preceding_max.alias(output_col)
    )
    return regular_result.unionByName(hot_result)
