"""Helpers for sizing Spark tasks and shipping Python code to executors."""

from __future__ import annotations

import math
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from showtally.settings import SHUFFLE_PARTITIONS, TASK_ROWS

_ROWS_PER_PARTITION = 500_000


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count for ``df`` where adaptive execution cannot coalesce partitions."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, df.count() // _ROWS_PER_PARTITION
    )
    return min(num_partitions, SHUFFLE_PARTITIONS.of(spark))


def bounded_task_count(df: DataFrame, fan_out: int = 1) -> int:
    """Return a task count that bounds rows per task when each row expands to ``fan_out`` rows.

    Adaptive execution sizes tasks by compressed bytes, a poor proxy for the memory use of a stage
    that explodes its rows or holds them in several sorts and hash tables at once.
    """
    spark = df.sparkSession
    required_tasks = math.ceil(df.count() * fan_out / TASK_ROWS.of(spark))
    return max(spark.sparkContext.defaultParallelism, required_tasks)


def file_count(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching each path from the JVM."""
    return len(df._jdf.inputFiles())


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table with few input files across all cores before expensive per-row work.

    A large table has more files than there are cores and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if 0 < file_count(df) < num_cores else df
