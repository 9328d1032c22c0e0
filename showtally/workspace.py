"""Helpers for keeping intermediate results in shared storage that survives executor loss."""

from __future__ import annotations

import gc
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from showtally.settings import overridden
from showtally.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder.

    If none is set, a local session falls back to a temporary folder. On a cluster this raises an
    error instead, because executors cannot read each other's local files.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="showtally-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for this run under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and truncate its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as a temporary Parquet table that is deleted on exit."""
    spark = df.sparkSession
    folder = Folder(spark, get_checkpoint_folder(spark))
    with folder.scratch() as name:
        df.write.parquet(f"{folder.path}/{name}")
        yield spark.read.schema(df.schema).parquet(f"{folder.path}/{name}")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it finishes.

    Otherwise the files accumulate until the JVM garbage-collects their plans.
    """
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def release_driver_resources(spark: SparkSession) -> None:
    """Trigger garbage collection to free driver memory held by unreferenced DataFrames.

    Spark retains their plans and broadcasts until Python and then the JVM have garbage-collected
    them. Without this, the driver heap grows over a long series of steps.
    """
    gc.collect()
    spark._jvm.System.gc()
