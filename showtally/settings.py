"""Spark configuration for tuning the jobs, and the SparkSession builder used by the CLI."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer config option, set per session with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Narrow lookup tables with more rows than this use a shuffle join instead of a broadcast join.
BROADCAST_ROWS = Setting("spark.showtally.broadcastRows", 2_000_000)

# Tables larger than this many bytes are not broadcast, regardless of row count.
BROADCAST_BYTES = Setting("spark.showtally.broadcastBytes", 64 * 2**20)

# Batches with more vectors than this are searched in blocks instead of being broadcast.
BROADCAST_VECTORS = Setting("spark.showtally.broadcastVectors", 50_000)

# A key with at least this many rows is treated as skewed and spread over several tasks.
HOT_KEY_ROWS = Setting("spark.showtally.hotKeyRows", 50_000)

# Target number of rows held in memory at once by a NumPy-based task.
SHARD_ROWS = Setting("spark.showtally.shardRows", 8_000_000)

# Target number of rows per task for sorting and grouping.
TASK_ROWS = Setting("spark.showtally.taskRows", 500_000)

# No job depends on these. The last three halve the fixed overhead of query planning and codegen.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_OVERRIDE_LOCKS = defaultdict(threading.RLock)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. A lock serializes overrides of the same set of keys."""
    with _OVERRIDE_LOCKS[frozenset(values)]:
        previous_values = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def build_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with ``SESSION_DEFAULTS``, leaving master and sizing to ``spark-submit``."""
    conf = {**SESSION_DEFAULTS, **(extra_conf or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
