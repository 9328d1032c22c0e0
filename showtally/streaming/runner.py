"""Stream readers, the streaming job base class, and helpers shared by the jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally.operators.tasks import file_count
from showtally.settings import SHUFFLE_PARTITIONS, overridden
from showtally.sinks.partitioned import open_table
from showtally.sinks.upsert import UpsertTable
from showtally.sources.folders import Folder
from showtally.sources.tables import scan_table
from showtally.workspace import materialize

_ROWS_PER_LANDING_FILE = 120_000

# Unless the session overrides these, state is kept off-heap in RocksDB with changelog
# checkpointing. Row count tracking is disabled because it costs a read for every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files that arrive in a folder as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    arrival_column: str,
    landing_path: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first range-partitioned by
    ``arrival_column`` and copied to ``landing_path``; a resumed run reuses that copy.
    """
    table = scan_table(spark, path, schema)
    if file_count(table) < num_batches:
        folder = Folder(spark, landing_path)
        if not folder.note("copy"):
            num_files = num_batches * max(
                1, table.count() // (num_batches * _ROWS_PER_LANDING_FILE)
            )
            repartitioned = table.repartitionByRange(
                num_files, arrival_column, "_metadata.row_index"
            )
            with folder.new_version("copy") as copy_path:
                repartitioned.select(*table.columns).write.parquet(copy_path)
        path = folder.current_version("copy")
        table = scan_table(spark, path, schema)
    return read_parquet_stream(
        spark, path, schema, math.ceil(file_count(table) / num_batches)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoints in ``folder``.

    Spark may replay the last batch after a restart, so :meth:`apply` must be idempotent. No job
    uses a watermark: late rows are always processed, and results do not depend on batch boundaries.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, including any stateful operators."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        With a ``trigger_interval`` such as ``"5 minutes"``, the query runs periodically; otherwise
        it processes the available data and stops. The first start fixes the number of state
        ``partitions``, which defaults to the session's shuffle partition count.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._apply_cached)
            .trigger(**trigger)
        )
        state_conf = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        state_conf[SHUFFLE_PARTITIONS.key] = str(
            partitions or SHUFFLE_PARTITIONS.of(self.spark)
        )
        with overridden(self.spark, state_conf):
            return writer.start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available rows and return the result."""
        self.start(stream, partitions=partitions).awaitTermination()
        return self.read()

    def _apply_cached(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Spark commits state only when the batch is consumed, and apply() may skip a replay.
            batch.count()
            self.apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _table(self, name: str, schema: str, bucket_expr: str) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema, bucket_expr)


class DeduplicationStore:
    """Store of the distinct rows seen so far in a stream, partitioned by ``day``.

    Duplicates can arrive arbitrarily late, so Spark's state store could never evict a row. The
    history is kept in Parquet instead, and each batch reads only the partitions for its own days.
    """

    def __init__(self, spark: SparkSession, path: str, day: Column) -> None:
        self._table = open_table(spark, path, "seen_day")
        self._day = F.coalesce(F.unix_date(day), F.lit(0))

    def first_sightings(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return distinct rows not seen in earlier batches. Replays return the same rows."""
        rows = batch.distinct().withColumn("seen_day", self._day)
        if self._table.schema():
            days = [day for (day,) in batch.select(self._day).distinct().collect()]
            seen_rows = self._table.partitions(days).where(F.col("batch_id") < batch_id)
            # Join on a struct of all columns for null-safe equality.
            row_struct = F.struct(*batch.columns).alias("whole")
            rows = rows.select("*", row_struct).join(
                seen_rows.select(row_struct), "whole", "left_anti"
            )
        new_rows = materialize(
            rows.select(*batch.columns, "seen_day").hint("rebalance", "seen_day")
        )
        self._table.append(new_rows.withColumn("batch_id", F.lit(batch_id)))
        return new_rows.drop("seen_day")


def increment_totals_idempotently(
    table: UpsertTable, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's increments to the stored totals, recording its ID so replays are skipped."""
    if table.properties().get("batch_id") == batch_id:
        return
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in keys]
    table.merge(
        increments,
        lambda existing: increments.unionByName(existing).groupBy(*keys).agg(*sums),
        {"batch_id": batch_id},
    )
