"""Parquet tables that support upserts by key.

A merge reads the table it modifies, so it must never overwrite the only copy. Rows are bucketed,
and each bucket is double-buffered across two directories, called slots. A merge writes the
affected buckets to their inactive slots, then commits by writing one small metadata record. A job
that fails before the commit leaves the table unchanged, and no data is written twice. Slots are
hidden from plain Parquet reads, which cannot distinguish active slots from inactive ones.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showtally.operators.aggregates import latest_per_key
from showtally.operators.joins import broadcast_if_small
from showtally.parameters import require_positive
from showtally.sinks.drift import SchemaDriftPolicy, conform_schema
from showtally.sources.folders import Folder
from showtally.sources.tables import empty_table

# More buckets make a merge of a few keys cheaper; a bucket may have any number of files.
HASH_BUCKETS = 16


def hash_bucket_expr(key: str, num_buckets: int) -> str:
    """Return a SQL expression that hashes ``key`` evenly into ``num_buckets`` buckets."""
    return f"pmod(hash({key}), {require_positive(num_buckets, 'buckets')})"


class UpsertTable:
    """A single-writer, copy-on-write keyed table. Read it with :meth:`read`, not by its path.

    ``bucket`` is a SQL expression over the key columns that evaluates to a non-null integer. It
    cannot be changed after the first merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket: str
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)
        self._slots = Folder(spark, f"{path}/_slots")
        self._initial_state = {"bucket": bucket, "slots": [], "properties": {}}

    def _state(self) -> dict:
        """Return the committed state.

        ``slots`` lists the active slots: bucket ``b`` alternates between ``2b`` and ``2b + 1``.
        """
        return self._folder.note("state") or self._initial_state

    def properties(self) -> dict:
        """Return the properties committed by earlier merges, such as which loads were applied."""
        return self._state()["properties"]

    def record(self, properties: Mapping[str, object]) -> None:
        """Update table properties without modifying any rows."""
        state = self._state()
        self._folder.add_note(
            "state", {**state, "properties": state["properties"] | properties}
        )

    def read(self, buckets: Container[int] | None = None) -> DataFrame:
        """Read the given buckets (default: all) as of the last committed merge.

        The snapshot stays valid during and after the next merge, but not after the one following.
        """
        active_slots = self._state()["slots"]
        return self._read_slots(
            [slot for slot in active_slots if buckets is None or slot // 2 in buckets]
        )

    def merge(
        self,
        changed_keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        properties: Mapping[str, object] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Rewrite the buckets containing ``changed_keys_df`` by applying ``merge_fn`` to their rows.

        The new rows and ``properties`` are committed atomically. Disabling ``rebalance`` skips the
        shuffle before the write, which suits a ``merge_fn`` that shuffles few of the existing rows.
        """
        state = self._state()
        bucket_expr = F.expr(state["bucket"])
        affected_buckets = {
            row[0] for row in changed_keys_df.select(bucket_expr).distinct().collect()
        }
        replaced_slots = {
            slot for slot in state["slots"] if slot // 2 in affected_buckets
        }
        active_slots = set(state["slots"]) - replaced_slots
        if affected_buckets:
            merged_df = merge_fn(self._read_slots(sorted(replaced_slots)))
            target_slot = bucket_expr * 2 + (bucket_expr * 2).isin(
                sorted(replaced_slots)
            ).cast("int")
            active_slots |= self._write_slots(
                conform_schema(
                    merged_df, self.schema, SchemaDriftPolicy.STRICT
                ).withColumn("slot", target_slot),
                [
                    2 * bucket_id + (2 * bucket_id in replaced_slots)
                    for bucket_id in affected_buckets
                ],
                rebalance,
            )
        updated_properties = {**state["properties"], **(properties or {})}
        self._folder.add_note(
            "state",
            {**state, "slots": sorted(active_slots), "properties": updated_properties},
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        properties: Mapping[str, object] | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows that have the same non-null ``keys``."""

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(df, list(keys), "left_anti").unionByName(df)

        self.merge(df, apply_upsert, properties)

    def _read_slots(self, slots: Sequence[int]) -> DataFrame:
        paths = [f"{self._slots.path}/slot={slot}" for slot in slots]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write_slots(
        self, df: DataFrame, slots: Sequence[int], rebalance: bool
    ) -> set[int]:
        """Write ``df`` and return the slots that received rows; the others keep stale files."""
        files_before = {slot: self._slots.names(f"slot={slot}") for slot in slots}
        # Rebalance by slot; otherwise every task would write a file to every slot.
        df = df.hint("rebalance", "slot") if rebalance else df
        writer = df.write.mode("overwrite").partitionBy("slot")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self._slots.path)
        return {
            slot
            for slot in slots
            if self._slots.names(f"slot={slot}") != files_before[slot]
        }


class BufferedUpsertTable:
    """A merge-on-read table that keeps the row with the highest ``version`` per ``key``.

    Designed for frequent batches whose keys would touch every bucket. Each batch is written to its
    own directory without reading the base table. Reads merge the pending batches with the base
    table, and they are compacted into it every ``compact_every`` batches. Batches may arrive out
    of order or be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        version: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        self._path = path
        self._key = key
        self._version = version
        self._compact_every = require_positive(compact_every, "compact_every")
        self._merged = UpsertTable(
            spark, path, schema, hash_bucket_expr(key, HASH_BUCKETS)
        )

    def properties(self) -> dict:
        return self._merged.properties()

    def read(self) -> DataFrame:
        return self._laid_over(self._merged.read())

    def add(
        self, df: DataFrame, properties: Mapping[str, object] | None = None
    ) -> None:
        """Commit a batch atomically with ``properties``. Keys must be non-null."""
        pending_count = self.properties().get("waiting", 0)
        df = conform_schema(df, self._merged.schema, SchemaDriftPolicy.STRICT).hint(
            "rebalance"
        )
        df.write.mode("overwrite").parquet(self._batch_path(pending_count))
        self._merged.record({**(properties or {}), "waiting": pending_count + 1})
        if pending_count + 1 >= self._compact_every:
            self._merged.merge(self._waiting(), self._laid_over, {"waiting": 0})

    def _batch_path(self, batch_index: int) -> str:
        return f"{self._path}/_waiting/{batch_index}"

    def _waiting(self) -> DataFrame:
        spark = self._merged.spark
        schema = self._merged.schema
        paths = [
            self._batch_path(n) for n in range(self.properties().get("waiting", 0))
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )

    def _laid_over(self, base_df: DataFrame) -> DataFrame:
        pending_df = self._waiting()
        changed_keys_df = broadcast_if_small(pending_df.select(self._key))
        candidates_df = base_df.join(
            changed_keys_df, self._key, "left_semi"
        ).unionByName(pending_df)
        latest_df = latest_per_key(candidates_df, [self._key], self._version)
        return base_df.join(changed_keys_df, self._key, "left_anti").unionByName(
            latest_df
        )
