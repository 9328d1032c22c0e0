"""Partition-level writes for partitioned tables.

On plain Parquet, most ways of overwriting one partition in Spark silently drop all the others.
The overwrites here are idempotent and replace only the target partitions. There is no transaction
log: a table supports only one writer at a time, and readers may see a partition in an inconsistent
state while it is being replaced.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from showtally.operators.aggregates import union_all
from showtally.operators.filters import filter_isin
from showtally.settings import overridden
from showtally.sinks.drift import SchemaDriftPolicy, conform_schema
from showtally.sources.folders import Folder
from showtally.sources.sql import sql_over_views
from showtally.sources.tables import validate_location, empty_table, is_path

log = logging.getLogger(__name__)

PartitionValue = date | int


@dataclass(frozen=True)
class FileLayout:
    """Controls how rows are distributed across output files.

    By default, adaptive query execution coalesces each small partition into one file and splits
    large ones. ``cluster_by`` range-partitions the files on that column, and ``files`` sets the
    number of write tasks.
    """

    cluster_by: str | None = None
    files: int | None = None

    def order(self, partition_column: str) -> list[str]:
        """Return the columns to sort by within each write task."""
        return (
            [partition_column, self.cluster_by]
            if self.cluster_by
            else [partition_column]
        )

    def divide(self, df: DataFrame, partition_column: str) -> DataFrame:
        """Repartition ``df`` across the write tasks."""
        if not self.cluster_by and not self.files:
            return df.hint("rebalance", partition_column)
        # Salt with the row hash so a skewed key can span files instead of overloading one task.
        range_columns = [*self.order(partition_column), F.xxhash64(*df.columns)]
        return df.repartitionByRange(
            *([self.files] if self.files else []), *range_columns
        )

    def arrange(self, df: DataFrame, partition_column: str) -> DataFrame:
        """Repartition and sort ``df`` for writing."""
        repartitioned_df = self.divide(df, partition_column)
        return repartitioned_df.sortWithinPartitions(*self.order(partition_column))


class PartitionedTable(ABC):
    """A table partitioned by one date or integer column. Instantiate with :func:`open_table`."""

    def __init__(
        self, spark: SparkSession, location: str, partition_column: str
    ) -> None:
        self.spark = spark
        self.location = location
        self.column = partition_column

    @abstractmethod
    def schema(self) -> StructType | None:
        """Return the table schema, or ``None`` if the table does not exist yet."""

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table. Called automatically on the first write."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows from the table's current files."""

    @abstractmethod
    def _folder(self) -> Folder: ...

    @abstractmethod
    def _add_columns(self, fields: list[StructField]) -> None: ...

    @abstractmethod
    def _append(self, df: DataFrame) -> None: ...

    @abstractmethod
    def _overwrite(self, df: DataFrame) -> None: ...

    @abstractmethod
    def _clear(self, partition_value: PartitionValue) -> None: ...

    def note(self, topic: str) -> dict | None:
        """Return the table's latest metadata record for ``topic``, if any."""
        return self._folder().note(topic)

    def add_note(self, topic: str, metadata: dict) -> None:
        self._folder().add_note(topic, metadata)

    def partitions(self, partition_values: Sequence[PartitionValue]) -> DataFrame:
        """Read the given partitions."""
        return filter_isin(self.read(), self.column, partition_values)

    def stored_values(self) -> list[PartitionValue]:
        """Return the sorted values of all non-empty partitions."""
        if self.schema() is None:
            return []
        return sorted(
            row[0] for row in self.read().select(self.column).distinct().collect()
        )

    def overwrite_partitions(
        self,
        df: DataFrame,
        drift_policy: SchemaDriftPolicy = SchemaDriftPolicy.STRICT,
        layout: FileLayout = FileLayout(),
    ) -> None:
        """Overwrite the partitions present in ``df``. An empty ``df`` overwrites nothing."""
        self._overwrite(layout.arrange(self._admit(df, drift_policy), self.column))

    def append(
        self, df: DataFrame, drift_policy: SchemaDriftPolicy = SchemaDriftPolicy.STRICT
    ) -> None:
        """Append ``df`` as new files, one per task and partition. Reruns create duplicate rows."""
        self._append(self._admit(df, drift_policy))

    def replace_partition(
        self,
        df: DataFrame,
        partition_value: PartitionValue,
        drift_policy: SchemaDriftPolicy = SchemaDriftPolicy.STRICT,
        layout: FileLayout = FileLayout(),
    ) -> int:
        """Overwrite one partition with ``df``, truncating the partition if ``df`` is empty.

        Raises ``ValueError`` before writing if any row belongs to another partition. Returns the
        partition's new row count.
        """
        in_partition = F.col(self.column).eqNullSafe(str(partition_value))
        row_count, mismatched_count = df.agg(
            F.count("*"), F.count_if(~in_partition)
        ).first()
        if mismatched_count:
            raise ValueError(
                f"{mismatched_count} rows do not belong to partition {self.column}={partition_value}"
            )
        if row_count:
            self.overwrite_partitions(df, drift_policy, layout)
        else:
            self._admit(df, drift_policy)
            self._clear(partition_value)
        return row_count

    def rewrite(self, layouts: Mapping[PartitionValue, FileLayout]) -> None:
        """Rewrite the given partitions with new file layouts, without changing their rows.

        The partitions are overwritten in place, so a backup is kept until the new files are
        committed. If the job is interrupted, :meth:`recover` restores from that backup.
        """
        if len({layout.cluster_by for layout in layouts.values()}) != 1:
            raise ValueError(
                "partitions that are rewritten together must be clustered alike"
            )
        self.recover()
        folder = self._folder()
        with folder.scratch() as backup_dir:
            df = self.partitions(list(layouts))
            df.write.partitionBy(self.column).parquet(f"{folder.path}/{backup_dir}")
            folder.add_note("rewrite", {"copy": backup_dir})
            self._write_back(f"{folder.path}/{backup_dir}", layouts)
            folder.add_note("rewrite", {})

    def recover(self) -> None:
        """Restore the backup of an interrupted rewrite, if any. Runs before every write."""
        folder = self._folder()
        if pending_rewrite := folder.note("rewrite"):
            backup_path = f"{folder.path}/{pending_rewrite['copy']}"
            log.warning(
                "restoring %s from %s, which can then be deleted",
                self.location,
                backup_path,
            )
            backup_df = self.spark.read.schema(self.schema()).parquet(backup_path)
            self._overwrite(FileLayout().arrange(backup_df, self.column))
            folder.add_note("rewrite", {})

    def _write_back(
        self, backup_path: str, layouts: Mapping[PartitionValue, FileLayout]
    ) -> None:
        backup_df = self.spark.read.schema(self.schema()).parquet(backup_path)
        # The row index distinguishes exact duplicates, so they can also be spread across files.
        indexed_df = backup_df.withColumn("_place", F.col("_metadata.row_index"))
        repartitioned_df = union_all(
            layout.divide(filter_isin(indexed_df, self.column, [value]), self.column)
            for value, layout in layouts.items()
        )
        sort_columns = next(iter(layouts.values())).order(self.column)
        # Spark would otherwise assign all single-file partitions to the same task.
        with overridden(self.spark, {"spark.sql.unionOutputPartitioning": "false"}):
            self._overwrite(
                repartitioned_df.drop("_place").sortWithinPartitions(*sort_columns)
            )

    def _admit(self, df: DataFrame, drift_policy: SchemaDriftPolicy) -> DataFrame:
        schema = self.schema()
        if schema is None:
            self.create(df.schema)
            return df
        df = conform_schema(df, schema, drift_policy)
        self.recover()
        if new_fields := df.schema.fields[len(schema) :]:
            self._add_columns(new_fields)
        return df


class _PathTable(PartitionedTable):
    """A path-based Parquet table. Its schema is stored as metadata to avoid reading footers."""

    def _folder(self) -> Folder:
        return Folder(self.spark, self.location)

    def schema(self) -> StructType | None:
        folder = self._folder()
        if schema_json := folder.note("schema"):
            return StructType.fromJson(schema_json)
        if folder.names():
            return (
                self.spark.read.option("mergeSchema", True)
                .parquet(self.location)
                .schema
            )
        return None

    def create(self, schema: StructType) -> None:
        if self.schema() is not None:
            raise FileExistsError(f"there is already a table at {self.location}")
        self._folder().add_note("schema", schema.jsonValue())

    def read(self) -> DataFrame:
        schema = self._existing_schema()
        return (
            self.spark.read.schema(schema).parquet(self.location).select(*schema.names)
        )

    def partitions(self, partition_values: Sequence[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing the table's other partition directories."""
        folder = self._folder()
        schema = self._existing_schema()
        partition_dirs = [
            name for name in map(self._name_of, partition_values) if folder.has(name)
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(
            *(f"{self.location}/{name}" for name in partition_dirs)
        ).select(*schema.names)

    def _existing_schema(self) -> StructType:
        if (schema := self.schema()) is None:
            raise FileNotFoundError(f"there is no table at {self.location}")
        return schema

    def _name_of(self, partition_value: PartitionValue) -> str:
        if type(partition_value) not in (date, int):
            raise TypeError(
                f"a partition is named by a date or an integer, not by {partition_value!r}"
            )
        return f"{self.column}={partition_value}"

    def _add_columns(self, fields: list[StructField]) -> None:
        self._folder().add_note(
            "schema", StructType(self.schema().fields + fields).jsonValue()
        )

    def _append(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy(self.column).parquet(self.location)

    def _overwrite(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.column).parquet(self.location)

    def _clear(self, partition_value: PartitionValue) -> None:
        partition_dir = self._name_of(partition_value)
        if self._folder().has(partition_dir):
            empty_df = empty_table(self.spark, self.schema()).drop(self.column)
            empty_df.write.mode("overwrite").parquet(f"{self.location}/{partition_dir}")


class _CatalogTable(PartitionedTable):
    """A table registered in the session catalog."""

    def _folder(self) -> Folder:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.location}").collect()
        return Folder(
            self.spark, {row.col_name: row.data_type for row in details}["Location"]
        )

    def schema(self) -> StructType | None:
        return (
            self.read().schema
            if self.spark.catalog.tableExists(self.location)
            else None
        )

    def create(self, schema: StructType) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.location} ({schema.toNullable().toDDL()}) "
            f"USING parquet PARTITIONED BY (`{self.column}`)"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.location)

    def _add_columns(self, fields: list[StructField]) -> None:
        columns_ddl = StructType(fields).toNullable().toDDL()
        self.spark.sql(f"ALTER TABLE {self.location} ADD COLUMNS ({columns_ddl})")

    def _append(self, df: DataFrame) -> None:
        df.select(*self.read().columns).write.insertInto(self.location)

    def _overwrite(self, df: DataFrame) -> None:
        # ``insertInto`` matches columns by position and ignores the writer's own overwrite option.
        with overridden(
            df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            df.select(*self.read().columns).write.insertInto(
                self.location, overwrite=True
            )

    def _clear(self, partition_value: PartitionValue) -> None:
        sql_over_views(
            self.spark,
            f"INSERT OVERWRITE TABLE {self.location} PARTITION (`{self.column}` = :value) "
            "SELECT * FROM IDENTIFIER(:no_rows)",
            {"no_rows": empty_table(self.spark, self.schema()).drop(self.column)},
            {"value": str(partition_value)},
        )


def open_table(
    spark: SparkSession, location: str, partition_column: str
) -> PartitionedTable:
    """Return a table handle for a path or catalog name, without performing any I/O."""
    table_cls = _PathTable if is_path(validate_location(location)) else _CatalogTable
    return table_cls(spark, location, partition_column)
