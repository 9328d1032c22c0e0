"""Read tables by catalog name or path."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showtally.sources.schemas import CATALOG, PROFILES, SCHEMAS, SESSIONS, START_DAY

_IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]*"
_TABLE_NAME = re.compile(rf"{_IDENTIFIER}(\.{_IDENTIFIER}){{0,2}}")


def is_path(location: str) -> bool:
    """Return whether ``location`` is a path (contains a slash) rather than a catalog name."""
    return "/" in location


def validate_location(location: str) -> str:
    """Require a path or a ``[catalog.][schema.]table`` name made of unquoted identifiers."""
    if not is_path(location) and not _TABLE_NAME.fullmatch(location):
        raise ValueError(f"{location!r} is neither a path nor a safe table name")
    return location


def scan_table(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a catalog table or a Parquet path, applying ``schema`` if one is given."""
    if is_path(validate_location(location)):
        return (spark.read.schema(schema) if schema else spark.read).parquet(location)
    return (
        _apply_declared_schema(spark.table(location), schema)
        if schema
        else spark.table(location)
    )


def _apply_declared_schema(df: DataFrame, schema: str) -> DataFrame:
    declared_schema = StructType.fromDDL(schema)
    if missing_columns := [
        name for name in declared_schema.names if name not in df.columns
    ]:
        raise ValueError(
            f"an input table lacks the columns {', '.join(missing_columns)}"
        )
    return df.select(*declared_schema.names).to(declared_schema)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of ``table_name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return scan_table(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables from ``data_dir``."""
    return [load(spark, data_dir, table_name) for table_name in table_names]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class ViewingTables:
    """The sessions, profiles and content catalog tables used by reports, each by name or path."""

    spark: SparkSession
    sessions_location: str
    profiles_location: str
    catalog_location: str

    def __post_init__(self) -> None:
        for location in (
            self.sessions_location,
            self.profiles_location,
            self.catalog_location,
        ):
            validate_location(location)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> ViewingTables:
        return cls(
            spark,
            *(table_path(data_dir, name) for name in (SESSIONS, PROFILES, CATALOG)),
        )

    @classmethod
    def in_schema(cls, spark: SparkSession, schema_name: str) -> ViewingTables:
        return cls(
            spark, *(f"{schema_name}.{name}" for name in (SESSIONS, PROFILES, CATALOG))
        )

    def sessions(self) -> DataFrame:
        """Read the sessions, including ``start_day`` if the session loader wrote the table."""
        sessions_df = scan_table(self.spark, self.sessions_location)
        start_day_ddl = (
            f", {START_DAY} date" if START_DAY in sessions_df.columns else ""
        )
        return _apply_declared_schema(sessions_df, SCHEMAS[SESSIONS] + start_day_ddl)

    def profiles(self) -> DataFrame:
        return self._read(self.profiles_location, PROFILES)

    def catalog(self) -> DataFrame:
        return self._read(self.catalog_location, CATALOG)

    def _read(self, location: str, table_name: str) -> DataFrame:
        """Read a table, validating its columns so a missing one is not published as null."""
        return _apply_declared_schema(
            scan_table(self.spark, location), SCHEMAS[table_name]
        )
