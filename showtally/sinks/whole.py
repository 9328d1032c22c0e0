"""Full-refresh writes that overwrite an entire table on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from showtally.sources.folders import Folder
from showtally.sources.tables import validate_location, is_path


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite a path or catalog table with ``df`` and return the stored table.

    Only an existing table with the same columns is overwritten. Any other content raises
    ``FileExistsError``, so that a mistyped location cannot destroy unrelated data.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet")
    conflict_error = FileExistsError(
        f"{location} holds something other than this table"
    )
    if not is_path(validate_location(location)):
        if (
            spark.catalog.tableExists(location)
            and spark.table(location).columns != df.columns
        ):
            raise conflict_error
        writer.saveAsTable(location)
        return spark.table(location)

    if names := Folder(spark, location).names():
        only_part_files = all(
            name.startswith("part-") and name.endswith(".parquet") for name in names
        )
        if not only_part_files or spark.read.parquet(location).columns != df.columns:
            raise conflict_error
    writer.save(location)
    return spark.read.schema(df.schema).parquet(location)
