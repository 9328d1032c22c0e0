"""Schema drift handling for table writes."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaDriftPolicy(Enum):
    """``STRICT`` requires the same columns. ``MERGE`` adds new ones and null-fills missing ones."""

    STRICT = "strict"
    MERGE = "merge"


class SchemaDriftError(ValueError):
    """A batch does not match the table schema. ``differences`` maps columns to their mismatch."""

    def __init__(self, differences: dict[str, str]) -> None:
        self.differences = differences
        details = "; ".join(
            f"{column} {problem}" for column, problem in differences.items()
        )
        super().__init__(f"the batch does not fit the table: {details}")


def conform_schema(
    df: DataFrame, target_schema: StructType, drift_policy: SchemaDriftPolicy
) -> DataFrame:
    """Reorder the columns of ``df`` to match ``target_schema``, with any allowed new columns last.

    Columns are matched by name. Type changes are rejected under both policies, because Spark would
    otherwise cast silently or write files with incompatible schemas.
    """
    target_types = {
        field.name: field.dataType.simpleString() for field in target_schema
    }
    source_types = dict(df.dtypes)
    new_columns = [name for name in source_types if name not in target_types]
    missing_columns = [name for name in target_types if name not in source_types]

    differences = {
        name: f"is {source_types[name]} but must be {expected_type}"
        for name, expected_type in target_types.items()
        if source_types.get(name, expected_type) != expected_type
    }
    if drift_policy is SchemaDriftPolicy.STRICT:
        differences |= dict.fromkeys(new_columns, "is new") | dict.fromkeys(
            missing_columns, "is missing"
        )
    if differences:
        raise SchemaDriftError(differences)

    null_columns = {
        name: F.lit(None).cast(target_schema[name].dataType).alias(name)
        for name in missing_columns
    }
    return df.select(
        *(null_columns.get(name, name) for name in target_types), *new_columns
    )
