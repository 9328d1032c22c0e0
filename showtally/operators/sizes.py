"""DataFrame size estimation for broadcast decisions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from showtally.settings import BROADCAST_BYTES, BROADCAST_ROWS, Setting

_SLOT_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast row and byte limits."""
    return required_block_count(df, BROADCAST_ROWS) == 1


def required_block_count(df: DataFrame, row_limit: Setting) -> int:
    """Return how many equal blocks ``df`` needs for each to fit within the broadcast limits."""
    spark = df.sparkSession
    row_bytes = sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        F.lit(0),
    )
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return math.ceil(
        max(
            1,
            row_count / row_limit.of(spark),
            (total_bytes or 0) / BROADCAST_BYTES.of(spark),
        )
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: a fixed-width slot plus any variable-length data."""
    variable_bytes = zero = F.lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        variable_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        variable_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        variable_bytes = F.array_size(value).cast("long") * _SLOT_BYTES
    elif isinstance(data_type, ArrayType):
        variable_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        variable_bytes = key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    return _SLOT_BYTES + F.coalesce(variable_bytes, zero)
