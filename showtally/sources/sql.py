"""Parameterized SQL queries over DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query that references tables as ``IDENTIFIER(:table)`` and parameters as ``:name``.

    Parameters are bound as typed literals, which prevents SQL injection. Each table is registered
    as a uniquely named temp view for this call only, so existing session views are unaffected.
    """
    view_names = {name: f"input_{uuid.uuid4().hex}" for name in tables}
    try:
        for name, view_name in view_names.items():
            tables[name].createTempView(view_name)
        return spark.sql(query, args={**(parameters or {}), **view_names})
    finally:
        for view_name in view_names.values():
            spark.catalog.dropTempView(view_name)
