"""Declarative data quality checks, configured in a table or a JSON file."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from showtally.operators.aggregates import union_all
from showtally.quality import checks
from showtally.sources.folders import Folder
from showtally.sources.tables import empty_table

ERROR = "error"

_REPORT_SCHEMA = "check_name string, row_count bigint, observed bigint, status string"


class CheckSpec(NamedTuple):
    """Specification of an ``exact_count``, ``null_check``, ``range_check`` or ``unique_check``.

    A violated check warns if its ``severity`` is ``warn`` and fails otherwise.
    """

    check_type: str
    column_name: str | None = None
    expected: int | None = None
    min_value: int | None = None
    max_value: int | None = None
    severity: str | None = checks.FAIL

    def check_for(self, schema: StructType) -> checks.Check:
        """Build the check for ``schema``. Raises ``ValueError`` if the spec cannot be applied."""
        severity = checks.WARN if self.severity == checks.WARN else checks.FAIL
        check_type = self.check_type
        column = self.column_name
        if check_type == "exact_count" and self.expected is not None:
            return checks.row_count(exact=self.expected, severity=severity)
        if column in schema.names:
            if check_type == "null_check":
                return checks.not_null(column, severity)
            if check_type == "unique_check":
                return checks.unique(column, severity=severity)
            if check_type == "range_check" and isinstance(
                schema[column].dataType, IntegralType
            ):
                return checks.in_range(
                    column, self.min_value, self.max_value, severity=severity
                )
        raise ValueError(f"{self} cannot be checked on {schema.simpleString()}")


def read_check_specs(spark: SparkSession, path: str) -> dict[str, list[CheckSpec]]:
    """Read a JSON file that maps each report name to a list of check specs."""
    folder, _, filename = path.rpartition("/")
    config = json.loads(Folder(spark, folder or ".").read_file(filename))
    try:
        return {
            report: [CheckSpec(**spec) for spec in specs]
            for report, specs in config.items()
        }
    except (AttributeError, TypeError) as error:
        raise ValueError(f"{path} does not declare checks: {error}") from None


def run_suite(specs_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every check in ``specs_df`` against ``tables``.

    The specs are configuration, so they are collected to the driver first and then evaluated in
    one scan per table, plus one per uniqueness key. A spec that cannot be evaluated gets the
    status ``error`` and does not affect the other checks.
    """
    spec_rows = specs_df.where(F.col("table_name").isin(list(tables))).collect()
    reports = [empty_table(specs_df.sparkSession, _REPORT_SCHEMA)]
    for name, table in tables.items():
        valid_checks = [
            check.named(str(row.check_id))
            for row in spec_rows
            if row.table_name == name and (check := _build_check(row, table.schema))
        ]
        if valid_checks:
            reports.append(checks.run_checks(table, valid_checks))
    results = union_all(reports).select(
        F.col("check_name").cast("bigint").alias("check_id"), "observed", "status"
    )
    check_names = specs_df.select("check_id", "check_name")
    return check_names.join(results, "check_id", "left").fillna({"status": ERROR})


def _build_check(row: Row, schema: StructType) -> checks.Check | None:
    try:
        return CheckSpec(*(row[name] for name in CheckSpec._fields)).check_for(schema)
    except ValueError:
        return None
