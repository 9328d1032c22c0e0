"""Shared validation and write logic for the report jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.quality.checks import Check, QualityError, enforce_checks
from showtally.quality.suite import CheckSpec
from showtally.sinks.drift import SchemaDriftPolicy
from showtally.sinks.partitioned import FileLayout, PartitionedTable
from showtally.sinks.upkeep import compact_partitions
from showtally.workspace import materialize

log = logging.getLogger(__name__)


def with_run_timestamp(
    df: DataFrame, *columns: Column | str, run_ts: datetime | None
) -> DataFrame:
    """Select ``columns`` and add ``run_ts``, using the current timestamp if it is ``None``."""
    timestamp_col = F.current_timestamp() if run_ts is None else F.lit(run_ts)
    return df.select(*columns, timestamp_col.alias("run_ts"))


def reconcile_write(
    table: PartitionedTable, expected_counts: Mapping[date, int]
) -> None:
    """Read the partitions back and raise ``QualityError`` on a row count mismatch."""
    actual_counts = dict(
        table.partitions(list(expected_counts)).groupBy(table.column).count().collect()
    )
    for partition, expected in expected_counts.items():
        if (actual := actual_counts.get(partition, 0)) != expected:
            raise QualityError(
                f"{table.location} has {actual} rows for {partition}, but {expected} were computed"
            )


@dataclass(frozen=True)
class Report:
    """A report's quality checks and write settings, shared by all run modes.

    ``gate`` returns the built-in checks for one period given ``top_n``, which may be a column. If
    ``large`` is set, partitions are compacted after each write and their row counts are reconciled.
    """

    name: str
    partition: str
    gate: Callable[[Column | int | None], list[Check]]
    drift: SchemaDriftPolicy = SchemaDriftPolicy.STRICT
    layout: FileLayout = FileLayout()
    large: bool = False

    def publish(
        self,
        table: PartitionedTable,
        rows: DataFrame,
        period: date,
        top_n: int | None = None,
        declared: Sequence[CheckSpec] = (),
    ) -> DataFrame:
        """Validate ``rows``, overwrite the partition for ``period`` and return the written rows.

        Nothing is written if a built-in or declared check fails.
        """
        all_checks = [
            *self.gate(top_n),
            *(spec.check_for(rows.schema) for spec in declared),
        ]
        rows = materialize(rows)
        self.store(
            table,
            rows,
            {period: enforce_checks(rows, all_checks, f"{self.name} of {period}")},
        )
        return table.partitions([period])

    def store(
        self, table: PartitionedTable, rows: DataFrame, row_counts: Mapping[date, int]
    ) -> None:
        """Overwrite partitions with ``rows``, clearing any whose expected row count is zero.

        ``row_counts`` maps each period being replaced to its number of rows in ``rows``.
        """
        table.overwrite_partitions(rows, self.drift, self.layout)
        for period, row_count in row_counts.items():
            if not row_count:
                table.replace_partition(rows.limit(0), period, self.drift)
        if self.large and row_counts:
            compact_partitions(table, list(row_counts))
            reconcile_write(table, row_counts)


@dataclass(frozen=True)
class BackfillResult:
    """The published rows of a backfill, and the periods that failed or passed with warnings."""

    rows: DataFrame
    failed: list[date] = field(default_factory=list)
    warned: list[date] = field(default_factory=list)

    def logged(self, job: str) -> BackfillResult:
        for status, periods in (("failed", self.failed), ("warned", self.warned)):
            if periods:
                log.warning(
                    "%s backfill %s: %s", job, status, ", ".join(map(str, periods))
                )
        return self
