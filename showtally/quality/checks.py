"""Data quality checks, their batched evaluation and the quality gate that enforces them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.operators.aggregates import union_all

log = logging.getLogger(__name__)

PASS, WARN, FAIL = "pass", "warn", "fail"


class QualityError(RuntimeError):
    """Raised when a job fails a quality gate."""


@dataclass(frozen=True)
class Check:
    """A data quality check that computes a count and maps it to a status with ``grade``.

    It counts the rows where ``counted`` is true or, if ``repeats_of`` lists key columns, the key
    values that occur more than once.
    """

    name: str
    grade: Callable[[Column], Column]
    counted: Column | None = None
    repeats_of: tuple[str, ...] = ()

    def named(self, name: str) -> Check:
        return replace(self, name=name)


def row_count(
    *,
    exact: Column | int | None = None,
    fail_below: int = 0,
    warn_below: Column | int = 0,
    where: Column | None = None,
    severity: str = FAIL,
) -> Check:
    """Require an exact count, a hard minimum or a soft minimum of rows matching ``where``.

    ``severity`` is the status reported when the count differs from ``exact``.
    """

    def get_status(observed: Column) -> Column:
        status = F.when(observed < fail_below, FAIL)
        if exact is not None:
            status = status.when(observed != exact, severity)
        return status.when(observed < warn_below, WARN).otherwise(PASS)

    return Check("row_count", get_status, F.lit(True) if where is None else where)


def not_null(column: str, severity: str = FAIL) -> Check:
    """Require ``column`` to be non-null in every row. Empty strings are not treated as null."""
    return Check(
        f"{column}_not_null", _require_zero_violations(severity), F.col(column).isNull()
    )


def in_range(
    column: str,
    minimum: float | None = None,
    maximum: Column | float | None = None,
    *,
    strict_minimum: bool = False,
    null_fails: bool = False,
    severity: str = FAIL,
) -> Check:
    """Require values within inclusive bounds. ``strict_minimum`` excludes the lower bound."""
    value = F.col(column)
    out_of_range = value.isNull() if null_fails else F.lit(False)
    if minimum is not None:
        out_of_range |= value <= minimum if strict_minimum else value < minimum
    if maximum is not None:
        out_of_range |= value > maximum
    return Check(f"{column}_in_range", _require_zero_violations(severity), out_of_range)


def unique(*columns: str, severity: str = FAIL) -> Check:
    """Require a unique key, treating null as a value. Counts duplicated keys, not extra rows."""
    return Check(
        f"{'_'.join(columns)}_unique",
        _require_zero_violations(severity),
        repeats_of=columns,
    )


def _require_zero_violations(severity: str) -> Callable[[Column], Column]:
    if severity not in (WARN, FAIL):
        raise ValueError(f"severity must be {WARN!r} or {FAIL!r}, not {severity!r}")
    return lambda observed: F.when(observed == 0, PASS).otherwise(severity)


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Report ``check_name``, ``row_count``, ``observed`` and ``status`` per check and group.

    All row-level checks share one aggregation, and each uniqueness key adds another. Without
    ``by``, an empty table still produces results. If ``groups`` is given, exactly those values of
    ``by`` are reported, including any that have no rows.
    """
    reports = []
    for key in dict.fromkeys(check.repeats_of for check in checks):
        key_checks = [check for check in checks if check.repeats_of == key]
        if key:
            key_counts = df.groupBy(*by, *key).agg(F.count("*").alias("_rows"))
            key_checks = [
                replace(check, counted=F.col("_rows") > 1) for check in key_checks
            ]
            reports.append(
                _report(
                    key_counts,
                    key_checks,
                    by,
                    groups,
                    F.coalesce(F.sum("_rows"), F.lit(0)),
                )
            )
        else:
            reports.append(_report(df, key_checks, by, groups, F.count("*")))
    return union_all(reports)


def _report(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str],
    groups: DataFrame | None,
    rows: Column,
) -> DataFrame:
    count_exprs, result_structs = [], []
    for index, check in enumerate(checks):
        observed = F.col(f"_observed_{index}")
        count_exprs.append(F.count_if(check.counted).alias(f"_observed_{index}"))
        result_structs.append(
            F.struct(
                F.lit(check.name).alias("check_name"),
                "row_count",
                observed.alias("observed"),
                check.grade(observed).alias("status"),
            )
        )
    totals = df.groupBy(*by).agg(rows.alias("row_count"), *count_exprs)
    if groups is not None:
        totals = groups.join(totals, list(by), "left").fillna(
            0, totals.columns[len(by) :]
        )
    return totals.select(*by, F.inline(F.array(*result_structs)))


def enforce_checks(df: DataFrame, checks: Sequence[Check], label: str) -> int:
    """Log check warnings, raise :class:`QualityError` on any failure, and return the row count."""
    failures = []
    results = run_checks(df, checks).collect()
    for result in results:
        message = f"check {result.check_name} observed {result.observed}"
        if result.status == WARN:
            log.warning("%s: %s", label, message)
        elif result.status == FAIL:
            failures.append(message)
    if failures:
        raise QualityError(f"{label}: {'; '.join(failures)}")
    return results[0].row_count
