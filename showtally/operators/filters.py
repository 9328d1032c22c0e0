"""Row filters shared by the reports. All of them are pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.dates import days_since
from showtally.parameters import Period
from showtally.sources.schemas import START_DAY


def filter_flag(df: DataFrame, column: str, value: bool) -> DataFrame:
    """Keep rows whose flag equals ``value``. A null flag matches neither value."""
    return df.where(F.col(column) == value)


def is_on_plan(plan: str, column: str = "subscription_plan") -> Column:
    """Return a case-insensitive predicate for profiles on ``plan``. Whitespace is not trimmed."""
    return F.lower(column) == plan.lower()


def filter_plan(
    df: DataFrame, plan: str, column: str = "subscription_plan"
) -> DataFrame:
    """Keep profiles on ``plan``."""
    return df.where(is_on_plan(plan, column))


def get_start_column(sessions: DataFrame) -> str:
    """Return the name of the column to use when filtering sessions by start date.

    Spark cannot skip files on a ``timestamp_ntz`` column, so the date partition column is preferred
    when present.
    """
    return START_DAY if START_DAY in sessions.columns else "session_start"


def filter_period(df: DataFrame, column: str, period: Period) -> DataFrame:
    """Keep rows whose date or timestamp falls within ``period``."""
    day = F.col(column).cast("date")
    return df.where((day >= period.start) & (day < period.end))


def filter_day(df: DataFrame, column: str, day: date) -> DataFrame:
    """Keep rows whose date or timestamp falls on ``day``."""
    return df.where(F.col(column).cast("date") == day)


def filter_isin(df: DataFrame, column: str, values: Iterable[date | int]) -> DataFrame:
    """Keep rows where ``column`` is one of ``values``.

    Values are passed as strings because PySpark cannot convert dates like 0001-01-01 to literals.
    """
    return df.where(F.col(column).isin([str(value) for value in values]))


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports pushdown."""
    for column in columns:
        df = df.where(F.col(column).isNotNull())
    return df


def filter_valid_measure(
    df: DataFrame, column: str = "duration_minutes", *, allow_zero: bool
) -> DataFrame:
    """Keep rows whose measure is positive, or non-negative if ``allow_zero`` is set."""
    return df.where(F.col(column) >= 0 if allow_zero else F.col(column) > 0)


def filter_stale_or_never(
    df: DataFrame, column: str, as_of: Column | str, days: int
) -> DataFrame:
    """Keep rows whose date is null or more than ``days`` days before ``as_of``."""
    return df.where(F.col(column).isNull() | (days_since(column, as_of) > days))
