"""Calendar expressions. On zone-less timestamps none depends on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from showtally.parameters import DATE_PATTERN, Period

_MIN_DATE = "0001-01-01"


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes."""
    return F.lit(timedelta(minutes=count))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return F.trunc(day, "month")


def start_of_day(day: Column | str) -> Column:
    """The first instant of ``day``, as a zone-less timestamp."""
    return F.to_date(day).cast("timestamp_ntz")


def slot_number(ts: Column, slot_minutes: int) -> Column:
    """Return the index of the fixed-width time slot of ``slot_minutes`` that contains ``ts``."""
    return F.call_function(
        "div", ts - start_of_day(F.lit(_MIN_DATE)), minutes(slot_minutes)
    )


def slot_start(ts: Column, slot_minutes: int) -> Column:
    """Return the start timestamp of the time slot that contains ``ts``."""
    return start_of_day(F.lit(_MIN_DATE)) + minutes(slot_minutes) * slot_number(
        ts, slot_minutes
    )


def days_since(day: Column | str, as_of: Column | str) -> Column:
    """Return whole days from ``day`` to ``as_of``: negative if ``day`` is later, null if null."""
    return F.datediff(as_of, day)


def days_in_period(period: Period) -> Column:
    """Return an array of all dates in ``period``."""
    return F.sequence(F.lit(period.start), F.lit(period.last))


def parse_strict_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null unless it is a valid date in YYYY-MM-DD format."""
    is_well_formed = text.rlike(rf"\A(?!0000){DATE_PATTERN}\z")
    return F.when(is_well_formed, text.try_cast("date"))


def single_day_period(day: Column) -> Column:
    """Return the half-open period covering only ``day``."""
    return _period_struct(day, F.date_add(day, 1))


def previous_day(day: Column) -> Column:
    """Return the half-open period covering the day before ``day``."""
    return single_day_period(F.date_sub(day, 1))


def previous_iso_week(day: Column) -> Column:
    """Return the half-open period of the last complete Monday-to-Sunday week before ``day``."""
    return _period_struct(F.date_sub(week_start(day), 7), week_start(day))


def previous_month(day: Column) -> Column:
    """Return the half-open period of the last complete calendar month before ``day``."""
    return _period_struct(F.add_months(month_start(day), -1), month_start(day))


def _period_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("period_start"), end.alias("period_end"))
