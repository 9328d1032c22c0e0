"""Job parameter validation and reporting periods derived from a date."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(value: date | str, name: str = "date") -> date:
    """Parse a date object or a strict YYYY-MM-DD string, raising ``ValueError`` if invalid."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    error = ValueError(
        f"{name} must be a real date written as YYYY-MM-DD, not {value!r}"
    )
    if not isinstance(value, str) or not re.fullmatch(DATE_PATTERN, value.strip(" ")):
        raise error
    try:
        return date.fromisoformat(value.strip(" "))
    except ValueError:
        raise error from None


def require_positive(value: int, name: str) -> int:
    """Return ``value`` if it is a positive integer, otherwise raise ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {value!r}")
    return value


def today() -> date:
    """Return the current date in UTC, the time zone that all schedules use."""
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def through(cls, first: date | str, last: date | str) -> Period:
        """Return the period from ``first`` to ``last``, both inclusive."""
        first = parse_date(first, "first day")
        last = parse_date(last, "last day")
        if last < first:
            raise ValueError(f"the last day, {last}, is before the first, {first}")
        return cls(first, last + timedelta(days=1))

    @classmethod
    def day_before(cls, day: date) -> Period:
        return cls(day - timedelta(days=1), day)

    @classmethod
    def week_before(cls, day: date) -> Period:
        """Return the Monday-to-Sunday week before the one containing ``day``."""
        monday = day - timedelta(days=day.weekday())
        return cls(monday - timedelta(days=7), monday)

    @classmethod
    def week_of(cls, day: date) -> Period:
        monday = day - timedelta(days=day.weekday())
        return cls(monday, monday + timedelta(days=7))

    @classmethod
    def month_of(cls, day: date) -> Period:
        month_start = day.replace(day=1)
        return cls(month_start, (month_start + timedelta(days=31)).replace(day=1))

    @classmethod
    def month_before(cls, day: date) -> Period:
        return cls.month_of(day.replace(day=1) - timedelta(days=1))

    @property
    def last(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days

    def days(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.day_count)]


# Date range covered by the predefined daily queries.
REPORTING_HISTORY = Period.through("2023-12-01", "2024-03-31")
