from datetime import date

import pytest
from pyspark.sql import functions as F

from showtally.functions import dates
from showtally.parameters import Period, parse_date, require_positive
from showtally.sources.tables import validate_location
from tests.support import make_df, tuples


@pytest.mark.parametrize(
    "text",
    ["2024-02-30", "2024-2-3", "20240203", "2024-W05-6", "2024-02-03\n", "", None],
)
def test_parse_date_rejects_invalid_dates_and_formats(text):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        parse_date(text)


def test_parse_date_trims_surrounding_spaces():
    assert parse_date(" 2024-02-29 ") == date(2024, 2, 29)


@pytest.mark.parametrize("value", [0, -3, True, 1.5, "3", None])
def test_counts_must_be_positive_integers(value):
    with pytest.raises(ValueError, match="top_n"):
        require_positive(value, "top_n")


@pytest.mark.parametrize("name", ["", "a b", "a;b", "a.b.c.d", "`a`", "a\n", "1a"])
def test_validate_location_rejects_unsafe_table_names(name):
    with pytest.raises(ValueError, match="safe table name"):
        validate_location(name)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before the first"):
        Period.through("2024-01-02", "2024-01-01")


def test_periods_handle_year_boundaries_and_leap_days():
    assert Period.week_before(date(2025, 1, 1)) == Period.through(
        "2024-12-23", "2024-12-29"
    )
    assert Period.week_before(date(2024, 1, 21)) == Period.week_before(
        date(2024, 1, 15)
    )
    assert Period.month_before(date(2024, 3, 31)) == Period.through(
        "2024-02-01", "2024-02-29"
    )
    assert Period.month_before(date(2024, 1, 1)) == Period.through(
        "2023-12-01", "2023-12-31"
    )


def test_period_expressions_match_python_periods(spark):
    day = F.col("day")
    days_df = spark.range(1).select(
        F.explode(
            dates.days_in_period(Period.through("2023-12-01", "2025-01-31"))
        ).alias("day")
    )
    periods_df = days_df.select(
        day,
        dates.previous_day(day),
        dates.previous_iso_week(day),
        dates.previous_month(day),
    )
    for today, *actual in periods_df.collect():
        expected = [
            Period.day_before(today),
            Period.week_before(today),
            Period.month_before(today),
        ]
        assert [Period(*period) for period in actual] == expected


def test_slot_start_ignores_dst_transition_in_session_time_zone(spark, cramped):
    df = make_df(spark, "at timestamp_ntz", [("2024-03-10 02:59:59.999999",)])
    assert tuples(df.select(dates.slot_start(F.col("at"), 30))) == [
        ("2024-03-10 02:30:00",)
    ]
