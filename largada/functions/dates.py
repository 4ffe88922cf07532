"""Column expressions for building dates from separately scraped year, month and day values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    last_day,
    lit,
    make_date,
    nullifzero,
    unix_seconds,
    weekday,
    when,
)

# Portuguese month abbreviations in calendar order.
MONTHS = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

SECONDS_PER_DAY = 86_400


def month_number(abbreviation: Column) -> Column:
    """Map a lowercase month abbreviation to 1-12, or null if it is not recognized."""
    return nullifzero(array_position(lit(list(MONTHS)), abbreviation)).cast("int")


def has_all_parts(year: Column, month: Column, day: Column) -> Column:
    return year.isNotNull() & month.isNotNull() & day.isNotNull()


def date_text(year: Column, month: Column, day: Column) -> Column:
    """Format the parts as YYYY-MM-DD without validating the date, so '2024-02-31' is allowed."""
    return when(
        has_all_parts(year, month, day),
        format_string("%04d-%02d-%02d", year, month, day),
    )


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date, or return null if it is invalid or outside the years 1 to 9999."""
    month_start = make_date(
        when(year.between(1, 9999), year), when(month.between(1, 12), month), lit(1)
    )
    valid_day = when(day.between(1, dayofmonth(last_day(month_start))), day)
    return date_add(month_start, valid_day - 1)


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return (weekday(date) + 1).cast("smallint")


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return the calendar dimension columns derived from a date."""
    return {
        "cal_day": dayofmonth(date).cast("smallint"),
        "cal_month": F.month(date).cast("smallint"),
        "cal_year": F.year(date).try_cast("smallint"),
        "day_of_week": iso_weekday(date),
    }


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
