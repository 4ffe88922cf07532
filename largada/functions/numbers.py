"""Parse numbers and durations scraped from race sites. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_substr,
    replace,
    substring,
    substring_index,
    when,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DURATION_PATTERN = r"\A\+?[0-9]{1,3}(:[0-5][0-9]){1,2}\z"


def is_integer(text: Column) -> Column:
    """Check whether the entire string is an optional sign followed by ASCII digits, with no range check."""
    return text.rlike(INTEGER_PATTERN)


def strict_int(text: Column) -> Column:
    """Parse the entire string as a 32-bit integer, or return null if it is malformed or out of range."""
    return when(is_integer(text), text.try_cast("int"))


def grouped_int(text: Column) -> Column:
    """Parse the first number in the string, treating dots as thousands separators: '1.234' is 1234."""
    return replace(regexp_substr(text, lit("[0-9.]+")), lit(".")).try_cast("bigint")


def duration_seconds(text: Column) -> Column:
    """Convert 'minutes:seconds' or 'hours:minutes:seconds' to seconds, allowing a leading '+' for time gaps."""
    leading_field = substring_index(text, ":", 1).try_cast("int").cast("bigint")
    has_hours = substring(text, -6, 1) == ":"
    minutes = when(
        has_hours, leading_field * 60 + substring(text, -5, 2).try_cast("int")
    ).otherwise(leading_field)
    return when(
        text.rlike(DURATION_PATTERN),
        minutes * 60 + substring(text, -2, 2).try_cast("int"),
    )


def null_if_negative(count: Column | str) -> Column:
    """Replace negative counts, which are invalid, with null."""
    count = col(count) if isinstance(count, str) else count
    return when(count >= 0, count)
