"""Parse the location and distance lines of a race card. Whitespace must already be normalized.

A location line looks like ``Campinas - SP | 1.234 concluintes`` and a distance line like ``5K | 300 concluintes``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exists,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    substring,
    transform,
    when,
)

from largada.functions.numbers import grouped_int
from largada.functions.text import squeeze

# The city ends at the first hyphen followed by two uppercase letters, so "Mogi-Guaçu - SP" keeps its full name.
CITY_AND_STATE_PATTERN = r"(?s)\A.+?- *[A-Z]{2}"
# Matches the count between a pipe and "concluintes" (Portuguese for finishers).
FINISHERS_PATTERN = r"\| *[0-9.]+ *concluintes"
# Matches digits followed by "k" within word boundaries: "5k" and "10 k", but not "5km" or "4x5k".
KILOMETRES_PATTERN = r"(?<![\p{L}\p{N}_])([0-9]+) ?k(?![\p{L}\p{N}_])"


def parse_finisher_count(line: Column) -> Column:
    return grouped_int(regexp_extract(line, FINISHERS_PATTERN, 0))


def parse_location_fields(location_line: Column) -> dict[str, Column]:
    """Parse the city, state code and total finishers. The count is extracted even if the location is malformed."""
    line = replace(location_line, lit("&nbsp"), lit(" "))
    location = regexp_substr(line, lit(CITY_AND_STATE_PATTERN))
    return {
        "city_name": squeeze(regexp_replace(location, r"- *[A-Z]{2}\z", "")),
        "state_code": substring(location, -2, 2),
        "total_finishers": parse_finisher_count(line),
    }


def distance_items(lines: Column) -> Column:
    """Parse the lines containing a distance into ``array<struct<km, finishers>>``, in order; null if none match."""
    items = transform(
        lines,
        lambda line: struct(
            regexp_extract(lower(line), KILOMETRES_PATTERN, 1).alias("km"),
            parse_finisher_count(line).alias("finishers"),
        ),
    )
    has_distance = exists(lines, lambda line: lower(line).rlike(KILOMETRES_PATTERN))
    return when(has_distance, F.filter(items, lambda item: item["km"] != ""))
