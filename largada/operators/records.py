"""Normalization and row-level validation of race records.

All functions operate row by row on the record columns: ``slug``, ``race_name``, ``race_year``,
``race_month``, ``race_day``, ``city_name``, ``state_code`` and ``distances``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    lit,
    reverse,
    size,
    struct,
    transform,
    when,
)

from largada.functions.dates import calendar_date, has_all_parts
from largada.functions.numbers import is_integer
from largada.functions.places import UNKNOWN_NAME, stored_city_name, stored_state_code
from largada.functions.text import slug_hash, strip, strip_or_empty
from largada.operators.groups import prevent_filter_pushdown
from largada.schema import CITIES, MODALITIES, RACES
from largada.sources.tables import ensure_parallelism

MISSING_SLUG = "missing_slug"


def normalize(records: DataFrame) -> DataFrame:
    """Trim text columns, apply the location defaults, and add ``hash_slug`` and ``race_date``."""
    return records.withColumns(
        {
            "slug": strip_or_empty("slug"),
            "hash_slug": slug_hash("slug"),
            "race_name": strip_or_empty("race_name"),
            "state_code": stored_state_code("state_code"),
            "city_name": stored_city_name("city_name"),
            "race_date": calendar_date(*_date_parts()),
        }
    )


def with_state_names(normalized_df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Add ``state_name``, defaulting to ``UNKNOWN_NAME`` for codes missing from the lookup."""
    joined_df = normalized_df.join(state_names, "state_code", "left")
    return joined_df.select(
        *normalized_df.columns,
        coalesce("state_name", lit(UNKNOWN_NAME)).alias("state_name"),
    )


def check(records: DataFrame) -> DataFrame:
    """Normalize and validate records, adding ``items`` (usable distances) and ``fault`` (first error or null)."""
    return (
        normalize(records)
        .withColumn("items", usable_items())
        .withColumn("fault", _first_validation_error())
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the normalized records that satisfy the store's constraints."""
    return prevent_filter_pushdown(
        check(ensure_parallelism(records, "seq")), "fault"
    ).filter(col("fault").isNull())


def usable_items() -> Column:
    """Return the items with an integer km as ``array<struct<distance, finishers>>``, including duplicates.

    Other items are silently dropped. An integer that overflows becomes a null distance.
    """
    integer_items = F.filter(
        coalesce("distances", array()), lambda item: is_integer(strip(item["km"]))
    )
    return transform(
        integer_items,
        lambda item: struct(
            strip(item["km"]).try_cast("int").alias("distance"),
            item["finishers"].alias("finishers"),
        ),
    )


def deduplicate_distances(items: Column) -> Column:
    """Return one ``struct<distance, finishers, items>`` per distance, keeping the last ``finishers`` even if null."""
    distances = items["distance"]

    def merge_duplicates(distance: Column) -> Column:
        pos_from_end = array_position(reverse(distances), distance).cast("int")
        return struct(
            distance.alias("distance"),
            element_at(items["finishers"], -pos_from_end).alias("finishers"),
            (size(distances) - size(array_remove(distances, distance))).alias("items"),
        )

    return transform(array_distinct(distances), merge_duplicates)


def _date_parts() -> list[Column]:
    return [col(part) for part in ("race_year", "race_month", "race_day")]


def _first_validation_error() -> Column:
    slug = col("slug")
    name = col("race_name")
    city = col("city_name")

    def has_invalid_item(field: str) -> Column:
        return exists("items", lambda item: MODALITIES[field].refuses(item[field]))

    return (
        when(slug == "", MISSING_SLUG)
        .when(CITIES["city_name"].exceeds_limit(city), "city_too_long")
        .when(~has_all_parts(*_date_parts()), "date_incomplete")
        .when(col("race_date").isNull(), "date_invalid")
        .when(
            RACES["slug"].exceeds_limit(slug) | RACES["race_name"].exceeds_limit(name),
            "text_too_long",
        )
        .when(has_invalid_item("distance"), "distance_check")
        .when(has_invalid_item("finishers"), "finishers_check")
        .when(concat(slug, name, city, "state_code").rlike(r"\x00"), "nul_character")
    )
