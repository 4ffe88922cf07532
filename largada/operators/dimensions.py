"""Upserts for the dimension tables: states, cities, calendar dates and categories.

Each merge takes the existing table and the inserted rows, which have a unique ``serial``. A new member's
surrogate key is ``first_id`` plus the lowest serial among the rows that reference it, so ids are
deterministic across task retries. Every merge returns the full table with each row's change status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from largada.functions.dates import calendar_parts
from largada.functions.text import normalize_name
from largada.operators.groups import build_lookup_table
from largada.sources.tables import Tables


def build_id_lookup(
    dimension_df: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Map each natural key to its id, using the lowest id if a corrupt table has duplicate keys."""
    return build_lookup_table(dimension_df, key_cols, F.min(id_col).alias(id_col))


def merge_states(states: DataFrame, inserted: DataFrame, first_id: int) -> DataFrame:
    """Upsert states, overwriting stale names with the loaded ones. ``change`` is added, renamed or kept."""
    loaded_name = col("loaded_name")
    incoming_df = _aggregate_dimension_keys(
        inserted, ["state_code", col("state_name").alias("loaded_name")], first_id
    )
    return states.join(incoming_df, "state_code", "full").select(
        coalesce("state_id", "new_id").alias("state_id"),
        coalesce(loaded_name, "state_name").alias("state_name"),
        "state_code",
        _change("state_id", "renamed", loaded_name != col("state_name")),
    )


def merge_cities(cities: DataFrame, inserted: DataFrame, first_id: int) -> DataFrame:
    """Insert new cities, matching on exact name and ``state_id``. Existing rows never change. Adds ``is_new``."""
    key_cols = ["city_name", "state_id"]
    return cities.join(
        _aggregate_dimension_keys(inserted, key_cols, first_id), key_cols, "full"
    ).select(
        coalesce("city_id", "new_id").alias("city_id"),
        *key_cols,
        col("city_id").isNull().alias("is_new"),
    )


def canonicalize_city_names(
    inserted: DataFrame, order_cols: Sequence[str], tables: Tables
) -> DataFrame:
    """Replace each city name with its canonical spelling: the stored one, or else the first in the batch.

    Names are matched within a state, ignoring case, spacing and accents.
    """
    key_cols = ["state_code", "folded"]
    normalized_cols = {"folded": normalize_name("city_name")}
    stored_cities = tables["cities"].join(
        build_id_lookup(tables["states"], ["state_code"], "state_id"), "state_id"
    )
    # Stored cities take precedence: their arrival is null, and nulls sort first.
    candidates = inserted.select(
        "state_code", "city_name", struct(*order_cols).alias("arrival")
    )
    candidates = candidates.unionByName(
        stored_cities.select("state_code", "city_name"), allowMissingColumns=True
    )
    canonical_name = F.min(struct("arrival", "city_name"))["city_name"].alias(
        "city_name"
    )
    name_lookup = build_lookup_table(
        candidates.withColumns(normalized_cols), key_cols, canonical_name
    )
    return (
        inserted.withColumns(normalized_cols)
        .drop("city_name")
        .join(name_lookup, key_cols)
        .drop("folded")
    )


def merge_dates(
    calendar_dates: DataFrame, inserted: DataFrame, first_id: int
) -> DataFrame:
    """Upsert calendar dates, recomputing the weekday of each loaded date.

    Other stored values are preserved, notably manually set holiday flags. ``change`` is added, repaired or kept.
    """
    incoming_df = _aggregate_dimension_keys(
        inserted, [col("race_date").alias("cal_date")], first_id
    )
    date_parts = calendar_parts("cal_date")
    weekday = when(col("new_id").isNotNull(), date_parts.pop("day_of_week")).otherwise(
        col("day_of_week")
    )
    return calendar_dates.join(incoming_df, "cal_date", "full").select(
        coalesce("date_id", "new_id").alias("date_id"),
        "cal_date",
        *(coalesce(name, derived).alias(name) for name, derived in date_parts.items()),
        weekday.alias("day_of_week"),
        coalesce("is_holiday", lit(False)).alias("is_holiday"),
        _change("date_id", "repaired", weekday != col("day_of_week")),
    )


def merge_categories(
    categories: DataFrame, inserted: DataFrame, first_id: int
) -> DataFrame:
    """Insert new categories, matching on exact name across all races. Adds ``is_new`` and ``new_results``."""
    return categories.join(
        _aggregate_dimension_keys(inserted, ["category_name"], first_id),
        "category_name",
        "full",
    ).select(
        coalesce("category_id", "new_id").alias("category_id"),
        "category_name",
        col("category_id").isNull().alias("is_new"),
        zeroifnull("uses").alias("new_results"),
    )


def flag_holidays(calendar_dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Set ``is_holiday`` on nationwide holidays without clearing existing flags.

    Adds ``newly_flagged`` and ``states_off``, the number of states with a state holiday on that date.
    """
    holidays_by_date = holidays.groupBy(col("holiday_date").alias("cal_date")).agg(
        bool_or(col("state_code").isNull()).alias("nationwide"),
        count_distinct("state_code").cast("int").alias("states_off"),
    )
    is_nationwide = coalesce("nationwide", lit(False))
    holiday_cols = {
        "is_holiday": col("is_holiday") | is_nationwide,
        "newly_flagged": ~col("is_holiday") & is_nationwide,
        "states_off": zeroifnull("states_off"),
    }
    return (
        calendar_dates.join(holidays_by_date, "cal_date", "left")
        .withColumns(holiday_cols)
        .drop("nationwide")
    )


def _aggregate_dimension_keys(
    inserted: DataFrame, key_cols: Sequence[Column | str], first_id: int
) -> DataFrame:
    return inserted.groupBy(*key_cols).agg(
        (F.min("serial") + first_id).alias("new_id"), count("*").alias("uses")
    )


def _change(id_col: str, updated_label: str, is_updated: Column) -> Column:
    is_new = col(id_col).isNull()
    return (
        when(is_new, "added")
        .when(is_updated, updated_label)
        .otherwise("kept")
        .alias("change")
    )
