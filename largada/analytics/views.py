"""Joins and name normalization shared by the reports.

Foreign keys may be orphaned, so each view documents whether unmatched rows are kept or dropped. No join uses
a broadcast hint: Spark broadcasts a side only after checking its size, and otherwise shuffles and splits
partitions skewed by a large race. Tables are joined one at a time, because Spark knows the size of a table
but can only estimate the size of a join result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, left, length, lower, substring, when

from largada.functions.numbers import null_if_negative
from largada.functions.text import NO_TEAM, name_key, slug_key, strip
from largada.sources.tables import Tables

# A slug ending in a year identifies one edition of a series.
EDITION_SLUG_PATTERN = r"-[0-9]{4}\z"
# Categories such as F4049 encode sex and age band; all others are open categories.
AGE_CATEGORY_PATTERN = r"\A[MF][0-9]{4}\z"


def with_date(races: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Join on ``date_id`` to add ``race_date``, ``race_year`` and the stored weekday and holiday flag."""
    dates = tables["calendar_dates"].selectExpr(
        "date_id",
        "cal_date AS race_date",
        "year(cal_date) AS race_year",
        "day_of_week",
        "is_holiday",
    )
    return races.join(dates, "date_id", how)


def with_place(races: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Join cities and states via ``city_id`` to add the city name, state code and state name."""
    return races.join(tables["cities"], "city_id", how).join(
        tables["states"], "state_id", how
    )


def with_race(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add race and date columns via each row's ``race_id``, dropping rows with no matching race or date."""
    return with_date(rows.join(tables["races"], "race_id"), tables)


def get_dated_races(tables: Tables) -> DataFrame:
    """Return races that have a matching calendar date."""
    return with_date(tables["races"], tables)


def described(races: DataFrame, tables: Tables) -> DataFrame:
    """Left join location and date columns, keeping all rows and leaving nulls for unmatched foreign keys."""
    return with_date(with_place(races, tables, "left"), tables, "left")


def compute_race_turnouts(tables: Tables) -> DataFrame:
    """Sum listed finishers as ``turnout`` for each race with modalities; null if no count is known."""
    return (
        tables["modalities"]
        .groupBy("race_id")
        .agg(F.sum(null_if_negative("finishers")).alias("turnout"))
    )


def get_timed_results(tables: Tables) -> DataFrame:
    """Return results with a positive finish time; untimed finishers are stored with a time of 0."""
    return tables["race_results"].filter("finish_s > 0")


def get_results_with_pace(tables: Tables) -> DataFrame:
    """Return timed results with a known, positive ``distance``, adding the exact ``pace`` in seconds per km."""
    distances = (
        tables["modalities"].filter("distance > 0").select("modality_id", "distance")
    )
    return (
        get_timed_results(tables)
        .join(distances, "modality_id")
        .withColumn("pace", expr("finish_s / distance"))
    )


def with_athlete(results: DataFrame) -> DataFrame:
    """Filter to results with a non-blank athlete name and add the normalized name as ``athlete``."""
    return results.filter(strip("athlete_name") != "").withColumn(
        "athlete", name_key("athlete_name")
    )


def with_team(results: DataFrame) -> DataFrame:
    """Filter to results with a team and add the normalized team name as ``team_key``."""
    team_results = results.filter(strip("team") != "").filter(
        lower(strip("team")) != NO_TEAM
    )
    return team_results.withColumn("team_key", name_key("team"))


def edition_columns() -> dict[str, Column]:
    """Parse ``series`` and ``edition_year`` from the race slug; both are null if it has no year suffix."""
    slug = when(slug_key("slug").rlike(EDITION_SLUG_PATTERN), slug_key("slug"))
    return {
        "series": left(slug, length(slug) - 5),
        "edition_year": substring(slug, -4, 4).cast("int"),
    }


def category_sex() -> Column:
    """Return 'M' or 'F' for an age category, otherwise null."""
    return when(
        col("category_name").rlike(AGE_CATEGORY_PATTERN),
        substring("category_name", 1, 1),
    )
