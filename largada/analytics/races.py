"""Race calendar and turnout reports by location and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    grouping,
    grouping_id,
    lit,
    month,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from largada.analytics.views import (
    get_dated_races,
    described,
    compute_race_turnouts,
    with_place,
)
from largada.functions.dates import iso_weekday
from largada.functions.numbers import null_if_negative
from largada.sources.tables import Tables


def build_race_catalog(tables: Tables) -> DataFrame:
    """Return one denormalized row per race, with its location, date and distances in ascending order."""
    race_distances = (
        tables["modalities"]
        .groupBy("race_id")
        .agg(
            sort_array(collect_list(struct("distance", "finishers"))).alias(
                "distances"
            ),
            F.sum(null_if_negative("finishers")).alias("total_finishers"),
        )
    )
    return described(
        tables["races"].join(race_distances, "race_id", "left"), tables
    ).select(
        "race_id",
        "slug",
        "race_name",
        "city_name",
        "state_code",
        "state_name",
        "race_date",
        "day_of_week",
        "is_holiday",
        coalesce("distances", array()).alias("distances"),
        "total_finishers",
    )


def compute_finisher_totals(tables: Tables) -> DataFrame:
    """Roll up race, modality and listed finisher counts by state, month and distance; ``depth`` is the rollup level.

    A race has one state and one month, so counting it only at its shortest distance makes race counts
    additive. Subtotals can then be computed from the finest-grain aggregates instead of from every row.
    """
    keys = ["state_code", "month_start", "distance"]
    base_totals = (
        tables["modalities"]
        .groupBy("race_id", "distance")
        .agg(
            count("*").alias("modality_count"),
            F.sum(null_if_negative("finishers")).alias("finishers"),
        )
        .withColumn(
            "is_shortest",
            col("distance") == F.min("distance").over(Window.partitionBy("race_id")),
        )
        .join(tables["races"], "race_id", "left")
        .transform(described, tables)
        .withColumn("month_start", trunc("race_date", "month"))
        .groupBy(*keys)
        .agg(
            count("*").alias("races_offering"),
            count_if("is_shortest").alias("races_once"),
            F.sum("modality_count").alias("modality_count"),
            F.sum("finishers").alias("finishers"),
        )
    )
    is_distance_level = grouping("distance") == 0
    totals = base_totals.rollup(*keys).agg(
        (len(keys) - bit_count(grouping_id())).alias("depth"),
        when(is_distance_level, F.sum("races_offering"))
        .otherwise(F.sum("races_once"))
        .alias("race_count"),
        F.sum("modality_count").alias("modality_count"),
        F.sum("finishers").alias("finishers"),
    )
    return totals.select("depth", *keys, "race_count", "modality_count", "finishers")


def compute_city_growth(tables: Tables) -> DataFrame:
    """Count races and listed finishers per city and year, with year-over-year finisher growth and state share."""
    city_years = (
        get_dated_races(tables)
        .join(compute_race_turnouts(tables), "race_id", "left")
        .groupBy("city_id", "race_year")
        .agg(
            count("*").alias("race_count"),
            zeroifnull(F.sum("turnout")).alias("finishers"),
        )
        .transform(with_place, tables)
    )
    prior_year_window = (
        Window.partitionBy("city_id").orderBy("race_year").rangeBetween(-1, -1)
    )
    state_window = Window.partitionBy("state_code", "race_year")
    return city_years.select(
        "city_id",
        "race_year",
        "state_code",
        "race_count",
        "finishers",
        try_divide("finishers", F.sum("finishers").over(prior_year_window)).alias(
            "growth"
        ),
        try_divide("finishers", F.sum("finishers").over(state_window)).alias(
            "state_share"
        ),
    )


def compute_turnout_by_day(tables: Tables, holidays: DataFrame) -> DataFrame:
    """Aggregate race counts and turnout by month, weekday and holiday status at the race's location."""
    holiday_dates = holidays.selectExpr(
        "holiday_date AS race_date", "state_code"
    ).distinct()
    national_holidays = holiday_dates.filter("state_code IS NULL").selectExpr(
        "race_date", "true AS off_nationwide"
    )
    on_holiday = col("is_holiday") | coalesce(
        "off_nationwide", "off_in_state", lit(False)
    )
    return (
        get_dated_races(tables)
        .transform(with_place, tables, "left")
        .join(national_holidays, "race_date", "left")
        .join(
            holiday_dates.withColumn("off_in_state", lit(True)),
            ["race_date", "state_code"],
            "left",
        )
        .join(compute_race_turnouts(tables), "race_id", "left")
        .groupBy(
            month("race_date").alias("race_month"),
            iso_weekday("race_date").cast("int").alias("day_of_week"),
            on_holiday.alias("on_holiday"),
        )
        .agg(
            count("*").alias("race_count"),
            F.sum("turnout").alias("finishers"),
            avg("turnout").alias("mean_turnout"),
        )
    )
