"""Find competing races: those in the same city, a few days apart, with at least one distance in common.

The data is skewed: one city may host a third of all races, so competitors are counted without enumerating
race pairs. Races with the same city, day and set of distances are grouped into one *offer*, and overlaps are
computed from the race counts per offer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    getbit,
    inline,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from largada.analytics.views import get_dated_races
from largada.operators.groups import build_lookup_table, top_k
from largada.sources.tables import Tables
from largada.sources.workspace import Workspace

OFFER_KEY = ["city_id", "day", "distances"]
# An offer with this many distances has 63 non-empty subsets. Longer lists are rare and are joined directly.
MAX_DISTANCES_FOR_SUBSETS = 6


def find_competing_races(tables: Tables, within_days: int = 7) -> DataFrame:
    """Return each dated race's competitor count (``rivals``) and nearest competitor by date; lowest id breaks ties."""
    distances = (
        tables["modalities"]
        .groupBy("race_id")
        .agg(sort_array(collect_set("distance")).alias("distances"))
    )
    race_days = get_dated_races(tables).select(
        "race_id", "city_id", unix_date("race_date").alias("day")
    )
    races = Workspace(race_days.sparkSession, "clashes").keep(
        race_days.join(distances, "race_id", "left")
    )

    offers = (
        races.filter(col("distances").isNotNull())
        .groupBy(*OFFER_KEY)
        .agg(count("*").alias("races"))
    )
    offers = offers.withColumn("is_long", size("distances") > MAX_DISTANCES_FOR_SUBSETS)
    overlap_terms = _count_overlaps_by_subsets(
        offers.filter("NOT is_long"), within_days
    ).unionByName(_count_long_list_overlaps(offers, within_days))
    # Subtract one to exclude each race's overlap with itself.
    competitor_counts = build_lookup_table(
        overlap_terms, OFFER_KEY, (F.sum("overlapping") - 1).alias("rivals")
    )
    return (
        races.join(competitor_counts, OFFER_KEY, "left")
        .join(_find_nearest_competing_races(races, within_days), "race_id", "left")
        .select(
            "race_id",
            zeroifnull("rivals").alias("rivals"),
            "nearest_race_id",
            "days_apart",
        )
    )


def _count_overlaps_by_subsets(offers: DataFrame, within_days: int) -> DataFrame:
    """Return signed terms that sum, per offer, to the number of races in its city and date range sharing a distance.

    Uses inclusion-exclusion: add the race counts for each single distance, subtract those for each pair, and so on.
    """
    subsets = transform(
        sequence(lit(1), expr("shiftleft(1, size(distances)) - 1")),
        lambda mask: F.filter("distances", lambda _, index: getbit(mask, index) == 1),
    )
    offer_subsets = offers.withColumn("subset", explode_outer(subsets))
    keys = ["city_id", "subset", "day"]
    date_window = (
        Window.partitionBy("city_id", "subset")
        .orderBy("day")
        .rangeBetween(-within_days, within_days)
    )
    subset_counts = offer_subsets.groupBy(*keys).agg(
        F.sum(F.sum("races")).over(date_window).alias("offering")
    )
    sign = when(size("subset") % 2 == 1, 1).otherwise(-1)
    return offer_subsets.join(subset_counts, keys).select(
        *OFFER_KEY, (sign * col("offering")).alias("overlapping")
    )


def _count_long_list_overlaps(offers: DataFrame, within_days: int) -> DataFrame:
    """Return terms for overlaps involving a long distance list, matching each pair on its shortest shared distance."""
    day_offsets = sequence(lit(-within_days), lit(within_days))
    probes = (
        offers.filter("is_long")
        .select(
            "city_id",
            struct(*OFFER_KEY, "races").alias("long"),
            explode("distances").alias("distance"),
        )
        .withColumn("shift", explode(day_offsets))
        .withColumn("day", col("long.day") + col("shift"))
    )
    matches = (
        offers.withColumn("distance", explode("distances"))
        .join(probes, ["city_id", "day", "distance"])
        .filter(
            col("distance") == array_min(array_intersect("distances", "long.distances"))
        )
    )
    probe_term = struct(
        *(f"long.{name}" for name in OFFER_KEY), col("races").alias("overlapping")
    )
    # Two long lists already match in both directions, so add the reverse count only for short lists.
    reverse_count = when(col("is_long"), 0).otherwise(col("long.races"))
    return matches.select(
        inline(
            array(probe_term, struct(*OFFER_KEY, reverse_count.alias("overlapping")))
        )
    )


def _find_nearest_competing_races(races: DataFrame, within_days: int) -> DataFrame:
    """Find each race's nearest competitor by date.

    Per city and distance, the only candidates are the two lowest ids on the same day and the lowest id on
    each of the previous and next race days.
    """
    keys = ["city_id", "distance", "day"]
    race_distances = races.select(
        "race_id", "city_id", "day", explode("distances").alias("distance")
    )
    date_window = Window.partitionBy("city_id", "distance").orderBy("day")
    first, second = (
        struct("day", col(name).alias("race_id")) for name in ("lowest", "second")
    )
    candidates = (
        top_k(race_distances, keys, ["race_id"], 2, "place")
        .groupBy(*keys)
        .agg(F.min("race_id").alias("lowest"), F.max("race_id").alias("second"))
        .withColumn(
            "others",
            array(
                first,
                second,
                lag(first).over(date_window),
                lead(first).over(date_window),
            ),
        )
    )
    days_apart = F.abs(col("other.day") - col("day"))
    other_id = col("other.race_id")
    return (
        race_distances.join(candidates, keys)
        .withColumn("other", explode("others"))
        .filter((other_id != col("race_id")) & (days_apart <= within_days))
        .groupBy("race_id")
        .agg(
            F.min(
                struct(
                    days_apart.alias("days_apart"), other_id.alias("nearest_race_id")
                )
            ).alias("nearest")
        )
        .select("race_id", "nearest.*")
    )
