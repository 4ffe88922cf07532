"""Recommend host cities that an athlete has not raced in yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    col,
    collect_list,
    concat,
    count,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)

from largada.analytics.views import with_athlete, with_race
from largada.models.seasons import get_latest_seasons, recency_weight
from largada.operators.groups import build_lookup_table
from largada.sources.tables import Tables
from largada.sources.workspace import Workspace

# Yearly decay factor. The race calendar changes, so recent visits are far more predictive than old ones.
VISIT_DECAY = 0.3


def city_recommendations(tables: Tables, choices: int = 5) -> DataFrame:
    """Return the top ``choices`` unvisited cities per athlete, trained on all seasons before the latest.

    An athlete's home is the city they raced in for the most years. Cities popular among athletes with the
    same home rank first, followed by the most popular overall. This needs one row per visit and no athlete
    or city pairs, and array sizes are bounded by the number of cities.
    """
    results = with_athlete(tables["race_results"]).transform(with_race, tables)
    workspace = Workspace(results.sparkSession, "recommendations")
    visits = workspace.keep(
        results.select("athlete", "city_id", "race_year").distinct()
    )
    (latest_season,) = get_latest_seasons(visits)
    athletes = workspace.keep(
        visits.filter(col("race_year") < latest_season)
        .groupBy("athlete", "city_id")
        .agg(
            count("*").alias("years"),
            F.sum(recency_weight(latest_season, VISIT_DECAY)).alias("weight"),
        )
        .groupBy("athlete")
        .agg(collect_list(struct("years", "weight", "city_id")).alias("visited"))
        .withColumn("home", array_max("visited")["city_id"])
    )
    weighted_visits = athletes.select("home", inline("visited"))
    city_weights = workspace.keep(
        weighted_visits.groupBy("home", "city_id").agg(F.sum("weight").alias("weight"))
    )
    popular_by_home = build_lookup_table(
        city_weights, ["home"], _cities_by_weight().alias("nearby")
    )
    popular_overall = (
        city_weights.groupBy("city_id")
        .agg(F.sum("weight").alias("weight"))
        .agg(_cities_by_weight())
        .scalar()
    )

    # Take enough from each ranking that ``choices`` candidates remain after excluding visited cities.
    num_candidates = size("visited") + choices
    candidates = concat(
        F.slice("nearby", 1, num_candidates),
        F.slice(popular_overall, 1, num_candidates),
    )
    top_cities = F.slice(array_except(candidates, col("visited.city_id")), 1, choices)
    recommendations = athletes.join(popular_by_home, "home").select(
        "athlete", posexplode(top_cities).alias("index", "city_id")
    )
    return recommendations.selectExpr("athlete", "index + 1 AS choice", "city_id")


def _cities_by_weight() -> Column:
    """Collect city ids by descending weight, then id. Rounding keeps ties independent of summation order."""
    return sort_array(collect_list(struct(-F.round("weight", 6), "city_id")))["city_id"]
