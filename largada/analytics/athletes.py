"""Athlete and team performance and participation over time.

Results have no athlete id, so athletes are identified by normalized name. Placeholder names can cause heavy
data skew, so every report aggregates an athlete's results by day or year before sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    get,
    lag,
    posexplode,
    sort_array,
    struct,
    when,
)

from largada.analytics.views import (
    category_sex,
    edition_columns,
    get_results_with_pace,
    get_timed_results,
    with_athlete,
    with_date,
    with_race,
    with_team,
)
from largada.functions.text import name_key, null_if_empty
from largada.sources.tables import Tables
from largada.sources.workspace import Workspace

# Minimum plausible pace in seconds per km, slightly faster than the road world records.
# The first applies to races of 3 km or more, the second to shorter races.
FASTEST_PACE_S = 150
FASTEST_SHORT_PACE_S = 130
SHORT_RACE_KM = 3


def rank_teams(tables: Tables) -> DataFrame:
    """Rank teams within each year by overall top-three places, then by number of finishes.

    Ranks are computed per distinct score and joined back, to avoid sorting all of a year's teams in one task.
    """
    results = with_team(tables["race_results"]).transform(with_race, tables)
    teams = results.groupBy("race_year", "team_key").agg(
        count("*").alias("finishes"),
        count_distinct(null_if_empty(name_key("athlete_name"))).alias("athletes"),
        count_distinct("race_id").alias("race_count"),
        count_if(col("overall_pos").between(1, 3)).alias("podiums"),
    )
    teams = Workspace(teams.sparkSession, "teams").keep(teams)
    score_keys = ["race_year", "podiums", "finishes"]
    rank_window = Window.partitionBy("race_year").orderBy(
        desc("podiums"), desc("finishes")
    )
    team_rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = teams.groupBy(*score_keys).count().withColumn("team_rank", team_rank)
    return teams.join(ranks, score_keys).select(*teams.columns, "team_rank")


def compute_personal_best_progression(tables: Tables) -> DataFrame:
    """Return personal bests by athlete, distance and date, with the improvement and days since the previous best."""
    return _find_improvements(
        with_race(with_athlete(_get_times_by_distance(tables)), tables),
        ["athlete", "distance"],
    )


def compute_record_progression(tables: Tables) -> DataFrame:
    """Return each date a series record was set for a distance and sex, with the athlete who set it.

    Impossibly fast times are excluded as timing errors, since they would mask every later record. The cutoff is
    a fixed pace rather than relative to other finishers, so a winner with a large lead still gets the record.
    """
    category_sexes = (
        tables["categories"].withColumn("sex", category_sex()).dropna(subset="sex")
    )
    min_pace = when(col("distance") < SHORT_RACE_KM, FASTEST_SHORT_PACE_S).otherwise(
        FASTEST_PACE_S
    )
    valid_results = get_results_with_pace(tables).filter(col("pace") >= min_pace)
    results = valid_results.join(category_sexes, "category_id").join(
        _get_editions(tables), "race_id"
    )
    return _find_improvements(
        with_date(results, tables), ["series", "distance", "sex"], "athlete_name"
    )


def compute_cohort_retention(tables: Tables) -> DataFrame:
    """Compute yearly athlete retention, with cohorts defined by each athlete's first race year."""
    athlete_years = (
        with_athlete(tables["race_results"])
        .transform(with_race, tables)
        .groupBy("athlete")
        .agg(collect_set("race_year").alias("years"))
    )
    return (
        athlete_years.select(
            array_min("years").alias("cohort_year"), explode("years").alias("race_year")
        )
        .groupBy("cohort_year", "race_year")
        .agg(count("*").alias("active_athletes"))
        .withColumn(
            "cohort_size",
            F.max("active_athletes").over(Window.partitionBy("cohort_year")),
        )
        .withColumn("retention", col("active_athletes") / col("cohort_size"))
    )


def count_returning_athletes(tables: Tables) -> DataFrame:
    """Count the athletes in each edition of a series who also ran the previous edition.

    To avoid an athlete-level self-join, each attendance carries the athlete's previous year in the series.
    The athlete counts as returning if that matches the year of the previous edition.
    """
    attendances = (
        with_athlete(tables["race_results"])
        .join(_get_editions(tables), "race_id")
        .groupBy("series", "athlete")
        .agg(sort_array(collect_set("edition_year")).alias("years"))
        .select("series", "years", posexplode("years").alias("index", "edition_year"))
        .groupBy(
            "series", "edition_year", get("years", col("index") - 1).alias("last_seen")
        )
        .count()
    )
    prior_window = (
        Window.partitionBy("series")
        .orderBy("edition_year")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_returning = col("last_seen") == col("previous_year")
    return (
        attendances.withColumn(
            "previous_year", F.max("edition_year").over(prior_window)
        )
        .groupBy("series", "edition_year", "previous_year")
        .agg(
            F.sum("count").alias("athletes"),
            F.sum(when(is_returning, col("count")).otherwise(0)).alias("returned"),
        )
        .withColumn(
            "previous_athletes",
            lag("athletes").over(Window.partitionBy("series").orderBy("edition_year")),
        )
        .filter(col("previous_year").isNotNull())
        .selectExpr(
            "series",
            "edition_year",
            "previous_year",
            "athletes",
            "previous_athletes",
            "returned",
            "returned / previous_athletes AS return_rate",
        )
    )


def _get_editions(tables: Tables) -> DataFrame:
    return (
        tables["races"]
        .withColumns(edition_columns())
        .filter(col("edition_year").isNotNull())
    )


def _get_times_by_distance(tables: Tables) -> DataFrame:
    return get_timed_results(tables).join(
        tables["modalities"].select("modality_id", "distance"), "modality_id"
    )


def _find_improvements(
    results: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return the fastest result per group and date, if it beats all of the group's earlier results."""
    result_cols = ["result_id", *extra_cols, "finish_s"]
    daily_bests = (
        results.groupBy(*keys, "race_date")
        .agg(F.min(struct("finish_s", "result_id", *extra_cols)).alias("fastest"))
        .select(*keys, "race_date", *(f"fastest.{name}" for name in result_cols))
    )
    date_window = Window.partitionBy(*keys).orderBy("race_date")
    previous_best = F.min("finish_s").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_bests.withColumn("improvement_s", previous_best - col("finish_s"))
        .filter("improvement_s IS NULL OR improvement_s > 0")
        .withColumn(
            "days_since", datediff("race_date", lag("race_date").over(date_window))
        )
    )
