"""Single-pass approximate aggregations over all results, shuffling small sketches instead of raw names or times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from largada.analytics.views import (
    category_sex,
    get_results_with_pace,
    with_athlete,
    with_place,
    with_race,
    with_team,
)
from largada.sources.tables import Tables

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% tolerance is six standard errors.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_distinct_athletes(tables: Tables) -> DataFrame:
    """Roll up finishes and approximate distinct athletes by state and year (``depth`` 2), state (1) and overall (0)."""
    keys = ["state_code", "race_year"]
    sketches = (
        with_athlete(tables["race_results"])
        .select("race_id", xxhash64("athlete").alias("athlete"))
        .transform(with_race, tables)
        .transform(with_place, tables)
        .groupBy(*keys)
        .agg(
            count("*").alias("finishes"),
            hll_sketch_agg("athlete", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    totals = sketches.rollup(*keys).agg(
        (len(keys) - bit_count(grouping_id())).alias("depth"),
        F.sum("finishes").alias("finishes"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("athletes"),
    )
    return totals.select("depth", *keys, "finishes", "athletes")


def estimate_pace_quantiles(tables: Tables) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of pace (seconds per km) by distance, year and sex."""
    category_sexes = tables["categories"].select(
        "category_id", category_sex().alias("sex")
    )
    return (
        get_results_with_pace(tables)
        .transform(with_race, tables)
        .join(category_sexes, "category_id", "left")
        .groupBy("distance", "race_year", coalesce("sex", lit("open")).alias("sex"))
        .agg(
            count("*").alias("finishes"),
            percentile_approx("pace", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "paces"
            ),
        )
        .withColumns(
            {
                f"pace_p{percent}": col("paces")[index]
                for index, percent in enumerate((10, 50, 90))
            }
        )
        .drop("paces")
    )


def find_frequent_teams(tables: Tables, min_share: float = 0.005) -> DataFrame:
    """Return teams that account for at least ``min_share`` of all team results, with estimated ``finishes``.

    The frequent-items sketch has a maximum error of 3.5 / num_counters of the total, here 0.07 * ``min_share``.
    The threshold is 0.9 * ``min_share``, so no qualifying team is missed and none below 0.8 * ``min_share``
    is reported.
    """
    threshold = 0.9 * min_share
    num_counters = int(50 / min_share)
    sketch = with_team(tables["race_results"]).agg(
        count("*").alias("total"),
        expr(f"approx_top_k(team_key, {int(2 / min_share)}, {num_counters})").alias(
            "teams"
        ),
    )
    teams = sketch.select("total", inline("teams").alias("team_key", "finishes"))
    return teams.filter(col("finishes") >= col("total") * threshold).drop("total")
