"""Finish time rankings, benchmarks and outlier detection.

The data is skewed: one modality may hold a third of all results, so windows never run over raw results.
Times are whole seconds, so results are pre-aggregated into a per-second histogram and windows run over that.
Its size is bounded by race duration rather than by the number of participants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_multiply, when, zeroifnull
from pyspark.sql.window import WindowSpec

from largada.analytics.views import get_timed_results
from largada.operators.groups import build_lookup_table, top_k
from largada.operators.repairs import deduplicate_results
from largada.sources.tables import Tables


def filled_pace_and_gap(tables: Tables) -> DataFrame:
    """Return each result's pace and gap to the winner, filling nulls with values derived from its finish time."""
    return _with_derived_times(tables).selectExpr(
        "result_id",
        "coalesce(pace_s, derived_pace_s) AS pace_s",
        "coalesce(gap_s, derived_gap_s) AS gap_s",
        "pace_s IS NULL AND derived_pace_s IS NOT NULL AS pace_filled",
        "gap_s IS NULL AND derived_gap_s IS NOT NULL AS gap_filled",
    )


def find_pace_and_gap_mismatches(tables: Tables, tolerance_s: int = 1) -> DataFrame:
    """Return published paces and gaps that differ from the derived values by more than the rounding tolerance.

    A pace mismatch suggests that results were loaded under the wrong distance. A gap mismatch suggests that
    the winner's row is missing or has an incorrect time.
    """
    unpivot_expr = """stack(2, 'pace_s', pace_s, derived_pace_s, 'gap_s', gap_s, derived_gap_s)
        AS (column_name, published_s, derived_s)"""
    comparisons = _with_derived_times(tables).selectExpr(
        "result_id", "modality_id", unpivot_expr
    )
    return comparisons.filter(
        F.abs(col("published_s").cast("double") - col("derived_s")) > tolerance_s
    )


def validate_ranks(tables: Tables) -> DataFrame:
    """Compute each timed result's overall and category rank, and validate its published overall position.

    Ties share a rank, and any position within the tied range is accepted.
    """
    results = get_timed_results(tables)
    histogram_keys = ["modality_id", "category_id", "finish_s"]
    modality_window = Window.partitionBy("modality_id")
    category_window = Window.partitionBy("modality_id", "category_id")

    def compute_rank(window: WindowSpec) -> Column:
        preceding_window = window.orderBy("finish_s").rangeBetween(
            Window.unboundedPreceding, -1
        )
        return zeroifnull(F.sum("count").over(preceding_window)) + 1

    ranks = (
        results.groupBy(*histogram_keys)
        .count()
        .select(
            *histogram_keys,
            compute_rank(modality_window).alias("time_rank"),
            _cumulative_count("finish_s", modality_window).alias("last_place"),
            F.sum("count").over(modality_window).alias("field_size"),
            "count",
        )
    )
    ranks = ranks.withColumn("category_rank", compute_rank(category_window))
    position_ok = col("overall_pos").between(col("time_rank"), col("last_place"))
    return results.join(ranks, histogram_keys).select(
        "result_id",
        "modality_id",
        "time_rank",
        "category_rank",
        "field_size",
        position_ok.alias("position_ok"),
    )


def podiums(tables: Tables, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` fastest finishers per modality and category, after deduplicating results."""
    keys = ["modality_id", "category_id"]
    order_cols = ["finish_s", "overall_pos", "result_id"]
    top_finishers = top_k(
        deduplicate_results(get_timed_results(tables)),
        keys,
        order_cols,
        top_n,
        "podium_place",
    )
    return top_finishers.join(tables["categories"], "category_id", "left").select(
        *keys, "podium_place", "category_name", "result_id", "athlete_name", "finish_s"
    )


def compute_time_benchmarks(
    tables: Tables, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute best, mean and exact nearest-rank percentile finish times per distance and category."""
    keys = ["distance", "category_name"]
    window = Window.partitionBy(*keys)
    histogram = (
        get_timed_results(tables)
        .join(tables["modalities"].select("modality_id", "distance"), "modality_id")
        .join(tables["categories"], "category_id")
        .groupBy(*keys, "finish_s")
        .count()
        .withColumns(
            {
                "reached": _cumulative_count("finish_s", window),
                "total": F.sum("count").over(window),
            }
        )
    )
    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("finishes"),
        F.min("finish_s").alias("best_s"),
        (F.sum(col("finish_s").cast("double") * col("count")) / F.sum("count")).alias(
            "mean_s"
        ),
        *(
            _nearest_rank_percentile("finish_s", percent).alias(f"p{percent}_s")
            for percent in percentiles
        ),
    )


def find_time_outliers(
    tables: Tables, mad_threshold: int = 5, min_finishers: int = 10
) -> DataFrame:
    """Return results more than ``mad_threshold`` median absolute deviations (MAD) from their modality's median time.

    Medians are exact and, unlike means, robust to the outliers being detected.
    """
    results = get_timed_results(tables)
    histogram_keys = ["modality_id", "finish_s"]
    modality_window = Window.partitionBy("modality_id")

    def with_median(histogram: DataFrame, value_col: str, output_col: str) -> DataFrame:
        cumulative = histogram.withColumn(
            "reached", _cumulative_count(value_col, modality_window)
        )
        return cumulative.withColumn(
            output_col, _nearest_rank_percentile(value_col, 50).over(modality_window)
        )

    outlier_times = (
        results.groupBy(*histogram_keys)
        .count()
        .withColumn("total", F.sum("count").over(modality_window))
        .filter(col("total") >= min_finishers)
        .transform(with_median, "finish_s", "median_s")
        .withColumn("deviation", F.abs(col("finish_s") - col("median_s")))
        .transform(with_median, "deviation", "spread_s")
        .filter(
            (col("spread_s") > 0)
            & (col("deviation") > try_multiply("spread_s", lit(mad_threshold)))
        )
    )
    direction = when(col("finish_s") < col("median_s"), "fast").otherwise("slow")
    return results.join(outlier_times, histogram_keys).select(
        "result_id",
        *histogram_keys,
        "median_s",
        "spread_s",
        direction.alias("direction"),
    )


def _with_derived_times(tables: Tables) -> DataFrame:
    """Return all results with ``derived_pace_s`` and ``derived_gap_s`` from the finish time, or nulls if untimed."""
    times = get_timed_results(tables).select("modality_id", "finish_s")
    distances = (
        tables["modalities"].filter("distance > 0").select("modality_id", "distance")
    )
    modalities = build_lookup_table(
        times.unionByName(distances, allowMissingColumns=True),
        ["modality_id"],
        F.min("finish_s").alias("winner_s"),
        F.min("distance").alias("distance"),
    )
    derived_cols = {
        "derived_pace_s": expr("if(finish_s > 0, finish_s div distance, NULL)"),
        "derived_gap_s": expr("if(finish_s > 0, finish_s - winner_s, NULL)"),
    }
    return (
        tables["race_results"]
        .join(modalities, "modality_id", "left")
        .withColumns(derived_cols)
    )


def _cumulative_count(value_col: str, window: WindowSpec) -> Column:
    """Count the results in the window partition whose ``value_col`` is at most the current row's."""
    return F.sum("count").over(window.orderBy(value_col))


def _nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative count (``reached``) is at least the given percentage of ``total``."""
    return F.min(when(col("reached") * 100 >= col("total") * percent, col(value_col)))
