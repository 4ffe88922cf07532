"""Summarize groups of results and match each to the most similar anchor, a group that defines a person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    last,
    least,
    lit,
    max_by,
    mode,
    percentile_approx,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from largada.operators.groups import build_lookup_table

# How much one person's form (distance-adjusted log finish time) varies from race to race.
FORM_NOISE = 0.07
UNKNOWN_FORM = -1000.0


def summary(window: WindowSpec | None = None, only: Column | None = None) -> Column:
    """Aggregate a group or window into a struct, optionally filtered by ``only``. Structs sort by result count."""

    def filtered_col(name: str) -> Column:
        return col(name) if only is None else when(only, col(name))

    aggregates = {
        "results": count("*") if only is None else count_if(only),
        "first_id": F.min(filtered_col("result_id")),
        "team": max_by(
            "team", when(col("team").isNotNull(), filtered_col("result_id"))
        ),
        "state_id": mode(filtered_col("state_id"), deterministic=True),
        "form": percentile_approx(filtered_col("form"), 0.5, 100),
        "first_day": F.min(filtered_col("race_date")),
        "last_day": F.max(filtered_col("race_date")),
    }
    return struct(
        *(
            (agg if window is None else agg.over(window)).alias(name)
            for name, agg in aggregates.items()
        )
    )


def match_log_odds(left: Column, right: Column) -> Column:
    """Return the approximate log odds that two summaries describe the same person."""
    pace_gap = zeroifnull(left["form"] - right["form"]) / FORM_NOISE
    year_overlap_checks = [
        year(a["first_day"]) <= year(b["last_day"])
        for a, b in ((left, right), (right, left))
    ]
    return (
        4 * one_if(left["team"] == right["team"])
        + 2 * one_if(left["team"].eqNullSafe(right["team"]))
        + 2 * one_if(left["state_id"] == right["state_id"])
        + one_if(year_overlap_checks[0] & year_overlap_checks[1])
        - least(pace_gap**2 / 2, lit(5))
    )


def one_if(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def with_closest_anchor_by_window(results: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``founder`` as in ``with_closest_anchor`` to results that have their group's ``own`` and ``is_founder``.

    Each result is scored against every anchor with the same key. This avoids a join and suits keys with few results.
    """
    group_summary = col("own")
    anchors = col("founders")
    first_row_anchor = when(
        col("is_founder") & (col("result_id") == group_summary["first_id"]),
        group_summary,
    )
    scored = transform(
        anchors,
        lambda anchor: struct(
            match_log_odds(group_summary, anchor), anchor.alias("rival")
        ),
    )
    closest_anchor = when(size(anchors) == 1, anchors[0]).otherwise(
        array_max(scored)["rival"]
    )
    return (
        results.withColumn(
            "founders", collect_list(first_row_anchor).over(Window.partitionBy(*key))
        )
        .withColumn(
            "founder",
            when(col("is_founder"), group_summary).otherwise(closest_anchor)[
                "first_id"
            ],
        )
        .drop("founders")
    )


def with_closest_anchor(groups: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``founder``: the ``first_id`` of the same-key anchor (``is_founder``) most similar to the summary ``own``.

    Blocking avoids an all-pairs comparison without excluding any anchor. Similarity depends on equality of team,
    state and year, and on distance in ``form``. The best anchor is therefore the nearest neighbour by ``form`` in
    a block that shares some subset of those three, and windows over the distinct ``form`` values find it.
    """
    group_summary = col("own")
    anchor_stats = count("*").alias("founders"), F.max(group_summary).alias("largest")
    groups = groups.join(
        build_lookup_table(groups.filter("is_founder"), key, *anchor_stats), list(key)
    )

    def explode_hashes_with_wildcard(values: Column) -> Column:
        return explode(
            array_append(transform(coalesce(values, array()), lambda v: xxhash64(v)), 0)
        )

    blocking_key = [*key, "same_team", "same_state", "same_year"]
    block_members = (
        groups.filter("founders > 1")
        .withColumn("form", coalesce(group_summary["form"], lit(UNKNOWN_FORM)))
        .withColumn(
            "same_team", explode_hashes_with_wildcard(array(group_summary["team"]))
        )
        .withColumn(
            "same_state", explode_hashes_with_wildcard(array(group_summary["state_id"]))
        )
        .withColumn(
            "same_year",
            explode_hashes_with_wildcard(
                sequence(
                    year(group_summary["first_day"]), year(group_summary["last_day"])
                )
            ),
        )
    )
    block_window = Window.partitionBy(*blocking_key)
    candidate_anchors = array(
        last("best", ignorenulls=True).over(block_window.orderBy("form")),
        last("best", ignorenulls=True).over(block_window.orderBy(desc("form"))),
        F.max("best").over(block_window),
        F.max(when(col("form") == UNKNOWN_FORM, col("best"))).over(block_window),
    )
    anchors_by_form = block_members.groupBy(*blocking_key, "form").agg(
        F.max(when(col("is_founder"), group_summary)).alias("best")
    )
    closest_anchors = (
        block_members.filter("NOT is_founder")
        .join(
            anchors_by_form.withColumn("neighbours", candidate_anchors),
            [*blocking_key, "form"],
        )
        .withColumn("rival", explode(array_compact("neighbours")))
        .groupBy(group_summary["first_id"].alias("follower"))
        .agg(
            F.max(struct(match_log_odds(group_summary, col("rival")), "rival"))[
                "rival"
            ].alias("closest")
        )
    )
    anchor_id = when(col("is_founder"), group_summary).otherwise(
        coalesce("closest", "largest")
    )["first_id"]
    matched = groups.join(
        closest_anchors, group_summary["first_id"] == col("follower"), "left"
    ).withColumn("founder", anchor_id)
    return matched.drop("founders", "largest", "follower", "closest")
