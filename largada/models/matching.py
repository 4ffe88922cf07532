"""Fuzzy matching of races, cities and athletes stored under slightly different names."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    monotonically_increasing_id,
    struct,
)

from largada.analytics.views import with_athlete
from largada.functions.text import normalize_name, name_key, without_accents
from largada.operators.graphs import connected_components
from largada.operators.groups import build_lookup_table, salted_join
from largada.operators.similarity import (
    find_single_edit_edges,
    probably_similar_texts,
    similar_texts,
)
from largada.sources.workspace import Workspace

RACE_SIMILARITY_THRESHOLD = Fraction(7, 10)


def similar_races(
    races: DataFrame,
    threshold: Fraction = RACE_SIMILARITY_THRESHOLD,
    exhaustive: bool = False,
) -> DataFrame:
    """Return pairs of same-day races whose names have a trigram similarity of at least ``threshold``.

    Unless ``exhaustive`` is set, a few borderline pairs may be missed. Exact matches are always found: races with
    the same day and name are deduplicated before comparison and expanded into pairs at the end.
    """
    workspace = Workspace(races.sparkSession, "similar-races")
    race_nodes = workspace.keep(_assign_name_nodes(races, col("date_id")))
    find_similar = similar_texts if exhaustive else probably_similar_texts
    exact_matches = (
        race_nodes.filter("race_id != node")
        .selectExpr("node", "node AS other", "1D AS similarity")
        .distinct()
    )
    name_pairs = find_similar(
        race_nodes.filter("race_id = node"), threshold, workspace
    ).unionByName(exact_matches)
    left_expanded = name_pairs.join(
        race_nodes.selectExpr("node", "race_id AS one_id"), "node"
    )
    return (
        salted_join(
            race_nodes.selectExpr("node AS other", "race_id AS other_id"),
            left_expanded,
            ["other"],
            "other_id",
        )
        .filter("node != other OR one_id < other_id")
        .selectExpr(
            "least(one_id, other_id) AS race_id",
            "greatest(one_id, other_id) AS other_race_id",
            "similarity",
        )
    )


def find_duplicate_race_edges(races: DataFrame, workspace: Workspace) -> DataFrame:
    """Return edges (``node``, ``other``) linking similarly named races per day and city, by exhaustive search."""
    race_nodes = workspace.keep(_assign_name_nodes(races, struct("date_id", "city_id")))
    similar_pairs = similar_texts(
        race_nodes.filter("race_id = node"), RACE_SIMILARITY_THRESHOLD, workspace
    )
    return similar_pairs.select("node", "other").union(
        race_nodes.select("node", "race_id")
    )


def _assign_name_nodes(races: DataFrame, blocking_key: Column) -> DataFrame:
    """Add ``node``, the lowest race id per block and normalized name. Names too short for a trigram are dropped."""
    key = ["block", "text"]
    race_names = races.select(
        "race_id", blocking_key.alias("block"), name_key("race_name").alias("text")
    )
    race_names = race_names.filter(length("text") >= 3)
    return race_names.join(
        build_lookup_table(race_names, key, F.min("race_id").alias("node")), key
    )


def find_city_variants(cities: DataFrame, races: DataFrame) -> DataFrame:
    """Find duplicate cities within a state, whose names differ only by case, spacing or accents.

    The loader matches names exactly, so each spelling was stored as a separate city. ``main_city_id`` is the one
    with the most races, and ``race_count`` is the number of races that merging the variant into it would move.
    """
    key = ["state_id", "folded"]
    race_counts = races.groupBy("city_id").agg(count("*").alias("race_count"))
    city_stats = cities.join(race_counts, "city_id", "left").fillna({"race_count": 0})
    city_stats = city_stats.withColumn("folded", normalize_name("city_name"))
    canonical_city = F.min(struct(-col("race_count"), "city_id", "city_name")).alias(
        "main"
    )
    variants = city_stats.join(
        build_lookup_table(city_stats, key, canonical_city), key
    ).filter("city_id != main.city_id")
    return variants.selectExpr(
        "city_id",
        "city_name",
        "race_count",
        "main.city_id AS main_city_id",
        "main.city_name AS main_city_name",
    )


def cluster_name_spellings(results: DataFrame) -> DataFrame:
    """Cluster athlete names that differ by accents or are connected by chains of single edits.

    Returns each ``athlete`` with their ``finishes``, the cluster's most frequent spelling as ``cluster_name``,
    and ``cluster_size``.
    """
    workspace = Workspace(results.sparkSession, "spellings")
    finish_counts = (
        with_athlete(results).groupBy("athlete").agg(count("*").alias("finishes"))
    )
    athletes = workspace.keep(
        finish_counts.withColumn("text", without_accents("athlete"))
    )
    name_nodes = workspace.keep(
        athletes.select("text")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )

    components = connected_components(find_single_edit_edges(name_nodes), workspace)
    clustered = name_nodes.join(components, "node", "left").selectExpr(
        "text", "coalesce(root, node) AS cluster"
    )
    members = workspace.keep(athletes.join(clustered, "text").drop("text"))
    clusters = build_lookup_table(
        members,
        ["cluster"],
        F.min(struct(-col("finishes"), "athlete"))["athlete"].alias("cluster_name"),
        count("*").alias("cluster_size"),
    )
    return members.join(clusters, "cluster").drop("cluster")
