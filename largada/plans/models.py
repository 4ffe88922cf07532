"""Queries that match records, rate courses and athletes, and forecast the latest season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from largada.models import (
    forecasts,
    identity,
    matching,
    ratings,
    recommendations,
    segments,
)
from largada.sources.store import open_tables


def near_duplicate_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate races: same date and near-identical names, but different slug hashes."""
    return matching.similar_races(open_tables(spark, data_dir)["races"])


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a city to its canonical city in the same state."""
    tables = open_tables(spark, data_dir)
    return matching.find_city_variants(tables["cities"], tables["races"])


def athlete_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athlete names that differ by accents or typos, and pick a canonical spelling per cluster."""
    return matching.cluster_name_spellings(open_tables(spark, data_dir)["race_results"])


def resolve_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each result to a person, merging misspellings and separating athletes who share a name."""
    return identity.identify_people(open_tables(spark, data_dir))


def course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each modality's difficulty, controlling for athlete ability."""
    return ratings.estimate_course_difficulties(open_tables(spark, data_dir))


def athlete_strength_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each athlete by the opponents they finish ahead of, across distances and courses."""
    return ratings.compute_athlete_strengths(open_tables(spark, data_dir))


def predict_finish_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest season's actual finish times alongside predictions from earlier seasons."""
    return forecasts.finish_time_forecast(open_tables(spark, data_dir))


def predict_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest season's listed finisher counts alongside predictions from earlier seasons."""
    return forecasts.turnout_forecast(open_tables(spark, data_dir))


def predict_athlete_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known athlete's probability of racing in the latest season, with the actual outcome."""
    return forecasts.return_forecast(open_tables(spark, data_dir))


def runner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each athlete to one of six segments by race frequency, distance and pace."""
    return segments.segment_runners(open_tables(spark, data_dir))


def recommend_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five host cities each athlete has not raced in, best first."""
    return recommendations.city_recommendations(open_tables(spark, data_dir))
