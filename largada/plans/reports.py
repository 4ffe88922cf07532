"""Queries that report on the stored races and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from largada.analytics import athletes, clashes, estimates, races, times
from largada.jobs.export import publish_export, read_export
from largada.plans.copies import create_empty_store
from largada.sources.store import open_tables


def race_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored race with its location, date and distances."""
    return races.build_race_catalog(open_tables(spark, data_dir))


def finishers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate races and listed finishers by state, month and distance, with subtotals."""
    return races.compute_finisher_totals(open_tables(spark, data_dir))


def participation_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum listed finishers per city and year, with year-over-year growth and share of the state total."""
    return races.compute_city_growth(open_tables(spark, data_dir))


def calendar_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate races and turnout by month, weekday and holiday flag."""
    tables = open_tables(spark, data_dir)
    return races.compute_turnout_by_day(tables, tables["holidays"])


def calendar_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each race, summarize other races in the same city within seven days that share a distance."""
    return clashes.find_competing_races(open_tables(spark, data_dir))


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all results as a denormalized table partitioned by year and state, and read it back."""
    destination = create_empty_store(spark)
    publish_export(open_tables(spark, data_dir), destination)
    return read_export(destination)


def fill_pace_and_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's pace and gap to the winner, deriving missing values."""
    return times.filled_pace_and_gap(open_tables(spark, data_dir))


def rank_and_check_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank results by finish time, overall and per category, and validate the published positions."""
    return times.validate_ranks(open_tables(spark, data_dir))


def category_podiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest finishers per modality and category."""
    return times.podiums(open_tables(spark, data_dir))


def finish_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact finish-time percentiles and summary statistics per distance and category."""
    return times.compute_time_benchmarks(open_tables(spark, data_dir))


def suspect_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finish-time outliers within each modality that suggest a timing error or course cutting."""
    return times.find_time_outliers(open_tables(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams per year by top-three finishes, then by total finishes."""
    return athletes.rank_teams(open_tables(spark, data_dir))


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal best progression per athlete and distance."""
    return athletes.compute_personal_best_progression(open_tables(spark, data_dir))


def course_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the men's and women's course record progression per race series and distance."""
    return athletes.compute_record_progression(open_tables(spark, data_dir))


def athlete_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly athlete retention, with cohorts defined by first race year."""
    return athletes.compute_cohort_retention(open_tables(spark, data_dir))


def edition_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the athlete return rate between consecutive editions of each race."""
    return athletes.count_returning_athletes(open_tables(spark, data_dir))


def approx_distinct_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct athlete counts per state and year, per state, and overall."""
    return estimates.estimate_distinct_athletes(open_tables(spark, data_dir))


def approx_pace_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pace quantiles per distance, year and sex."""
    return estimates.estimate_pace_quantiles(open_tables(spark, data_dir))


def approx_big_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams that account for at least 0.5% of team finishers, with approximate counts."""
    return estimates.find_frequent_teams(open_tables(spark, data_dir))
