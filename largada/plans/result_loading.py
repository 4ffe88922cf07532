"""Queries that validate and load scraped result lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from largada.jobs.corrections import apply_corrections
from largada.jobs.load_races import load_races
from largada.jobs.load_results import (
    LINE_LOG_TABLE,
    REQUIRED_TABLES,
    ResultLoad,
    load_feed,
    retry_pending_lines,
)
from largada.operators.result_lines import validate_lines
from largada.plans.copies import create_working_copy
from largada.schema import STORE_TABLES
from largada.sources.store import open_tables
from largada.sources.workspace import Workspace


def validate_result_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed result line with its modality ID and first constraint violation, if any."""
    tables = open_tables(spark, data_dir)
    return validate_lines(
        tables["result_feed"], tables, Workspace(spark, "lines")
    ).select(
        "line_id",
        "race_id",
        "modality_id",
        "category_name",
        "bib_number",
        "athlete_name",
        "team",
        "pace_s",
        "finish_s",
        "gap_s",
        "fault",
    )


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all result lines and return the outcome of each."""
    load = _begin_load(spark, data_dir)
    load.publish()
    return load.log.select("line_id", "modality_id", "bib_number", "outcome")


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the category dimension and return every row with its count of new results."""
    load = _begin_load(spark, data_dir)
    categories = load.write_categories()
    load.change.forget(LINE_LOG_TABLE)
    load.change.commit()
    return categories.select("category_name", "is_new", "new_results", "category_id")


def retry_waiting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load result lines, then race records, and retry the lines that arrived before their race."""
    tables = open_tables(spark, data_dir)
    store = create_working_copy(tables, STORE_TABLES)
    load_feed(store, tables["result_feed"])
    load_races(store, tables["race_records"], state_names=tables["state_names"])
    return retry_pending_lines(store).log.select(
        "line_id", "distance", "bib_number", "outcome"
    )


def apply_result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest result lines into the stored results and return a field-level change log."""
    tables = open_tables(spark, data_dir)
    return apply_corrections(
        create_working_copy(tables, REQUIRED_TABLES), tables["result_feed"]
    )


def _begin_load(spark: SparkSession, data_dir: str) -> ResultLoad:
    tables = open_tables(spark, data_dir)
    return ResultLoad.decide(
        create_working_copy(tables, REQUIRED_TABLES).begin(), tables["result_feed"]
    )
