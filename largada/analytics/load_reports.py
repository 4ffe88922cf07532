"""Load summaries built from load logs and target tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    upper,
    when,
)

from largada.analytics.views import with_place
from largada.functions.dates import utc_date
from largada.functions.text import strip_or_empty
from largada.operators.admission import DUPLICATE, INSERTED, STATE_NAME_CONFLICT
from largada.operators.groups import union_by_name
from largada.operators.records import MISSING_SLUG
from largada.sources.tables import Tables

# The record columns that form the natural key of each shared dimension table.
SHARED_KEYS = {
    "new_states": ["state_code"],
    "new_cities": ["state_code", "city_name"],
    "new_dates": ["race_date"],
}


def count_table_rows(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each named table."""
    return union_by_name(
        tables[name].selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in names
    )


def count_inserts_per_batch(log: DataFrame) -> DataFrame:
    """Count inserts per ``batch_id``, assuming an initially empty store.

    Each dimension row is attributed to the first batch that inserts a record referencing it.
    """
    is_inserted = col("outcome") == INSERTED
    outcomes = log.groupBy("batch_id").agg(
        count_if(is_inserted).alias("inserted"),
        count_if(~is_inserted).alias("skipped"),
        F.sum(array_size("modalities")).alias("new_modalities"),
    )
    dimension_inserts = union_by_name(
        log.filter(is_inserted)
        .groupBy(*key)
        .agg(min_by("batch_id", "seq").alias("batch_id"))
        .select("batch_id", lit(name).alias("counter"))
        for name, key in SHARED_KEYS.items()
    )
    dimension_counts = dimension_inserts.groupBy("batch_id").agg(
        *(count_if(col("counter") == name).alias(name) for name in SHARED_KEYS)
    )
    counts = outcomes.join(dimension_counts, "batch_id", "left").fillna(0)
    return counts.select(
        "batch_id", "inserted", "skipped", *SHARED_KEYS, "new_modalities"
    )


def count_outcomes_per_state(log: DataFrame) -> DataFrame:
    """Count inserted, duplicate and otherwise rejected records per state code."""
    outcome = col("outcome")
    return log.groupBy("state_code").agg(
        count_if(outcome == INSERTED).alias("inserted"),
        count_if(outcome == DUPLICATE).alias("duplicates"),
        count_if(~outcome.isin(INSERTED, DUPLICATE)).alias("rejected"),
    )


def count_outcomes_per_day(log: DataFrame) -> DataFrame:
    """Count records per outcome and UTC scrape date, regardless of load time."""
    return log.groupBy(utc_date("scraped_at").alias("scrape_day"), "outcome").agg(
        count("*").alias("records")
    )


def summarize_new_results(new_results: DataFrame, all_results: DataFrame) -> DataFrame:
    """Return the new result count, best new time and total result count for each modality with new results."""
    new_stats = new_results.groupBy("modality_id").agg(
        count("*").alias("new_results"),
        count_if(col("bib_number").isNull()).alias("without_bib"),
        F.min(when(col("finish_s") > 0, col("finish_s"))).alias("best_new_s"),
    )
    return new_stats.join(
        all_results.groupBy("modality_id").agg(count("*").alias("total_results")),
        "modality_id",
    )


def find_applied_fallbacks(log: DataFrame) -> DataFrame:
    """Return each logged ``field`` that the load replaced with a fallback, with its ``raw_value`` and ``used_value``.

    Duplicates and records without a slug are rejected before location resolution; records with a state name
    conflict are rejected before city resolution.
    """

    def build_fallback_struct(name: str, is_replaced: Column) -> Column:
        values = col(f"raw_{name}").alias("raw_value"), col(name).alias("used_value")
        return when(is_replaced, struct(lit(name).alias("field"), *values))

    outcome = col("outcome")
    fallbacks = array(
        build_fallback_struct(
            "state_code", upper(strip_or_empty("raw_state_code")) != col("state_code")
        ),
        build_fallback_struct(
            "city_name",
            (strip_or_empty("raw_city_name") == "") & (outcome != STATE_NAME_CONFLICT),
        ),
    )
    eligible_records = log.filter(~outcome.isin(MISSING_SLUG, DUPLICATE))
    return eligible_records.select(
        "seq", inline(array_compact(fallbacks)), "hash_slug", "outcome"
    )


def classify_city_changes(before: Tables, after: Tables, log: DataFrame) -> DataFrame:
    """Compare each race's current city with its listed city.

    Existing races are classified as ``moved`` or ``kept``, and new races as ``redirected`` or ``loaded``.
    """
    existing = before["races"].join(before["cities"], "city_id", "left")
    inserted = log.filter(col("outcome") == INSERTED).select("hash_slug", "city_name")
    new_races = (
        after["races"]
        .join(inserted, "hash_slug")
        .selectExpr("race_id", "city_name", "NULL")
    )
    listed = existing.selectExpr(
        "race_id", "city_name AS listed_city_name", "city_id AS old_city_id"
    ).union(new_races)
    change_expr = """CASE WHEN old_city_id = city_id THEN 'kept' WHEN old_city_id != city_id THEN 'moved'
        WHEN listed_city_name = city_name THEN 'loaded' ELSE 'redirected' END AS change"""
    races = with_place(after["races"], after, "left").join(listed, "race_id")
    return races.selectExpr(
        "hash_slug", "city_name", "state_code", "listed_city_name", change_expr
    )
