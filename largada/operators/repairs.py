"""Corrections to the fact tables that regular loads never apply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, struct, when

from largada.operators.groups import build_lookup_table, top_k
from largada.operators.records import filter_valid_records, deduplicate_distances
from largada.schema import RACE_RESULTS

RESULT_KEY = ["modality_id", "category_id", "bib_number"]


def merge_latest_modalities(
    modalities: DataFrame, races: DataFrame, records: DataFrame
) -> DataFrame:
    """Upsert the distances from each stored race's latest valid record into its modalities.

    A listed distance overwrites ``finishers``, even with null; nothing is deleted. ``change`` is added,
    updated or kept, and added rows have no ``modality_id`` yet.
    """
    valid_df = filter_valid_records(records).select("hash_slug", "seq", "items")
    latest_distances = (
        top_k(valid_df, ["hash_slug"], [desc("seq")], 1, "recency")
        .join(races.select("race_id", "hash_slug"), "hash_slug")
        .select("race_id", inline(deduplicate_distances(col("items"))))
        .select(
            "race_id",
            col("distance").try_cast("smallint"),
            struct("finishers").alias("listed"),
        )
    )
    stored_finishers = col("finishers")
    finishers = when(col("listed").isNull(), stored_finishers).otherwise(
        col("listed.finishers").cast("int")
    )
    change_type = (
        when(col("modality_id").isNull(), "added")
        .when(finishers.eqNullSafe(stored_finishers), "kept")
        .otherwise("updated")
    )
    return modalities.join(latest_distances, ["race_id", "distance"], "full").select(
        "modality_id",
        "race_id",
        "distance",
        finishers.alias("finishers"),
        change_type.alias("change"),
    )


def find_duplicate_results(results: DataFrame) -> DataFrame:
    """Return all rows with a duplicate modality, category and bib, with the group's lowest id as ``kept_id``."""
    return results.join(_find_duplicate_keys(results), RESULT_KEY).select(
        *results.columns, "kept_id"
    )


def get_redundant_results(duplicates_df: DataFrame) -> DataFrame:
    """Return the duplicates to delete. ``identical`` flags rows that differ from the retained row only by id."""
    values = struct(*RACE_RESULTS.columns[1:])
    retained_df = duplicates_df.filter("result_id = kept_id").select(
        "kept_id", values.alias("kept")
    )
    redundant_df = duplicates_df.filter("result_id != kept_id").join(
        retained_df, "kept_id"
    )
    return redundant_df.select(
        *duplicates_df.columns, (values == col("kept")).alias("identical")
    )


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Deduplicate results on ``RESULT_KEY``, keeping the lowest id. Rows without a bib are always kept."""
    joined_df = results.join(_find_duplicate_keys(results), RESULT_KEY, "left")
    return joined_df.filter("kept_id IS NULL OR result_id = kept_id").select(
        *results.columns
    )


def _find_duplicate_keys(results: DataFrame) -> DataFrame:
    results_with_bib = results.filter(col("bib_number").isNotNull())
    key_counts = build_lookup_table(
        results_with_bib,
        RESULT_KEY,
        F.min("result_id").alias("kept_id"),
        count("*").alias("copies"),
    )
    return key_counts.filter("copies > 1")
