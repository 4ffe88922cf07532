"""Change history and consistency checks for scraped race listings, and reconciliation with the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    desc,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from largada.analytics.views import described
from largada.operators.admission import DUPLICATE, INSERTED
from largada.operators.groups import prevent_filter_pushdown, top_k
from largada.operators.records import filter_valid_records, deduplicate_distances
from largada.operators.sequences import versions
from largada.sources.tables import Tables

DESCRIPTION_COLUMNS = ("race_name", "city_name", "state_code", "race_date")


def find_never_loaded_races(log: DataFrame) -> DataFrame:
    """Return races that were rejected on every logged load attempt, with attempt counts and rejection reasons."""
    return (
        log.filter(col("slug") != "")
        .groupBy("hash_slug")
        .agg(
            max_by("slug", "seq").alias("slug"),
            count("*").alias("attempts"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            array_join(sort_array(collect_set("outcome")), ",").alias("reasons"),
            bool_or(col("outcome").isin(INSERTED, DUPLICATE)).alias("is_stored"),
        )
        .filter(~col("is_stored"))
        .drop("is_stored")
    )


def find_stale_fields(tables: Tables, records: DataFrame) -> DataFrame:
    """Return one row per field where a stored race differs from its most recently scraped valid listing."""
    listings = filter_valid_records(records).select(
        "hash_slug", "scraped_at", "seq", struct(*DESCRIPTION_COLUMNS).alias("listed")
    )
    latest_listings = top_k(
        listings, ["hash_slug"], [desc("scraped_at"), desc("seq")], 1, "recency"
    )
    comparisons = [
        struct(
            lit(name).alias("field"),
            col(name).cast("string").alias("stored_value"),
            col("listed")[name].cast("string").alias("listed_value"),
        )
        for name in DESCRIPTION_COLUMNS
    ]
    return (
        described(tables["races"], tables)
        .join(latest_listings, "hash_slug")
        .select("race_id", inline(array(*comparisons)), "seq")
        .filter("stored_value IS DISTINCT FROM listed_value")
    )


def build_listing_history(records: DataFrame) -> DataFrame:
    """Build the version history of each race listing, with validity intervals and observation counts."""
    return versions(
        filter_valid_records(records),
        "hash_slug",
        "scraped_at",
        "seq",
        DESCRIPTION_COLUMNS,
    )


def find_total_mismatches(records: DataFrame) -> DataFrame:
    """Return listings whose finisher total differs from the sum over their distances, deduplicated as in a load."""
    counts = deduplicate_distances(col("items"))["finishers"]
    listing_counts = filter_valid_records(
        records.filter(col("total_finishers").isNotNull())
    ).withColumn("counts", counts)
    totals = prevent_filter_pushdown(listing_counts, "counts").selectExpr(
        "seq",
        "total_finishers",
        "aggregate(counts, bigint(NULL), (total, n) -> coalesce(try_add(total, n), total, n)) AS distance_sum",
        "size(filter(counts, n -> n IS NULL)) AS unknown_distances",
    )
    status = (
        when(col("distance_sum") > col("total_finishers"), "excess")
        .when(col("unknown_distances") > 0, "incomplete")
        .otherwise("shortfall")
    )
    return totals.filter("distance_sum != total_finishers").withColumn(
        "verdict", status
    )


def reconcile_finishers(tables: Tables) -> DataFrame:
    """Compare each modality's listed finisher count with its stored results, deduplicating bibs within a category."""
    bib_counts = (
        tables["race_results"]
        .groupBy("modality_id", "category_id", "bib_number")
        .count()
    )
    result_counts = bib_counts.groupBy("modality_id").agg(
        F.sum("count").alias("result_rows"),
        F.sum(when(col("bib_number").isNull(), col("count")).otherwise(1)).alias(
            "distinct_results"
        ),
    )
    modalities = tables["modalities"].selectExpr(
        "modality_id", "finishers AS listed", "true AS is_stored"
    )
    actual = col("distinct_results")
    expected = col("listed")
    status = (
        when(col("is_stored").isNull(), "no_modality")
        .when(actual.isNull(), "no_results")
        .when(expected.isNull(), "not_listed")
        .when(actual == expected, "complete")
        .when(actual < expected, "short")
        .otherwise("excess")
    )
    return modalities.join(result_counts, "modality_id", "full").select(
        "modality_id",
        "listed",
        zeroifnull("result_rows").alias("result_rows"),
        zeroifnull(actual).alias("distinct_results"),
        status.alias("verdict"),
    )
