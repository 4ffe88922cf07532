"""Queries that audit the store, reconcile it with its source feeds, and repair a working copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from largada.analytics import listings, times
from largada.jobs import maintenance
from largada.jobs.merges import merge_races
from largada.jobs.quarantine import quarantine_rows
from largada.operators import audits
from largada.plans.copies import create_working_copy
from largada.schema import STORE_TABLES
from largada.sources.store import open_tables


def audit_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate counts for each primary key and unique constraint."""
    return audits.audit_keys(open_tables(spark, data_dir))


def audit_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each column and check required columns for nulls."""
    return audits.audit_completeness(open_tables(spark, data_dir))


def audit_ranges_and_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values that violate a range or length constraint."""
    return audits.limit_violations(open_tables(spark, data_dir))


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored foreign keys that have no matching parent row."""
    return audits.orphans(open_tables(spark, data_dir))


def audit_derived_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored hashes, date parts and race ids that are inconsistent with their source columns."""
    return audits.derived_value_mismatches(open_tables(spark, data_dir))


def audit_published_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published paces and gaps that differ from the values derived from finish times."""
    return times.find_pace_and_gap_mismatches(open_tables(spark, data_dir))


def stale_race_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored race fields that differ from the latest listing. Loads never update existing races."""
    tables = open_tables(spark, data_dir)
    return listings.find_stale_fields(tables, tables["race_records"])


def race_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each race's name, location and date across listings."""
    return listings.build_listing_history(open_tables(spark, data_dir)["race_records"])


def finisher_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose finisher total differs from the sum of their per-distance counts."""
    return listings.find_total_mismatches(open_tables(spark, data_dir)["race_records"])


def finisher_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listed finishers with stored results per modality to find results that still need collecting."""
    return listings.reconcile_finishers(open_tables(spark, data_dir))


def refresh_finishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest listed finisher counts and distances into the modalities, and report the changes."""
    tables = open_tables(spark, data_dir)
    return maintenance.refresh_modalities(
        create_working_copy(tables, ["races", "modalities"]), tables["race_records"]
    )


def enrich_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag national holidays in the calendar, and count the states with a state holiday on each date."""
    tables = open_tables(spark, data_dir)
    enriched_df = maintenance.enrich_calendar(
        create_working_copy(tables, ["calendar_dates"]), tables["holidays"]
    )
    return enriched_df.select(
        "date_id", "cal_date", "is_holiday", "newly_flagged", "states_off"
    )


def remove_double_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate race results, and list each removed row with the id of the retained row."""
    store = create_working_copy(open_tables(spark, data_dir), ["race_results"])
    return maintenance.repair_results(store).select("result_id", "kept_id", "identical")


def merge_duplicate_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate races stored under similar names, and list every removed or reassigned row."""
    return merge_races(
        create_working_copy(
            open_tables(spark, data_dir), ["races", "modalities", "race_results"]
        )
    )


def quarantine_broken_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that violate a constraint, along with their dependents, and list each with the reason."""
    return quarantine_rows(
        create_working_copy(open_tables(spark, data_dir), STORE_TABLES)
    )
