"""Queries that initialize a store and load races into it, each using an isolated working copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, size, zeroifnull

from largada.analytics.listings import find_never_loaded_races
from largada.analytics.load_reports import (
    count_inserts_per_batch,
    classify_city_changes,
    find_applied_fallbacks,
    count_outcomes_per_state,
    count_table_rows,
)
from largada.functions.dates import iso_weekday
from largada.jobs.crawl import CRAWL_SOURCE, CrawlRun, ingest_crawls
from largada.jobs.load_races import BATCH_SOURCE, TARGET_TABLES, RaceLoad, load_races
from largada.jobs.merges import merge_city_spellings
from largada.jobs.setup import create_missing_tables
from largada.operators.groups import union_by_name
from largada.operators.records import check, normalize, with_state_names
from largada.operators.walk import Walk
from largada.plans.copies import (
    RACE_DETAIL_COLUMNS,
    get_added_races,
    create_empty_store,
    create_working_copy,
)
from largada.schema import STORE_TABLES
from largada.sources.store import Snapshot, Store, open_tables
from largada.sources.tables import ensure_parallelism


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup twice on a store without result tables and summarize all seven tables."""
    store = create_working_copy(open_tables(spark, data_dir), TARGET_TABLES)
    created_tables = create_missing_tables(store)
    create_missing_tables(store)
    tables = store.snapshot()
    return union_by_name(
        tables[name].agg(
            lit(name).alias("table_name"),
            lit(name in created_tables).alias("created"),
            lit(",".join(tables[name].columns)).alias("column_names"),
            count("*").alias("row_count"),
        )
        for name in STORE_TABLES
    )


def crawl_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: parse each crawl's first two pages, load new races and return summary counts."""
    return _run_main_job(spark, data_dir).summary()


def crawl_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return its page log, with run progress and load results per page."""
    return _run_main_job(spark, data_dir).pages


def backfill_full_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from full crawls and return each inserted race with its source listing card."""
    tables = open_tables(spark, data_dir)
    store = create_working_copy(tables, TARGET_TABLES)
    ingest_crawls(
        store, tables["listing_pages"], Walk.full(), state_names=tables["state_names"]
    )
    added_races = get_added_races(tables, store.snapshot(), CRAWL_SOURCE)
    return added_races.select(
        "hash_slug",
        *RACE_DETAIL_COLUMNS,
        *CRAWL_SOURCE.order,
        "modality_count",
        "finishers",
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every race record to the form used in the store."""
    tables = open_tables(spark, data_dir)
    return with_state_names(
        normalize(tables["race_records"]), tables["state_names"]
    ).select(
        "seq",
        "slug",
        "hash_slug",
        "race_name",
        "state_code",
        "state_name",
        "city_name",
        "race_date",
        iso_weekday("race_date").alias("day_of_week"),
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race record's first constraint violation, if any, and its count of usable distance items."""
    validated = check(open_tables(spark, data_dir)["race_records"])
    return validated.select("seq", "fault", size("items").alias("usable_items"))


def load_race_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all race records and return the outcome of each."""
    load = _begin_load(spark, data_dir)
    load.publish()
    return load.log.select("seq", "hash_slug", "outcome")


def trace_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all race records and return the logged state codes and city names replaced by fallback values."""
    return find_applied_fallbacks(
        _begin_load(spark, data_dir).publish()[BATCH_SOURCE.log_table]
    )


def merge_city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge city spelling variants, load all race records and return each race's resolved city."""
    tables = open_tables(spark, data_dir)
    store = create_working_copy(tables, TARGET_TABLES)
    merge_city_spellings(store)
    load = load_races(store, tables["race_records"], state_names=tables["state_names"])
    return classify_city_changes(tables, store.snapshot(), load.log)


def load_any_state_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load races without rejecting unknown state codes and count outcomes per state code."""
    load = _begin_load(spark, data_dir, unique_state_names=False)
    load.publish()
    return count_outcomes_per_state(load.log)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all race records into an empty store and return insert counts per batch."""
    tables = open_tables(spark, data_dir)
    store = create_empty_store(spark)
    create_missing_tables(store)
    load = load_races(store, tables["race_records"], state_names=tables["state_names"])
    return count_inserts_per_batch(load.log)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load failure and recovery, and return the row counts visible to readers at each stage.

    The first half of the records loads normally. The load of the second half stops after writing races but
    before writing modalities, and is then rerun from scratch. Finally, all records are reloaded.
    """
    tables = open_tables(spark, data_dir)
    records = tables["race_records"]
    state_names = tables["state_names"]
    min_seq, max_seq = records.agg(
        zeroifnull(F.min("seq")), zeroifnull(F.max("seq"))
    ).first()
    is_first_half = col("seq") <= (min_seq + max_seq) // 2
    location = create_working_copy(tables, TARGET_TABLES).location

    def run_stage(
        stage: str, predicate: Column, simulate_failure: bool = False
    ) -> DataFrame:
        txn = Store(spark, location).begin()
        load = RaceLoad.decide(
            txn,
            ensure_parallelism(records.filter(predicate), "seq"),
            state_names=state_names,
        )
        if simulate_failure:
            load.write_races()
        else:
            load.publish()
        return count_table_rows(open_tables(spark, location), TARGET_TABLES).select(
            lit(stage).alias("stage"), "*"
        )

    return union_by_name(
        [
            run_stage("first", is_first_half),
            run_stage("stopped", ~is_first_half, simulate_failure=True),
            run_stage("resumed", ~is_first_half),
            run_stage("repeated", lit(True)),
        ]
    )


def upsert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the state dimension and return every row with its change type."""
    load = _begin_load(spark, data_dir, ["states", "races"])
    states = load.write_states()
    _commit_without_log(load)
    return states.select("state_code", "state_name", "change", "state_id")


def upsert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the city dimension and return every row, flagging new cities."""
    load = _begin_load(spark, data_dir, ["states", "cities", "races"])
    cities = load.write_cities()
    states = _commit_without_log(load)["states"]
    return cities.join(states, "state_id", "left").select(
        "city_name", "state_code", "is_new", "city_id"
    )


def upsert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the date dimension and return every row with its change type."""
    load = _begin_load(spark, data_dir, ["states", "calendar_dates", "races"])
    dates = load.write_dates()
    _commit_without_log(load)
    return dates.select(
        "cal_date",
        "cal_day",
        "cal_month",
        "cal_year",
        "day_of_week",
        "is_holiday",
        "change",
        "date_id",
    )


def insert_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new races and return them with the location and date resolved from their stored foreign keys."""
    load = _begin_load(spark, data_dir)
    added_races = get_added_races(load.change.base, load.publish(), BATCH_SOURCE)
    return added_races.select(
        "hash_slug", "seq", *RACE_DETAIL_COLUMNS, "race_id", "created_at"
    )


def upsert_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load races and read back the inserted modalities, each with its count of source list items."""
    load = _begin_load(spark, data_dir)
    snapshot = load.publish()
    modalities, races = (
        snapshot.added_since(load.change.base, name) for name in ("modalities", "races")
    )
    item_counts = load.accepted.select("hash_slug", inline("modalities")).drop(
        "finishers"
    )
    added_modalities = modalities.join(races, "race_id").join(
        item_counts, ["hash_slug", "distance"], "left"
    )
    return added_modalities.select("hash_slug", "distance", "finishers", "items")


def never_loaded_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return races rejected on every load attempt, without committing any changes."""
    return find_never_loaded_races(
        _begin_load(spark, data_dir, ["states", "races"]).log
    )


def _run_main_job(spark: SparkSession, data_dir: str) -> CrawlRun:
    tables = open_tables(spark, data_dir)
    store = create_working_copy(tables, TARGET_TABLES)
    return ingest_crawls(
        store,
        tables["listing_pages"],
        Walk.bounded(),
        state_names=tables["state_names"],
    )


def _commit_without_log(load: RaceLoad) -> Snapshot:
    """Commit only the dimensions, since the load log would report races that were never written."""
    load.change.forget(BATCH_SOURCE.log_table)
    return load.change.commit()


def _begin_load(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = TARGET_TABLES,
    unique_state_names: bool = True,
) -> RaceLoad:
    tables = open_tables(spark, data_dir)
    txn = create_working_copy(tables, names).begin()
    records = ensure_parallelism(tables["race_records"], "seq")
    return RaceLoad.decide(
        txn, records, BATCH_SOURCE, tables["state_names"], unique_state_names
    )
