"""Queries that run a streaming job over an entire source table and return its committed output.

The loaders require ordered input, so the table is replayed in batches, with a restart between batches.
The monitors accept out-of-order rows and stream directly from the table's files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from largada.analytics.load_reports import summarize_new_results, count_outcomes_per_day
from largada.jobs.load_races import BATCH_SOURCE, TARGET_TABLES
from largada.jobs.load_results import REQUIRED_TABLES
from largada.plans.copies import (
    RACE_DETAIL_COLUMNS,
    get_added_races,
    create_empty_store,
    create_working_copy,
)
from largada.sources.store import Snapshot, Store, open_tables
from largada.sources.tables import get_table_path
from largada.sources.workspace import Workspace
from largada.streaming import leaderboard, loads, monitors
from largada.streaming.sources import read_stream, replay_in_order

type StreamJob = Callable[[DataFrame, Store], StreamingQuery]

# Maximum input bytes a monitor processes per commit, which limits reprocessing after a restart.
BATCH_BYTES = 2**40


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all page fetches into the store and return each inserted race with its source listing card."""
    tables = open_tables(spark, data_dir)
    job = partial(loads.ingest_page_stream, state_names=tables["state_names"])
    snapshot = _run_ordered_replay(
        job,
        tables,
        "listing_pages",
        "fetch_id",
        create_working_copy(tables, TARGET_TABLES),
    )
    added_races = get_added_races(tables, snapshot, loads.FETCHED_CARDS)
    return added_races.select(
        "hash_slug", *RACE_DETAIL_COLUMNS, "fetch_id", "pos", "modality_count"
    )


def stream_record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all race records into the store and count outcomes per scrape date."""
    tables = open_tables(spark, data_dir)
    job = partial(loads.load_record_stream, state_names=tables["state_names"])
    snapshot = _run_ordered_replay(
        job, tables, "race_records", "seq", create_working_copy(tables, TARGET_TABLES)
    )
    return count_outcomes_per_day(snapshot[BATCH_SOURCE.log_table])


def stream_result_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all result lines into the store and summarize inserted results per modality."""
    tables = open_tables(spark, data_dir)
    store = create_working_copy(tables, REQUIRED_TABLES)
    snapshot = _run_ordered_replay(
        loads.load_result_stream, tables, "result_feed", "line_id", store
    )
    return summarize_new_results(
        snapshot.added_since(tables, "race_results"), snapshot["race_results"]
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten finishers per race and distance after processing the full feed, including corrections."""
    return _run_file_stream(
        leaderboard.keep_leaderboard, spark, data_dir, "result_feed"
    )[leaderboard.LEADERBOARD]


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches, HTTP errors and pages without races in one-hour windows sliding every 15 minutes."""
    return _run_file_stream(monitors.watch_fetches, spark, data_dir, "listing_pages")[
        monitors.FETCH_HEALTH
    ]


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each race's result lines into scrape sessions using a 30-minute inactivity gap."""
    return _run_file_stream(
        monitors.watch_feed_sessions, spark, data_dir, "result_feed"
    )[monitors.FEED_SESSIONS]


def _run_ordered_replay(
    job: StreamJob, tables: Snapshot, name: str, key: str, store: Store
) -> Snapshot:
    with Workspace(store.spark, "replay") as workspace:
        input_dir = workspace.path("inbox")
        replay_in_order(
            tables[name],
            key,
            input_dir,
            lambda: job(read_stream(store.spark, input_dir, name), store),
        )
    return store.snapshot()


def _run_file_stream(
    job: StreamJob, spark: SparkSession, data_dir: str, name: str
) -> Snapshot:
    store = create_empty_store(spark)
    job(
        read_stream(spark, get_table_path(data_dir, name), name, BATCH_BYTES), store
    ).awaitTermination()
    return store.snapshot()
