"""Streaming loads that run the batch loaders on each micro-batch.

All state lives in the store. Deduplicating in the stream would let a rejected record suppress later ones with
the same slug, and a watermark would drop late rows. Results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from largada.jobs.load_races import BATCH_SOURCE, RaceLoad, RecordSource
from largada.jobs.load_results import ResultLoad
from largada.operators.cards import extract_page_records
from largada.operators.walk import classify_page_error
from largada.site import DEFAULT_SITE, Site
from largada.sources.store import Transaction, Store
from largada.sources.tables import ensure_parallelism
from largada.streaming.sink import publish_batches

FETCHED_CARDS = RecordSource(("fetch_id", "pos"), "fetched_card_log")


def ingest_page_stream(
    pages: DataFrame,
    store: Store,
    site: Site = DEFAULT_SITE,
    state_names: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load cards from each successful fetch as it arrives, in ascending ``fetch_id``, ignoring pagination."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        RaceLoad.decide(
            txn,
            extract_page_records(batch_df, ["fetch_id"], site),
            FETCHED_CARDS,
            state_names,
        ).write()

    valid_pages = pages.filter(classify_page_error(site).isNull()).select(
        "fetch_id", "html"
    )
    return publish_batches(valid_pages, store, "page_ingest", write_batch, every=every)


def load_record_stream(
    records: DataFrame,
    store: Store,
    state_names: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load race records as they arrive, in ascending ``seq``."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        RaceLoad.decide(
            txn, ensure_parallelism(batch_df, "seq"), BATCH_SOURCE, state_names
        ).write()

    return publish_batches(records, store, "record_load", write_batch, every=every)


def load_result_stream(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Load result lines as they arrive. Already logged lines count as redeliveries, with or without a bib number."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        ResultLoad.decide(txn, batch_df, incremental=True).write()

    return publish_batches(feed, store, "result_load", write_batch, every=every)
