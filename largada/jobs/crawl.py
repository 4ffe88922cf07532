"""Ingest races from captured listing pages, for both routine runs and backfills."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from largada.jobs.extract import report_aborts
from largada.jobs.load_races import RaceLoad, RecordSource
from largada.operators.admission import DUPLICATE, INSERTED
from largada.operators.cards import CRAWL_CARD_KEY, CRAWL_PAGE_KEY, extract_page_records
from largada.operators.groups import with_running_totals, top_k
from largada.operators.walk import (
    Walk,
    find_crawl_stops,
    get_visited_fetches,
    get_visited_pages,
)
from largada.session import run_concurrently
from largada.site import DEFAULT_SITE, Site
from largada.sources.store import Store

CRAWL_SOURCE = RecordSource(CRAWL_CARD_KEY, "card_log")
CRAWL_LOG_TABLE = "crawl_log"
PAGE_LOG_TABLE = "page_log"
PREVIEWS_TABLE = "previews"
PREVIEW_LENGTH = 15
PREVIEW_COLUMNS = (
    *(
        "crawl_id",
        "ordinal",
        "race_name",
        "url",
        "slug",
        "raw_city_name AS city_name",
        "raw_state_code AS state_code",
    ),
    *("race_day", "race_month", "race_year", "total_finishers", "distances", "outcome"),
)


class CrawlRun(NamedTuple):
    """A committed run: its race load and the rows appended to ``crawl_log``, ``page_log`` and ``previews``."""

    load: RaceLoad
    stops: DataFrame
    pages: DataFrame
    previews: DataFrame

    def summary(self) -> DataFrame:
        """Count pages read and records extracted, inserted and skipped per crawl, defaulting to zero."""
        counts = self.load.log.groupBy("crawl_id").agg(
            count("*").alias("extracted"),
            count_if(col("outcome") == INSERTED).alias("inserted"),
            count_if(col("outcome") != INSERTED).alias("skipped"),
        )
        return (
            self.stops.select("crawl_id", "pages_read")
            .join(counts, "crawl_id", "left")
            .fillna(0)
        )


def ingest_crawls(
    store: Store,
    pages: DataFrame,
    pagination: Walk,
    site: Site = DEFAULT_SITE,
    state_names: DataFrame | None = None,
    unique_state_names: bool = True,
) -> CrawlRun:
    """Apply the pagination policy to each crawl, parse its cards and load the new races.

    Crawls are treated as consecutive runs in ascending ``crawl_id`` order. Batch boundaries do not affect
    outcomes, so all crawls are loaded as one batch. ``crawl_log`` records where each crawl stopped (including
    aborted crawls), ``page_log`` its per-page progress, and ``previews`` its first records.
    """
    txn = store.begin()
    stops = txn.append(CRAWL_LOG_TABLE, find_crawl_stops(pages, pagination, site))
    records = extract_page_records(
        get_visited_pages(pages, pagination, stops), CRAWL_PAGE_KEY, site
    )
    load = RaceLoad.decide(txn, records, CRAWL_SOURCE, state_names, unique_state_names)
    page_log, previews, *_ = run_concurrently(
        store.spark,
        lambda: txn.append(
            PAGE_LOG_TABLE,
            _build_page_log(
                get_visited_fetches(pages, pagination, stops), stops, load.log
            ),
        ),
        lambda: txn.append(
            PREVIEWS_TABLE, preview_records(load.log).selectExpr(*PREVIEW_COLUMNS)
        ),
        lambda: report_aborts(stops, pagination, CRAWL_LOG_TABLE),
        load.write,
    )
    txn.commit()
    return CrawlRun(load, stops, page_log, previews)


def preview_records(records: DataFrame, limit: int = PREVIEW_LENGTH) -> DataFrame:
    """Return the first ``limit`` records of each crawl for inspection, with a 1-based ``ordinal``."""
    return top_k(records, ["crawl_id"], ["page_no", "pos"], limit, "ordinal")


def _build_page_log(
    visited_fetches: DataFrame, stops: DataFrame, log: DataFrame
) -> DataFrame:
    """Build one row per visited page or stop page, with its ``page_status`` and record counts by outcome."""
    stop_pages = stops.select("crawl_id", "stop_page", "stop_reason").dropna()
    pages = visited_fetches.selectExpr(*CRAWL_PAGE_KEY, "'read' AS page_status").union(
        stop_pages
    )
    outcome = col("outcome")
    page_counts = (
        pages.unionByName(
            log.selectExpr(*CRAWL_PAGE_KEY, "'read' AS page_status", "outcome"),
            allowMissingColumns=True,
        )
        .groupBy(*pages.columns)
        .agg(
            count(outcome).alias("records"),
            count_if(outcome == INSERTED).alias("inserted"),
            count_if(outcome == DUPLICATE).alias("duplicates"),
            count_if(~outcome.isin(INSERTED, DUPLICATE)).alias("rejected"),
        )
    )
    running_totals = with_running_totals(page_counts, "crawl_id", "page_no", "records")
    return running_totals.select(
        *pages.columns, "records", "running_total", "inserted", "duplicates", "rejected"
    )
