"""Extract race records from captured pages without loading them, and report failed crawls."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from largada.operators.cards import CRAWL_PAGE_KEY, extract_page_records
from largada.operators.walk import Walk, find_crawl_stops, get_visited_pages
from largada.site import DEFAULT_SITE, Site

logger = logging.getLogger(__name__)

MAX_ABORTS_IN_WARNING = 20


class ExtractionResult(NamedTuple):
    """Extracted records and the persisted stop point of each crawl."""

    records: DataFrame
    stops: DataFrame


def extract_crawls(
    pages: DataFrame, pagination: Walk, stops_path: str, site: Site = DEFAULT_SITE
) -> ExtractionResult:
    """Persist each crawl's stop point, report aborted crawls, and extract records using the persisted stop points."""
    stops = find_crawl_stops(pages, pagination, site)
    stops.write.parquet(stops_path)
    stops = pages.sparkSession.read.schema(stops.schema).parquet(stops_path)
    report_aborts(stops, pagination, stops_path)
    return ExtractionResult(
        extract_page_records(
            get_visited_pages(pages, pagination, stops), CRAWL_PAGE_KEY, site
        ),
        stops,
    )


def report_aborts(stops: DataFrame, pagination: Walk, stops_location: str) -> None:
    """Log a warning with the first few crawls aborted by HTTP errors and the location of the full list."""
    if pagination.errors_abort and (
        aborted := stops.filter("aborted")
        .orderBy("crawl_id")
        .take(MAX_ABORTS_IN_WARNING)
    ):
        summary = ", ".join(
            f"{stop.crawl_id} at page {stop.stop_page}" for stop in aborted
        )
        logger.warning(
            "HTTP errors aborted crawls, among them %s; %s lists all",
            summary,
            stops_location,
        )
