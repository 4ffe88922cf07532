"""Queries that extract race records from captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, md5, posexplode

from largada.analytics.crawls import list_changes
from largada.functions.listing import distance_items, parse_location_fields
from largada.functions.text import slug_of_link
from largada.jobs.crawl import preview_records
from largada.jobs.extract import extract_crawls
from largada.operators import cards
from largada.operators.groups import with_running_totals
from largada.operators.walk import Walk, find_crawl_gaps, find_crawl_stops
from largada.site import DEFAULT_SITE
from largada.sources import page_files
from largada.sources.store import open_tables
from largada.sources.workspace import Workspace


def page_walk_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of its first two pages each crawl reads, and why it stops."""
    stops = find_crawl_stops(_read_pages(spark, data_dir), Walk.bounded())
    return stops.select("crawl_id", "pages_read", "stop_reason", "stop_page")


def page_walk_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each crawl stops when paginating from page 0, and whether an HTTP error aborts it."""
    stops = find_crawl_stops(_read_pages(spark, data_dir), Walk.full())
    return stops.select(
        "crawl_id", "stop_page", "stop_reason", "aborted", "pages_ignored"
    )


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges to refetch so that each crawl gets past its last valid page."""
    return find_crawl_gaps(_read_pages(spark, data_dir))


def page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per page of each complete crawl, with running and overall totals."""
    counts = Workspace(spark, "progress").keep(
        cards.count_records_per_page(_read_pages(spark, data_dir), Walk.full())
    )
    return with_running_totals(
        counts, "crawl_id", "page_no", "records"
    ).withColumnRenamed("group_total", "crawl_total")


def page_parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards and unparseable fields per fetch, to detect page layout changes."""
    return cards.compute_parse_metrics(_read_pages(spark, data_dir))


def card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and slug of every card in every fetch, deduplicated within each page."""
    return _read_cards(spark, data_dir).select(
        "fetch_id", "pos", "url", slug_of_link("href").alias("slug")
    )


def card_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw name, date, location and distance text of every card."""
    return cards.extract_cards(_read_pages(spark, data_dir), ["fetch_id"]).drop(
        "href", "url"
    )


def card_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's date parts and date string, without validating the date."""
    parsed = _read_cards(
        spark, data_dir, "year_text", "day_text", "month_text"
    ).withColumns(cards.parse_date_fields())
    return parsed.select(
        "fetch_id",
        "pos",
        "race_year",
        "race_day",
        "month_abbr",
        "race_month",
        "date_text",
    )


def card_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's city, state code and total finishers."""
    fields = parse_location_fields(col("place_text"))
    return (
        _read_cards(spark, data_dir, "place_text")
        .withColumns(fields)
        .select("fetch_id", "pos", *fields)
    )


def card_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parseable distance block, numbered within its card."""
    items = posexplode(distance_items(col("distance_texts"))).alias("index", "item")
    exploded = _read_cards(spark, data_dir, "distance_texts").select(
        "fetch_id", "pos", items
    )
    return exploded.select(
        "fetch_id", "pos", (col("index") + 1).alias("item_no"), "item.*"
    )


def extract_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract race records from each crawl's first two pages, ready for the loader."""
    return cards.extract_crawl_records(_read_pages(spark, data_dir), Walk.bounded())


def extract_races_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract race records from complete crawls. Aborted crawls yield none and are reported with the failing page."""
    stops_dir = Workspace(spark, "extract").path("stops")
    return extract_crawls(_read_pages(spark, data_dir), Walk.full(), stops_dir).records


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the races added to, removed from or restored to the site's listing between complete crawls."""
    return list_changes(_read_pages(spark, data_dir))


def first_races_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 records of each routine run, with row numbers."""
    return preview_records(extract_races(spark, data_dir)).select(
        "crawl_id",
        "ordinal",
        "race_name",
        "url",
        "slug",
        "city_name",
        "state_code",
        "race_day",
        "race_month",
        "race_year",
        "total_finishers",
        "distances",
    )


def read_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the captured pages through HTML files and return the length and checksum of each."""
    html_dir = Workspace(spark, "pages").path("html")
    page_files.write_page_files(_read_pages(spark, data_dir), html_dir)
    return page_files.read_page_files(spark, html_dir).select(
        "crawl_id",
        "page_no",
        length("html").cast("bigint").alias("n_chars"),
        md5("html").alias("html_md5"),
        DEFAULT_SITE.has_marker(col("html")).alias("has_marker"),
    )


def site_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract site-relative links from the generic web pages in ``pages``, reusing the card parser."""
    return cards.extract_web_page_links(open_tables(spark, data_dir)["pages"])


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["listing_pages"]


def _read_cards(spark: SparkSession, data_dir: str, *texts: str) -> DataFrame:
    return cards.extract_cards(_read_pages(spark, data_dir), ["fetch_id"], texts=texts)
