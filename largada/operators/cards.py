"""Parse listing pages into typed race records, one per card."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    lower,
    size,
)

from largada.functions.dates import date_text, month_number
from largada.functions.listing import distance_items, parse_location_fields
from largada.functions.numbers import strict_int
from largada.functions.text import slug_of_link
from largada.operators.markup import find_links
from largada.operators.walk import Walk, find_crawl_stops, get_visited_pages
from largada.site import DEFAULT_SITE, Site
from largada.sources.tables import ensure_parallelism

CRAWL_PAGE_KEY = ("crawl_id", "page_no")
CRAWL_CARD_KEY = (*CRAWL_PAGE_KEY, "pos")


def scan_pages(
    pages: DataFrame,
    passthrough_cols: Sequence[Column | str],
    site: Site = DEFAULT_SITE,
    texts: Collection[str] | None = None,
) -> DataFrame:
    """Return one row per page with the passthrough columns, ``link_count`` and deduplicated cards as ``links``.

    Spark cannot prune columns inside Python code, so ``texts`` selects the text fields to extract (default: all).
    """
    fields = [
        field for field in site.card_fields if texts is None or field.name in texts
    ]
    html_df = ensure_parallelism(pages, "fetch_id").select(
        *passthrough_cols, "html", lit(site.base_url).alias("base_url")
    )
    return find_links(html_df, site.card_prefix, fields)


def extract_cards(
    pages: DataFrame,
    passthrough_cols: Sequence[str],
    site: Site = DEFAULT_SITE,
    texts: Collection[str] | None = None,
) -> DataFrame:
    """Return one row per deduplicated card: the passthrough columns, ``pos``, ``href``, ``url`` and text fields."""
    return scan_pages(pages, passthrough_cols, site, texts).select(
        *passthrough_cols, inline("links")
    )


def parse_date_fields() -> dict[str, Column]:
    """Build a record's date columns from a card's year, month and day text. Ranges are not validated."""
    year = strict_int(col("year_text"))
    day = strict_int(col("day_text"))
    month_abbr = lower("month_text")
    month = month_number(month_abbr)
    return {
        "race_year": year,
        "race_day": day,
        "race_month": month,
        "month_abbr": month_abbr,
        "date_text": date_text(year, month, day),
    }


def parse_record_fields() -> dict[str, Column]:
    """Build race record columns from a card. Unparseable fields become null; the card is never dropped."""
    return {
        "url": col("url"),
        "slug": slug_of_link("href"),
        "race_name": col("name_text"),
        **parse_date_fields(),
        **parse_location_fields(col("place_text")),
        "distances": distance_items(col("distance_texts")),
    }


def extract_page_records(
    pages: DataFrame, passthrough_cols: Sequence[str], site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract race records from all given pages. The passthrough columns and ``pos`` form the sort key."""
    fields = parse_record_fields()
    return (
        extract_cards(pages, passthrough_cols, site)
        .withColumns(fields)
        .select(*passthrough_cols, "pos", *fields)
    )


def extract_crawl_records(
    pages: DataFrame, policy: Walk, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract race records from the visited pages of each crawl. ``CRAWL_CARD_KEY`` is the sort key."""
    return extract_page_records(
        get_visited_pages(pages, policy, find_crawl_stops(pages, policy, site)),
        CRAWL_PAGE_KEY,
        site,
    )


def count_records_per_page(
    pages: DataFrame, policy: Walk, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the records on each visited page. A page with the marker but no cards counts as 0."""
    visited_pages = get_visited_pages(
        pages, policy, find_crawl_stops(pages, policy, site)
    )
    parsed_pages = scan_pages(visited_pages, CRAWL_PAGE_KEY, site, texts=())
    return parsed_pages.select(
        *CRAWL_PAGE_KEY, size("links").cast("bigint").alias("records")
    )


def compute_parse_metrics(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Report per fetch: marker presence, total and deduplicated cards, and deduplicated cards missing each field.

    A site layout change shows up as a mismatch between the marker and the cards, or as a jump in a count.
    """
    parsed_pages = scan_pages(
        pages, ["fetch_id", site.has_marker(col("html")).alias("has_marker")], site
    )
    fields = parse_record_fields()
    missing_checks = {
        "no_name": coalesce(fields["race_name"], lit("")) == "",
        "no_date": fields["date_text"].isNull(),
        "no_place": fields["state_code"].isNull(),
        "no_distances": fields["distances"].isNull(),
    }
    is_card = col("pos").isNotNull()
    return (
        parsed_pages.select(
            "fetch_id", "has_marker", "link_count", inline_outer("links")
        )
        .groupBy(
            "fetch_id", "has_marker", col("link_count").cast("bigint").alias("cards")
        )
        .agg(
            count("pos").alias("kept"),
            *(
                count_if(is_card & is_missing).alias(name)
                for name, is_missing in missing_checks.items()
            ),
        )
    )


def extract_web_page_links(pages: DataFrame, prefix: str = "/") -> DataFrame:
    """Extract the distinct links of arbitrary web pages, resolving each against its page's URL."""
    valid_pages = pages.filter(col("url").rlike("^https?://") & col("html").isNotNull())
    html_df = ensure_parallelism(valid_pages, "page_id").select(
        "page_id", "html", col("url").alias("base_url")
    )
    links = find_links(html_df, prefix).select("page_id", inline("links"))
    return links.select("page_id", "pos", col("url").alias("link_url"))
