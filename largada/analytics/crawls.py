"""Detect changes in the site's race listings between consecutive complete crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from largada.functions.text import slug_hash, slug_key, slug_of_link
from largada.operators.cards import CRAWL_PAGE_KEY, extract_cards
from largada.operators.groups import build_lookup_table, top_k
from largada.operators.sequences import with_previous_value
from largada.operators.walk import Walk, find_crawl_stops, get_visited_pages
from largada.site import DEFAULT_SITE, Site
from largada.sources.workspace import Workspace

LISTING_KEY = ["crawl_id", "hash_slug"]


def list_changes(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Diff each complete crawl against the previous one, labelling races as ``new``, ``returned`` or ``vanished``.

    A crawl is complete if it reads at least one page and paginates to the end of the list. Crawls are ordered by
    their earliest fetch time.
    """
    workspace = Workspace(pages.sparkSession, "list-changes")
    policy = Walk.full()
    complete = find_crawl_stops(pages, policy, site).filter(
        "pages_read > 0 AND stop_reason = 'no_races'"
    )
    start_times = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("started_at"))
    crawls = workspace.keep(
        complete.join(start_times, "crawl_id").withColumn(
            "crawl", struct("started_at", "crawl_id")
        )
    )
    lagged = with_previous_value(
        crawls.withColumn("site", lit(0)),
        "site",
        ["started_at", "crawl_id"],
        "crawl",
        workspace,
    )
    crawl_pairs = lagged.selectExpr(
        "crawl", "crawl.crawl_id", "previous.crawl_id AS previous_crawl_id"
    ).dropna()

    cards = extract_cards(
        get_visited_pages(pages, policy, crawls), CRAWL_PAGE_KEY, site, ["name_text"]
    )
    cards = cards.withColumn("slug", slug_of_link("href")).filter(
        slug_key("slug") != ""
    )
    unique_cards = top_k(
        cards.withColumn("hash_slug", slug_hash("slug")),
        LISTING_KEY,
        ["page_no", "pos"],
        1,
        "place",
    )
    listings = workspace.keep(
        unique_cards.selectExpr(
            *LISTING_KEY, "struct(slug, name_text AS race_name) AS card"
        )
    )
    first_seen = build_lookup_table(
        listings.join(crawls, "crawl_id"), ["hash_slug"], F.min("crawl").alias("debut")
    )

    previous_listings = listings.toDF(
        "previous_crawl_id", "hash_slug", "old_card"
    ).join(crawl_pairs, "previous_crawl_id")
    joined = listings.join(crawl_pairs, "crawl_id").join(
        previous_listings, [*crawl_pairs.columns, "hash_slug"], "full"
    )
    return (
        joined.filter("card IS NULL OR old_card IS NULL")
        .join(first_seen, "hash_slug")
        .selectExpr(
            *LISTING_KEY,
            "previous_crawl_id",
            "CASE WHEN card IS NULL THEN 'vanished' WHEN debut < crawl THEN 'returned' ELSE 'new' END AS change",
            "coalesce(card, old_card).slug AS slug",
            "coalesce(card, old_card).race_name AS race_name",
        )
    )
