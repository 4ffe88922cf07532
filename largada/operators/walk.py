"""Select which captured pages of a crawl to process.

A crawl reads the numbered pages of the race list in order and stops at the first one that is missing,
failed or lists no races. The latest fetch of each page is used, even if an earlier one was better.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    try_add,
    when,
)

from largada.operators.groups import build_lookup_table
from largada.operators.sequences import with_previous_value
from largada.site import DEFAULT_SITE, Site
from largada.sources.workspace import Workspace

DEFAULT_PAGE_LIMIT = 2
STOP_REASONS = ("missing", "http_error", "no_races")
FETCH_KEY = ["crawl_id", "page_no", "fetch_id"]


@dataclass(frozen=True)
class Walk:
    """The page range of a crawl, and whether an HTTP error aborts the crawl or only stops pagination."""

    first_page: int
    last_page: int | None
    errors_abort: bool

    @classmethod
    def bounded(cls, page_limit: int = DEFAULT_PAGE_LIMIT) -> Walk:
        """Return the routine policy: read pages 1 to the limit, keeping any read before an error."""
        if page_limit < 0:
            raise ValueError("the page limit cannot be negative")
        return cls(1, page_limit, errors_abort=False)

    @classmethod
    def full(cls) -> Walk:
        """Return the backfill policy: read from page 0 to the end of the list, aborting on an HTTP error."""
        return cls(0, None, errors_abort=True)

    def covers(self, page_no: Column) -> Column:
        if self.last_page is None:
            return page_no >= self.first_page
        return page_no.between(self.first_page, self.last_page)


def is_http_error(status: Column) -> Column:
    """Check for an HTTP error status, treating null as success."""
    return coalesce(status >= 400, lit(False))


def classify_page_error(site: Site = DEFAULT_SITE) -> Column:
    """Classify a fetch as ``http_error`` or ``no_races``, or return null if it is valid."""
    return when(is_http_error(col("http_status")), "http_error").when(
        ~site.has_marker(col("html")), "no_races"
    )


def find_crawl_stops(
    pages: DataFrame, policy: Walk, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find where and why pagination stops in each crawl.

    Returns ``crawl_id``, ``pages_read``, ``stop_reason`` (missing, http_error, no_races or limit),
    ``stop_page`` (null at the limit), ``aborted`` and ``pages_ignored``: the number of captured pages in the
    policy's range that follow the stop page.

    Pages are not sorted per crawl, since the data may be skewed toward one crawl. The first missing page
    is either the policy's first page or the successor of a captured one, so two aggregations find it.
    """
    page_no, state = col("page_no"), col("state")
    first_stop_pages = [
        F.min(when(state == reason, page_no)).alias(reason) for reason in STOP_REASONS
    ]
    captured_count = count_if(state != "missing").alias("captured")
    crawls = build_lookup_table(
        _get_page_states(pages, policy, site),
        ["crawl_id"],
        *first_stop_pages,
        captured_count,
    )
    stop_page = least(*STOP_REASONS)
    stop_reason = coalesce(
        *(when(col(reason) == stop_page, reason) for reason in STOP_REASONS)
    )
    pages_read = stop_page - policy.first_page
    return crawls.select(
        "crawl_id",
        pages_read.alias("pages_read"),
        when(policy.covers(stop_page), stop_reason)
        .otherwise("limit")
        .alias("stop_reason"),
        when(policy.covers(stop_page), stop_page).alias("stop_page"),
        ((stop_reason == "http_error") & lit(policy.errors_abort)).alias("aborted"),
        (col("captured") - pages_read - (stop_reason != "missing").cast("int")).alias(
            "pages_ignored"
        ),
    )


def get_visited_fetches(pages: DataFrame, policy: Walk, stops: DataFrame) -> DataFrame:
    """Return the ``FETCH_KEY`` columns of the pages read before each crawl stops, excluding aborted crawls."""
    is_visited = (col("page_no") < col("pages_read") + policy.first_page) & ~col(
        "aborted"
    )
    pages_in_range = pages.filter(policy.covers(col("page_no")))
    return (
        get_latest_fetches(pages_in_range)
        .join(stops, "crawl_id")
        .filter(is_visited)
        .select(*FETCH_KEY)
    )


def get_visited_pages(pages: DataFrame, policy: Walk, stops: DataFrame) -> DataFrame:
    """Return full rows for ``get_visited_fetches``, without sorting or grouping HTML or parsing ignored pages."""
    fetches = get_visited_fetches(pages, policy, stops).hint("shuffle_hash")
    return pages.filter(policy.covers(col("page_no"))).join(
        fetches, FETCH_KEY, "left_semi"
    )


def find_crawl_gaps(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Find ranges of invalid or missing pages before a valid page, and any HTTP error right after the last one.

    Refetching exactly these pages lets a full crawl reach every valid captured page without aborting.
    """
    workspace = Workspace(pages.sparkSession, "holes")
    states = workspace.keep(
        _get_page_states(pages, Walk.full(), site).filter(
            "state IN ('good', 'http_error')"
        )
    )
    valid_pages = states.filter("state = 'good'").withColumn(
        "good_page", col("page_no")
    )
    lagged = with_previous_value(
        valid_pages, "crawl_id", ["page_no"], "good_page", workspace
    )
    gaps = lagged.selectExpr(
        "crawl_id",
        "coalesce(previous + 1, 0) AS first_page",
        "good_page - 1 AS last_page",
    )

    last_valid_pages = build_lookup_table(
        valid_pages, ["crawl_id"], F.max("page_no").alias("last_good")
    )
    errors = states.filter("state = 'http_error'").join(
        last_valid_pages, "crawl_id", "left"
    )
    trailing_errors = errors.filter("page_no - 1 = coalesce(last_good, -1)").select(
        "crawl_id", "page_no", "page_no"
    )
    return gaps.filter("first_page <= last_page").union(trailing_errors)


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the ``FETCH_KEY`` columns of the latest fetch of each page."""
    return pages.groupBy("crawl_id", "page_no").agg(F.max("fetch_id").alias("fetch_id"))


def _get_page_states(pages: DataFrame, policy: Walk, site: Site) -> DataFrame:
    """Return the ``state`` (``good`` or a stop reason) of the first page, each captured page and its successor."""
    fetches = pages.filter(policy.covers(col("page_no"))).select(
        *FETCH_KEY, classify_page_error(site).alias("fault")
    )
    next_page = when(policy.covers(col("page_no")), try_add("page_no", lit(1)))
    first_page = lit(policy.first_page)
    expected_pages = pages.select(
        "crawl_id", explode(array(first_page, coalesce(next_page, first_page)))
    )
    fetch_summary = (
        fetches.unionByName(
            expected_pages.toDF("crawl_id", "page_no"), allowMissingColumns=True
        )
        .groupBy("crawl_id", "page_no")
        .agg(
            expr("max(fetch_id) AS last_fetch"),
            expr("max(if(fault = 'http_error', fetch_id, NULL)) AS last_error"),
            expr("max(if(fault = 'no_races', fetch_id, NULL)) AS last_without_races"),
        )
    )
    last_fetch = col("last_fetch")
    state = (
        when(last_fetch.isNull(), "missing")
        .when(last_fetch == col("last_error"), "http_error")
        .when(last_fetch == col("last_without_races"), "no_races")
        .otherwise("good")
    )
    return fetch_summary.select("crawl_id", "page_no", state.alias("state"))
