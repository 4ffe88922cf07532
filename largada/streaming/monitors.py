"""Streaming monitors for the crawler and the result feed.

No watermark is set, because late rows must always be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    make_interval,
    session_window,
)
from pyspark.sql.streaming import StreamingQuery

from largada.functions.text import slug_key
from largada.operators.result_lines import filter_unprocessed_lines
from largada.operators.walk import classify_page_error
from largada.site import DEFAULT_SITE, Site
from largada.sources.store import Transaction, Store
from largada.sources.workspace import Workspace
from largada.streaming.buckets import DEFAULT_BUCKETS, AffectedBuckets
from largada.streaming.sink import publish_batches

FETCH_HEALTH = "fetch_health"
FEED_SESSIONS = "feed_sessions"
SESSION_LINES = "session_lines"


def watch_fetches(
    pages: DataFrame, store: Store, site: Site = DEFAULT_SITE, every: str | None = None
) -> StreamingQuery:
    """Maintain ``fetch_health``: fetch, HTTP error and no-race page counts in 1-hour windows sliding by 15 minutes."""
    error_type = col("fault")
    window_metrics = (
        pages.select("fetched_at", classify_page_error(site).alias("fault"))
        .groupBy(F.window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("fetches"),
            count_if(error_type == "http_error").alias("errors"),
            count_if(error_type == "no_races").alias("no_races"),
        )
        .selectExpr(
            "window.start AS window_start",
            "fetches",
            "errors",
            "no_races",
            "errors / fetches AS error_rate",
        )
    )

    def write_batch(txn: Transaction, all_windows: DataFrame) -> None:
        txn.replace(FETCH_HEALTH, all_windows)

    return publish_batches(
        window_metrics, store, FETCH_HEALTH, write_batch, "complete", every
    )


def watch_feed_sessions(
    feed: DataFrame,
    store: Store,
    gap_minutes: int = 30,
    buckets: int = DEFAULT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``feed_sessions``: per-race sessions of lines scraped at most ``gap_minutes`` apart.

    The stream is stateless. Redeliveries are deduplicated against ``session_lines``, the sorted IDs of processed
    lines, and only the affected buckets are merged. To limit skew from hot races, lines are pre-aggregated per
    race into tumbling windows of ``gap_minutes``. Lines in one such window always belong to the same session.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with Workspace(txn.spark, "sessions") as workspace:
            lines = workspace.keep(batch_df.distinct())
            if SESSION_LINES in txn.base:
                lines = filter_unprocessed_lines(
                    lines, txn.base[SESSION_LINES], workspace
                )
            txn.append(SESSION_LINES, lines.select("line_id"))
            affected_buckets = AffectedBuckets(txn, lines, ["slug"], buckets)

            line_spans = lines.selectExpr(
                "slug",
                "scraped_at AS first_at",
                "scraped_at AS last_at",
                "1L AS line_count",
            )
            spans = _merge_spans(
                line_spans, F.window("first_at", f"{gap_minutes} minutes")
            )
            if FEED_SESSIONS in txn.base:
                spans = spans.unionByName(affected_buckets.read(FEED_SESSIONS))
            span_seconds = expr(
                "(unix_micros(last_at) - unix_micros(first_at)) * 0.000001BD"
            )
            gap_duration = make_interval(mins=lit(gap_minutes), secs=span_seconds)
            affected_buckets.replace(
                FEED_SESSIONS,
                _merge_spans(spans, session_window("first_at", gap_duration)),
            )

    lines = feed.select("line_id", "scraped_at", slug_key("slug").alias("slug")).filter(
        "slug != ''"
    )
    return publish_batches(lines, store, FEED_SESSIONS, write_batch, every=every)


def _merge_spans(spans: DataFrame, window: Column) -> DataFrame:
    """Merge spans into one row per race and window."""
    merged = spans.groupBy("slug", window).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("line_count").alias("line_count"),
    )
    return merged.select(*spans.columns)
