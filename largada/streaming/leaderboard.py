"""Streaming top-ten leaderboard per race and distance, where a correction replaces an entrant's earlier time.

A correction can drop an entrant from the leaderboard and promote the eleventh, so the store keeps the
latest result line of every entrant. Both tables are hash-bucketed by race and distance. A micro-batch reads
and overwrites only the affected buckets, and deduplicates only the entrants present in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lower
from pyspark.sql.streaming import StreamingQuery

from largada.operators.groups import top_k
from largada.operators.result_lines import parse_lines
from largada.session import run_concurrently
from largada.sources.store import Transaction, Store
from largada.sources.workspace import Workspace
from largada.streaming.buckets import DEFAULT_BUCKETS, AffectedBuckets
from largada.streaming.sink import publish_batches

LEADERBOARD = "leaderboard"
ENTRANT_LINES = "entrant_lines"

LEADERBOARD_KEY = ["slug", "distance"]
ENTRANT_KEY = [*LEADERBOARD_KEY, "bib_number"]
DISPLAY_COLUMNS = ["bib_number", "athlete_name", "finish_s", "line_id"]


def keep_leaderboard(
    feed: DataFrame,
    store: Store,
    places: int = 10,
    buckets: int = DEFAULT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``leaderboard`` table, tolerating out-of-order and duplicate lines."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with Workspace(txn.spark, "leaderboard") as workspace:
            entrants = workspace.keep(_get_latest_lines(batch_df))
            affected_buckets = AffectedBuckets(txn, entrants, LEADERBOARD_KEY, buckets)
            if ENTRANT_LINES in txn.base:
                entrants = _upsert_entrant_lines(
                    affected_buckets.read(ENTRANT_LINES), entrants, workspace
                )
            fastest = top_k(
                entrants.filter("finish_s > 0"),
                LEADERBOARD_KEY,
                ["finish_s", "line_id"],
                places,
                "board_place",
            )
            run_concurrently(
                txn.spark,
                lambda: affected_buckets.replace(ENTRANT_LINES, entrants),
                lambda: affected_buckets.replace(
                    LEADERBOARD,
                    fastest.select(*LEADERBOARD_KEY, "board_place", *DISPLAY_COLUMNS),
                ),
            )

    lines = (
        parse_lines(feed).dropna(subset=ENTRANT_KEY).withColumn("slug", lower("slug"))
    )
    return publish_batches(
        lines.select(*LEADERBOARD_KEY, *DISPLAY_COLUMNS, "scraped_at"),
        store,
        LEADERBOARD,
        write_batch,
        every=every,
    )


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    return top_k(
        lines, ENTRANT_KEY, [desc("scraped_at"), desc("line_id")], 1, "recency"
    ).drop("recency")


def _upsert_entrant_lines(
    existing_df: DataFrame, updates_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Merge updates into the existing lines and return the latest line for each entrant."""
    upserted_df = _get_latest_lines(
        existing_df.join(updates_df, ENTRANT_KEY, "left_semi").unionByName(updates_df)
    )
    return existing_df.join(updates_df, ENTRANT_KEY, "left_anti").unionByName(
        workspace.keep(upserted_df)
    )
