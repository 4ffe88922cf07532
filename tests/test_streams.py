"""Test streaming jobs with multiple micro-batches, late data, crashes and restarts."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from largada.analytics.load_reports import summarize_new_results, count_outcomes_per_day
from largada.jobs.load_races import load_races
from largada.jobs.setup import clone_tables, create_missing_tables
from largada.plans import streams_sql
from largada.schema import STORE_TABLES
from largada.sources.store import Transaction, open_tables
from largada.streaming import leaderboard, loads, monitors
from largada.streaming.sources import read_stream
from tests.comparing import assert_has_rows, assert_matches_sql, read_rows
from tests.made_up import START_TIME, make_arrow_table, make_df, line, page, make_record
from tests.slow_load import get_inserted_records, load_sequentially
from tests.slow_pages import get_page_error, parse_records


@pytest.fixture
def deliver(spark, store, tmp_path, monkeypatch):
    """Return a helper that runs a streaming job on rows; ``crash`` fails the first attempt before or after commit."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    original_commit = Transaction.commit

    def run_stream(job, table_name, rows, crash=None):
        def failing_commit(txn):
            if crash == "after":
                original_commit(txn)
            raise RuntimeError("a crash made up for the test")

        pq.write_table(
            make_arrow_table(table_name, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made up"
            ):
                patch.setattr(Transaction, "commit", failing_commit)
                job(
                    read_stream(spark, str(source_dir), table_name), store
                ).awaitTermination()
        job(read_stream(spark, str(source_dir), table_name), store).awaitTermination()
        return store.snapshot()

    return run_stream


def deliver_with_crashes(deliver, job, table_name, rows):
    """Stream rows in three batches, crashing before the second batch commits and after the third commits."""
    batch_size = len(rows) // 3
    deliver(job, table_name, rows[:batch_size])
    deliver(job, table_name, rows[batch_size:-batch_size], crash="before")
    return deliver(job, table_name, rows[-batch_size:], crash="after")


def test_cards_load_exactly_once_across_crashes(store, awkward_dir, deliver):
    create_missing_tables(store)
    fetches = read_rows(awkward_dir, "listing_pages")
    snapshot = deliver_with_crashes(
        deliver, loads.ingest_page_stream, "listing_pages", fetches
    )
    log, _ = load_sequentially(
        parse_records(fetch for fetch in fetches if not get_page_error(fetch))
    )
    assert_has_rows(
        snapshot[loads.FETCHED_CARDS.log_table].select("fetch_id", "pos", "outcome"),
        log,
    )
    assert_has_rows(
        snapshot["races"].select("hash_slug", "slug"), get_inserted_records(log)
    )


def test_records_are_counted_exactly_once_across_crashes(
    spark, store, awkward_dir, deliver
):
    clone_tables(store, open_tables(spark, awkward_dir), STORE_TABLES)
    records = read_rows(awkward_dir, "race_records")
    snapshot = deliver_with_crashes(
        deliver, loads.load_record_stream, "race_records", records
    )
    assert_matches_sql(
        count_outcomes_per_day(snapshot["record_log"]),
        awkward_dir,
        streams_sql.STREAM_RECORD_LOAD,
    )


def test_redelivered_lines_load_exactly_once_across_crashes(
    spark, store, awkward_dir, deliver
):
    source_tables = open_tables(spark, awkward_dir)
    clone_tables(store, source_tables, STORE_TABLES)
    feed = read_rows(awkward_dir, "result_feed")
    snapshot = deliver_with_crashes(
        deliver, loads.load_result_stream, "result_feed", feed + feed[:120]
    )
    summary_df = summarize_new_results(
        snapshot.added_since(source_tables, "race_results"), snapshot["race_results"]
    )
    assert_matches_sql(summary_df, awkward_dir, streams_sql.STREAM_RESULT_LOAD)
    assert snapshot["line_log"].count() == len({row["line_id"] for row in feed})


@pytest.mark.parametrize(
    ("job", "name", "view", "statement"),
    [
        (
            leaderboard.keep_leaderboard,
            "result_feed",
            leaderboard.LEADERBOARD,
            streams_sql.STREAM_LEADERBOARD,
        ),
        (
            monitors.watch_fetches,
            "listing_pages",
            monitors.FETCH_HEALTH,
            streams_sql.STREAM_FETCH_HEALTH,
        ),
        (
            monitors.watch_feed_sessions,
            "result_feed",
            monitors.FEED_SESSIONS,
            streams_sql.STREAM_FEED_SESSIONS,
        ),
    ],
    ids=["leaderboard", "fetch-health", "feed-sessions"],
)
def test_views_do_not_depend_on_arrival_order(
    awkward_dir, deliver, job, name, view, statement
):
    rows = read_rows(awkward_dir, name)
    random.Random(5).shuffle(rows)
    assert_matches_sql(
        deliver_with_crashes(deliver, job, name, rows)[view], awkward_dir, statement
    )


def test_correction_promotes_eleventh_place_to_leaderboard(deliver):
    def update_leaderboard(rows):
        leaderboard_df = deliver(leaderboard.keep_leaderboard, "result_feed", rows)[
            leaderboard.LEADERBOARD
        ]
        return [
            int(row.bib_number)
            for row in leaderboard_df.orderBy("board_place").collect()
        ]

    assert update_leaderboard(
        [line(bib, str(bib), f"{20 + bib}:00") for bib in range(1, 12)]
    ) == list(range(1, 11))
    assert update_leaderboard([line(50, "1", "DSQ")]) == list(range(2, 12))
    assert update_leaderboard([line(60, "1", "10:00", scraped_at=START_TIME)]) == list(
        range(2, 12)
    )
    assert update_leaderboard([line(70, "12", "15:00")]) == [12, *range(2, 11)]


def test_late_line_merges_two_sessions(deliver):
    def update_sessions(*minutes):
        rows = [
            line(minute, "1", scraped_at=START_TIME + timedelta(minutes=minute))
            for minute in minutes
        ]
        sessions_df = deliver(monitors.watch_feed_sessions, "result_feed", rows)[
            monitors.FEED_SESSIONS
        ]
        return [row.line_count for row in sessions_df.orderBy("first_at").collect()]

    assert update_sessions(0, 60, 91) == [1, 1, 1]
    assert update_sessions(30, 0) == [3, 1]


def test_running_stream_commits_each_size_limited_batch(spark, store, tmp_path):
    source_dir = tmp_path / "inbox [1].parquet"
    source_dir.mkdir()
    for fetch_id in range(3):
        pq.write_table(
            make_arrow_table("listing_pages", [page(fetch_id, None)]),
            source_dir / f"{fetch_id}.parquet",
        )
    pages_df = read_stream(spark, str(source_dir), "listing_pages", batch_bytes=1)
    query = monitors.watch_fetches(pages_df, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    views = [store.snapshot(version)[monitors.FETCH_HEALTH] for version in (1, 2, 3)]
    assert [sum(row.no_races for row in view.collect()) for view in views] == [4, 8, 12]


def corrupt_parquet_data(directories):
    """Overwrite Parquet data pages, leaving the footers intact, so that any attempt to read a row fails."""
    for file in (
        file
        for directory in directories
        for file in Path(directory.removeprefix("file:")).glob("*.parquet")
    ):
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()


@pytest.mark.parametrize(
    ("job", "views", "histories"),
    [
        (
            leaderboard.keep_leaderboard,
            [leaderboard.LEADERBOARD, leaderboard.ENTRANT_LINES],
            [],
        ),
        (
            monitors.watch_feed_sessions,
            [monitors.FEED_SESSIONS],
            [monitors.SESSION_LINES],
        ),
    ],
    ids=["leaderboard", "feed-sessions"],
)
def test_small_batch_reads_and_rewrites_only_affected_bucket(
    store, deliver, job, views, histories
):
    initial = deliver(job, "result_feed", [line(1, "1")])
    (bucket,) = (Path(path).name for path in initial.paths(views[0]))
    before = deliver(
        job, "result_feed", [line(n, "1", slug=f"race-{n}") for n in range(100, 400)]
    )
    other_buckets = {
        name: {path for path in before.paths(name) if Path(path).name != bucket}
        for name in views
    }
    corrupt_parquet_data(
        set().union(*other_buckets.values(), *map(before.paths, histories))
    )

    after = deliver(job, "result_feed", [line(500, "2")])
    for name in views:
        assert (
            len(other_buckets[name]) > 25
            and set(after.paths(name)) & set(before.paths(name)) == other_buckets[name]
        )
        assert (
            after.added_since(before, name).filter("slug = 'volta-2024'").count() == 2
        )


def test_sessions_use_no_state_store_and_support_rebucketing(store, deliver):
    deliver(
        monitors.watch_feed_sessions,
        "result_feed",
        [line(n, "1", slug=f"race-{n}") for n in range(20)],
    )
    second_batch = [line(3, "1", slug="race-3"), line(21, "1", slug="race-3")]
    after = deliver(
        partial(monitors.watch_feed_sessions, buckets=2), "result_feed", second_batch
    )
    assert sorted(
        row.line_count for row in after[monitors.FEED_SESSIONS].collect()
    ) == [1] * 19 + [2]
    assert len(after.paths(monitors.FEED_SESSIONS)) == 2
    assert not store.files.exists(
        f"{store.location}/_streams/{monitors.FEED_SESSIONS}/state"
    )


def test_small_result_batch_does_not_scan_old_lines_or_other_modalities(
    spark, store, deliver
):
    create_missing_tables(store)
    load_races(
        store,
        make_df(
            spark,
            "race_records",
            [make_record(1, "volta-2024"), make_record(2, "other")],
        ),
    )
    before = deliver(
        loads.load_result_stream,
        "result_feed",
        [line(n, str(n), slug="other") for n in range(300)],
    )
    corrupt_parquet_data(before.paths("line_log") + before.paths("race_results"))
    deliver(loads.load_result_stream, "result_feed", [line(500, "1"), line(501, None)])
    after = deliver(
        loads.load_result_stream, "result_feed", [line(501, None), line(502, "1")]
    )
    new_log_df = after.added_since(before, "line_log").select("line_id", "outcome")
    assert sorted(new_log_df.collect()) == [
        (500, "inserted"),
        (501, "inserted"),
        (502, "duplicate"),
    ]
