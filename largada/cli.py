"""Extract road races from captured listing pages, load them and their results, and report on the store."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from largada.jobs import maintenance, merges
from largada.jobs.corrections import apply_corrections
from largada.jobs.crawl import CRAWL_SOURCE, PREVIEW_LENGTH, ingest_crawls
from largada.jobs.export import publish_export
from largada.jobs.extract import extract_crawls
from largada.jobs.load_races import BATCH_SOURCE, load_races
from largada.jobs.load_results import load_feed, retry_pending_lines
from largada.jobs.quarantine import quarantine_rows
from largada.jobs.setup import create_missing_tables
from largada.operators.walk import DEFAULT_PAGE_LIMIT, Walk
from largada.plans.catalog import get_named_queries
from largada.schema import EXTRACTED_RECORDS_SCHEMA
from largada.session import build_session
from largada.site import DEFAULT_SITE, Site
from largada.sources.page_files import read_page_files
from largada.sources.store import Store
from largada.sources.tables import read_table
from largada.streaming import leaderboard, loads, monitors
from largada.streaming.buckets import DEFAULT_BUCKETS
from largada.streaming.sources import read_stream

type Command = Callable[[SparkSession, Namespace], None]

MAX_RUNS_SHOWN = 3


def setup(spark: SparkSession, options: Namespace) -> None:
    """Create whichever of the store's tables are missing."""
    print(
        "created:",
        ", ".join(create_missing_tables(Store(spark, options.store))) or "nothing",
    )


def extract(spark: SparkSession, options: Namespace) -> None:
    """Write the race records of captured pages, and where each crawl stopped, without loading them."""
    extraction = extract_crawls(
        _read_pages(spark, options),
        _build_pagination(options),
        f"{options.output}/stops",
        _build_site(options),
    )
    extraction.records.write.parquet(f"{options.output}/records")


def crawl(spark: SparkSession, options: Namespace) -> None:
    """Load the races on captured pages: the first pages of each crawl, or with --full all of them."""
    pages = _read_pages(spark, options)
    state_names = _read_state_names(spark, options)
    store = Store(spark, options.store)
    unique_state_names = not options.any_state_code
    run = ingest_crawls(
        store,
        pages,
        _build_pagination(options),
        _build_site(options),
        state_names,
        unique_state_names,
    )
    print(f"inserted: {run.load.inserted}, skipped: {run.load.skipped}")
    for name, report in {
        "runs": run.summary(),
        "pages": run.pages,
        "previews": run.previews,
    }.items():
        if options.report:
            report.write.parquet(f"{options.report}/{name}")
        else:
            report.orderBy(*report.columns[:2]).show(
                MAX_RUNS_SHOWN * PREVIEW_LENGTH, truncate=False
            )


def load_records(spark: SparkSession, options: Namespace) -> None:
    """Load parsed race records: a delivery in the shape of race_records, or what extract wrote."""
    if options.extracted:
        records = spark.read.schema(EXTRACTED_RECORDS_SCHEMA).parquet(options.source)
        source = CRAWL_SOURCE
    else:
        records = read_table(spark, options.source, "race_records")
        source = BATCH_SOURCE
    store = Store(spark, options.store)
    unique_state_names = not options.any_state_code
    load = load_races(
        store, records, source, _read_state_names(spark, options), unique_state_names
    )
    print(f"inserted: {load.inserted}, skipped: {load.skipped}")


def load_results(spark: SparkSession, options: Namespace) -> None:
    """Load scraped finisher lines."""
    load = load_feed(
        Store(spark, options.store), read_table(spark, options.source, "result_feed")
    )
    print(f"inserted: {load.inserted}, skipped: {load.skipped}")


def retry_results(spark: SparkSession, options: Namespace) -> None:
    """Load the skipped finisher lines whose race or modality has been stored since."""
    load = retry_pending_lines(Store(spark, options.store))
    print(f"inserted: {load.inserted}, skipped: {load.skipped}")


def refresh_finishers(spark: SparkSession, options: Namespace) -> None:
    """Merge revised finisher counts and added distances from race records into stored races."""
    records = read_table(spark, options.source, "race_records")
    maintenance.refresh_modalities(Store(spark, options.store), records).groupBy(
        "change"
    ).count().show()


def enrich_holidays(spark: SparkSession, options: Namespace) -> None:
    """Flag nationwide holidays in the calendar."""
    dates = maintenance.enrich_calendar(
        Store(spark, options.store), read_table(spark, options.source, "holidays")
    )
    print("newly flagged:", dates.filter("newly_flagged").count())


def repair_results(spark: SparkSession, options: Namespace) -> None:
    """Move results that were stored twice to the table removed_results."""
    print("removed:", maintenance.repair_results(Store(spark, options.store)).count())


def correct_results(spark: SparkSession, options: Namespace) -> None:
    """Overwrite stored results with corrected finisher lines, keeping the old values in result_history."""
    feed = read_table(spark, options.source, "result_feed")
    print(
        "values replaced:", apply_corrections(Store(spark, options.store), feed).count()
    )


def merge_cities(spark: SparkSession, options: Namespace) -> None:
    """Merge cities that differ only by case, spacing or accents; later loads follow suit."""
    print("merged:", merges.merge_city_spellings(Store(spark, options.store)).count())


def merge_races(spark: SparkSession, options: Namespace) -> None:
    """Fold races of one day and city with similar names into one, with their modalities and results."""
    merges.merge_races(Store(spark, options.store)).groupBy(
        "table_name", "change"
    ).count().show()


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Move rows that break a constraint, and all that depend on them, to the quarantined_* tables."""
    quarantine_rows(Store(spark, options.store)).groupBy(
        "table_name", "reason"
    ).count().show()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the tables that loads have appended to as evenly sized files."""
    print(
        "compacted:",
        ", ".join(maintenance.compact(Store(spark, options.store))) or "nothing",
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Publish all results as one wide table, in folders by year and state."""
    print(
        publish_export(
            Store(spark, options.store).snapshot(), Store(spark, options.output)
        )
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over a folder that Parquet files arrive in."""
    site = _build_site(options)
    state_names = _read_state_names(spark, options)
    input_name, start = {
        "pages": (
            "listing_pages",
            partial(loads.ingest_page_stream, site=site, state_names=state_names),
        ),
        "records": (
            "race_records",
            partial(loads.load_record_stream, state_names=state_names),
        ),
        "results": ("result_feed", loads.load_result_stream),
        "leaderboard": (
            "result_feed",
            partial(leaderboard.keep_leaderboard, buckets=options.buckets),
        ),
        "fetch-health": ("listing_pages", partial(monitors.watch_fetches, site=site)),
        "feed-sessions": (
            "result_feed",
            partial(monitors.watch_feed_sessions, buckets=options.buckets),
        ),
    }[options.job]
    rows = read_stream(spark, options.source, input_name, options.batch_bytes)
    start(rows, Store(spark, options.store), every=options.every).awaitTermination()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a store or a folder of tables; show its first rows or write all of them."""
    _write_or_show(get_named_queries()[options.name](spark, options.data), options)


def table(spark: SparkSession, options: Namespace) -> None:
    """Read a table of the store, a log or a live view; show its first rows or write all of them."""
    _write_or_show(
        Store(spark, options.store).snapshot(options.version)[options.name], options
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="largada", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=shared
        )
        subparser.set_defaults(command=command)
        return subparser

    store, source, site, walk, lookup, rule, result = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    store.add_argument("--store", required=True, help="location of the store")
    source.add_argument(
        "--source", required=True, help="Parquet file or folder to read"
    )
    site.add_argument(
        "--base-url",
        default=DEFAULT_SITE.base_url,
        help="what card links are resolved against",
    )
    site.add_argument(
        "--card-prefix",
        default=DEFAULT_SITE.card_prefix,
        help="how the link of a card starts",
    )
    walk.add_argument(
        "--html-files",
        action="store_true",
        help="the source holds crawl-N-page-M.html files",
    )
    extent = walk.add_mutually_exclusive_group()
    extent.add_argument(
        "--page-limit",
        type=int,
        default=DEFAULT_PAGE_LIMIT,
        help="read pages 1 to this one",
    )
    extent.add_argument(
        "--full", action="store_true", help="read from page 0 to the end of the list"
    )
    lookup.add_argument(
        "--state-names", help="Parquet lookup of state codes; by default Brazil's 27"
    )
    rule.add_argument(
        "--any-state-code",
        action="store_true",
        help="accept any number of unknown state codes",
    )
    result.add_argument("--output", help="a new folder for the whole result")
    result.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )

    add(setup, store)
    add(extract, source, site, walk).add_argument(
        "--output", required=True, help="a new folder"
    )
    crawls = add(crawl, source, store, site, walk, lookup, rule)
    crawls.add_argument(
        "--report",
        help="a new folder for the totals, page progress and preview of every run",
    )
    records = add(load_records, source, store, lookup, rule)
    records.add_argument(
        "--extracted",
        action="store_true",
        help="the source is the records folder of extract",
    )
    add(load_results, source, store)
    add(retry_results, store)
    add(refresh_finishers, source, store)
    add(enrich_holidays, source, store)
    add(repair_results, store)
    add(correct_results, source, store)
    add(merge_cities, store)
    add(merge_races, store)
    add(quarantine, store)
    add(compact, store)
    add(export, store).add_argument(
        "--output", required=True, help="location of the export"
    )

    streams = add(stream, source, store, site, lookup)
    streams.add_argument(
        "job",
        choices=[
            "pages",
            "records",
            "results",
            "leaderboard",
            "fetch-health",
            "feed-sessions",
        ],
    )
    streams.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    streams.add_argument(
        "--batch-bytes", type=int, help="most input bytes per micro-batch"
    )
    streams.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="folders of a live view of the feed",
    )

    queries = add(query, result)
    queries.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    queries.add_argument(
        "--data", required=True, help="a store, or a folder of <table>.parquet"
    )

    tables = add(table, store, result)
    tables.add_argument("name", help="such as races, record_log or leaderboard")
    tables.add_argument("--version", type=int, help="an earlier commit to read")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("largada").setLevel(options.log_level)
    options.command(build_session(options.master), options)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.save(options.output, format=options.format, header=True)
    else:
        result.show(truncate=40)


def _read_pages(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.html_files:
        return read_page_files(spark, options.source)
    return read_table(spark, options.source, "listing_pages")


def _build_pagination(options: Namespace) -> Walk:
    return Walk.full() if options.full else Walk.bounded(options.page_limit)


def _build_site(options: Namespace) -> Site:
    return Site(options.base_url, options.card_prefix)


def _read_state_names(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return (
        read_table(spark, options.state_names, "state_names")
        if options.state_names
        else None
    )
