"""End-to-end CLI tests, from store setup to reporting."""

from datetime import date

import pytest

from largada.cli import main
from largada.sources.store import open_tables
from tests.made_up import card, line, page, make_record, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out

    return run_command


def test_store_lifecycle_from_setup_to_export(spark, run, tmp_path):
    write_tables(
        tmp_path,
        listing_pages=[
            page(1, card("volta-2024") + card("ruim", day=31)),
            page(2, card("b")),
            page(3, card("c")),
        ],
        race_records=[
            make_record(1, "volta-2024", distances=[("5", 9), ("10", 1)]),
            make_record(2, "d"),
        ],
        result_feed=[
            line(1, "7"),
            line(2, "7"),
            line(3, None),
            line(4, "7", distance=10),
        ],
        holidays=[(date(2024, 1, 1), None, "Ano Novo")],
    )
    store_arg = f"--store {tmp_path}/store"
    inputs = ("listing_pages", "race_records", "result_feed")
    pages_arg, records_arg, feed_arg = (
        f"--source {tmp_path}/{name}.parquet" for name in inputs
    )

    assert "race_results" in run(f"setup {store_arg}")
    assert "inserted: 2, skipped: 1" in run(f"crawl {pages_arg} {store_arg}")
    assert "inserted: 1, skipped: 3" in run(
        f"crawl {pages_arg} {store_arg} --page-limit 3"
    )
    assert "inserted: 1, skipped: 1" in run(f"load-records {records_arg} {store_arg}")
    assert "inserted: 2, skipped: 2" in run(f"load-results {feed_arg} {store_arg}")
    assert "updated" in run(f"refresh-finishers {records_arg} {store_arg}")
    assert "inserted: 1, skipped: 0" in run(f"retry-results {store_arg}")
    assert "inserted: 0, skipped: 0" in run(f"retry-results {store_arg}")
    run(f"stream results {feed_arg} {store_arg}")
    assert "removed: 0" in run(f"repair-results {store_arg}")
    assert "values replaced: 0" in run(f"correct-results {feed_arg} {store_arg}")
    assert "merged: 0" in run(f"merge-cities {store_arg}")
    assert "removed" not in run(f"merge-races {store_arg}")
    assert "reason" in run(f"quarantine {store_arg}")
    assert "newly flagged: 1" in run(
        f"enrich-holidays --source {tmp_path}/holidays.parquet {store_arg}"
    )
    assert "races" in run(f"compact {store_arg}")
    assert "[{5, 9}, {10, 1}]" in run(f"query race_catalog --data {tmp_path}/store")

    assert open_tables(spark, f"{tmp_path}/store")["races"].count() == 4
    run(f"table races {store_arg} --version 2 --output {tmp_path}/races --format csv")
    assert {
        row.slug for row in spark.read.csv(f"{tmp_path}/races", header=True).collect()
    } == {"volta-2024", "b"}
    exported_df = spark.read.parquet(
        run(f"export {store_arg} --output {tmp_path}/export").strip()
    )
    assert (
        exported_df.select("race_year", "state_code", "finish_s").collect()
        == [(2024, "SP", 1500)] * 3
    )


def test_extracts_from_html_files(spark, run, tmp_path):
    (tmp_path / "crawl-4-page-0.html").write_text(card("volta"))
    run(
        f"extract --source {tmp_path} --html-files --full --base-url http://x.example --output {tmp_path}/out"
    )
    records_df = spark.read.parquet(f"{tmp_path}/out/records")
    assert records_df.select("crawl_id", "url").collect() == [
        (4, "http://x.example/evento/volta/")
    ]
    assert spark.read.parquet(f"{tmp_path}/out/stops").first().stop_page == 1

    run(f"setup --store {tmp_path}/store")
    assert "inserted: 1" in run(
        f"load-records --extracted --source {tmp_path}/out/records --store {tmp_path}/store"
    )


def test_reports_preview_and_page_progress_per_crawl(spark, run, tmp_path):
    cards = [
        "".join(card(f"race-{page_no}-{n}") for n in range(10)) for page_no in (1, 2)
    ]
    pages = [
        page(10 * crawl_id + n, html, crawl_id, n)
        for crawl_id in (1, 2)
        for n, html in enumerate(cards, 1)
    ]
    write_tables(tmp_path, listing_pages=pages)
    run(f"setup --store {tmp_path}/store")
    run(
        f"crawl --source {tmp_path}/listing_pages.parquet --store {tmp_path}/store --report {tmp_path}/report"
    )
    runs, progress, previews = (
        spark.read.parquet(f"{tmp_path}/report/{n}")
        for n in ("runs", "pages", "previews")
    )
    assert sorted(runs.collect()) == [(1, 2, 20, 20, 0), (2, 2, 20, 0, 20)]
    assert sorted(progress.filter("crawl_id = 2").collect()) == [
        (2, n, "read", 10, 10 * n, 0, 10, 0) for n in (1, 2)
    ]
    last_rows = previews.filter("ordinal >= 15").collect()
    assert [(row.slug, row.url.endswith("/evento/race-2-4/")) for row in last_rows] == [
        ("race-2-4", True)
    ] * 2
