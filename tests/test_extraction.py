"""Tests for extracting cards and records from HTML pages. All markup here is synthetic."""

import random
import tracemalloc
from itertools import accumulate, groupby, islice, pairwise

import pyarrow as pa
import pytest

from largada.jobs.extract import extract_crawls
from largada.operators.cards import (
    extract_crawl_records,
    extract_page_records,
    extract_cards,
)
from largada.operators.markup import Selector, TextField, find_links, resolve_url
from largada.operators.walk import Walk, find_crawl_gaps, find_crawl_stops
from largada.plans.catalog import get_named_queries
from largada.schema import SCHEMAS
from largada.site import Site
from largada.sources.page_files import read_page_files, write_page_files
from tests.comparing import (
    assert_has_rows,
    parametrize_queries,
    read_rows,
    collect_rows,
)
from tests.made_up import card, make_df, page, generate_tag_soup, write_tables
from tests.slow_load import compute_slug_hash
from tests.slow_pages import (
    parse_cards,
    get_page_error,
    parse_links,
    walk_pages,
    parse_records,
)


def group_by_crawl(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row["crawl_id"])]


def make_pages_df(spark, *htmls):
    return make_df(
        spark, "listing_pages", [page(i, html) for i, html in enumerate(htmls)]
    )


@parametrize_queries("card_links", "card_texts", "card_dates", "card_locations")
def test_card_queries_match_reference_parser(answer, data_dir):
    assert_has_rows(answer, parse_records(read_rows(data_dir, "listing_pages")))


@parametrize_queries("card_distances")
def test_card_distances(answer, data_dir):
    records = parse_records(read_rows(data_dir, "listing_pages"))
    expected = [
        r | item | {"item_no": n}
        for r in records
        for n, item in enumerate(r["distances"] or [], 1)
    ]
    assert_has_rows(answer, expected)


@pytest.mark.parametrize(
    ("name", "limit"), [("extract_races", 2), ("extract_races_full", None)]
)
def test_extraction_follows_pagination_policy(answer, data_dir, limit):
    assert_has_rows(
        answer, parse_records(walk_pages(read_rows(data_dir, "listing_pages"), limit))
    )


@parametrize_queries("first_races_preview")
def test_preview_numbers_first_records_per_crawl(answer, data_dir):
    crawls = group_by_crawl(
        parse_records(walk_pages(read_rows(data_dir, "listing_pages"), 2))
    )
    expected = [
        record | {"ordinal": n}
        for crawl in crawls
        for n, record in islice(enumerate(crawl, 1), 15)
    ]
    assert_has_rows(answer, expected)


@parametrize_queries("page_progress")
def test_page_progress_computes_running_total_per_crawl(answer, data_dir):
    expected = []
    for crawl in group_by_crawl(walk_pages(read_rows(data_dir, "listing_pages"))):
        counts = [len(parse_cards(fetch["html"])) for fetch in crawl]
        for fetch, count, running_total in zip(crawl, counts, accumulate(counts)):
            expected.append(
                fetch
                | {
                    "records": count,
                    "running_total": running_total,
                    "crawl_total": sum(counts),
                }
            )
    assert_has_rows(answer, expected)


@parametrize_queries("page_parse_health")
def test_parse_health_counts_unparseable_fields(answer, data_dir):
    fields = {
        "no_name": "race_name",
        "no_date": "date_text",
        "no_place": "state_code",
        "no_distances": "distances",
    }
    expected = []
    for fetch in read_rows(data_dir, "listing_pages"):
        html = fetch["html"] or ""
        parsed = parse_cards(html)
        counts = {
            "has_marker": 'href="/evento/' in html,
            "cards": len(parse_links(html)[0]),
            "kept": len(parsed),
        }
        expected.append(
            fetch
            | counts
            | {
                name: sum(not c[field] for c in parsed)
                for name, field in fields.items()
            }
        )
    assert_has_rows(answer, expected)


@parametrize_queries("site_links")
def test_extracts_links_from_arbitrary_pages(answer, data_dir):
    expected = [
        {"page_id": web_page["page_id"], "pos": pos, "link_url": url}
        for web_page in read_rows(data_dir, "pages")
        if (web_page["url"] or "").startswith(("http://", "https://"))
        for pos, url, _ in parse_links(web_page["html"], web_page["url"], "/")[1]
    ]
    assert_has_rows(answer, expected)


def test_random_tag_soup_matches_reference_parser(spark):
    rng = random.Random(7)
    fetches = [page(i, generate_tag_soup(rng, 120)) for i in range(1500)]
    pages_df = make_df(spark, "listing_pages", fetches)
    expected = parse_records(fetches)
    assert_has_rows(extract_cards(pages_df, ["fetch_id"]).drop("href"), expected)
    assert_has_rows(extract_page_records(pages_df, ["fetch_id"]), expected)


def test_parses_card_into_typed_record(spark):
    assert collect_rows(
        extract_page_records(make_pages_df(spark, card("volta")), [])
    ) == [
        {
            "pos": 1,
            "url": "https://corridas.example/evento/volta/",
            "slug": "volta",
            "race_name": "volta",
            "race_year": 2024,
            "race_day": 7,
            "race_month": 2,
            "month_abbr": "fev",
            "date_text": "2024-02-07",
            "city_name": "Campinas",
            "state_code": "SP",
            "total_finishers": 1234,
            "distances": [{"km": "5", "finishers": 300}],
        }
    ]


@pytest.mark.parametrize(
    ("html", "column", "expected"),
    [
        (
            card("a", distance="5K")[:-4] + card("b", distance="9K"),
            "distance_texts",
            [["5K", "9K"], ["9K"]],
        ),
        (
            '<a href="/evento/a"><h2 class="h6">Mara<b>tona</b></h2><h2 class="h5">x</h2>',
            "name_text",
            ["Mara tona"],
        ),
        (
            '<i class="card-header"><a href="/evento/a"><span>20<b>24</b></span></a>',
            "year_text",
            ["2024"],
        ),
        ('<a href="/evento/a"><h2 class="h5">cut <b class="of', "name_text", ["cut"]),
        (
            '<a href="/evento/a"><h2 class="h5">cut <!-- <a href="/evento/b">',
            "name_text",
            ["cut"],
        ),
        (
            '<script src="x"/><a href="/evento/a"><script><a href="/evento/b">',
            "href",
            ["/evento/a"],
        ),
        (
            '<a href="/evento/a?x=1&region=2&copy=3&amp;y">',
            "href",
            ["/evento/a?x=1&region=2&copy=3&y"],
        ),
        (card("a") + card("b/../a") + card("c"), "pos", [1, 3]),
        (
            "<div>" * 50_000 + "</p>" * 50_000 + card("a") + "<a " * 50_000,
            "name_text",
            ["a"],
        ),
        (
            card("a", place=f"x&#{'9' * 5000};y&#{'0' * 5000}65"),
            "place_text",
            ["x\ufffdyA"],
        ),
        (
            f'<a href="/evento/a&#{"9" * 5000};&#x{"f" * 5000};">',
            "href",
            ["/evento/a\ufffd\ufffd"],
        ),
    ],
    ids="unclosed inline outer-ancestor cut-tag cut-comment scripts ampersands repeat deep huge huge-href".split(),
)
def test_handles_malformed_html(spark, html, column, expected):
    assert [
        row[column]
        for row in collect_rows(extract_cards(make_pages_df(spark, html), []))
    ] == expected


@pytest.mark.parametrize(
    ("href", "expected"),
    [
        ("g:h", "g:h"),
        ("g/", "http://a/b/c/g/"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("/./g/.", "http://a/g/"),
        ("/g./..g", "http://a/g./..g"),
        ("/g//../h", "http://a/g/h"),
        ("/g?y/../x#s/./x", "http://a/g?y/../x#s/./x"),
        ("/É%20?#", "http://a/É%20?#"),
    ],
)
def test_resolves_urls_per_rfc_3986(href, expected):
    assert resolve_url("http://a/b/c/d;p?q", href) == expected


def test_extracts_cards_with_custom_site_config(spark):
    site = Site(
        "https://provas.example/lista",
        "/prova/",
        (TextField("title", (Selector("b"),)),),
    )
    pages_df = make_pages_df(spark, card("a") + '<a href="/prova/7"><b>Sete</b></a>')
    assert extract_cards(pages_df, [], site).collect() == [
        (1, "/prova/7", "https://provas.example/prova/7", "Sete")
    ]


@pytest.mark.parametrize(
    ("walk", "expected"),
    [
        (Walk.bounded(0), (0, "limit", None, False, 0)),
        (Walk.bounded(2), (2, "limit", None, False, 0)),
        (Walk.bounded(9), (2, "http_error", 3, False, 1)),
        (Walk.full(), (3, "http_error", 3, True, 1)),
    ],
)
def test_failed_refetch_stops_pagination(spark, walk, expected):
    fetches = [page(n, card("a")) for n in range(5)] + [
        page(9, card("a"), page_no=3, http_status=500)
    ]
    pages_df = make_df(spark, "listing_pages", fetches)
    assert find_crawl_stops(pages_df, walk).collect() == [(1, *expected)]
    assert extract_crawl_records(pages_df, walk).count() == (
        0 if walk.errors_abort else expected[0]
    )


def test_page_files_yield_same_records_as_table(spark, awkward_dir, tmp_path):
    fetches = read_rows(awkward_dir, "listing_pages")
    path = str(tmp_path / "páginas salvas")
    assert (
        write_page_files(make_df(spark, "listing_pages", fetches), path)
        == read_page_files(spark, path).count()
    )
    records_df = extract_crawl_records(read_page_files(spark, path), Walk.bounded(3))
    assert_has_rows(records_df, parse_records(walk_pages(fetches, 3)))
    with pytest.raises(FileExistsError):
        write_page_files(make_df(spark, "listing_pages", fetches), path)


def test_reports_aborted_crawls_and_pages_to_refetch(spark, tmp_path, caplog):
    # One character per page, from page 0: "g" = success, "E" = HTTP error, "." = empty last page, "-" = not fetched.
    crawls = {1: "gg.", 2: "ggE", 3: "E", 4: "gEEg.", 5: "g--gE"}
    fetches = [
        page(
            10 * crawl_id + page_no,
            card("a") if kind == "g" else "",
            crawl_id,
            page_no,
            503 if kind == "E" else 200,
        )
        for crawl_id, kinds in crawls.items()
        for page_no, kind in enumerate(kinds)
        if kind != "-"
    ]
    pages_df = make_df(spark, "listing_pages", fetches)
    extraction = extract_crawls(pages_df, Walk.full(), str(tmp_path / "stops"))
    assert sorted(extraction.records.select("crawl_id", "page_no").collect()) == [
        (1, 0),
        (1, 1),
        (5, 0),
    ]
    aborted_df = (
        spark.read.parquet(str(tmp_path / "stops"))
        .filter("aborted")
        .select("crawl_id", "stop_page")
    )
    assert sorted(aborted_df.collect()) == [(2, 2), (3, 0), (4, 1)]
    assert "2 at page 2, 3 at page 0, 4 at page 1" in caplog.text
    assert sorted(find_crawl_gaps(pages_df).collect()) == [
        (2, 2, 2),
        (3, 0, 0),
        (4, 1, 2),
        (5, 1, 2),
        (5, 4, 4),
    ]


@parametrize_queries("listing_changes")
def test_detects_listing_changes_between_complete_crawls(answer, data_dir):
    fetches = sorted(
        read_rows(data_dir, "listing_pages"), key=lambda fetch: fetch["fetch_id"]
    )
    snapshots = []
    for crawl_id in {fetch["crawl_id"] for fetch in fetches}:
        crawl_fetches = [fetch for fetch in fetches if fetch["crawl_id"] == crawl_id]
        pages = list(walk_pages(crawl_fetches))
        if (
            pages
            and get_page_error(
                {fetch["page_no"]: fetch for fetch in crawl_fetches}.get(len(pages))
            )
            == "no_races"
        ):
            races = {
                compute_slug_hash(row["slug"]): row
                for row in reversed(parse_records(pages))
                if row["slug"].strip()
            }
            snapshots.append(
                (min(fetch["fetched_at"] for fetch in crawl_fetches), crawl_id, races)
            )
    expected, seen = [], set()
    for (_, previous_id, previous), (_, crawl_id, current) in pairwise(
        sorted(snapshots)
    ):
        seen |= set(previous)
        for key in set(previous) ^ set(current):
            change = (
                "vanished" if key in previous else "returned" if key in seen else "new"
            )
            ids = {
                "crawl_id": crawl_id,
                "hash_slug": key,
                "previous_crawl_id": previous_id,
            }
            expected.append((previous | current)[key] | ids | {"change": change})
    assert_has_rows(answer, expected)


def measure_peak_parse_memory(scan, htmls):
    """Scan one Arrow batch and return the peak Python memory usage and the link count for each page."""
    batch = pa.record_batch(
        {
            "html": pa.array(htmls, pa.string()),
            "base_url": ["https://a.example"] * len(htmls),
        }
    )
    tracemalloc.start()
    try:
        counts = [
            count
            for output_batch in scan(iter([batch]))
            for count in output_batch["link_count"].to_pylist()
        ]
        return tracemalloc.get_traced_memory()[1], counts
    finally:
        tracemalloc.stop()


@pytest.fixture
def scans(spark, monkeypatch):
    """Capture the functions passed to mapInArrow during a test."""
    df_class, captured = type(spark.range(0)), []
    map_in_arrow = df_class.mapInArrow

    def map_in_arrow_spy(df, scan, schema):
        captured.append(scan)
        return map_in_arrow(df, scan, schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return captured


def test_peak_parse_memory_does_not_scale_with_batch_size(spark, scans):
    find_links(
        make_pages_df(spark).selectExpr("html", "url AS base_url"),
        "/evento/",
        Site().card_fields,
    )
    htmls = [card("a") * (n % 3) + "x" * 20_000 if n % 7 else None for n in range(1500)]
    htmls[0] = htmls[99] = card("a") + "x" * 1_500_000
    (small_peak, _), (large_peak, counts) = (
        measure_peak_parse_memory(scans[0], htmls[:size]) for size in (150, 1500)
    )
    assert counts == [(html or "").count("/evento/") for html in htmls]
    assert large_peak < 1.5 * small_peak


@pytest.mark.parametrize(
    "query",
    [
        "card_links",
        "stream_page_ingest",
        "page_progress",
        "listing_changes",
        "backfill_full_crawl",
        "crawl_and_load",
        "crawl_run_log",
        "card_texts",
        "page_parse_health",
    ],
)
def test_query_does_not_materialize_full_batch_as_python_objects(
    spark, awkward_dir, scans, query
):
    get_named_queries()[query](spark, awkward_dir)
    htmls = [card("a") + "x" * 20_000] * 1000
    measurements = [measure_peak_parse_memory(scan, htmls) for scan in scans]
    assert measurements and all(
        peak < 5_000_000 and counts == [1] * 1000 for peak, counts in measurements
    )


@pytest.mark.parametrize(
    "tag", ["<script>{}</script>", "<!--{}-->", '<img src="data:,{}">']
)
def test_long_tags_are_not_retained_in_memory_across_pages(spark, scans, tag):
    find_links(make_pages_df(spark).selectExpr("html", "url AS base_url"), "/evento/")
    htmls = [tag.format(f"{i}{'x' * 20_000}") + card("a") for i in range(1500)]
    (small_peak, _), (large_peak, counts) = (
        measure_peak_parse_memory(scans[0], htmls[:size]) for size in (150, 1500)
    )
    assert counts == [1] * 1500
    assert large_peak < 1.5 * small_peak


def test_preserves_multibyte_characters_at_any_page_length(spark):
    names = ["x" * (i % 9) + "é€🏃" * (i // 9) for i in range(2200)]
    htmls = [f'<a href="/evento/a"><h2 class="h5">{name}' for name in names] + [
        "",
        None,
    ]
    pages_df = make_pages_df(spark, *htmls).selectExpr(
        "fetch_id", "html", "if(fetch_id % 2 = 0, url, NULL) AS base_url"
    )
    actual = sorted(
        find_links(pages_df.coalesce(1), "/evento/", Site().card_fields).collect()
    )
    urls = ["https://corridas.example/evento/a", "/evento/a"]
    expected = [[(urls[i % 2], name)] for i, name in enumerate(names)] + [[], []]
    assert [
        [(link.url, link.name_text) for link in row.links] for row in actual
    ] == expected


@pytest.fixture(scope="module")
def long_page_dir(tmp_path_factory):
    """Write an empty store and two complete crawls. Race "c" appears only at the end of a 16 MB page."""
    crawls = {
        1: [card("a"), card("b") + "x" * 16_000_000 + card("c"), ""],
        2: [card("a"), card("b"), ""],
    }
    fetches = [
        page(10 * crawl_id + page_no, html, crawl_id, page_no)
        for crawl_id, htmls in crawls.items()
        for page_no, html in enumerate(htmls)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        **dict.fromkeys(SCHEMAS, []) | {"listing_pages": fetches},
    )


@pytest.fixture
def small_batches_only(spark, monkeypatch):
    """Fail any mapInArrow task that receives an Arrow batch larger than 12 MB."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 12_000_000:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_size_check(df, scan, schema):
        return map_in_arrow(
            df, lambda batches: scan(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_with_size_check)


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        ("card_links", "slug", ["a", "a", "b", "b", "c"]),
        ("stream_page_ingest", "slug", ["a", "b", "c"]),
        ("page_progress", "running_total", [1, 1, 2, 3]),
        ("listing_changes", "slug", ["c"]),
        ("backfill_full_crawl", "slug", ["a", "b", "c"]),
        ("crawl_and_load", "extracted", [1, 2]),
        ("crawl_run_log", "records", [0, 0, 1, 2]),
        ("card_texts", "name_text", ["a", "a", "b", "b", "c"]),
        ("page_parse_health", "kept", [0, 0, 1, 1, 1, 2]),
    ],
)
def test_query_reads_long_pages_in_small_batches(
    spark, long_page_dir, small_batches_only, query, column, expected
):
    assert (
        sorted(
            row[column]
            for row in get_named_queries()[query](spark, long_page_dir).collect()
        )
        == expected
    )
