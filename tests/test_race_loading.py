"""Test the set-based race loader against a row-by-row reference implementation."""

import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from largada.analytics.load_reports import find_applied_fallbacks
from largada.analytics.races import build_race_catalog
from largada.jobs.crawl import CRAWL_LOG_TABLE, ingest_crawls
from largada.jobs.load_races import TARGET_TABLES, RaceLoad, load_races
from largada.jobs.setup import create_missing_tables
from largada.operators import audits
from largada.operators.walk import Walk
from tests.comparing import (
    assert_has_rows,
    assert_same_rows,
    parametrize_queries,
    read_rows,
    collect_rows,
)
from tests.made_up import (
    START_TIME,
    card,
    make_df,
    page,
    generate_records,
    make_record,
    write_tables,
)
from tests.slow_load import (
    FALLBACK,
    compute_slug_hash,
    get_inserted_records,
    load_sequentially,
)
from tests.slow_pages import get_page_error, walk_pages, parse_records

SLUGS = [f"race-{number}" for number in range(40)]


def run_reference_load(data_dir, records=None):
    if records is None:
        records = sorted(
            read_rows(data_dir, "race_records"), key=lambda row: row["seq"]
        )
    return load_sequentially(
        records, read_rows(data_dir, "states"), read_rows(data_dir, "races")
    )


def load(store, records, **options):
    create_missing_tables(store)
    return load_races(store, make_df(store.spark, "race_records", records), **options)


def outcomes(race_load: RaceLoad):
    return [
        row.outcome for row in race_load.log.orderBy("seq").select("outcome").collect()
    ]


def mask_generated_ids(rows, id_column, existing_rows):
    """Assert that IDs are unique and non-null, then mask newly generated ones, whose values are arbitrary."""
    assert len({row[id_column] for row in rows} - {None}) == len(rows)
    existing_ids = {row[id_column] for row in existing_rows}
    return [
        row if row[id_column] in existing_ids else row | {id_column: None}
        for row in rows
    ]


@parametrize_queries("load_race_records")
def test_record_outcomes_match_reference(answer, data_dir):
    assert_has_rows(answer, run_reference_load(data_dir)[0])


@parametrize_queries("upsert_states")
def test_upsert_states_applies_canonical_names(answer, data_dir):
    existing_states = {row["state_code"]: row for row in read_rows(data_dir, "states")}
    expected = []
    for code, name in run_reference_load(data_dir)[1].items():
        before = existing_states.get(code, {"state_id": None})
        change = (
            "added"
            if code not in existing_states
            else "kept" if before["state_name"] == name else "renamed"
        )
        expected.append(
            before | {"state_code": code, "state_name": name, "change": change}
        )
    actual = collect_rows(answer)
    assert_same_rows(
        mask_generated_ids(actual, "state_id", existing_states.values()), expected
    )


@parametrize_queries("upsert_cities")
def test_upsert_cities_deduplicates_by_name_and_state(answer, data_dir):
    state_codes = {
        row["state_id"]: row["state_code"] for row in read_rows(data_dir, "states")
    }
    cities = read_rows(data_dir, "cities")
    existing_rows = [
        (row["city_name"], state_codes.get(row["state_id"]), False, row["city_id"])
        for row in cities
    ]
    incoming_keys = {
        (row["city_name"], row["state_code"])
        for row in get_inserted_records(run_reference_load(data_dir)[0])
    }
    new_rows = [
        (*key, True, None) for key in incoming_keys - {row[:2] for row in existing_rows}
    ]
    expected = [dict(zip(answer.columns, row)) for row in existing_rows + new_rows]
    assert_same_rows(
        mask_generated_ids(collect_rows(answer), "city_id", cities), expected
    )


@parametrize_queries("upsert_dates")
def test_upsert_dates_corrects_weekday_and_preserves_other_columns(answer, data_dir):
    existing_dates = read_rows(data_dir, "calendar_dates")
    expected = {row["cal_date"]: row | {"change": "kept"} for row in existing_dates}
    for day in {
        row["race_date"]
        for row in get_inserted_records(run_reference_load(data_dir)[0])
    }:
        parts = {
            "cal_date": day,
            "cal_day": day.day,
            "cal_month": day.month,
            "cal_year": day.year,
        }
        new_row = parts | {
            "date_id": None,
            "day_of_week": day.isoweekday(),
            "is_holiday": False,
            "change": "added",
        }
        if expected.setdefault(day, new_row)["day_of_week"] != day.isoweekday():
            expected[day] |= {"day_of_week": day.isoweekday(), "change": "repaired"}
    actual = collect_rows(answer)
    assert_same_rows(
        mask_generated_ids(actual, "date_id", existing_dates), list(expected.values())
    )


@parametrize_queries("insert_races")
def test_inserted_races_reference_correct_city_and_date(answer, data_dir):
    assert_has_rows(
        answer.drop("race_id", "created_at"),
        get_inserted_records(run_reference_load(data_dir)[0]),
    )
    rows = mask_generated_ids(
        collect_rows(answer), "race_id", read_rows(data_dir, "races")
    )
    assert all(row["race_id"] is None and row["created_at"] for row in rows)


@parametrize_queries("crawl_and_load")
def test_crawl_and_load_reports_counts_per_crawl(answer, data_dir):
    fetches = read_rows(data_dir, "listing_pages")
    crawled_pages = list(walk_pages(fetches, 2))
    zero_counts = dict.fromkeys(["pages_read", "extracted", "inserted", "skipped"], 0)
    expected = {
        fetch["crawl_id"]: {"crawl_id": fetch["crawl_id"], **zero_counts}
        for fetch in fetches
    }
    for fetch in crawled_pages:
        expected[fetch["crawl_id"]]["pages_read"] += 1
    for row in run_reference_load(data_dir, parse_records(crawled_pages))[0]:
        expected[row["crawl_id"]]["extracted"] += 1
        expected[row["crawl_id"]][
            "inserted" if row["outcome"] == "inserted" else "skipped"
        ] += 1
    assert_has_rows(answer, list(expected.values()))


@parametrize_queries("backfill_full_crawl")
def test_backfill_loads_complete_crawls(answer, data_dir):
    log, _ = run_reference_load(
        data_dir, parse_records(walk_pages(read_rows(data_dir, "listing_pages")))
    )
    assert_has_rows(answer, get_inserted_records(log))


@parametrize_queries("stream_page_ingest")
def test_page_stream_loads_all_successful_fetches(answer, data_dir):
    fetches = sorted(
        read_rows(data_dir, "listing_pages"), key=lambda fetch: fetch["fetch_id"]
    )
    log, _ = run_reference_load(
        data_dir, parse_records(fetch for fetch in fetches if not get_page_error(fetch))
    )
    assert_has_rows(answer, get_inserted_records(log))


@pytest.mark.parametrize(
    "holders",
    [[], ["YY"], ["ZZ"], ["XX", "YY"], ["AC"], ["AC", "RJ"], ["AC", "XX"], ["TO"]],
    ids=str,
)
def test_fallback_state_name_conflicts_match_reference(store, tmp_path, holders):
    states = [
        {"state_id": n, "state_name": FALLBACK, "state_code": code}
        for n, code in enumerate(holders)
    ]
    write_tables(tmp_path / "store", states=states, races=[])
    records = [make_record(-900, "first", "XX"), make_record(-800, "first", "YY")]
    records += generate_records(random.Random(str(holders)), 200, SLUGS)
    race_load = RaceLoad.decide(
        store.begin(), make_df(store.spark, "race_records", records)
    )
    assert outcomes(race_load) == [
        row["outcome"] for row in load_sequentially(records, states)[0]
    ]


def test_only_inserted_records_reserve_slug_or_fallback_name(store):
    cases = [
        (make_record(1, "a", "XX", race_day=32), "date_invalid"),
        (make_record(2, "a"), "inserted"),
        (make_record(3, " A ", "XX"), "duplicate"),
        (make_record(4, "b", "YY"), "inserted"),
        (make_record(5, "c", "XX", race_day=32), "state_name_conflict"),
        (make_record(6, "c", None), "state_name_conflict"),
        (make_record(7, "c", distances=[("0", 1), ("5", 1)]), "distance_check"),
        (make_record(8, "c", "yy", distances=[(None, -1), ("abc", -1)]), "inserted"),
        (make_record(9, "\xa0"), "missing_slug"),
    ]
    race_load = load(store, [row for row, _ in cases])
    assert outcomes(race_load) == [outcome for _, outcome in cases]
    assert (race_load.inserted, race_load.skipped) == (3, 6)


@pytest.mark.parametrize("unique_state_names", [True, False])
def test_incremental_loads_match_reference_and_pass_audits(store, unique_state_names):
    records = generate_records(
        random.Random(3), 240, SLUGS + [f"rare-{n}" for n in range(100)]
    )
    log, _ = load_sequentially(records, unique_state_names=unique_state_names)
    batches = [
        load(store, records[i : i + 80], unique_state_names=unique_state_names)
        for i in (0, 80, 160)
    ]
    assert [outcome for batch in batches for outcome in outcomes(batch)] == [
        row["outcome"] for row in log
    ]
    assert load(store, records, unique_state_names=unique_state_names).inserted == 0

    tables = store.snapshot()
    expected = [
        row
        | {
            "distances": [
                {"distance": km, "finishers": n}
                for km, n in sorted(dict(row["items"]).items())
            ]
        }
        for row in get_inserted_records(log)
    ]
    assert_has_rows(
        build_race_catalog(tables).select(
            "slug", "city_name", "state_code", "race_date", "distances"
        ),
        expected,
    )
    violated_keys = [
        row.key_columns
        for row in audits.audit_keys(tables).filter("surplus_rows > 0").collect()
    ]
    assert violated_keys == ([] if unique_state_names else ["state_name"])
    assert audits.audit_completeness(tables).filter("NOT passed").isEmpty()
    for audit in (
        audits.orphans,
        audits.limit_violations,
        audits.derived_value_mismatches,
    ):
        assert audit(tables).collect() == []


def test_load_repairs_referenced_dimensions_without_reusing_orphaned_keys(
    store, tmp_path
):
    write_tables(
        tmp_path / "store",
        states=[(1, "Sao Paulo", "SP")],
        cities=[(1, "Campinas", 1), (2, "Órfã", 2)],
        calendar_dates=[(1, date(2024, 1, 1), 1, 1, 2024, 7, True)],
        races=[(1, "b", compute_slug_hash("b"), "B", 3, 2, START_TIME)],
        modalities=[(1, 2, 5, None)],
    )
    create_missing_tables(store)
    orphans = collect_rows(audits.orphans(store.snapshot()))
    load(
        store,
        [
            make_record(1, "c", "MG", race_day=3),
            make_record(2, " B ", "RJ", race_day=2),
            make_record(3, "a"),
        ],
    )

    tables = store.snapshot()
    assert sorted(row[1:] for row in tables["states"].collect()) == [
        ("Minas Gerais", "MG"),
        ("São Paulo", "SP"),
    ]
    assert sorted(row[2:] for row in tables["calendar_dates"].collect()) == [
        (1, 1, 2024, 1, True),
        (3, 1, 2024, 3, False),
    ]
    assert len(orphans) == 4
    assert_has_rows(audits.orphans(tables), orphans)


def test_null_seq_rejects_entire_batch(store):
    with pytest.raises(SparkRuntimeException, match="without seq"):
        load(store, [make_record(1, "a"), make_record(2, "b") | {"seq": None}])
    assert store.snapshot()["races"].isEmpty()


def test_uncommitted_load_leaves_tables_unchanged(store):
    load(store, [make_record(1, "a")])
    table_names = [*TARGET_TABLES, "record_log"]
    before = {name: collect_rows(store.snapshot()[name]) for name in table_names}
    RaceLoad.decide(
        store.begin(), make_df(store.spark, "race_records", [make_record(2, "b", "RJ")])
    ).write()
    assert {
        name: collect_rows(store.snapshot()[name]) for name in table_names
    } == before

    assert load(store, [make_record(2, "b", "RJ")]).inserted == 1
    assert all(
        row in collect_rows(store.snapshot()[name])
        for name in table_names
        for row in before[name]
    )


def test_backfill_reports_aborted_crawls_and_is_idempotent(store):
    create_missing_tables(store)
    fetches = [
        page(0, card("a")),
        page(1, None, http_status=503),
        page(2, card("b"), crawl_id=2, page_no=0),
    ]
    pages_df = make_df(store.spark, "listing_pages", fetches)
    assert ingest_crawls(store, pages_df, Walk.full()).load.inserted == 1
    assert store.snapshot()[CRAWL_LOG_TABLE].filter("aborted").select(
        "crawl_id", "stop_page"
    ).collect() == [(1, 1)]
    assert ingest_crawls(store, pages_df, Walk.full()).load.inserted == 0
    assert store.snapshot()["races"].select("slug").collect() == [("b",)]


@parametrize_queries("crawl_run_log")
def test_crawl_run_log_reports_status_and_counts_per_page(answer, data_dir):
    fetches = sorted(
        read_rows(data_dir, "listing_pages"), key=lambda fetch: fetch["fetch_id"]
    )
    latest_fetches = {(fetch["crawl_id"], fetch["page_no"]): fetch for fetch in fetches}
    log = run_reference_load(data_dir, parse_records(walk_pages(fetches, 2)))[0]
    expected = []
    for crawl_id in {fetch["crawl_id"] for fetch in fetches}:
        total = 0
        for page_no in (1, 2):
            page_outcomes = [
                row["outcome"]
                for row in log
                if (row["crawl_id"], row["page_no"]) == (crawl_id, page_no)
            ]
            error = get_page_error(latest_fetches.get((crawl_id, page_no)))
            total = total + len(page_outcomes)
            counts = page_outcomes.count("inserted"), page_outcomes.count("duplicate")
            expected.append(
                (
                    crawl_id,
                    page_no,
                    error or "read",
                    len(page_outcomes),
                    total,
                    *counts,
                    len(page_outcomes) - sum(counts),
                )
            )
            if error:
                break
    assert sorted(answer.collect()) == sorted(expected)


def test_log_preserves_raw_values_replaced_by_fallbacks(store):
    locations = [(" Sul", " "), (None, "Campinas"), ("ni", None), ("XX", "")]
    race_load = load(
        store,
        [
            make_record(seq, f"race-{seq}", code, city_name=city)
            for seq, (code, city) in enumerate(locations)
        ],
    )
    assert outcomes(race_load) == ["inserted"] * 3 + ["state_name_conflict"]
    assert (
        race_load.log.orderBy("seq").select("raw_state_code", "raw_city_name").collect()
        == locations
    )
    assert sorted(
        row[:4] for row in find_applied_fallbacks(race_load.log).collect()
    ) == [
        (0, "city_name", " ", FALLBACK),
        (0, "state_code", " Sul", "NI"),
        (1, "state_code", None, "NI"),
        (2, "city_name", None, FALLBACK),
    ]
