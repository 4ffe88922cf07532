"""Test merges, corrections and quarantine against plain Python reference implementations and invariants."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import input_file_name

from largada.jobs.corrections import RESULT_HISTORY_TABLE, apply_corrections
from largada.jobs.load_races import MERGED_CITIES_TABLE, load_races
from largada.jobs.merges import (
    MERGED_MODALITIES_TABLE,
    MERGED_RACES_TABLE,
    merge_city_spellings,
    merge_races,
)
from largada.jobs.quarantine import get_quarantine_table_name, quarantine_rows
from largada.operators import audits, groups
from largada.plans import upkeep_sql
from largada.schema import STORE_TABLES
from tests.comparing import assert_has_rows, read_rows, collect_rows, run_sql
from tests.made_up import START_TIME, make_df, make_record


@pytest.fixture
def rows(awkward_dir):
    """Return the input rows of each store table, keyed by ID in ascending order."""
    return {
        name: dict(sorted((row[table.id], row) for row in read_rows(awkward_dir, name)))
        for name, table in STORE_TABLES.items()
    }


def get_canonical_race_ids(races):
    def get_trigrams(race):
        name = " ".join(race["race_name"].lower().split())
        return {name[i : i + 3] for i in range(len(name) - 2)}

    clusters = {race_id: {race_id} for race_id in races}
    for a, b in combinations(races.values(), 2):
        overlap = len(get_trigrams(a) & get_trigrams(b))
        union_size = len(get_trigrams(a) | get_trigrams(b))
        if (
            overlap
            and 10 * overlap >= 7 * union_size
            and all(a[key] == b[key] for key in ("date_id", "city_id"))
        ):
            merged = clusters[a["race_id"]] | clusters[b["race_id"]]
            clusters |= dict.fromkeys(merged, merged)
    return {race_id: min(cluster) for race_id, cluster in clusters.items()}


def test_merge_races_deduplicates_races_and_dependent_rows(store, given, rows):
    id_maps = {
        "races": get_canonical_race_ids(rows["races"]),
        "modalities": {},
        "race_results": {},
    }

    def remap_ids(row):
        references = {"race_id": id_maps["races"], "modality_id": id_maps["modalities"]}
        return row | {
            key: id_map.get(row[key], row[key])
            for key, id_map in references.items()
            if key in row
        }

    first_id_by_key = {}
    for row in sorted(rows["modalities"].values(), key=lambda row: row["race_id"]):
        modality_key = remap_ids(row)["race_id"], row["distance"]
        id_maps["modalities"][row["modality_id"]] = first_id_by_key.setdefault(
            modality_key, row["modality_id"]
        )
    merge_target_ids = {
        kept_id
        for row_id, kept_id in id_maps["modalities"].items()
        if row_id != kept_id
    }
    for row in map(remap_ids, rows["race_results"].values()):
        needs_dedup = (
            row["modality_id"] in merge_target_ids and row["bib_number"] is not None
        )
        dedup_key = (
            (row["modality_id"], row["category_id"], row["bib_number"])
            if needs_dedup
            else row["result_id"]
        )
        id_maps["race_results"][row["result_id"]] = first_id_by_key.setdefault(
            dedup_key, row["result_id"]
        )

    expected = [
        {
            "table_name": name,
            "row_id": row_id,
            "change": "moved" if row_id == kept_id else "removed",
            "kept_id": kept_id,
        }
        | {"modality_id": None}
        | remap_ids(rows[name][kept_id])
        for name, id_map in id_maps.items()
        for row_id, kept_id in id_map.items()
        if row_id != kept_id or remap_ids(rows[name][row_id]) != rows[name][row_id]
    ]
    assert len({(row["table_name"], row["change"]) for row in expected}) >= 4
    assert_has_rows(merge_races(store), expected)
    merged = store.snapshot()
    for name, id_map in id_maps.items():
        assert_has_rows(
            merged[name],
            [remap_ids(rows[name][kept_id]) for kept_id in set(id_map.values())],
        )
    for name, archive_table in (
        ("races", MERGED_RACES_TABLE),
        ("modalities", MERGED_MODALITIES_TABLE),
    ):
        removed = [
            rows[name][row_id] | {"kept_id": kept_id}
            for row_id, kept_id in id_maps[name].items()
            if row_id != kept_id
        ]
        assert_has_rows(merged[archive_table], removed)
    assert merge_races(store).isEmpty() and store.snapshot().version == merged.version


def test_merge_races_deduplicates_bibs_across_merged_modalities(spark, store):
    tables = {
        "races": [
            (n, f"s{n}", f"h{n}", name, 1, 1)
            for n, name in enumerate(["Volta do Lago", "Volta do Lagoa", "x"])
        ],
        "modalities": [(10, 0, 5), (11, 1, 5), (12, 1, 9), (13, 2, 5)],
        "race_results": [
            (*ids, 1, 1, "7")
            for ids in [(20, 1, 11), (21, 0, 10), (22, 2, 13), (23, 2, 13)]
        ],
    }
    transaction = store.begin()
    for name, table_rows in tables.items():
        transaction.replace(name, make_df(spark, name, table_rows))
    transaction.commit()
    assert sorted(merge_races(store).collect()) == [
        ("modalities", 11, "removed", 10, 0, 10),
        ("modalities", 12, "moved", 12, 0, 12),
        ("race_results", 20, "moved", 20, 0, 10),
        ("race_results", 21, "removed", 20, 0, 10),
        ("races", 1, "removed", 0, 0, None),
    ]


def test_load_races_uses_canonical_cities_after_merge(spark, store, given):
    assert {
        row.city_id: row.kept_id for row in merge_city_spellings(store).collect()
    } == {-1: 1, -2: 3}
    cities = ["campínas", "Nova Era", "NOVA  ERA", "CAMPINAS"]
    records = [
        make_record(n, f"new-{n}", "RJ" if n == 3 else "SP", city_name=city)
        for n, city in enumerate(cities)
    ]
    load_races(store, make_df(spark, "race_records", records))
    loaded = store.snapshot()
    races = (
        loaded["races"]
        .filter("slug LIKE 'new-%'")
        .join(loaded["cities"], "city_id")
        .orderBy("slug")
    )
    assert races.select("city_name", "state_id").collect() == [
        ("Campinas", 1),
        *[("Nova Era", 1)] * 2,
        ("Campinas", 2),
    ]
    assert (
        merge_city_spellings(store).isEmpty()
        and store.snapshot()[MERGED_CITIES_TABLE].count() == 2
    )
    assert all(
        store.snapshot().paths(name) == loaded.paths(name) for name in STORE_TABLES
    )


def test_history_records_every_corrected_value(store, given, rows):
    history = collect_rows(apply_corrections(store, given["result_feed"]))
    results = rows["race_results"]
    assert history
    for entry in history:
        is_text = entry["field"] in ("athlete_name", "team")
        results[entry["result_id"]][entry["field"]] = (
            entry["new_value"] if is_text else int(entry["new_value"])
        )
    assert_has_rows(store.snapshot()["race_results"], list(results.values()))
    assert apply_corrections(store, given["result_feed"]).isEmpty()
    assert_has_rows(store.snapshot()[RESULT_HISTORY_TABLE], history)


def test_quarantine_leaves_only_valid_rows(store, given, rows, awkward_dir):
    reasons = defaultdict(dict)
    for reason, statement in (
        ("orphan", upkeep_sql.AUDIT_ORPHANS),
        ("limit", upkeep_sql.AUDIT_RANGES_AND_LENGTHS),
    ):
        for violation in run_sql(awkward_dir, statement).to_pylist():
            reasons[violation["table_name"]][violation["row_id"]] = reason
    for name, table in STORE_TABLES.items():
        seen_keys = set()
        for row_id, row in rows[name].items():
            keys = {
                (key, *map(row.get, key))
                for key in table.unique
                if None not in map(row.get, key)
            }
            if any(
                row[field.name] in reasons[field.parent]
                for field in table.fields
                if field.parent
            ):
                reasons[name].setdefault(row_id, "parent_removed")
            elif row_id not in reasons[name]:
                if keys & seen_keys:
                    reasons[name][row_id] = "duplicate"
                seen_keys |= keys

    expected = [
        {"table_name": name, "row_id": n, "reason": reason}
        for name in rows
        for n, reason in reasons[name].items()
    ]
    assert len({row["reason"] for row in expected}) == 4
    assert_has_rows(quarantine_rows(store), expected)
    cleaned = store.snapshot()
    for name in STORE_TABLES:
        assert_has_rows(
            cleaned[name],
            [row for row_id, row in rows[name].items() if row_id not in reasons[name]],
        )
        quarantined = [
            rows[name][row_id] | {"reason": reason}
            for row_id, reason in reasons[name].items()
        ]
        assert_has_rows(cleaned[get_quarantine_table_name(name)], quarantined)
    assert (
        audits.orphans(cleaned).isEmpty() and audits.limit_violations(cleaned).isEmpty()
    )
    assert quarantine_rows(store).isEmpty()


def test_quarantine_balances_skewed_results_across_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 500, raising=False)
    tables = {
        "states": [(1, "Bahia", "BA")],
        "cities": [(1, "Cidade", 1)],
        "calendar_dates": [(1, START_TIME.date(), 1, 1, 2024, 1, False)],
        "races": [(1, "a", "a", "A", 1, 1, START_TIME)],
        "modalities": [(1, 1, 10, None)],
        "categories": [(1, "GERAL")],
        "race_results": [
            (n, 1, 1, 1, 1, str(n if n % 4 else 0), "Ana", None, None, 3000, None)
            for n in range(4000)
        ],
    }
    transaction = store.begin()
    for name, table_rows in tables.items():
        transaction.replace(name, make_df(spark, name, table_rows).coalesce(1))
    transaction.commit()
    assert sorted(quarantine_rows(store).collect()) == [
        ("race_results", n, "duplicate") for n in range(4, 4000, 4)
    ]
    files = store.snapshot()["race_results"].select(input_file_name().alias("file"))
    rows_per_file = files.groupBy("file").count().toArrow()["count"].to_pylist()
    assert sum(rows_per_file) == 3001 and max(rows_per_file) < 750
