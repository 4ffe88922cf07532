"""Test store setup, transactions and maintenance."""

import shutil
from pathlib import Path

import pytest

from largada.jobs import maintenance
from largada.jobs.export import publish_export, read_export
from largada.jobs.load_races import load_races
from largada.jobs.load_results import LINE_LOG_TABLE, load_feed, retry_pending_lines
from largada.jobs.setup import create_missing_tables
from largada.operators import audits
from largada.plans.result_loading_sql import (
    LINE_OUTCOME_CTES,
    MERGED_CATEGORIES_WITHOUT_IDS,
)
from largada.schema import STORE_TABLES
from largada.sources import workspace as workspaces
from largada.sources.store import ConcurrentCommitError, Store
from largada.sources.workspace import Workspace
from tests.comparing import (
    assert_has_rows,
    assert_matches_sql,
    parametrize_queries,
    read_rows,
    collect_rows,
    run_sql,
)
from tests.made_up import make_df, line, make_record


def find_keys_with_duplicates(store):
    return {
        row.key_columns
        for row in audits.audit_keys(store.snapshot())
        .filter("surplus_rows > 0")
        .collect()
    }


def test_setup_creates_all_tables_and_is_idempotent(spark, store, sample_dir):
    assert create_missing_tables(store) == list(STORE_TABLES)
    assert create_missing_tables(store) == []
    tables = store.snapshot()
    assert tables.version == 1
    for name in STORE_TABLES:
        written_df = spark.read.parquet(*tables.paths(name))
        sample_df = spark.read.parquet(f"{sample_dir}/{name}.parquet")
        assert written_df.dtypes == sample_df.dtypes
        assert written_df.isEmpty()


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 20):
        store.begin().commit()
        assert store.snapshot().version == version


def test_only_first_concurrent_transaction_commits(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.append("categories", make_df(spark, "categories", [(1, "GERAL")]))
    second_txn.append("categories", make_df(spark, "categories", [(1, "PCD")]))
    first_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit()
    assert store.snapshot()["categories"].collect() == [(1, "GERAL")]


def test_copied_store_is_self_contained_and_supports_time_travel(
    spark, store, tmp_path
):
    for name in ("GERAL", "PCD"):
        txn = store.begin()
        txn.replace("categories", make_df(spark, "categories", [(1, name)]))
        txn.commit()
    store_copy = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "outra cópia"))
    )
    assert store_copy.snapshot(1)["categories"].collect() == [(1, "GERAL")]
    assert store_copy.snapshot()["categories"].collect() == [(1, "PCD")]
    assert all(
        path.startswith(store_copy.location)
        for path in store_copy.snapshot().paths("categories")
    )


def test_append_rejects_schema_mismatch(spark, store):
    txn = store.begin()
    txn.append("notes", spark.range(1))
    with pytest.raises(ValueError, match="cannot append"):
        txn.append("notes", spark.range(1).selectExpr("string(id) AS id"))


def test_workspace_uses_checkpoint_dir_and_removes_only_its_subdirectory(spark):
    with Workspace(spark, "test") as workspace:
        assert workspace.keep(spark.range(3)).count() == 3
        workspace_dir = Path(workspace.path("").removeprefix("file:"))
    assert workspace_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert workspace_dir.parent.exists() and not workspace_dir.exists()


def test_result_load_is_complete_and_preserves_referential_integrity(
    store, given, awkward_dir
):
    result_load = load_feed(store, given["result_feed"])
    tables = store.snapshot()
    added_df = tables.added_since(given, "race_results")
    expected = run_sql(
        awkward_dir,
        f"WITH {LINE_OUTCOME_CTES} FROM decided_line WHERE outcome = 'inserted'",
    ).to_pylist()
    assert_has_rows(
        added_df.join(tables["categories"], "category_id").drop(
            "result_id", "category_id"
        ),
        expected,
    )
    assert (result_load.inserted, result_load.inserted + result_load.skipped) == (
        len(expected),
        tables[LINE_LOG_TABLE].count(),
    )
    assert_has_rows(audits.orphans(tables), collect_rows(audits.orphans(given)))
    assert not find_keys_with_duplicates(store) & {
        "result_id",
        "category_id",
        "category_name",
    }

    null_bib_count = sum(row["bib_number"] is None for row in expected)
    assert load_feed(store, given["result_feed"]).inserted == null_bib_count > 0


@parametrize_queries("upsert_categories")
def test_categories_are_created_for_inserted_lines_only(answer, data_dir):
    assert_matches_sql(
        answer.drop("category_id"), data_dir, MERGED_CATEGORIES_WITHOUT_IDS
    )
    existing_categories = read_rows(data_dir, "categories")
    assert_has_rows(
        answer.filter("NOT is_new").select("category_id", "category_name"),
        existing_categories,
    )
    new_ids = [row.category_id for row in answer.filter("is_new").collect()]
    used_ids = {
        row["category_id"]
        for row in existing_categories + read_rows(data_dir, "race_results")
    }
    assert 0 < len(new_ids) == len(set(new_ids) - used_ids)


def test_refresh_modalities_preserves_ids_and_is_idempotent(store, given):
    changes_df = maintenance.refresh_modalities(store, given["race_records"])
    assert {row.change for row in changes_df.collect()} == {"added", "updated", "kept"}
    written_df = store.snapshot()["modalities"]
    assert_has_rows(written_df.drop("modality_id"), collect_rows(changes_df))
    assert (
        given["modalities"]
        .drop("finishers")
        .exceptAll(written_df.drop("finishers"))
        .isEmpty()
    )
    assert not find_keys_with_duplicates(store) & {"modality_id", "race_id,distance"}
    assert {
        row.change
        for row in maintenance.refresh_modalities(
            store, given["race_records"]
        ).collect()
    } == {"kept"}


def test_enrich_calendar_updates_only_holiday_flag_and_is_idempotent(store, given):
    flagged_df = maintenance.enrich_calendar(store, given["holidays"])
    written_df = store.snapshot()["calendar_dates"]
    assert_has_rows(
        written_df.drop("is_holiday"), collect_rows(given["calendar_dates"])
    )
    assert_has_rows(written_df, collect_rows(flagged_df))
    assert not flagged_df.filter("newly_flagged").isEmpty()
    assert (
        maintenance.enrich_calendar(store, given["holidays"])
        .filter("newly_flagged")
        .isEmpty()
    )


def test_repair_results_archives_duplicates_and_is_idempotent(store, given):
    assert not maintenance.repair_results(store).isEmpty()
    tables = store.snapshot()
    removed_df = tables[maintenance.REMOVED_RESULTS_TABLE].drop("kept_id", "identical")
    assert_has_rows(
        tables["race_results"].unionByName(removed_df),
        collect_rows(given["race_results"]),
    )
    assert "modality_id,category_id,bib_number" not in find_keys_with_duplicates(store)
    assert maintenance.repair_results(store).isEmpty()


def test_compaction_preserves_rows(store, given):
    load_feed(store, given["result_feed"])
    before = collect_rows(store.snapshot()["race_results"])
    assert maintenance.compact(store) == ["race_results"]
    assert len(store.snapshot().paths("race_results")) == 1
    assert_has_rows(store.snapshot()["race_results"], before)


def test_repeated_export_replaces_previous_export(spark, given, tmp_path):
    destination = Store(spark, str(tmp_path / "export"))
    publish_export(given, destination)
    first_export = collect_rows(read_export(destination))
    export_dir = Path(publish_export(given, destination).removeprefix("file:"))
    assert_has_rows(read_export(destination), first_export)
    assert list(export_dir.glob("race_year=2024/state_code=SP/*.parquet"))


def test_schema_evolution_allows_new_trailing_columns(spark, store):
    txn = store.begin()
    txn.append("log", spark.range(1))
    txn.append("log", spark.range(1, 2).selectExpr("id", "'new' AS note"))
    assert sorted(txn.commit()["log"].collect()) == [(0, None), (1, "new")]


def test_local_workspace_falls_back_to_temp_dir_without_changing_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with monkeypatch.context() as patch:
        patch.setattr(workspaces, "SHARED_FOLDER_SETTING", "not.set")
        patch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        patch.setattr("tempfile.tempdir", str(tmp_path))
        with Workspace(spark, "test") as workspace:
            assert str(tmp_path) in workspace.keep(spark.range(1)).inputFiles()[0]
    assert (
        not list(tmp_path.iterdir())
        and spark.sparkContext.getCheckpointDir() == checkpoint_dir
    )


def test_retries_only_lines_that_arrived_before_their_race(spark, store):
    create_missing_tables(store)
    assert retry_pending_lines(store).log.isEmpty()
    lines = [line(1, "7"), line(2, "7"), line(3, "8", "DNF"), line(4, "9", slug="x")]
    load_feed(store, make_df(spark, "result_feed", lines))
    load_races(store, make_df(spark, "race_records", [make_record(1, "volta-2024")]))
    retry_outcomes = dict(
        retry_pending_lines(store).log.select("line_id", "outcome").collect()
    )
    assert retry_outcomes == {
        1: "inserted",
        2: "duplicate",
        3: "bad_time",
        4: "unknown_race",
    }
