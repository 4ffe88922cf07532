"""Idempotent jobs that merge duplicate entities and archive the removed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct

from largada.jobs.load_races import MERGED_CITIES_TABLE
from largada.jobs.maintenance import REMOVED_RESULTS_TABLE
from largada.models.matching import find_city_variants, find_duplicate_race_edges
from largada.operators.graphs import connected_components
from largada.operators.groups import build_lookup_table, semi_join, union_by_name
from largada.operators.repairs import find_duplicate_results, get_redundant_results
from largada.session import run_concurrently
from largada.sources.store import Store
from largada.sources.workspace import Workspace

MERGED_RACES_TABLE = "merged_races"
MERGED_MODALITIES_TABLE = "merged_modalities"


def merge_city_spellings(store: Store) -> DataFrame:
    """Archive city spelling variants in ``merged_cities`` and remap their races to the more frequently used city.

    Later loads into the store resolve these spellings to the surviving city. Returns the archived cities.
    """
    txn = store.begin()
    txn.find_free_ids(["cities"])
    cities = txn.base["cities"]
    races = txn.base["races"]
    id_mapping = find_city_variants(cities, races).selectExpr(
        "city_id", "main_city_id AS kept_id"
    )
    merged_cities = txn.append(MERGED_CITIES_TABLE, cities.join(id_mapping, "city_id"))
    if not merged_cities.isEmpty():
        txn.replace("cities", cities.join(merged_cities, "city_id", "left_anti"))
        txn.replace("races", _remap_foreign_key(races, "city_id", merged_cities))
    txn.commit()
    return merged_cities


def merge_races(store: Store) -> DataFrame:
    """Merge races with the same date and city and transitively similar names into the one with the lowest id.

    For each distance, the modality with the lowest race id survives, and its results are deduplicated by category
    and bib. Removed rows are archived in ``merged_races``, ``merged_modalities`` and ``removed_results``. Returns
    each removed or moved row with its ``kept_id`` and the surviving row's current ``race_id`` and ``modality_id``.
    """
    txn = store.begin()
    workspace = Workspace(store.spark, "merge")
    table_names = ("races", "modalities", "race_results")
    txn.find_free_ids(table_names)
    races, modalities, results = (txn.base[name] for name in table_names)

    id_mapping = connected_components(
        find_duplicate_race_edges(races, workspace), workspace
    ).toDF("race_id", "kept_id")
    merged_races = txn.append(MERGED_RACES_TABLE, races.join(id_mapping, "race_id"))
    merged_modalities = txn.append(
        MERGED_MODALITIES_TABLE, _find_duplicate_modalities(modalities, merged_races)
    )
    remapped = _remap_foreign_key(
        _remap_foreign_key(results, "race_id", merged_races),
        "modality_id",
        merged_modalities,
    )
    candidates = semi_join(
        remapped,
        merged_modalities.selectExpr("kept_id AS modality_id"),
        ["modality_id"],
    )
    duplicates = workspace.keep(
        find_duplicate_results(workspace.keep(candidates.select(*results.columns)))
    )
    removed_results = txn.append(
        REMOVED_RESULTS_TABLE, get_redundant_results(duplicates)
    )

    remaining_modalities = modalities.join(
        merged_modalities, "modality_id", "left_anti"
    )
    if not merged_races.isEmpty():
        run_concurrently(
            store.spark,
            lambda: txn.replace(
                "races", races.join(merged_races, "race_id", "left_anti")
            ),
            lambda: txn.replace(
                "modalities",
                _remap_foreign_key(remaining_modalities, "race_id", merged_races),
            ),
            lambda: txn.replace(
                "race_results", remapped.join(removed_results, "result_id", "left_anti")
            ),
        )
        txn.commit()

    def build_report(
        name: str,
        id_column: str,
        removed: DataFrame,
        moved: DataFrame,
        modality_id: Column,
    ) -> DataFrame:
        df = removed.selectExpr(
            f"{id_column} AS row_id", "'removed' AS change", "kept_id"
        )
        df = df.union(moved.selectExpr(id_column, "'moved'", id_column))
        survivors = txn[name].select(
            col(id_column).alias("kept_id"), "race_id", modality_id.alias("modality_id")
        )
        return df.join(survivors, "kept_id").select(
            lit(name).alias("table_name"), *df.columns, *survivors.columns[1:]
        )

    moved_modalities = remaining_modalities.join(merged_races, "race_id", "left_semi")
    merged_by_key = {"race_id": merged_races, "modality_id": merged_modalities}
    affected_results = union_by_name(
        results.join(merged, key, "left_semi") for key, merged in merged_by_key.items()
    )
    moved_results = (
        affected_results.select("result_id")
        .distinct()
        .join(removed_results, "result_id", "left_anti")
    )
    return union_by_name(
        [
            build_report(
                "races",
                "race_id",
                merged_races,
                races.limit(0),
                lit(None).cast("bigint"),
            ),
            build_report(
                "modalities",
                "modality_id",
                merged_modalities,
                moved_modalities,
                col("modality_id"),
            ),
            build_report(
                "race_results",
                "result_id",
                removed_results,
                moved_results,
                col("modality_id"),
            ),
        ]
    )


def _remap_foreign_key(
    df: DataFrame, foreign_key: str, id_mapping: DataFrame
) -> DataFrame:
    """Replace each foreign key that references a removed row with that row's ``kept_id``."""
    joined = df.join(id_mapping.select(foreign_key, "kept_id"), foreign_key, "left")
    return joined.withColumn(foreign_key, coalesce("kept_id", foreign_key)).select(
        *df.columns
    )


def _find_duplicate_modalities(
    modalities: DataFrame, merged_races: DataFrame
) -> DataFrame:
    groups = merged_races.select(
        explode(array("race_id", "kept_id")).alias("race_id"), expr("kept_id AS group")
    )
    grouped = modalities.join(groups.distinct(), "race_id")
    survivor_id = F.min(struct("race_id", "modality_id"))["modality_id"].alias(
        "kept_id"
    )
    with_survivor = grouped.join(
        build_lookup_table(grouped, ["group", "distance"], survivor_id),
        ["group", "distance"],
    )
    return with_survivor.filter("modality_id != kept_id").select(
        *modalities.columns, "kept_id"
    )
