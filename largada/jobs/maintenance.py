"""Store maintenance jobs. Each is idempotent: rerunning it changes no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from largada.operators.dimensions import flag_holidays
from largada.operators.numbering import assign_serial_numbers, with_sparse_ids
from largada.operators.repairs import (
    find_duplicate_results,
    merge_latest_modalities,
    get_redundant_results,
)
from largada.schema import CLUSTERING_KEYS
from largada.sources.store import Store
from largada.sources.workspace import Workspace

REMOVED_RESULTS_TABLE = "removed_results"
LAST_REFRESH_TABLE = "last_refresh"


def refresh_modalities(store: Store, records: DataFrame) -> DataFrame:
    """Upsert revised finisher counts and new distances into the modalities of existing races.

    Returns every modality with its ``change`` status. The same report is saved to ``last_refresh``.
    """
    txn = store.begin()
    merged = merge_latest_modalities(txn.base["modalities"], txn.base["races"], records)
    is_added = col("change") == "added"
    refresh_log = txn.replace(LAST_REFRESH_TABLE, with_sparse_ids(merged, is_added))
    new_modalities, totals = assign_serial_numbers(refresh_log)
    first_id = txn.reserve_ids("modalities", totals.span)
    new_modalities = new_modalities.withColumn(
        "modality_id", col("serial") + first_id
    ).drop("serial")
    txn.replace("modalities", refresh_log.filter(~is_added).unionByName(new_modalities))
    txn.commit()
    return refresh_log.select("race_id", "distance", "finishers", "change")


def enrich_calendar(store: Store, holidays: DataFrame) -> DataFrame:
    """Flag nationwide holidays in the calendar and return every date with its holiday lookup result."""
    txn = store.begin()
    flagged = flag_holidays(txn.base["calendar_dates"], holidays)
    txn.replace("calendar_dates", flagged)
    txn.commit()
    return flagged


def repair_results(store: Store) -> DataFrame:
    """Deduplicate results on the table's unique key, moving duplicates to ``removed_results`` and returning them."""
    txn = store.begin()
    results = txn.base["race_results"]
    with Workspace(store.spark, "repair") as workspace:
        removed = txn.append(
            REMOVED_RESULTS_TABLE,
            get_redundant_results(workspace.keep(find_duplicate_results(results))),
        )
    if not removed.isEmpty():
        txn.replace("race_results", results.join(removed, "result_id", "left_anti"))
        txn.commit()
    return removed


def compact(store: Store) -> list[str]:
    """Compact tables fragmented by appends into evenly sized files and return their names.

    Clustered tables are range-partitioned so file ranges do not overlap. Bucketed live views compact themselves.
    """
    txn = store.begin()
    tables = txn.base
    fragmented_tables = [
        name
        for name in tables.committed_tables
        if sum("/bucket=" not in p for p in tables.paths(name)) > 1
    ]
    for name in fragmented_tables:
        df = tables[name]
        if name in CLUSTERING_KEYS:
            txn.replace(
                name, df.repartitionByRange(CLUSTERING_KEYS[name], df.columns[0])
            )
        else:
            txn.replace(name, df.hint("rebalance"))
    if fragmented_tables:
        txn.commit()
    return fragmented_tables
