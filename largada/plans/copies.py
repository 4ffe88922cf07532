"""Working copies that let queries run jobs without modifying the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from largada.analytics.views import described
from largada.jobs.load_races import RecordSource
from largada.jobs.setup import clone_tables
from largada.operators.admission import INSERTED
from largada.sources.store import Snapshot, Store
from largada.sources.workspace import Workspace

RACE_DETAIL_COLUMNS = ("slug", "race_name", "city_name", "state_code", "race_date")


def create_empty_store(spark: SparkSession) -> Store:
    """Create a store at a new path in the shared scratch directory."""
    return Store(spark, Workspace(spark, "query").path("store"))


def create_working_copy(snapshot: Snapshot, table_names: Iterable[str]) -> Store:
    """Create a store with the given tables cloned from the snapshot."""
    store = create_empty_store(snapshot.store.spark)
    clone_tables(store, snapshot, table_names)
    return store


def get_added_races(
    before: Snapshot, after: Snapshot, source: RecordSource
) -> DataFrame:
    """Return the races added between two snapshots, with their modality totals and source record position."""
    races = described(after.added_since(before, "races"), after)
    source_positions = (
        after[source.log_table]
        .filter(col("outcome") == INSERTED)
        .select("hash_slug", *source.order)
    )
    modality_totals = (
        after.added_since(before, "modalities")
        .groupBy("race_id")
        .agg(
            count("*").cast("int").alias("modality_count"),
            F.sum("finishers").alias("finishers"),
        )
    )
    return (
        races.join(source_positions, "hash_slug")
        .join(modality_totals, "race_id", "left")
        .fillna({"modality_count": 0})
    )
