"""Export all results as one denormalized table, partitioned by year and state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from largada.analytics.views import described
from largada.sources.store import Store
from largada.sources.tables import Tables

EXPORT_TABLE = "wide_results"
PARTITION_COLUMNS = ("race_year", "state_code")
EXPORT_COLUMNS = (
    "result_id",
    *PARTITION_COLUMNS,
    "city_name",
    "race_date",
    "slug",
    "distance",
    "category_name",
    "overall_pos",
    "bib_number",
    "athlete_name",
    "team",
    "finish_s",
)


def wide_results(tables: Tables) -> DataFrame:
    """Join each result to its race, location, distance and category. Unmatched foreign keys yield nulls."""
    return (
        tables["race_results"]
        .join(
            tables["modalities"].select("modality_id", "distance"),
            "modality_id",
            "left",
        )
        .join(tables["races"], "race_id", "left")
        .transform(described, tables)
        .join(tables["categories"], "category_id", "left")
        .select(*EXPORT_COLUMNS)
    )


def publish_export(tables: Tables, destination: Store) -> str:
    """Write the export, atomically replacing the previous one, and return its path.

    The rebalance hint keeps the file count per partition low while splitting skewed partitions that are
    too large for one task.
    """
    # Partition paths cannot distinguish an empty state code from null, so store a flag in the data files.
    export_df = wide_results(tables).withColumn(
        "has_state", col("state_code").isNotNull()
    )
    txn = destination.begin()
    txn.replace(
        EXPORT_TABLE,
        export_df.hint("rebalance", *PARTITION_COLUMNS),
        folders_by=PARTITION_COLUMNS,
    )
    return txn.commit().paths(EXPORT_TABLE)[0]


def read_export(store: Store) -> DataFrame:
    """Read the latest committed export."""
    state_code = coalesce("state_code", when(col("has_state"), ""))
    return (
        store.snapshot()[EXPORT_TABLE]
        .withColumn("state_code", state_code)
        .select(*EXPORT_COLUMNS)
    )
