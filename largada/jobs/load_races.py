"""Load race records into a store atomically, skipping duplicates."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, posexplode, when, zeroifnull

from largada.operators.admission import INSERTED, assign_outcomes
from largada.operators.dimensions import (
    build_id_lookup,
    merge_cities,
    merge_dates,
    merge_states,
    canonicalize_city_names,
)
from largada.operators.numbering import assign_serial_numbers, with_sparse_ids
from largada.operators.records import (
    MISSING_SLUG,
    check,
    deduplicate_distances,
    with_state_names,
)
from largada.schema import CALENDAR_DATES, CITIES, STATES, Table
from largada.session import run_concurrently
from largada.sources.store import Transaction, Snapshot, Store
from largada.sources.tables import get_default_state_names, ensure_parallelism
from largada.sources.workspace import Workspace

logger = logging.getLogger(__name__)

TARGET_TABLES = ("states", "cities", "calendar_dates", "races", "modalities")
# If this table exists, spelling variants of a city name map to one canonical city per state.
MERGED_CITIES_TABLE = "merged_cities"
# The log preserves the raw values of these fields because fallback values may replace them.
RAW_FIELDS = {"raw_state_code": "state_code", "raw_city_name": "city_name"}


class RecordSource(NamedTuple):
    """The ordering columns and outcome log table for a record source."""

    order: Sequence[str]
    log_table: str


BATCH_SOURCE = RecordSource(("seq",), "record_log")


@dataclass(frozen=True)
class RaceLoad:
    """A single race load, from outcome assignment to commit.

    ``log`` holds every record with its ``outcome``, and ``accepted`` holds the records to insert. All tables
    are derived from the persisted log, so they stay consistent across task retries. Changes are not visible
    to readers until ``publish``.
    """

    change: Transaction
    log: DataFrame
    accepted: DataFrame
    inserted: int
    skipped: int
    first_ids: dict[str, int]
    modality_ids_per_race: int

    @classmethod
    def decide(
        cls,
        txn: Transaction,
        records: DataFrame,
        source: RecordSource = BATCH_SOURCE,
        state_names: DataFrame | None = None,
        unique_state_names: bool = True,
    ) -> RaceLoad:
        """Assign an outcome to each record, write the log and reserve IDs. ``records`` is evaluated only once.

        If ``unique_state_names`` is false, any number of unknown state codes may share the fallback name.
        """
        state_lookup = (
            get_default_state_names(txn.spark) if state_names is None else state_names
        )

        def write_log() -> DataFrame:
            with Workspace(txn.spark, "load") as workspace:
                with_raw_fields = records.withColumns(
                    {raw_name: col(name) for raw_name, name in RAW_FIELDS.items()}
                )
                validated = with_state_names(check(with_raw_fields), state_lookup)
                outcomes = assign_outcomes(
                    validated,
                    source.order,
                    txn.base,
                    state_lookup,
                    workspace,
                    unique_state_names,
                )
                return txn.append(source.log_table, _build_log_rows(outcomes))

        log, _ = run_concurrently(
            txn.spark, write_log, lambda: txn.find_free_ids(TARGET_TABLES)
        )
        accepted, totals = assign_serial_numbers(
            log, zeroifnull(F.max(array_size("modalities"))).alias("longest_list")
        )
        id_counts = dict.fromkeys(TARGET_TABLES, totals.span) | {
            "modalities": totals.span * totals.longest_list
        }
        first_ids = {
            name: txn.reserve_ids(name, count) for name, count in id_counts.items()
        }
        if MERGED_CITIES_TABLE in txn.base:
            accepted = Workspace(txn.spark, "spellings").keep(
                canonicalize_city_names(accepted, source.order, txn.base)
            )
        return cls(
            txn,
            log,
            accepted,
            totals.numbered,
            totals.others,
            first_ids,
            totals.longest_list,
        )

    def write_states(self) -> DataFrame:
        """Write the merged states and return them with their merge status."""
        return self._merge("states", merge_states, self.accepted)

    def write_cities(self) -> DataFrame:
        """Write the merged states and cities, and return the cities with their merge status."""
        self.write_states()
        return self._merge(
            "cities", merge_cities, self._linked(self.accepted, STATES, "state_code")
        )

    def write_dates(self) -> DataFrame:
        """Write the merged calendar dates and return them with their merge status."""
        return self._merge("calendar_dates", merge_dates, self.accepted)

    def write_races(self) -> None:
        """Write the location and date dimensions, then append new races referencing them. Existing races are unchanged."""
        run_concurrently(self.change.spark, self.write_cities, self.write_dates)
        races = self.accepted.withColumn("race_id", self._race_id()).withColumnRenamed(
            "race_date", "cal_date"
        )
        races = self._linked(races, STATES, "state_code")
        races = self._linked(races, CITIES, "city_name", "state_id")
        self.change.append("races", self._linked(races, CALENDAR_DATES, "cal_date"))

    def write_modalities(self) -> None:
        """Append the new modalities. Each race gets an ID range sized to the longest modality list in the load."""
        modality_id = (
            col("serial") * self.modality_ids_per_race
            + col("index")
            + self.first_ids["modalities"]
        )
        exploded = self.accepted.select(
            "serial", posexplode("modalities").alias("index", "modality")
        )
        id_columns = modality_id.alias("modality_id"), self._race_id().alias("race_id")
        self.change.append("modalities", exploded.select(*id_columns, "modality.*"))

    def write(self) -> None:
        """Write all five tables without committing."""
        logger.info(
            "%d races to insert, %d records skipped", self.inserted, self.skipped
        )
        if self.inserted:
            run_concurrently(self.change.spark, self.write_races, self.write_modalities)

    def publish(self) -> Snapshot:
        """Write all five tables and commit them atomically with the log."""
        self.write()
        return self.change.commit()

    def _merge(
        self, table_name: str, merge_fn: Callable[..., DataFrame], source_df: DataFrame
    ) -> DataFrame:
        merged = merge_fn(
            self.change.base[table_name], source_df, self.first_ids[table_name]
        )
        self.change.replace(table_name, merged)
        return merged

    def _linked(self, df: DataFrame, table: Table, *natural_key: str) -> DataFrame:
        """Add the table's surrogate key by joining on its natural key, including this load's uncommitted rows."""
        return df.join(
            build_id_lookup(self.change[table.name], natural_key, table.id),
            list(natural_key),
        )

    def _race_id(self) -> Column:
        return col("serial") + self.first_ids["races"]


def load_races(
    store: Store,
    records: DataFrame,
    source: RecordSource = BATCH_SOURCE,
    state_names: DataFrame | None = None,
    unique_state_names: bool = True,
) -> RaceLoad:
    """Load and commit race records. Invalid records are logged with a rejection reason and do not fail the load."""
    load = RaceLoad.decide(
        store.begin(),
        ensure_parallelism(records, *source.order),
        source,
        state_names,
        unique_state_names,
    )
    load.publish()
    return load


def _build_log_rows(outcomes: DataFrame) -> DataFrame:
    is_inserted = col("outcome") == INSERTED
    log_rows = outcomes.withColumns(
        {
            "hash_slug": when(col("outcome") != MISSING_SLUG, col("hash_slug")),
            "modalities": when(is_inserted, deduplicate_distances(col("items"))),
        }
    )
    with_ids = with_sparse_ids(log_rows, is_inserted)
    return with_ids.select(
        *with_ids.drop("items", "fault", *RAW_FIELDS).columns, *RAW_FIELDS
    )
