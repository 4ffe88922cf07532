"""Load scraped result lines into a store, deduplicating by modality, category and bib."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from largada.operators.admission import INSERTED
from largada.operators.dimensions import build_id_lookup, merge_categories
from largada.operators.numbering import assign_serial_numbers, with_sparse_ids
from largada.operators.pruning import prune_by_batch_ranges
from largada.operators.result_lines import (
    validate_lines,
    assign_line_outcomes,
    filter_unprocessed_lines,
    get_pending_lines,
)
from largada.session import run_concurrently
from largada.sources.store import Transaction, Snapshot, Store
from largada.sources.tables import create_empty_table
from largada.sources.workspace import Workspace

logger = logging.getLogger(__name__)

LINE_LOG_TABLE = "line_log"
TARGET_TABLES = ("categories", "race_results")
REQUIRED_TABLES = ("races", "modalities", *TARGET_TABLES)


@dataclass(frozen=True)
class ResultLoad:
    """A single result load, from outcome assignment to commit.

    ``log`` holds every distinct line with its ``outcome``, and ``accepted`` holds the lines to insert. Both
    tables are derived from the persisted log. Changes are not visible to readers until ``publish``.
    """

    change: Transaction
    log: DataFrame
    accepted: DataFrame
    inserted: int
    skipped: int
    first_ids: dict[str, int]

    @classmethod
    def decide(
        cls, txn: Transaction, feed: DataFrame, incremental: bool = False
    ) -> ResultLoad:
        """Assign an outcome to each line, write the log and reserve IDs.

        An ``incremental`` load skips lines whose ``line_id`` is already logged, and prunes scans of the log
        and stored results to the batch's ``line_id`` and ``modality_id`` ranges.
        """
        tables = txn.base

        def write_log() -> DataFrame:
            with Workspace(txn.spark, "load") as workspace:
                validated = workspace.keep(validate_lines(feed, tables, workspace))
                target_tables = {name: tables[name] for name in TARGET_TABLES}
                if incremental:
                    if LINE_LOG_TABLE in tables:
                        validated = filter_unprocessed_lines(
                            validated, tables[LINE_LOG_TABLE], workspace
                        )
                    target_tables["race_results"] = prune_by_batch_ranges(
                        target_tables["race_results"], validated, "modality_id"
                    )
                outcomes = assign_line_outcomes(validated, target_tables)
                return txn.append(
                    LINE_LOG_TABLE,
                    with_sparse_ids(outcomes.drop("fault"), col("outcome") == INSERTED),
                )

        log, _ = run_concurrently(
            txn.spark, write_log, lambda: txn.find_free_ids(TARGET_TABLES)
        )
        accepted, totals = assign_serial_numbers(log)
        first_ids = {name: txn.reserve_ids(name, totals.span) for name in TARGET_TABLES}
        return cls(txn, log, accepted, totals.numbered, totals.others, first_ids)

    def write_categories(self) -> DataFrame:
        """Write the merged categories and return them with this load's additions per category."""
        merged = merge_categories(
            self.change.base["categories"], self.accepted, self.first_ids["categories"]
        )
        self.change.replace("categories", merged)
        return merged

    def write(self) -> None:
        """Write the categories and append the new results without committing. Existing results are unchanged."""
        logger.info(
            "%d results to insert, %d lines skipped", self.inserted, self.skipped
        )
        if self.inserted:
            self.write_categories()
            category_ids = build_id_lookup(
                self.change["categories"], ["category_name"], "category_id"
            )
            results = self.accepted.withColumn(
                "result_id", col("serial") + self.first_ids["race_results"]
            )
            self.change.append(
                "race_results", results.join(category_ids, "category_name")
            )

    def publish(self) -> Snapshot:
        """Write both tables and commit them atomically with the log."""
        self.write()
        return self.change.commit()


def load_feed(store: Store, feed: DataFrame) -> ResultLoad:
    """Load and commit result lines. Invalid lines are logged with a rejection reason and do not fail the load."""
    load = ResultLoad.decide(store.begin(), feed)
    load.publish()
    return load


def retry_pending_lines(store: Store) -> ResultLoad:
    """Reprocess logged lines that were skipped because they arrived before their race was loaded."""
    txn = store.begin()
    pending_lines = (
        get_pending_lines(txn.base[LINE_LOG_TABLE])
        if LINE_LOG_TABLE in txn.base
        else create_empty_table(store.spark, "result_feed")
    )
    load = ResultLoad.decide(txn, pending_lines)
    load.publish()
    return load
