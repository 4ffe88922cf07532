"""Apply corrections to stored results and record the previous values. Regular result loads are append-only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    inline,
    lit,
    size,
    struct,
    when,
)

from largada.operators.groups import top_k
from largada.operators.result_lines import BIB_KEY, validate_lines
from largada.sources.store import Store
from largada.sources.workspace import Workspace

RESULT_HISTORY_TABLE = "result_history"
CORRECTABLE_COLUMNS = (
    "overall_pos",
    "athlete_name",
    "team",
    "pace_s",
    "finish_s",
    "gap_s",
)


def apply_corrections(store: Store, feed: DataFrame) -> DataFrame:
    """Update each stored result from the most recently scraped valid line for its modality, category and bib.

    Nulls do not overwrite stored values, and no results are inserted or deleted. Returns the rows appended to
    ``result_history``: each changed ``field`` with its ``old_value``, ``new_value`` and ``line_id``.
    """
    txn = store.begin()
    results = txn.base["race_results"]
    with Workspace(store.spark, "corrections") as workspace:
        valid_lines = validate_lines(feed, txn.base, workspace).filter(
            "fault IS NULL AND bib_number IS NOT NULL"
        )
        latest_lines = top_k(
            valid_lines, BIB_KEY, [desc("scraped_at"), desc("line_id")], 1, "recency"
        )
        lines = latest_lines.select(
            *BIB_KEY, "line_id", struct(*CORRECTABLE_COLUMNS).alias("line")
        )
        lines = workspace.keep(lines.join(txn.base["categories"], "category_name"))
        matched = results.join(lines, ["modality_id", "category_id", "bib_number"])
        diffs = matched.select(
            "result_id", "line_id", "line", _changed_fields().alias("differences")
        )
        updates = workspace.keep(diffs.filter(size("differences") > 0))

        history = txn.append(
            RESULT_HISTORY_TABLE,
            updates.select("result_id", inline("differences"), "line_id"),
        )
        if not history.isEmpty():
            updated_columns = {
                name: coalesce(f"line.{name}", name) for name in CORRECTABLE_COLUMNS
            }
            txn.replace(
                "race_results",
                results.join(updates, "result_id", "left").withColumns(updated_columns),
            )
            txn.commit()
    return history


def _changed_fields() -> Column:
    def build_field_diff(name: str) -> Column:
        old = col(name).cast("string")
        new = col(f"line.{name}").cast("string")
        diff = struct(
            lit(name).alias("field"), old.alias("old_value"), new.alias("new_value")
        )
        return when(new.isNotNull() & ~new.eqNullSafe(old), diff)

    return array_compact(array(*map(build_field_diff, CORRECTABLE_COLUMNS)))
