"""Decide which race records a load inserts, using set-based operations that match row-by-row processing.

Two rules make a record's outcome depend on earlier records.

* The first *valid* record for a slug is inserted. A rejected record does not reserve its slug.
* State names are unique, and all unknown state codes share one fallback name. The first unknown code to be
  inserted therefore owns that name, and later records with any other unknown code conflict with it.

The second rule depends only on which code owns the name and from what position, which one aggregation finds.
The first rule then reduces to a minimum per slug.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    raise_error,
    struct,
    when,
)

from largada.functions.places import UNKNOWN_NAME
from largada.operators.groups import build_lookup_table, semi_join
from largada.operators.records import MISSING_SLUG
from largada.session import run_concurrently
from largada.sources.tables import Tables
from largada.sources.workspace import Workspace

INSERTED = "inserted"
DUPLICATE = "duplicate"
STATE_NAME_CONFLICT = "state_name_conflict"


class _LoadOrder(NamedTuple):
    """The sort columns that define load order. They must be non-null and unique in combination."""

    columns: Sequence[str]

    @property
    def key(self) -> Column:
        return struct(*self.columns) if len(self.columns) > 1 else col(self.columns[0])

    def is_after(self, key: Row | int) -> Column:
        if isinstance(key, Row):
            return self.key > struct(
                *(lit(value).alias(name) for name, value in key.asDict().items())
            )
        return self.key > key


def assign_outcomes(
    records: DataFrame,
    order_columns: Sequence[str],
    tables: Tables,
    state_names: DataFrame,
    workspace: Workspace,
    unique_state_names: bool = True,
) -> DataFrame:
    """Add ``outcome`` to records that have been through validation and have a ``state_name``.

    In order of precedence: missing_slug, duplicate, state_name_conflict, the record's own ``fault``, inserted.
    The input is materialized in the workspace so that it is computed only once.
    """
    load_order = _LoadOrder(order_columns)
    records, fallback_usage = run_concurrently(
        records.sparkSession,
        partial(workspace.keep, records),
        partial(_get_fallback_name_usage, tables["states"], state_names),
    )
    # Filter stored races to the slugs in this load, so a small load never shuffles a large table.
    existing_slugs = semi_join(
        tables["races"].select("hash_slug"), records, ["hash_slug"]
    )
    has_conflict = (
        _has_fallback_name_conflict(records, load_order, existing_slugs, fallback_usage)
        if unique_state_names
        else lit(False)
    )

    valid_records = records.filter(col("fault").isNull() & ~has_conflict)
    incoming_slugs = valid_records.select("hash_slug", load_order.key.alias("claim"))
    slug_lookup = build_lookup_table(
        incoming_slugs.unionByName(existing_slugs, allowMissingColumns=True),
        ["hash_slug"],
        bool_or(col("claim").isNull()).alias("is_stored"),
        F.min("claim").alias("first_claim"),
    )
    has_null_sort_key = expr(" OR ".join(f"{name} IS NULL" for name in order_columns))
    outcome = (
        when(
            has_null_sort_key,
            raise_error(
                f"records cannot be put in order without {', '.join(order_columns)}"
            ),
        )
        .when(col("fault") == MISSING_SLUG, MISSING_SLUG)
        .when(col("is_stored") | (col("first_claim") < load_order.key), DUPLICATE)
        .when(has_conflict, STATE_NAME_CONFLICT)
        .otherwise(coalesce("fault", lit(INSERTED)))
    )
    return records.join(slug_lookup, "hash_slug", "left").select(
        *records.columns, outcome.alias("outcome")
    )


def _has_fallback_name_conflict(
    records: DataFrame,
    load_order: _LoadOrder,
    existing_slugs: DataFrame,
    fallback_usage: Row,
) -> Column:
    """Return a predicate for records that need the fallback name while another state code owns it."""
    state_code = col("state_code")
    is_unknown = col("state_name") == UNKNOWN_NAME
    if fallback_usage.several_unknown:
        return is_unknown

    candidates = records.filter(col("fault").isNull())
    conflicts_with_known = lit(False)
    if fallback_usage.known:
        # A known state stored under the fallback name is renamed by its first inserted race, releasing the name.
        first_records = _get_first_record_per_new_slug(
            candidates.filter(~is_unknown), load_order, existing_slugs
        )
        renamed_states = (
            first_records.filter(state_code.isin(fallback_usage.known))
            .groupBy(state_code)
            .agg(F.min("at").alias("at"))
            .collect()
        )
        if len(renamed_states) < len(fallback_usage.known):
            return is_unknown
        conflicts_with_known = is_unknown & ~load_order.is_after(
            max(row.at for row in renamed_states)
        )
    if fallback_usage.unknown is not None:
        return conflicts_with_known | (
            is_unknown & (state_code != fallback_usage.unknown)
        )

    # Nothing conflicts while the name is unused, so the first unknown code to insert a new slug becomes its owner.
    first_records = _get_first_record_per_new_slug(
        candidates.filter(~conflicts_with_known), load_order, existing_slugs
    )
    owner = first_records.filter(is_unknown).orderBy("at").first()
    if owner is None:
        return conflicts_with_known
    return conflicts_with_known | (
        is_unknown & (state_code != owner.state_code) & load_order.is_after(owner.at)
    )


def _get_fallback_name_usage(states: DataFrame, state_names: DataFrame) -> Row:
    """Return stored codes using the fallback name: all ``known``, one ``unknown``, and a ``several_unknown`` flag."""
    known_codes = state_names.selectExpr("state_code", "state_code AS known_code")
    fallback_states = states.filter(col("state_name") == UNKNOWN_NAME).join(
        known_codes, "state_code", "left"
    )
    unknown_code = when(col("known_code").isNull(), col("state_code"))
    return fallback_states.agg(
        collect_set("known_code").alias("known"),
        F.min(unknown_code).alias("unknown"),
        (F.min(unknown_code) != F.max(unknown_code)).alias("several_unknown"),
    ).first()


def _get_first_record_per_new_slug(
    records: DataFrame, load_order: _LoadOrder, existing_slugs: DataFrame
) -> DataFrame:
    """Return the load position (``at``) and state of the first record for each slug that is not yet stored."""
    first_record = F.min(
        struct(load_order.key.alias("at"), "state_code", "state_name")
    ).alias("first")
    return (
        records.groupBy("hash_slug")
        .agg(first_record)
        .join(existing_slugs, "hash_slug", "left_anti")
        .select("first.*")
    )
