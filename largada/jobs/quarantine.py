"""Enforce a store's schema constraints by quarantining invalid rows and all rows that depend on them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from largada.operators.groups import union_by_name, tasks_for
from largada.schema import CLUSTERING_KEYS, STORE_TABLES, Field, Table
from largada.session import run_concurrently
from largada.sources.store import Store
from largada.sources.tables import Tables
from largada.sources.workspace import Workspace


def get_quarantine_table_name(table_name: str) -> str:
    return f"quarantined_{table_name}"


def quarantine_rows(store: Store) -> DataFrame:
    """Move invalid rows, with all columns and a ``reason``, to ``quarantined_<table>``. Returns their ids and reasons.

    The first matching reason is recorded: ``limit`` (a value out of range or too long), ``orphan`` (no parent
    row), ``parent_removed`` (the parent row was quarantined), ``duplicate`` (a valid row with a lower id has
    the same unique key). Tables without invalid rows are not rewritten.
    """
    txn = store.begin()
    txn.find_free_ids(STORE_TABLES)
    invalid: dict[str, DataFrame] = {}
    with Workspace(store.spark, "quarantine") as workspace:
        # The schema lists tables in dependency order, so parents are validated before their children.
        for name, table in STORE_TABLES.items():
            invalid[name] = txn.append(
                get_quarantine_table_name(name),
                _find_invalid_rows(table, txn.base, invalid, workspace),
            )

    def remove_invalid_rows(table: Table) -> bool:
        if is_affected := not invalid[table.name].isEmpty():
            df = txn.base[table.name]
            valid_df = df.join(invalid[table.name], table.id, "left_anti")
            if table.name in CLUSTERING_KEYS:
                # Repartition because each task sorts its output, and one input split can hold millions of rows.
                valid_df = valid_df.repartitionByRange(
                    tasks_for(df), CLUSTERING_KEYS[table.name], table.id
                )
            txn.replace(table.name, valid_df)
        return is_affected

    if any(
        run_concurrently(
            store.spark,
            *(partial(remove_invalid_rows, table) for table in STORE_TABLES.values()),
        )
    ):
        txn.commit()
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name", f"{STORE_TABLES[name].id} AS row_id", "reason"
        )
        for name, df in invalid.items()
    )


def _find_invalid_rows(
    table: Table, tables: Tables, invalid: Mapping[str, DataFrame], workspace: Workspace
) -> DataFrame:
    """Find invalid rows by joining only to materialized invalid keys. If those are few, no full rows are shuffled."""
    df, foreign_keys = tables[table.name], [
        field for field in table.fields if field.parent
    ]
    lookups = (
        partial(workspace.keep, _find_dangling_references(df, key, tables, invalid))
        for key in foreign_keys
    )
    num_partitions, *dangling_ids = run_concurrently(
        df.sparkSession, partial(tasks_for, df), *lookups
    )
    for key, ids in zip(foreign_keys, dangling_ids):
        df = df.join(ids, key.name, "left")
    flagged_df = df.withColumn(
        "reason",
        when(
            _any(field.exceeds_limit(col(field.name)) for field in table.fields),
            "limit",
        )
        .when(
            _any(
                isnull(key.name) | ~col(f"{key.parent}_removed") for key in foreign_keys
            ),
            "orphan",
        )
        .when(
            _any(col(f"{key.parent}_removed") for key in foreign_keys), "parent_removed"
        ),
    )
    valid_df = flagged_df.filter(col("reason").isNull())
    for key in map(list, table.unique):
        duplicate_keys = workspace.keep(
            _find_duplicate_keys(valid_df, key, table.id, num_partitions)
        )
        reason = coalesce("reason", when(col("first_id") < col(table.id), "duplicate"))
        flagged_df = flagged_df.join(duplicate_keys, key, "left").select(
            *table.columns, reason.alias("reason")
        )
    return flagged_df.filter(col("reason").isNotNull())


def _find_dangling_references(
    df: DataFrame, key: Field, tables: Tables, invalid: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key values without a valid parent. ``<parent>_removed`` is false if the parent does not exist."""
    removed_column = f"{key.parent}_removed"
    parents = tables[key.parent].join(invalid[key.parent], key.name, "left")
    parents = parents.selectExpr(key.name, f"reason IS NOT NULL AS {removed_column}")
    dangling = (
        df.select(key.name)
        .distinct()
        .join(parents, key.name, "left")
        .filter(f"{removed_column} IS NOT FALSE")
    )
    return dangling.fillna({removed_column: False})


def _find_duplicate_keys(
    df: DataFrame, key: list[str], id_column: str, num_partitions: int
) -> DataFrame:
    """Return key values shared by multiple rows, each with its lowest row id as ``first_id``.

    Keys are nearly unique, so rows are repartitioned before aggregation to limit each task's hash table to
    its own share of the keys. Salting spreads a skewed key across partitions until the final aggregation.
    """
    salted = df.dropna(subset=key).select(
        *key, id_column, pmod(xxhash64(id_column), lit(num_partitions)).alias("salt")
    )
    return (
        salted.repartition(num_partitions, *key, "salt")
        .groupBy(*key, "salt")
        .agg(F.min(id_column).alias("first_id"), count("*").alias("holders"))
        .repartition(num_partitions, *key)
        .groupBy(*key)
        .agg(F.min("first_id").alias("first_id"), F.sum("holders").alias("holders"))
        .filter("holders > 1")
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
