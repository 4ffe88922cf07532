"""Initialize a store with empty tables or clones of existing tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from largada.schema import STORE_TABLES
from largada.session import run_concurrently
from largada.sources.store import Snapshot, Store
from largada.sources.tables import create_empty_table


def create_missing_tables(store: Store) -> list[str]:
    """Atomically create any missing store tables and return their names.

    Existing tables are not read, and no commit is made if all tables already exist.
    """
    txn = store.begin()
    missing = [name for name in STORE_TABLES if name not in txn.base]
    if missing:
        run_concurrently(
            store.spark,
            *(
                partial(txn.replace, name, create_empty_table(store.spark, name))
                for name in missing
            ),
        )
        txn.commit()
    return missing


def clone_tables(store: Store, source: Snapshot, table_names: Iterable[str]) -> None:
    """Shallow-clone tables into a store that does not have them yet, without copying data.

    The clones reference the source's files, so those must not be deleted. Changes go to new files in the store.
    """
    txn = store.begin()
    for name in table_names:
        if name in txn.base:
            raise ValueError(f"{store.location} already has a table {name}")
        txn.clone(source, name)
    txn.commit()
