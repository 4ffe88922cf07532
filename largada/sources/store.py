"""A Parquet table store with atomic multi-table commits.

Each write goes to a new, immutable directory. A versioned JSON manifest under ``_commits`` lists the
directories that make up each table, and readers use the highest version.
A job that fails before committing has published nothing, so no rollback is needed.

A location may also hold plain ``<table>.parquet`` data. Such a table is read as is until a commit
lists it, so any directory of tables can be queried or loaded into without being converted first.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from copy import deepcopy
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from largada.schema import CLUSTERING_KEYS, SCHEMAS, STORE_TABLES, get_foreign_keys
from largada.sources.files import Files
from largada.sources.tables import get_table_path


class ConcurrentCommitError(RuntimeError):
    """Raised when another job commits first. Nothing was published, so the job is safe to retry."""


class Store:
    """A set of versioned tables at one location, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = Files(spark, location)
        self.location = self.files.qualified(location)

    def commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{version:012d}.json"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version, defaulting to the latest."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {"tables": {}, "next_ids": {}, "streams": {}})
        return Snapshot(
            self, version, json.loads(self.files.read_text(self.commit_path(version)))
        )

    def begin(self) -> Transaction:
        return Transaction(self.snapshot())

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so an exponential search avoids listing all commits."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self.commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class Snapshot:
    """A consistent view of a store at one version. ``snapshot["races"]`` reads a table.

    The manifest is the content of a commit file: each table's schema and directories under ``tables``, each
    table's next available id under ``next_ids``, and each stream's last micro-batch under ``streams``.
    """

    def __init__(self, store: Store, version: int, manifest: dict):
        self.store = store
        self.version = version
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        parquet_path = get_table_path(self.store.location, name)
        return name in self.manifest["tables"] or (
            name in SCHEMAS and self.store.files.exists(parquet_path)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.part_of(name, lambda _: True)

    def part_of(self, name: str, path_filter: Callable[[str], bool]) -> DataFrame:
        """Read only the table directories that match ``path_filter``."""
        return self.store.spark.read.schema(self.entry(name)["schema"]).parquet(
            *filter(path_filter, self.paths(name))
        )

    @property
    def committed_tables(self) -> list[str]:
        return sorted(self.manifest["tables"])

    def added_since(self, previous_snapshot: Snapshot, name: str) -> DataFrame:
        """Return the rows appended to a table since an earlier snapshot."""
        previous_paths = set(previous_snapshot.paths(name))
        return self.part_of(name, lambda path: path not in previous_paths)

    def entry(self, name: str) -> dict:
        """Return a table's schema and directories. Paths inside the store are relative, so the store can be moved."""
        if name in self.manifest["tables"]:
            return self.manifest["tables"][name]
        if name not in self:
            raise LookupError(
                f"{self.store.location} has no table {name}; a new store must be set up first"
            )
        return {"schema": SCHEMAS[name], "folders": [f"{name}.parquet"]}

    def paths(self, name: str) -> list[str]:
        data_dirs = self.entry(name)["folders"]
        return [
            data_dir if ":/" in data_dir else f"{self.store.location}/{data_dir}"
            for data_dir in data_dirs
        ]

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Return whether this snapshot already includes the given micro-batch of a stream."""
        return batch_id <= self.manifest["streams"].get(stream, -1)


class Transaction:
    """A set of writes staged on a base snapshot, invisible to readers until ``commit``."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.spark = base.store.spark
        self._store = base.store
        self._manifest = deepcopy(base.manifest)
        self._draft = Snapshot(base.store, base.version + 1, self._manifest)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self._draft[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table, creating it if needed, and return the written rows. New trailing columns are allowed."""
        return self._write(
            name, df, self._draft.entry(name) if name in self._draft else None
        )

    def replace(
        self, name: str, df: DataFrame, folders_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the written rows."""
        return self._write(name, df, None, folders_by)

    def replace_part(
        self,
        name: str,
        should_replace: Callable[[str], bool],
        df: DataFrame,
        partition_col: str,
    ) -> None:
        """Replace the matching directories with one per ``partition_col`` value, omitting that column from the table."""
        existing_dirs = (
            self._draft.entry(name)["folders"] if name in self._draft else []
        )
        retained_dirs = [
            data_dir for data_dir in existing_dirs if not should_replace(data_dir)
        ]
        data_dir, path = self._new_folder(name)
        df.write.parquet(path, partitionBy=partition_col)
        new_dirs = [
            f"{data_dir}/{partition}"
            for partition in self._store.files.subfolders(path)
        ]
        self._manifest["tables"][name] = {
            "schema": _schema_to_ddl(df.drop(partition_col).schema),
            "folders": retained_dirs + new_dirs,
        }

    def clone(self, source: Snapshot, name: str) -> None:
        """Shallow-clone a table from another location. Its data files are immutable, so they are safe to share."""
        self._manifest["tables"][name] = {
            **source.entry(name),
            "folders": source.paths(name),
        }
        self._manifest["next_ids"].clear()

    def find_free_ids(self, table_names: Iterable[str]) -> None:
        """Initialize the next available id of each table, scanning only if the manifest does not record it yet.

        Ids referenced by foreign keys count as used even if the parent row is missing, so that a new row
        never becomes the parent of an orphan.
        """
        untracked = [
            name for name in table_names if name not in self._manifest["next_ids"]
        ]
        id_sources = [(name, name, STORE_TABLES[name].id) for name in untracked]
        id_sources += [
            (fk.parent, table.name, fk.name)
            for table, fk in get_foreign_keys()
            if fk.parent in untracked
        ]
        id_dfs = [
            self.base[source_table].selectExpr(f"'{name}' AS name", f"{column} AS id")
            for name, source_table, column in id_sources
            if source_table in self.base
        ]
        max_ids = (
            dict(reduce(DataFrame.union, id_dfs).groupBy("name").max("id").collect())
            if id_dfs
            else {}
        )
        self._manifest["next_ids"].update(
            {name: max(max_ids.get(name) or 0, 0) + 1 for name in untracked}
        )

    def reserve_ids(self, name: str, count: int) -> int:
        """Reserve a contiguous range of ids for a table and return the first one."""
        self.find_free_ids([name])
        self._manifest["next_ids"][name] += count
        return self._manifest["next_ids"][name] - count

    def mark_batch(self, stream: str, batch_id: int) -> None:
        """Record a micro-batch id in this transaction so that replays can be detected."""
        self._manifest["streams"][stream] = batch_id

    def forget(self, name: str) -> None:
        """Exclude a table's staged writes from the commit."""
        del self._manifest["tables"][name]
        self._manifest["tables"] = (
            self.base.manifest["tables"] | self._manifest["tables"]
        )

    def commit(self) -> Snapshot:
        """Commit all staged writes and return the new snapshot."""
        version = self._draft.version
        try:
            self._store.files.publish_text(
                self._store.commit_path(version), json.dumps(self._manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self._store.location} already has a version {version}"
            ) from exc
        return self._draft

    def _write(
        self,
        name: str,
        df: DataFrame,
        existing_entry: dict | None,
        folders_by: Sequence[str] = (),
    ) -> DataFrame:
        if name in STORE_TABLES:
            df = STORE_TABLES[name].conform(df)
        schema = SCHEMAS.get(name) or _schema_to_ddl(df.schema)
        if existing_entry and not f"{schema},".startswith(
            f"{existing_entry['schema']},"
        ):
            raise ValueError(
                f"cannot append ({schema}) to {name}, which holds ({existing_entry['schema']})"
            )
        if name in CLUSTERING_KEYS:
            df = df.sortWithinPartitions(CLUSTERING_KEYS[name])
        data_dir, path = self._new_folder(name)
        df.write.parquet(path, partitionBy=list(folders_by) or None)
        data_dirs = (
            [*existing_entry["folders"], data_dir] if existing_entry else [data_dir]
        )
        self._manifest["tables"][name] = {"schema": schema, "folders": data_dirs}
        return self.spark.read.schema(schema).parquet(path)

    def _new_folder(self, name: str) -> tuple[str, str]:
        """Generate a unique directory name for a table and return its store-relative and absolute paths."""
        data_dir = f"{name}/{self._draft.version:012d}-{uuid.uuid4().hex}"
        return data_dir, f"{self._store.location}/{data_dir}"


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Return the latest snapshot of a store or a directory of plain Parquet tables."""
    return Store(spark, location).snapshot()


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
