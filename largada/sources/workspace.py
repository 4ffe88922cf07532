"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage like a checkpoint and outlives any executor. It also gives later steps
column pruning, and a measured size from which Spark decides whether a join side may be broadcast.
"""

from __future__ import annotations

import itertools
import re
import tempfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from largada.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, without changing any config. It may be unset only in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


class Workspace:
    """A scratch directory for one operation. When used as a context manager, it is deleted on exit.

    To return a lazy DataFrame backed by its tables, omit ``with``; the directory then lasts until the application exits.
    """

    def __init__(self, spark: SparkSession, label: str):
        parent_dir = get_shared_scratch_dir(spark)
        self._spark = spark
        self._folder = Files(spark, parent_dir).new_folder(
            parent_dir, f"largada-{label}"
        )
        self._numbers = itertools.count()

    def path(self, name: str) -> str:
        return f"{self._folder.location}/{name}"

    def keep(
        self, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Materialize a DataFrame and read it back to truncate lineage. ``options`` go to the Parquet writer."""
        path = self.path(f"table-{next(self._numbers)}")
        df.write.options(**(options or {})).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        self._folder.remove()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.remove()
