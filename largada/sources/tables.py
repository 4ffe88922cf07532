"""Read input tables with their declared schemas."""

from __future__ import annotations

import math
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays

from largada.functions.places import BRAZILIAN_STATES
from largada.schema import SCHEMAS
from largada.sources.files import Files

# Spark does not split files below SPLIT_BYTES, although MIN_PARTITION_BYTES already justifies a separate task.
SPLIT_BYTES = 4 * 2**20
MIN_PARTITION_BYTES = 64 * 2**10
FILE_COUNT_THRESHOLD = 16


class Tables(Protocol):
    """Table lookup by name, such as a store snapshot or a dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data with the named table's schema, without inference. Missing columns are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the named table's schema."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{SCHEMAS[name]}>").alias("row"))
        .select("row.*")
    )


def get_default_state_names(spark: SparkSession) -> DataFrame:
    """Return the built-in ``state_names`` lookup table, for loads that do not provide one."""
    state_map = map_from_arrays(
        lit(list(BRAZILIAN_STATES)), lit(list(BRAZILIAN_STATES.values()))
    )
    return spark.range(1, numPartitions=1).select(
        explode(state_map).alias("state_code", "state_name")
    )


def ensure_parallelism(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition an input across the available cores if Spark would read it in too few tasks.

    Useful before expensive per-row work: HTML compresses so well that a few megabytes on disk take
    many seconds to parse. An input that already has enough parallelism is never shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    if len(files) > FILE_COUNT_THRESHOLD:
        return df
    total_bytes = (
        sum(Files(spark, file).size(file) for file in files)
        or df.rdd.getNumPartitions() * SPLIT_BYTES
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // MIN_PARTITION_BYTES
    )
    return (
        df.repartition(num_partitions, *key_cols)
        if num_partitions > math.ceil(total_bytes / SPLIT_BYTES)
        else df
    )
