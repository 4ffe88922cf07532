"""Streaming sources for the input tables."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from largada.schema import SCHEMAS


def read_stream(
    spark: SparkSession, path: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` with the named table's schema. ``batch_bytes`` limits micro-batch size.

    With a limit, files are read in the order they were written. Without one, each micro-batch reads all
    available files, which ordered loads require when a delivery spans several files.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # Spark treats a plain path as a directory, whereas a glob can match either a directory or a single file.
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path.rstrip("/"))
    return reader.parquet(re.sub(r"\.parquet\Z", ".{parquet}", escaped_path))


def replay_in_order(
    df: DataFrame,
    key: str,
    landing_dir: str,
    start_query: Callable[[], StreamingQuery],
    num_ranges: int = 2,
) -> None:
    """Replay an archived table into a stream in ascending key ranges, regardless of its file order.

    Each range is written to ``landing_dir`` and consumed before the next is written. ``start_query`` must start
    a query on that directory that resumes from its checkpoint and stops after processing all available data.
    """
    min_key, max_key = df.agg(zeroifnull(F.min(key)), zeroifnull(F.max(key))).first()
    range_size = (max_key - min_key) // num_ranges + 1
    for range_start in range(min_key, max_key + 1, range_size):
        df.filter(
            col(key).between(range_start, min(range_start + range_size - 1, max_key))
        ).write.parquet(landing_dir, mode="append")
        start_query().awaitTermination()
