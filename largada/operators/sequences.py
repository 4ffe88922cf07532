"""Skew-resistant sequential operations per key, without a window over all of a key's rows.

Range partitioning splits the ordered rows into evenly sized partitions (``slice``), so a hot key spans many.
Windows run within a partition, and one or two boundary rows per partition connect the results. Range bounds
are sampled, so the partitioned rows are materialized before two downstream steps read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from largada.sources.workspace import Workspace


def with_previous_value(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_col: str,
    workspace: Workspace,
) -> DataFrame:
    """Return each row's key and value with the ``previous`` value for that key, or null for its first row.

    The ordering must be unique within a key, and values must not be null.
    """
    partition_window = Window.partitionBy(key, "slice").orderBy(*order_cols)
    lagged = workspace.keep(
        _partition_by_range(
            df.select(key, *order_cols, value_col), key, *order_cols
        ).select(
            key,
            "slice",
            value_col,
            lag(value_col).over(partition_window).alias("previous"),
            lead(value_col).over(partition_window).isNull().alias("is_last"),
        )
    )
    is_first = col("previous").isNull()
    boundary_lag = lag(value_col).over(
        Window.partitionBy(key).orderBy("slice", "is_last")
    )
    first_rows = (
        lagged.filter(is_first | col("is_last"))
        .withColumn("across", boundary_lag)
        .filter(is_first)
    )
    return (
        lagged.filter(~is_first)
        .select(key, value_col, "previous")
        .union(first_rows.select(key, value_col, "across"))
    )


def versions(
    observations: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each key's consecutive equal observations into one version.

    Returns the key, ``version_no`` from 1, the values, ``valid_from``, ``valid_to`` (null for the current
    version) and ``sightings`` (the observation count). Reverting to earlier values starts a new version.
    """
    df = observations.select(
        key, time_col, tiebreak_col, struct(*value_cols).alias("value")
    )
    runs = Workspace(df.sparkSession, "versions").keep(
        _find_runs_per_partition(df, key, time_col, tiebreak_col)
    )
    return (
        runs.join(_get_partition_boundaries(runs, key), [key, "slice"])
        .groupBy(
            key,
            (col("versions_before") + col("run_no")).cast("int").alias("version_no"),
            "value",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("next_run_from", "next_slice_from"), "slice").alias(
                "valid_to"
            ),
            F.sum("sightings").alias("sightings"),
        )
        .select(key, "version_no", "value.*", "valid_from", "valid_to", "sightings")
    )


def _partition_by_range(df: DataFrame, *order_cols: str) -> DataFrame:
    return df.repartitionByRange(*order_cols).withColumn("slice", spark_partition_id())


def _find_runs_per_partition(
    df: DataFrame, key: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    partition_window = Window.partitionBy(key, "slice")
    ordered_window = partition_window.orderBy(time_col, tiebreak_col)
    is_run_start = ~col("value").eqNullSafe(lag("value").over(ordered_window))
    return (
        _partition_by_range(df, key, time_col, tiebreak_col)
        .withColumn("run_no", F.sum(is_run_start.cast("int")).over(ordered_window))
        .groupBy(key, "slice", "run_no", "value")
        .agg(F.min(time_col).alias("valid_from"), count("*").alias("sightings"))
        .withColumn(
            "next_run_from", lead("valid_from").over(partition_window.orderBy("run_no"))
        )
    )


def _get_partition_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Return the version number offset and the next partition's start time for each key and partition."""
    partitions = runs.groupBy(key, "slice").agg(
        F.max("run_no").alias("runs"),
        F.min("valid_from").alias("valid_from"),
        min_by("value", "run_no").alias("first_value"),
        max_by("value", "run_no").alias("last_value"),
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    continues_previous_run = col("first_value").eqNullSafe(
        lag("last_value").over(key_window)
    )
    cumulative_versions = F.sum(col("runs") - continues_previous_run.cast("int")).over(
        key_window
    )
    return partitions.select(
        key,
        "slice",
        (cumulative_versions - col("runs")).alias("versions_before"),
        lead("valid_from").over(key_window).alias("next_slice_from"),
    )
