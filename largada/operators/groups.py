"""Joins, aggregations and window operations that stay parallel under data skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

ROWS_PER_BLOCK = 4096
ROWS_PER_SALT = 256
ROWS_PER_TASK = 250_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def tasks_for(rows: DataFrame) -> int:
    """Choose a task count for a materialized table: use every core, with at most about ``ROWS_PER_TASK`` rows each.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory needed to sort narrow rows.
    """
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        min(num_cores, row_count // ROWS_PER_BLOCK + 1),
    )


def prevent_filter_pushdown(rows: DataFrame, name: str) -> DataFrame:
    """Prevent filters on an expensive column from being pushed below its projection.

    Spark would otherwise inline the column's expression into each filter and re-evaluate it. It does not
    do so for generator output, and this generator yields exactly one row per input row.
    """
    return rows.withColumn(name, explode(array(name)))


def build_lookup_table(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table with skewed keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. After
    a plain ``groupBy`` on the join key, Spark would reuse that partitioning and process the hot key in one
    task. Wrapping the key in an expression that is opaque to the optimizer keeps the join splittable.
    """
    grouped_df = rows.groupBy(*keys).agg(count("*").alias("_rows"), *aggregates)
    return grouped_df.withColumns(
        {key: when(col("_rows") > 0, col(key)) for key in keys}
    ).drop("_rows")


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``right``.

    The right side is first reduced to its distinct keys, because skew on that side of a semi join cannot be
    split. If there are few keys, Spark broadcasts them and ``rows`` is not shuffled at all.
    """
    return rows.join(build_lookup_table(right, keys), list(keys), "left_semi")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id_col: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join with salting, for keys that are skewed on both sides.

    Adaptive query execution sees only a join's input size, not its output cardinality. For each hot key, the
    left rows are therefore distributed across several salts and the right rows are replicated for each salt.
    """
    keys = list(keys)
    hot_keys = build_lookup_table(
        left, keys, ceil(count("*") / rows_per_salt).alias("_salts")
    ).filter("_salts > 1")
    if hot_keys.isEmpty():
        return left.join(right, keys)
    num_salts = coalesce("_salts", lit(1))
    left = left.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(left_id_col), num_salts)
    )
    right = right.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return left.join(right, [*keys, "_salt"]).drop("_salt", "_salts")


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    place: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in the column named by ``place``.

    Spark also applies the row number limit before the shuffle, so a group receives at most ``k`` rows
    from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return rows.withColumn(place, row_number).filter(col(place) <= k)


def with_running_totals(
    rows: DataFrame,
    key: str,
    position_col: str,
    amount_col: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` of ``amount_col``, ordered by an integer position unique per key.

    Cumulative sums are computed within blocks of adjacent positions; only block totals are summed across the
    whole group. The input is read twice, so it should be cheap to compute or already materialized.
    """
    blocked_df = rows.withColumn("_block", expr(f"{position_col} div {rows_per_block}"))
    group_window = Window.partitionBy(key)
    block_offsets = (
        blocked_df.groupBy(key, "_block")
        .agg(F.sum(amount_col).alias("_sum"))
        .select(
            key,
            "_block",
            (F.sum("_sum").over(group_window.orderBy("_block")) - col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    block_running_total = F.sum(amount_col).over(
        Window.partitionBy(key, "_block").orderBy(position_col)
    )
    return blocked_df.join(block_offsets, [key, "_block"]).select(
        *rows.columns,
        (col("_offset") + block_running_total).alias("running_total"),
        "group_total",
    )
