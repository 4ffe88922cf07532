"""Generate unique, compact ids for new rows without a sort or a counter shared between tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    shiftright,
    when,
    zeroifnull,
)

# monotonically_increasing_id stores the row number in this many low bits, and the partition id above them.
ROW_BITS = 33


def with_sparse_ids(df: DataFrame, condition: Column) -> DataFrame:
    """Add a unique ``slot`` to rows matching ``condition``. Materialize before use: a retry may reassign slots."""
    return df.withColumn("slot", when(condition, monotonically_increasing_id()))


def assign_serial_numbers(
    materialized_df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Row]:
    """Return the rows that have a slot, each with a unique ``serial`` in ``[0, span)``.

    Slots leave gaps of billions between partitions and would exhaust 64-bit ids within thousands of loads.
    Interleaving the partitions' rows closes those gaps. Also returns a summary row with ``span``, the
    ``numbered`` and ``others`` row counts, and any extra aggregates, all from one pass over the input.
    """
    partition_id = shiftright("slot", ROW_BITS)
    row_idx = col("slot") % 2**ROW_BITS
    num_partitions = zeroifnull(F.max(partition_id) + 1)
    max_partition_rows = zeroifnull(F.max(row_idx) + 1)
    totals = materialized_df.agg(
        num_partitions.alias("tasks"),
        (num_partitions * max_partition_rows).alias("span"),
        count("slot").alias("numbered"),
        count_if(col("slot").isNull()).alias("others"),
        *aggregates,
    ).first()
    numbered_df = materialized_df.filter(col("slot").isNotNull()).withColumn(
        "serial", row_idx * totals.tasks + partition_id
    )
    return numbered_df, totals
