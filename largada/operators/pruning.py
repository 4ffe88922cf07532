"""Data skipping: read only the ranges of a large, clustered table that a small batch can match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Limits on the rows collected to the driver and on the size of the pushed-down predicate.
NUM_RANGE_BUCKETS = 4096
MAX_PUSHDOWN_RANGES = 32


def prune_by_batch_ranges(
    table_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter a table to a few ranges of an integer column that together cover all of the batch's values.

    A join cannot skip any data, but this filter is pushed down to the scan, where Parquet statistics skip the
    files, row groups and pages outside the ranges. The batch is read twice, so it should be materialized.
    """
    bounds = F.min(column).alias("low"), F.max(column).alias("high")
    low, high = batch_df.agg(*bounds).first()
    if low is None:
        return table_df.limit(0)
    bucket = expr(f"{column} div {(high - low) // NUM_RANGE_BUCKETS + 1}")
    ranges = sorted(
        batch_df.dropna(subset=column).groupBy(bucket).agg(*bounds).collect()
    )
    widest_gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1].high - ranges[i].low
    )
    splits = sorted(widest_gap_indices[: MAX_PUSHDOWN_RANGES - 1])
    merged_ranges = (
        (ranges[start].low, ranges[end - 1].high)
        for start, end in zip([0, *splits], [*splits, len(ranges)])
    )
    return table_df.filter(
        " OR ".join(
            f"({column} >= {low}L AND {column} <= {high}L)"
            for low, high in merged_ranges
        )
    )
