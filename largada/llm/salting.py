"""Salted joins to per-group lookup tables, for skewed data where one source, host or text may dominate the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

# Any group outside the largest MAX_HOT_GROUPS holds less than 1 / MAX_HOT_GROUPS of the rows.
MAX_HOT_GROUPS = 256
# Approximate cap on the rows that salting adds to the lookup table, so that small tables can still be broadcast.
MAX_SALTS = 4096
MIN_ROWS_PER_SALT = 1024


class HotKeySalter:
    """Spreads each hot key across a number of salts proportional to its row count.

    ``key_counts_df`` has one row per ``key``, with its row count in the ``size`` column. Only the hashes and sizes
    of the ``MAX_HOT_GROUPS`` largest groups are collected. They affect partitioning only, never the join result.
    """

    def __init__(self, key_counts_df: DataFrame, key: Sequence[str], size: str):
        self._key = list(key)
        key_hash = xxhash64(*key)
        hot_keys_df = key_counts_df.filter(col(size) > MIN_ROWS_PER_SALT).select(
            key_hash, size
        )
        group_sizes = dict(hot_keys_df.orderBy(desc(size)).take(MAX_HOT_GROUPS))
        rows_per_salt = max(MIN_ROWS_PER_SALT, sum(group_sizes.values()) / MAX_SALTS)
        salt_counts = [
            math.ceil(row_count / rows_per_salt) for row_count in group_sizes.values()
        ]
        salt_count_map = map_from_arrays(
            *(
                lit(values).cast("array<long>")
                for values in (list(group_sizes), salt_counts)
            )
        )
        self._salts = coalesce(try_element_at(salt_count_map, key_hash), lit(1))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        row_hash: Column,
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Perform a salted inner or left join on the key. ``row_hash`` must vary across the rows of a group.

        Pass any join ``hint`` for ``lookup_df`` here, since Spark does not propagate hints through the explode
        that replicates its rows.
        """
        salted_df = df.withColumn("_salt", pmod(row_hash, self._salts))
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), self._salts - 1))
        )
        return salted_df.join(
            replicated_df.hint(hint) if hint else replicated_df,
            [*self._key, "_salt"],
            how,
        ).drop("_salt")
