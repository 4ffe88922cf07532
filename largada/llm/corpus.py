"""Shared helpers for corpus operators: a collision-safe view of the input table, and joins to annotate it."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

DOC_KEY = ["doc", "variant"]
MIN_ID = -(2**63)
# 32 MB of 64-bit hashes.
HASHES_PER_BROADCAST = 4_000_000


class Corpus:
    """Wraps a table with ``doc_id`` and ``text`` so that its other columns cannot collide with an operator's.

    Input columns are renamed by position in ``rows``, and ``result`` restores their original names.
    """

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        self._names = docs.columns
        renamed = docs.toDF(*(f"given_{index}" for index in range(len(self._names))))
        self.rows = renamed.withColumns(
            {
                "doc_id": self.column("doc_id").cast("long"),
                "text": self.column("text").cast("string"),
            }
        )

    def column(self, name: str | None) -> Column:
        """Resolve an input column name for use on ``rows``. Returns a null literal if ``name`` is None."""
        return lit(None) if name is None else col(f"given_{self._names.index(name)}")

    @cached_property
    def keyed(self) -> DataFrame:
        """``rows`` with the two non-null ``DOC_KEY`` columns that uniquely identify a document.

        Rows with the same id and text count as one document and get the same annotations. Rows with duplicate
        or null ids are distinguished by a text hash. If all ids are unique, the key does not read the text.
        """
        df = self.rows.withColumn("doc", coalesce("doc_id", lit(MIN_ID)))
        ids_are_unique = df.groupBy("doc").count().filter("count > 1").count() == 0
        return df.withColumn(
            "variant", lit(0).cast("long") if ids_are_unique else xxhash64("text")
        )

    def result(self, df: DataFrame, /, *names: str, **columns: Column) -> DataFrame:
        """Select the input columns and the operator's. A new column replaces an input column of the same name."""
        new_columns = {name: col(name) for name in names} | columns
        output = {}
        for index, name in enumerate(self._names):
            is_replaced = name.lower() in new_columns
            output[name.lower() if is_replaced else index] = col(
                f"given_{index}"
            ).alias(name)
        output |= {name: column.alias(name) for name, column in new_columns.items()}
        return df.select(*output.values())


def join_annotations(
    df: DataFrame, annotations: DataFrame, join_keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Left-join narrow annotations to documents. They grow with the corpus; a hash join avoids sorting the texts."""
    return df.join(annotations.hint("shuffle_hash"), list(join_keys), "left")


def iter_broadcast_blocks(
    hashes: DataFrame, hashes_per_block: int = HASHES_PER_BROADCAST
) -> Iterator[DataFrame]:
    """Split a materialized single-column table of distinct hashes into blocks small enough to broadcast."""
    num_blocks = max(1, math.ceil(hashes.count() / hashes_per_block))
    for block in range(num_blocks):
        yield broadcast(hashes.filter(pmod(hashes[0], lit(num_blocks)) == block))


def with_positions(
    df: DataFrame,
    keys_df: DataFrame,
    group_by: Sequence[str],
    block: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add a consecutive, 0-based ``position`` within each group, ordered by ``block`` and then ``order_by``.

    Each block is sorted independently. ``keys_df`` has the same group and block values as ``df``, but is
    cheaper to scan.
    """
    running_total = F.sum("count").over(Window.partitionBy(*group_by).orderBy(block))
    offsets = (
        keys_df.groupBy(*group_by, block)
        .count()
        .select(*group_by, block, (running_total - col("count")).alias("offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_by, block).orderBy(*order_by)
    )
    return (
        df.join(offsets, [*group_by, block])
        .withColumn("position", col("offset") + row_number - 1)
        .drop("offset")
    )
