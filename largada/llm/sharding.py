"""Partition documents with a k-d tree into shards of equal byte size, clustered by selected metadata columns.

Each node is split along its widest dimension at the byte-weighted median. A node with an odd number of shards
is split in proportion to its children's shard counts. All nodes at a level are split together. Exact medians are
found by iteratively refining histograms over a narrow table of points, so no node's rows are sorted or collected.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from largada.llm.corpus import Corpus, with_positions
from largada.operators.groups import prevent_filter_pushdown
from largada.sources.workspace import Workspace

ROW_OVERHEAD_BYTES = 8
# A coordinate's high bits hold the value quantised over its dimension's range; its low bits hold a tie-breaking hash.
PLACE_BITS, TIE_BITS = 22, 40
HISTOGRAM_BINS, MIN_BINS_PER_NODE = 2**14, 16
BLOCK_BYTES, MIN_BLOCKS = 64 * 2**20, 4096


@dataclass
class _SplitSearch:
    """Search state for a node's split point, which lies ``wanted`` bytes into the range from ``low`` to ``high``."""

    dimension: int
    low: int
    high: int
    wanted: float
    cut: int | None = None

    def narrow(self, bins: list[Row]) -> None:
        *leading_bins, target_bin = sorted(bins, key=lambda bin_: bin_.low)
        for bin_ in leading_bins:
            if self.wanted < bin_.bytes:
                target_bin = bin_
                break
            self.wanted -= bin_.bytes
        self.low, self.high = target_bin.low, target_bin.high
        if self.low == self.high:
            self.cut = self.low if 2 * self.wanted >= target_bin.bytes else self.low - 1


class _PartitionTree:
    """A k-d tree of the splits found so far. The root is node 1; node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, shards: int):
        self.shards = {1: range(shards)}
        self.cuts: dict[int, _SplitSearch] = {}

    def split(self, node: int, search: _SplitSearch) -> None:
        self.cuts[node], shard_ids = search, self.shards[node]
        self.shards |= {
            2 * node: shard_ids[: len(shard_ids) // 2],
            2 * node + 1: shard_ids[len(shard_ids) // 2 :],
        }

    def leaf(self) -> Column:
        """Return the leaf containing each row's ``point``. A fold keeps the expression from growing with tree depth."""

        def descend(node: Column, _: Column) -> Column:
            threshold = _lookup_node_value(
                node, {n: search.cut for n, search in self.cuts.items()}
            )
            return coalesce(
                2 * node + (_split_coordinate(node, self.cuts) > threshold).cast("int"),
                node,
            )

        return aggregate(
            array_repeat(lit(0), max(self.cuts, default=0).bit_length()),
            lit(1),
            descend,
        )


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int = 2**30,
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (its consecutive zero-based shard index, in hash order).

    Size is the text's UTF-8 byte length plus 8. The shard count is derived from ``target_bytes`` unless
    ``shards`` is given. Each shard is within one document of the mean size, so a few very large documents can
    leave a shard empty. Numeric, date and timestamp dimensions are ordered by value; other types by hash. Ties
    are broken by a hash of id and text, so a skewed value is spread over as many shards as it needs.

    Null text counts as zero bytes, and documents are never split. Null, NaN and infinite values are treated as
    the minimum. Duplicate rows get adjacent slots in the same shard; ids may be null or non-unique. Other
    columns pass through, and empty input produces empty output.
    """
    corpus = Corpus(docs)
    value_cols = {
        f"value_{i}": _as_number(corpus.column(name), docs.schema[name].dataType)
        for i, name in enumerate(dimensions)
    }
    size = zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    rows = corpus.rows.withColumns(
        {"size": size, "tie": xxhash64("doc_id", "text"), **value_cols}
    )
    points = Workspace(corpus.spark, "shards").keep(
        rows.select("size", "tie", *value_cols)
    )

    total_bytes, *ranges = points.agg(
        zeroifnull(F.sum("size")), *(array(F.min(c), F.max(c)) for c in value_cols)
    ).first()
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    blocks_per_shard = max(MIN_BLOCKS, total_bytes // BLOCK_BYTES) // shards + 1
    layout_cols = {
        "point": array(
            *(
                _coordinate(col(name), *bounds)
                for name, bounds in zip(value_cols, ranges)
            )
        ),
        "block": pmod("tie", lit(blocks_per_shard)),
    }
    tree = _build_tree(points.withColumns(layout_cols), shards, total_bytes / shards)
    shard = _lookup_node_value(
        tree.leaf(), {node: shard_ids.start for node, shard_ids in tree.shards.items()}
    ).cast("int")
    rows, points = (
        prevent_filter_pushdown(
            df.withColumns(layout_cols).withColumn("shard", shard), "shard"
        )
        for df in (rows, points)
    )

    indexed_df = with_positions(rows, points, ["shard"], "block", ["tie", "doc_id"])
    return corpus.result(indexed_df, "size", "shard", slot=col("position"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``shard_documents`` output as Parquet partitioned by shard, with slots in order across sorted file names."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _as_number(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return when(value.isNotNull(), xxhash64(value).cast("double"))


def _coordinate(value: Column, low: float | None, high: float | None) -> Column:
    normalised = (
        lit(0)
        if low == high
        else zeroifnull((value / 2 - low / 2) / (high / 2 - low / 2))
    )
    quantised = floor(normalised * (2**PLACE_BITS - 1))
    return shiftleft(quantised, TIE_BITS) + shiftrightunsigned("tie", 64 - TIE_BITS)


def _lookup_node_value(node: Column, values_by_node: Mapping[int, int]) -> Column:
    """Look up a node's value, or null if absent. The array is parsed from one literal to stay cheap for large trees."""
    entries = ",".join(
        str(values_by_node.get(node_id, ""))
        for node_id in range(max(values_by_node, default=0) + 1)
    )
    return get(F.split(lit(entries), ",").try_cast("array<long>"), node)


def _split_coordinate(node: Column, searches: Mapping[int, _SplitSearch]) -> Column:
    return get(
        "point",
        _lookup_node_value(
            node, {n: search.dimension for n, search in searches.items()}
        ).cast("int"),
    )


def _build_tree(points: DataFrame, shards: int, shard_bytes: float) -> _PartitionTree:
    tree = _PartitionTree(shards)
    for _ in range((shards - 1).bit_length()):
        node_points = prevent_filter_pushdown(
            points.withColumn("node", tree.leaf()), "node"
        )
        searches = _init_split_searches(node_points, tree, shard_bytes)
        while pending := {
            node: search for node, search in searches.items() if search.cut is None
        }:
            for node, bins in itertools.groupby(
                sorted(_compute_histograms(node_points, pending)),
                lambda bin_: bin_.node,
            ):
                pending[node].narrow(list(bins))
        for node, search in searches.items():
            tree.split(node, search)
    return tree


def _init_split_searches(
    points: DataFrame, tree: _PartitionTree, shard_bytes: float
) -> dict[int, _SplitSearch]:
    """Initialise split searches, targeting global byte offsets so that errors do not accumulate down the tree."""
    extents = (
        points.select(
            "node", "size", posexplode("point").alias("dimension", "coordinate")
        )
        .groupBy("node", "dimension")
        .agg(
            F.min("coordinate").alias("low"),
            F.max("coordinate").alias("high"),
            F.sum("size").alias("bytes"),
        )
    )
    sorted_extents = sorted(
        extents.collect(), key=lambda row: (tree.shards[row.node].start, row.dimension)
    )
    searches, byte_offset = {}, 0
    for node, node_extents in itertools.groupby(sorted_extents, lambda row: row.node):
        widest = max(
            node_extents, key=lambda row: (row.high >> TIE_BITS) - (row.low >> TIE_BITS)
        )
        shard_ids = tree.shards[node]
        if len(shard_ids) > 1:
            target_left_bytes = (
                shard_ids[len(shard_ids) // 2] * shard_bytes - byte_offset
            )
            searches[node] = _SplitSearch(
                widest.dimension, widest.low, widest.high, target_left_bytes
            )
        byte_offset += widest.bytes
    return searches


def _compute_histograms(
    points: DataFrame, searches: Mapping[int, _SplitSearch]
) -> list[Row]:
    """Collect the non-empty bins in each search range. Result size scales with shard count, not document count."""
    node = col("node")
    num_bins = max(MIN_BINS_PER_NODE, HISTOGRAM_BINS // len(searches))
    low = _lookup_node_value(node, {n: search.low for n, search in searches.items()})
    high = _lookup_node_value(node, {n: search.high for n, search in searches.items()})
    return (
        points.withColumns(
            {
                "coordinate": _split_coordinate(node, searches),
                "first": low,
                "last": high,
            }
        )
        .filter("coordinate BETWEEN first AND last")
        .groupBy(
            "node",
            expr(
                f"(coordinate - first) div ((last - first) div {num_bins} + 1) AS bin"
            ),
        )
        .agg(
            F.min("coordinate").alias("low"),
            F.max("coordinate").alias("high"),
            F.sum("size").alias("bytes"),
        )
        .collect()
    )
