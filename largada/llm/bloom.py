"""A pair of Bloom filters that track the 64-bit hashes seen at least once and at least twice.

Filter pairs merge bitwise: ``twice = twice_a | twice_b | (once_a & once_b)``. Each task builds sparse partial
filters, which are shuffled and merged by segment. Neither filter has false negatives. Their size is capped
so that they can be broadcast; exceeding their capacity only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from largada.llm.arrays import mix, pack, runs, unpack

BITS_PER_HASH = 16
NUM_PROBES = 3
SEGMENT_BITS = 2**22
MAX_FILTER_BYTES = 128 * 2**20


def build_bloom_filter(
    df: DataFrame,
    hash_batch: Callable[[pa.RecordBatch], np.ndarray],
    expected_items: int,
    filter_name: str,
    max_bytes: int = MAX_FILTER_BYTES,
) -> Broadcast:
    """Build and broadcast filter ``filter_name`` ("once" or "twice"), sized for ``expected_items`` total hashes."""
    num_bytes = min(max_bytes, expected_items * BITS_PER_HASH // 8 + 1)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, counts = np.unique(
                _probe_positions(hash_batch(batch), 8 * num_bytes), return_counts=True
            )
            segments, bits = np.divmod(bits, SEGMENT_BITS)
            for run in runs(segments):
                once = pack(bits[run], ascending=True)
                twice = pack(bits[run][counts[run] > 1], ascending=True)
                yield pa.record_batch(
                    {"segment": segments[run][:1], "once": [once], "twice": [twice]}
                )

    schema = "segment long, once binary, twice binary"
    merged = (
        df.mapInArrow(build_partial_filters, schema)
        .groupBy("segment")
        .applyInArrow(_merge, schema)
    )
    bloom_filter = np.zeros(num_bytes, np.uint8)
    for segment, bits in merged.select("segment", filter_name).collect():
        segment_view = bloom_filter[segment * SEGMENT_BITS // 8 :][: SEGMENT_BITS // 8]
        segment_view[:] = np.frombuffer(bits, np.uint8, len(segment_view))
    return df.sparkSession.sparkContext.broadcast(bloom_filter)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = _probe_positions(hashes, 8 * len(bloom_filter))
    return (bloom_filter[bits >> 3] >> (bits & 7) & 1).all(axis=0)


def _probe_positions(hashes: np.ndarray, filter_bits: int) -> np.ndarray:
    """Return one row of bit positions per probe, using double hashing."""
    probes = hashes.astype(np.uint64) + np.arange(NUM_PROBES, dtype=np.uint64)[
        :, None
    ] * mix(hashes)
    return (probes % np.uint64(filter_bits)).astype(np.int64)


def _merge(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
    for batch in batches:
        for partial_filter in batch.to_pylist():
            bits = unpack(partial_filter["once"])
            twice[bits] |= once[bits]
            twice[unpack(partial_filter["twice"])] = True
            once[bits] = True
    once, twice = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (once, twice)
    )
    yield pa.record_batch(
        {"segment": [key[0].as_py()], "once": [once], "twice": [twice]}
    )
