"""Tokenize, split and hash Arrow text batches directly on the raw bytes, without creating Python strings."""

from __future__ import annotations

import itertools
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**20
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Header of a packed integer array: item count, bytes per item, and whether it is delta-encoded.
PACKED_HEADER = "<qB?"


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield similarly sized slices of whole texts, up to roughly ``chunk_bytes`` each, to bound memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.cumsum(sizes) - sizes
    total = max(sizes.sum(), 1)
    yield from runs(starts * -(-total // chunk_bytes) // total)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in chunks, treating nulls as empty strings."""

    def apply_in_chunks(texts):
        return pa.concat_arrays(
            [func(texts[chunk].fill_null("")) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return (
        slice(start, end) for start, end in itertools.pairwise(bounds) if end > start
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return the index of each flattened item's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return each flattened item's position within its parent list."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_list_array(items: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), items
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers. Zero maps to zero."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and each text's start offset followed by the final end offset."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span by summing its eight-byte blocks, each mixed with its position."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    counts = np.maximum((ends - starts + 7) >> 3, 1)
    offsets = np.repeat(starts, counts) + 8 * positions_in_lists(counts)
    remaining = np.repeat(ends, counts) - offsets
    blocks = uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix(mix(blocks) + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
        np.cumsum(counts) - counts,
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    return hash_spans(data, offsets[:-1], offsets[1:])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of whitespace-delimited words, and the word count of each text."""
    is_word_byte = ~is_space(data)
    before = np.append(False, is_word_byte)
    after = np.append(is_word_byte, False)
    is_boundary = before != after
    is_boundary[offsets] = True
    starts = np.flatnonzero(after & is_boundary)
    ends = np.flatnonzero(before & is_boundary)
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    starts, ends, counts = find_word_spans(data, offsets)
    return hash_spans(data, starts, ends), counts


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lines in order, and the line count of each text. An empty or null text has one line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return lines.flatten(), pc.list_value_length(lines).to_numpy().astype(np.int64)


def pack(numbers: np.ndarray, ascending: bool = False) -> bytes:
    """Serialize non-negative integers compactly for a shuffle: downcast, split into byte planes and compress."""
    if ascending:
        numbers = np.diff(numbers, prepend=0)
    downcast = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.tobytes()
    header = struct.pack(PACKED_HEADER, len(downcast), downcast.itemsize, ascending)
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    count, width, ascending = struct.unpack_from(PACKED_HEADER, packed)
    planes = pa.decompress(
        packed[struct.calcsize(PACKED_HEADER) :], count * width, "zstd"
    )
    item_bytes = np.empty((count, width), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, count)
    ):
        item_bytes[:, byte_index] = plane
    numbers = item_bytes.ravel().view(f"<u{width}").astype(np.int64)
    return np.cumsum(numbers) if ascending else numbers
