"""Hash-partition the bigrams of a corpus over a square grid of cells.

A bigram's context hash determines its grid row and its word hash its grid column, which spreads even the most
frequent word over a whole row and column. Each cell is one DataFrame row holding its distinct ``contexts`` and
``words`` and its ``pairs`` as packed arrays, so shuffling a bigram costs a few bytes instead of a full row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, least

from largada.llm import arrays
from largada.llm.arrays import pack, unpack

# The end-of-text token, also used as the context of a text's first token.
BOUNDARY = 0
BLOCK_BYTES = 10 * 2**20
FOLD_BYTES = 8 * 2**20
COUNTS = "cell long, tokens long, contexts binary, words binary, pairs binary, customers binary"


@dataclass
class CellTokens:
    """The tokens from one block of documents that belong to one cell.

    For each token in text order, ``documents`` holds the index of its document in the block, and ``pairs`` holds
    ``context index * len(words) + word index``. ``contexts`` and ``words`` are hashes in ascending order.
    """

    cell: int
    contexts: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    documents: np.ndarray

    def row(self, spare_bits: int = 0, **extra_columns: bytes) -> dict:
        contexts, words = (
            pack(hashes >> spare_bits, ascending=True)
            for hashes in (self.contexts, self.words)
        )
        return {
            "cell": self.cell,
            "tokens": len(self.pairs),
            "contexts": contexts,
            "words": words,
            **extra_columns,
        }


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return arrays.chunk_batches(batches, BLOCK_BYTES)


def partition_tokens(texts: pa.Array, side: int) -> Iterator[CellTokens]:
    """Partition a block's tokens by cell. A text's tokens are its ASCII-lowercased words plus an end-of-text token."""
    hashed_chunks = [
        arrays.hash_words(pc.ascii_lower(texts[chunk]))
        for chunk in arrays.iter_chunk_slices(texts)
    ]
    hashes, counts = map(np.concatenate, zip(*hashed_chunks))
    tokens = np.insert(
        (hashes >> np.uint64(1)).view(np.int64), np.cumsum(counts), BOUNDARY
    )
    buckets = (tokens % side).astype(np.min_scalar_type(side * side))
    cells = np.roll(buckets, 1) * buckets.dtype.type(side) + buckets
    cell_order = np.argsort(cells, kind="stable")
    documents = arrays.parent_indices(counts + 1)
    for run in arrays.runs(cells[cell_order]):
        indices = cell_order[run]
        context_ids, contexts = pd.factorize(tokens[indices - 1], sort=True)
        word_ids, words = pd.factorize(tokens[indices], sort=True)
        yield CellTokens(
            int(cells[indices[0]]),
            contexts,
            words,
            context_ids * len(words) + word_ids,
            documents[indices],
        )


def reindex_pairs(part: dict, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Reindex the bigrams of a packed partial cell against the contexts and words of the full cell."""
    context_mapping = np.searchsorted(contexts, unpack(part["contexts"]))
    word_mapping = np.searchsorted(words, unpack(part["words"]))
    context_ids, word_ids = np.divmod(unpack(part["pairs"]), len(word_mapping))
    return context_mapping[context_ids] * len(words) + word_mapping[word_ids]


def count_pairs(df: DataFrame, side: int) -> DataFrame:
    """Return one row per cell with all bigrams in ``text`` and their training counts as ``customers``.

    Training rows are those where ``learn`` is true. Each cell also has its number of ``tokens`` and the number
    of bigrams seen exactly ``once`` and ``twice`` in training.
    """

    def count_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            is_training = block["learn"].to_numpy(zero_copy_only=False)
            cell_rows = []
            for cell_tokens in partition_tokens(block["text"], side):
                pair_ids, pairs = pd.factorize(cell_tokens.pairs, sort=True)
                pair_counts = np.bincount(
                    pair_ids[is_training[cell_tokens.documents]], minlength=len(pairs)
                )
                cell_rows.append(
                    cell_tokens.row(
                        pairs=pack(pairs, ascending=True), customers=pack(pair_counts)
                    )
                )
            yield pa.RecordBatch.from_pylist(cell_rows)

    partial_counts = df.select("text", "learn").mapInArrow(count_block_pairs, COUNTS)
    return partial_counts.groupBy("cell").applyInArrow(
        _merge, f"{COUNTS}, once long, twice long"
    )


def count_spare_hash_bits(cells: DataFrame) -> int:
    """Return how many low hash bits can be dropped without collisions among any cell's contexts or words."""

    @arrow_udf("long")
    def get_min_gap(packed: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.diff(unpack(hashes)).min(initial=2**62)
                for hashes in packed.to_pylist()
            ],
            pa.int64(),
        )

    min_gap = cells.agg(
        F.min(least(get_min_gap("contexts"), get_min_gap("words")))
    ).first()[0]
    return (min_gap or 1).bit_length() - 1


def _union_packed(packed_arrays: Iterable[bytes]) -> np.ndarray:
    return np.sort(
        pd.unique(np.concatenate([unpack(packed) for packed in packed_arrays]))
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial counts incrementally, so a skewed cell only needs memory for its distinct bigrams."""
    parts, buffered_bytes = [], 0
    for batch in batches:
        for part in batch.to_pylist():
            if buffered_bytes > FOLD_BYTES:
                parts = [_merge_cell_parts(parts)]
                buffered_bytes = 0
            parts.append(part)
            buffered_bytes += len(part["pairs"])
    yield pa.RecordBatch.from_pylist([_merge_cell_parts(parts)])


def _merge_cell_parts(parts: list[dict]) -> dict:
    contexts = _union_packed(part["contexts"] for part in parts)
    words = _union_packed(part["words"] for part in parts)
    pairs = np.concatenate([reindex_pairs(part, contexts, words) for part in parts])
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    pair_counts = np.add.reduceat(
        np.concatenate([unpack(part["customers"]) for part in parts])[order], run_starts
    )
    return {
        "cell": parts[0]["cell"],
        "tokens": sum(part["tokens"] for part in parts),
        "contexts": pack(contexts, ascending=True),
        "words": pack(words, ascending=True),
        "pairs": pack(pairs[run_starts], ascending=True),
        "customers": pack(pair_counts),
        "once": int((pair_counts == 1).sum()),
        "twice": int((pair_counts == 2).sum()),
    }
