"""Score documents with a language model trained on the corpus itself.

The model grows with the corpus, so it is never broadcast. Instead, tokens are shuffled to the grid cells that
hold their bigrams, and each cell returns packed per-document sums.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    zeroifnull,
)

from largada.llm.arrays import pack, unpack
from largada.llm.bigram_grid import (
    BOUNDARY,
    iter_blocks,
    count_pairs,
    reindex_pairs,
    partition_tokens,
    count_spare_hash_bits,
)
from largada.llm.corpus import DOC_KEY, Corpus, join_annotations
from largada.llm.pitman_yor import (
    SamplerConfig,
    ModelTotals,
    fit,
    get_cell_probabilities,
)
from largada.session import prompt_shuffle_cleanup
from largada.sources.workspace import Workspace

TOKENS_PER_CELL = 4_000_000
BYTES_PER_TOKEN = 6
# Additive smoothing constant for the unigram baseline.
PSEUDO_COUNT = 0.1
# Costs are negative log10 probabilities stored as integer multiples of this unit, so they pack well and sum exactly.
COST_UNIT = 2.0**-32
SUM_COLUMNS = ("tokens", "unknown", "ends", "base_cost", "cost")
REQUEST_SCHEMA = "cell long, tokens long, contexts binary, words binary, pairs binary, keys binary, lengths binary, block long"
RESPONSE_SCHEMA = "block long, keys binary, " + ", ".join(
    f"{name} binary" for name in SUM_COLUMNS
)


def score_documents(
    docs: DataFrame,
    held_out: str | None = None,
    sampler: SamplerConfig = SamplerConfig(),
    tokens_per_cell: int = TOKENS_PER_CELL,
) -> DataFrame:
    """Score all documents with a hierarchical Pitman-Yor model trained on rows where ``held_out`` is not true.

    To score one corpus against another, pass their union with the first marked as held out. Text is split on ASCII
    whitespace, A-Z is lowercased, and one end token is appended. Adds the columns ``n_tokens``; ``n_known`` (tokens
    seen in training); ``train_tokens`` (training set size); ``score`` (log10 probability of the text);
    ``perplexity``; and ``base_score`` (log10 probability under a unigram baseline with add-0.1 smoothing).

    Null or empty text yields only the end token, and long texts are never truncated. Without training data, all
    scores are 0. Duplicate rows all contribute to training and get the same score, and ids may be null or
    non-unique. Other columns pass through, and empty input returns an empty DataFrame.
    """
    corpus = Corpus(docs)
    keyed_df = corpus.keyed.withColumn(
        "learn", ~corpus.column(held_out).cast("boolean").eqNullSafe(True)
    )
    estimated_tokens = keyed_df.agg(
        zeroifnull(F.sum(octet_length("text"))) / BYTES_PER_TOKEN + count("*")
    ).first()[0]
    grid_size = max(4, math.ceil(math.sqrt(estimated_tokens / tokens_per_cell)))
    with prompt_shuffle_cleanup(corpus.spark):
        cells_df, totals = fit(count_pairs(keyed_df, grid_size), grid_size, sampler)
        spare_bits = count_spare_hash_bits(cells_df)
        responses_df = _score_in_cells(
            _build_requests(keyed_df, grid_size, spare_bits),
            cells_df,
            totals,
            spare_bits,
            tokens_per_cell,
        )
        sums_df = Workspace(corpus.spark, "scores").keep(
            _aggregate_responses(responses_df)
        )
    return corpus.result(
        join_annotations(keyed_df, sums_df),
        n_tokens=col("tokens").cast("long"),
        n_known=(col("tokens") - col("unknown")).cast("long"),
        train_tokens=lit(totals.tokens).cast("long"),
        base_score=0 - COST_UNIT * col("base_cost"),
        score=0 - COST_UNIT * col("cost"),
        perplexity=F.pow(10.0, COST_UNIT * col("cost") / col("tokens")),
    )


def _build_requests(keyed_df: DataFrame, grid_size: int, spare_bits: int) -> DataFrame:
    """Build one scoring request per block and cell, with its tokens, document keys and per-document token counts."""

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            keys = np.stack([block[name] for name in DOC_KEY])
            requests = []
            for partition in partition_tokens(block["text"], grid_size):
                doc_indices, lengths = np.unique(
                    partition.documents, return_counts=True
                )
                packed = {
                    "pairs": pack(partition.pairs),
                    "keys": _pack_keys(keys[:, doc_indices]),
                    "lengths": pack(lengths),
                }
                requests.append(partition.row(spare_bits, **packed))
            yield pa.RecordBatch.from_pylist(requests).append_column(
                "block", pa.repeat(zlib.crc32(keys), len(requests))
            )

    return keyed_df.select(*DOC_KEY, "text").mapInArrow(
        partition_blocks, REQUEST_SCHEMA
    )


def _score_in_cells(
    requests_df: DataFrame,
    cells_df: DataFrame,
    totals: ModelTotals,
    spare_bits: int,
    tokens_per_cell: int,
) -> DataFrame:
    """Score each request against its cell. Cells skewed by a very frequent bigram are salted on the ``lane`` column."""

    def score_requests(cell_table: pa.Table, requests: pa.Table) -> pa.Table:
        (cell,) = cell_table.to_pylist()
        contexts = unpack(cell["contexts"]) >> spare_bits
        words = unpack(cell["words"]) >> spare_bits
        counts = unpack(cell["word_counts"])
        is_end = unpack(cell["words"]) == BOUNDARY
        baseline = (counts + PSEUDO_COUNT) / (
            totals.tokens + PSEUDO_COUNT * (totals.vocabulary + 1)
        )
        base_costs = _compute_log_costs(baseline)
        costs = _compute_log_costs(get_cell_probabilities(cell))
        known_pairs = pd.Index(unpack(cell["pairs"]))
        responses = []
        for request in requests.to_pylist():
            pairs = reindex_pairs(request, contexts, words)
            lengths = unpack(request["lengths"])
            word_idx, doc_offsets = pairs % len(words), np.cumsum(lengths) - lengths
            token_metrics = (
                counts[word_idx] == 0,
                is_end[word_idx],
                base_costs[word_idx],
                costs[known_pairs.get_indexer(pairs)],
            )
            sums = lengths, *(
                np.rint(np.add.reduceat(values, doc_offsets, dtype=float))
                for values in token_metrics
            )
            responses.append(
                {"block": request["block"], "keys": request["keys"]}
                | dict(zip(SUM_COLUMNS, map(pack, sums)))
            )
        return pa.Table.from_pylist(responses)

    sized_cells_df = cells_df.withColumn(
        "lanes", ceil(col("tokens") / (2 * tokens_per_cell))
    )
    # Materialise the few skewed cells so that Spark knows the table's size and can broadcast it.
    skewed_cells_df = (
        sized_cells_df.where("lanes > 1").select("cell", "lanes").hint("rebalance")
    )
    skewed_cells_df = Workspace(cells_df.sparkSession, "lanes").keep(skewed_cells_df)
    salted_requests_df = requests_df.join(skewed_cells_df, "cell", "left").withColumn(
        "lane", zeroifnull(col("block") % col("lanes"))
    )
    replicated_cells_df = sized_cells_df.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    ).drop("customers", "tables")
    cogrouped = replicated_cells_df.groupBy("cell", "lane").cogroup(
        salted_requests_df.groupBy("cell", "lane")
    )
    return cogrouped.applyInArrow(score_requests, RESPONSE_SCHEMA)


def _aggregate_responses(responses_df: DataFrame) -> DataFrame:
    """Aggregate ``SUM_COLUMNS`` per document.

    Duplicate rows share a key and each has exactly one end token, so sums are divided by the end token count.
    Responses carry their document keys, so the result does not depend on the block boundaries of a retried task.
    """

    def aggregate_block(block: pa.Table) -> pa.Table:
        keys = np.hstack([_unpack_keys(packed) for packed in block["keys"].to_pylist()])
        partial_sums = {
            name: np.concatenate([unpack(packed) for packed in block[name].to_pylist()])
            for name in SUM_COLUMNS
        }
        grouped = pa.table(dict(zip(DOC_KEY, keys)) | partial_sums).group_by(
            DOC_KEY, use_threads=False
        )
        return grouped.aggregate([(name, "sum") for name in SUM_COLUMNS])

    schema = ", ".join(
        f"{name} long" for name in [*DOC_KEY, *(f"{name}_sum" for name in SUM_COLUMNS)]
    )
    agg_exprs = (
        (F.sum(col(f"{name}_sum").cast("double")) / F.sum("ends_sum")).alias(name)
        for name in SUM_COLUMNS
    )
    return (
        responses_df.groupBy("block")
        .applyInArrow(aggregate_block, schema)
        .groupBy(*DOC_KEY)
        .agg(*agg_exprs)
    )


def _compute_log_costs(probabilities: np.ndarray) -> np.ndarray:
    return -np.log10(probabilities, dtype=float).clip(max=0) / COST_UNIT


def _pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=0).ravel().view(np.uint64))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed).reshape(len(DOC_KEY), -1), axis=1)
