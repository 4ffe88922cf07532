"""A hierarchical Pitman-Yor bigram model (Teh, 2006), sampled over the cells of a bigram grid.

In Chinese restaurant process terms, each context is a restaurant whose customers are the words that follow it.
Each table contributes one customer to a parent restaurant shared by all contexts. The parent's base distribution
is uniform over the vocabulary plus one unknown word.

Each Gibbs sweep takes two shuffles. The first sums customer and table counts per context and word across cells
and resamples the parent's seating. In the second, each cell resamples all its bigrams at once given those sums,
as in other distributed Gibbs samplers. Only four totals are collected to the driver. Each sweep is checkpointed
and seeded by sweep and cell, so losing an executor recomputes part of one sweep without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from largada.llm.arrays import pack, runs, unpack
from largada.llm.seating import sample_table_counts
from largada.sources.workspace import Workspace

# Each cell is a multi-megabyte row, so the writer must check the row group size after every row.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
SEATING_SCHEMA = (
    "cell long, tokens long, contexts binary, words binary, pairs binary, customers binary, "
    "tables binary, probabilities binary, word_counts binary"
)


@dataclass(frozen=True)
class SamplerConfig:
    """Model hyperparameters and Gibbs chain length.

    If ``discount`` is unset, the context discount is estimated from the numbers of bigrams seen once and twice.
    Predictions are averaged over ``samples`` consecutive seating arrangements, starting after ``burn_in`` sweeps.
    """

    discount: float | None = None
    concentration: float = 1.0
    parent_discount: float = 0.7
    parent_concentration: float = 1.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0


@dataclass(frozen=True)
class ModelTotals:
    """Global counts: training ``tokens``, ``vocabulary`` size, and the parent's ``customers`` and ``tables``."""

    tokens: int = 0
    vocabulary: int = 0
    customers: int = 0
    tables: int = 0

    def new_table_weight(self, sampler: SamplerConfig) -> float:
        """Return the per-word weight of opening a new table in the parent restaurant."""
        return (
            sampler.parent_concentration + sampler.parent_discount * self.tables
        ) / (self.vocabulary + 1)


def fit(
    counts_df: DataFrame, grid_size: int, sampler: SamplerConfig
) -> tuple[DataFrame, ModelTotals]:
    """Fit the model and return its cells and totals.

    Each cell holds the mean predictive ``probabilities`` of its bigrams and the corpus-wide ``word_counts``.
    """
    spark = counts_df.sparkSession
    workspace = Workspace(spark, "seating")
    cells_df = workspace.keep(counts_df, WIDE_ROW_WRITE_OPTIONS)
    singletons, doubletons = cells_df.agg(
        zeroifnull(F.sum("once")), zeroifnull(F.sum("twice"))
    ).first()
    discount = sampler.discount or (singletons + 1) / (singletons + 2 * doubletons + 2)

    totals = ModelTotals()
    for sweep in range(sampler.burn_in + sampler.samples):
        sums_df = workspace.keep(
            _sum_across_cells(cells_df, grid_size, discount, sampler, totals, sweep),
            WIDE_ROW_WRITE_OPTIONS,
        )
        totals = ModelTotals(
            *sums_df.agg(
                *(zeroifnull(F.sum(col("totals")[i])) for i in range(4))
            ).first()
        )
        previous_workspace = workspace
        workspace = Workspace(spark, "seating")
        cells_df = workspace.keep(
            _resample_seating(cells_df, sums_df, discount, sampler, totals, sweep),
            WIDE_ROW_WRITE_OPTIONS,
        )
        previous_workspace.remove()
    return cells_df, totals


def get_cell_probabilities(cell: dict) -> np.ndarray:
    return np.frombuffer(cell["probabilities"], np.float32)


def _get_table_counts(cell: dict, customers: np.ndarray, discount: float) -> np.ndarray:
    """Return the cell's table counts, initialising them from their expected power law on the first sweep."""
    return (
        unpack(cell["tables"])
        if "tables" in cell
        else np.rint(customers**discount).astype(np.int64)
    )


def _sum_across_cells(
    cells_df: DataFrame,
    grid_size: int,
    discount: float,
    sampler: SamplerConfig,
    previous_totals: ModelTotals,
    sweep: int,
) -> DataFrame:
    """Compute corpus-wide ``customers`` and ``tables`` counts for the contexts and words in each ``cell``.

    The contexts of each grid row and the words of each grid column are aggregated in ``grid_size`` hash-range
    slices. Word slices (``of_words``) also get ``parent_tables``, and their first row holds their partial ``totals``.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell in (row for batch in batches for row in batch.to_pylist()):
            contexts, words, customers = (
                unpack(cell[name]) for name in ("contexts", "words", "customers")
            )
            tables = _get_table_counts(cell, customers, discount)
            stripe_ids = cell["cell"] // grid_size, grid_size + cell["cell"] % grid_size
            for stripe_id, keys, key_indices in zip(
                stripe_ids,
                (contexts, words),
                np.divmod(unpack(cell["pairs"]), len(words)),
            ):
                cell_customers, cell_tables = (
                    np.bincount(key_indices, weights).astype(np.int64)
                    for weights in (customers, tables)
                )
                slice_ids = stripe_id * grid_size + ((keys >> 31) * grid_size >> 32)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "slice": int(slice_ids[run.start]),
                            "cell": cell["cell"],
                            "keys": pack(keys[run], ascending=True),
                            "customers": pack(cell_customers[run]),
                            "tables": pack(cell_tables[run]),
                        }
                        for run in runs(slice_ids)
                    ]
                )

    def aggregate_slice(partial_counts: pa.Table) -> pa.Table:
        slice_id = partial_counts["slice"][0].as_py()
        keys = [unpack(packed) for packed in partial_counts["keys"].to_pylist()]
        key_indices = pd.factorize(np.concatenate(keys), sort=True)[0]
        customers, tables = (
            np.bincount(
                key_indices,
                np.concatenate(
                    [unpack(packed) for packed in partial_counts[name].to_pylist()]
                ),
            ).astype(np.int64)
            for name in ("customers", "tables")
        )
        parent_tables = np.zeros_like(tables)
        totals = None
        if slice_id >= grid_size * grid_size:
            weight = previous_totals.new_table_weight(sampler)
            rng = np.random.default_rng([sampler.seed, sweep, slice_id])
            parent_tables = sample_table_counts(
                tables, sampler.parent_discount, lambda *_: weight, rng
            )
            totals = [
                customers.sum(),
                np.count_nonzero(customers),
                tables.sum(),
                parent_tables.sum(),
            ]
        indices_by_cell = np.split(
            key_indices, np.cumsum([len(cell_keys) for cell_keys in keys])[:-1]
        )
        sums = {
            "customers": customers,
            "tables": tables,
            "parent_tables": parent_tables,
        }
        return pa.table(
            {
                "slice": partial_counts["slice"],
                "cell": partial_counts["cell"],
                **{
                    name: [pack(values[indices]) for indices in indices_by_cell]
                    for name, values in sums.items()
                },
                "totals": pa.array(
                    [totals] + [None] * (len(keys) - 1), pa.list_(pa.int64())
                ),
            }
        )

    schema = "slice long, cell long, keys binary, customers binary, tables binary"
    partial_counts_df = cells_df.drop("probabilities", "word_counts").mapInArrow(
        compute_partial_counts, schema
    )
    schema = "slice long, cell long, customers binary, tables binary, parent_tables binary, totals array<long>"
    return (
        partial_counts_df.groupBy("slice")
        .applyInArrow(aggregate_slice, schema)
        .withColumn("of_words", col("slice") >= grid_size * grid_size)
    )


def _resample_seating(
    cells_df: DataFrame,
    sums_df: DataFrame,
    discount: float,
    sampler: SamplerConfig,
    totals: ModelTotals,
    sweep: int,
) -> DataFrame:
    """Add the current predictions to the average if past burn-in, then sample the next seating arrangement."""

    def resample_cell(cell_table: pa.Table, slices: pa.Table) -> pa.Table:
        (cell,), slices = cell_table.to_pylist(), slices.sort_by("slice").to_pylist()
        customers = unpack(cell["customers"])
        tables = _get_table_counts(cell, customers, discount)

        def get_global_counts(name: str, for_words: bool) -> np.ndarray:
            return np.concatenate(
                [unpack(row[name]) for row in slices if row["of_words"] == for_words]
            )

        word_counts = get_global_counts("customers", True)
        context_tables = get_global_counts("tables", False)
        context_idx, word_idx = np.divmod(unpack(cell["pairs"]), len(word_counts))
        parent_customers = get_global_counts("tables", True)
        parent_tables = get_global_counts("parent_tables", True)
        parent_denominator = sampler.parent_concentration + totals.customers
        backoff = sampler.concentration + discount * context_tables

        def compute_new_table_weight(
            pair_idx: np.ndarray | slice, num_tables: np.ndarray
        ) -> np.ndarray:
            """Return the context's new-table weight times the parent probability, given ``num_tables`` open tables."""
            table_delta = num_tables - tables[pair_idx]
            parent_counts = parent_customers[word_idx[pair_idx]] + table_delta
            discounted_counts = parent_counts - sampler.parent_discount * np.minimum(
                parent_tables[word_idx[pair_idx]], parent_counts
            )
            parent_probs = (discounted_counts + totals.new_table_weight(sampler)) / (
                parent_denominator + table_delta
            )
            return (
                backoff[context_idx[pair_idx]] + discount * table_delta
            ) * parent_probs

        updated_cell = {
            name: cell[name]
            for name in ("cell", "tokens", "contexts", "words", "pairs", "customers")
        }
        updated_cell |= {
            "tables": b"",
            "probabilities": b"",
            "word_counts": pack(word_counts),
        }
        if sweep >= sampler.burn_in:
            probabilities = (
                customers
                - discount * tables
                + compute_new_table_weight(slice(None), tables)
            )
            probabilities /= (
                (sampler.concentration + get_global_counts("customers", False))
                * sampler.samples
            )[context_idx]
            probabilities += (
                get_cell_probabilities(cell) if sweep > sampler.burn_in else 0
            )
            updated_cell["probabilities"] = probabilities.astype(np.float32).tobytes()
        if sweep + 1 < sampler.burn_in + sampler.samples:
            rng = np.random.default_rng([sampler.seed, sweep, cell["cell"]])
            updated_cell["tables"] = pack(
                sample_table_counts(customers, discount, compute_new_table_weight, rng)
            )
        return pa.Table.from_pylist([updated_cell])

    return (
        cells_df.drop("word_counts")
        .groupBy("cell")
        .cogroup(sums_df.groupBy("cell"))
        .applyInArrow(resample_cell, SEATING_SCHEMA)
    )
