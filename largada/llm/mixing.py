"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source sampled at rate 1.3 emits each document once, plus an extra copy with probability 0.3. Independent
Bernoulli draws would miss the target by an error that grows with the square root of the source size. The pivotal
method (Deville and Tillé, 1998) pools the expected word counts of two undecided documents and assigns as much as
possible to one of them, chosen so that both inclusion probabilities are preserved. Each step decides at least one
document and leaves the total unchanged. Sampling runs as a tree reduction: small leaves are processed first and
each passes its one undecided document to its parent, so no task has to hold an entire source.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from largada.llm.corpus import DOC_KEY, Corpus, join_annotations, with_positions
from largada.llm.expressions import count_words
from largada.llm.salting import HotKeySalter
from largada.operators.groups import union_by_name
from largada.sources.workspace import Workspace

SAMPLING_UNIT_KEY = [*DOC_KEY, "source"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping by source name, where unlisted sources get 0, or a sequence cycled over the
    sources in code point order, nulls last. The mix contains ``volume`` times the corpus word count. Each source
    is capped at ``max_epochs`` times its own word count; any shortfall is redistributed to the other sources by
    weight. ``node_size`` is the number of documents per node of the reduction tree.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    node_size: int = 4096

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.node_size < 2:
            raise ValueError(
                "a recipe needs weights of 0 or more, and nodes of at least two documents"
            )


def plan_mix(docs: DataFrame, recipe: MixConfig, source: str = "source") -> DataFrame:
    """Return all documents with ``size`` in words, their source's ``source_size`` and ``target``, and ``copies``.

    Each source's sampled word count differs from its target by less than one document. Random draws are
    hash-based, so results are deterministic across reruns and retries, regardless of input partitioning.

    A null or empty text has size 0 and gets no copies. Texts are never truncated. Null is treated as a separate
    source. Duplicate rows are all counted and get the same number of copies; ids may be null or non-unique.
    Other columns pass through, and empty input returns an empty DataFrame.
    """
    corpus = Corpus(docs)
    workspace = Workspace(corpus.spark, "mix")
    rows = corpus.keyed.withColumn("source", _source_key(corpus.column(source)))
    word_counts = rows.select(*SAMPLING_UNIT_KEY, count_words("text").alias("size"))
    units = workspace.keep(
        word_counts.groupBy(*SAMPLING_UNIT_KEY, "size").agg(
            F.sum("size").alias("words")
        )
    )
    sources = _with_targets(
        workspace.keep(_assign_source_weights(units, recipe, workspace)), recipe
    )

    rate = zeroifnull(try_divide("target", "source_size"))
    doc_hash = xxhash64(*DOC_KEY)
    num_leaves = ceil(col("units") / recipe.node_size)
    candidates = (
        HotKeySalter(sources, ["source"], "units")
        .join(units, sources, doc_hash)
        .select(
            *SAMPLING_UNIT_KEY,
            "size",
            "source_size",
            "target",
            "words",
            floor(rate).alias("sure"),
            ((rate - floor(rate)) * col("words")).alias("stake"),
            pmod(doc_hash, num_leaves).alias("node"),
        )
    )
    max_leaves = sources.agg(zeroifnull(F.max(num_leaves))).first()[0]
    rounded = _sample_by_tree_reduction(candidates, max_leaves, recipe, workspace)

    # This draw only affects the one document per source that is still undecided after the root node.
    has_extra_copy = _draw_uniform(recipe.seed, -1) * col("words") < col("stake")
    copies = (
        when(col("size") > 0, col("sure") + has_extra_copy.cast("long"))
        .otherwise(0)
        .cast("int")
    )
    plan = rounded.select(
        *SAMPLING_UNIT_KEY, "size", "source_size", "target", copies.alias("copies")
    )
    return corpus.result(
        join_annotations(rows, plan, SAMPLING_UNIT_KEY),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame, recipe: MixConfig, source: str = "source"
) -> DataFrame:
    """Repeat each row of ``plan_mix`` ``copies`` times, adding a zero-based ``copy_no``."""
    plan = plan_mix(docs, recipe, source).filter("copies > 0")
    return plan.withColumn("copy_no", explode(sequence(lit(0), col("copies") - 1)))


def _source_key(name: Column) -> Column:
    """Return a non-null key that sorts by source name, nulls last."""
    return coalesce(concat(lit("0"), name.cast("string")), lit("1"))


def _assign_source_weights(
    units: DataFrame, recipe: MixConfig, workspace: Workspace
) -> DataFrame:
    sources = units.groupBy("source").agg(
        F.sum("words").alias("source_size"), count("*").alias("units")
    )
    if isinstance(recipe.weights, Mapping):
        pairs = (
            (_source_key(lit(name)), lit(float(weight)))
            for name, weight in recipe.weights.items()
        )
        weight_map = create_map(*itertools.chain.from_iterable(pairs))
        return sources.withColumn(
            "weight", zeroifnull(try_element_at(weight_map, "source"))
        )
    partitioned = workspace.keep(
        sources.repartitionByRange("source").withColumn("range", spark_partition_id())
    )
    weight_cycle = lit([float(weight) for weight in recipe.weights])
    ranked = with_positions(partitioned, partitioned, [], "range", ["source"])
    return ranked.withColumn(
        "weight", weight_cycle[col("position") % len(recipe.weights)]
    )


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Assign each source a ``target`` word count by water-filling.

    Increase the words per unit of weight until the uncapped sources absorb the remaining volume.
    """
    total_target = (
        recipe.volume * sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
    )
    limit = (recipe.max_epochs * col("source_size")).cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = limit <= level * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, limit)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (total_target - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source",
                "source_size",
                "units",
                least(limit, level * weight).alias("target"),
            )
        level = next_level


def _draw_uniform(seed: int, height: int) -> Column:
    """Return a uniform value in [0, 1) that is deterministic for a given seed, document and tree height."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), lit(height), *SAMPLING_UNIT_KEY), 11)
        / 2.0**53
    )


def _sample_by_tree_reduction(
    candidates: DataFrame, max_leaves: int, recipe: MixConfig, workspace: Workspace
) -> DataFrame:
    """Round each ``stake`` (expected extra words) to 0 or ``words``, leaving at most one undecided per source."""
    is_undecided = (col("stake") > 0) & (col("stake") < col("words"))
    decided = []
    for height in itertools.count():
        with_draws = candidates.withColumn("draw", _draw_uniform(recipe.seed, height))
        sampled = workspace.keep(
            with_draws.groupBy("source", "node").applyInArrow(
                _run_pivotal_sampling, with_draws.schema
            )
        )
        if recipe.node_size**height >= max_leaves:
            return union_by_name([*decided, sampled])
        decided.append(sampled.filter(~is_undecided))
        candidates = sampled.filter(is_undecided).withColumn(
            "node", expr(f"node div {recipe.node_size}")
        )


def _run_pivotal_sampling(node: pa.Table) -> pa.Table:
    """Run pivotal sampling on one node, longest documents first so the one left undecided tends to be short."""
    node = node.sort_by(
        [("words", "descending"), ("doc", "ascending"), ("variant", "ascending")]
    )
    word_counts, allocations, draws = (
        node[name].to_pylist() for name in ("words", "stake", "draw")
    )
    pivot = 0
    for current in range(1, len(allocations)):
        total = allocations[pivot] + allocations[current]
        upper = min(total, word_counts[pivot])
        lower = max(0.0, total - word_counts[current])
        if lower < allocations[pivot] < upper:
            is_pivot_selected = (
                draws[current] * (upper - lower) < allocations[pivot] - lower
            )
            selected, other = (
                (pivot, current) if is_pivot_selected else (current, pivot)
            )
            allocations[selected] = float(min(total, word_counts[selected]))
            allocations[other] = total - allocations[selected]
        if 0 < allocations[current] < word_counts[current]:
            pivot = current
    return node.set_column(
        node.schema.get_field_index("stake"),
        "stake",
        pa.array(allocations, pa.float64()),
    )
