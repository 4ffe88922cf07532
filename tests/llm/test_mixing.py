"""Source mixing tests: targets against an exact-arithmetic reference, and dependent rounding invariants."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from largada.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.made_up import (
    make_document,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    split_words,
)


def compute_expected_targets(sizes, weight_pattern, volume, max_epochs):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(weight_pattern),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        size_per_weight = (
            Fraction(volume) * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(uncapped_weights.values())
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if size_per_weight * uncapped_weights[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: size_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_sampled_sizes_are_within_one_document_of_targets(spark):
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["🏃"] * 4 + ["a", "b", "B", "\uffff", None]
    rows = [
        make_document(n, "w " * int(rng.lognormvariate(6, 1)), rng.choice(sources))
        for n in range(900)
    ]
    rows += make_edge_case_documents()
    config = MixConfig((5, 2, 1), volume=1.5, node_size=8)
    actual_rows = collect_in_input_order(
        plan_mix(make_documents_df(spark, rows), config), rows, "size", "copies"
    )

    source_sizes, sampled_sizes = Counter(), Counter()
    for row, actual in zip(rows, actual_rows):
        assert actual["size"] == len(split_words(row["text"]))
        source_sizes[row["source"]] += actual["size"]
        sampled_sizes[row["source"]] += actual["size"] * actual["copies"]
    targets = compute_expected_targets(
        source_sizes, config.weights, config.volume, config.max_epochs
    )
    for actual in actual_rows:
        source = actual["source"]
        assert (actual["source_size"], actual["target"]) == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert (
            abs(actual["copies"] - targets[source] / source_sizes[source]) < 1
            if actual["size"]
            else actual["copies"] == 0
        )
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            actual["size"] for actual in actual_rows if actual["source"] == source
        )
    assert (
        len(
            {
                target / source_sizes[source]
                for source, target in targets.items()
                if target
            }
        )
        > 2
    )

    repartitioned_rows = collect_in_input_order(
        plan_mix(make_documents_df(spark, rows, partitions=7), config),
        rows,
        "size",
        "copies",
    )
    assert [actual["copies"] for actual in repartitioned_rows] == [
        actual["copies"] for actual in actual_rows
    ]


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = [
        make_document(n, "w " * (1, 30)[n % 2], "kept" if n < 8000 else "unlisted")
        for n in range(10_000)
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, rows),
        MixConfig({"kept": 3, None: 1}, volume=1.04, node_size=64),
    )
    copy_counts = mixed_df.groupBy("source", "size", "copy_no").count().collect()
    assert {row[:3]: row["count"] for row in copy_counts} == {
        ("kept", 1, 0): 4000,
        ("kept", 30, 0): 4000,
        ("kept", 1, 1): pytest.approx(1200, abs=250),
        ("kept", 30, 1): pytest.approx(1200, abs=10),
    }


@pytest.mark.parametrize(
    "options",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": (1,), "node_size": 1}],
)
def test_rejects_invalid_mix_config(options):
    with pytest.raises(ValueError, match="a recipe needs"):
        MixConfig(**options)
