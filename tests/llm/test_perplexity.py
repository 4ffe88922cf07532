"""Test the sampler against exact posteriors, and check that the model is a valid probability distribution."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from largada.llm import bigram_grid, seating
from largada.llm.perplexity import score_documents
from largada.llm.pitman_yor import SamplerConfig
from largada.llm.seating import sample_table_counts, log_stirling_ratio
from tests.llm.made_up import (
    ASCII_LOWER,
    make_document,
    make_documents_df,
    collect_in_input_order,
    numbered,
    make_edge_case_documents,
    split_words,
)

DISCOUNT = Fraction(3, 4)


def log_stirling_numbers(customers):
    """Return log generalised Stirling numbers for 0 to ``customers`` tables, using an exact integer recurrence."""
    numerator, denominator = DISCOUNT.as_integer_ratio()
    row = [1]
    for seated in range(customers):
        previous = enumerate(zip([0, *row], [*row, 0]))
        row = [
            denominator * fewer + (denominator * seated - numerator * tables) * same
            for tables, (fewer, same) in previous
        ]
    return np.array(
        [
            (
                math.log(number) - customers * math.log(denominator)
                if number
                else -math.inf
            )
            for number in row
        ]
    )


@pytest.mark.parametrize(
    ("customers", "tolerance"), [(2, 1e-9), (128, 1e-9), (129, 0.08), (600, 0.04)]
)
def test_stirling_ratios(customers, tolerance):
    tables = np.arange(1, customers)
    actual = log_stirling_ratio(
        np.full(len(tables), customers), tables, float(DISCOUNT)
    )
    assert actual == pytest.approx(
        np.diff(log_stirling_numbers(customers)[1:]), abs=tolerance
    )


@pytest.mark.parametrize(
    ("customers", "weight"), [(1, 1), (2, 0.3), (9, 2), (300, 60), (1500, 400)]
)
def test_sampled_table_counts_match_posterior(customers, weight):
    tables = np.arange(customers + 1)
    log_weights = log_stirling_numbers(customers) + tables * math.log(weight)
    posterior = np.exp(log_weights - log_weights.max())
    mean = np.average(tables, weights=posterior)
    std_dev = math.sqrt(np.average((tables - mean) ** 2, weights=posterior))
    samples = sample_table_counts(
        np.full(4000, customers),
        float(DISCOUNT),
        lambda *_: weight,
        np.random.default_rng(1),
    )
    assert samples.mean() == pytest.approx(mean, abs=0.15 * std_dev)
    assert samples.std() == pytest.approx(std_dev, rel=0.1)


def test_table_counts_match_exact_moments_for_a_million_customers():
    customers = 10**6
    concentration = 10**6
    discount = float(DISCOUNT)
    # Compute the exact moments of a single-dish Chinese restaurant process, one customer at a time.
    mean, variance = 1, 0
    for seated in range(1, customers):
        new_table_prob = (concentration + discount * mean) / (concentration + seated)
        variance += 2 * discount * variance / (
            concentration + seated
        ) + new_table_prob * (1 - new_table_prob)
        mean += new_table_prob
    rng = np.random.default_rng(2)
    samples = sample_table_counts(
        np.full(60, customers),
        discount,
        lambda _, tables: concentration + discount * tables,
        rng,
    )
    assert len(set(samples)) > 50
    assert samples.mean() == pytest.approx(mean, abs=0.4 * math.sqrt(variance))
    assert samples.std() == pytest.approx(math.sqrt(variance), rel=0.3)


@pytest.mark.parametrize("at_once", [2, 11, 600])
def test_samples_are_independent_of_batch_size(monkeypatch, at_once):
    def draw_samples():
        customers = np.array([2, 0, 9, 1, 700, 3, 40, 1])
        return list(
            sample_table_counts(
                customers,
                0.75,
                lambda dishes, _: customers[dishes] / 2,
                np.random.default_rng(3),
            )
        )

    single_batch_samples = draw_samples()
    monkeypatch.setattr(seating, "CHOICES_AT_ONCE", at_once)
    assert draw_samples() == single_batch_samples


def collect_scored_rows(spark, rows, **options):
    docs_df = make_documents_df(spark, rows, options.pop("partitions", 3)).selectExpr(
        "*", "source = 'held out' AS held_out"
    )
    return collect_in_input_order(
        score_documents(docs_df, "held_out", **options), rows, "score"
    )


def test_counts_are_exact_and_context_improves_held_out_scores(spark):
    rng = random.Random(11)
    successors = {word: rng.sample(range(200), 3) for word in range(200)}

    def generate_markov_text():
        words = [rng.randrange(200)]
        while rng.random() < 0.97:
            words.append(rng.choice(successors[words[-1]]))
        return " ".join(f"{rng.choice('wW')}{word}" for word in words)

    rows = [
        make_document(n, generate_markov_text(), "held out" if n % 10 == 0 else "a")
        for n in range(400)
    ]
    rows += [
        make_document(400, "of the " * 9000),
        make_document(401, "never seen w1", "held out"),
        *make_edge_case_documents(),
    ]
    tokens_by_doc = [
        [*split_words((row["text"] or "").translate(ASCII_LOWER)), None] for row in rows
    ]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokens_by_doc)
        if row["source"] != "held out"
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    results = collect_scored_rows(spark, rows, tokens_per_cell=3000)
    for tokens, result in zip(tokens_by_doc, results):
        assert (result["n_tokens"], result["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert result["train_tokens"] == counts.total()
        assert result["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        assert result["score"] < 0 and result["perplexity"] == pytest.approx(
            10 ** (-result["score"] / len(tokens))
        )
    held_out = results[:400:10]
    assert sum(result["score"] for result in held_out) > 0.5 * sum(
        result["base_score"] for result in held_out
    )
    repartitioned = collect_scored_rows(spark, rows, tokens_per_cell=3000, partitions=5)
    assert [result["score"] for result in repartitioned] == pytest.approx(
        [result["score"] for result in results], rel=1e-12
    )


def test_text_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(bigram_grid, "FOLD_BYTES", 0)
    rng = random.Random(12)
    training_rows = numbered(
        " ".join(rng.choices("ab", [3, 1], k=rng.choice([0, 0, 1, 1, 1, 2])))
        for _ in range(300)
    )
    texts = frontier = [""]
    for _ in range(7):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "unknown")
        ]
        texts = texts + frontier
    rows = training_rows + [
        make_document(1000 + n, text, "held out") for n, text in enumerate(texts)
    ]
    results = collect_scored_rows(
        spark, rows, sampler=SamplerConfig(discount=0.6, burn_in=1, samples=2)
    )
    assert results[0]["train_tokens"] == sum(
        len(split_words(row["text"])) + 1 for row in training_rows
    )
    assert sum(
        10 ** result["score"] for result in results[len(training_rows) :]
    ) == pytest.approx(1, abs=2e-4)
