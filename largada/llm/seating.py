"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process, vectorised over dishes.

Predictions depend on a seating arrangement only through each dish's table count. The total weight of all
arrangements of ``c`` customers at ``t`` tables is the generalised Stirling number ``S(c, t)`` (Teh, 2006). All
customers of a dish can therefore be resampled in one step, by sampling ``t`` conditional on the rest of the seating.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from largada.llm.arrays import parent_indices, positions_in_lists

EXACT_CUSTOMERS = 128
# Limits memory use without truncating the distribution: a dish's candidate table counts may span any number of batches.
CHOICES_AT_ONCE = 2**18


def log_stirling_ratio(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute ``log S(c, t + 1) / S(c, t)`` for ``0 < t < c``.

    Uses the exact recurrence for small ``c`` and a saddle-point approximation otherwise.
    """
    log_stirling = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 2), -np.inf)
    np.fill_diagonal(log_stirling, 0)
    for n in range(1, EXACT_CUSTOMERS):
        k = np.arange(1, n + 1)
        log_existing_table = log_stirling[n, k] + np.log(n - discount * k)
        log_stirling[n + 1, k] = np.logaddexp(
            log_stirling[n, k - 1], log_existing_table
        )

    # One table's generating function is f(z) = (1 - (1 - z)^d) / d, and the saddle point solves t z f'(z) / f(z) = c.
    log_one_minus_z = -np.geomspace(1e-9, 700, 2000)[::-1]
    f_z = -np.expm1(discount * log_one_minus_z) / discount
    tables_per_customer = (
        f_z * np.exp((1 - discount) * log_one_minus_z) / -np.expm1(log_one_minus_z)
    )

    log_ratios = np.empty(len(customers))
    is_small = customers <= EXACT_CUSTOMERS
    c, t = customers[is_small], tables[is_small]
    log_ratios[is_small] = log_stirling[c, t + 1] - log_stirling[c, t]
    c, t = customers[~is_small], tables[~is_small]
    log_ratios[~is_small] = np.log(np.interp(t / c, tables_per_customer, f_z) / t)
    return log_ratios


def sample_table_counts(
    customers: np.ndarray,
    discount: float,
    new_table_weight: Callable[[np.ndarray, np.ndarray], np.ndarray],
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, between one and its customer count.

    ``new_table_weight(dishes, t)`` returns the weight of adding a table to dishes that already have ``t``.
    """
    tables = np.minimum(customers, 1)
    active_dishes = np.flatnonzero(customers > 1)
    ends = np.cumsum(customers[active_dishes])
    starts = ends - customers[active_dishes]
    max_scores = np.full(len(customers), -np.inf)
    log_weight_offset = 0.0
    for batch_start in range(0, customers[active_dishes].sum(), CHOICES_AT_ONCE):
        batch_end = batch_start + CHOICES_AT_ONCE
        batch = slice(
            np.searchsorted(ends, batch_start, "right"),
            np.searchsorted(starts, batch_end),
        )
        batch_dishes = active_dishes[batch]
        num_processed = np.maximum(batch_start - starts[batch], 0)
        num_candidates = (
            np.minimum(ends[batch], batch_end) - starts[batch] - num_processed
        )
        parent_idx = parent_indices(num_candidates)
        offsets = np.cumsum(num_candidates) - num_candidates
        dish_idx = batch_dishes[parent_idx]
        candidates = 1 + num_processed[parent_idx] + positions_in_lists(num_candidates)
        prev_counts = np.maximum(candidates - 1, 1)
        log_odds = log_stirling_ratio(
            customers[dish_idx], prev_counts, discount
        ) + np.log(new_table_weight(dish_idx, prev_counts))
        # The cumulative sum at a dish's first candidate offsets all its candidates equally, so it adds no bias.
        log_weights = log_weight_offset + np.cumsum(log_odds)
        log_weight_offset = log_weights[-1]
        # Gumbel-max trick: the argmax of log weights plus Gumbel noise samples in proportion to the weights.
        scores = log_weights + rng.gumbel(size=len(candidates))
        max_scores[batch_dishes] = np.maximum(
            max_scores[batch_dishes], np.maximum.reduceat(scores, offsets)
        )
        is_selected = scores == max_scores[dish_idx]
        tables[dish_idx[is_selected]] = candidates[is_selected]
    return tables
