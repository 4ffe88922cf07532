"""Order MinHash sketches (Marçais et al., 2019) and banded alignment over per-text shingle sequences."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from largada.llm.arrays import GOLDEN_RATIO_64, mix, hash_words

RANKS_PER_BATCH = 2**21
INITIAL_BAND_WIDTH = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    A text is represented as a sequence of case-insensitive shingles of ``width`` words; a shorter text yields one
    shingle. Similarity is the fraction of matching columns in the optimal alignment of two sequences, where each
    shingle is matched or skipped. It equals the multiset Jaccard similarity when edits preserve order, and is
    lower otherwise.

    A signature consists of the ``picks`` lowest-ranked shingles under one hash function, in text order. It
    collides with probability of about ``similarity ** picks``, so 16 ``signatures`` miss 1 in 5,000 pairs with a
    similarity of exactly 0.8.
    """

    width: int = 5
    threshold: float = 0.8
    picks: int = 4
    signatures: int = 16

    def shingles(self, words: np.ndarray) -> np.ndarray:
        num_shingles = max(len(words) - self.width + 1, 1)
        shingles = np.ones(num_shingles, np.uint64)
        for offset in range(min(self.width, len(words))):
            shingles *= GOLDEN_RATIO_64
            shingles += words[offset : offset + num_shingles]
        return mix(shingles)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        labels = label_occurrences(shingles)
        num_picks = min(self.picks, len(shingles))
        factors = mix(np.arange(1, self.signatures + num_picks + 1)) | np.uint64(1)
        hash_factors = factors[: self.signatures]
        position_factors = factors[self.signatures :]
        batch_size = max(1, RANKS_PER_BATCH // len(labels))
        min_indices = [
            np.argpartition(
                hash_factors[start : start + batch_size, None] * labels, num_picks - 1
            )[:, :num_picks].copy()
            for start in range(0, self.signatures, batch_size)
        ]
        ordered_shingles = shingles[np.sort(np.concatenate(min_indices))]
        return ((ordered_shingles * position_factors).sum(axis=1) + hash_factors).view(
            np.int64
        )

    def matches_needed(
        self, left_length: int | np.ndarray, right_length: int | np.ndarray
    ) -> float | np.ndarray:
        """Return the number of shingle matches required to meet the threshold, minus a rounding tolerance."""
        return (
            self.threshold * (left_length + right_length) / (1 + self.threshold) - 1e-6
        )

    def are_near(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold. This check is exact."""
        min_matches = math.ceil(self.matches_needed(len(left), len(right)))
        left, right = left[_is_in(left, right)], right[_is_in(right, left)]
        if min(len(left), len(right)) < min_matches:
            return False
        for _ in ("from the start", "from the end"):
            prefix_length = _common_prefix_length(left, right)
            left = left[prefix_length:][::-1]
            right = right[prefix_length:][::-1]
            min_matches = min_matches - prefix_length
        if min_matches <= 0:
            return True
        if (
            _is_in(label_occurrences(left), label_occurrences(right)).sum()
            < min_matches
        ):
            return False
        band = INITIAL_BAND_WIDTH
        while (
            count_banded_matches(
                left,
                right,
                min(band, len(left) - min_matches),
                min(band, len(right) - min_matches),
            )
            < min_matches
        ):
            if band >= max(len(left), len(right)) - min_matches:
                return False
            band *= 8
        return True


def encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as an array of 32-bit hashes of its lowercased words."""
    hashes, counts = hash_words(pc.utf8_lower(texts))
    return np.split(hashes.astype(np.uint32), np.cumsum(counts))[:-1]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles unique by combining each with its occurrence index."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrences = np.empty(len(shingles), np.int64)
    occurrences[np.argsort(shingles, kind="stable")] = np.arange(
        len(shingles)
    ) - np.searchsorted(sorted_shingles, sorted_shingles)
    return shingles + mix(occurrences)


def count_banded_matches(
    left: np.ndarray, right: np.ndarray, max_lag: int, max_lead: int
) -> int:
    """Return the longest common subsequence length, with ``right`` offset by ``-max_lag`` to ``max_lead`` positions."""
    lcs_lengths = np.zeros(len(right) + 1, np.int32)
    for position, shingle in enumerate(left):
        low = max(0, position - max_lag)
        high = min(len(right), position + max_lead + 1)
        candidates = np.maximum(
            lcs_lengths[low + 1 : high + 1],
            lcs_lengths[low:high] + (right[low:high] == shingle),
        )
        np.maximum.accumulate(candidates, out=lcs_lengths[low + 1 : high + 1])
    return int(lcs_lengths.max())


def _is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup.take(np.searchsorted(lookup, values), mode="clip") == values


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())
