"""Test banded alignment against the full LCS algorithm, and clustering against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from largada.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from largada.llm.order_minhash import SimilarityConfig, encode_words
from tests.llm.made_up import (
    make_documents_df,
    collect_in_input_order,
    numbered,
    make_edge_case_documents,
    generate_text,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=25)


def longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        diagonal = 0
        for j, right_item in enumerate(right, 1):
            diagonal, row[j] = row[j], max(
                row[j], row[j - 1], diagonal + (left_item == right_item)
            )
    return row[-1]


def compute_shingles(text, config=SimilarityConfig()):
    return config.shingles(encode_words(pa.array([text], pa.string()))[0])


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"new{rng.random()}"]
    return " ".join(words)


@settings(deadline=None, max_examples=400)
@given(SEQUENCES, SEQUENCES, st.sampled_from([25, 50, 80]))
def test_banded_alignment_matches_full_alignment(left, right, percent):
    matches = longest_common_subsequence(left, right)
    expected = 100 * matches >= percent * (len(left) + len(right) - matches)
    assert (
        SimilarityConfig(threshold=percent / 100).are_near(
            np.array(left, np.uint64), np.array(right, np.uint64)
        )
        == expected
    )


def test_alignment_band_widens_for_moved_passage():
    shingles = np.arange(3000, dtype=np.uint64)
    assert SimilarityConfig().are_near(shingles, np.roll(shingles, 333))
    assert not SimilarityConfig().are_near(shingles, np.roll(shingles, 334))


def test_signatures_are_sensitive_to_order_and_repetition():
    config = SimilarityConfig(signatures=400)
    shingles = compute_shingles(generate_text(random.Random(5), 500))

    def signature_match_rate(other):
        return (config.sketch(shingles) == config.sketch(other)).mean()

    assert signature_match_rate(shingles[:400]) == pytest.approx(
        (400 / len(shingles)) ** 4, abs=0.1
    )
    assert signature_match_rate(shingles[::-1]) == 0
    assert signature_match_rate(np.tile(shingles, 3)) < 0.1


def corpus():
    """Build documents with near-duplicate groups, a chain of edits, a shared passage and swapped halves."""
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(30)]
    for size in (2, 3, 5, 70):
        original = generate_text(rng, 150)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(size)
        ]
    texts += [generate_text(rng, 120)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = generate_text(rng, 100)
    halves = [generate_text(rng, 80), generate_text(rng, 80)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(60)]
    texts += [
        apply_random_edits(rng, texts[-1], 1),
        texts[0].upper(),
        " ".join(halves),
        " ".join(halves[::-1]),
    ]
    texts += ["a " * 90, "a " * 99]
    rng.shuffle(texts)
    return numbered(texts) + make_edge_case_documents()


@pytest.mark.parametrize("shingles_per_block", [2**19, 1500])
def test_clusters_match_connected_components_of_near_duplicate_pairs(
    spark, shingles_per_block
):
    rows = corpus()
    config = SimilarityConfig(signatures=32)
    shingles = [compute_shingles(row["text"]) for row in rows]
    clusters = {index: {index} for index in range(len(rows))}
    for left, right in combinations(clusters, 2):
        if right not in clusters[left] and config.are_near(
            shingles[left], shingles[right]
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))

    results = collect_in_input_order(
        find_near_duplicates(
            make_documents_df(spark, rows), config, shingles_per_block
        ),
        rows,
        "class_id",
    )
    for index, result in enumerate(results):
        ids = [rows[member]["doc_id"] for member in clusters[index]]
        assert (result["class_id"], result["class_size"]) == (
            min(set(ids) - {None}, default=None),
            len(ids),
        )
        representatives = {
            (results[m]["doc_id"], results[m]["text"])
            for m in clusters[index]
            if results[m]["is_representative"]
        }
        assert [doc_id for doc_id, _ in representatives] == [result["class_id"]]
    assert 25 < max(map(len, clusters.values())) < 70


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = make_edge_case_documents()
    long_text = next(row["text"] for row in rows if row["doc_id"] == 9004)
    docs_df = make_documents_df(
        spark, rows + numbered([apply_random_edits(random.Random(7), long_text, 300)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [None, None, -(2**62), 0, 9000, 9001, 9001, 9005, 9006]
    assert [
        row.doc_id
        for row in deduplicated_df.select("doc_id").orderBy("doc_id").collect()
    ] == expected
