"""Tests for benchmark decontamination against a brute-force reference."""

import random
import re

import pytest

from largada.llm import queries, queries_sql
from largada.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_matches_sql
from tests.llm.made_up import (
    ASCII_LOWER,
    make_documents_df,
    collect_in_input_order,
    numbered,
    make_edge_case_documents,
    generate_text,
)


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, 1, 2) for item in items],
        "item_id long, text string, words int, hash int",
    )


def reference_tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
    )


@pytest.mark.parametrize("hashes_per_broadcast", [10**6, 25])
def test_detects_every_benchmark_ngram_occurrence(spark, hashes_per_broadcast):
    rng = random.Random(3)
    items = [
        (n, generate_text(rng, num_words))
        for n, num_words in enumerate([2, 9, 10, 11, 25, 30])
    ]
    items += [
        items[4],
        (10, items[4][1]),
        (11, "ÇA"),
        (12, "🏃"),
        (None, generate_text(rng, 12)),
        (13, None),
        (14, "?!"),
    ]

    def sample_benchmark_excerpt():
        words = (rng.choice(items)[1] or "").split()[rng.randrange(2) :][
            : rng.choice([9, 10, 30])
        ]
        return rng.choice([" ", ",\n", "_"]).join(
            rng.choice([word, word.replace("t", "T")]) for word in words
        )

    rows = numbered(
        f"{sample_benchmark_excerpt()} {generate_text(rng, rng.randrange(9))} {sample_benchmark_excerpt()}"
        for _ in range(80)
    )
    rows += [rows[0], rows[1] | {"doc_id": 2}, *make_edge_case_documents()]
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)

    flagged_df = find_contamination(
        make_documents_df(spark, rows),
        benchmark(spark, items),
        hashes_per_broadcast=hashes_per_broadcast,
    )
    for row, actual in zip(
        rows,
        collect_in_input_order(
            cut_contaminated_spans(flagged_df), rows, "n_words", "text"
        ),
    ):
        words, hit_positions, item_ids = reference_tokenize(row["text"]), set(), set()
        for ngram_size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - ngram_size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    words[start : start + ngram_size]
                ):
                    hit_positions |= set(range(start, start + ngram_size))
                    item_ids |= matched_ids - {None}
        assert (actual["n_words"], actual["hit_words"], actual["item_ids"]) == (
            len(words),
            sorted(hit_positions),
            sorted(item_ids),
        )
        assert actual["contaminated"] == bool(hit_positions)
        assert reference_tokenize(actual["text"]) == tuple(
            word for position, word in enumerate(words) if position not in hit_positions
        )
        assert hit_positions or actual["text"] == row["text"]


def test_removes_contaminated_spans_or_documents(spark):
    docs = make_documents_df(
        spark, numbered(["- Before: To be, or NOT! After.", "To be sure, or not."])
    )
    flagged_df = find_contamination(docs, benchmark(spark, [(1, "to be or not")]))
    assert (
        cut_contaminated_spans(flagged_df).filter("doc_id = 0").first().text
        == "- Before: After."
    )
    assert [row.doc_id for row in drop_contaminated(flagged_df).collect()] == [1]
    assert (
        drop_contaminated(find_contamination(docs, benchmark(spark, []))).count() == 2
    )


def test_decontamination_matches_reference_sql(spark, data_root):
    dataset_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        queries.decontamination(spark, dataset_dir),
        dataset_dir,
        queries_sql.DECONTAMINATION_SQL,
    )
