"""Tests for line deduplication and quality rules against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict

import pytest

from largada.llm import queries, queries_sql
from largada.llm.line_dedup import remove_repeated_lines
from largada.llm.quality import SIGNALS, QualityRules, apply_quality_rules
from tests.comparing import assert_matches_sql
from tests.llm.made_up import (
    ASCII_LOWER,
    WHITESPACE,
    make_document,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def make_documents_with_shared_lines():
    rng = random.Random(1)
    shared_lines = [
        "x" * 39,
        "é" * 40,
        "É" * 40,
        "-----",
        "Page 1 of 9",
        "page 2 of 7!",
        *(generate_text(rng, 9) for _ in range(30)),
    ]

    def generate_line():
        base_line = rng.choices(
            shared_lines, [1 / rank for rank in range(1, len(shared_lines) + 1)]
        )[0]
        variants = [
            base_line,
            f" {base_line}\t\r",
            base_line.upper(),
            f"\xa0{base_line}",
        ]
        return rng.choice(
            [generate_text(rng, 14), generate_text(rng, 14), "", *variants]
        )

    texts = (
        "\n".join(generate_line() for _ in range(rng.randint(1, 12)))
        for _ in range(150)
    )
    rows = [
        make_document(doc_id, text, rng.choice(["a", "a", "a", "b", None]))
        for doc_id, text in enumerate(texts)
    ]
    footer = generate_text(random.Random(7), 60)
    small_host_docs = [
        make_document(200 + n, f"{generate_text(rng, 20 + 20 * n)}\n{footer}", "small")
        for n in range(4)
    ]
    return [
        *rows,
        rows[3],
        rows[4] | {"doc_id": None},
        *small_host_docs,
        make_document(300, "a b c " * 40),
        *make_edge_case_documents(),
    ]


def split_lines(row):
    return (row["text"] or "").split("\n")


@pytest.mark.parametrize(
    ("keeper", "choose", "filter_bytes"), [("highest", max, 2**20), ("lowest", min, 8)]
)
def test_keeps_duplicate_lines_in_only_one_document(
    spark, keeper, choose, filter_bytes
):
    rows = make_documents_with_shared_lines()
    docs_by_line = defaultdict(set)

    def normalize_line(line):
        return line.strip(WHITESPACE).translate(ASCII_LOWER)

    def get_rank(row):
        return -(2**63) if row["doc_id"] is None else row["doc_id"]

    def should_keep_line(line, row):
        matching_docs = docs_by_line[normalize_line(line)]
        return (
            len(normalize_line(line)) < 40
            or len(matching_docs) < 5
            or get_rank(row) == choose(rank for rank, _ in matching_docs)
        )

    for row in rows:
        for line in split_lines(row):
            docs_by_line[normalize_line(line)].add((get_rank(row), row["text"]))
    result_df = remove_repeated_lines(
        make_documents_df(spark, rows), keeper=keeper, max_filter_bytes=filter_bytes
    )
    actual_rows = collect_in_input_order(result_df, rows, "text", "N_Lines")
    for row, actual in zip(rows, actual_rows):
        expected_lines = [
            line for line in split_lines(row) if should_keep_line(line, row)
        ]
        assert actual["text"] == (row["text"] and "\n".join(expected_lines))
        assert (actual["n_lines"], actual["n_dropped"]) == (
            len(split_lines(row)),
            len(split_lines(row)) - len(expected_lines),
        )
    assert sum(actual["n_dropped"] for actual in actual_rows) > 50


def test_line_dedup_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.line_dedup(spark, sample_dir), sample_dir, queries_sql.LINE_DEDUP_SQL
    )


def compute_expected_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_removes_boilerplate_and_rejects_documents_with_too_few_remaining_words(spark):
    rows = make_documents_with_shared_lines()
    rules = QualityRules()
    docs_by_host = defaultdict(set)
    docs_by_host_line = defaultdict(set)

    def normalize_line(line):
        return re.sub(
            "[0-9]", "0", re.sub(r"[^a-z0-9\x80-\U0010ffff]", "", line.lower())
        )

    def is_boilerplate(line, host):
        doc_count = (
            len(docs_by_host_line[host, normalize_line(line)])
            if normalize_line(line)
            else 0
        )
        is_common = (
            doc_count >= rules.min_line_documents
            and doc_count > rules.max_line_share * len(docs_by_host[host])
        )
        return doc_count > rules.max_line_documents or is_common

    for row in rows:
        docs_by_host[row["source"]].add((row["doc_id"], row["text"]))
        for line in split_lines(row):
            docs_by_host_line[row["source"], normalize_line(line)].add(
                (row["doc_id"], row["text"])
            )
    actual_rows = collect_in_input_order(
        apply_quality_rules(make_documents_df(spark, rows)),
        rows,
        "text",
        "n_words",
        "kept",
    )
    for row, actual in zip(rows, actual_rows):
        signals = compute_expected_signals(row["text"])
        cleaned_text = "\n".join(
            line for line in split_lines(row) if not is_boilerplate(line, row["source"])
        )
        num_words = signals[0]
        num_remaining = len(split_words(cleaned_text))
        assert tuple(actual[name] for name in SIGNALS) == signals
        assert (actual["text"], actual["n_words_removed"]) == (
            row["text"] and cleaned_text,
            num_words - num_remaining,
        )
        assert actual["base_failed"] == (
            num_words < 50 or 100 * signals[4] > 50 * num_words
        )
        assert actual["depleted"] == (
            num_remaining < num_words
            and num_remaining
            < max(rules.min_words_left, rules.min_share_left * num_words)
        )
        assert actual["kept"] == (not actual["base_failed"] and not actual["depleted"])
    assert [
        actual["kept"] for actual in actual_rows if actual["source"] == "small"
    ] == [False, True, True, True]
