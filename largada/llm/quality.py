"""Quality rules that remove per-host boilerplate lines and flag documents with too little remaining content.

Menus, footers and notices are detected by their high document frequency within a host. Only line hashes are
shuffled, and counts are grouped by host and line, so a large host is distributed across all tasks.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count_distinct,
    greatest,
    inline,
    lit,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from largada.llm import arrays
from largada.llm.corpus import DOC_KEY, Corpus, join_annotations
from largada.llm.expressions import or_empty_array, remove_lines
from largada.operators.groups import prevent_filter_pushdown, build_lookup_table
from largada.sources.workspace import Workspace

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Byte translation table for line normalisation: all digits map to "0", and bytes that map to 0 are dropped.
NORMALIZED_BYTE_LOOKUP = np.array(
    [
        (
            ord("0")
            if chr(code) in string.digits
            else code if code > 127 or chr(code).isalpha() else 0
        )
        for code in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering and boilerplate detection.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them are in repeated trigrams. A line is boilerplate if it appears in more than ``max_line_documents`` of its
    host's documents, or in more than ``max_line_share`` of them and at least ``min_line_documents``. A document
    is ``depleted`` if boilerplate removal leaves fewer than ``min_words_left`` words or less than
    ``min_share_left`` of its original words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.3
    min_line_documents: int = 4
    min_words_left: int = 25
    min_share_left: float = 0.3


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return all documents with boilerplate removed from ``text``, plus quality signals and a ``kept`` flag.

    Signals are computed on the original text, split on ASCII whitespace: ``n_words``; ``word_chars`` (code points
    in words); ``n_symbols`` (characters in ``#*$%&|<>``); ``n_dup_lines`` (non-blank duplicates of an earlier line);
    and ``n_repeat_words`` (words in repeated trigrams). ``n_lines_removed`` and ``n_words_removed`` count the removed
    boilerplate. A document is kept unless it is ``base_failed`` or ``depleted``. Boilerplate matching ignores case,
    ASCII punctuation and whitespace, and treats all digits as equal. Lines that normalise to empty are never removed.

    Null or empty text has all-zero signals and fails, and long texts are never truncated. Null is treated as a
    regular host. Duplicate rows count as one document and get the same result, and ids may be null or non-unique.
    Other columns pass through, and empty input returns an empty DataFrame.
    """
    corpus = Corpus(docs)
    keyed_df = corpus.keyed.withColumn(
        "host", xxhash64(corpus.column(host).cast("string"))
    )
    signals_udf = arrays.make_text_udf(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    signals_df = prevent_filter_pushdown(
        keyed_df.withColumn("signals", signals_udf("text")), "signals"
    ).select("*", "signals.*")

    n_words = col("n_words")
    n_removed = zeroifnull("removed_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        n_words - n_removed
        < greatest(lit(rules.min_words_left), rules.min_share_left * n_words)
    )
    return corpus.result(
        join_annotations(signals_df, _find_boilerplate(keyed_df, rules)),
        *SIGNALS,
        n_lines_removed=size(or_empty_array("removed_lines")).cast("long"),
        n_words_removed=n_removed,
        base_failed=base_failed,
        depleted=depleted,
        kept=~base_failed & ~depleted,
        text=remove_lines(col("text"), col("removed_lines")),
    )


def _find_boilerplate(keyed_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``removed_lines`` (line numbers) and ``removed_words`` (word count) for documents with boilerplate."""
    hash_lines_udf = arrays.make_text_udf(
        _hash_lines, "array<struct<line_no: int, line: long, words: int>>"
    )
    lines_df = Workspace(keyed_df.sparkSession, "quality").keep(
        keyed_df.select(*DOC_KEY, "host", inline(hash_lines_udf("text")))
    )
    host_counts_df = build_lookup_table(
        keyed_df, ["host"], count_distinct(*DOC_KEY).alias("host_documents")
    )
    line_counts_df = build_lookup_table(
        lines_df, ["host", "line"], count_distinct(*DOC_KEY).alias("documents")
    )

    doc_count = col("documents")
    exceeds_max_docs = doc_count > rules.max_line_documents
    boilerplate_df = (
        line_counts_df.where(exceeds_max_docs | (doc_count >= rules.min_line_documents))
        .join(host_counts_df, "host")
        .where(
            exceeds_max_docs
            | (doc_count > rules.max_line_share * col("host_documents"))
        )
    )
    removed_lines = collect_set(struct("line_no", "words"))
    return (
        lines_df.join(boilerplate_df, ["host", "line"], "left_semi")
        .groupBy(*DOC_KEY)
        .agg(
            removed_lines["line_no"].alias("removed_lines"),
            aggregate(
                removed_lines["words"],
                lit(0).cast("long"),
                lambda acc, n_words: acc + n_words,
            ).alias("removed_words"),
        )
    )


def _hash_lines(texts: pa.Array) -> pa.Array:
    lines, counts = arrays.split_lines(pc.utf8_lower(texts))
    data, offsets = arrays.get_bytes_and_offsets(lines)
    word_counts = arrays.find_word_spans(data, offsets)[2]
    normalized = NORMALIZED_BYTE_LOOKUP.take(data)
    bounds = offsets - np.searchsorted(np.flatnonzero(normalized == 0), offsets)
    non_empty = np.diff(bounds) > 0
    hashes = arrays.hash_spans(
        normalized[normalized != 0], bounds[:-1][non_empty], bounds[1:][non_empty]
    )
    fields = [
        arrays.positions_in_lists(counts)[non_empty].astype(np.int32),
        hashes.view(np.int64),
        word_counts[non_empty].astype(np.int32),
    ]
    line_structs = pa.StructArray.from_arrays(fields, ["line_no", "line", "words"])
    return arrays.to_list_array(
        line_structs,
        np.bincount(arrays.parent_indices(counts)[non_empty], minlength=len(texts)),
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.get_bytes_and_offsets(texts)
    word_hashes, n_words = arrays.hash_words(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), offsets))

    word_chars = pc.utf8_length(texts).to_numpy() - count_per_text(
        arrays.is_space(data)
    )
    n_symbols = count_per_text(IS_SYMBOL.take(data))
    signals = [
        n_words,
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts),
        _count_repeated_words(word_hashes, n_words),
    ]
    return pa.StructArray.from_arrays(signals, SIGNALS)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, counts = arrays.split_lines(texts)
    doc_indices = arrays.parent_indices(counts)
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate = pd.Index(
        doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return np.bincount(doc_indices[has_word & is_duplicate], minlength=len(texts))


def _count_repeated_words(word_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    doc_indices = arrays.parent_indices(counts)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_hashes = arrays.mix(doc_indices[starts])
    for offset in range(3):
        trigram_hashes = (
            trigram_hashes * arrays.GOLDEN_RATIO_64 + word_hashes[starts + offset]
        )
    repeat_starts = starts[pd.Index(trigram_hashes).duplicated(keep=False)]
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(counts))
