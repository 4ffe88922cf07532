"""Deduplicate lines across documents, keeping each repeated line in only one document.

Most lines are unique. A Bloom filter of line hashes seen at least twice selects the few candidate duplicates,
and only those are shuffled, as SHA-256 digests, for an exact count.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    size,
    split,
    zeroifnull,
)

from largada.llm import arrays
from largada.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter, might_contain
from largada.llm.corpus import DOC_KEY, Corpus, join_annotations
from largada.llm.expressions import or_empty, or_empty_array, remove_lines
from largada.operators.groups import build_lookup_table
from largada.sources.workspace import Workspace


def remove_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keeper: str = "lowest",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_length`` code points and occurs in at least ``min_documents`` documents, its lines are kept only in the
    document with the "lowest" or "highest" ``doc_id``, as set by ``keeper``. The Bloom filter size does not
    affect the result.

    A null or empty text counts as one empty line and is left unchanged. Texts of any length are processed in
    full. Null ids sort lowest. Duplicate rows count as one document and get the same result. Different texts
    that share the selected id all keep the line. Other columns pass through, and empty input returns an empty
    DataFrame.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least two documents")
    keeper_agg = {"lowest": F.min, "highest": F.max}[keeper]
    corpus = Corpus(docs)
    rows = corpus.keyed.withColumn(
        "n_lines", size(split(or_empty("text"), "\n")).cast("long")
    )

    candidates = Workspace(corpus.spark, "lines").keep(
        _find_candidate_lines(rows, min_length, max_filter_bytes)
    )
    doc_digests = candidates.select("digest", *DOC_KEY).distinct()
    digest_stats = build_lookup_table(
        doc_digests,
        ["digest"],
        count("*").alias("documents"),
        keeper_agg("doc").alias("keeper"),
    )
    lines_to_drop = (
        candidates.join(
            digest_stats.filter(col("documents") >= min_documents), "digest"
        )
        .filter("doc != keeper")
        .groupBy(*DOC_KEY)
        .agg(collect_set("line_no").alias("dropped"))
    )
    return corpus.result(
        join_annotations(rows, lines_to_drop),
        "n_lines",
        n_dropped=size(or_empty_array("dropped")).cast("long"),
        text=remove_lines(col("text"), col("dropped")),
    )


def _find_candidate_lines(
    rows: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    """Return the document key, ``line_no`` and ``digest`` of every line whose key may occur more than once."""

    def hash_line_keys(batch: pa.RecordBatch) -> np.ndarray:
        key_chunks = (
            _extract_line_keys(chunk["text"], min_length)[0]
            for chunk in arrays.chunk_batches([batch])
        )
        return np.concatenate([arrays.hash_texts(keys) for keys in key_chunks])

    total_lines = rows.agg(zeroifnull(F.sum("n_lines"))).first()[0]
    duplicate_filter = build_bloom_filter(
        rows.select("text"), hash_line_keys, total_lines, "twice", max_filter_bytes
    )

    def extract_candidates(texts: pa.Array) -> pa.Array:
        keys, text_indices, line_numbers = _extract_line_keys(texts, min_length)
        is_candidate = might_contain(duplicate_filter.value, arrays.hash_texts(keys))
        digests = [
            hashlib.sha256(key).digest()
            for key in keys.filter(is_candidate).cast(pa.binary()).to_pylist()
        ]
        fields = [
            pa.array(line_numbers[is_candidate], pa.int32()),
            pa.array(digests, pa.binary()),
        ]
        candidates = pa.StructArray.from_arrays(fields, ["line_no", "digest"])
        return arrays.to_list_array(
            candidates, np.bincount(text_indices[is_candidate], minlength=len(texts))
        )

    candidates_udf = arrays.make_text_udf(
        extract_candidates, "array<struct<line_no: int, digest: binary>>"
    )
    return rows.select(*DOC_KEY, inline(candidates_udf("text")))


def _extract_line_keys(
    texts: pa.Array, min_length: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the line keys of at least ``min_length`` code points, with their text indices and line numbers."""
    lines, counts = arrays.split_lines(pc.ascii_lower(texts))
    keys = pc.ascii_trim_whitespace(lines)
    is_long = pc.utf8_length(keys).to_numpy() >= min_length
    return (
        keys.filter(is_long),
        arrays.parent_indices(counts)[is_long],
        arrays.positions_in_lists(counts)[is_long],
    )
