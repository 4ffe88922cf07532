"""Tests for hashing, integer packing, Bloom filters, array expressions and operators on empty input."""

import operator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, xxhash64

from largada.llm import arrays
from largada.llm.bloom import SEGMENT_BITS, build_bloom_filter, might_contain
from largada.llm.decontamination import find_contamination
from largada.llm.expressions import exclusive_scan
from largada.llm.language import identify_languages
from largada.llm.line_dedup import remove_repeated_lines
from largada.llm.mixing import MixConfig, mix_sources
from largada.llm.near_duplicates import find_near_duplicates
from largada.llm.perplexity import score_documents
from largada.llm.quality import apply_quality_rules
from largada.llm.sanitisation import sanitise
from largada.llm.sharding import shard_documents
from largada.session import run_concurrently
from tests.llm.made_up import make_documents_df, split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é🏃 \n\x0b\xa0", max_size=40), max_size=8))
def test_word_hashes_match_only_for_equal_words(texts):
    hashes, counts = arrays.hash_words(
        pa.array(["sliced off", *texts], pa.string())[1:]
    )
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert arrays.unpack(arrays.pack(np.array(numbers, np.int64))).tolist() == numbers
    assert arrays.unpack(
        arrays.pack(np.sort(np.array(numbers, np.int64)), ascending=True)
    ).tolist() == sorted(numbers)


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["x" * 30, None, "", "y" * 500, *["z" * 20] * 20])
    chunks = [
        texts[chunk_slice].to_pylist()
        for chunk_slice in arrays.iter_chunk_slices(texts, 100)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 100 for chunk in chunks)


def test_bloom_filter_detects_cross_partition_duplicates_with_few_false_positives(
    spark,
):
    hashes_df = spark.range(60_000, numPartitions=4).select(
        xxhash64(col("id") % 50_000).alias("hash")
    )
    hashes = hashes_df.toArrow()["hash"].to_numpy()
    duplicate_filter = build_bloom_filter(
        hashes_df, lambda batch: batch["hash"].to_numpy(), SEGMENT_BITS // 6, "twice"
    ).value
    assert might_contain(duplicate_filter, hashes[:10_000]).all()
    assert might_contain(duplicate_filter, hashes[10_000:50_000]).mean() < 0.01


def test_exclusive_scan_carries_across_block_boundaries(spark):
    lists = [[], [3], [n % 7 for n in range(128)], [n * n % 1001 for n in range(700)]]
    df = spark.createDataFrame([(items,) for items in lists], "items array<int>")
    actual_rows = df.select(
        exclusive_scan(col("items"), operator.add),
        exclusive_scan(col("items"), greatest),
    ).collect()
    for items, row in zip(lists, actual_rows):
        assert row == tuple(
            list(accumulate(items, op, initial=0))[:-1] for op in (operator.add, max)
        )


def test_operators_return_no_rows_for_empty_input(spark):
    operators = [
        partial(mix_sources, recipe=MixConfig((5, 2, 1))),
        remove_repeated_lines,
        partial(
            find_contamination,
            benchmark=spark.createDataFrame([(1, "a b")], "item_id long, text string"),
        ),
        find_near_duplicates,
        apply_quality_rules,
        sanitise,
        partial(shard_documents, dimensions=["source", "n_chars"], shards=3),
        identify_languages,
        score_documents,
    ]
    empty_df = make_documents_df(spark, [])
    results = run_concurrently(
        spark,
        *(
            lambda transform=transform: transform(empty_df).collect()
            for transform in operators
        ),
    )
    assert results == [[]] * len(operators)
