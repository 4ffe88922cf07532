"""Test size balance, data locality and slot assignment for k-d tree sharding."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from largada.llm.sharding import shard_documents, write_shards
from tests.llm.made_up import (
    make_document,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_shard_sizes_are_within_one_document_of_mean_despite_skew(spark):
    rng = random.Random(10)
    rows = [
        make_document(n, "é" * rng.randrange(90), rng.choice(["a", "b", None]))
        for n in range(1000)
    ]
    rows += [make_document(n, "a copy", "hot") for n in range(1000, 4000)]
    results = collect_in_input_order(
        shard_documents(make_documents_df(spark, rows), ["source", "n_chars"], 7),
        rows,
        "size",
        "shard",
    )
    assert [result["size"] for result in results] == [
        len(row["text"].encode()) + 8 for row in rows
    ]
    mean_shard_size = sum(result["size"] for result in results) / 7
    max_doc_size = max(result["size"] for result in results)
    shard_sizes = {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in group_by_shard(results).items()
    }
    assert shard_sizes == dict.fromkeys(
        range(7), pytest.approx(mean_shard_size, abs=max_doc_size)
    )
    repartitioned_df = shard_documents(
        make_documents_df(spark, rows, partitions=5), ["source", "n_chars"], 7
    )
    assert collect_in_input_order(repartitioned_df, rows, "size", "shard") == results


def test_target_size_shards_have_disjoint_bounds_and_are_written_in_order(
    spark, tmp_path
):
    day_expr = "date_add(DATE'2024-01-01', int(id div 40)) AS day"
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id", "'ab' AS text", "id % 40 / 7 AS x", day_expr
    )
    write_shards(
        shard_documents(grid_df, ["x", "day"], target_bytes=4000),
        str(tmp_path / "shards"),
    )
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")).collect())
    key_sets = [
        ({row.x for row in shard_rows}, {row.day for row in shard_rows})
        for shard_rows in shards.values()
    ]
    assert [(len(xs), len(days)) for xs, days in key_sets] == [(20, 20)] * 4
    assert all(
        not left[0] & right[0] or not left[1] & right[1]
        for left, right in combinations(key_sets, 2)
    )
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ] == list(range(400))


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = make_edge_case_documents()
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "double(elt(int(row_no % 4 + 1), 'NaN', '-Inf', '1e308', '-1e308')) AS x"
    )
    results = collect_in_input_order(
        shard_documents(docs_df, ["x", "lang", "a.b"], 4), rows, "size", "shard"
    )
    assert set(group_by_shard(results)) <= set(range(4))
    assert results[0]["size"] == 8
    assert (
        results[4]["shard"] == results[5]["shard"]
        and abs(results[4]["slot"] - results[5]["slot"]) == 1
    )


def test_deep_tree_produces_balanced_shards(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'' AS text", "id % 7 AS kind"
    )
    counts_df = (
        shard_documents(docs_df, ["kind", "doc_id"], 1000).groupBy("shard").count()
    )
    assert dict(counts_df.collect()) == dict.fromkeys(range(1000), 3)
