"""Test cluster scalability by inspecting query plans and running on skewed data with one hot key."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from largada.operators.groups import (
    build_lookup_table,
    with_running_totals,
    salted_join,
    top_k,
)
from largada.operators.pruning import prune_by_batch_ranges
from largada.operators.sequences import versions, with_previous_value
from largada.plans import extraction, race_loading, reports
from largada.sources.tables import ensure_parallelism
from largada.sources.workspace import Workspace

# Lower the thresholds so that Spark plans a few thousand rows as it would terabytes of data.
LARGE_DATA_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame of 30,000 rows, a third of which have key 0."""
    original_conf = {name: spark.conf.get(name) for name in LARGE_DATA_SPARK_CONF}
    for name, value in LARGE_DATA_SPARK_CONF.items():
        spark.conf.set(name, value)
    yield spark.range(30_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, 1 + id % 1000) AS key"
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_join_splits_skewed_partition(hot_rows):
    joined_df = hot_rows.join(
        build_lookup_table(hot_rows, ["key"], F.min("id").alias("first")), "key", "left"
    )
    partition_sizes = (
        joined_df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    assert sum(partition_sizes.to_pylist()) == 30_000
    assert max(partition_sizes.to_pylist()) < 2_000


def test_top_k_applies_partial_limit_before_shuffle(hot_rows, capsys):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_query_plan(top_k(hot_rows, ["key"], ["id"], 3, "place"), capsys),
    )


def test_running_totals_cross_block_boundaries(hot_rows):
    df = hot_rows.selectExpr("key", "id - 500 AS position", "id % 7 AS amount")
    totals_df = (
        with_running_totals(df, "key", "position", "amount", rows_per_block=64)
        .filter("key = 0")
        .orderBy("position")
    )
    expected = list(accumulate(number % 7 for number in range(0, 30_000, 3)))
    assert [row[-2:] for row in totals_df.collect()] == [
        (total, expected[-1]) for total in expected
    ]


def test_previous_values_cross_partition_boundaries(spark, hot_rows):
    df = hot_rows.withColumn("value", col("id"))
    lagged_df = with_previous_value(
        df, "key", ["id"], "value", Workspace(spark, "test")
    )
    last_seen, expected = {}, {}
    for row in df.collect():
        expected[row.id], last_seen[row.key] = last_seen.get(row.key), row.id
    assert sorted((row.value, row.previous) for row in lagged_df.collect()) == list(
        expected.items()
    )


def test_version_can_span_multiple_partitions(hot_rows):
    observations_df = hot_rows.selectExpr(
        "key", "id", "id div 10000 AS day", "id BETWEEN 9000 AND 20999 AS is_renamed"
    )
    history_df = (
        versions(observations_df, "key", "day", "id", ["is_renamed"])
        .filter("key = 0")
        .orderBy("version_no")
    )
    assert history_df.collect() == [
        (0, 1, False, 0, 0, 3000),
        (0, 2, True, 0, 2, 4000),
        (0, 3, False, 2, None, 3000),
    ]


def test_repartitions_only_inputs_with_too_few_partitions(spark, data_root):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(partitioned_df, "id") is partitioned_df
    single_file_df = spark.read.parquet(
        str(data_root / "sf0.1" / "listing_pages.parquet")
    )
    assert ensure_parallelism(single_file_df, "fetch_id").rdd.getNumPartitions() >= min(
        parallelism, 8
    )


def test_page_limit_is_pushed_down_to_all_html_scans(spark, sample_dir, capsys):
    plan_nodes = get_query_plan(
        extraction.extract_races(spark, sample_dir), capsys
    ).split("\n\n")
    html_scans = [node for node in plan_nodes if re.search(r"ReadSchema: .*html", node)]
    assert len(html_scans) == 2
    assert all("LessThanOrEqual(page_no,2)" in scan for scan in html_scans)


def test_scans_prune_unused_columns(spark, sample_dir, capsys):
    assert "athlete_name" not in get_query_plan(
        reports.rank_and_check_positions(spark, sample_dir), capsys
    )
    validation_plan = get_query_plan(
        race_loading.validate_records(spark, sample_dir), capsys
    )
    assert not re.search("url|Exchange|Python", validation_plan)


def test_html_column_is_excluded_from_sorts(spark, hot_rows, sample_dir, capsys):
    plan_nodes = get_query_plan(
        extraction.extract_races_full(spark, sample_dir), capsys
    ).split("\n\n")
    assert not [
        node
        for node in plan_nodes
        if re.match(r"\(\d+\) Sort\b", node) and "html" in node
    ]
    assert (
        len([node for node in plan_nodes if re.search(r"ReadSchema: .*html", node)])
        == 1
    )


def test_salted_join_distributes_hot_key_across_partitions(hot_rows):
    df = hot_rows.filter("id < 1500")
    pairs_df = salted_join(
        df, df.withColumnRenamed("id", "other"), ["key"], "id", rows_per_salt=20
    )
    partition_sizes = (
        pairs_df.groupBy(spark_partition_id()).count().toArrow()["count"].to_pylist()
    )
    assert (
        sum(partition_sizes)
        == df.join(df.withColumnRenamed("id", "other"), "key").count()
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_range_pruning_keeps_all_matches_and_drops_most_other_rows(spark):
    batch_df = spark.range(100).selectExpr(
        "if(id = 7, NULL, id * id * id - 5000) AS id"
    )
    pruned_df = prune_by_batch_ranges(spark.range(-10_000, 2_000_000), batch_df, "id")
    assert pruned_df.join(batch_df, "id").count() == 99 and pruned_df.count() < 350_000
    extremes_df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "id long")
    assert (
        prune_by_batch_ranges(extremes_df.union(batch_df), extremes_df, "id").count()
        == 2
    )
