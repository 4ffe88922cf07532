"""Data skew tests: hot keys must be spread across partitions even with auto-broadcast joins and AQE disabled."""

import random

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id, xxhash64

from largada.llm import salting
from largada.llm.language import identify_languages
from largada.llm.mixing import MixConfig, plan_mix
from largada.llm.near_duplicates import find_near_duplicates
from largada.llm.salting import HotKeySalter
from largada.sources.workspace import Workspace
from tests.llm.made_up import make_document, make_documents_df, numbered, generate_text

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(autouse=True)
def unaided(spark, monkeypatch):
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 8)
    original_conf = {name: spark.conf.get(name) for name in NO_BROADCAST_OR_AQE_CONF}
    for name, value in NO_BROADCAST_OR_AQE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def max_partition_fraction(df, partition_col):
    counts = [
        row["count"]
        for row in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_groups", [0, 1, 256])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how, hot_groups):
    monkeypatch.setattr(salting, "MAX_HOT_GROUPS", hot_groups)
    skewed_df = spark.range(900).selectExpr(
        "nullif(if(id < 600, 0, id % 20), 7) AS host", "id"
    )
    host_counts = skewed_df.groupBy("host").count().filter("host IS DISTINCT FROM 3")
    joined_df = HotKeySalter(host_counts, ["host"], "count").join(
        skewed_df, host_counts, xxhash64("id"), how
    )
    assert (
        joined_df.orderBy("id").collect()
        == skewed_df.join(host_counts, "host", how).orderBy("id").collect()
    )
    assert (max_partition_fraction(joined_df, spark_partition_id()) < 0.4) == (
        hot_groups > 0
    )


def test_salt_count_is_bounded_for_huge_groups(spark):
    host_counts = spark.range(3).selectExpr("id AS host", "1000000000000000 AS size")
    df = spark.range(30).selectExpr("id % 3 AS host", "id")
    assert (
        HotKeySalter(host_counts, ["host"], "size")
        .join(df, host_counts, xxhash64("id"))
        .count()
        == 30
    )


def test_dependent_rounding_avoids_skew_for_single_source(spark, monkeypatch):
    materialized_dfs = []
    original_keep = Workspace.keep

    def spy_keep(workspace, df):
        materialized_dfs.append(original_keep(workspace, df))
        return materialized_dfs[-1]

    monkeypatch.setattr(Workspace, "keep", spy_keep)
    plan_mix(
        make_documents_df(spark, numbered(["one two three"] * 600)),
        MixConfig({"a": 1}, volume=1.5, node_size=16),
    )
    leaves_df = next(df for df in materialized_dfs if "draw" in df.columns)
    assert max_partition_fraction(leaves_df, input_file_name()) < 0.4


def test_language_identification_avoids_skew_for_single_host(spark):
    rng = random.Random(1)
    identified_df = identify_languages(
        make_documents_df(
            spark, [make_document(None, generate_text(rng, 20)) for _ in range(600)]
        )
    )
    assert max_partition_fraction(identified_df, spark_partition_id()) < 0.4


def test_near_duplicate_detection_avoids_skew_for_single_cluster(spark):
    text = generate_text(random.Random(2), 200)
    clustered_df = find_near_duplicates(
        make_documents_df(
            spark, numbered([text] * 500 + [f"{text} {n}" for n in range(100)])
        )
    )
    assert max_partition_fraction(clustered_df, spark_partition_id()) < 0.4
    assert set(clustered_df.select("class_id", "class_size").collect()) == {(0, 600)}
