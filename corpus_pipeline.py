"""Convert raw documents to sharded training data in five stages, materializing each before the next starts.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return only the columns of ``documents``.
Handling of null, empty and very long texts, ties and duplicate rows is defined by each stage's operator.
Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from largada.llm.decontamination import drop_contaminated, find_contamination
from largada.llm.language import identify_languages
from largada.llm.mixing import mix_sources
from largada.llm.near_duplicates import drop_near_duplicates
from largada.llm.queries import RECIPE, SHARD_DIMENSIONS, SHARDS, read
from largada.llm.sharding import shard_documents, write_shards
from largada.session import build_session
from largada.sources.workspace import Workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is confidently identified. Documents without letters are dropped."""
    return identify_languages(docs).filter("kept").select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(
        find_contamination(docs, read(spark, sf_dir, "benchmark"))
    ).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mixture weights. Copies keep their id."""
    return mix_sources(docs, RECIPE).select(*COLUMNS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to a shard, adding ``size``, ``shard`` and ``slot`` columns."""
    return shard_documents(docs.select(*COLUMNS), SHARD_DIMENSIONS, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet to the shared checkpoint directory."""
    workspace = Workspace(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.keep(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into sharded training data."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    args = parser.parse_args()
    write_shards(run(build_session(args.master), args.data), args.output)


if __name__ == "__main__":
    main()
