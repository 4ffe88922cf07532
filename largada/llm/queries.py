"""Report queries that run the corpus operators with production settings on a directory of tables.

Each query takes ``(spark, sf_dir)``. Reports contain text digests instead of full text so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    size,
    sort_array,
    transform,
)

from largada.llm.chat import ChatTemplate, format_conversations, unescape
from largada.llm.decontamination import find_contamination
from largada.llm.expressions import or_empty, sha256
from largada.llm.identifiers import IDENTIFIER_DETECTORS
from largada.llm.language import identify_languages, convert_pages_to_documents
from largada.llm.line_dedup import remove_repeated_lines
from largada.llm.mixing import MixConfig, plan_mix
from largada.llm.near_duplicates import find_near_duplicates
from largada.llm.perplexity import score_documents
from largada.llm.quality import SIGNALS, apply_quality_rules
from largada.llm.sanitisation import sanitise
from largada.llm.sharding import shard_documents
from largada.sources.tables import ensure_parallelism, get_table_path

RECIPE = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SHARDS = 24


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return ensure_parallelism(spark.read.parquet(get_table_path(sf_dir, name)))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, with its source's size and target."""
    mix_plan_df = plan_mix(read(spark, sf_dir, "documents"), RECIPE)
    return mix_plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies AS taken"),
        "copies",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's dropped line count and a digest of the remaining text.

    Repeated lines are kept in the document with the highest id.
    """
    deduplicated_df = remove_repeated_lines(
        read(spark, sf_dir, "documents"), keeper="highest"
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256")
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, with a digest of the matched item ids."""
    contamination_df = find_contamination(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha256(concat_ws(",", sort_array(col("item_ids").cast("array<string>")))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then parse the output and report digests of the turns and the text included in the loss."""
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    parsed_df = format_conversations(turns, template).withColumns(
        {
            "turns": template.parse(col("text")),
            "learned": concat_ws(
                "", transform(loss_segments, lambda segment: unescape(segment["text"]))
            ),
        }
    )
    serialised_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha256(concat_ws("", serialised_turns)).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha256("learned").alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (labelled by its lowest id) and whether it is the representative."""
    clustered_df = find_near_duplicates(read(spark, sf_dir, "documents"))
    return clustered_df.select(
        "doc_id", "class_id", "class_size", col("is_representative").alias("kept")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality signals, how much per-source boilerplate was removed, and whether it is kept."""
    quality_df = apply_quality_rules(read(spark, sf_dir, "documents"))
    return quality_df.select(
        "doc_id", *SIGNALS, "base_failed", "kept", "n_lines_removed", "n_words_removed"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document identifier counts by kind, a digest of their spans, and all spans including sensitive terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    kinds = [detector.kind for detector in IDENTIFIER_DETECTORS]
    return sanitise(read(spark, sf_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha256(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's shard, slot and text checksum. Shards are balanced by size in bytes."""
    docs = read(spark, sf_dir, "documents").withColumn(
        "text_crc32", crc32(or_empty("text").cast("binary"))
    )
    return shard_documents(docs, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language from its text, its declared language and other documents in its source."""
    return identify_languages(read(spark, sf_dir, "documents")).select(
        "doc_id", "language", "confidence", "kept"
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each web page's language from its visible text, markup, domain suffix and other pages on its host."""
    languages_df = identify_languages(
        convert_pages_to_documents(read(spark, sf_dir, "pages")), address="url"
    )
    return languages_df.select(
        col("doc_id").alias("page_id"), "language", "confidence", "kept"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a model trained on a 90% split, selected by a checksum of the document id."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored_df = score_documents(
        read(spark, sf_dir, "documents").withColumn("held_out", is_held_out), "held_out"
    )
    count_columns = "n_tokens", "n_known", "train_tokens"
    return scored_df.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )
