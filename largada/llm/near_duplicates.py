"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Two texts are connected by an edge if they share a signature and their alignment meets the threshold. Clusters
are the connected components. Signature buckets are never capped or expanded into all their pairs:

1. Collapse exact duplicates into one node, regardless of their count.
2. Align each bucket member with the bucket's leader. This resolves most buckets in linear time.
3. Split buckets that still span several clusters into tiles of bounded size. In each tile, compare members
   outside the largest cluster with all others, and emit only edges that connect two clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from largada.llm import arrays
from largada.llm.bloom import build_bloom_filter, might_contain
from largada.llm.corpus import Corpus
from largada.llm.expressions import or_empty
from largada.llm.order_minhash import SimilarityConfig, label_occurrences, encode_words
from largada.llm.salting import HotKeySalter
from largada.operators.graphs import connected_components
from largada.session import prompt_shuffle_cleanup
from largada.sources.workspace import Workspace

DIGEST_COLUMNS = ["digest", "check"]
# Null ids sort last when choosing a cluster's representative.
NULL_ID_SENTINEL = 2**63 - 1
SHINGLES_PER_BLOCK = 2**19
EDGES_PER_TASK = 2**20


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster the documents, adding ``class_id`` (the lowest ``doc_id``), ``class_size`` and ``is_representative``.

    Texts without words, including nulls, form one cluster. Texts are never truncated. Duplicate rows share a
    cluster and all count towards its size. Ties for the lowest id between different texts are broken by text
    hash, and a cluster's id is null only if all its rows have null ids. Other columns pass through, and empty
    input returns an empty DataFrame.
    """
    corpus = Corpus(docs)
    clustered = _assign_clusters(corpus, likeness, shingles_per_block)
    return corpus.result(clustered, "class_id", "class_size", "is_representative")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per ``find_near_duplicates`` cluster, with only the input columns."""
    corpus = Corpus(docs)
    representatives = _assign_clusters(corpus, likeness, SHINGLES_PER_BLOCK).where(
        "is_representative"
    )
    # Only multi-row clusters can have duplicate representatives. Pack the deduplication key into one column;
    # otherwise Spark reuses the join's partitioning and cannot split a partition skewed by a heavily duplicated text.
    possible_duplicates = representatives.where("class_size > 1").withColumn(
        "row", struct(*DIGEST_COLUMNS, "rank")
    )
    deduplicated = possible_duplicates.dropDuplicates(["row"]).drop("row")
    return corpus.result(
        representatives.where("class_size = 1").unionByName(deduplicated)
    )


def _assign_clusters(
    corpus: Corpus, likeness: SimilarityConfig, shingles_per_block: int
) -> DataFrame:
    text = or_empty("text")
    rows = corpus.rows.withColumns(
        {
            "digest": xxhash64(text),
            "check": xxhash64(lit(1), text),
            "rank": coalesce("doc_id", lit(NULL_ID_SENTINEL)),
        }
    )
    with prompt_shuffle_cleanup(corpus.spark), Workspace(
        corpus.spark, "near-duplicates"
    ) as workspace:
        nodes = workspace.keep(_build_nodes(rows, likeness))
        members = workspace.keep(_find_bucket_members(nodes, workspace))
        words = workspace.keep(
            _encode_candidate_words(
                rows, workspace.keep(_select_candidates(nodes, members))
            )
        )
        roots = _find_component_roots(
            _find_edges_to_leaders(members, words, likeness), workspace
        )
        unresolved = _find_unresolved_members(
            members, roots, words, likeness, shingles_per_block, workspace
        )
        tile_edges = _find_edges_in_tiles(
            unresolved, words, likeness, shingles_per_block
        )
        roots = _find_component_roots(
            tile_edges.unionByName(roots.withColumnRenamed("root", "other")), workspace
        )
        clusters = Workspace(corpus.spark, "classes").keep(
            _summarize_clusters(nodes, roots, workspace)
        )

    cluster_rank = coalesce("class_rank", "rank")
    salter = HotKeySalter(clusters, DIGEST_COLUMNS, "copies")
    return salter.join(
        rows, clusters, xxhash64("rank"), "left", "shuffle_hash"
    ).withColumns(
        {
            "class_id": nullif(cluster_rank, lit(NULL_ID_SENTINEL)),
            "class_size": coalesce("class_rows", lit(1)),
            "is_representative": coalesce("leads", lit(True))
            & (col("rank") == cluster_rank),
        }
    )


def _build_nodes(rows: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build one ``node`` per distinct text, with ``rank`` (lowest id), ``copies``, ``length`` and ``signatures``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles_by_text = [likeness.shingles(words) for words in encode_words(texts)]
        signatures = pa.array(
            np.concatenate([likeness.sketch(shingles) for shingles in shingles_by_text])
        )
        lengths = pa.array([len(shingles) for shingles in shingles_by_text], pa.int64())
        fields = [
            lengths,
            arrays.to_list_array(signatures, np.full(len(texts), likeness.signatures)),
        ]
        return pa.StructArray.from_arrays(fields, ["length", "signatures"])

    sketch_udf = arrays.make_text_udf(
        compute_sketches, "length long, signatures array<long>"
    )
    return (
        rows.withColumn("sketch", sketch_udf("text"))
        .groupBy(*DIGEST_COLUMNS, "sketch.length", "sketch.signatures")
        .agg(F.min("rank").alias("rank"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_bucket_members(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with the bucket's ``size`` and ``leader``."""
    entries = nodes.select(
        "node", "rank", "length", explode("signatures").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), min_by("node", "rank").alias("leader")
    )
    shared_buckets = workspace.keep(buckets.where("size > 1"))
    return HotKeySalter(shared_buckets, ["bucket"], "size").join(
        entries.drop("rank"), shared_buckets, xxhash64("node")
    )


def _select_candidates(nodes: DataFrame, members: DataFrame) -> DataFrame:
    return nodes.join(members.select("node").distinct(), "node").select(
        "node", *DIGEST_COLUMNS, "rank"
    )


def _encode_candidate_words(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Encode the words of each candidate ``node``. A Bloom filter drops nearly all other rows before the shuffle."""
    join_keys = [*DIGEST_COLUMNS, "rank"]
    key_hash = xxhash64(*join_keys).alias("probe")
    bloom_filter = build_bloom_filter(
        candidates.select(key_hash),
        lambda batch: batch["probe"].to_numpy(),
        candidates.count(),
        "once",
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filtered_batches = (
            batch.filter(might_contain(bloom_filter.value, batch["probe"].to_numpy()))
            for batch in batches
        )
        for chunk in arrays.chunk_batches(filtered_batches):
            codes = pa.array(
                [words.tobytes() for words in encode_words(chunk["text"])], pa.binary()
            )
            yield chunk.select(join_keys).append_column("words", codes)

    encoded = rows.select(*join_keys, key_hash, "text").mapInArrow(
        encode_batches, "digest long, check long, rank long, words binary"
    )
    return (
        encoded.join(candidates.hint("shuffle_hash"), join_keys)
        .dropDuplicates(join_keys)
        .select("node", "words")
    )


def _iter_shingles(words: pa.Array, likeness: SimilarityConfig) -> Iterator[np.ndarray]:
    return (
        likeness.shingles(np.frombuffer(codes.as_py(), np.uint32)) for codes in words
    )


def _find_edges_to_leaders(
    members: DataFrame, words: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = map(
                likeness.are_near,
                _iter_shingles(batch["words"], likeness),
                _iter_shingles(batch["others"], likeness),
            )
            yield batch.select(["node", "other"]).filter(pa.array(is_match, pa.bool_()))

    pairs = (
        members.where("node != leader")
        .select("node", col("leader").alias("other"))
        .distinct()
    )
    leader_bucket_sizes = (
        members.where("node = leader")
        .groupBy(col("leader").alias("other"))
        .agg(F.max("size").alias("size"))
    )
    salter = HotKeySalter(leader_bucket_sizes, ["other"], "size")
    pairs_with_words = salter.join(
        pairs.join(words, "node"), words.toDF("other", "others"), xxhash64("node")
    )
    return pairs_with_words.mapInArrow(verify_pairs, "node long, other long")


def _find_component_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute connected components, contracting edges within each partition first to avoid most global passes."""
    edges = workspace.keep(edges)
    coalesced = edges.coalesce(max(1, math.ceil(edges.count() / EDGES_PER_TASK)))
    return connected_components(
        coalesced.mapInArrow(_contract_edges, edges.schema), workspace
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["node"], batch["other"]]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
        parents = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while ((endpoint_roots := parents[endpoints])[0] != endpoint_roots[1]).any():
            np.minimum.at(
                parents, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0)
            )
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
        yield pa.record_batch({"node": nodes, "other": nodes[parents]})


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_unresolved_members(
    members: DataFrame,
    roots: DataFrame,
    words: DataFrame,
    likeness: SimilarityConfig,
    block_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the members of buckets that may still contain an edge between two clusters."""
    mixed_members = workspace.keep(
        _find_mixed_bucket_members(_with_roots(members.where("size > 2"), roots))
    )
    large_bucket_nodes = mixed_members.where(col("all_shingles") > block_size).select(
        "node"
    )
    if large_bucket_nodes.count() == 0:
        return mixed_members
    isolated_nodes = _find_isolated_nodes(
        words.join(large_bucket_nodes.distinct(), "node"), likeness
    ).withColumn("is_loner", lit(True))
    remaining = mixed_members.join(isolated_nodes, "node", "left").where(
        col("is_loner").isNull() | (col("all_shingles") <= block_size)
    )
    return _find_mixed_bucket_members(workspace.keep(remaining))


def _find_mixed_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets, with shingle counts in total and outside the largest cluster.

    Buckets with identical members are deduplicated.
    """
    members = members.select("bucket", "node", "length", "root")
    clusters = members.groupBy("bucket", "root").agg(
        F.sum("length").alias("shingles"), bit_xor(xxhash64("node")).alias("roster")
    )
    buckets = clusters.groupBy("bucket").agg(
        max_by("root", "shingles").alias("main_root"),
        F.sum("shingles").alias("all_shingles"),
        (F.sum("shingles") - F.max("shingles")).alias("outside_shingles"),
        bit_xor("roster").alias("roster"),
    )
    return members.join(
        buckets.where("outside_shingles > 0").dropDuplicates(
            ["roster", "all_shingles"]
        ),
        "bucket",
    )


def _find_isolated_nodes(words: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the nodes with too many unique shingles to be a near-duplicate of any other input node.

    Such nodes inflate a bucket when many otherwise different documents share a boilerplate passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in arrays.iter_chunk_slices(batch["words"]):
                labels = [
                    label_occurrences(shingles)
                    for shingles in _iter_shingles(
                        batch["words"][chunk_slice], likeness
                    )
                ]
                lengths = np.array([len(text_labels) for text_labels in labels])
                node, length = np.repeat(
                    [batch["node"][chunk_slice].to_numpy(), lengths], lengths, axis=1
                )
                shingle = np.concatenate(labels).view(np.int64)
                yield pa.record_batch(
                    {"shingle": shingle, "node": node, "length": length}
                )

    return (
        words.mapInArrow(explode_shingles, "shingle long, node long, length long")
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("length").alias("length"),
        )
        .where("holders = 1")
        .groupBy("node", "length")
        .count()
        .where(col("length") - col("count") < likeness.threshold * col("length") - 1e-6)
        .select("node")
    )


def _find_edges_in_tiles(
    members: DataFrame, words: DataFrame, likeness: SimilarityConfig, block_size: int
) -> DataFrame:
    """Find cross-cluster edges by splitting each bucket into tiles.

    A tile pairs one block of the members outside the bucket's largest cluster with one block of all its members.
    """

    def get_tile_id(row: Column, column: Column) -> Column:
        return row * num_columns + column

    num_rows = ceil(col("outside_shingles") / block_size)
    num_columns = ceil(col("all_shingles") / block_size)
    node_row = pmod(xxhash64("node"), num_rows)
    node_column = pmod(xxhash64("node"), num_columns)
    column_tiles = transform(
        sequence(lit(0), num_rows - 1), lambda row: get_tile_id(row, node_column)
    )
    row_tiles = transform(
        sequence(lit(0), num_columns - 1), lambda column: get_tile_id(node_row, column)
    )
    tiles = when(col("root") == col("main_root"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )

    def find_tile_edges(members: pa.Table) -> pa.Table:
        edges = _find_cross_cluster_edges(
            list(_iter_shingles(members["words"], likeness)),
            members["root"].to_numpy().copy(),
            likeness,
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    with_tiles = members.select("bucket", "node", "root", tiles.alias("tiles")).join(
        words, "node"
    )
    tile_members = with_tiles.select(
        "bucket", explode("tiles").alias("tile"), "root", "words"
    )
    return tile_members.groupBy("bucket", "tile").applyInArrow(
        find_tile_edges, "node long, other long"
    )


def _find_cross_cluster_edges(
    texts: list[np.ndarray], roots: np.ndarray, likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges between the clusters in one tile, aligning only texts with enough unordered shingle overlap."""
    lengths = np.array([len(text) for text in texts])
    shingle_ids, unique_shingles = pd.factorize(
        np.concatenate([label_occurrences(text) for text in texts])
    )
    text_indices = arrays.parent_indices(lengths)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shared_counts = np.bincount(text_indices[is_shared], minlength=len(texts))
    is_candidate = (shared_counts > 0) & (
        shared_counts >= likeness.matches_needed(lengths, shared_counts)
    )
    candidates = np.flatnonzero(is_candidate)
    shingle_ids = shingle_ids[is_shared & is_candidate[text_indices]]
    lengths = lengths[candidates]
    roots = roots[candidates]
    offsets = np.append(0, np.cumsum(shared_counts[candidates]))

    clusters, sizes = np.unique(roots, return_counts=True)
    if len(clusters) < 2:
        return
    for i in np.flatnonzero(roots != clusters[sizes.argmax()]):
        has_shingle = np.zeros(len(unique_shingles), np.int32)
        has_shingle[shingle_ids[offsets[i] : offsets[i + 1]]] = 1
        margins = np.add.reduceat(
            has_shingle.take(shingle_ids), offsets[:-1]
        ) - likeness.matches_needed(lengths[i], lengths)
        for j in np.flatnonzero((margins >= 0) & (roots != roots[i])):
            if roots[j] != roots[i] and likeness.are_near(
                texts[candidates[i]], texts[candidates[j]]
            ):
                yield roots[i], roots[j]
                roots[roots == roots[i]] = roots[j]


def _summarize_clusters(
    nodes: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return one row per distinct text that belongs to a multi-row cluster.

    Each row has the text's ``copies``, its cluster's lowest id and row count, and a ``leads`` flag marking the
    representative.
    """
    with_roots = _with_roots(
        nodes.select("node", *DIGEST_COLUMNS, "rank", "copies"), roots
    )
    sort_key = struct("rank", *DIGEST_COLUMNS)
    clusters = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("first"),
        F.sum("copies").alias("class_rows"),
        count("*").alias("texts"),
    )
    duplicate_clusters = workspace.keep(clusters.where("class_rows > 1"))
    joined = HotKeySalter(duplicate_clusters, ["root"], "texts").join(
        with_roots, duplicate_clusters, xxhash64("node")
    )
    is_representative = col("first") == sort_key
    return joined.select(
        *DIGEST_COLUMNS,
        "copies",
        col("first.rank").alias("class_rank"),
        "class_rows",
        is_representative.alias("leads"),
    )
