"""Text similarity joins that limit comparisons to candidate pairs sharing a rare feature."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from largada.operators.groups import salted_join
from largada.sources.tables import ensure_parallelism
from largada.sources.workspace import Workspace

# Each n-gram set is hashed into a bitmap made of these 64-bit words.
BITMAP_WORDS = ("word_0", "word_1", "word_2", "word_3")
# A pair at the threshold collides in each LSH band with at least this probability, so about 1 in 200 is missed.
NUM_BANDS = 64
BAND_COLLISION_PROBABILITY = 0.08
# Number of segments per text. A single edit changes only one segment.
NUM_SEGMENTS = 3


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges (``node``, ``other``) connecting distinct texts at edit distance 1.

    ``texts`` has ``node`` and ``text``, and should be materialized. Two texts are one substitution apart
    if deleting the same position makes them equal, and one insertion apart if a deletion from one gives
    the other. Each such group links to one representative, so the edge count is linear, not quadratic.
    A group holds at most one text per position and character of the alphabet.
    """
    remainder = expr(
        "if(position = 0, text, overlay(text PLACING '' FROM position FOR 1))"
    )
    # Nearly all remainders are unique. Filter those out by hash, so only the rest are shuffled as strings.
    hash_window = Window.partitionBy("hash")
    candidates = (
        _get_deletion_positions(texts)
        .select("node", "position", xxhash64(remainder).alias("hash"))
        .withColumn(
            "is_shared",
            F.min("node").over(hash_window) != F.max("node").over(hash_window),
        )
        .filter("is_shared")
        .join(texts, "node")
        .withColumn("remainder", remainder)
    )
    deletion_match = F.min(when(col("position") == 0, col("node"))).over(
        Window.partitionBy("remainder")
    )
    substitution_match = F.min("node").over(Window.partitionBy("remainder", "position"))
    return candidates.withColumn("whole", deletion_match).select(
        "node", coalesce("whole", substitution_match).alias("other")
    )


def _get_deletion_positions(texts: DataFrame) -> DataFrame:
    """Return each text's candidate deletion ``position`` values, where 0 stands for the unmodified text.

    Segment bounds use the length left after removing ``deleted`` (0 or 1) characters. Texts one edit apart
    match before and after one segment, so segments with a unique surrounding context can be skipped.
    """
    length_sql = "(length(text) - deleted)"
    segment_exprs = {"deleted": expr("cut % 2"), "segment": expr("cut div 2")}
    bounds = {
        "before": expr(f"int({length_sql} * segment div {NUM_SEGMENTS})"),
        "after": expr(
            f"int({length_sql} - {length_sql} * (segment + 1) div {NUM_SEGMENTS})"
        ),
    }
    context_hash = expr(
        f"xxhash64({length_sql}, segment, left(text, before), right(text, after))"
    )
    return (
        ensure_parallelism(texts, "node")
        .withColumn("cut", explode(lit(list(range(2 * NUM_SEGMENTS)))))
        .withColumns(segment_exprs)
        .filter(f"{length_sql} >= 0")
        .withColumns(bounds)
        .select("node", "cut", context_hash.alias("hash"))
        .withColumn("holders", F.count("*").over(Window.partitionBy("hash")))
        .filter("holders > 1")
        .join(texts, "node")
        .withColumns(segment_exprs)
        .withColumns(bounds)
        .withColumn(
            "positions",
            expr(
                "if(deleted = 0, array(0), sequence(before + 1, length(text) - after))"
            ),
        )
        .select("node", "text", explode("positions").alias("position"))
    )


def probably_similar_texts(
    texts: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Approximate ``similar_texts`` with MinHash LSH, so cost scales with similar pairs rather than block size.

    There are no false positives. About 1 in 200 pairs at the threshold is missed, and far fewer above it.
    """
    ngram_sets = workspace.keep(compute_minhash_bands(texts, threshold))
    return _verify_candidates(
        find_band_collisions(ngram_sets).distinct(), ngram_sets, threshold
    )


def compute_minhash_bands(
    texts: DataFrame, threshold: Fraction, gram_length: int = 3
) -> DataFrame:
    """Return each text's distinct n-grams (``grams``) and LSH ``bands``, each combining several MinHash values."""
    hashes_per_band = max(
        1, int(math.log(BAND_COLLISION_PROBABILITY) / math.log(min(threshold, 0.9)))
    )
    factors = (
        np.random.default_rng(0).integers(
            2**63, size=(NUM_BANDS, hashes_per_band), dtype=np.uint64
        )
        * 2
        + 1
    )

    @arrow_udf("array<long>")
    def hash_bands(hashed_sets: pa.Array) -> pa.Array:
        hashes = hashed_sets.flatten().to_numpy().view(np.uint64)
        offsets = hashed_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        band_hashes = [
            sum(np.minimum.reduceat(hashes * factor, starts) for factor in band)
            for band in factors
        ]
        flattened = np.column_stack(band_hashes).view(np.int64).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(flattened) + 1, NUM_BANDS, dtype=np.int32), flattened
        )

    ngram_sets = ensure_parallelism(texts, "block", "node").select(
        "block", "node", _extract_ngrams(gram_length).alias("grams")
    )
    return ngram_sets.withColumn(
        "bands", hash_bands(transform("grams", lambda ngram: xxhash64(ngram)))
    )


def find_band_collisions(ngram_sets: DataFrame) -> DataFrame:
    """Return one (``node``, ``other``) row for each band shared by two texts in the same block."""
    buckets = ngram_sets.withColumn("band", explode("bands")).select(
        xxhash64("block", "band").alias("bucket"), "node"
    )
    collisions = salted_join(
        buckets, buckets.withColumnRenamed("node", "other"), ["bucket"], "node"
    )
    return collisions.filter("node < other").select("node", "other")


def similar_texts(
    texts: DataFrame, threshold: Fraction, workspace: Workspace, gram_length: int = 3
) -> DataFrame:
    """Return all pairs within a block whose character n-gram sets meet the Jaccard similarity threshold.

    ``texts`` has ``node``, ``block`` and ``text``; the result has ``node``, ``other`` and ``similarity``,
    with one row per pair. Prefix, positional and bitmap filters prune candidates without false negatives.

    With n-grams sorted rarest first, two similar sets must share one in their prefixes, early enough
    to reach the required overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). Their bitmaps also differ in no more bits than the sets do in n-grams (Sandes et al.,
    "Bitmap Filter", 2017), which discards most false candidates before the shuffle. Prefix matches still
    grow quadratically with block size, so this suits small blocks where full recall is required.
    """
    ngram_sets = workspace.keep(_build_sorted_ngram_sets(texts, gram_length, workspace))

    def explode_prefixes(alias: str, overlap_ratio: Fraction) -> DataFrame:
        """Explode a prefix of each set, long enough to intersect any subset covering ``overlap_ratio`` of it."""
        size = col("size")
        prefix = F.slice(
            "grams", 1, (size - _ceil_fraction(size, overlap_ratio) + 1).cast("int")
        )
        exploded = ngram_sets.select("*", posexplode(prefix).alias("skipped", "gram"))
        return exploded.drop("grams").alias(alias)

    is_ordered = expr(
        "small.size < large.size OR (small.size = large.size AND small.node < large.node)"
    )
    max_overlap = expr("least(large.size - large.skipped, small.size - small.skipped)")
    hamming_distance = sum(
        expr(f"bit_count(small.{word} ^ large.{word})") for word in BITMAP_WORDS
    )
    total_size = expr("small.size + large.size")
    required_overlap = _ceil_fraction(total_size, threshold / (1 + threshold))
    large = explode_prefixes("large", threshold)
    small = explode_prefixes("small", 2 * threshold / (1 + threshold))
    candidates = (
        salted_join(large, small, ["block", "gram"], "node")
        .filter(
            is_ordered
            & (hamming_distance <= total_size - 2 * required_overlap)
            & (max_overlap >= required_overlap)
        )
        .selectExpr("small.node AS node", "large.node AS other")
        .distinct()
    )
    return _verify_candidates(candidates, ngram_sets, threshold)


def _extract_ngrams(gram_length: int) -> Column:
    return array_distinct(
        regexp_extract_all("text", lit(f"(?s)(?=(.{{{gram_length}}}))."))
    )


def _verify_candidates(
    candidates: DataFrame, ngram_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    return (
        candidates.join(ngram_sets, "node")
        .join(ngram_sets.selectExpr("node AS other", "grams AS other_grams"), "other")
        .withColumn(
            "shared", F.size(array_intersect("grams", "other_grams")).cast("bigint")
        )
        .withColumn("either", expr("size(grams) + size(other_grams) - shared"))
        .filter(
            col("shared") * threshold.denominator >= col("either") * threshold.numerator
        )
        .selectExpr("node", "other", "shared / either AS similarity")
    )


def _build_sorted_ngram_sets(
    texts: DataFrame, gram_length: int, workspace: Workspace
) -> DataFrame:
    """Return each text's distinct n-gram IDs (``grams``), rarest first, with the set's ``size`` and bitmap."""
    texts = ensure_parallelism(texts, "block", "node")
    ngrams = texts.select(
        "block", "node", explode(_extract_ngrams(gram_length)).alias("text")
    )
    vocabulary = workspace.keep(
        ngrams.groupBy("text").count().withColumn("gram", monotonically_increasing_id())
    )
    bit_index = pmod(F.hash("text"), lit(64 * len(BITMAP_WORDS)))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    bitmap_words = [
        bit_or(when(shiftright(bit_index, 6) == word_index, mask).otherwise(0)).alias(
            word
        )
        for word_index, word in enumerate(BITMAP_WORDS)
    ]
    rarest_first = sort_array(collect_list(struct("count", "gram")))["gram"]
    encoded = ngrams.join(vocabulary, "text")
    return encoded.groupBy("block", "node").agg(
        rarest_first.alias("grams"), F.count("*").alias("size"), *bitmap_words
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` with integer arithmetic, so rounding never drops a pair at the threshold."""
    scaled = count.cast("bigint") * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))
