"""Detect benchmark passages in training documents, and remove the passages or the documents.

The hashes of the benchmark's word n-grams are broadcast. Document n-grams are looked up map-side, and only
the candidate matches are shuffled for exact verification. A benchmark too large for a single broadcast is
processed in blocks. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from largada.llm.corpus import (
    HASHES_PER_BROADCAST,
    DOC_KEY,
    Corpus,
    iter_broadcast_blocks,
    join_annotations,
)
from largada.llm.expressions import or_empty, or_empty_array, remove_positions
from largada.operators.groups import semi_join, union_by_name
from largada.sources.workspace import Workspace

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"
SEPARATOR_PATTERN = r"[\x00-\x7F&&[^a-zA-Z0-9]]"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    hashes_per_broadcast: int = HASHES_PER_BROADCAST,
) -> DataFrame:
    """Annotate every document with its n-gram overlap with the benchmark items (``item_id``, ``text``).

    Words are compared after ASCII lowercasing. An n-gram is ``width`` consecutive words of an item, or the whole
    item if it is shorter. Adds ``n_words``, ``hit_words`` (0-based positions of the words covered by a matching
    n-gram), ``item_ids`` (the matched items, ascending) and ``contaminated``.

    In either table, a null or empty text has no words, and texts are never truncated. An item with a null id
    still matches but is not listed, and a duplicate item is listed once. Duplicate documents get the same result,
    and ids may be null or non-unique. Other columns pass through, and either table may be empty.
    """
    corpus = Corpus(docs)
    workspace = Workspace(corpus.spark, "decontamination")
    ngrams = workspace.keep(_build_benchmark_ngrams(benchmark, width))
    hashes = workspace.keep(ngrams.select("hash").distinct())
    widths = sorted(
        row.width for row in ngrams.select("width").distinct().collect()
    ) or [width]
    blocks = iter_broadcast_blocks(hashes, hashes_per_broadcast)
    candidates = union_by_name(
        workspace.keep(_find_candidate_ngrams(corpus.keyed, widths, block))
        for block in blocks
    )

    hits = semi_join(candidates, ngrams, ["passage"])
    positions = explode(sequence("start", col("start") + col("width") - 1)).alias(
        "position"
    )
    hit_words = (
        hits.select(*DOC_KEY, positions)
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set("position")).alias("hit_words"))
    )
    hit_items = (
        candidates.select(*DOC_KEY, "passage")
        .distinct()
        .join(ngrams, "passage")
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    with_counts = corpus.keyed.withColumn(
        "n_words", regexp_count(or_empty("text"), lit(WORD_PATTERN)).cast("long")
    )
    return corpus.result(
        join_annotations(with_counts, hit_words.join(hit_items, DOC_KEY)),
        "n_words",
        hit_words=or_empty_array("hit_words"),
        item_ids=or_empty_array("item_ids"),
        contaminated=col("hit_words").isNotNull(),
    )


def drop_contaminated(annotated_docs: DataFrame) -> DataFrame:
    """Filter the output of ``find_contamination`` to uncontaminated documents."""
    return annotated_docs.filter(~col("contaminated"))


def cut_contaminated_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove the words matched by ``find_contamination`` and their trailing separators, keeping all rows."""
    # Prepend a space so that the first element is always whatever precedes the first word.
    parts = split(
        concat(lit(" "), "text"), f"(?<={SEPARATOR_PATTERN})(?={WORD_PATTERN})"
    )
    clean_parts = remove_positions(
        parts, transform("hit_words", lambda position: position + 1)
    )
    clean_text = substr(array_join(clean_parts, ""), lit(2))
    return annotated_docs.withColumn(
        "text", when(col("contaminated"), clean_text).otherwise(col("text"))
    )


def _tokenize(text: Column) -> Column:
    lowercased = translate(
        or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram with its ``start`` and ``hash``. Requires at least ``width`` words."""
    ngram = F.slice("words", col("start") + 1, col("width"))
    exploded = df.withColumn(
        "start", explode(sequence(lit(0), size("words") - col("width")))
    )
    return exploded.withColumn("hash", xxhash64(ngram))


def _ngram_text() -> Column:
    return concat_ws(" ", F.slice("words", col("start") + 1, col("width"))).alias(
        "passage"
    )


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select(
        "item_id", _tokenize(col("text").cast("string")).alias("words")
    )
    items = items.withColumn("width", least(size("words"), lit(width))).filter(
        "width > 0"
    )
    return (
        _explode_ngrams(items)
        .select("item_id", "width", "hash", _ngram_text())
        .distinct()
    )


def _find_candidate_ngrams(
    docs: DataFrame, widths: list[int], hashes: DataFrame
) -> DataFrame:
    """Return the document n-grams whose hash is in the broadcast ``hashes``."""
    valid_widths = F.filter(lit(widths), lambda width: width <= size("words"))
    tokenized = docs.select(*DOC_KEY, _tokenize(col("text")).alias("words")).withColumn(
        "width", explode(valid_widths)
    )
    return (
        _explode_ngrams(tokenized)
        .join(hashes, "hash", "left_semi")
        .select(*DOC_KEY, "start", "width", _ngram_text())
    )
