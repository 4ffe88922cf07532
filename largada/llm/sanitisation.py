"""Sanitise personal data by masking direct identifiers and the quasi-identifying terms that disclose them.

Masking an address is not enough if a surname or street name often co-occurs with it and rarely appears elsewhere.
Following Sánchez and Batet, "C-sanitized" (2016), an entity's information content is ``-log p(entity)``, and its
pointwise mutual information (PMI) with a term is ``log p(entity, term) / (p(entity) p(term))``. The term's
*disclosure* score is the PMI divided by the information content: 1 if the term identifies the entity, 0 if the
two are independent. Probabilities are relative document frequencies over the whole corpus.
Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode,
    format_string,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from largada.llm.corpus import (
    HASHES_PER_BROADCAST,
    DOC_KEY,
    Corpus,
    iter_broadcast_blocks,
    join_annotations,
)
from largada.llm.expressions import let, or_empty_array, exclusive_scan
from largada.llm.identifiers import (
    IDENTIFIER_DETECTORS,
    TERM_CHARACTERS,
    EntityDetector,
    find_mentions,
)
from largada.operators.groups import build_lookup_table, union_by_name
from largada.sources.workspace import Workspace

SEPARATOR_PATTERN = f"[^{TERM_CHARACTERS}]"
# Text is split into chunks at word boundaries to bound the cost of computing each term's offset.
CHUNK_PATTERN = rf"(?s).{{1,2000}}+[{TERM_CHARACTERS}]*+"
SPAN_FIELDS = ("start", "rank", "end", "kind", "replacement")


@dataclass(frozen=True)
class SanitisationPolicy:
    """Entity detectors and disclosure thresholds used for sanitisation.

    A term and an entity co-occur if they appear in the same document, at any distance. Every such pair is
    scored, with no minimum document count and no adjustment for similar documents. A term is generalised when
    its disclosure score reaches ``generalise_from`` and removed when it reaches ``remove_from``. ``broader`` maps
    lower-case terms to their generalisations; unmapped terms become ``[NAME]``, ``[NUMBER]`` or ``[WORD]``.
    """

    detectors: Sequence[EntityDetector] = IDENTIFIER_DETECTORS
    generalise_from: float = 0.9
    remove_from: float = 0.99
    broader: Mapping[str, str] = field(default_factory=dict)
    hashes_per_broadcast: int = HASHES_PER_BROADCAST


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return all documents with sanitised ``text`` and the ``spans`` of the original text that were replaced.

    Each span has ``kind``, ``start``, ``end`` (zero-based code point offsets, end exclusive) and ``replacement``.
    Spans are sorted by start, then by detector order. Identifiers are replaced by their kind, e.g. ``[EMAIL]``.
    Disclosing terms (kind "term") are generalised or removed in every document, whether or not it mentions
    the entity. Overlapping spans are listed individually but merged for replacement.

    Null or empty text has no spans and is returned unchanged; long text is never truncated. Duplicate rows are
    all counted and sanitised identically, and ids may be null or non-unique. Other columns pass through, and
    empty input produces empty output.
    """
    corpus = Corpus(docs)
    workspace = Workspace(corpus.spark, "sanitisation")
    mention_docs = workspace.keep(
        _find_documents_with_mentions(corpus.keyed, policy.detectors)
    )
    mentions = mention_docs.select(*DOC_KEY, inline("mentions"))
    disclosing_terms = workspace.keep(
        _find_disclosing_terms(corpus.rows, mention_docs, policy)
    )

    blocks = iter_broadcast_blocks(
        disclosing_terms.select("term"), policy.hashes_per_broadcast
    )
    occurrences = union_by_name(
        workspace.keep(_find_term_occurrences(corpus.keyed, block)) for block in blocks
    )
    should_remove = col("disclosure") >= policy.remove_from
    term_spans = occurrences.join(disclosing_terms, "term").withColumns(
        {
            "rank": lit(len(policy.detectors)),
            "kind": lit("term"),
            "replacement": when(should_remove, "").otherwise(
                _generalise_term(col("word"), policy.broader)
            ),
        }
    )
    entity_spans = mentions.withColumn(
        "replacement", format_string("[%s]", upper("kind"))
    )
    spans = (
        union_by_name(
            df.select(*DOC_KEY, struct(*SPAN_FIELDS).alias("span"))
            for df in (entity_spans, term_spans)
        )
        .groupBy(*DOC_KEY)
        .agg(
            transform(
                sort_array(collect_set("span")), lambda span: span.dropFields("rank")
            ).alias("spans")
        )
    )
    text = when(col("spans").isNull(), col("text")).otherwise(
        _replace_spans(col("text"), col("spans"))
    )
    return corpus.result(
        join_annotations(corpus.keyed, spans), spans=or_empty_array("spans"), text=text
    )


def _hash_non_identifier_terms(text: Column, mentions: Column) -> Column:
    """Hash the distinct lower-case words in the text, excluding identifier mentions."""
    blank_spans = transform(
        mentions, lambda mention: mention.withField("replacement", lit(" "))
    )
    masked_text = when(size(mentions) > 0, _replace_spans(text, blank_spans)).otherwise(
        text
    )
    words = array_distinct(
        regexp_extract_all(lower(masked_text), lit(f"[{TERM_CHARACTERS}]+"), 0)
    )
    return transform(words, lambda word: xxhash64(word))


def _find_documents_with_mentions(
    docs: DataFrame, detectors: Sequence[EntityDetector]
) -> DataFrame:
    """Return distinct documents that mention an entity, with ``mentions``, ``terms`` and a row count (``copies``)."""

    def build_annotations(mentions: Column) -> Column:
        fields = struct(
            mentions.alias("mentions"),
            _hash_non_identifier_terms(col("text"), mentions).alias("terms"),
        )
        return when(size(mentions) > 0, array(fields))

    mention_docs = docs.select(
        *DOC_KEY, inline(let(find_mentions(col("text"), detectors), build_annotations))
    )
    return mention_docs.groupBy(*mention_docs.columns).agg(count("*").alias("copies"))


def _find_disclosing_terms(
    docs: DataFrame, mention_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each ``term`` hash with its maximum ``disclosure`` score, if that reaches ``generalise_from``."""
    doc_entities = mention_docs.select(
        *DOC_KEY, "copies", explode(array_distinct("mentions.entity")).alias("entity")
    )
    # Entities mentioned in exactly the same documents have identical co-occurrence counts. Group them into one
    # cohort, or a document such as a directory would produce the cross product of its addresses and words.
    cohort = bit_xor(xxhash64(*DOC_KEY)).alias("cohort")
    entity_stats = build_lookup_table(
        doc_entities, ["entity"], F.sum("copies").alias("with_entity"), cohort
    )
    cohorts = (
        doc_entities.join(entity_stats, "entity")
        .select(*DOC_KEY, "cohort", "with_entity")
        .distinct()
    )
    cooccurrences = (
        join_annotations(mention_docs.select(*DOC_KEY, "copies", "terms"), cohorts)
        .select("cohort", "with_entity", "copies", explode("terms").alias("term"))
        .groupBy("cohort", "with_entity", "term")
        .agg(F.sum("copies").alias("with_both"))
    )

    text = col("text")
    doc_terms = let(
        find_mentions(text, policy.detectors),
        lambda mentions: _hash_non_identifier_terms(text, mentions),
    )
    doc_freqs = (
        docs.select(explode(doc_terms).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    information_content = log(docs.count() / col("with_entity"))
    pmi = information_content + log(col("with_both") / col("with_term"))
    # Common words co-occur with nearly every entity. Equal counts give equal scores, so deduplicate before the join.
    distinct_counts = cooccurrences.select(
        "term", "with_both", "with_entity"
    ).distinct()
    return (
        distinct_counts.join(doc_freqs, "term")
        .groupBy("term")
        .agg(F.max(try_divide(pmi, information_content)).alias("disclosure"))
        .filter(col("disclosure") >= policy.generalise_from)
    )


def _find_term_occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return every ``word`` that matches a broadcast term, with its ``start`` and ``end`` offsets in the document."""

    def with_offsets(chunk_array: Column) -> Column:
        offsets = exclusive_scan(transform(chunk_array, length), operator.add)
        return zip_with(
            chunk_array,
            offsets,
            lambda text, pos: struct(text.alias("stretch"), pos.alias("offset")),
        )

    chunks = inline(
        let(regexp_extract_all("text", lit(CHUNK_PATTERN), 0), with_offsets)
    )
    # Each separator is one code point, so the length of the space-joined words up to this one gives its end offset.
    end = col("offset") + length(concat_ws(" ", F.slice("words", 1, col("number") + 1)))
    return (
        docs.select(*DOC_KEY, chunks)
        .withColumn("words", split("stretch", SEPARATOR_PATTERN))
        .select("*", posexplode_outer("words").alias("number", "word"))
        .withColumn("term", xxhash64(lower("word")))
        .join(terms, "term", "left_semi")
        .select(
            *DOC_KEY,
            "term",
            "word",
            (end - length("word")).alias("start"),
            end.alias("end"),
        )
    )


def _generalise_term(word: Column, hypernyms: Mapping[str, str]) -> Column:
    taxonomy = map_from_arrays(
        *(
            lit(list(terms)).cast("array<string>")
            for terms in (hypernyms, hypernyms.values())
        )
    )
    fallback = (
        when(word.rlike(r"\p{N}"), "[NUMBER]")
        .when(word.rlike(r"\A\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    return coalesce(try_element_at(taxonomy, lower(word)), fallback)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the given sorted spans in the text. Slicing uses UTF-32 for constant-time access by offset."""

    def slice_text(encoded: Column, start: Column, end: Column) -> Column:
        # Prepend a space so that a leading U+FEFF is not decoded as a byte order mark.
        padded = concat(
            encode(lit(" "), "UTF-32"),
            substr(encoded, 4 * start + 1, 4 * (end - start)),
        )
        return substr(decode(padded, "UTF-32"), lit(2))

    def apply_replacements(encoded: Column) -> Column:
        def build_segment(span: Column, max_prev_end: Column) -> Column:
            start = span["start"]
            return when(
                start >= max_prev_end,
                concat(slice_text(encoded, max_prev_end, start), span["replacement"]),
            )

        segments = zip_with(
            spans, exclusive_scan(spans["end"], greatest), build_segment
        )
        return concat_ws(
            "", segments, slice_text(encoded, array_max(spans["end"]), length(text))
        )

    return let(encode(text, "UTF-32"), apply_replacements)
