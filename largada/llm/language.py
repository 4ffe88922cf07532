"""Language identification by Bayesian fusion of a document's text, declared language and host.

    P(language | all) ~ P(text | language) P(declared | language) P(language | host)

The text model is naive Bayes over letter trigrams, trained on the rows that declare a language. The host prior
is the language distribution of the host's *other* documents, smoothed towards the rest of its domain, the rest
of its top-level domain (TLD), and the corpus. The likelihood dominates for long texts, while short texts rely
more on the prior.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from largada.llm import arrays
from largada.llm.corpus import Corpus
from largada.llm.expressions import let, or_empty
from largada.llm.salting import HotKeySalter
from largada.operators.groups import prevent_filter_pushdown, build_lookup_table
from largada.sources.workspace import Workspace

UNDETERMINED = "und"
BUCKET_BITS = 16
NUM_BUCKETS = 2**BUCKET_BITS
# Weight of the uniform distribution mixed into each language's trigram probabilities.
NOISE = 0.01
# Texts with at least this many trigrams get equal training weight, so one huge text cannot dominate its language.
FULL_TEXT_TRIGRAMS, TEXT_WEIGHT = 2**10, 2**30
LETTER_BYTE_LOOKUP = np.array(
    [code if code > 127 or chr(code).isalpha() else 0 for code in range(256)], np.uint8
)
# Country-code TLDs, keyed by an official language of the country.
COUNTRY_TLDS_BY_LANGUAGE = {
    "de": ("at", "ch", "de", "li"),
    "en": ("au", "ca", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy"),
    "fr": ("be", "ca", "ch", "fr", "lu"),
    "it": ("ch", "it"),
    "ja": ("jp",),
    "nl": ("be", "nl"),
    "pl": ("pl",),
    "pt": ("ao", "br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and filter settings for language identification.

    A declared language is correct with probability ``declared_accuracy``. A country-code TLD multiplies the odds
    of its languages by ``suffix_odds``. Each level of the host hierarchy inherits ``smoothing`` pseudo-counts
    from its parent. The text model covers the ``max_languages`` most frequently declared languages, which bounds
    the broadcast size (256 kB per language), and trains on a hash sample of about ``training_rows`` rows per
    language. A document is kept if its language reaches ``min_confidence`` and is in ``wanted`` (default: all).
    """

    declared_accuracy: float = 0.9
    suffix_odds: float = 10.0
    smoothing: float = 10.0
    max_languages: int = 200
    training_rows: int = 20_000
    min_confidence: float = 0.65
    wanted: Sequence[str] | None = None


def identify_languages(
    docs: DataFrame,
    declared: str = "lang",
    address: str | None = "source",
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return all documents with their most probable ``language``, its ``confidence``, and a ``kept`` flag.

    ``declared`` names a column of language tags such as "pt-BR", and ``address`` a column of URLs or host names.
    A text that fits no known language better than random letters is labelled "und" and not kept. If no row
    declares a language, there is no training data: all rows are "und", and are kept unless ``wanted`` excludes
    them.

    A text that is null, empty or has no letters is "und" with confidence 0 and is never kept. Texts are never
    truncated. Null or unknown declarations are ignored, and null addresses are grouped as one host. Ties are
    broken alphabetically by language. Duplicate rows are all counted and get the same result; ids do not affect
    it. Other columns pass through, and empty input returns an empty DataFrame.
    """
    corpus = Corpus(docs)
    language_tag = regexp_substr(
        lower(trim(corpus.column(declared).cast("string"))),
        lit(r"\A[a-z]{2,8}+(?![a-z])"),
    )
    rows = corpus.rows.withColumns(
        {
            "declared": language_tag,
            "host": _extract_host(corpus.column(address).cast("string")),
        }
    )
    known_languages, log_probabilities = _train_text_model(rows, fusion)
    languages = [*known_languages, UNDETERMINED]
    model = corpus.spark.sparkContext.broadcast(log_probabilities)
    log_likelihoods_udf = arrays.make_text_udf(
        lambda texts: _compute_log_likelihoods(texts, model.value), "array<double>"
    )
    scored = rows.withColumn("fit", log_likelihoods_udf("text"))

    has_letters = col("fit")[len(known_languages)] < 0
    votes = scored.select(
        "host", when(has_letters, _softmax(col("fit"))).alias("votes")
    )
    hosts = _aggregate_host_votes(
        votes, languages, fusion, Workspace(corpus.spark, "language")
    )
    salter = HotKeySalter(hosts, ["host"], "host_rows")
    with_host_votes = salter.join(
        prevent_filter_pushdown(scored, "fit"), hosts, xxhash64("doc_id", "fit"), "left"
    )
    with_posterior = prevent_filter_pushdown(
        with_host_votes.withColumn("posterior", _compute_posterior(languages, fusion)),
        "posterior",
    )

    best_language = element_at(
        lit(languages), array_position("posterior", array_max("posterior")).cast("int")
    )
    language = when(has_letters, best_language).otherwise(UNDETERMINED)
    confidence = when(has_letters, array_max("posterior")).otherwise(0.0)
    allowed_languages = (
        (known_languages or languages) if fusion.wanted is None else list(fusion.wanted)
    )
    is_kept = (
        has_letters
        & language.isin(allowed_languages)
        & (confidence >= fusion.min_confidence)
    )
    return corpus.result(
        with_posterior, language=language, confidence=confidence, kept=is_kept
    )


def convert_pages_to_documents(pages: DataFrame) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to ``doc_id``, ``url``, visible ``text`` and declared ``lang``."""
    hidden_pattern = r"<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    visible_text = regexp_replace(
        "html", rf"(?is){hidden_pattern}|<[^<>]*+>|&#?\w++;", " "
    )
    declared = regexp_extract(
        "html", r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z-]+)""", 1
    )
    return pages.select(
        col("page_id").alias("doc_id"),
        "url",
        visible_text.alias("text"),
        declared.alias("lang"),
    )


def _extract_host(address: Column) -> Column:
    return regexp_extract(
        lower(or_empty(address)),
        r"\A(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the byte trigram centred on each letter byte, and the trigram count per text."""
    data, offsets = arrays.get_bytes_and_offsets(pc.utf8_lower(texts))
    letters = LETTER_BYTE_LOOKUP.take(data)
    padded = np.insert(letters, offsets, 0).astype(np.uint32)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[padded[1:-1] != 0]
    counts = np.diff(offsets - np.searchsorted(np.flatnonzero(letters == 0), offsets))
    return (
        trigrams * np.uint32(arrays.GOLDEN_RATIO_64 >> np.uint64(32))
        >> (32 - BUCKET_BITS)
    ).astype(np.intp), counts


def _train_text_model(
    rows: DataFrame, fusion: FusionConfig
) -> tuple[list[str], np.ndarray]:
    """Train the trigram model and return its sorted languages and their log probabilities per bucket."""
    declared_counts = (
        rows.filter(col("declared") != UNDETERMINED).groupBy("declared").count()
    )
    rows_per_language = dict(
        sorted(
            declared_counts.orderBy(desc("count"), "declared").take(
                fusion.max_languages
            )
        )
    )
    num_cells = len(rows_per_language) * NUM_BUCKETS
    counts = np.zeros(num_cells)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_cells, np.int64)
        for chunk in arrays.chunk_batches(batches):
            buckets, lengths = _hash_trigrams(chunk["text"])
            weights = np.repeat(
                TEXT_WEIGHT // np.clip(lengths, FULL_TEXT_TRIGRAMS, TEXT_WEIGHT),
                lengths,
            )
            np.add.at(
                totals,
                np.repeat(chunk["language"].to_numpy() * NUM_BUCKETS, lengths)
                + buckets,
                weights,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    if rows_per_language:
        partial_counts = _sample_training_rows(
            rows, rows_per_language, fusion
        ).mapInArrow(count_trigrams, "cell long, count long")
        total_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    counts = counts.reshape(len(rows_per_language), NUM_BUCKETS)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return list(rows_per_language), np.log(
        (1 - NOISE) * frequencies + NOISE / NUM_BUCKETS
    ).astype(np.float32)


def _sample_training_rows(
    rows: DataFrame, rows_per_language: Mapping[str, int], fusion: FusionConfig
) -> DataFrame:
    labelled = rows.select(
        "text",
        (array_position(lit(list(rows_per_language)), col("declared")) - 1).alias(
            "language"
        ),
    )
    row_count = get(lit(list(rows_per_language.values())), col("language").cast("int"))
    return labelled.filter(pmod(xxhash64("text"), row_count) < fusion.training_rows)


def _compute_log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> pa.Array:
    """Return each text's log likelihood under every known language, followed by a uniform baseline.

    Trigrams overlap, so each is weighted by one third.
    """
    buckets, counts = _hash_trigrams(texts)
    has_trigrams = counts > 0
    starts = (np.cumsum(counts) - counts)[has_trigrams]
    sums = np.zeros((len(texts), len(log_probabilities) + 1))
    for language_index, bucket_log_probs in enumerate(log_probabilities):
        sums[has_trigrams, language_index] = np.add.reduceat(
            bucket_log_probs.take(buckets), starts
        )
    sums[:, -1] = -math.log(NUM_BUCKETS) * counts
    return arrays.to_list_array(
        pa.array(sums.ravel() / 3), np.full(len(texts), sums.shape[1])
    )


def _normalize_weights(weights: Column, total: float) -> Column:
    def scale(weights: Column) -> Column:
        factor = total / aggregate(weights, lit(0.0), lambda acc, x: acc + x)
        return let(
            factor, lambda factor: transform(weights, lambda weight: weight * factor)
        )

    return let(weights, scale)


def _softmax(logits: Column) -> Column:
    def shifted_exp(logits: Column) -> Column:
        return let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
        )

    return _normalize_weights(let(logits, shifted_exp), 1.0)


def _compute_posterior(languages: list[str], fusion: FusionConfig) -> Column:
    """Compute the posterior from ``fit``, ``declared`` and ``host_votes``, excluding the document's own vote."""
    prior = zip_with(
        "host_votes",
        _softmax(col("fit")),
        lambda total, own_vote: greatest(total - own_vote, lit(1e-9)),
    )
    odds = (
        fusion.declared_accuracy
        * max(len(languages) - 1, 1)
        / (1 - fusion.declared_accuracy)
    )
    declared = transform(
        lit(languages), lambda name: when(name == col("declared"), odds).otherwise(1)
    )
    log_weights = zip_with(
        prior,
        declared,
        lambda prior_weight, declared_odds: log(prior_weight * declared_odds),
    )
    return _softmax(
        zip_with(
            "fit",
            log_weights,
            lambda log_likelihood, log_weight: log_likelihood + log_weight,
        )
    )


def _aggregate_host_votes(
    votes: DataFrame, languages: list[str], fusion: FusionConfig, workspace: Workspace
) -> DataFrame:
    """Return the row count and language votes per ``host``, including pseudo-counts from its parent levels."""
    vote_sums = array(
        *(zeroifnull(F.sum(col("votes")[index])) for index in range(len(languages)))
    )
    domain = regexp_extract(
        "host",
        r"(?:\A|\.)([^.]*\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*))\z",
        1,
    )
    levels = {
        "domain": coalesce(nullif(domain, lit("")), "host"),
        "suffix": regexp_extract("host", r"\.([a-z]+)\z", 1),
    }
    host_totals = votes.groupBy("host").agg(
        vote_sums.alias("votes"), F.count("*").alias("host_rows")
    )
    hosts = workspace.keep(host_totals.withColumns(levels))
    corpus_prior = [
        (count + 1)
        * when(
            col("suffix").isin(*COUNTRY_TLDS_BY_LANGUAGE.get(language, ())),
            fusion.suffix_odds,
        ).otherwise(1.0)
        for language, count in zip(languages, hosts.agg(vote_sums).first()[0])
    ]

    def smooth_votes(votes: Column, parent: Column) -> Column:
        return zip_with(
            votes,
            _normalize_weights(parent, fusion.smoothing),
            lambda observed, pseudo_count: observed + pseudo_count,
        )

    prior = array(*corpus_prior)
    for level, child_level in itertools.pairwise(
        ("suffix_votes", "domain_votes", "votes")
    ):
        prior = smooth_votes(
            zip_with(
                level,
                child_level,
                lambda total, child: greatest(total - child, lit(0.0)),
            ),
            prior,
        )
    return workspace.keep(
        hosts.join(
            build_lookup_table(hosts, ["domain"], vote_sums.alias("domain_votes")),
            "domain",
        )
        .join(
            build_lookup_table(hosts, ["suffix"], vote_sums.alias("suffix_votes")),
            "suffix",
        )
        .select(
            "host", "host_rows", smooth_votes(col("votes"), prior).alias("host_votes")
        )
    )
