"""Detect direct identifiers (PII) in text with regexes and validators, using built-in column expressions.

The patterns never backtrack into or start inside a run of characters, so matching takes linear time on any text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from largada.llm.expressions import let, or_empty_array, exclusive_scan

TERM_CHARACTERS = r"\p{L}\p{N}\p{M}"


@dataclass(frozen=True)
class EntityDetector:
    """Detection rules for one kind of protected entity.

    Mentions are the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``. Mentions with the
    same ``identity`` refer to the same entity. ``clue`` is a cheap prefilter regex; texts that do not match it
    are skipped.
    """

    kind: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(_extract_digits(match)), ""), luhn_value)
    return length(_extract_digits(match)).between(14, 19) & (
        aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


IDENTIFIER_DETECTORS = (
    EntityDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _has_valid_octets,
    ),
    EntityDetector(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number, _extract_digits
    ),
    EntityDetector(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "", _is_phone_number, _extract_digits
    ),
)


def find_mentions(
    text: Column, detectors: Sequence[EntityDetector] = IDENTIFIER_DETECTORS
) -> Column:
    """Return the mentions in a text, sorted by start offset and then by detector order.

    Each mention has ``start`` and ``end`` (zero-based code point offsets, end exclusive), its detector's
    ``rank`` and ``kind``, and its ``entity``. Mentions of different kinds may overlap. Null text returns an
    empty array.
    """
    mentions_by_detector = (
        or_empty_array(_find_detector_mentions(text, detector, rank))
        for rank, detector in enumerate(detectors)
    )
    return sort_array(concat(*mentions_by_detector))


def _find_detector_mentions(
    text: Column, detector: EntityDetector, rank: int
) -> Column:
    """Find one detector's mentions, deriving offsets from the lengths of the matches and the gaps between them."""

    def build_mentions(matches: Column, gaps: Column) -> Column:
        def build_mention(gap_start: Column, index: Column) -> Column:
            start = gap_start + length(gaps[index])
            mention = struct(
                start.alias("start"),
                lit(rank).alias("rank"),
                (start + length(matches[index])).alias("end"),
                lit(detector.kind).alias("kind"),
                concat(
                    lit(f"{detector.kind}:"), detector.identity(matches[index])
                ).alias("entity"),
            )
            return when(detector.is_valid(matches[index]), mention)

        strides = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return F.filter(
            transform(exclusive_scan(strides, operator.add), build_mention), isnotnull
        )

    def locate_matches(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, detector.pattern),
                lambda gaps: build_mentions(matches, gaps),
            ),
        )

    mentions = let(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)
    return when(text.rlike(detector.clue), mentions) if detector.clue else mentions
