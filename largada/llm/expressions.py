"""Column expressions for full texts and large arrays that run in near-linear time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    concat,
    element_at,
    flatten,
    lit,
    regexp_count,
    sequence,
    sha2,
    size,
    split,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ITEMS_PER_BLOCK = 128


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def or_empty_array(items: Column | str) -> Column:
    return coalesce(items, array())


def count_words(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(or_empty(text), lit(WORD_PATTERN)).cast("long")


def sha256(text: Column | str) -> Column:
    """Return the SHA-256 digest of the UTF-8 bytes as lowercase hex, treating null as an empty string."""
    return sha2(or_empty(text), 256)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), body)[0]


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the items at the given 0-based positions from a non-empty array."""

    def select_remaining(items: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(items) - 1), positions)
        return transform(remaining_positions, lambda position: items[position])

    return let(items, select_remaining)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines with the given 0-based numbers. The text is unchanged if ``line_numbers`` is null."""
    filtered_text = array_join(remove_positions(split(text, "\n"), line_numbers), "\n")
    return when(line_numbers.isNull(), text).otherwise(filtered_text)


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix sum or maximum of an array of non-negative integers, starting from 0.

    Appending to an array copies it, so the scan is computed in small blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        totals = aggregate(
            items,
            array(initial),
            lambda acc, item: concat(acc, array(combine(element_at(acc, -1), item))),
        )
        return F.slice(totals, 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        block_starts = sequence(lit(1), size(items) + 1, lit(ITEMS_PER_BLOCK))
        return transform(
            block_starts, lambda start: F.slice(items, start, ITEMS_PER_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(
                block, lit(0), lambda acc, item: combine(acc, item)
            ),
        )
        return let(
            scan(totals, lit(0)),
            lambda prefixes: flatten(zip_with(blocks, prefixes, scan)),
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
