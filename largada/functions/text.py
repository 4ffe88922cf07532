"""Normalize whitespace and case, and derive matching keys from text."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    contains,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    rlike,
    substring_index,
    trim,
    when,
)

# Unicode whitespace plus the four separators U+001C-001F. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = (
    r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)
# Fast path: matching text has no whitespace other than U+0020. This check is three times as fast as regexp_replace.
PLAIN_SPACING_PATTERN = r"\A[\x20-\x7e\xa1-\x{167f}]*+\z"

# Placeholder team name that organizers use for unaffiliated athletes.
NO_TEAM = "avulso"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, preserving nulls."""
    return btrim(text, lit(WHITE_SPACE))


def strip_or_empty(text: Column | str) -> Column:
    """Trim whitespace, treating null as an empty string."""
    return coalesce(strip(text), lit(""))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim, preserving nulls."""
    is_single_spaced = rlike(text, lit(PLAIN_SPACING_PATTERN)) & ~contains(
        text, lit("  ")
    )
    return when(is_single_spaced, trim(text)).otherwise(
        trim(regexp_replace(text, WHITE_SPACE_PATTERN, " "))
    )


def name_key(name: Column | str) -> Column:
    """Build a matching key by normalizing case and whitespace. Accents are preserved; null becomes an empty string."""
    return coalesce(lower(squeeze(name)), lit(""))


def without_accents(text: Column | str) -> Column:
    """Apply NFD normalization and remove combining marks. Uses an Arrow UDF because Spark has no built-in for this."""

    @arrow_udf("string")
    def strip_accents(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFD"), r"[\x{300}-\x{36f}]", ""
        )

    return strip_accents(text)


def normalize_name(name: Column | str) -> Column:
    """Build a matching key by normalizing case and whitespace and removing accents with an Arrow UDF."""
    return without_accents(name_key(name))


def slug_key(slug: Column | str) -> Column:
    """Trim and lowercase a slug for matching, treating null as an empty string."""
    return lower(strip_or_empty(slug))


def slug_hash(slug: Column | str) -> Column:
    """Return the natural key of a race: the MD5 hex digest of its normalized slug."""
    return md5(slug_key(slug))


def slug_of_link(href: Column | str) -> Column:
    """Extract the last URL segment, ignoring leading and trailing slashes. The query and fragment are preserved."""
    return substring_index(btrim(href, lit("/")), "/", -1)
