"""Extract links and their text fields from possibly malformed HTML.

Column expressions cannot express element nesting, so this step runs in Python on Arrow batches.
It returns plain text and leaves casting and validation to the JVM.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from html import unescape
from html.entities import html5
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

# Serialize this module with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum markup parsed at once, since parsed pages take many times their size as Python objects.
SLICE_BYTES = 2**20
# Spark puts 10,000 rows in an Arrow batch. Chunking pages into rows of this size keeps a batch near 10 MB.
CHUNK_BYTES = 2**10
# A script, comment or inline image is a single tag of unbounded length, so the cache also limits tag length.
TAG_CACHE_SIZE = 4096
MAX_CACHED_TAG_LENGTH = 512

# The HTML elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The body of a start tag, where a quoted value may contain ">".
_TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|)[^>=]*+)*+"""
_RAW_TEXT_TEMPLATE = r"(?i:{0})(?=[\s/>]){1}(?<!/)>.*?(?:</(?i:{0})(?=[\s/>])[^>]*>|\Z)"
# Matches any non-text token: an end tag, a whole script or style, a start tag, a comment or a declaration.
# Each also matches when truncated by the end of the page, so no input is scanned twice.
MARKUP_PATTERN = re.compile(
    r"(<(?:/[^>]*+>?"
    rf"|{_RAW_TEXT_TEMPLATE.format('script', _TAG_BODY_PATTERN)}|{_RAW_TEXT_TEMPLATE.format('style', _TAG_BODY_PATTERN)}"
    rf"|[a-zA-Z]{_TAG_BODY_PATTERN}>?|!--.*?(?:-->|\Z)|[!?][^>]*>?))",
    re.DOTALL | re.ASCII,
)
TAG_NAME_PATTERN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)", re.ASCII)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
ENTITY_PATTERN = re.compile(r"&(#\w+;?|\w+[;=]?)", re.ASCII)
# Python rejects integers with thousands of digits. Eight digits are enough to exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")
# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
URL_PARTS_PATTERN = re.compile(
    r"([^:/?#]+:|)(//[^/?#]*|)([^?#]*)(\?[^#]*|)(.*)", re.DOTALL
)


class Selector(NamedTuple):
    """Matches elements by tag name, all of ``classes`` and, optionally, an ancestor with class ``inside``."""

    element: str
    classes: tuple[str, ...] = ()
    inside: str | None = None


class TextField(NamedTuple):
    """Text to extract from a link's first descendant matching any selector, or from all matches if ``every``."""

    name: str
    selectors: tuple[Selector, ...]
    joiner: str = " "
    every: bool = False


class _TagCache(dict):
    """Cache that parses tags on a miss. Stores only short tags and is cleared when full."""

    def __init__(self, parse_tag: Callable[[str], tuple]):
        self._read = parse_tag

    def __missing__(self, markup: str) -> tuple:
        tag = self._read(markup)
        if len(markup) <= MAX_CACHED_TAG_LENGTH:
            if len(self) == TAG_CACHE_SIZE:
                self.clear()
            self[markup] = tag
        return tag


def find_links(
    pages: DataFrame, prefix: str, fields: Sequence[TextField] = ()
) -> DataFrame:
    """Find the ``<a>`` elements of each page whose href starts with the prefix.

    Replaces the ``html`` and ``base_url`` columns with ``link_count`` and ``links``, an array of ``pos``
    (1-based, in start-tag order), ``href``, resolved ``url`` and the fields. Duplicate URLs within a page
    are counted, but only the first is listed. Pages are independent, so no shuffle is needed.
    """
    link_schema = (
        StructType()
        .add("pos", IntegerType())
        .add("href", StringType())
        .add("url", StringType())
    )
    for field in fields:
        link_schema.add(
            field.name, ArrayType(StringType()) if field.every else StringType()
        )
    passthrough_schema = StructType(
        [column for column in pages.schema if column.name not in ("html", "base_url")]
    )
    links_type = to_arrow_type(ArrayType(link_schema))
    selectors = [
        (field_idx, selector)
        for field_idx, field in enumerate(fields)
        for selector in field.selectors
    ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Listings repeat the same few tags, so nearly every lookup is a cache hit.
        parse_tag = _TagCache(partial(_parse_tag, prefix, selectors)).__getitem__
        for batch, documents in _reassemble_pages(batches):
            parsed_pages = [
                _extract_page_links(html, base_url, parse_tag, fields)
                for html, base_url in documents
            ]
            yield (
                batch.append_column(
                    "link_count",
                    pa.array([count for count, _ in parsed_pages], pa.int32()),
                )
                .append_column(
                    "links", pa.array([links for _, links in parsed_pages], links_type)
                )
                .drop_columns(["html", "base_url"])
            )

    return _chunk_pages(pages).mapInArrow(
        parse_batches,
        passthrough_schema.add("link_count", IntegerType()).add(
            "links", ArrayType(link_schema)
        ),
    )


def resolve_url(base_url: str, href: str) -> str:
    """Resolve a link per RFC 3986. Unlike ``urljoin``, this preserves empty queries, tabs and letter case."""
    base_scheme, base_host, base_path, base_query, _ = URL_PARTS_PATTERN.match(
        base_url
    ).groups()
    scheme, host, path, query, fragment = URL_PARTS_PATTERN.match(href).groups()
    if not scheme and not host:
        host = base_host
        if not path:
            path, query = base_path, query or base_query
        elif not path.startswith("/"):
            path = f"{base_path.rpartition('/')[0]}/{path}"
    if "/." in path:
        root, *segments = path.split("/")
        resolved_segments = []
        for segment in segments:
            if segment == "..":
                del resolved_segments[-1:]
            elif segment != ".":
                resolved_segments.append(segment)
        path = "/".join(
            [root, *resolved_segments, ""]
            if segments[-1] in (".", "..")
            else [root, *resolved_segments]
        )
    return f"{scheme or base_scheme}{host}{path}{query}{fragment}"


def _chunk_pages(pages: DataFrame) -> DataFrame:
    """Split each page into consecutive rows of up to ``CHUNK_BYTES`` of markup. Only the last has a ``base_url``.

    Spark's own byte limit for Arrow batches could only be lowered for the caller's entire session.
    """

    def split_into_chunks(html: Column) -> Column:
        size = length(html)
        chunk_size = lit(CHUNK_BYTES)
        return transform(
            sequence(lit(1), greatest(size, lit(1)), chunk_size),
            lambda pos: struct(
                html.substr(pos, chunk_size).alias("piece"),
                (pos > size - chunk_size).alias("is_last"),
            ),
        )

    # A binary column is copied on every read, i.e. once per chunk. Binding it to a lambda argument avoids that.
    chunks = transform(
        array(coalesce("html", lit("")).cast("binary")), split_into_chunks
    )[0]
    base_url = when(col("html.is_last"), coalesce("base_url", lit("")))
    return pages.withColumn("html", explode(chunks)).withColumns(
        {"html": col("html.piece"), "base_url": base_url}
    )


def _reassemble_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[str, str]]]]:
    """For each batch slice, yield the final-chunk rows along with those pages' full markup and base URLs."""
    buffer = bytearray()
    for batch in chain.from_iterable(map(_slice_batch, batches)):
        documents = []
        for chunk, base_url in zip(
            batch["html"].cast(pa.binary()).to_pylist(), batch["base_url"].to_pylist()
        ):
            buffer += chunk or b""
            if base_url is not None:
                documents.append((buffer.decode(), base_url))
                buffer.clear()
        yield batch.filter(batch["base_url"].is_valid()), documents


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with at most ``SLICE_BYTES`` of markup. An oversized row gets its own slice."""
    start, slice_size = 0, 0
    for row_idx, row_size in enumerate(pc.binary_length(batch["html"]).to_pylist()):
        slice_size += row_size or 0
        if slice_size > SLICE_BYTES and row_idx > start:
            yield batch.slice(start, row_idx - start)
            start, slice_size = row_idx, row_size or 0
    yield batch.slice(start)


def _parse_tag(
    prefix: str, selectors: list[tuple[int, Selector]], markup: str
) -> tuple[str | None, tuple | None]:
    """Return a tag's name and, for a start tag, ``(candidate_fields, scope, href, is_empty)``.

    Both are None for a comment. ``candidate_fields`` lists the fields the element may populate, each with its
    required ancestor class. ``scope`` holds the ancestor classes the element provides to its descendants.
    """
    name_match = TAG_NAME_PATTERN.match(markup)
    name = name_match[2].lower() if name_match and markup.endswith(">") else None
    if name is None or name_match[1] or name in ("script", "style"):
        return name, None
    attr_matches = ATTRIBUTE_PATTERN.findall(markup, name_match.end(), len(markup) - 1)
    attributes = {
        key.lower(): double or single or unquoted
        for key, double, single, unquoted in attr_matches
    }
    classes = set(_unescape_attribute(attributes.get("class", "")).split())
    candidate_fields = [
        (idx, s.inside)
        for idx, s in selectors
        if s.element == name and classes.issuperset(s.classes)
    ]
    scope = {selector.inside for _, selector in selectors if selector.inside in classes}
    href = (
        _unescape_attribute(attributes["href"])
        if name == "a" and "href" in attributes
        else None
    )
    value_ends_with_slash = bool(attr_matches) and attr_matches[-1][3].endswith("/")
    is_empty = name in VOID_ELEMENTS or (
        markup.endswith("/>") and not value_ends_with_slash
    )
    return name, (
        candidate_fields,
        scope,
        href if href is not None and href.startswith(prefix) else None,
        is_empty,
    )


def _unescape_text(text: str) -> str:
    """Decode HTML entities in text. Invalid numeric references of any length become U+FFFD."""
    return unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text)


def _unescape_attribute(value: str) -> str:
    """Decode HTML entities in an attribute. Only complete entity names match, so '?a=1&region=2' is preserved."""
    if "&" not in value:
        return value
    return ENTITY_PATTERN.sub(
        lambda m: _unescape_text(m[0]) if m[1][0] == "#" or m[1] in html5 else m[0],
        value,
    )


def _extract_page_links(
    html: str, base_url: str, parse_tag: Callable, fields: Sequence[TextField]
) -> tuple[int, list]:
    """Return a page's total link count and the values of the first link to each URL."""
    tokens = MARKUP_PATTERN.split(html)
    links, matches, end_indices = _find_elements(tokens, parse_tag, len(fields))

    def extract_text(element: int, separator: str) -> str:
        text_nodes = tokens[element + 1 : end_indices[element] : 2]
        raw_text = separator.join(text_nodes)
        return " ".join(
            (
                separator.join(map(_unescape_text, text_nodes))
                if "&" in raw_text
                else raw_text
            ).split()
        )

    first_by_url = {}
    for pos, (token_idx, href) in enumerate(links, 1):
        url = resolve_url(base_url, href)
        if url in first_by_url:
            continue
        values = [pos, href, url]
        for (_, _, separator, match_all), elements in zip(fields, matches):
            start, stop = bisect_left(elements, token_idx + 1), bisect_left(
                elements, end_indices[token_idx]
            )
            if match_all:
                values.append(
                    [
                        extract_text(element, separator)
                        for element in elements[start:stop]
                    ]
                )
            else:
                values.append(
                    extract_text(elements[start], separator) if start < stop else None
                )
        first_by_url[url] = tuple(values)
    return len(links), list(first_by_url.values())


def _find_elements(
    tokens: list[str], parse_tag: Callable, field_count: int
) -> tuple[list, list, list]:
    """Return the links, the elements matching each field, and each element's end index.

    Tokens alternate between text and markup, and an element is identified by the index of its start tag. An end
    tag closes the nearest open element of that name and its descendants; unclosed elements extend to the page end.
    """
    end_indices = [len(tokens)] * len(tokens)
    links = []
    matches = [[] for _ in range(field_count)]
    open_elements = []
    open_count = defaultdict(int)
    scope = frozenset()
    for token_idx, (name, start_tag) in zip(
        range(1, len(tokens), 2), map(parse_tag, tokens[1::2])
    ):
        if start_tag is not None:
            candidate_fields, element_scope, href, is_empty = start_tag
            if href is not None:
                links.append((token_idx, href))
            for field_idx, ancestor_class in candidate_fields:
                if (
                    ancestor_class is None or ancestor_class in scope
                ) and token_idx not in matches[field_idx][-1:]:
                    matches[field_idx].append(token_idx)
            if is_empty:
                end_indices[token_idx] = token_idx
            else:
                open_elements.append((name, token_idx, scope))
                open_count[name] += 1
                scope = scope | element_scope if element_scope else scope
        elif open_count[name]:
            closed_name = None
            while closed_name != name:
                closed_name, start_idx, scope = open_elements.pop()
                open_count[closed_name] -= 1
                end_indices[start_idx] = token_idx
    return links, matches, end_indices
