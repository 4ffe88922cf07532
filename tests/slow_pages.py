"""Pure-Python reference extractor that builds and traverses a full element tree using the standard library."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import count
from urllib.parse import urljoin

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
MONTHS = "jan fev mar abr mai jun jul ago set out nov dez".split()


@dataclass(eq=False)
class Element:
    name: str
    attributes: dict
    ancestors: list
    content: list = field(default_factory=list)

    def has(self, *classes):
        return set(classes) <= set((self.attributes.get("class") or "").split())

    def below(self):
        for node in self.content:
            yield node
            if isinstance(node, Element) and node.name not in ("script", "style"):
                yield from node.below()

    def texts(self, tag, predicate, separator=" "):
        matches = [
            n
            for n in self.below()
            if isinstance(n, Element) and n.name == tag and predicate(n)
        ]
        return [
            " ".join(separator.join(t for t in e.below() if isinstance(t, str)).split())
            for e in matches
        ]

    def under(self, ancestor_class):
        return any(ancestor.has(ancestor_class) for ancestor in self.ancestors)


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [Element("", {}, [])]
        self.in_text = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.path.append(self.path[-1].content[-1])

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        self.path[-1].content.append(Element(tag, dict(attrs), list(self.path)))

    def handle_endtag(self, tag):
        self.in_text = False
        depths = [
            depth for depth, element in enumerate(self.path) if element.name == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        content = self.path[-1].content
        content.append(content.pop() + data if self.in_text else data)
        self.in_text = True


def parse_links(html, base_url="https://corridas.example", prefix="/evento/"):
    """Return two lists of (pos, url, element): all matching links, and the first occurrence of each URL."""
    anchors = [
        n
        for n in TreeBuilder(html or "").path[0].below()
        if isinstance(n, Element) and n.name == "a"
    ]
    anchors = [
        a for a in anchors if (a.attributes.get("href") or "").startswith(prefix)
    ]
    links = [
        (pos, urljoin(base_url, a.attributes["href"]), a)
        for pos, a in enumerate(anchors, 1)
    ]
    urls = [url for _, url, _ in links]
    return links, [link for link in links if urls.index(link[1]) == link[0] - 1]


def parse_cards(html):
    """Return the raw text and typed fields of each race card, deduplicated by URL."""
    cards = []
    for pos, url, anchor in parse_links(html)[1]:
        field_matches = {
            "name_text": anchor.texts("h2", lambda e: e.has("h5") or e.has("h6")),
            "year_text": anchor.texts("span", lambda e: e.under("card-header"), ""),
            "day_text": anchor.texts(
                "span", lambda e: e.under("card-body") and e.has("fw-bold", "fs-5"), ""
            ),
            "month_text": anchor.texts(
                "span", lambda e: e.under("card-body") and e.has("fw-bold", "fs-6"), ""
            ),
            "place_text": anchor.texts("p", lambda e: e.has("h6", "mb-1", "small")),
        }
        card = {name: next(iter(texts), None) for name, texts in field_matches.items()}
        card["distance_texts"] = anchor.texts("div", lambda e: e.has("kms"))
        slug = re.findall("[^/]+", anchor.attributes["href"])[-1]
        cards.append(
            {"pos": pos, "url": url, "slug": slug, **card, **_parse_card_fields(card)}
        )
    return cards


def _parse_card_fields(card):
    def parse_int(text):
        is_int32 = (
            text and re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        )
        return int(text) if is_int32 else None

    def parse_finisher_count(text):
        matches = re.findall(r"\| *([0-9.]+) *concluintes", text)
        digits = matches[0].replace(".", "") if matches else ""
        return int(digits) if digits and int(digits) < 2**63 else None

    month_abbr = card["month_text"] and card["month_text"].lower()
    month = MONTHS.index(month_abbr) + 1 if month_abbr in MONTHS else None
    date_parts = (parse_int(card["year_text"]), month, parse_int(card["day_text"]))
    place = (card["place_text"] or "").replace("&nbsp", " ")
    hyphen_indices = [
        i for i in range(1, len(place)) if re.match("- *[A-Z][A-Z]", place[i:])
    ]
    distance_matches = [
        (re.findall(r"(?<!\w)([0-9]+) ?k(?!\w)", text.lower()), text)
        for text in card["distance_texts"]
    ]
    return {
        "race_name": card["name_text"],
        **dict(zip(("race_year", "race_month", "race_day"), date_parts)),
        "month_abbr": month_abbr,
        "date_text": (
            None
            if None in date_parts
            else "-".join(str(p).zfill(w) for p, w in zip(date_parts, (4, 2, 2)))
        ),
        "city_name": (
            " ".join(place[: hyphen_indices[0]].split()) if hyphen_indices else None
        ),
        "state_code": (
            place[hyphen_indices[0] + 1 :].lstrip()[:2] if hyphen_indices else None
        ),
        "total_finishers": parse_finisher_count(place),
        "distances": [
            {"km": kms[0], "finishers": parse_finisher_count(text)}
            for kms, text in distance_matches
            if kms
        ]
        or None,
    }


def get_page_error(page):
    if page is None:
        return "missing"
    if (page["http_status"] or 200) >= 400:
        return "http_error"
    return None if 'href="/evento/' in (page["html"] or "") else "no_races"


def walk_pages(pages, limit=None):
    """Yield the consecutive valid pages of each crawl in order, using the latest fetch of each page.

    With ``limit``, read at most pages 1 to ``limit``. Otherwise, start at page 0 and skip any crawl
    that stops on an HTTP error.
    """
    crawls = defaultdict(dict)
    for page in sorted(pages, key=lambda page: page["fetch_id"]):
        crawls[page["crawl_id"]][page["page_no"]] = page
    for _, crawl_pages in sorted(crawls.items()):
        start = 0 if limit is None else 1
        stop = next(
            page_no
            for page_no in count(start)
            if get_page_error(crawl_pages.get(page_no))
        )
        if limit is not None:
            yield from (
                crawl_pages[page_no] for page_no in range(start, min(stop, limit + 1))
            )
        elif get_page_error(crawl_pages.get(stop)) != "http_error":
            yield from (crawl_pages[page_no] for page_no in range(start, stop))


def parse_records(pages):
    return [page | card for page in pages for card in parse_cards(page["html"])]
