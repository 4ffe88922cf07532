"""Race card layout of a listing site. Extracting from another site only requires a new ``Site``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from largada.operators.markup import Selector, TextField

# Selectors for a card's text fields. Inline tags may split date parts, so their fragments are joined without spaces.
CARD_FIELDS = (
    TextField("name_text", (Selector("h2", ("h5",)), Selector("h2", ("h6",)))),
    TextField("year_text", (Selector("span", inside="card-header"),), joiner=""),
    TextField(
        "day_text",
        (Selector("span", ("fw-bold", "fs-5"), inside="card-body"),),
        joiner="",
    ),
    TextField(
        "month_text",
        (Selector("span", ("fw-bold", "fs-6"), inside="card-body"),),
        joiner="",
    ),
    TextField("place_text", (Selector("p", ("h6", "mb-1", "small")),)),
    TextField("distance_texts", (Selector("div", ("kms",)),), every=True),
)


@dataclass(frozen=True)
class Site:
    """Extraction settings. A card is a link whose href starts with ``card_prefix``, resolved against ``base_url``."""

    base_url: str = "https://corridas.example"
    card_prefix: str = "/evento/"
    card_fields: tuple[TextField, ...] = CARD_FIELDS

    def has_marker(self, html: Column) -> Column:
        """Check whether a page lists races, using a cheap substring match on the unparsed HTML.

        This also matches inside comments and scripts and misses single-quoted links, so the result can
        disagree with the parsed cards.
        """
        return coalesce(html.contains(f'href="{self.card_prefix}'), lit(False))


DEFAULT_SITE = Site()
