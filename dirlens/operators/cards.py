"""Tool cards from listing pages.

A card is an anchor whose raw href contains the item marker; its fields come from the
anchor's descendants and text. Every field is computed inside the page's own row with
array functions, then the cards are exploded, so no card row ever carries its page's
element array and nothing here shuffles.
"""

from __future__ import annotations

import re
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirlens.functions import elements as E
from dirlens.functions.joins import broadcast_if_small
from dirlens.functions.text import (
    BADGES,
    COMMA,
    PAREN_INT_PATTERN,
    PRICING_WORDS,
    RATING_PATTERN,
    first_group,
    strip_one_hash,
    title_case,
)
from dirlens.site import DEFAULT_SITE, SiteProfile

# The card fields in the order the listing rows and exports show them.
# Kept with the page facts besides the card fields: the tag labels as a list, for the
# typed catalog (joined text cannot be split back, since labels are not escaped).
FACT_FIELDS_EXTRA = ["tag_items"]

CARD_FIELDS = [
    "name",
    "description",
    "tags",
    "logo_url",
    "rating",
    "review_count",
    "pricing",
    "badge",
    "external_url",
]


def _first_text(text: Column, arr: Column) -> Column:
    return E.let(E.first(arr), lambda el: F.when(el.isNull(), F.lit("")).otherwise(E.trimmed_text_of(text, el)))


def _card_field_builders(site: SiteProfile) -> dict[str, Callable[[Column, Column, Column, Column], Column]]:
    """Field name -> f(text, elements, card, card_text) giving that field for one card."""

    def name(text, elements, card, card_text):
        d = E.descendants(elements, card)
        return _first_text(
            text,
            F.filter(
                d,
                lambda e: e["tag"].isin("h3", "h2") | E.has_class_part(e, "title") | E.has_class_part(e, "name"),
            ),
        )

    def description(text, elements, card, card_text):
        d = E.descendants(elements, card)
        found = _first_text(text, F.filter(d, lambda e: (e["tag"] == "p") | E.has_class_part(e, "desc")))
        return F.substring(found, 1, 500)

    def tag_items(text, elements, card, card_text):
        d = E.descendants(elements, card)
        labels = F.transform(
            F.filter(d, lambda e: E.href_contains(e, site.category_marker)),
            lambda e: strip_one_hash(E.trimmed_text_of(text, e)),
        )
        return F.filter(labels, lambda t: t != "")

    def tags(text, elements, card, card_text):
        return F.array_join(tag_items(text, elements, card, card_text), COMMA)

    def logo_url(text, elements, card, card_text):
        def from_img(img):
            resolved = F.when(F.coalesce(E.attr(img, "src"), F.lit("")) != "", img["abs_url"])
            return F.when(img.isNull(), F.lit("")).otherwise(F.coalesce(resolved, E.attr(img, "data-src"), F.lit("")))

        return E.let(E.first(F.filter(E.descendants(elements, card), lambda e: e["tag"] == "img")), from_img)

    def external_url(text, elements, card, card_text):
        link = E.first(F.filter(E.descendants(elements, card), lambda e: E.href_contains(e, site.referral_marker)))
        return F.coalesce(link["abs_url"], F.lit(""))

    def rating(text, elements, card, card_text):
        return first_group(card_text, RATING_PATTERN)

    def review_count(text, elements, card, card_text):
        return first_group(card_text, PAREN_INT_PATTERN)

    def pricing(text, elements, card, card_text):
        # Each candidate's trimmed text is computed once, then tested with one pattern.
        words = "|".join(re.escape(w) for w in PRICING_WORDS)
        spans = F.filter(E.descendants(elements, card), lambda e: e["tag"].isin("span", "div"))
        texts = F.transform(spans, lambda e: E.trimmed_text_of(text, e))
        hits = F.filter(texts, lambda t: (F.char_length(t) < 40) & F.lower(t).rlike(words))
        return F.coalesce(E.first(hits), F.lit(""))

    def badge(text, elements, card, card_text):
        spans = F.filter(E.descendants(elements, card), lambda e: e["tag"].isin("span", "div"))
        texts = F.transform(spans, lambda e: E.trimmed_text_of(text, e))
        return F.coalesce(E.first(F.filter(texts, lambda t: t.isin(*BADGES))), F.lit(""))

    return {
        "name": name,
        "description": description,
        "tags": tags,
        "tag_items": tag_items,
        "logo_url": logo_url,
        "external_url": external_url,
        "rating": rating,
        "review_count": review_count,
        "pricing": pricing,
        "badge": badge,
    }


def card_array(text: Column, elements: Column, fields: list[str], site: SiteProfile = DEFAULT_SITE) -> Column:
    """array<struct(href, card_text, fields...)> of a page's card anchors, in document order."""
    builders = _card_field_builders(site)

    def to_card(c):
        card_text = E.text_of(text, c)
        parts = [
            E.attr(c, "href").alias("href"),
            card_text.alias("card_text"),
        ] + [builders[f](text, elements, c, card_text).alias(f) for f in fields]
        return F.struct(*parts)

    return F.transform(F.filter(elements, lambda e: E.href_contains(e, site.item_marker)), to_card)


def explode_cards(pages: DataFrame, cards: Column, fields: list[str], keep: list[str]) -> DataFrame:
    """One row per card: page_id, keep columns, card_id, href, text and the card fields."""
    return pages.select("page_id", *keep, F.posexplode(cards).alias("card_id", "card")).select(
        "page_id",
        *keep,
        F.col("card_id").cast("int").alias("card_id"),
        F.col("card.href").alias("href"),
        F.col("card.card_text").alias("text"),
        *[F.col(f"card.{f}").alias(f) for f in fields],
    )


def card_urls(cards: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Absolute tool URL by the directory's concatenation rule (no normalization at all)."""
    href = F.col("href")
    return cards.filter(href.contains(site.item_marker) & (href != "")).withColumn(
        "url", F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(site.base_url), href))
    )


def fill_card_names(cards: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """A blank name becomes the title-cased text after the href's last item marker; other
    missing card fields become ''."""
    named = cards.withColumn(
        "name",
        F.when(
            F.coalesce(F.col("name"), F.lit("")) == "",
            title_case(F.substring_index(F.col("href"), site.item_marker, -1)),
        ).otherwise(F.col("name")),
    )
    for f in CARD_FIELDS:
        if f != "name":
            named = named.withColumn(f, F.coalesce(F.col(f), F.lit("")))
    return named


LISTING_COLUMNS = [
    "page_id",
    "card_id",
    "page_num",
    "name",
    "description",
    "category",
    "subcategory",
    "tags",
    "url",
    "logo_url",
    "rating",
    "review_count",
    "pricing",
    "badge",
    "external_url",
]


def attach_category(cards: DataFrame, categories: DataFrame) -> DataFrame:
    """Listing rows: cards of discovered slugs with category and subcategory.

    ``cards`` carries its page's slug and page_num. The category dimension has one row
    per slug linked from the index page, so it is broadcast once its size is checked: the
    cards never shuffle by slug, where the largest category would fill one task.
    """
    dimension = broadcast_if_small(categories.withColumnRenamed("slug", "subcategory"))
    return cards.join(dimension, F.col("slug") == F.col("subcategory")).select(*LISTING_COLUMNS)
