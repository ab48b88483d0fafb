"""The 20 fields read from a tool's detail page, all in one projection over its row.

Element rules search the whole page (navigation and footer included); text rules run on
the body's text content. Nothing here shuffles: a detail page's fields depend only on
that page, so the same expressions serve batch jobs and streams.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirlens.functions import elements as E
from dirlens.functions.json_blocks import valid_json_blocks
from dirlens.functions.text import (
    CREATOR_PATTERN,
    PLATFORM_PATTERN,
    PRICE_PATTERN,
    RATING_LABELS,
    RATING_PATTERN,
    REVIEWS_PATTERN,
    SOCIAL_DOMAINS,
    TARGET_USERS_PATTERN,
    UPDATED_PATTERN,
    VISITS_PATTERN,
    any_rating_label_pattern,
    first_group,
    js_trim,
    rating_label_pattern,
    remove_first_comma,
    strip_one_hash,
)
from dirlens.site import DEFAULT_SITE, SiteProfile

DETAIL_TYPES = {
    "full_description": "string",
    "meta_description": "string",
    "pricing_raw": "array<string>",
    "prices_found": "array<string>",
    "rating_dimensions": "map<string,string>",
    "overall_rating": "string",
    "detail_review_count": "string",
    "features": "array<string>",
    "pros": "array<string>",
    "cons": "array<string>",
    "all_categories": "array<string>",
    "social_links": "map<string,string>",
    "official_url": "string",
    "platform": "string",
    "verified": "string",
    "visit_count": "string",
    "last_updated": "string",
    "target_users": "string",
    "creator": "string",
    "json_ld": "array<string>",
}


def _ordered_texts(text: Column, arr: Column) -> Column:
    return F.transform(arr, lambda e: E.trimmed_text_of(text, e))


def _points_to(domain: str, brand_token: str):
    def test(a: Column) -> Column:
        href = a["abs_url"]
        return F.coalesce(href.contains(domain) & ~href.contains(brand_token), F.lit(False))

    return test


def pros_cons_items(text: Column, elements: Column) -> Column:
    """array<struct(label, item)>: every li with the lower-cased label before its list.

    The label is the text of the previous element sibling of the li's nearest div, section
    or ul ancestor ('' without one); the item is the li's trimmed text.
    """

    # First bind each li to its holder's id, so the upward walk runs once per li.
    with_holder = F.transform(
        F.filter(elements, lambda e: e["tag"] == "li"),
        lambda li: F.struct(
            li.alias("li"),
            E.nearest_ancestor_id(elements, li, lambda e: e["tag"].isin("div", "section", "ul")).alias("holder_id"),
        ),
    )

    def label_and_item(x):
        prev = E.by_id(elements, E.by_id(elements, x["holder_id"])["prev_id"])
        label = E.let(prev, lambda p: F.coalesce(F.lower(E.text_of(text, p)), F.lit("")))
        return F.struct(label.alias("label"), E.trimmed_text_of(text, x["li"]).alias("item"))

    return F.transform(with_holder, label_and_item)


# Fields that read the body text, and those that read the labelled list items.
BODY_FIELDS = {
    "prices_found", "rating_dimensions", "overall_rating", "detail_review_count", "platform",
    "verified", "visit_count", "last_updated", "target_users", "creator",
}
ITEM_FIELDS = {"pros", "cons"}


def staged_inputs(text: Column, elements: Column, fields: list[str]) -> dict[str, Column]:
    """The shared inputs the requested fields read, by column name (``_body``, ``_items``).

    Projected once per page, ahead of the fields: several fields read each of them, and
    the optimizer keeps a costly expression that is read more than once in its own
    projection instead of inlining it into every reader.
    """
    cols = {}
    if BODY_FIELDS & set(fields):
        cols["_body"] = E.body_text(text, elements)
    if ITEM_FIELDS & set(fields):
        cols["_items"] = pros_cons_items(text, elements)
    return cols


def _builders(site: SiteProfile) -> dict[str, Callable[[Column, Column, Column, Column], Column]]:
    """Field name -> f(text, elements, body, items) for one detail page."""

    def full_description(text, elements, body, items):
        texts = F.transform(F.filter(elements, lambda e: e["tag"] == "p"), lambda e: E.trimmed_text_of(text, e))
        return F.coalesce(E.first(F.filter(texts, lambda t: F.char_length(t) > 80)), F.lit(""))

    def meta_description(text, elements, body, items):
        meta = E.first(F.filter(elements, lambda e: (e["tag"] == "meta") & (E.attr(e, "name") == "description")))
        return F.coalesce(E.attr(meta, "content"), F.lit(""))

    def pricing_raw(text, elements, body, items):
        blocks = F.filter(
            elements,
            # Under 200 characters is under 800 bytes: long wrappers are ruled out uncopied.
            lambda e: e["tag"].isin("div", "section")
            & (e["te"] - e["ts"] < 800)
            & E.text_of(text, e).contains("/month")
            & (F.char_length(E.text_of(text, e)) < 200),
        )
        return F.slice(F.array_distinct(_ordered_texts(text, blocks)), 1, 10)

    def prices_found(text, elements, body, items):
        return F.coalesce(
            F.array_distinct(F.regexp_extract_all(body, F.lit(PRICE_PATTERN), 0)),
            F.array().cast("array<string>"),
        )

    def rating_dimensions(text, elements, body, items):
        # The page is searched once for all labels, then each label only in what was found.
        scores = F.array_join(F.regexp_extract_all(body, F.lit(any_rating_label_pattern()), F.lit(0)), "\n\n")

        def entries(found):
            return F.array(
                *[
                    F.struct(F.lit(label).alias("key"), first_group(found, rating_label_pattern(label)).alias("value"))
                    for label in RATING_LABELS
                ]
            )

        return F.map_from_entries(F.filter(E.let(scores, entries), lambda kv: kv["value"] != ""))

    def overall_rating(text, elements, body, items):
        return first_group(body, RATING_PATTERN)

    def detail_review_count(text, elements, body, items):
        return first_group(body, REVIEWS_PATTERN)

    def features(text, elements, body, items):
        def is_feature(e):
            n = F.char_length(E.trimmed_text_of(text, e))
            nxt = E.by_id(elements, e["next_id"])
            return e["tag"].isin("h3", "h4") & (n >= 4) & (n <= 99) & F.coalesce(nxt["tag"] == "p", F.lit(False))

        pairs = F.transform(
            F.filter(elements, is_feature),
            lambda e: F.concat(
                E.trimmed_text_of(text, e),
                F.lit(": "),
                F.substring(E.trimmed_text_of(text, E.by_id(elements, e["next_id"])), 1, 200),
            ),
        )
        return F.slice(pairs, 1, 15)

    def pros(text, elements, body, items):
        return F.slice(
            F.transform(F.filter(items, lambda i: i["label"].contains("pros")), lambda i: i["item"]), 1, 10
        )

    def cons(text, elements, body, items):
        return F.slice(
            F.transform(
                F.filter(items, lambda i: ~i["label"].contains("pros") & i["label"].contains("cons")),
                lambda i: i["item"],
            ),
            1,
            10,
        )

    def all_categories(text, elements, body, items):
        labels = F.transform(
            F.filter(elements, lambda e: E.href_contains(e, site.category_marker)),
            lambda e: strip_one_hash(E.trimmed_text_of(text, e)),
        )
        return F.array_distinct(F.filter(labels, lambda t: t != ""))

    def social_links(text, elements, body, items):
        anchors = F.transform(
            F.filter(elements, lambda e: (e["tag"] == "a") & E.attr(e, "href").isNotNull()),
            lambda a: F.struct(a["node_id"].alias("node_id"), a["abs_url"].alias("abs_url")),
        )

        def entry(idx: int, domain: str):
            return lambda h: F.struct(
                h["node_id"].alias("node_id"),
                F.lit(idx).alias("domain_idx"),
                F.lit(domain.split(".")[0]).alias("key"),
                h["abs_url"].alias("value"),
            )

        def per_domain(links):
            found = []
            for idx, domain in enumerate(SOCIAL_DOMAINS):
                found.append(E.let(E.first(F.filter(links, _points_to(domain, site.brand_token))), entry(idx, domain)))
            ordered = F.array_sort(F.filter(F.array(*found), lambda s: s["node_id"].isNotNull()))
            return F.map_from_entries(F.transform(ordered, lambda s: F.struct(s["key"], s["value"])))

        return E.let(anchors, per_domain)

    def official_url(text, elements, body, items):
        link = E.first(F.filter(elements, lambda e: E.href_contains(e, site.referral_marker)))
        return F.coalesce(F.substring_index(link["abs_url"], "?", 1), F.lit(""))

    def platform(text, elements, body, items):
        return js_trim(first_group(body, PLATFORM_PATTERN))

    def verified(text, elements, body, items):
        return F.when(F.coalesce(body.contains("Verified"), F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))

    def visit_count(text, elements, body, items):
        return remove_first_comma(first_group(body, VISITS_PATTERN))

    def last_updated(text, elements, body, items):
        return first_group(body, UPDATED_PATTERN)

    def target_users(text, elements, body, items):
        return F.substring(js_trim(first_group(body, TARGET_USERS_PATTERN)), 1, 500)

    def creator(text, elements, body, items):
        return js_trim(first_group(body, CREATOR_PATTERN))

    def json_ld(text, elements, body, items):
        scripts = F.filter(
            elements, lambda e: (e["tag"] == "script") & (E.attr(e, "type") == "application/ld+json")
        )
        return valid_json_blocks(F.transform(scripts, lambda e: E.text_of(text, e)))

    return {
        "full_description": full_description,
        "meta_description": meta_description,
        "pricing_raw": pricing_raw,
        "prices_found": prices_found,
        "rating_dimensions": rating_dimensions,
        "overall_rating": overall_rating,
        "detail_review_count": detail_review_count,
        "features": features,
        "pros": pros,
        "cons": cons,
        "all_categories": all_categories,
        "social_links": social_links,
        "official_url": official_url,
        "platform": platform,
        "verified": verified,
        "visit_count": visit_count,
        "last_updated": last_updated,
        "target_users": target_users,
        "creator": creator,
        "json_ld": json_ld,
    }


def detail_struct(
    text: Column,
    elements: Column,
    fields: list[str] | None = None,
    site: SiteProfile = DEFAULT_SITE,
    staged: bool = False,
) -> Column:
    """struct of the requested detail fields for one parsed page.

    With ``staged`` the row already holds the ``_body`` and ``_items`` columns of
    ``staged_inputs``; otherwise they are computed inline.
    """
    builders = _builders(site)
    fields = fields or list(DETAIL_TYPES)
    if staged:
        body = F.col("_body") if BODY_FIELDS & set(fields) else F.lit(None).cast("string")
        items = F.col("_items") if ITEM_FIELDS & set(fields) else F.lit(None)
    else:
        body = E.body_text(text, elements)
        items = pros_cons_items(text, elements)
    return F.struct(*[builders[f](text, elements, body, items).cast(DETAIL_TYPES[f]).alias(f) for f in fields])
