"""Catalog assembly: pagination cutoff, dedup, set operations, sort, enrichment, projections.

Arrival order of listing rows is ``(subcategory, page_num, page_id, card_id)``. Every
"first/last row per key" below is an aggregation over a struct that starts with the order
columns, so it is combined map-side before the shuffle and a hot key never lands whole in
one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dirlens.functions.joins import broadcast_if_small
from dirlens.functions.text import COMMA, DPIPE, PIPE, nonblank_or
from dirlens.operators.cards import LISTING_COLUMNS
from dirlens.operators.ranking import with_global_position
from dirlens.site import DEFAULT_SITE, SiteProfile

ARRIVAL = ["subcategory", "page_num", "page_id", "card_id"]
LISTING_FIELDS = [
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
DETAIL_FIELDS = [
    "full_description",
    "meta_description",
    "pricing_raw",
    "prices_found",
    "rating_dimensions",
    "overall_rating",
    "detail_review_count",
    "features",
    "pros",
    "cons",
    "all_categories",
    "social_links",
    "official_url",
    "platform",
    "verified",
    "visit_count",
    "last_updated",
    "target_users",
    "creator",
    "json_ld",
]
CATALOG_FIELDS = LISTING_FIELDS + DETAIL_FIELDS
CSV_FIELDS = [
    "name",
    "description",
    "full_description",
    "category",
    "subcategory",
    "tags",
    "all_categories",
    "pricing",
    "prices_found",
    "rating",
    "overall_rating",
    "review_count",
    "rating_dimensions",
    "features",
    "pros",
    "cons",
    "official_url",
    "url",
    "external_url",
    "logo_url",
    "social_links",
    "platform",
    "verified",
    "visit_count",
    "last_updated",
    "target_users",
    "creator",
    "badge",
]


def union_listings(*listings: DataFrame) -> DataFrame:
    """Concatenate per-category listing tables; nothing is merged or dropped."""
    return reduce(lambda a, b: a.unionByName(b), listings)


def pagination_cutoff(
    listing_pages: DataFrame, page_urls: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Which listing pages of each slug count.

    listing_pages: (slug, page_num), one row per captured listing page.
    page_urls:     (slug, page_num, url) for the cards on those pages.

    new_urls counts the distinct urls of a page that no lower-numbered page of the same
    slug holds. Pages 1, 2, ... are kept up to and including the first page adding nothing;
    a missing page number, or ``max_pages``, also ends the slug. Pages below 1 are never kept. Expressed as one cutoff
    number per slug (three partial aggregations) instead of a running window, so a slug with
    a huge number of pages still spreads over many tasks.
    """
    first_seen = page_urls.groupBy("slug", "url").agg(F.min("page_num").alias("page_num"))
    fresh = first_seen.groupBy("slug", "page_num").agg(F.count(F.lit(1)).alias("new_urls"))
    pages = (
        listing_pages.select("slug", "page_num")
        .distinct()
        .join(fresh, ["slug", "page_num"], "left")
        .withColumn("new_urls", F.coalesce(F.col("new_urls"), F.lit(0)).cast("bigint"))
    )
    nexts = pages.select("slug", (F.col("page_num") - 1).alias("page_num"), F.lit(True).alias("has_next"))
    ends = (
        pages.join(nexts, ["slug", "page_num"], "left")
        .groupBy("slug")
        .agg(
            F.max((F.col("page_num") == 1).cast("int")).alias("has_first"),
            F.min(F.when((F.col("page_num") >= 1) & (F.col("new_urls") == 0), F.col("page_num"))).alias("first_stale"),
            F.min(F.when((F.col("page_num") >= 1) & F.col("has_next").isNull(), F.col("page_num"))).alias("before_gap"),
        )
    )
    limits = [F.col("first_stale"), F.col("before_gap")]
    if max_pages is not None:
        limits.append(F.lit(int(max_pages)))
    cutoff = ends.select(
        "slug",
        F.when(F.col("has_first") == 1, F.least(*limits)).otherwise(F.lit(0)).alias("cutoff"),
    )
    # One row per slug: broadcast after a size check, so pages never shuffle by slug.
    cutoff = broadcast_if_small(cutoff.checkpoint(eager=True))
    return pages.join(cutoff, "slug").select(
        "slug",
        "page_num",
        "new_urls",
        ((F.col("page_num") >= 1) & (F.col("page_num") <= F.col("cutoff"))).alias("kept"),
    )


def on_kept_pages(listings: DataFrame, cutoff: DataFrame) -> DataFrame:
    kept = cutoff.filter("kept").select(F.col("slug").alias("subcategory"), "page_num")
    return listings.join(kept, ["subcategory", "page_num"], "left_semi")


def dedup_first_seen(listings: DataFrame) -> DataFrame:
    """One row per url: the first row in arrival order wins whole."""
    rest = [c for c in LISTING_COLUMNS if c not in ARRIVAL and c != "url"]
    first = listings.groupBy("url").agg(F.min(F.struct(*ARRIVAL, *rest)).alias("r"))
    return first.select(*[F.col(f"r.{c}").alias(c) if c != "url" else F.col("url") for c in LISTING_COLUMNS])


def unseen_listings(listings: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows whose url equals no seen url exactly; null seen urls match nothing."""
    return listings.join(seen.select("url").filter(F.col("url").isNotNull()), "url", "left_anti").select(
        *listings.columns
    )


def dedup_last_wins(rows: DataFrame, order: list[str], fields: list[str]) -> DataFrame:
    """Merge rows: drop empty urls; per url the last row's values at the first row's position.

    ``order`` gives the row order; position is the 0-based rank of each url's first row
    among the kept urls.
    """
    kept = rows.filter(F.col("url") != "")
    others = [f for f in fields if f != "url"]
    merged = kept.groupBy("url").agg(
        F.min(F.struct(*order)).alias("first_key"),
        F.max(F.struct(*order, *others)).alias("last"),
    )
    flat = merged.select(
        "url",
        *[F.col(f"first_key.{c}").alias(f"_k{i}") for i, c in enumerate(order)],
        *[F.col(f"last.{f}").alias(f) for f in others],
    )
    ranked = with_global_position(flat, [F.col(f"_k{i}") for i in range(len(order))])
    return ranked.select("position", *fields)


def sort_positions(catalog: DataFrame) -> DataFrame:
    """position: rank after a stable sort by category under Unicode collation.

    Unicode (ICU root) collation puts letters before case and accents and lower case
    before upper case; equal categories keep the arrival order of their listing row.
    """
    order = [F.collate(F.col("category"), "UNICODE")] + [F.col(c) for c in ARRIVAL] + [F.col("url")]
    return with_global_position(catalog, order)


def crawl_frontier(
    categories: DataFrame,
    cutoff: DataFrame,
    listings: DataFrame,
    captured_urls: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """URLs still to capture: page 1 of every slug, the page after every kept page that
    added urls, and every listing's detail page; minus anything captured in any state.

    Only the slugs of ``categories`` are paged through."""
    root = f"{site.base_url}{site.category_marker}"
    firsts = categories.select(F.lit("listing").alias("kind"), F.concat(F.lit(root), F.col("slug")).alias("url"))
    paged = cutoff.filter(F.col("kept") & (F.col("new_urls") > 0)).join(categories.select("slug"), "slug", "left_semi")
    nexts = paged.select(
        F.lit("listing").alias("kind"),
        F.concat(F.lit(root), F.col("slug"), F.lit("?page="), (F.col("page_num") + 1).cast("string")).alias("url"),
    )
    details = listings.select(F.lit("detail").alias("kind"), "url")
    candidates = firsts.unionByName(nexts).unionByName(details).distinct()
    return candidates.join(captured_urls.select("url").distinct(), "url", "left_anti").select("kind", "url")


def enrich_catalog(listings: DataFrame, details: DataFrame | None, enabled: bool = True) -> DataFrame:
    """Listing rows plus the 20 detail fields joined on url.

    A listing without a detail page keeps its fields with all 20 additions null.
    overall_rating falls back to the card rating and detail_review_count to the card
    review count when the page value is ''. ``enabled=False`` skips detail pages entirely.
    """
    listing_cols = ["url"] + [c for c in LISTING_FIELDS if c != "url"]
    keep_order = [c for c in ARRIVAL if c != "subcategory"]
    base = listings.select(*listing_cols, *keep_order)
    if not enabled or details is None:
        from dirlens.operators.details import DETAIL_TYPES

        nulls = [F.lit(None).cast(DETAIL_TYPES[f]).alias(f) for f in DETAIL_FIELDS]
        return base.select(*listing_cols, *nulls, *keep_order)
    joined = base.join(details.withColumn("_matched", F.lit(True)), "url", "left")
    matched = F.col("_matched").isNotNull()
    out = []
    for f in DETAIL_FIELDS:
        if f == "overall_rating":
            out.append(F.when(matched, nonblank_or(F.col(f), F.col("rating"))).alias(f))
        elif f == "detail_review_count":
            out.append(F.when(matched, nonblank_or(F.col(f), F.col("review_count"))).alias(f))
        else:
            out.append(F.col(f))
    return joined.select(*listing_cols, *out, *keep_order)


def _json_text(col: Column) -> Column:
    return F.to_json(col)


def flat_catalog(enriched_sorted: DataFrame) -> DataFrame:
    """32 text columns as the exports show them (plus position)."""
    d = enriched_sorted
    flat = {
        "pricing_raw": F.array_join("pricing_raw", PIPE),
        "prices_found": F.array_join("prices_found", COMMA),
        "all_categories": F.array_join("all_categories", COMMA),
        "features": F.array_join("features", DPIPE),
        "pros": F.array_join("pros", DPIPE),
        "cons": F.array_join("cons", DPIPE),
        "rating_dimensions": _json_text(F.col("rating_dimensions")),
        "social_links": _json_text(F.col("social_links")),
        "json_ld": F.when(
            F.col("json_ld").isNotNull(), F.concat(F.lit("["), F.array_join("json_ld", ","), F.lit("]"))
        ),
    }
    cols = [F.col("position")] + [flat.get(c, F.col(c)).alias(c) for c in CATALOG_FIELDS]
    return d.select(*cols)


def typed_catalog(enriched: DataFrame, tag_items: DataFrame | None = None) -> DataFrame:
    """Typed columns for analysis: numbers, lists, maps, flags and dates.

    ``tag_items`` is (page_id, card_id, tag_items): the card's tag labels as a list, joined
    to the catalog row's own card. Without it the tags text is split on its separator,
    which is exact only when no label contains the separator itself.
    """

    def integer(c: str) -> Column:
        return F.regexp_replace(F.col(c), ",", "").try_cast("bigint")

    if tag_items is not None:
        enriched = enriched.join(tag_items, ["page_id", "card_id"], "left")
        tags = F.col("tag_items")
    else:
        tags = F.when(
            F.col("tags").isNotNull(),
            F.when(F.col("tags") == "", F.array().cast("array<string>")).otherwise(F.split(F.col("tags"), COMMA, -1)),
        )
    verified = F.when(F.col("verified") == "Yes", F.lit(True)).when(F.col("verified") == "No", F.lit(False))
    return enriched.select(
        "url",
        "name",
        "category",
        "subcategory",
        F.col("rating").try_cast("double").alias("rating"),
        F.col("overall_rating").try_cast("double").alias("overall_rating"),
        integer("review_count").alias("review_count"),
        integer("detail_review_count").alias("detail_review_count"),
        integer("visit_count").alias("visit_count"),
        tags.alias("tags"),
        verified.alias("verified"),
        F.try_to_date(F.col("last_updated"), "MM/dd/yyyy").alias("last_updated"),
        "prices_found",
        "features",
        "social_links",
    )


LIST_FIELDS = ["tags", "all_categories", "prices_found", "pricing_raw", "features", "pros", "cons"]
MAP_FIELDS = ["social_links", "rating_dimensions"]


def catalog_items(enriched: DataFrame, tag_items: DataFrame) -> DataFrame:
    """One row per item of each tool's lists and maps: url, field, item_pos, item_key, value.

    item_key is null for lists. Empty and null lists give no row; blank and repeated items
    stay. ``tag_items`` is (page_id, card_id, tag_items), as for ``typed_catalog``.
    """
    def item(field, pos, key, value) -> Column:
        return F.struct(
            F.lit(field).alias("field"), pos.cast("int").alias("item_pos"), key.cast("string").alias("item_key"), value.alias("value")
        )

    def of_list(field):
        return F.transform(F.col(field), lambda value, pos: item(field, pos, F.lit(None), value))

    def of_map(field):
        return F.transform(F.map_entries(field), lambda entry, pos: item(field, pos, entry["key"], entry["value"]))

    rows = enriched.drop("tags").join(tag_items.withColumnRenamed("tag_items", "tags"), ["page_id", "card_id"], "left")
    lists = [of_list(f) for f in LIST_FIELDS] + [of_map(f) for f in MAP_FIELDS]
    present = F.filter(F.array(*lists), lambda items: items.isNotNull())
    return rows.select("url", F.inline(F.flatten(present)))


def finished_slugs(categories: DataFrame, pages: DataFrame) -> DataFrame:
    """Discovered slugs whose listing page 1 was loaded."""
    page1 = pages.filter((F.col("kind") == "listing") & (F.col("page_num") == 1)).select("slug").distinct()
    return categories.join(page1, "slug", "left_semi")


def category_counts(deduped: DataFrame, finished: DataFrame) -> DataFrame:
    """Deduplicated tools per category of a finished slug, and each relative to the largest."""
    names = finished.select("category").distinct()
    counts = deduped.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    joined = names.join(counts, "category", "left").select(
        "category", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("tools")
    )
    # One row per category name: a small dimension, so one window over all of it is cheap.
    top = F.max("tools").over(Window.partitionBy())
    return joined.select(
        "category",
        "tools",
        F.when(top == 0, F.lit(0.0)).otherwise(F.col("tools") / top).cast("double").alias("share_of_max"),
    )


def top_categories(counts: DataFrame, k: int = 6) -> DataFrame:
    """The k categories with the most tools, ties by category in code-point order."""
    top = counts.orderBy(F.desc("tools"), F.col("category")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("tools"), F.col("category"))).cast("int").alias("rank"),
        *[c for c in counts.columns],
    )


# -- the same results as SQL statements --------------------------------------------------
# Merging exports stated in plain SQL (DuckDB dialect) over prior_catalog, used by the tests.

DEDUP_LAST_WINS_SQL = """
WITH k AS (
    SELECT DISTINCT * FROM prior_catalog WHERE url <> ''
), firsts AS (
    SELECT url, run_id, position FROM k
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_id, position) = 1
), ranked AS (
    SELECT url, row_number() OVER (ORDER BY run_id, position) - 1 AS position FROM firsts
), lasts AS (
    SELECT * FROM k
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_id DESC, position DESC) = 1
)
SELECT CAST(r.position AS BIGINT) AS position, l.name, l.description, l.category, l.subcategory,
       l.tags, l.url, l.logo_url, l.rating, l.review_count, l.pricing, l.badge, l.external_url
FROM lasts l JOIN ranked r ON r.url = l.url
"""
