"""Catalog analytics: estimates per category, cross-listing, detail coverage, reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirlens.site import DEFAULT_SITE, SiteProfile
from dirlens.sources.captures import classify, page_key


def approx_tools_per_category(listings: DataFrame) -> DataFrame:
    """Distinct urls per category; pairs are made distinct first, so no category meets in one task."""
    return listings.groupBy("category").agg(F.count_distinct("url").cast("bigint").alias("approx_tools"))


def approx_rating_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of overall ratings per category, with the exact count.

    ``percentile_approx`` keeps a bounded summary per category; its rank error is at most
    n / accuracy.
    """
    rated = typed.filter(F.col("overall_rating").isNotNull())
    return rated.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("overall_rating", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("overall_rating", 0.9, accuracy).cast("double").alias("p90"),
    )


def cross_listed_tools(listings: DataFrame, deduped: DataFrame) -> DataFrame:
    """Urls listed under two or more slugs, with those slugs and the slug dedup kept.

    The set of slugs per url is bounded by the number of categories, and it is built
    map-side before the shuffle.
    """
    slugs = listings.groupBy("url").agg(F.array_sort(F.collect_set("subcategory")).alias("slugs"))
    multi = slugs.filter(F.size("slugs") >= 2)
    return multi.join(deduped.select("url", F.col("subcategory").alias("winner")), "url").select(
        "url", "slugs", F.size("slugs").cast("int").alias("n_slugs"), "winner"
    )


def detail_coverage(enriched: DataFrame) -> DataFrame:
    """Per category: catalog tools, and how many got detail fields and how many did not."""
    has = F.col("verified").isNotNull()
    return enriched.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("tools"),
        F.count_if(has).cast("bigint").alias("with_details"),
        F.count_if(~has).cast("bigint").alias("without_details"),
    )


def reachable_pages(
    pages: DataFrame,
    categories: DataFrame,
    cutoff: DataFrame,
    page_urls: DataFrame,
) -> DataFrame:
    """Captured pages reachable from the index by the crawl's own links, with hop depth.

    The link graph is layered: index (0) -> page 1 of a discovered slug (1) -> page n+1
    from a kept page n that added urls -> a tool's detail page from any kept listing page
    carrying its url. Kept pages are exactly the chain of reached listing pages, so the
    breadth-first fixpoint has the closed form below and needs no iteration: a kept page
    has depth page_num, and a detail page one more than the lowest kept page listing it.
    """
    index = pages.filter(F.col("kind") == "index").select("url", "kind", F.lit(0).alias("depth"))
    discovered = categories.select("slug")
    kept = cutoff.filter("kept").join(discovered, "slug", "left_semi").select("slug", "page_num")
    listing = (
        pages.filter(F.col("kind") == "listing")
        .join(kept, ["slug", "page_num"], "left_semi")
        .select("url", "kind", F.col("page_num").alias("depth"))
    )
    carried = page_urls.join(kept, ["slug", "page_num"], "left_semi").groupBy("url").agg(
        (F.min("page_num") + 1).alias("depth")
    )
    detail = pages.filter(F.col("kind") == "detail").select("url", "kind").join(carried, "url")
    reached = index.unionByName(listing).unionByName(detail)
    return reached.groupBy("url").agg(F.min_by("kind", "depth").alias("kind"), F.min("depth").cast("int").alias("depth"))


# Pricing label classes, tested in this order on the lower-cased card label: a label such
# as "Freemium" or "Free Trial" also contains "free", so the longer phrases come first.
PRICING_CLASSES = ["contact for pricing", "free trial", "freemium", "free", "paid"]


def pricing_mix(deduped: DataFrame) -> DataFrame:
    """Per category, how many catalog tools carry each class of pricing label.

    The class is the first of ``PRICING_CLASSES`` the lower-cased label contains, 'other'
    for a label matching none and 'none' for an empty label. Counts are partial
    aggregates, so a large category costs one row per task before the shuffle.
    """
    label = F.lower(F.coalesce(F.col("pricing"), F.lit("")))
    cls = F.when(label == "", F.lit("none"))
    for name in PRICING_CLASSES:
        cls = cls.when(label.contains(name), F.lit(name))
    cls = cls.otherwise(F.lit("other"))
    return deduped.groupBy("category", cls.alias("pricing_class")).agg(F.count(F.lit(1)).cast("bigint").alias("tools"))


def catalog_changes(prior_catalog: DataFrame, current: DataFrame, fields: list[str]) -> DataFrame:
    """How this crawl's listing differs from the latest earlier export of each url.

    ``prior_catalog`` holds earlier export rows ordered by (run_id, position); a url's
    earlier state is its last row there. ``current`` holds one row per url. change is
    'new' (only now), 'gone' (only before), 'changed' or 'unchanged'; changed_fields lists
    the listing fields whose text differs, in field order. Both sides have one row per url
    after a partial aggregation, so the join never meets a hot key.
    """
    others = [f for f in fields if f != "url"]
    before = (
        prior_catalog.filter(F.col("url") != "")
        .groupBy("url")
        .agg(F.max(F.struct("run_id", "position", *others)).alias("b"))
    )
    now = current.select("url", F.struct(*others).alias("n"))
    joined = before.join(now, "url", "full_outer")
    diffs = F.array(
        *[F.when(~F.col(f"b.{f}").eqNullSafe(F.col(f"n.{f}")), F.lit(f)) for f in others]
    )
    changed = F.filter(diffs, lambda x: x.isNotNull())
    change = (
        F.when(F.col("b").isNull(), F.lit("new"))
        .when(F.col("n").isNull(), F.lit("gone"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        "url",
        change.alias("change"),
        F.when(F.col("b").isNotNull() & F.col("n").isNotNull(), changed)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_fields"),
    )


def capture_freshness(captures: DataFrame, stale_days: float = 30.0, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per page kind: pages, and how old their latest usable captures are.

    A page's age is the time from its latest usable capture to the newest usable capture
    of the whole table, in days. Reports the page count, the median age (approximate,
    within 1% of rank), the oldest age and how many pages are older than ``stale_days``.
    Reads only narrow columns and the html null test; per-page latest times are partial
    aggregates, so a page captured very often costs one row per task.
    """
    usable = captures.filter(
        (F.col("status").isNull() | (F.col("status") != 404)) & F.col("html").isNotNull()
    ).select("page_id", "url", "status", "page_num", "fetched_at")
    # Times as microseconds since the epoch of their own clock, so no time zone applies.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    pages = (
        classify(usable, site)
        .groupBy("kind", page_key().alias("page_key"))
        .agg(F.max(F.timestamp_diff("MICROSECOND", epoch, F.col("fetched_at"))).alias("latest"))
    )
    newest = pages.agg(F.max("latest")).first()[0]
    if newest is None:
        return pages.sparkSession.createDataFrame(
            [], "kind string, pages bigint, median_age_days double, oldest_age_days double, stale_pages bigint"
        )
    age = (F.lit(int(newest)) - F.col("latest")) / F.lit(86_400_000_000.0)
    return (
        pages.withColumn("age", age)
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("pages"),
            F.percentile_approx("age", 0.5, 10000).cast("double").alias("median_age_days"),
            F.max("age").cast("double").alias("oldest_age_days"),
            F.count_if(F.col("age") > F.lit(stale_days)).cast("bigint").alias("stale_pages"),
        )
    )


def rating_disagreement(typed: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Catalog tools whose card rating and detail-page overall rating differ by more than
    ``tolerance``; both must be numbers. A detail page without a rating falls back to the
    card's, so it never disagrees."""
    diff = F.abs(F.col("rating") - F.col("overall_rating"))
    return typed.filter(diff > F.lit(tolerance)).select(
        "url", "name", "category", "rating", "overall_rating", diff.alias("difference")
    )
