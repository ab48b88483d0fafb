"""Every job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the Parquet tables ``captures``, ``fetch_log``,
``run_events``, ``seen_urls`` and ``prior_catalog``. Jobs that write outputs write them to a
new folder under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from dirlens.operators import analysis as A
from dirlens.operators import catalog as K
from dirlens.operators import history as H
from dirlens.operators import lineage as G
from dirlens.operators import runs as R
from dirlens.operators import taxonomy as T
from dirlens.operators.cards import CARD_FIELDS, LISTING_COLUMNS, card_urls
from dirlens.plans import jobs as J
from dirlens.plans.directory import ALL_KINDS, LISTING_KINDS, PAGE_META, Directory, capture_facts, directory, parsed_pages
from dirlens.session import ensure_checkpoint_dir, work_dir
from dirlens.site import DEFAULT_SITE, SiteProfile
from dirlens.sources.captures import read_captures, read_table, usable_captures
from dirlens.sources.captures import scan_pages as _scan_pages
from dirlens.sources.pages import page_elements as _page_elements
from dirlens.sources.pages import page_patterns

CARD_KEY = ["page_id", "card_id"]


def _dir(spark: SparkSession, tables_dir: str, kinds=ALL_KINDS, detail_fields=None) -> Directory:
    return directory(read_captures(spark, tables_dir), kinds=kinds, detail_fields=detail_fields)


def _detail(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    d = _dir(spark, tables_dir, ("detail",), list(fields))
    return d.details().select("url", *fields)


# -- sources ---------------------------------------------------------------------------------


def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured pages classified by URL, unusable captures dropped, the latest capture of every page kept."""
    return _scan_pages(read_captures(spark, tables_dir))


def capture_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct capture with its disposition; writes the clean page table and a quarantine table."""
    return J.capture_intake_job(read_captures(spark, tables_dir), work_dir(spark, "capture-intake"))


def page_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The element table of every kept page: order, nesting, siblings, tag, attributes, URL and text."""
    captures = read_captures(spark, tables_dir)
    return _page_elements(parsed_pages(captures, ["index", "listing", "detail", "other"]))


# -- taxonomy -------------------------------------------------------------------------------


def category_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category links of the index page, each href cut down to its slug."""
    return _dir(spark, tables_dir, ("index",)).links().select("page_id", "link_pos", "slug", "text")


def first_link_per_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first link of each category slug, dropped when its text is blank."""
    return _dir(spark, tables_dir, ("index",)).first_links().select("page_id", "link_pos", "slug", "text")


def link_section_heading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept category link with the heading of the section it sits in."""
    return _dir(spark, tables_dir, ("index",)).headings()


def category_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slug-to-category dimension: section headings turned into category names."""
    return _dir(spark, tables_dir, ("index",)).categories()


def require_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of discovered category slugs; fails the run when there are none."""
    return T.require_categories(_dir(spark, tables_dir, ("index",)).categories())


def category_discovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and publishes the slug-to-category table, failing when it is empty."""
    out = work_dir(spark, "categories")
    return J.category_discovery_job(read_captures(spark, tables_dir), f"{out}/categories")


# -- cards ----------------------------------------------------------------------------------


def _raw_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dir(spark, tables_dir, ("listing",)).raw_cards()


def listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tool card of the listing pages: anchors to a tool, in document order."""
    return _raw_cards(spark, tables_dir).select(*CARD_KEY, "href", "text")


def card_name_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's name and short description."""
    return _raw_cards(spark, tables_dir).select(*CARD_KEY, "name", "description")


def card_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's tag labels from its nested category links."""
    return _raw_cards(spark, tables_dir).select(*CARD_KEY, "tags")


def card_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's logo image URL and outbound referral link."""
    return _raw_cards(spark, tables_dir).select(*CARD_KEY, "logo_url", "external_url")


def card_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's star rating and review count, read from its text."""
    return _raw_cards(spark, tables_dir).select(*CARD_KEY, "rating", "review_count")


def card_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's pricing label."""
    return _raw_cards(spark, tables_dir).select(*CARD_KEY, "pricing")


def card_badge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's badge label."""
    return _raw_cards(spark, tables_dir).select(*CARD_KEY, "badge")


def card_urls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's absolute tool URL, by the directory's own concatenation rule."""
    return card_urls(_raw_cards(spark, tables_dir)).select(*CARD_KEY, "url")


def fill_card_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card fields with names made from URLs for nameless cards and no missing values."""
    cards = _dir(spark, tables_dir, ("listing",)).cards()
    return cards.select(*CARD_KEY, "url", *CARD_FIELDS)


def attach_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows: cards of discovered slugs with their category and subcategory."""
    return _dir(spark, tables_dir, LISTING_KINDS).listings()


def union_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows of every slug in one table; duplicates within and across slugs stay."""
    return K.union_listings(_dir(spark, tables_dir, LISTING_KINDS).listings())


# -- catalog assembly -----------------------------------------------------------------------


def pagination_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slug, which listing pages count: up to the first page adding no new tool."""
    return _dir(spark, tables_dir, ("listing",)).cutoff()


def dedup_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing row per tool URL across all categories; the first seen wins whole."""
    return _dir(spark, tables_dir, LISTING_KINDS).deduped()


def unseen_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated listings whose URL the caller has not seen before."""
    deduped = _dir(spark, tables_dir, LISTING_KINDS).deduped()
    return K.unseen_listings(deduped, read_table(spark, tables_dir, "seen_urls"))


def dedup_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier exports merged: one row per URL, last values at the first position."""
    return J.dedup_last_wins_exports(read_table(spark, tables_dir, "prior_catalog"))


def sort_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog positions after a stable sort by category under Unicode collation."""
    return _dir(spark, tables_dir, LISTING_KINDS).sorted_catalog(enabled=False).select("url", "category", "position")


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs still to capture: first listing pages, next pages and tool detail pages."""
    captures = read_captures(spark, tables_dir)
    d = directory(captures, kinds=LISTING_KINDS)
    return K.crawl_frontier(d.categories(), d.cutoff(), d.deduped(), captures.select("url"), d.site)


def enrich_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing joined with the 20 fields of its tool's detail page, with rating fallbacks."""
    return _dir(spark, tables_dir).enriched().select(
        "url", *[c for c in K.LISTING_FIELDS if c != "url"], *K.DETAIL_FIELDS
    )


def flat_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched catalog as 32 text columns with positions, as the exports show it."""
    return _dir(spark, tables_dir).flat()


def typed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched catalog with typed columns: numbers, lists, maps, flags and dates."""
    return _dir(spark, tables_dir).typed()


# -- detail fields --------------------------------------------------------------------------


def lead_paragraph(spark, tables_dir):
    """Each detail page's first long paragraph."""
    return _detail(spark, tables_dir, "full_description")


def meta_description(spark, tables_dir):
    """Each detail page's untrimmed meta description."""
    return _detail(spark, tables_dir, "meta_description")


def pricing_blocks(spark, tables_dir):
    """Short blocks mentioning a monthly price on each detail page."""
    return _detail(spark, tables_dir, "pricing_raw")


def price_mentions(spark, tables_dir):
    """Distinct dollar amounts mentioned on each detail page."""
    return _detail(spark, tables_dir, "prices_found")


def rating_dimensions(spark, tables_dir):
    """Per-dimension scores of each detail page, in a fixed label order."""
    return _detail(spark, tables_dir, "rating_dimensions")


def overall_rating(spark, tables_dir):
    """The overall star rating stated on each detail page."""
    return _detail(spark, tables_dir, "overall_rating")


def detail_review_count(spark, tables_dir):
    """The review count stated on each detail page."""
    return _detail(spark, tables_dir, "detail_review_count")


def feature_pairs(spark, tables_dir):
    """Feature headings of each detail page with the paragraph after each."""
    return _detail(spark, tables_dir, "features")


def pros_cons(spark, tables_dir):
    """Each detail page's list items split into pros and cons by the label before their list."""
    return _detail(spark, tables_dir, "pros", "cons")


def page_categories(spark, tables_dir):
    """Distinct category labels linked from each detail page."""
    return _detail(spark, tables_dir, "all_categories")


def social_links(spark, tables_dir):
    """Each detail page's social profile links, one per known social domain."""
    return _detail(spark, tables_dir, "social_links")


def official_url(spark, tables_dir):
    """The tool's own site, from the referral link on its detail page."""
    return _detail(spark, tables_dir, "official_url")


def platform(spark, tables_dir):
    """Which platforms a tool runs on, from its detail page text."""
    return _detail(spark, tables_dir, "platform")


def verified_flag(spark, tables_dir):
    """Whether each detail page mentions verification."""
    return _detail(spark, tables_dir, "verified")


def visit_count(spark, tables_dir):
    """The visit count stated on each detail page."""
    return _detail(spark, tables_dir, "visit_count")


def last_updated(spark, tables_dir):
    """The last-updated date text of each detail page."""
    return _detail(spark, tables_dir, "last_updated")


def target_users(spark, tables_dir):
    """Who a tool is for, from its detail page text."""
    return _detail(spark, tables_dir, "target_users")


def json_ld(spark, tables_dir):
    """The structured-data blocks of each detail page that parse as JSON."""
    return _detail(spark, tables_dir, "json_ld")


def creator(spark, tables_dir):
    """A tool's maker, from its detail page text."""
    return _detail(spark, tables_dir, "creator")


# -- sinks and jobs -------------------------------------------------------------------------


def catalog_batch_job(
    spark: SparkSession, tables_dir: str, site: SiteProfile = DEFAULT_SITE, max_pages: int | None = None
) -> DataFrame:
    """The whole directory job: captures in; the enriched catalog out as CSV and JSON Lines."""
    return J.catalog_batch_job(read_captures(spark, tables_dir), work_dir(spark, "catalog"), site, max_pages)


def listing_catalog_job(
    spark: SparkSession, tables_dir: str, site: SiteProfile = DEFAULT_SITE, max_pages: int | None = None
) -> DataFrame:
    """The directory job with detail pages switched off: the 12 listing fields of every tool."""
    return J.listing_catalog_job(read_captures(spark, tables_dir), work_dir(spark, "listing-catalog"), site, max_pages)


def catalog_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as related tables: tools, and every item of their lists and maps."""
    return J.catalog_tables_job(read_captures(spark, tables_dir), work_dir(spark, "catalog-tables"))


def recrawl_refresh_job(spark: SparkSession, tables_dir: str, cut: str | None = None) -> DataFrame:
    """Takes captures before and from ``cut`` into the clean page table in turn, then builds the catalog from it.

    ``cut`` is a timestamp, by default 30 days before the newest capture.
    """
    captures = read_captures(spark, tables_dir)
    fetched = F.col("fetched_at").cast("timestamp_ntz")
    at = F.lit(cut).cast("timestamp_ntz")
    if cut is None:
        newest = captures.agg(F.max(fetched)).first()[0]
        at = F.lit(newest).cast("timestamp_ntz") - F.make_dt_interval(days=F.lit(30))
    earlier = F.coalesce(fetched < at, F.lit(False))
    return J.recrawl_refresh_job([captures.filter(earlier), captures.filter(~earlier)], work_dir(spark, "recrawl"))


def page_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes captures into a versioned page store week by week and lists the pages that each week changed."""
    return J.page_store_job(read_captures(spark, tables_dir), work_dir(spark, "page-store"))


def catalog_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts this crawl's listings into earlier exports and publishes the merge atomically."""
    return J.catalog_merge_upsert(
        read_captures(spark, tables_dir),
        read_table(spark, tables_dir, "prior_catalog"),
        f"{work_dir(spark, 'merged-catalog')}/catalog",
    )


def run_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-run report: run summaries, plus top categories and recent errors tables."""
    return J.run_report_job(
        read_table(spark, tables_dir, "run_events"), read_captures(spark, tables_dir), work_dir(spark, "run-report")
    )


# -- analytics over listings ----------------------------------------------------------------


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated tools per category, each relative to the largest."""
    d = _dir(spark, tables_dir, LISTING_KINDS)
    return K.category_counts(d.deduped(), K.finished_slugs(d.categories(), d.pages()))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six categories with the most deduplicated tools."""
    return K.top_categories(category_counts(spark, tables_dir))


def top_categories_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six categories with the most distinct tools over every listing page, no cutoff."""
    return J.top_categories_all_pages(_dir(spark, tables_dir, LISTING_KINDS))


def approx_tools_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tools per category (exact below 100)."""
    return A.approx_tools_per_category(_dir(spark, tables_dir, LISTING_KINDS).kept_listings())


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog tools with both ratings as numbers, parsing no other detail field."""
    tools = _dir(spark, tables_dir, detail_fields=["overall_rating"]).matched()
    page = F.col("overall_rating")
    overall = F.when(page.isNotNull(), F.coalesce(F.nullif(page, F.lit("")), F.col("rating")))
    return tools.select("url", "name", "category", F.col("rating").try_cast("double").alias("rating"), overall.try_cast("double").alias("overall_rating"))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of tool ratings per category."""
    return A.approx_rating_quantiles(_ratings(spark, tables_dir))


def cross_listed_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tools listed under more than one category slug, with those slugs."""
    d = _dir(spark, tables_dir, LISTING_KINDS)
    return A.cross_listed_tools(d.kept_listings(), d.deduped())


def detail_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how many catalog tools got their detail fields and how many did not."""
    return A.detail_coverage(_dir(spark, tables_dir, detail_fields=["verified"]).matched())


def reachable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured pages reachable from the index by the crawl's own links, with hop depth."""
    captures = read_captures(spark, tables_dir)
    d = directory(captures, kinds=LISTING_KINDS)
    urls = card_urls(d.raw_cards().select("slug", "page_num", "href")).select("slug", "page_num", "url")
    return A.reachable_pages(_scan_pages(captures).select(*PAGE_META), d.categories(), d.cutoff(), urls)


def pricing_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog tools per category and pricing label class."""
    return A.pricing_mix(_dir(spark, tables_dir, LISTING_KINDS).deduped())


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed of this crawl's listings against the latest earlier export of each url."""
    current = _dir(spark, tables_dir, LISTING_KINDS).deduped()
    return A.catalog_changes(read_table(spark, tables_dir, "prior_catalog"), current, K.LISTING_FIELDS)


def capture_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each page kind's latest captures, against the newest capture, for recrawls."""
    return A.capture_freshness(read_captures(spark, tables_dir))


def rating_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog tools whose listing-card rating disagrees with their detail page's rating."""
    return A.rating_disagreement(_ratings(spark, tables_dir))


def search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes a word index of the catalog, so that searches find and rank tools without reading their texts."""
    return J.search_index_job(read_captures(spark, tables_dir), work_dir(spark, "search-index"))


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week by week, how often each field could be read, to notice changed site markup."""
    return H.field_fill_rates(capture_facts(read_captures(spark, tables_dir), ("listing", "detail")))


def tool_page_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each tool's rating, review count and prices changed over all captures of its page."""
    return H.tool_page_history(capture_facts(read_captures(spark, tables_dir), ("detail",), H.HISTORY_FIELDS))


def markup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week by week, which element patterns appear on each page kind or vanish from it."""
    ensure_checkpoint_dir(spark)
    pages = usable_captures(read_captures(spark, tables_dir), DEFAULT_SITE, [*ALL_KINDS, "other"])
    return H.markup_changes(page_patterns(pages.select("kind", "fetched_at", "html")))


def category_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many different tools each category listed in any span of weeks, from stored weekly summaries."""
    return J.category_reach_job(read_captures(spark, tables_dir), work_dir(spark, "category-reach"))


# -- links between pages --------------------------------------------------------------------


def link_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks every link between the directory's own pages; writes those that need a repair."""
    return J.link_check_job(read_captures(spark, tables_dir), work_dir(spark, "link-check"))


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighs every page by the links that lead to it; writes the missing ones in that order for the next crawl."""
    return J.page_importance_job(read_captures(spark, tables_dir), work_dir(spark, "page-importance"))


# -- run analytics --------------------------------------------------------------------------


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and URL, whether fetching succeeded, found nothing or failed, and its retries."""
    return R.fetch_outcomes(read_table(spark, tables_dir, "fetch_log"))


def fetch_outcomes_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes and retries counted per run and page kind."""
    return R.fetch_outcomes_by_kind(fetch_outcomes(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawl run's phase, counters and duration."""
    return R.run_summary(read_table(spark, tables_dir, "run_events"))


def run_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing and detail completion percentages at every event of a run."""
    return R.run_progress(read_table(spark, tables_dir, "run_events"))


def run_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed time and the live processing rate at every event of a run."""
    return R.run_throughput(read_table(spark, tables_dir, "run_events"))


def recent_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest error messages of each run, truncated for display."""
    return R.recent_errors(read_table(spark, tables_dir, "run_events"))


def open_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's tasks started and not ended: the last four by name and how many more."""
    return R.open_tasks(read_table(spark, tables_dir, "run_events"))


def task_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each finished crawl task took, ranked within its run and phase."""
    return R.task_durations(read_table(spark, tables_dir, "run_events"))


def fetch_capture_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log checked against stored captures; writes the lost URLs for the next crawl."""
    return J.fetch_audit_job(
        read_table(spark, tables_dir, "fetch_log"), read_captures(spark, tables_dir), work_dir(spark, "fetch-audit")
    )


def capture_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored capture with the crawl run and the attempt that fetched it."""
    return G.capture_lineage(read_captures(spark, tables_dir), read_table(spark, tables_dir, "fetch_log"))


__all__ = [name for name in dir() if not name.startswith("_")] + ["LISTING_COLUMNS"]
