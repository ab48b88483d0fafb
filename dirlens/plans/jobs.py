"""Whole jobs with outputs: the catalog exports, discovery, intake, merge and run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirlens.operators import catalog as K
from dirlens.operators import history as H
from dirlens.operators import links as N
from dirlens.operators import runs as R
from dirlens.operators import search as S
from dirlens.operators import taxonomy as T
from dirlens.operators.cards import card_urls, explode_cards
from dirlens.plans.directory import ALL_KINDS, LISTING_KINDS, Directory, capture_facts, directory, facts_of, parsed_pages
from dirlens.session import ensure_checkpoint_dir, partitions_for
from dirlens.site import DEFAULT_SITE, SiteProfile
from dirlens.sources import sinks
from dirlens.sources.captures import CAPTURE_COLUMNS, capture_intake
from dirlens.sources.page_store import PageStore

LISTING_EXPORT = ["position"] + K.LISTING_FIELDS


def catalog_batch_job(
    captures: DataFrame,
    out_dir: str,
    site: SiteProfile = DEFAULT_SITE,
    max_pages: int | None = None,
    clean: bool = False,
) -> DataFrame:
    """Captured pages in; the deduplicated, enriched, sorted catalog out as CSV and JSON.

    ``max_pages`` limits the listing pages read of each category. ``clean`` says that
    ``captures`` is a clean page table. Fails before writing anything when no category is
    discovered. Pages that can't be parsed go to ``unreadable_pages`` with the reason.
    """
    d = directory(captures, site, ALL_KINDS, max_pages, clean=clean)
    T.require_categories(d.categories())
    flat = d.flat()  # in position order, from a checkpoint
    sinks.write_catalog_csv(flat, f"{out_dir}/catalog_csv", ordered=True)
    sinks.write_catalog_json(flat, f"{out_dir}/catalog_json", ordered=True)
    d.unreadable_pages().write.mode("overwrite").parquet(f"{out_dir}/unreadable_pages")
    return flat


def listing_catalog_job(
    captures: DataFrame,
    out_dir: str,
    site: SiteProfile = DEFAULT_SITE,
    max_pages: int | None = None,
    clean: bool = False,
) -> DataFrame:
    """The same job with detail pages switched off: the 12 listing fields of every tool."""
    d = directory(captures, site, LISTING_KINDS, max_pages, clean=clean)
    T.require_categories(d.categories())
    flat = d.flat(enabled=False)
    sinks.write_catalog_csv(flat, f"{out_dir}/catalog_csv", ordered=True)
    sinks.write_catalog_json(flat.select(*LISTING_EXPORT), f"{out_dir}/catalog_json", K.LISTING_FIELDS, ordered=True)
    return flat.select(*LISTING_EXPORT)


def catalog_tables_job(captures: DataFrame, out_dir: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """The catalog as two related tables: ``tools`` and the ``items`` of their lists and maps.

    Returns the items. Fails before writing anything when no category is discovered.
    """
    d = directory(captures, site, ALL_KINDS)
    T.require_categories(d.categories())
    d.typed().write.mode("overwrite").parquet(f"{out_dir}/tools")
    tags = d.tag_items().select("page_id", "card_id", "tag_items")
    K.catalog_items(d.enriched(), tags).write.mode("overwrite").parquet(f"{out_dir}/items")
    return captures.sparkSession.read.parquet(f"{out_dir}/items")


def category_discovery_job(captures: DataFrame, out_path: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Publish the slug-to-category table, replacing the earlier one; fail when it is empty."""
    d = directory(captures, site, ("index",))
    categories = d.categories().checkpoint(eager=True)
    T.require_categories(categories)
    categories.write.mode("overwrite").parquet(out_path)
    return categories


def capture_intake_job(captures: DataFrame, out_dir: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Split captures into the clean page table and a quarantine table with reasons.

    Both tables are written in one pass over the HTML, as the two partitions of
    ``{out_dir}/captures``, each partitioned by page kind:

    table=clean_pages  the current usable capture of every page, one row per page_id
    table=quarantine   every other distinct capture

    Rows hold the capture's own columns plus kind, slug, the classified page number
    (``page``) and the disposition. Returns the per-capture dispositions.
    """
    ensure_checkpoint_dir(captures.sparkSession)
    intake = capture_intake(captures, site).checkpoint(eager=True)
    labels = intake.select(
        "page_id", "kind", "slug", F.col("page_num").alias("page"), "disposition",
        F.when(F.col("disposition") == "kept", F.lit("clean_pages")).otherwise(F.lit("quarantine")).alias("table"),
    )
    # The copies of a page_id are equal rows, so dropping them is the only HTML shuffle;
    # the narrow labels are shuffled to meet it.
    rows = captures.select(*CAPTURE_COLUMNS).dropDuplicates(["page_id"]).join(labels, "page_id")
    # Partitioned by kind too: a job that needs only index and listing pages then reads
    # only their files, instead of every detail page's HTML.
    rows.write.mode("overwrite").partitionBy("table", "kind").parquet(f"{out_dir}/captures")
    return intake


def clean_pages(spark: SparkSession, intake_dir: str) -> DataFrame:
    """The clean page table that ``capture_intake_job`` wrote under ``intake_dir``."""
    return spark.read.parquet(f"{intake_dir}/captures/table=clean_pages")


def _buckets_for(deliveries: list[DataFrame]) -> int:
    """Buckets for a page store that grows to about the size of ``deliveries``."""
    return min(4096, sum(map(partitions_for, deliveries)))


def recrawl_refresh_job(deliveries: list[DataFrame], out_dir: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Take deliveries of captures into a page store one by one, then build the catalog from the store's pages.

    The store in ``page_store`` holds the latest usable capture of every page, however the
    captures were split or ordered, and in quarantine what each delivery brought besides.
    """
    store = PageStore(deliveries[0].sparkSession, f"{out_dir}/page_store", site, _buckets_for(deliveries))
    for delivery in deliveries:
        store.deliver(delivery)
    return catalog_batch_job(store.pages(), out_dir, site, clean=True)


def page_store_job(captures: DataFrame, out_dir: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Deliver captures to a page store week by week; returns which page captures each week set or replaced."""
    week = F.date_trunc("week", F.col("fetched_at").cast("timestamp_ntz")).cast("date")
    weeks = [r[0] for r in captures.select(week.alias("week")).distinct().orderBy("week").collect()]
    store = PageStore(captures.sparkSession, f"{out_dir}/page_store", site, _buckets_for([captures]))
    for day in weeks:
        store.deliver(captures.filter(week == F.lit(day)), str(day))
    return store.changes().select(F.col("delivery").cast("date").alias("week"), "page_id", "url", "previous_page_id")


def fetch_audit_job(
    fetch_log: DataFrame, captures: DataFrame, out_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Audit of fetches against stored captures; the lost urls go to ``lost_urls`` for the next crawl."""
    audit = R.fetch_capture_audit(fetch_log, captures, site).checkpoint(eager=True)
    audit.filter("lost").select("kind", "url").write.mode("overwrite").parquet(f"{out_dir}/lost_urls")
    return audit


def link_check_job(captures: DataFrame, out_dir: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """The state of every link target; links that need a repair go to ``repairs``, one row for each page URL."""
    ensure_checkpoint_dir(captures.sparkSession)
    parsed = parsed_pages(captures, [*ALL_KINDS, "other"], site)
    links = N.page_links(parsed.select("url", N.link_targets(F.col("elements"), site).alias("targets"))).checkpoint()
    checked = N.link_check(links, captures).checkpoint()
    broken = checked.filter(F.col("state") != "ok").select(F.col("url").alias("target"), "state", "moved_to")
    links.join(broken, "target").write.mode("overwrite").parquet(f"{out_dir}/repairs")
    return checked


def page_importance_job(captures: DataFrame, out_dir: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """The weight of every captured or missing page by the links to it; missing pages go to ``next_urls``, most important first."""
    ensure_checkpoint_dir(captures.sparkSession)
    parsed = parsed_pages(captures, [*ALL_KINDS, "other"], site)
    facts = facts_of(parsed, site, with_details=False, with_targets=True).checkpoint()
    d = Directory(facts, site)
    missing = K.crawl_frontier(d.categories(), d.cutoff(), d.deduped(), captures.select("url"), site)
    weighed = N.page_importance(facts, missing, N.page_links(facts)).checkpoint()
    ordered = weighed.filter(~F.col("captured")).orderBy(F.desc("importance"), "url")
    ordered.select("url", "importance").write.mode("overwrite").parquet(f"{out_dir}/next_urls")
    return weighed


def search_index_job(captures: DataFrame, out_dir: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """The word index of the catalog, as written to ``index`` for searches."""
    catalog = directory(captures, site, detail_fields=["full_description", "features"]).matched().checkpoint()
    S.write_index(S.word_index(catalog), f"{out_dir}/index")
    return captures.sparkSession.read.parquet(f"{out_dir}/index")


def category_reach_job(captures: DataFrame, out_dir: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Distinct tools of each category in every span of weeks, answered from the ``summaries`` it writes, one for each week."""
    categories = directory(captures, site, ("index",)).categories().select("slug", "category")
    pages = capture_facts(captures, ("listing",), site=site)
    cards = card_urls(explode_cards(pages, F.col("cards"), [], ["slug", "fetched_at"]), site)
    H.weekly_summaries(cards.join(categories, "slug")).write.mode("overwrite").parquet(f"{out_dir}/summaries")
    return H.category_reach(captures.sparkSession.read.parquet(f"{out_dir}/summaries"))


def merge_rows(prior_catalog: DataFrame, current: DataFrame) -> DataFrame:
    """Prior export rows in (run_id, position) order, then this crawl's rows in arrival order."""
    fields = [c for c in K.LISTING_FIELDS]
    prior = prior_catalog.select(
        F.lit(0).alias("_src"),
        F.col("run_id").cast("bigint").alias("_a"),
        F.col("position").cast("bigint").alias("_b"),
        F.lit(None).cast("string").alias("_c"),
        F.lit(None).cast("int").alias("_d"),
        F.lit(None).cast("bigint").alias("_e"),
        F.lit(None).cast("int").alias("_f"),
        *fields,
    )
    now = current.select(
        F.lit(1).alias("_src"),
        F.lit(None).cast("bigint").alias("_a"),
        F.lit(None).cast("bigint").alias("_b"),
        F.col("subcategory").alias("_c"),
        F.col("page_num").cast("int").alias("_d"),
        F.col("page_id").cast("bigint").alias("_e"),
        F.col("card_id").cast("int").alias("_f"),
        *fields,
    )
    return prior.unionByName(now)


MERGE_ORDER = ["_src", "_a", "_b", "_c", "_d", "_e", "_f"]


def catalog_merge_upsert(
    captures: DataFrame, prior_catalog: DataFrame, out_root: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Upsert this crawl's listings into the earlier exports; the newest values win per url.

    The merged table is published as a new version under ``out_root``; readers switch to
    it only once it is completely written.
    """
    d = directory(captures, site, LISTING_KINDS)
    rows = merge_rows(prior_catalog, d.deduped())
    merged = K.dedup_last_wins(rows, MERGE_ORDER, K.LISTING_FIELDS)
    version = sinks.publish_atomically(merged, out_root)
    return merged.sparkSession.read.parquet(version)


def dedup_last_wins_exports(prior_catalog: DataFrame) -> DataFrame:
    """Merge the listing rows of several exports in (run_id, position) order."""
    return K.dedup_last_wins(prior_catalog, ["run_id", "position"], K.LISTING_FIELDS)


def run_report_job(
    events: DataFrame, captures: DataFrame, out_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """End-of-run report: the summary rows, plus top categories and recent errors tables."""
    summary = R.run_summary(events)
    d = directory(captures, site, LISTING_KINDS)
    counts = K.category_counts(d.deduped(), K.finished_slugs(d.categories(), d.pages()))
    K.top_categories(counts).write.mode("overwrite").parquet(f"{out_dir}/top_categories")
    R.recent_errors(events, 10, 54).write.mode("overwrite").parquet(f"{out_dir}/recent_errors")
    return summary


def top_categories_all_pages(d: Directory, k: int = 6) -> DataFrame:
    """Top categories by distinct tools over every loaded listing page, no cutoff applied."""
    rows = d.listings()
    first = rows.groupBy("url").agg(F.min(F.struct("subcategory", "page_num", "page_id", "card_id", "category")).alias("f"))
    counts = first.groupBy(F.col("f.category").alias("category")).agg(F.count(F.lit(1)).alias("tools"))
    return K.top_categories(counts.select("category", F.col("tools").cast("bigint").alias("tools")), k)
