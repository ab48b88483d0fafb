"""Reading captured pages: URL classification, the latest usable capture of each page, intake.

A *page* is ``(slug, page_num)`` for listing pages (a page reached by clicking may keep the
URL of page 1, so the recorded page number wins) and the requested URL otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dirlens.session import partitions_for
from dirlens.site import DEFAULT_SITE, SiteProfile

CAPTURE_COLUMNS = ["page_id", "url", "html", "status", "page_num", "fetched_at", "final_url"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "captures")


def url_kind(url: Column, site: SiteProfile = DEFAULT_SITE) -> Column:
    """Struct(kind, slug, url_page_num) for a requested URL.

    index    the path is /ai-tools, with or without a trailing slash
    listing  the path is /ai-tools/<slug>, with no query or only ?page=<n>
    detail   the URL contains the item marker anywhere
    other    everything else
    """
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    has_query = url.rlike(r"^[^#]*\?")
    category_root = re.escape(site.category_marker.rstrip("/"))
    index_re = "^" + category_root + "/?$"
    listing_re = "^" + category_root + "/([^/]+)$"
    page_q = F.regexp_extract(query, r"^page=(\d+)$", 1)
    is_listing = path.rlike(listing_re) & (~has_query | (page_q != ""))
    kind = (
        F.when(path.rlike(index_re), F.lit("index"))
        .when(is_listing, F.lit("listing"))
        .when(url.contains(site.item_marker), F.lit("detail"))
        .otherwise(F.lit("other"))
    )
    slug = F.when(kind == "listing", F.regexp_extract(path, listing_re, 1))
    url_page = F.when(kind == "listing", F.nullif(page_q, F.lit("")).try_cast("int"))
    return F.struct(kind.alias("kind"), slug.alias("slug"), url_page.alias("url_page_num"))


def classify(captures: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Add kind, slug and the effective page_num (recorded number, else ?page=n, else 1)."""
    k = url_kind(F.col("url"), site)
    return (
        captures.withColumn("_k", k)
        .withColumn("kind", F.col("_k.kind"))
        .withColumn("slug", F.col("_k.slug"))
        .withColumn(
            "page_num",
            F.when(
                F.col("kind") == "listing",
                F.coalesce(F.col("page_num"), F.col("_k.url_page_num"), F.lit(1)),
            ).cast("int"),
        )
        .drop("_k")
    )


def _usable(captures: DataFrame) -> Column:
    return (F.col("status").isNull() | (F.col("status") != 404)) & F.col("html").isNotNull()


def page_key() -> Column:
    """One string naming the page of a classified capture (kind, then slug and page or url)."""
    listing = F.col("kind") == "listing"
    sep = "\u0000"
    return F.when(listing, F.concat_ws(sep, F.col("kind"), F.col("slug"), F.col("page_num").cast("string"))).otherwise(
        F.concat_ws(sep, F.col("kind"), F.col("url"))
    )


def latest_capture_ids(captures: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """page_id of the latest usable capture of every page (greatest fetched_at, then page_id).

    Runs on the narrow columns only, as a partial (map-side combined) aggregation, so a page
    captured very many times costs one small row per task instead of one hot partition.
    """
    meta = classify(
        captures.filter(_usable(captures)).select("page_id", "url", "status", "page_num", "fetched_at"),
        site,
    )
    return meta.groupBy(page_key().alias("page_key")).agg(
        F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")
    ).select("page_id")


def usable_captures(captures: DataFrame, site: SiteProfile, kinds: list[str]) -> DataFrame:
    """Every usable capture of the given kinds once, superseded ones too: no status 404, no null html."""
    rows = classify(captures.filter(_usable(captures)).select(*CAPTURE_COLUMNS), site).filter(F.col("kind").isin(kinds))
    return rows.repartition(partitions_for(captures), "page_id").dropDuplicates(["page_id"])


def scan_pages(captures: DataFrame, site: SiteProfile = DEFAULT_SITE, kinds: list[str] | None = None) -> DataFrame:
    """The current usable capture of every page, classified.

    Drops status 404 and null html (any other status stays), keeps one row per page and
    counts repeated rows once. ``kinds`` restricts the result to some page kinds; the
    restriction is applied before the HTML column is shuffled.
    """
    rows = classify(captures.filter(_usable(captures)).select(*CAPTURE_COLUMNS), site)
    if kinds is not None:
        rows = rows.filter(F.col("kind").isin(kinds))
    # One shuffle of the HTML by page_id serves both the semi join and the copy removal. The
    # key is unique but for copies, so a page captured very often spreads like any other.
    rows = rows.repartition(partitions_for(captures), "page_id")
    kept = rows.join(latest_capture_ids(captures, site), "page_id", "left_semi").dropDuplicates(["page_id"])
    return kept.select(
        "page_id", "url", "html", "status", "fetched_at", "final_url", "kind", "slug", "page_num"
    )


def capture_intake(captures: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """One row per distinct page_id with its disposition and how many extra copies arrived.

    disposition: rejected_404, rejected_empty (no html), kept (the current capture of its
    page) or superseded (an older usable capture of a kept page).
    """
    per_id = captures.groupBy("page_id").agg(
        (F.count(F.lit(1)) - 1).alias("duplicate_rows"),
        F.first("url").alias("url"),
        F.first("status").alias("status"),
        F.first("page_num").alias("page_num"),
        F.max(F.col("html").isNull().cast("int")).alias("html_null"),
    )
    winners = latest_capture_ids(captures, site).withColumn("is_kept", F.lit(True))
    classified = classify(per_id, site).join(winners, "page_id", "left")
    disposition = (
        F.when(F.col("status") == 404, F.lit("rejected_404"))
        .when(F.col("html_null") == 1, F.lit("rejected_empty"))
        .when(F.col("is_kept"), F.lit("kept"))
        .otherwise(F.lit("superseded"))
    )
    return classified.select(
        "page_id",
        "url",
        "kind",
        "slug",
        "page_num",
        disposition.alias("disposition"),
        F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
    )


# -- the same results as SQL statements --------------------------------------------------
# The same results in plain SQL (DuckDB dialect) over the raw captures, used by the tests.

CLASSIFIED_CAPTURES_SQL = """
WITH p AS (
    SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
           CASE WHEN regexp_matches(url, '^[^#]*[?]')
                THEN regexp_extract(url, '^[^?#]*[?]([^#]*)', 1) END AS q
    FROM (SELECT DISTINCT page_id, url, html, status, page_num, fetched_at, final_url FROM captures)
), k AS (
    SELECT *, CASE
        WHEN regexp_matches(path, '^/ai-tools/?$') THEN 'index'
        WHEN regexp_matches(path, '^/ai-tools/[^/]+$')
             AND (q IS NULL OR regexp_matches(q, '^page=[0-9]+$')) THEN 'listing'
        WHEN contains(url, '/tool/') THEN 'detail'
        ELSE 'other' END AS kind
    FROM p
)
SELECT page_id, url, html, status, fetched_at, final_url, kind,
       CASE WHEN kind = 'listing' THEN regexp_extract(path, '^/ai-tools/([^/]+)$', 1) END AS slug,
       CAST(CASE WHEN kind = 'listing' THEN coalesce(
           page_num, TRY_CAST(regexp_extract(q, '^page=([0-9]+)$', 1) AS INTEGER), 1) END AS INTEGER)
           AS page_num
FROM k
"""

SCAN_PAGES_SQL = """
SELECT page_id, url, html, status, fetched_at, final_url, kind, slug, page_num
FROM ({classified})
WHERE (status IS NULL OR status <> 404) AND html IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY kind,
                 CASE WHEN kind = 'listing' THEN slug END,
                 CASE WHEN kind = 'listing' THEN page_num END,
                 CASE WHEN kind <> 'listing' THEN url END
    ORDER BY fetched_at DESC, page_id DESC) = 1
""".replace("{classified}", CLASSIFIED_CAPTURES_SQL)

CAPTURE_INTAKE_SQL = """
WITH copies AS (
    SELECT page_id, count(*) - 1 AS duplicate_rows FROM captures GROUP BY page_id
), kept AS ({scan_pages})
SELECT c.page_id, c.url, c.kind, c.slug, c.page_num,
       CASE WHEN c.status = 404 THEN 'rejected_404'
            WHEN c.html IS NULL THEN 'rejected_empty'
            WHEN c.page_id IN (SELECT page_id FROM kept) THEN 'kept'
            ELSE 'superseded' END AS disposition,
       CAST(d.duplicate_rows AS BIGINT) AS duplicate_rows
FROM ({classified}) c JOIN copies d ON d.page_id = c.page_id
""".replace("{scan_pages}", SCAN_PAGES_SQL).replace("{classified}", CLASSIFIED_CAPTURES_SQL)
