"""Category taxonomy from the directory's index page.

Index pages are few and do not grow with the crawl, so everything here works on a handful
of rows; the category dimension it produces is small by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirlens.functions import elements as E
from dirlens.functions.text import (
    HEADING_GENERATORS_PATTERN,
    HEADING_PREFIX_PATTERN,
    HEADING_TOOLS_PATTERN,
    js_trim,
    title_case,
)
from dirlens.site import DEFAULT_SITE, SiteProfile


class NoCategoriesError(RuntimeError):
    """Raised when discovery finds no category at all; the run must not publish anything."""


def link_array(text: Column, elements: Column, site: SiteProfile = DEFAULT_SITE) -> Column:
    """array<struct(link_pos, node_id, slug, text, parent)> of a page's category links.

    A category link is an anchor whose raw href contains the index marker. The slug is the
    href after the first marker, cut before the first '/' and then before the first '?'; a
    '#fragment' stays. Empty slugs and 'best' are dropped and link_pos ranks the rest.
    parent is the section heading of the link: the nearest ancestor that has a direct
    ``h2`` child gives the trimmed text of its first such child, even when blank or placed
    after the link; '' when no ancestor has one.
    """
    # Bound once: read as a column, the whole page text would be copied for every link.
    return E.let(text, lambda whole: _link_array(whole, elements, site.index_marker))


def _link_array(text: Column, elements: Column, marker: str) -> Column:
    def to_link(e):
        href = e["attrs"]["href"]
        after = F.substring(href, F.instr(href, marker) + len(marker), 1 << 30)
        slug = F.substring_index(F.substring_index(after, "/", 1), "?", 1)
        return F.struct(e["node_id"].alias("node_id"), slug.alias("slug"), E.text_of(text, e).alias("text"))

    def with_parent(pos, link, headings):
        section = E.nearest_ancestor_id(
            elements, E.by_id(elements, link["node_id"]), lambda a: F.get(headings, a["node_id"]).isNotNull()
        )
        parent = E.let(
            E.by_id(elements, F.get(headings, section)),
            lambda h: F.when(h.isNull(), F.lit("")).otherwise(E.trimmed_text_of(text, h)),
        )
        return F.struct(
            pos.cast("int").alias("link_pos"),
            link["node_id"].alias("node_id"),
            link["slug"].alias("slug"),
            link["text"].alias("text"),
            parent.alias("parent"),
        )

    links = F.transform(F.filter(elements, lambda e: E.href_contains(e, marker)), to_link)
    kept = F.filter(links, lambda l: ~l["slug"].isin("", "best"))
    # Headings are looked up by their section, so an index page costs its length and not links times elements.
    return E.let(
        E.first_children(elements, "h2"),
        lambda headings: F.transform(kept, lambda link, pos: with_parent(pos, link, headings)),
    )


def explode_links(pages: DataFrame, links: Column) -> DataFrame:
    return pages.select("page_id", F.explode(links).alias("l")).select(
        "page_id", "l.link_pos", "l.slug", "l.text", "l.parent", "l.node_id"
    )


def first_link_per_slug(links: DataFrame) -> DataFrame:
    """The first link of every slug by (page_id, link_pos); dropped when its text is blank."""
    first = links.groupBy("slug").agg(F.min(F.struct("page_id", "link_pos", "text", "parent")).alias("f"))
    return first.select(
        F.col("f.page_id").alias("page_id"),
        F.col("f.link_pos").alias("link_pos"),
        "slug",
        F.col("f.text").alias("text"),
        F.col("f.parent").alias("parent"),
    ).filter(js_trim(F.col("text")) != "")


def link_section_heading(first_links: DataFrame) -> DataFrame:
    """slug, link text and the heading of the section the kept link sits in."""
    return first_links.select("slug", "text", "parent")


def category_name(parent, slug):
    """Heading to category name: drop 'AI ', then ' Tool(s)', then ' Generator(s)', trim.

    An empty result falls back to the slug in title case.
    """
    name = F.regexp_replace(parent, HEADING_PREFIX_PATTERN, "")
    name = F.regexp_replace(name, HEADING_TOOLS_PATTERN, "")
    name = F.regexp_replace(name, HEADING_GENERATORS_PATTERN, "")
    name = js_trim(name)
    return F.when(name == "", title_case(slug)).otherwise(name)


def category_dimension(headings: DataFrame) -> DataFrame:
    """One row per discovered slug with its category name; many slugs may share a name."""
    return headings.select("slug", category_name(F.col("parent"), F.col("slug")).alias("category"))


def require_categories(categories: DataFrame) -> DataFrame:
    """Count discovered slugs and fail right away when there are none.

    The count is taken eagerly in the driver on purpose: a lazily raised error would be
    pruned by the optimizer whenever a later step does not read the count.
    """
    total = categories.count()
    if total == 0:
        raise NoCategoriesError("category discovery found no category slug")
    spark = categories.sparkSession
    return spark.createDataFrame([(total,)], "categories_total bigint")
