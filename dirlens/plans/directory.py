"""The directory job, composed from operators over a table of captures.

Parsing HTML is by far the most expensive step, so a whole job reads and shuffles the
HTML column once and parses every kept page once: ``page_facts`` turns each page into the
small facts its kind yields (category links of index pages, cards of listing pages, the
20 fields of detail pages) and writes them to the checkpoint folder. Everything after
that - taxonomy, pagination cutoff, dedup, enrichment, sorting - reads those facts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirlens.operators import cards as C
from dirlens.operators import catalog as K
from dirlens.operators import details as D
from dirlens.operators import taxonomy as T
from dirlens.operators.links import link_targets
from dirlens.session import ensure_checkpoint_dir
from dirlens.site import DEFAULT_SITE, SiteProfile
from dirlens.sources.captures import scan_pages, usable_captures
from dirlens.sources.pages import parse_pages

PAGE_META = ["page_id", "url", "kind", "slug", "page_num", "fetched_at", "final_url", "status"]


def parsed_pages(
    captures: DataFrame, kinds: list[str], site: SiteProfile = DEFAULT_SITE, clean: bool = False
) -> DataFrame:
    """Parsed kept pages of the given kinds.

    ``clean`` says that ``captures`` is a clean page table (``clean_pages``): its rows are
    already the kept pages, filed by kind, so other kinds aren't read and no HTML is shuffled.
    """
    if clean:
        kept = captures.filter(F.col("kind").isin(kinds)).withColumn("page_num", F.col("page"))
    else:
        kept = scan_pages(captures, site, kinds=kinds)
    return parse_pages(kept.select(*PAGE_META, "html"))


def facts_of(
    parsed: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    detail_fields: list[str] | None = None,
    with_details: bool = True,
    with_targets: bool = False,
) -> DataFrame:
    """Per-page facts: links for index pages, cards for listings, details for detail pages if wanted.

    ``with_targets`` adds the site's URLs that any page links to.
    """
    text, elements, kind = F.col("text"), F.col("elements"), F.col("kind")
    fields = (detail_fields or list(D.DETAIL_TYPES)) if with_details else []
    staged = parsed.select(
        *PAGE_META,
        "text",
        "elements",
        "parse_error",
        *[F.when(kind == "detail", c).alias(name) for name, c in (D.staged_inputs(text, elements, fields) if fields else {}).items()],
    )
    return staged.select(
        *PAGE_META,
        "parse_error",
        F.when(kind == "index", T.link_array(text, elements, site)).alias("links"),
        F.when(kind == "listing", C.card_array(text, elements, C.CARD_FIELDS + C.FACT_FIELDS_EXTRA, site)).alias(
            "cards"
        ),
        *([F.when(kind == "detail", D.detail_struct(text, elements, fields, site, staged=True)).alias("detail")] if fields else []),
        *([link_targets(elements, site).alias("targets")] if with_targets else []),
    )


ALL_KINDS = ("index", "listing", "detail")
LISTING_KINDS = ("index", "listing")


def page_facts(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    kinds: tuple[str, ...] = ALL_KINDS,
    materialize: bool = True,
    detail_fields: list[str] | None = None,
    clean: bool = False,
) -> DataFrame:
    """Facts of every kept page of the given kinds, each page parsed once.

    With ``materialize`` the facts are written to the session's checkpoint folder, which
    cuts the lineage back to the HTML: later steps and retries never parse again.
    """
    facts = facts_of(parsed_pages(captures, list(kinds), site, clean), site, detail_fields, "detail" in kinds)
    if materialize:
        ensure_checkpoint_dir(captures.sparkSession)
        facts = facts.checkpoint(eager=True)
    return facts


def capture_facts(
    captures: DataFrame, kinds: tuple[str, ...], detail_fields: list[str] | None = None, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Facts of every usable capture of the given kinds, superseded ones included."""
    ensure_checkpoint_dir(captures.sparkSession)
    pages = usable_captures(captures, site, list(kinds)).select(*PAGE_META, "html")
    return facts_of(parse_pages(pages), site, detail_fields, "detail" in kinds).checkpoint(eager=True)


@dataclass
class Directory:
    """Lazily derived tables of one directory job over ``facts``.

    The category dimension and the pagination cutoff are small (one row per slug and per
    listing page) and read by several steps, so each is built once per instance and the
    dimension is written to the checkpoint folder.
    """

    facts: DataFrame
    site: SiteProfile = DEFAULT_SITE
    max_pages: int | None = None
    _memo: dict = field(default_factory=dict, repr=False)

    def _once(self, name: str, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # -- taxonomy ----------------------------------------------------------
    def links(self) -> DataFrame:
        return T.explode_links(self.facts.filter(F.col("kind") == "index"), F.col("links"))

    def first_links(self) -> DataFrame:
        return T.first_link_per_slug(self.links())

    def headings(self) -> DataFrame:
        return T.link_section_heading(self.first_links())

    def categories(self) -> DataFrame:
        return self._once("categories", lambda: T.category_dimension(self.headings()).checkpoint(eager=True))

    # -- cards -------------------------------------------------------------
    def raw_cards(self) -> DataFrame:
        listing = self.facts.filter(F.col("kind") == "listing")
        return C.explode_cards(listing, F.col("cards"), C.CARD_FIELDS, ["slug", "page_num"])

    def tag_items(self) -> DataFrame:
        """(page_id, card_id, tag_items): each card's tag labels as a list."""
        listing = self.facts.filter(F.col("kind") == "listing")
        return C.explode_cards(listing, F.col("cards"), C.FACT_FIELDS_EXTRA, [])

    def typed(self) -> DataFrame:
        return K.typed_catalog(self.enriched(), self.tag_items().select("page_id", "card_id", "tag_items"))

    def cards(self) -> DataFrame:
        return C.fill_card_names(C.card_urls(self.raw_cards(), self.site), self.site)

    def listings(self) -> DataFrame:
        return C.attach_category(self.cards(), self.categories())

    def listing_pages(self) -> DataFrame:
        return self.facts.filter(F.col("kind") == "listing").select("slug", "page_num")

    def cutoff(self) -> DataFrame:
        def build():
            urls = C.card_urls(self.raw_cards().select("slug", "page_num", "href"), self.site)
            return K.pagination_cutoff(self.listing_pages(), urls.select("slug", "page_num", "url"), self.max_pages)

        return self._once("cutoff", build)

    def kept_listings(self) -> DataFrame:
        return K.on_kept_pages(self.listings(), self.cutoff())

    def deduped(self) -> DataFrame:
        return K.dedup_first_seen(self.kept_listings())

    # -- details and catalog -----------------------------------------------
    def details(self) -> DataFrame:
        detail = self.facts.filter(F.col("kind") == "detail")
        return detail.select("url", "detail.*")

    def matched(self) -> DataFrame:
        """Listings with just the detail fields that were parsed, as the pages state them."""
        return self.deduped().join(self.details(), "url", "left")

    def enriched(self, enabled: bool = True) -> DataFrame:
        return K.enrich_catalog(self.deduped(), self.details() if enabled else None, enabled)

    def sorted_catalog(self, enabled: bool = True) -> DataFrame:
        return K.sort_positions(self.enriched(enabled))

    def flat(self, enabled: bool = True) -> DataFrame:
        return K.flat_catalog(self.sorted_catalog(enabled))

    def pages(self) -> DataFrame:
        return self.facts.select(*PAGE_META)

    def unreadable_pages(self) -> DataFrame:
        """Kept pages that couldn't be parsed, with the reason; they give no links, cards or details."""
        return self.facts.filter(F.col("parse_error").isNotNull()).select(*PAGE_META, "parse_error")


def directory(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    kinds: tuple[str, ...] = ALL_KINDS,
    max_pages: int | None = None,
    detail_fields: list[str] | None = None,
    clean: bool = False,
) -> Directory:
    """The directory job's tables over ``captures``, parsing the given page kinds once."""
    facts = page_facts(captures, site, kinds=kinds, detail_fields=detail_fields, clean=clean)
    return Directory(facts, site, max_pages)
