"""Every directory query on a small hand-written site, with answers worked out by hand."""

from __future__ import annotations

import json

import pytest

from dirlens.plans import queries as Q
from tests.site_fixture import BASE, site_captures

T = f"{BASE}/tool"


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("site"))
    site_captures(spark).write.parquet(f"{folder}/captures.parquet")
    spark.createDataFrame(
        [(f"{T}/quill", None), (f"{T}/quill/", None), (None, None), (f"{T}/SHARED", None)],
        "url string, first_seen timestamp",
    ).write.parquet(f"{folder}/seen_urls.parquet")
    return folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def by_url(df):
    return {r["url"]: r.asDict() for r in df.collect()}


def test_scan_pages_keeps_latest_usable_capture_per_page(spark, site):
    got = rows(Q.scan_pages(spark, site), "page_id", "kind", "slug", "page_num")
    assert got == [
        (1, "index", None, None),
        (3, "listing", "writing", 1),
        (4, "listing", "writing", 2),
        (5, "listing", "writing", 3),
        (6, "listing", "writing", 4),
        (7, "listing", "seo", 1),
        (9, "listing", "code", 1),
        (10, "listing", "unknown", 1),
        (11, "detail", None, None),
        (12, "detail", None, None),
        (14, "detail", None, None),
        (16, "other", None, None),
    ]


def test_capture_intake_gives_every_capture_a_disposition(spark, site):
    got = {r["page_id"]: (r["disposition"], r["duplicate_rows"]) for r in Q.capture_intake(spark, site).collect()}
    assert got[2] == ("superseded", 0)
    assert got[8] == ("superseded", 0)
    assert got[11] == ("kept", 1)
    assert got[12] == ("kept", 0)
    assert got[13] == ("rejected_404", 0)
    assert got[15] == ("rejected_empty", 0)


def test_category_links_and_first_link_per_slug(spark, site):
    assert rows(Q.category_links(spark, site), "link_pos", "slug", "text") == [
        (0, "writing", "Writing"),
        (1, "seo", "SEO"),
        (2, "image-gen", ""),
        (3, "image-gen", "Image generators"),
        (4, "code#top", "Code"),
        (5, "misc", "Misc"),
        (6, "x.ai-my_app", "No heading"),
    ]
    assert rows(Q.first_link_per_slug(spark, site), "slug") == [
        ("code#top",), ("misc",), ("seo",), ("writing",), ("x.ai-my_app",)
    ]


def test_section_headings_and_category_names(spark, site):
    assert rows(Q.link_section_heading(spark, site), "slug", "parent") == [
        ("code#top", "AI Code Tools Generator"),
        ("misc", "AI Tools"),
        ("seo", "AI Writing Tools"),
        ("writing", "AI Writing Tools"),
        ("x.ai-my_app", ""),
    ]
    assert rows(Q.category_dimension(spark, site), "slug", "category") == [
        ("code#top", "Code Tools"),
        ("misc", "Tools"),
        ("seo", "Writing"),
        ("writing", "Writing"),
        ("x.ai-my_app", "X.Ai My_app"),
    ]
    assert Q.require_categories(spark, site).collect()[0]["categories_total"] == 5


def test_card_fields(spark, site):
    cards = {(r["page_id"], r["card_id"]): r.asDict() for r in Q.fill_card_names(spark, site).collect()}
    quill = cards[(3, 0)]
    assert quill == {
        "page_id": 3,
        "card_id": 0,
        "url": f"{T}/quill",
        "name": "Quill",
        "description": "Writes things.",
        "tags": "Writing, Docs, PDFs",
        "logo_url": "https://cdn.example/q.png",
        "rating": "4.5",
        "review_count": "120",
        "pricing": "Freemium plan",
        "badge": "New",
        "external_url": "https://quill.example/?utm_source=tooldex&ref=1",
    }
    assert cards[(3, 1)]["name"] == "Shared"
    odd = cards[(3, 2)]
    assert odd["url"] == "https://tooldex.example//h.example/tool/odd"
    assert odd["name"] == "Odd"
    assert odd["description"] == "x" * 500
    app = cards[(3, 3)]
    assert (app["name"], app["review_count"], app["badge"], app["pricing"]) == ("My App?Ref=X", "2024", "", "")
    assert cards[(7, 1)]["logo_url"] == f"{BASE}/img/s.png"
    assert all(v is not None for card in cards.values() for v in card.values())


def test_pagination_cutoff_stops_after_first_page_without_news(spark, site):
    assert rows(Q.pagination_cutoff(spark, site), "slug", "page_num", "new_urls", "kept") == [
        ("code", 1, 1, True),
        ("seo", 1, 2, True),
        ("unknown", 1, 1, True),
        ("writing", 1, 4, True),
        ("writing", 2, 1, True),
        ("writing", 3, 0, True),
        ("writing", 4, 1, False),
    ]


def test_attach_category_drops_undiscovered_slugs(spark, site):
    got = rows(Q.attach_category(spark, site), "page_id", "card_id", "subcategory", "category")
    assert {(p, s) for p, _, s, _ in got} == {(3, "writing"), (4, "writing"), (5, "writing"), (6, "writing"), (7, "seo")}
    assert {c for *_, c in got} == {"Writing"}
    assert rows(Q.union_listings(spark, site), "page_id", "card_id") == [(p, c) for p, c, _, _ in got]


EXPECTED_CATALOG = [
    # (url, subcategory, page_id, card_id, name) in arrival order
    (f"{T}/shared", "seo", 7, 0, "Shared in SEO"),
    (f"{T}/seo-only", "seo", 7, 1, "Seo Only"),
    (f"{T}/quill", "writing", 3, 0, "Quill"),
    ("https://tooldex.example//h.example/tool/odd", "writing", 3, 2, "Odd"),
    (f"{T}/my-app?ref=x", "writing", 3, 3, "My App?Ref=X"),
    (f"{T}/late", "writing", 4, 1, "Late"),
]


def test_dedup_first_seen_keeps_first_card_whole(spark, site):
    got = rows(Q.dedup_first_seen(spark, site), "url", "subcategory", "page_id", "card_id", "name")
    assert got == sorted(EXPECTED_CATALOG)


def test_unseen_listings_compares_urls_exactly(spark, site):
    got = {r["url"] for r in Q.unseen_listings(spark, site).collect()}
    assert got == {u for u, *_ in EXPECTED_CATALOG} - {f"{T}/quill"}


def test_sort_catalog_keeps_arrival_order_within_a_category(spark, site):
    got = sorted((r["position"], r["url"]) for r in Q.sort_catalog(spark, site).collect())
    assert got == [(i, u) for i, (u, *_) in enumerate(EXPECTED_CATALOG)]


def test_top_categories_and_counts(spark, site):
    assert rows(Q.category_counts(spark, site), "category", "tools", "share_of_max") == [("Writing", 6, 1.0)]
    assert rows(Q.top_categories(spark, site), "rank", "category", "tools") == [(1, "Writing", 6)]


def test_crawl_frontier_leaves_out_undiscovered_slugs(spark, site):
    assert rows(Q.crawl_frontier(spark, site), "kind", "url") == sorted(
        [
            ("detail", f"{T}/my-app?ref=x"),
            ("detail", f"{T}/shared"),
            ("detail", "https://tooldex.example//h.example/tool/odd"),
            ("listing", f"{BASE}/ai-tools/code#top"),
            ("listing", f"{BASE}/ai-tools/misc"),
            ("listing", f"{BASE}/ai-tools/seo?page=2"),
            ("listing", f"{BASE}/ai-tools/x.ai-my_app"),
        ]
    )


QUILL_DETAILS = {
    "full_description": "Quill is a writing assistant that drafts, edits and polishes long documents for busy teams.",
    "meta_description": "  Quill writes.  ",
    "pricing_raw": ["Basic $9/month", "Pro $29/month"],
    "prices_found": ["$9/month", "$29/month", "$1,299.00/year", "$9", "$5,", "$10/month"],
    "rating_dimensions": {"Accuracy and Reliability": "4.5", "Ease of Use": "4", "Overall Score": "4.7.1"},
    "overall_rating": "4.6",
    "detail_review_count": "234",
    "features": ["Drafting: Writes first drafts."],
    "pros": ["Fast", ""],
    "cons": ["Counts as a con"],
    "all_categories": ["Writing", "SEO"],
    "social_links": {"x": "https://dropbox.com/a", "twitter": "https://twitter.com/quill", "github": "https://github.com/quill"},
    "official_url": "https://quill.example/home",
    "platform": "Web, iOS\nPricing",
    "verified": "Yes",
    "visit_count": "1234,567",
    "last_updated": "13/45/2024",
    "target_users": "writers\neditors\n\nCreated by Quill Labs",
    "creator": "Quill Labs",
}

LATE_DETAILS = {
    "full_description": "",
    "meta_description": "",
    "pricing_raw": [],
    "prices_found": [],
    "rating_dimensions": {},
    "features": [],
    "pros": [],
    "cons": [],
    "all_categories": [],
    "social_links": {},
    "official_url": "",
    "platform": "",
    "verified": "No",
    "visit_count": "",
    "last_updated": "",
    "target_users": "",
    "creator": "Solo Dev",
    "json_ld": [],
}

DETAIL_QUERIES = {
    "full_description": Q.lead_paragraph,
    "meta_description": Q.meta_description,
    "pricing_raw": Q.pricing_blocks,
    "prices_found": Q.price_mentions,
    "rating_dimensions": Q.rating_dimensions,
    "overall_rating": Q.overall_rating,
    "detail_review_count": Q.detail_review_count,
    "features": Q.feature_pairs,
    "pros": Q.pros_cons,
    "cons": Q.pros_cons,
    "all_categories": Q.page_categories,
    "social_links": Q.social_links,
    "official_url": Q.official_url,
    "platform": Q.platform,
    "verified": Q.verified_flag,
    "visit_count": Q.visit_count,
    "last_updated": Q.last_updated,
    "target_users": Q.target_users,
    "creator": Q.creator,
    "json_ld": Q.json_ld,
}


@pytest.mark.parametrize("field", sorted(DETAIL_QUERIES))
def test_each_detail_field_query(spark, site, field):
    got = by_url(DETAIL_QUERIES[field](spark, site))
    assert set(got) == {f"{T}/quill", f"{T}/late", f"{T}/crlf"}
    if field in QUILL_DETAILS:
        assert got[f"{T}/quill"][field] == QUILL_DETAILS[field]
    if field in LATE_DETAILS:
        assert got[f"{T}/late"][field] == LATE_DETAILS[field]
    if field == "target_users":
        assert got[f"{T}/crlf"][field] == "students\nteachers"
    if field == "json_ld":
        parsed = [json.loads(b) for b in got[f"{T}/quill"][field]]
        assert parsed == [{"@type": "SoftwareApplication", "name": "Quill"}, [1, 2]]


def test_enrich_catalog_joins_details_with_rating_fallbacks(spark, site):
    got = by_url(Q.enrich_catalog(spark, site))
    assert set(got) == {u for u, *_ in EXPECTED_CATALOG}
    quill = got[f"{T}/quill"]
    for field, value in QUILL_DETAILS.items():
        assert quill[field] == value, field
    late = got[f"{T}/late"]
    assert (late["overall_rating"], late["detail_review_count"]) == ("3.9", "7")
    assert late["rating"] == "3.9" and late["verified"] == "No"
    for url in (f"{T}/shared", f"{T}/seo-only"):
        assert all(got[url][f] is None for f in QUILL_DETAILS), url


def test_flat_and_typed_catalog(spark, site):
    flat = by_url(Q.flat_catalog(spark, site))
    quill = flat[f"{T}/quill"]
    assert quill["pricing_raw"] == "Basic $9/month | Pro $29/month"
    assert quill["pros"] == "Fast || "
    assert quill["all_categories"] == "Writing, SEO"
    assert json.loads(quill["social_links"]) == QUILL_DETAILS["social_links"]
    assert list(json.loads(quill["rating_dimensions"])) == list(QUILL_DETAILS["rating_dimensions"])
    assert json.loads(quill["json_ld"]) == [{"@type": "SoftwareApplication", "name": "Quill"}, [1, 2]]
    late = flat[f"{T}/late"]
    assert (late["features"], late["social_links"], late["json_ld"]) == ("", "{}", "[]")
    assert flat[f"{T}/shared"]["json_ld"] is None
    typed = by_url(Q.typed_catalog(spark, site))
    q = typed[f"{T}/quill"]
    assert (q["rating"], q["overall_rating"], q["review_count"], q["visit_count"]) == (4.5, 4.6, 120, 1234567)
    assert q["tags"] == ["Writing", "Docs, PDFs"] and q["verified"] is True and q["last_updated"] is None
    assert typed[f"{T}/shared"]["tags"] == []
    assert typed[f"{T}/late"]["verified"] is False
    assert typed[f"{T}/shared"]["verified"] is None


def test_batch_jobs(spark, site):
    flat = rows(Q.flat_catalog(spark, site), "position", "url", "name")
    assert rows(Q.catalog_batch_job(spark, site), "position", "url", "name") == flat
    assert rows(Q.listing_catalog_job(spark, site), "position", "url", "name") == flat
    assert rows(Q.category_discovery_job(spark, site), "slug", "category") == rows(
        Q.category_dimension(spark, site), "slug", "category"
    )


def test_reachable_pages(spark, site):
    assert rows(Q.reachable_pages(spark, site), "url", "kind", "depth") == sorted(
        [
            (f"{BASE}/ai-tools", "index", 0),
            (f"{BASE}/ai-tools/seo", "listing", 1),
            (f"{BASE}/ai-tools/writing", "listing", 1),
            (f"{BASE}/ai-tools/writing?page=2", "listing", 2),
            (f"{BASE}/ai-tools/writing?page=3", "listing", 3),
            (f"{T}/quill", "detail", 2),
            (f"{T}/late", "detail", 3),
        ]
    )


def test_cross_listing_and_coverage(spark, site):
    assert rows(Q.cross_listed_tools(spark, site), "url", "slugs", "n_slugs", "winner") == [
        (f"{T}/shared", ["seo", "writing"], 2, "seo")
    ]
    assert rows(Q.detail_coverage(spark, site), "category", "tools", "with_details", "without_details") == [
        ("Writing", 6, 2, 4)
    ]
    assert rows(Q.approx_tools_per_category(spark, site), "category", "approx_tools") == [("Writing", 6)]
    assert rows(Q.top_categories_all_pages(spark, site), "rank", "category", "tools") == [(1, "Writing", 7)]


def test_capture_intake_writes_clean_and_quarantine_tables(spark, site, tmp_path):
    from dirlens.plans.jobs import capture_intake_job
    from dirlens.sources.captures import read_captures

    out = str(tmp_path / "intake")
    capture_intake_job(read_captures(spark, site), out)
    clean = spark.read.parquet(f"{out}/captures/table=clean_pages")
    quarantine = spark.read.parquet(f"{out}/captures/table=quarantine")
    assert sorted(r["page_id"] for r in clean.collect()) == sorted(
        r["page_id"] for r in Q.scan_pages(spark, site).collect()
    )
    assert {r["page_id"]: r["disposition"] for r in quarantine.collect()} == {
        2: "superseded", 8: "superseded", 13: "rejected_404", 15: "rejected_empty"
    }


def test_max_pages_ends_every_slug(spark):
    from dirlens.plans.directory import directory

    captures = site_captures(spark)
    one = directory(captures, kinds=("index", "listing"), max_pages=1).cutoff()
    assert {(r["slug"], r["page_num"]) for r in one.filter("kept").collect()} == {
        ("code", 1), ("seo", 1), ("unknown", 1), ("writing", 1)
    }
    two = directory(captures, kinds=("index", "listing"), max_pages=2).cutoff()
    assert sorted(r["page_num"] for r in two.filter("kept AND slug = 'writing'").collect()) == [1, 2]
