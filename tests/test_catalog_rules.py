"""Catalog assembly on the test tables, checked against plain-Python restatements.

Cards and categories are extracted once with Spark; every rule that combines them
(cutoff, dedup, counts, top-k, frontier, merges, estimates) is recomputed here by brute
force over the collected rows and compared with the Spark operators.
"""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict

import pytest

from dirlens.operators import analysis as A
from dirlens.operators import catalog as K
from dirlens.operators.cards import card_urls
from dirlens.plans import jobs as J
from dirlens.plans.directory import directory
from dirlens.sources.captures import read_captures, read_table

BASE = "https://tooldex.example"


class World:
    """Spark results for one table folder, plus the collected inputs of the rules."""

    def __init__(self, spark, tables_dir):
        self.spark = spark
        self.captures = read_captures(spark, tables_dir)
        self.d = directory(self.captures)
        self.pages = [r.asDict() for r in self.d.pages().collect()]
        self.categories = {r["slug"]: r["category"] for r in self.d.categories().collect()}
        self.listings = [r.asDict() for r in self.d.listings().collect()]
        urls = card_urls(self.d.raw_cards().select("page_id", "card_id", "slug", "page_num", "href"))
        self.card_urls = [r.asDict() for r in urls.collect()]
        self.seen = read_table(spark, tables_dir, "seen_urls")
        self.prior = read_table(spark, tables_dir, "prior_catalog")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_root):
    return World(spark, f"{data_root}/{request.param}")


def expected_cutoff(w: World):
    listing_pages = {(p["slug"], p["page_num"]) for p in w.pages if p["kind"] == "listing"}
    urls = defaultdict(set)
    for c in w.card_urls:
        urls[(c["slug"], c["page_num"])].add(c["url"])
    out = {}
    for slug in {s for s, _ in listing_pages}:
        nums = sorted(n for s, n in listing_pages if s == slug)
        seen_before = set()
        new = {}
        for n in nums:
            new[n] = len(urls[(slug, n)] - seen_before)
            seen_before |= urls[(slug, n)]
        kept = set()
        n = 1
        while n in new:
            kept.add(n)
            if new[n] == 0:
                break
            n += 1
        for n in nums:
            out[(slug, n)] = (new[n], n in kept)
    return out


def expected_dedup(w: World, kept):
    rows = [r for r in w.listings if kept.get((r["subcategory"], r["page_num"]), (0, False))[1]]
    first = {}
    for r in sorted(rows, key=lambda r: (r["subcategory"], r["page_num"], r["page_id"], r["card_id"])):
        first.setdefault(r["url"], r)
    return first, rows


def test_pagination_cutoff(world):
    got = {(r["slug"], r["page_num"]): (r["new_urls"], r["kept"]) for r in world.d.cutoff().collect()}
    assert got == expected_cutoff(world)


def test_dedup_first_seen(world):
    first, _ = expected_dedup(world, expected_cutoff(world))
    got = {r["url"]: r.asDict() for r in world.d.deduped().collect()}
    assert got == first


def test_category_counts_and_top(world):
    first, _ = expected_dedup(world, expected_cutoff(world))
    page1 = {p["slug"] for p in world.pages if p["kind"] == "listing" and p["page_num"] == 1}
    names = {c for s, c in world.categories.items() if s in page1}
    tools = Counter(r["category"] for r in first.values())
    counts = {c: tools.get(c, 0) for c in names}
    top = max(counts.values(), default=0)
    finished = K.finished_slugs(world.d.categories(), world.d.pages())
    got = {r["category"]: (r["tools"], r["share_of_max"]) for r in K.category_counts(world.d.deduped(), finished).collect()}
    assert got == {c: (n, (n / top if top else 0.0)) for c, n in counts.items()}
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:6]
    top_rows = K.top_categories(K.category_counts(world.d.deduped(), finished)).collect()
    assert [(r["rank"], r["category"], r["tools"]) for r in top_rows] == [
        (i + 1, c, n) for i, (c, n) in enumerate(ranked)
    ]


def test_crawl_frontier(world):
    cut = expected_cutoff(world)
    first, _ = expected_dedup(world, cut)
    captured = {r["url"] for r in world.captures.select("url").collect()}
    root = f"{BASE}/ai-tools/"
    want = {("listing", root + s) for s in world.categories}
    want |= {("listing", f"{root}{s}?page={n + 1}") for (s, n), (new, kept) in cut.items() if kept and new > 0 and s in world.categories}
    want |= {("detail", u) for u in first}
    want = {kv for kv in want if kv[1] not in captured}
    got = K.crawl_frontier(world.d.categories(), world.d.cutoff(), world.d.deduped(), world.captures.select("url"))
    assert {(r["kind"], r["url"]) for r in got.collect()} == want


def test_crawl_frontier_pages_through_discovered_slugs_only(spark):
    cut = spark.createDataFrame([("known", 1, 3, True), ("made-up", 1, 3, True)], "slug string, page_num int, new_urls long, kept boolean")
    none = spark.createDataFrame([], "url string")
    got = K.crawl_frontier(spark.createDataFrame([("known", "Known")], "slug string, category string"), cut, none, none)
    root = f"{BASE}/ai-tools/known"
    assert {tuple(r) for r in got.collect()} == {("listing", root), ("listing", f"{root}?page=2")}


def test_unseen_listings(world):
    first, _ = expected_dedup(world, expected_cutoff(world))
    seen = {r["url"] for r in world.seen.collect() if r["url"] is not None}
    got = {r["url"] for r in K.unseen_listings(world.d.deduped(), world.seen).collect()}
    assert got == set(first) - seen


def test_cross_listed_tools(world):
    first, rows = expected_dedup(world, expected_cutoff(world))
    slugs = defaultdict(set)
    for r in rows:
        slugs[r["url"]].add(r["subcategory"])
    want = {u: (sorted(s), len(s), first[u]["subcategory"]) for u, s in slugs.items() if len(s) >= 2}
    got = A.cross_listed_tools(world.d.kept_listings(), world.d.deduped()).collect()
    assert {r["url"]: (r["slugs"], r["n_slugs"], r["winner"]) for r in got} == want


def test_catalog_merge_appends_this_crawl_after_prior_exports(world, tmp_path):
    first, _ = expected_dedup(world, expected_cutoff(world))
    fields = K.LISTING_FIELDS
    prior = sorted((r.asDict() for r in world.prior.dropDuplicates().collect()), key=lambda r: (r["run_id"], r["position"]))
    current = sorted(first.values(), key=lambda r: (r["subcategory"], r["page_num"], r["page_id"], r["card_id"]))
    ordered = [r for r in prior + current if r["url"] != ""]
    first_pos, last = {}, {}
    for r in ordered:
        first_pos.setdefault(r["url"], len(first_pos))
        last[r["url"]] = r
    want = {u: (first_pos[u],) + tuple(last[u][f] for f in fields) for u in first_pos}
    got = J.catalog_merge_upsert(world.captures, world.prior, str(tmp_path / "merged")).collect()
    assert {r["url"]: (r["position"],) + tuple(r[f] for f in fields) for r in got} == want


def test_sort_positions_follow_unicode_collation(spark):
    rows = [(c, "s", 1, i, 0, f"u{i}") for i, c in enumerate(["Z", "b", "É", "a", "B", "A", "a"])]
    df = spark.createDataFrame(rows, "category string, subcategory string, page_num int, page_id bigint, card_id int, url string")
    got = sorted((r["position"], r["category"], r["url"]) for r in K.sort_positions(df).collect())
    assert [(c, u) for _, c, u in got] == [("a", "u3"), ("a", "u6"), ("A", "u5"), ("b", "u1"), ("B", "u4"), ("É", "u2"), ("Z", "u0")]


def test_estimates_stay_within_their_bounds(world):
    _, rows = expected_dedup(world, expected_cutoff(world))
    exact = defaultdict(set)
    for r in rows:
        exact[r["category"]].add(r["url"])
    got = {r["category"]: r["approx_tools"] for r in A.approx_tools_per_category(world.d.kept_listings()).collect()}
    assert set(got) == set(exact)
    for category, urls in exact.items():
        n = len(urls)
        assert (got[category] == n) if n < 100 else abs(got[category] - n) <= 0.05 * n


def test_rating_quantiles_lie_within_one_percent_of_rank(world):
    typed = world.d.typed()
    ratings = defaultdict(list)
    for r in typed.collect():
        if r["overall_rating"] is not None:
            ratings[r["category"]].append(r["overall_rating"])
    got = {r["category"]: r for r in A.approx_rating_quantiles(typed).collect()}
    assert set(got) == set(ratings)
    for category, values in ratings.items():
        values.sort()
        n = len(values)
        assert got[category]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = math.floor(max(0.0, q * n - 0.01 * n - 1))
            hi = math.ceil(min(n - 1.0, q * n + 0.01 * n))
            assert got[category][col] in values[lo : hi + 1], (category, q)


def test_results_do_not_depend_on_input_partitioning(spark, data_root):
    captures = read_captures(spark, f"{data_root}/odd")
    one = directory(captures.coalesce(1)).deduped()
    many = directory(captures.repartition(13, "url")).deduped()
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_pricing_mix(world):
    first, _ = expected_dedup(world, expected_cutoff(world))

    def cls(label):
        low = label.lower()
        if low == "":
            return "none"
        for name in ["contact for pricing", "free trial", "freemium", "free", "paid"]:
            if name in low:
                return name
        return "other"

    want = Counter((r["category"], cls(r["pricing"])) for r in first.values())
    got = {(r["category"], r["pricing_class"]): r["tools"] for r in A.pricing_mix(world.d.deduped()).collect()}
    assert got == dict(want)


def test_catalog_changes(world):
    first, _ = expected_dedup(world, expected_cutoff(world))
    fields = [f for f in K.LISTING_FIELDS if f != "url"]
    before = {}
    for r in sorted((r.asDict() for r in world.prior.collect()), key=lambda r: (r["run_id"], r["position"])):
        if r["url"] != "":
            before[r["url"]] = r
    want = {}
    for url in set(before) | set(first):
        if url not in before:
            want[url] = ("new", [])
        elif url not in first:
            want[url] = ("gone", [])
        else:
            diff = [f for f in fields if before[url][f] != first[url][f]]
            want[url] = ("changed" if diff else "unchanged", diff)
    got = A.catalog_changes(world.prior, world.d.deduped(), K.LISTING_FIELDS).collect()
    assert {r["url"]: (r["change"], r["changed_fields"]) for r in got} == want


def test_rating_disagreement(world):
    typed = world.d.typed()
    want = {
        r["url"]: abs(r["rating"] - r["overall_rating"])
        for r in typed.collect()
        if r["rating"] is not None and r["overall_rating"] is not None and abs(r["rating"] - r["overall_rating"]) > 0.25
    }
    got = {r["url"]: r["difference"] for r in A.rating_disagreement(typed).collect()}
    assert got == pytest.approx(want)


def test_capture_freshness(world):
    from dirlens.sources.captures import scan_pages

    pages = defaultdict(dict)
    for p in scan_pages(world.captures).drop("html").collect():
        pages[p["kind"]][(p["slug"], p["page_num"]) if p["kind"] == "listing" else p["url"]] = p["fetched_at"]
    newest = max(t for by_key in pages.values() for t in by_key.values())
    got = {r["kind"]: r for r in A.capture_freshness(world.captures).collect()}
    assert set(got) == set(pages)
    for kind, by_key in pages.items():
        ages = sorted((newest - t) / datetime.timedelta(days=1) for t in by_key.values())
        row = got[kind]
        assert row["pages"] == len(ages)
        assert row["oldest_age_days"] == pytest.approx(ages[-1])
        assert row["stale_pages"] == sum(a > 30 for a in ages)
        n = len(ages)
        lo, hi = math.floor(max(0.0, 0.5 * n - 0.01 * n - 1)), math.ceil(min(n - 1.0, 0.5 * n + 0.01 * n))
        assert any(row["median_age_days"] == pytest.approx(a) for a in ages[lo : hi + 1])


def test_reachable_pages_equal_a_breadth_first_search(world):
    from collections import deque

    cut = expected_cutoff(world)
    listing = {(p["slug"], p["page_num"]): p["url"] for p in world.pages if p["kind"] == "listing"}
    details = {p["url"] for p in world.pages if p["kind"] == "detail"}
    urls_on = defaultdict(set)
    for c in world.card_urls:
        urls_on[(c["slug"], c["page_num"])].add(c["url"])

    def links(node):
        kind, key = node
        if kind == "index":
            return [("listing", (s, 1)) for s in world.categories if (s, 1) in listing]
        if kind == "listing":
            new, kept = cut.get(key, (0, False))
            if not kept:
                return []
            out = [("detail", u) for u in urls_on[key] if u in details]
            slug, n = key
            if new > 0 and (slug, n + 1) in listing:
                out.append(("listing", (slug, n + 1)))
            return out
        return []

    depth = {}
    queue = deque()
    for p in world.pages:
        if p["kind"] == "index":
            depth[("index", p["url"])] = 0
            queue.append(("index", p["url"]))
    while queue:
        node = queue.popleft()
        for nxt in links(node):
            if nxt not in depth:
                depth[nxt] = depth[node] + 1
                queue.append(nxt)
    want = {}
    for (kind, key), d in depth.items():
        url = listing[key] if kind == "listing" else key
        if url not in want or d < want[url][1]:
            want[url] = (kind, d)
    urls = card_urls(world.d.raw_cards().select("slug", "page_num", "href")).select("slug", "page_num", "url")
    got = A.reachable_pages(world.d.pages(), world.d.categories(), world.d.cutoff(), urls).collect()
    assert {r["url"]: (r["kind"], r["depth"]) for r in got} == want
