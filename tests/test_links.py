"""Link targets, their state and page weights against plain walks over the same pages."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dirlens.operators import links as N
from dirlens.plans import jobs as J
from dirlens.plans import queries as Q
from dirlens.sources.html_tree import parse_page
from tests.site_fixture import BASE, CAPTURE_SCHEMA, at


def links_of(pages) -> dict[str, set[str]]:
    """The page URLs that link to each of the site's URLs."""
    found = defaultdict(set)
    for page in pages:
        for element in parse_page(page["html"], page["url"])[1]:
            href = dict(element["attrs"]).get("href")
            if element["tag"] == "a" and href is not None:
                href = href.partition("#")[0]
                url = href if href.startswith("http") else BASE + href
                if url.startswith(BASE + "/"):
                    found[url].add(page["url"])
    return found


def test_targets_are_judged_by_their_latest_capture(spark, odd, tmp_path):
    captures = spark.read.parquet(f"{odd}/captures.parquet")
    latest = {}
    for c in sorted(captures.collect(), key=lambda c: (c["fetched_at"], c["page_id"])):
        latest[c["url"]] = c
    linking = links_of(Q.scan_pages(spark, odd).collect())
    want = {}
    for url, pages in linking.items():
        c = latest.get(url)
        moved = c and c["status"] != 404 and c["final_url"] not in (None, url)
        state = "uncaptured" if c is None else "removed" if c["status"] == 404 else "redirected" if moved else "ok"
        want[url] = (state, c["final_url"] if moved else None, len(pages))
    got = J.link_check_job(captures, str(tmp_path)).collect()
    assert len(got) == len(want) and {r["url"]: (r["state"], r["moved_to"], r["linking_urls"]) for r in got} == want
    repairs = spark.read.parquet(f"{tmp_path}/repairs").collect()
    assert {(r["target"], r["url"]) for r in repairs} == {(u, p) for u, (state, *_) in want.items() if state != "ok" for p in linking[u]}
    assert len(repairs) == sum(n for state, _, n in want.values() if state != "ok")


def test_odd_hrefs(spark):
    # A made-up page with links as authors mistype them.
    hrefs = ["", "#top", "/a#x", "/a", "a", "//other.example/a", "https://tooldex.example", "https://tooldex.example/b?c=1&amp;d=2", "http://tooldex.example/a", "mailto:x"]
    html = "<a>none</a>" + "".join(f'<a href="{h}">x</a>' for h in hrefs) + '<link href="/style.css">'
    captures = spark.createDataFrame([(1, f"{BASE}/about", html, None, None, at(2), None)], CAPTURE_SCHEMA)
    pages = J.parsed_pages(captures, ["other"]).select("url", N.link_targets(F.col("elements")).alias("targets"))
    assert sorted(pages.first()["targets"]) == [f"{BASE}//other.example/a", f"{BASE}/a", f"{BASE}/b?c=1&d=2"]


def solved(urls: list[str], links: set[tuple[str, str]]) -> np.ndarray:
    """Page weights from the whole matrix of links."""
    at_url, n = {u: i for i, u in enumerate(urls)}, len(urls)
    matrix = np.zeros((n, n))
    for source, target in links:
        if source != target and source in at_url and target in at_url:
            matrix[at_url[target], at_url[source]] = 1
    out = matrix.sum(0)
    matrix = np.where(out > 0, matrix / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15))


def test_page_weights_solve_the_link_equations(spark, odd, tmp_path):
    got = {r["url"]: r for r in J.page_importance_job(spark.read.parquet(f"{odd}/captures.parquet"), str(tmp_path)).collect()}
    pages = Q.scan_pages(spark, odd).collect()
    missing = {r["url"] for r in Q.crawl_frontier(spark, odd).collect()}
    captured = {p["url"] for p in pages}
    assert {u for u, r in got.items() if r["captured"]} == captured and got.keys() == captured | missing
    urls = sorted(got)
    want = solved(urls, {(source, target) for target, sources in links_of(pages).items() for source in sources})
    weights = np.array([got[u]["importance"] for u in urls])
    assert np.abs(weights / want - 1).max() < 1e-3 and abs(weights.mean() - 1) < 1e-3 and weights.min() >= 0.15
    queue = [r["importance"] for r in spark.read.parquet(f"{tmp_path}/next_urls").collect()]
    assert len(queue) == len(missing - captured) and queue == sorted(queue, reverse=True)


@pytest.mark.parametrize("links", [
    [],
    [("a", "a")],
    [("a", "b"), ("b", "a")],
    [(a, b) for a, b in zip("abcdefgh", "bcdefgha", strict=True)] + [("d", "a")],
    [(a, "h") for a in "abcdefg"] + [("h", "a"), ("x", "a"), ("a", "x")],
], ids=["none", "self", "pair", "ring", "hub"])
def test_small_link_graphs(spark, links):
    captured, missing = (spark.createDataFrame([(u,) for u in urls], "url string") for urls in ("abcde", "efgh"))
    rows = {r["url"]: r["importance"] for r in N.page_importance(captured, missing, spark.createDataFrame(links, "url string, target string")).collect()}
    assert sorted(rows) == list("abcdefgh")
    assert np.allclose([rows[u] for u in "abcdefgh"], solved(list("abcdefgh"), set(links)), rtol=1e-3)


def test_no_pages_have_no_weights(spark):
    none = spark.createDataFrame([], "url string")
    assert N.page_importance(none, none, spark.createDataFrame([], "url string, target string")).count() == 0
