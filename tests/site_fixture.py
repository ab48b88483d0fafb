"""A small hand-written directory site, captured as rows of the captures table.

Every page, tool, URL and social profile here is made up for the tests.
"""

from __future__ import annotations

import datetime

BASE = "https://tooldex.example"
CAPTURE_SCHEMA = (
    "page_id bigint, url string, html string, status int, page_num int, fetched_at timestamp, final_url string"
)


def at(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2026, 3, day, hour)


INDEX = """<html><body>
<nav><a href="/ai-tools/best">Best</a><a href="/ai-tools/">All</a></nav>
<section><h2> AI Writing Tools </h2>
  <ul><li><a href="/ai-tools/writing?sort=new">Writing</a></li>
      <li><a href="https://tooldex.example/ai-tools/seo/extra">SEO</a></li></ul></section>
<section><div><a href="/ai-tools/image-gen"><img src="i.png"></a></div><h2>Images</h2>
  <a href="/ai-tools/image-gen">Image generators</a></section>
<div><h2>AI Code Tools Generator</h2><a href="/ai-tools/code#top">Code</a></div>
<div><h2>AI Tools</h2><a href="/ai-tools/misc">Misc</a></div>
<p><a href="/ai-tools/x.ai-my_app">No heading</a></p>
</body></html>"""


def card(href, inner):
    return f'<a href="{href}">{inner}</a>'


LISTING_WRITING_1 = "<html><body>" + "".join(
    [
        card(
            "/tool/quill",
            '<img data-src="https://cdn.example/q.png"><h3> Quill </h3><p>Writes things.</p>'
            '<span>Rated 4.5 out of 5 (120)</span><div><span>Freemium plan</span></div>'
            '<span> New </span><a href="/ai-tools/writing">#Writing</a><a href="/ai-tools/seo"> </a><a href="/ai-tools/docs">Docs, PDFs</a>'
            '<a href="https://quill.example/?utm_source=tooldex&amp;ref=1">Visit</a>',
        ),
        card("https://tooldex.example/tool/shared", '<div class="tool-title">Shared</div>'),
        card("//h.example/tool/odd", "<p>" + "x" * 600 + "</p>"),
        card("/tool/my-app?ref=x", "<span>Featured tool</span><span>Since (2024)</span>"),
    ]
) + "</body></html>"

LISTING_WRITING_2 = "<html><body>" + card("/tool/quill", "<h2>Quill again</h2>") + card(
    "/tool/late", "<h3>Late</h3><span>Rated 3.9 out of 5 (7)</span>"
) + "</body></html>"

LISTING_WRITING_3 = "<html><body>" + card("/tool/late", "<h3>Late</h3>") + "</body></html>"
LISTING_WRITING_4 = "<html><body>" + card("/tool/never", "<h3>Never</h3>") + "</body></html>"

LISTING_SEO_1 = "<html><body>" + card("/tool/shared", "<h3>Shared in SEO</h3>") + card(
    "/tool/seo-only", '<img src="/img/s.png"><h3>Seo Only</h3>'
) + "</body></html>"

LISTING_CODE_1 = "<html><body>" + card("/tool/coder", "<h3>Coder</h3>") + "</body></html>"
LISTING_UNKNOWN_1 = "<html><body>" + card("/tool/ghost", "<h3>Ghost</h3>") + "</body></html>"

DETAIL_QUILL = """<html><head><meta name="description" content="  Quill writes.  ">
<script type="application/ld+json">{"@type": "SoftwareApplication", "name": "Quill"}</script>
<script type="application/ld+json">{broken</script>
<script type="application/ld+json">[1, 2]</script></head>
<body>
<p>short</p>
<p>  Quill is a writing assistant that drafts, edits and polishes long documents for busy teams.  </p>
<div>Basic $9/month</div>
<section><div>Pro $29/month</div></section>
<p>Prices: $1,299.00/year or $9.5 or $9 and $5, $10/month</p>
<p>Accuracy and Reliability: 4.5 Ease of Use - 4 Overall Score 4.7.1</p>
<p>Rated 4.6 out of 5 from 1,234 reviews with 1,234,567 visits</p>
<h3>Drafting</h3><p>Writes first drafts.</p>
<h4>Hi</h4><p>Too short a heading.</p>
<h3>Editing</h3><div>Not a paragraph.</div>
<h2>Pros</h2><ul><li> Fast </li><li></li></ul>
<div><h2>Icons</h2><ul><li>Counts as a con</li></ul></div>
<ol><li>No holder</li></ol>
<a href="/ai-tools/writing"> #Writing</a><a href="/ai-tools/writing">#Writing</a><a href="/ai-tools/seo">SEO</a>
<a href="https://quill.example/home?utm_source=tooldex">Visit site</a>
<a href="https://dropbox.com/a">Files</a><a href="https://twitter.com/quill">Tw</a>
<a href="https://github.com/tooldex">Ours</a><a href="https://github.com/quill">Code</a>
<p>Platform: Web, iOS
Pricing: Free</p>
<p>Not Verified</p>
<p>Last Updated: 13/45/2024</p>
<p>Who is it for: writers
editors
</p>
<p>Created by Quill Labs
</p>
</body></html>"""

DETAIL_LATE = """<html><body><p>UPDATED: 05/06/2024</p>
<p>Unverified. 7 visits. Created by Acme Inc.
</p><p>Who Uses: nobody</p><p>Creator: Solo Dev</p></body></html>"""

DETAIL_CRLF = "<html><body><p>Target Users:\r\nstudents\r\nteachers\r\n</p></body></html>"


def site_rows():
    """(page_id, url, html, status, page_num, fetched_at, final_url) rows of the fixture site."""
    w = f"{BASE}/ai-tools/writing"
    return [
        (1, f"{BASE}/ai-tools", INDEX, 200, None, at(1), None),
        (2, f"{BASE}/ai-tools", "<html><body>stale</body></html>", 200, None, at(1) - datetime.timedelta(days=1), None),
        (3, w, LISTING_WRITING_1, None, None, at(2), None),
        (4, f"{w}?page=2", LISTING_WRITING_2, 200, None, at(2), None),
        (5, f"{w}?page=3", LISTING_WRITING_3, 200, None, at(2), None),
        (6, f"{w}?page=4", LISTING_WRITING_4, 200, None, at(2), None),
        (7, f"{BASE}/ai-tools/seo", LISTING_SEO_1, 200, None, at(3), None),
        (8, f"{BASE}/ai-tools/seo", LISTING_SEO_1.replace("Seo Only", "Older"), 200, None, at(1), None),
        (9, f"{BASE}/ai-tools/code", LISTING_CODE_1, 200, 1, at(3), None),
        (10, f"{BASE}/ai-tools/unknown", LISTING_UNKNOWN_1, 200, None, at(3), None),
        (11, f"{BASE}/tool/quill", DETAIL_QUILL, 200, None, at(4), None),
        (11, f"{BASE}/tool/quill", DETAIL_QUILL, 200, None, at(4), None),
        (12, f"{BASE}/tool/late", DETAIL_LATE, 500, None, at(4), None),
        (13, f"{BASE}/tool/seo-only", "<html><body>gone</body></html>", 404, None, at(5), None),
        (14, f"{BASE}/tool/crlf", DETAIL_CRLF, 200, None, at(5), None),
        (15, f"{BASE}/tool/empty", None, 200, None, at(5), None),
        (16, f"{BASE}/about", "<html><body>About</body></html>", 200, None, at(5), None),
    ]


def site_captures(spark):
    return spark.createDataFrame(site_rows(), CAPTURE_SCHEMA)
