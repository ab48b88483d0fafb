"""Pages with unknown declarations, or cut off inside markup, keep their text and no markup; exports keep their order."""

from __future__ import annotations

import pyarrow as pa
import pytest

from dirlens.operators.catalog import pagination_cutoff
from dirlens.sources import pages
from dirlens.sources.html_tree import parse_page, parse_raw


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a</p><![foo[x]]><p>b</p>", b"ab"),
        ('<p>a</p><a href="/', b"a"),
        ("<p>a</p></di", b"a"),
        ("<p>a<!-- never closed", b"a"),
        ("<p>a<!-- odd end --!>b</p>", b"ab"),
        ("a<!-->b", b"ab"),
        ("<p>a<script>var cut = 1;", b"avar cut = 1;"),
        ("<title>a &amp", b"a &"),
        ("a < b", b"a < b"),
    ],
)
def test_markup_without_an_end(html, text):
    assert parse_page(html, "https://site.example/")[0] == text


def test_an_empty_page_zero_does_not_end_a_slug(spark):
    pages = spark.createDataFrame([("s", 0), ("s", 1), ("s", 2), ("s", 3)], "slug string, page_num int")
    urls = spark.createDataFrame([("s", 1, "a"), ("s", 2, "b")], "slug string, page_num int, url string")
    kept = {r["page_num"]: r["kept"] for r in pagination_cutoff(pages, urls).collect()}
    assert kept == {0: False, 1: True, 2: True, 3: True}


def test_a_page_that_cannot_be_parsed_is_reported_and_ends_no_job(spark, monkeypatch):
    def fail(html, url, final_url=None):
        if "bad" in url:
            raise ValueError("made up for the test")
        return parse_raw(html, url, final_url)

    monkeypatch.setattr(pages, "parse_raw", fail)
    batch = pa.RecordBatch.from_pydict({"url": ["https://site.example/bad", "https://site.example/good"], "html": ["<p>a</p>", "<p>b</p>"]})
    found = next(pages._parse_batches(iter([batch]), ["url"])).to_pylist()
    assert [(r["text"], len(r["elements"]), r["parse_error"]) for r in found] == [(b"", 0, "ValueError: made up for the test"), (b"b", 2, None)]
