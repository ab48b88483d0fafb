"""Category links of an index page that lists very many categories."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from dirlens.functions import elements as E
from dirlens.operators.taxonomy import link_array
from dirlens.sources.pages import parse_pages


def links_of(spark, html: str):
    pages = spark.createDataFrame([("https://tooldex.example/ai-tools", html)], "url string, html string")
    return parse_pages(pages).select(F.inline(link_array(F.col("text"), F.col("elements"))))


def test_links_of_a_long_index_page_take_time_in_proportion(spark):
    sections = "".join(
        f"<section><h2>Group {s}</h2><ul>" + "".join(f'<li><a href="/ai-tools/s{s}-{i}">Tool {i}</a></li>' for i in range(2000)) + "</ul></section>"
        for s in range(10)
    )
    start = time.monotonic()
    rows = links_of(spark, f"<html><body>{sections}</body></html>").collect()
    assert time.monotonic() - start < 60
    assert [(r.link_pos, r.slug, r.text, r.parent) for r in rows] == [
        (s * 2000 + i, f"s{s}-{i}", f"Tool {i}", f"Group {s}") for s in range(10) for i in range(2000)
    ]


def test_heading_is_the_first_one_of_the_nearest_section_that_has_any(spark):
    link = '<a href="/ai-tools/{}">x</a>'.format
    html = (
        f"<html><body>{link('before')}<section><h2> Outer </h2><h2>Second</h2><div>{link('plain')}"
        f"<div>{link('early')}<h2>Late</h2></div></div><div><h2> </h2><p>{link('blank')}</p></div></section></body></html>"
    )
    assert [(r.slug, r.parent) for r in links_of(spark, html).collect()] == [
        ("before", ""), ("plain", "Outer"), ("early", "Late"), ("blank", ""),
    ]


def test_first_children(spark):
    html = "<html><body><h2>a</h2><div><p>b</p><h2>c</h2><h2>d</h2></div><h2>e</h2></body></html>"
    pages = spark.createDataFrame([("https://tooldex.example/ai-tools", html), ("https://tooldex.example/about", "<p>x</p>")], "url string, html string")
    rows = parse_pages(pages).select(E.first_children(F.col("elements"), "h2").alias("found")).collect()
    # html 0, body 1, h2 2, div 3, p 4, h2 5, h2 6, h2 7
    assert [r.found for r in rows] == [[None, 2, None, 5], []]
