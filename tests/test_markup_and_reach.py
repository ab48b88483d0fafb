"""Weekly markup patterns and category reach against counts made page by page."""

from __future__ import annotations

import datetime
from collections import defaultdict

from pyspark.sql import functions as F

from dirlens.operators import history as H
from dirlens.operators.cards import card_urls, explode_cards
from dirlens.plans import queries as Q
from dirlens.plans.directory import ALL_KINDS, capture_facts
from dirlens.sources.captures import usable_captures
from dirlens.sources.html_tree import start_patterns
from dirlens.site import DEFAULT_SITE


def monday(time: datetime.datetime) -> datetime.date:
    return time.date() - datetime.timedelta(days=time.weekday())


def test_start_tags_outside_hidden_markup():
    # A made-up page: tags in comments, raw text and templates don't count, nor does a cut-off one.
    html = (
        "</p><DIV class='b a  b'><p CLASS='B b' class=c>x<!-- <i> --><script>'<b>'</script><title><u></title>"
        "<noscript><img></noscript><template><s><template><q></template><s></template><br/><div class=''><em class='cut"
    )
    assert start_patterns(html) == ["br", "div", "div.a.b", "noscript", "p.B.b", "script", "template", "title"]


def test_markup_changes_by_counting_pages(spark, odd):
    pages = defaultdict(list)
    for p in usable_captures(spark.read.parquet(f"{odd}/captures.parquet"), DEFAULT_SITE, [*ALL_KINDS, "other"]).collect():
        pages[p["kind"], monday(p["fetched_at"])].append(set(start_patterns(p["html"])))
    want = {}
    for kind, week in pages:
        now = pages[kind, week]
        earlier = [w for k, w in pages if k == kind and w < week]
        before = pages[kind, max(earlier)] if earlier else []
        for pattern in set().union(*now, *before):
            n, m = (sum(pattern in p for p in some) for some in (now, before))
            want[week, kind, pattern] = (len(now), n, n / len(now), m / len(before) if before else None)
    got = Q.markup_changes(spark, odd).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
    assert any(r["pages"] == 0 for r in got)


def test_reach_of_every_span_of_weeks(spark, odd):
    categories = {r["slug"]: r["category"] for r in Q.category_dimension(spark, odd).collect()}
    cards = explode_cards(capture_facts(spark.read.parquet(f"{odd}/captures.parquet"), ("listing",)), F.col("cards"), [], ["slug", "fetched_at"])
    urls = defaultdict(lambda: defaultdict(set))
    for r in card_urls(cards).collect():
        if r["slug"] in categories:
            urls[categories[r["slug"]]][monday(r["fetched_at"])].add(r["url"])
    want = {
        (category, a, b): len(set().union(*(u for w, u in weeks.items() if a <= w <= b)))
        for category, weeks in urls.items() for a in weeks for b in weeks if a <= b
    }
    got = {tuple(r)[:3]: r["tools"] for r in Q.category_reach(spark, odd).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= max(1, want[k] * 0.05) for k in want)


def test_summaries_of_many_urls_merge_within_five_percent(spark):
    # Three weeks of 40,000 made-up urls each; every week shares half of them with the next.
    start = F.lit("2026-03-02").cast("timestamp_ntz")
    weeks = [
        spark.range(20_000 * w, 20_000 * w + 40_000).select(F.lit("c").alias("category"), (start + F.make_dt_interval(days=F.lit(7 * w))).alias("fetched_at"), F.col("id").cast("string").alias("url"))
        for w in range(3)
    ]
    got = {(r["from_week"].day, r["to_week"].day): r["tools"] for r in H.category_reach(H.weekly_summaries(weeks[0].union(weeks[1]).union(weeks[2]))).collect()}
    want = {(2, 2): 40, (9, 9): 40, (16, 16): 40, (2, 9): 60, (9, 16): 60, (2, 16): 80}
    assert got.keys() == want.keys() and all(abs(got[k] / 1000 / n - 1) < 0.05 for k, n in want.items())
