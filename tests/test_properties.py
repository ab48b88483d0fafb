"""Randomized checks: closed-form and blocked computations equal literal walks."""

from __future__ import annotations

import datetime
import re
from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dirlens.functions.text import js_trim, title_case
from dirlens.operators import catalog as K
from dirlens.operators import runs as R

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
EVENT_SCHEMA = "run_id bigint, seq bigint, ts timestamp, phase string, kind string, name string, n bigint, message string"
T0 = datetime.datetime(2026, 3, 2)

task_events = st.lists(
    st.tuples(
        st.integers(1, 2),
        st.sampled_from(["task_start", "task_end"]),
        st.sampled_from(["a", "b", "c", None]),
    ),
    max_size=40,
)


def simulate_open_tasks(events, n=4):
    """Walk each run's task rows in seq order with one FIFO queue per name."""
    out = {}
    for run in sorted({e[0] for e in events}):
        queues, open_starts = {}, []
        for seq, (r, kind, name) in enumerate(events):
            if r != run:
                continue
            q = queues.setdefault(name, deque())
            if kind == "task_start":
                q.append(seq)
            elif q:
                q.popleft()
        open_starts = sorted((s, name) for name, q in queues.items() for s in q)
        out[run] = ([name for _, name in open_starts[-n:]], max(len(open_starts) - n, 0))
    return out


@SETTINGS
@given(events=task_events)
def test_open_tasks_equal_a_fifo_walk(spark, events):
    rows = [(r, seq, T0, "details", kind, name, None, None) for seq, (r, kind, name) in enumerate(events)]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = {r["run_id"]: (r["names"], r["overflow"]) for r in R.open_tasks(df, 4, block=4).collect()}
    assert got == simulate_open_tasks(events)


progress_events = st.lists(
    st.tuples(
        st.sampled_from(["categories_total", "details_total", "category_done", "detail_ok", "detail_failed", "retry"]),
        st.integers(0, 5),
    ),
    max_size=40,
)


@SETTINGS
@given(events=progress_events)
def test_run_progress_in_blocks_equals_running_sums(spark, events):
    rows = [(1, seq, T0, "listings", kind, None, n, None) for seq, (kind, n) in enumerate(events)]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = {r["seq"]: (r["listing_pct"], r["detail_pct"]) for r in R.run_progress(df, block=3).collect()}
    want, cats, details, cats_total, details_total = {}, 0, 0, None, None
    for seq, (kind, n) in enumerate(events):
        cats += kind == "category_done"
        details += kind in ("detail_ok", "detail_failed")
        cats_total = n if kind == "categories_total" else cats_total
        details_total = n if kind == "details_total" else details_total

        def pct(done, total):
            return 0 if not total else (done * 200 + total) // (total * 2)

        want[seq] = (pct(cats, cats_total), pct(details, details_total))
    assert got == want


def title_case_rule(text: str) -> str:
    spaced = text.replace("-", " ")
    return re.sub(r"[A-Za-z0-9_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:], spaced)


@SETTINGS
@given(words=st.lists(st.text(alphabet="ab-_.? éZ9 ", max_size=8), min_size=1, max_size=5))
def test_title_case_and_trim_follow_their_rules(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = df.select("s", title_case(F.col("s")).alias("t"), js_trim(F.col("s")).alias("r")).collect()
    for row in got:
        assert row["t"] == title_case_rule(row["s"])
        assert row["r"] == row["s"].strip()


LISTING_SCHEMA = (
    "page_id bigint, card_id int, page_num int, name string, description string, category string, "
    "subcategory string, tags string, url string, logo_url string, rating string, review_count string, "
    "pricing string, badge string, external_url string"
)

listing_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 3), st.integers(1, 3), st.sampled_from(["s1", "s2"]), st.sampled_from(["u1", "u2", "u3"])),
    max_size=25,
    unique_by=lambda t: (t[0], t[1]),
)


@SETTINGS
@given(rows=listing_rows)
def test_dedup_first_seen_is_idempotent_and_keeps_the_first_arrival(spark, rows):
    data = [(p, c, n, f"{p}-{c}", "", "Cat", s, "", u, "", "", "", "", "", "") for p, c, n, s, u in rows]
    df = spark.createDataFrame(data, LISTING_SCHEMA)
    once = K.dedup_first_seen(df)
    twice = K.dedup_first_seen(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    first = {}
    for p, c, n, s, u in sorted(rows, key=lambda t: (t[3], t[2], t[0], t[1])):
        first.setdefault(u, f"{p}-{c}")
    assert {r["url"]: r["name"] for r in once.collect()} == first


def test_js_trim_removes_unicode_white_space(spark):
    df = spark.createDataFrame([("\u00a0\u2003 x y \u3000\ufeff\n",)], "s string")
    assert df.select(js_trim(F.col("s"))).first()[0] == "x y"


pages_and_cards = st.lists(
    st.tuples(
        st.sampled_from(["s1", "s2"]),
        st.integers(1, 6),
        st.lists(st.sampled_from(["u1", "u2", "u3", "u4", "u5"]), max_size=3),
    ),
    max_size=12,
    unique_by=lambda t: (t[0], t[1]),
)


def walk_cutoff(pages, max_pages):
    """Read each slug's pages 1, 2, ... until a page adds nothing, one is missing, or the limit."""
    out = {}
    for slug in {s for s, _, _ in pages}:
        by_num = {n: set(urls) for s, n, urls in pages if s == slug}
        seen, new = set(), {}
        for n in sorted(by_num):
            new[n] = len(by_num[n] - seen)
            seen |= by_num[n]
        kept, n = set(), 1
        while n in by_num and (max_pages is None or n <= max_pages):
            kept.add(n)
            if new[n] == 0:
                break
            n += 1
        for n in by_num:
            out[(slug, n)] = (new[n], n in kept)
    return out


@SETTINGS
@given(pages=pages_and_cards, max_pages=st.one_of(st.none(), st.integers(1, 4)))
def test_pagination_cutoff_equals_a_page_by_page_walk(spark, pages, max_pages):
    listing = spark.createDataFrame([(s, n) for s, n, _ in pages], "slug string, page_num int")
    urls = spark.createDataFrame([(s, n, u) for s, n, us in pages for u in us], "slug string, page_num int, url string")
    got = K.pagination_cutoff(listing, urls, max_pages).collect()
    assert {(r["slug"], r["page_num"]): (r["new_urls"], r["kept"]) for r in got} == walk_cutoff(pages, max_pages)
