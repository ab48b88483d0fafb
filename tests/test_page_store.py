"""The page store against the scan of everything delivered, on captures made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from dirlens.plans import jobs as J
from dirlens.session import work_dir
from dirlens.sources.captures import scan_pages
from dirlens.sources.page_store import PageStore

SCHEMA = "page_id long, url string, html string, status int, page_num int, fetched_at timestamp_ntz, final_url string"
SITE = "https://tooldex.example"


def captures(count: int = 120) -> list[tuple]:
    made = random.Random(5)
    urls = [f"{SITE}/tool/t{i}" for i in range(25)] + [f"{SITE}/ai-tools/s{i}" for i in range(3)] + [f"{SITE}/ai-tools"]
    start = datetime(2026, 3, 2)
    rows = [
        (i, made.choice(urls), None if made.random() < 0.1 else f"<p>{i}</p>", made.choice([None, 200, 200, 404, 500]), None,
         start + timedelta(hours=made.randint(0, 600)), None)
        for i in range(count)
    ]
    return [*rows, *rows[:10]]


def stored(pages) -> set[tuple]:
    rows = [tuple(r) for r in pages.select("page_id", "url", "html", "kind", "slug", "page").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def scanned(spark, rows: list[tuple]) -> set[tuple]:
    frame = spark.createDataFrame(rows, SCHEMA)
    return {tuple(r) for r in scan_pages(frame).select("page_id", "url", "html", "kind", "slug", "page_num").collect()}


def test_each_version_equals_a_scan_of_what_was_delivered(spark):
    rows, store = captures(), PageStore(spark, f"{work_dir(spark, 'store-test')}/store", buckets=8)
    deliveries = [[], rows[70:], [r for r in rows if r[3] == 404], rows[:40], rows[:40], rows[30:70]]
    seen, at = [], []
    for delivery in deliveries:
        seen += delivery
        at.append((store.deliver(spark.createDataFrame(delivery, SCHEMA)), list(seen)))
        assert stored(store.pages()) == scanned(spark, seen)
    for version, before in at[1:4:2]:
        assert stored(store.pages(version)) == scanned(spark, before)
    changes = store.changes().collect()
    assert not [r for r in changes if r["version"] == at[4][0]]  # the same captures again
    replaced = {r["previous_page_id"] for r in changes}
    assert {r["page_id"] for r in changes} - replaced == {r[0] for r in scanned(spark, rows)}
    assert {r["page_id"] for r in store.quarantine().select("page_id").collect()} == {r[0] for r in rows} - {r[0] for r in scanned(spark, rows)}


def test_a_small_delivery_writes_few_buckets(spark):
    rows, store = captures(), PageStore(spark, f"{work_dir(spark, 'store-test')}/store", buckets=8)
    first = store.deliver(spark.createDataFrame(rows, SCHEMA))
    newer = (1000, f"{SITE}/tool/t1", "<p>new</p>", 200, None, datetime(2027, 1, 1), None)
    second = store.deliver(spark.createDataFrame([newer], SCHEMA))
    written = {r[0] for r in store.pages().where(f"version = {second}").select("bucket").distinct().collect()}
    assert len(written) == 1 and store.pages().where(f"version = {first}").count() > 0
    stored_html = spark.read.parquet(f"{store.path}/pages").groupBy("version").count().collect()
    assert dict(map(tuple, stored_html)) == {first: 120, second: 1}  # no page's HTML is written anew
    assert stored(store.pages()) == scanned(spark, [*rows, newer])


def test_weekly_deliveries_list_what_they_changed(spark):
    rows = captures()
    found = J.page_store_job(spark.createDataFrame(rows, SCHEMA), work_dir(spark, "store-test")).collect()
    current, expected = {}, set()
    monday = {r[0]: (r[5] - timedelta(days=r[5].weekday())).date() for r in rows}
    for week in sorted(set(monday.values())):
        kept = {(u, k, s, p): i for i, u, _, k, s, p in scanned(spark, [r for r in rows if monday[r[0]] <= week])}
        expected |= {(week, i, key[0], current.get(key)) for key, i in kept.items() if current.get(key) != i}
        current = kept
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("rows", [[], [(1, f"{SITE}/tool/a", None, 404, None, datetime(2026, 3, 2), None)]])
def test_deliveries_without_a_usable_capture_leave_the_store_empty(spark, rows):
    store = PageStore(spark, f"{work_dir(spark, 'store-test')}/store")
    store.deliver(spark.createDataFrame(rows, SCHEMA))
    assert store.pages().count() == 0 and store.changes().count() == 0
