"""Task durations, run timelines, page versions and fill rates against a walk over the rows in order."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pytest

from dirlens.operators import history as H
from dirlens.operators import runs as R
from dirlens.plans import queries as Q
from dirlens.plans.directory import capture_facts
from dirlens.streaming import jobs as S
from tests.site_fixture import site_captures


@pytest.mark.parametrize("block", [3, R.BLOCK])
def test_an_end_closes_the_oldest_open_task_of_its_name(spark, odd, block):
    events = spark.read.parquet(f"{odd}/run_events.parquet").dropDuplicates(["run_id", "seq"])
    open_tasks, closed = defaultdict(list), []
    for e in sorted(events.collect(), key=lambda e: (e["run_id"], e["seq"])):
        waiting = open_tasks[e["run_id"], e["name"]]
        if e["kind"] == "task_start":
            waiting.append(e)
        elif e["kind"] == "task_end" and waiting:
            s = waiting.pop(0)
            closed.append((s["run_id"], s["seq"], e["seq"], s["name"], s["phase"], (e["ts"] - s["ts"]).total_seconds()))
    ranks, want = Counter(), set()
    for task in sorted(closed, key=lambda t: (-t[5], t[1])):
        ranks[task[0], task[4]] += 1
        want.add((*task, ranks[task[0], task[4]]))
    got = R.task_durations(events, block).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_ends_without_a_task_do_nothing(spark):
    # s = start, e = end; made up so that ends come before, between and after starts
    kinds = {"s": "task_start", "e": "task_end"}
    at = datetime.datetime(2026, 3, 2)
    rows = [(1, i, at + datetime.timedelta(seconds=i * i), "p", kinds[k], None) for i, k in enumerate("eesseeesese")]
    events = spark.createDataFrame(rows, "run_id bigint, seq bigint, ts timestamp_ntz, phase string, kind string, name string")
    pairs = sorted((r["start_seq"], r["end_seq"]) for r in R.task_durations(events, block=2).collect())
    assert pairs == [(2, 4), (3, 5), (7, 8), (9, 10)]


def test_the_minutes_of_a_run_add_up_to_its_summary(spark, odd):
    names = ["tools", "listing_pages", "details", "failures", "retries", "errors"]
    sums = defaultdict(Counter)
    for r in S.stream_run_timeline(spark, odd).collect():
        assert r["minute"].second == r["minute"].microsecond == 0
        sums[r["run_id"]].update({n: r[n] for n in names})
    assert {k: [v[n] for n in names] for k, v in sums.items()} == {
        r["run_id"]: [r[n] for n in names] for r in Q.run_summary(spark, odd).collect()
    }


@pytest.mark.parametrize("block", [2, R.BLOCK])
def test_page_versions_are_runs_of_equal_captures(spark, odd, block):
    facts = capture_facts(spark.read.parquet(f"{odd}/captures.parquet"), ("detail",), H.HISTORY_FIELDS)
    pages, want = defaultdict(list), []
    for f in sorted(facts.collect(), key=lambda f: (f["fetched_at"] or datetime.datetime.min, f["page_id"])):
        versions = pages[f["url"]]
        if not versions or versions[-1][1] != f["detail"]:
            versions.append([f["fetched_at"], f["detail"], 0])
        versions[-1][2] += 1
    for url, versions in pages.items():
        ends = [v[0] for v in versions[1:]] + [None]
        want += [(url, i, v[0], end, v[2], *v[1]) for i, (v, end) in enumerate(zip(versions, ends), 1)]
    got = [tuple(r) for r in H.tool_page_history(facts, block).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_fill_rates_of_a_small_site(spark):
    rates = H.field_fill_rates(capture_facts(site_captures(spark), ("listing", "detail"))).collect()
    got = {(r["week"], r["source"], r["field"]): (r["total"], r["filled"], r["share"]) for r in rates}
    week = datetime.date(2026, 3, 2)  # a Monday
    assert got[week, "detail", "verified"] == (3, 3, 1.0)
    assert got[week, "detail", "json_ld"] == (3, 1, 1 / 3)
    assert got[week, "card", "badge"][0] == 4 + 2 + 1 + 1 + 2 + 1 + 1
    assert got[week, "listing", "cards"] == (7, 7, 1.0)
    before = datetime.date(2026, 2, 23)
    assert {k[1:]: v for k, v in got.items() if k[0] == before and k[1] != "card"} == {("listing", "cards"): (1, 1, 1.0)}


def test_lost_pages_were_fetched_but_not_stored(spark):
    log = spark.createDataFrame(
        [(1, "u", 0, 3, None, 200, None), (2, "u", 0, 3, None, 404, None), (1, "v", 0, 3, None, 200, None), (1, "w", 0, 0, None, None, "timeout")],
        "run_id bigint, url string, attempt int, max_retries int, ts timestamp, status int, error string",
    )
    captures = spark.createDataFrame(
        [(1, "u", None, 200), (1, "u", None, 200), (2, "u", "<p>", 404), (3, "v", "<p>", None), (4, "x", "<p>", 500)],
        "page_id bigint, url string, html string, status int",
    )
    got = {r["url"]: tuple(r)[2:] for r in R.fetch_capture_audit(log, captures).collect()}
    assert got == {
        "u": (1, 1, 0, 2, 0, True), "v": (1, 0, 0, 1, 1, False), "w": (0, 0, 1, 0, 0, False), "x": (0, 0, 0, 1, 1, False),
    }
