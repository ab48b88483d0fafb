"""Run analytics recomputed event by event in plain Python on the test tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from dirlens.operators import runs as R
from dirlens.sources.captures import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def events(request, spark, data_root):
    df = read_table(spark, f"{data_root}/{request.param}", "run_events")
    by_run = defaultdict(list)
    for r in df.collect():
        by_run[r["run_id"]].append(r.asDict())
    for rows in by_run.values():
        rows.sort(key=lambda r: r["seq"])
    return df, by_run


@pytest.mark.parametrize("n,width", [(10, 54), (2, 56)])
def test_recent_errors(events, n, width):
    df, by_run = events
    want = {}
    for run, rows in by_run.items():
        errors = [r for r in rows if r["kind"] == "error"][-n:]
        for rank, r in enumerate(errors, start=1):
            message = r["message"][:width] if r["message"] is not None else None
            want[(run, r["seq"])] = (rank, message)
    got = {(r["run_id"], r["seq"]): (r["rank"], r["message"]) for r in R.recent_errors(df, n, width).collect()}
    assert got == want


def test_run_throughput(events):
    df, by_run = events
    want = {}
    for run, rows in by_run.items():
        start = min(r["ts"] for r in rows)
        details = tools = 0
        for r in rows:
            details += r["kind"] in ("detail_ok", "detail_failed")
            tools += (r["n"] or 0) if r["kind"] == "category_done" else 0
            delta = r["ts"] - start
            elapsed = ((delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds) // 1000 / 1000
            if elapsed < 1:
                rate = 0.0
            else:
                rate = (details if r["phase"] == "details" else tools) / elapsed
            want[(run, r["seq"])] = (elapsed, rate)
    got = {(r["run_id"], r["seq"]): (r["elapsed"], r["rate"]) for r in R.run_throughput(df).collect()}
    assert set(got) == set(want)
    for key, (elapsed, rate) in want.items():
        assert got[key][0] == pytest.approx(elapsed) and got[key][1] == pytest.approx(rate), key
