"""Stalled page fetches from a stream against a walk over the whole log in time order."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

from dirlens.streaming import incremental as I
from dirlens.streaming import jobs as S


def walked(rows, gap: datetime.timedelta) -> set[tuple]:
    by_url = defaultdict(list)
    for r in {tuple(r): r for r in rows}.values():
        by_url[r["run_id"], r["url"]].append(r)
    out = set()
    for key, log in by_url.items():
        visits = []
        for r in sorted(log, key=lambda r: r["ts"]):
            if not visits or r["ts"] - visits[-1][-1]["ts"] > gap:
                visits.append([])
            visits[-1].append(r)
        out |= {
            (*key, v[0]["ts"], v[-1]["ts"], len(v)) for v in visits if all(r["error"] is not None and r["attempt"] < r["max_retries"] for r in v)
        }
    return out


def test_the_streamed_log_gives_the_stalled_visits(spark, odd):
    rows = spark.read.parquet(f"{odd}/fetch_log.parquet").collect()
    got = S.stream_stalled_fetches(spark, odd).collect()
    want = walked(rows, datetime.timedelta(minutes=2))
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_late_rows_correct_reports_in_any_order_and_after_a_restart(spark, tmp_path):
    # A made-up log: attempts of three URLs at random times, some exactly one gap apart, some repeated.
    rng, start = random.Random(7), datetime.datetime(2026, 3, 2)
    rows = []
    for _ in range(160):
        failed = rng.random() < 0.9
        at = start + datetime.timedelta(seconds=60 * rng.randrange(240) + rng.choice([0, 0, 30]))
        rows.append((1, f"u{rng.randrange(3)}", rng.randrange(2), 2, at, None if failed else 200, "closed" if failed else None))
    rows += rows[:20]
    rng.shuffle(rows)
    schema = "run_id bigint, url string, attempt int, max_retries int, ts timestamp_ntz, status int, error string"
    source = f"{tmp_path}/log"
    for part in range(4):
        spark.createDataFrame(rows[part::4], schema).coalesce(1).write.mode("append").parquet(source)
        got = I.run_stalled_fetches(spark, source, f"{tmp_path}/out", max_files_per_trigger=1).collect()
        want = walked(spark.read.parquet(source).collect(), datetime.timedelta(minutes=2))
        assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_with_a_lateness_old_state_is_dropped(spark, tmp_path):
    schema = "run_id bigint, url string, attempt int, max_retries int, ts timestamp_ntz, status int, error string"
    source, start = f"{tmp_path}/log", datetime.datetime(2026, 3, 2)
    late = (1, "u", 1, 2, start + datetime.timedelta(minutes=1), 200, None)
    for hours, extra in ((0, []), (5, []), (6, [late])):  # made up: the answer arrives six hours late
        row = (1, "u", 0, 2, start + datetime.timedelta(hours=hours), None, "closed")
        spark.createDataFrame([row, *extra], schema).coalesce(1).write.mode("append").parquet(source)
        I.run_stalled_fetches(spark, source, f"{tmp_path}/kept")
        got = I.run_stalled_fetches(spark, source, f"{tmp_path}/dropped", lateness="1 hour")
    assert {r["first_ts"].hour for r in got.collect()} == {0, 5, 6}
    assert {r["first_ts"].hour for r in I.run_stalled_fetches(spark, source, f"{tmp_path}/kept").collect()} == {5, 6}
