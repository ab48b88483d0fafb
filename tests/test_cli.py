"""The command-line runner lists every job and writes a job's result as Parquet."""

from __future__ import annotations

from dirlens.__main__ import jobs, main
from dirlens.plans import queries as Q


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(jobs())
    assert {"catalog_batch_job", "card_urls", "stream_catalog", "top_categories"} <= listed


def test_a_job_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_categories", sf001, out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in Q.top_categories(spark, sf001).collect())
