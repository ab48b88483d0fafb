"""Streams end where the batch queries end, also across a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dirlens.operators.cards import card_urls
from dirlens.plans import queries as Q
from dirlens.plans.directory import PAGE_META, facts_of
from dirlens.sources.captures import classify
from dirlens.sources.pages import parse_pages
from dirlens.streaming import incremental as I
from dirlens.streaming import jobs as S
from tests.helpers import assert_same_rows, spark_rows
from tests.site_fixture import site_captures


@pytest.fixture(scope="module")
def split_site(spark, tmp_path_factory):
    """The hand-written site as two files: the source folder starts with the first only."""
    root = tmp_path_factory.mktemp("stream-site")
    rows = site_captures(spark)
    first = rows.filter(F.col("page_id") <= 9)
    second = rows.filter(F.col("page_id") > 9)
    whole = str(root / "whole")
    rows.write.parquet(f"{whole}/captures.parquet")
    first.coalesce(1).write.parquet(str(root / "part1"))
    second.coalesce(1).write.parquet(str(root / "part2"))
    return root, whole


def copy_parquet_files(src, dst):
    import shutil

    dst.mkdir(exist_ok=True)
    for f in src.glob("*.parquet"):
        shutil.copy(f, dst / f"{src.name}-{f.name}")


def test_stream_catalog_ends_equal_to_the_batch_catalog_across_a_restart(spark, split_site, tmp_path):
    root, whole = split_site
    source = tmp_path / "source"
    copy_parquet_files(root / "part1", source)
    out = str(tmp_path / "out")
    I.run_stream_catalog(spark, str(source), out)
    copy_parquet_files(root / "part2", source)
    got = I.run_stream_catalog(spark, str(source), out)
    assert_same_rows(spark_rows(got), spark_rows(Q.flat_catalog(spark, whole)))
    versions = sorted(r["version"] for r in I.published_versions(spark, out).collect())
    assert versions == ["v000000000000-0", "v000000000000-1", "v000000000001-0", "v000000000001-1"]


def test_listings_are_published_before_details_and_a_replay_changes_nothing(spark, split_site, tmp_path):
    root, whole = split_site
    out = str(tmp_path / "out")
    captures = spark.read.parquet(f"{whole}/captures.parquet")

    class StopsBeforeDetails(I.CatalogPublisher):
        STAGES = I.CatalogPublisher.STAGES[:1]

    StopsBeforeDetails(out)(captures, 0)
    first = I.read_stream_catalog(spark, out)
    assert first.count() == Q.flat_catalog(spark, whole).count()
    assert first.filter(F.col("verified").isNotNull()).count() == 0
    I.CatalogPublisher(out)(captures, 0)
    whole_catalog = spark_rows(I.read_stream_catalog(spark, out))
    assert_same_rows(whole_catalog, spark_rows(Q.flat_catalog(spark, whole)))
    StopsBeforeDetails(out)(captures, 0)  # a replay that stops half-way
    assert_same_rows(spark_rows(I.read_stream_catalog(spark, out)), whole_catalog)


def test_stream_new_urls_emits_each_url_once_across_a_restart(spark, split_site, tmp_path):
    root, whole = split_site
    source = tmp_path / "source"
    copy_parquet_files(root / "part1", source)
    out = str(tmp_path / "out")
    I.run_new_urls(spark, str(source), out)
    copy_parquet_files(root / "part2", source)
    copy_parquet_files(root / "part1", source / "again")
    got = I.run_new_urls(spark, str(source), out).collect()
    urls = [r["url"] for r in got]
    assert len(urls) == len(set(urls))
    usable = classify(site_captures(spark)).filter(
        (F.col("kind") == "listing") & F.col("html").isNotNull() & (F.coalesce(F.col("status"), F.lit(0)) != 404)
    )
    facts = facts_of(parse_pages(usable.select(*PAGE_META, "html")))
    cards = facts.select("page_id", F.posexplode("cards").alias("card_id", "c")).select("page_id", "card_id", "c.href")
    want = {r["url"] for r in card_urls(cards).select("url").distinct().collect()}
    assert set(urls) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_counters_and_outcomes_equal_batch(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    counters = S.stream_run_counters(spark, tables)
    summary = Q.run_summary(spark, tables).select(*counters.columns)
    assert_same_rows(spark_rows(counters), spark_rows(summary))
    assert_same_rows(spark_rows(S.stream_fetch_outcomes(spark, tables)), spark_rows(Q.fetch_outcomes(spark, tables)))


def test_stream_catalog_equals_batch_catalog_on_test_tables(spark, data_root):
    tables = f"{data_root}/sf0.01"
    assert_same_rows(spark_rows(S.stream_catalog(spark, tables)), spark_rows(Q.flat_catalog(spark, tables)))
