"""Catalog comparisons, related tables and refreshes against plain Python over the same catalog."""

from __future__ import annotations

import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dirlens.__main__ import main
from dirlens.plans import jobs as J
from dirlens.plans import queries as Q
from dirlens.operators.taxonomy import NoCategoriesError
from dirlens.session import work_dir
from tests.helpers import assert_same_rows, spark_rows
from tests.site_fixture import site_captures


@pytest.fixture(scope="module")
def catalog(spark, odd):
    return Q.enrich_catalog(spark, odd).collect()


def test_items_join_back_to_the_catalog_text(spark, odd):
    lists = defaultdict(dict)
    for r in Q.catalog_tables_job(spark, odd).collect():
        lists[r["url"], r["field"]][r["item_pos"]] = r["value"]
    separators = {"tags": ", ", "all_categories": ", ", "prices_found": ", ", "pricing_raw": " | ", "features": " || ", "pros": " || ", "cons": " || "}
    for tool in Q.flat_catalog(spark, odd).collect():
        for field, separator in separators.items():
            items = lists[tool["url"], field]
            assert sorted(items) == list(range(len(items)))
            assert separator.join(items[i] for i in sorted(items)) == (tool[field] or "")


def test_a_recrawl_ends_at_the_same_catalog_whatever_the_deliveries(spark, odd):
    want = spark_rows(Q.flat_catalog(spark, odd))
    assert_same_rows(spark_rows(Q.recrawl_refresh_job(spark, odd)), want)
    captures = spark.read.parquet(f"{odd}/captures.parquet")
    parts = [captures.filter(F.pmod(F.col("page_id"), F.lit(3)) == i) for i in (2, 0, 1, 2)]
    assert_same_rows(spark_rows(J.recrawl_refresh_job(parts, work_dir(spark, "recrawl-test"))), want)


def test_a_second_site_runs_from_the_command_line(spark, tmp_path):
    captures = site_captures(spark)
    for column in ("url", "html"):
        for old, new in (("tooldex", "hub"), ("/tool/", "/app/"), ("ai-tools", "apps")):
            captures = captures.withColumn(column, F.replace(column, F.lit(old), F.lit(new)))
    captures.write.parquet(str(tmp_path / "captures.parquet"))
    settings = ["base_url=https://hub.example", "item_marker=/app/", "category_marker=/apps/", "index_marker=apps/", "brand_token=hub"]
    options = [part for s in settings for part in ("--site", s)]
    assert main(["catalog_batch_job", str(tmp_path), str(tmp_path / "out"), *options, "--max-pages", "1"]) == 0
    urls = {r["url"] for r in spark.read.parquet(str(tmp_path / "out")).select("url").collect()}
    base = "https://hub.example/app"
    # Card links are appended to the base url as they are; the index links code as "code#top".
    assert urls == {f"{base}/{t}" for t in ("quill", "shared", "my-app?ref=x", "seo-only")} | {
        "https://hub.example//h.example/app/odd"
    }


def test_nothing_is_written_without_categories(spark, tmp_path):
    captures = site_captures(spark).filter("page_id > 2")
    for job in (J.catalog_batch_job, J.listing_catalog_job, J.catalog_tables_job, J.category_discovery_job):
        with pytest.raises(NoCategoriesError):
            job(captures, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
