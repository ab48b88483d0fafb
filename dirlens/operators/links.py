"""Links between a site's own pages: where they lead, and how much weight they give each page."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirlens.site import DEFAULT_SITE, SiteProfile


def link_targets(elements: Column, site: SiteProfile = DEFAULT_SITE) -> Column:
    """The distinct URLs of the site that a parsed page's anchors lead to, without fragments.

    URLs are made as for cards: an href that starts with ``http`` stays as it is, any other
    gets the site's address in front.
    """
    hrefs = F.transform(
        F.filter(elements, lambda e: e["tag"] == "a"),
        lambda e: F.substring_index(F.try_element_at(e["attrs"], F.lit("href")), "#", 1),
    )
    urls = F.transform(hrefs, lambda href: F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(site.base_url), href)))
    return F.array_distinct(F.filter(urls, lambda url: url.startswith(f"{site.base_url}/")))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target), once for each page URL and each of the ``targets`` of any page with that URL."""
    return pages.select("url", F.explode("targets").alias("target")).distinct()


def link_check(links: DataFrame, captures: DataFrame) -> DataFrame:
    """The state of every link target, how many page URLs link to it, and where it moved to.

    The latest capture of a target decides: ``removed`` for status 404, ``redirected`` if it
    ended at another URL, else ``ok``; a target without a capture is ``uncaptured``.
    """
    linked = links.groupBy(F.col("target").alias("url")).agg(F.count(F.lit(1)).alias("linking_urls"))
    latest = captures.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "status", "final_url")).alias("latest"))
    status, final_url = F.col("latest.status"), F.col("latest.final_url")
    state = (
        F.when(F.col("latest").isNull(), "uncaptured")
        .when(status == 404, "removed")
        .when(final_url != F.col("url"), "redirected")
        .otherwise("ok")
    )
    checked = linked.join(latest, "url", "left").withColumn("state", state)
    return checked.select("url", "state", F.when(F.col("state") == "redirected", final_url).alias("moved_to"), "linking_urls")


#: The share of a page's weight that its links pass on.
PASSED_ON = 0.85


def page_importance(captured: DataFrame, missing: DataFrame, links: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """The weight of every page URL of ``captured`` and ``missing`` by the ``links`` that lead to it.

    A page has 0.15 of its own and gets 0.85 of what the pages linking to it share out, each
    in equal parts among its links. Pages without links share theirs out among all pages. The
    mean is 1. Links of a page to itself don't count. Each value lies within about twice
    ``tolerance``, relatively, of the exact solution.
    """
    known = captured.select("url", F.lit(True).alias("captured")).unionByName(missing.select("url", F.lit(False).alias("captured")))
    pages = known.groupBy("url").agg(F.max("captured").alias("captured")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    sources = pages.select("url", F.col("id").alias("source"))
    numbered = links.join(sources, "url").join(pages.select(F.col("url").alias("target"), "id"), "target")
    shares = numbered.filter(F.col("source") != F.col("id")).groupBy("source").agg(F.collect_list("id").alias("targets")).checkpoint()
    weights = _solve(pages.select("id"), shares, tolerance)
    mean = weights.agg(F.avg("weight")).first()[0]
    importance = F.greatest(F.col("weight") / F.lit(mean), F.lit(1 - PASSED_ON))
    return pages.join(weights, "id").select("url", "captured", importance.alias("importance"))


def _solve(pages: DataFrame, shares: DataFrame, tolerance: float, steps: int = 5) -> DataFrame:
    """(id, weight) with weight = 1 + 0.85 * the parts that ``shares`` (source, targets) give the page.

    What pages without links share out is the same for every page, so it only scales the
    solution and is left to the caller. After every few steps the last ones are combined so
    that what a further step would change is least; this takes far fewer steps than going on
    plainly. If no weight changes by more than ``tolerance`` in a step, none is further than
    that, relatively, from the solution, since every page has at least 1 of its own.
    """
    values, last_change = pages.withColumn("x0", F.lit(1.0)), float("inf")
    while True:
        for k in range(steps):
            part = F.col(f"x{k}") / F.size("targets")
            given = shares.join(values.select(F.col("id").alias("source"), f"x{k}"), "source")
            given = given.select(F.explode("targets").alias("id"), part.alias("part")).groupBy("id").agg(F.sum("part").alias("given"))
            following = F.lit(1.0) + F.lit(PASSED_ON) * F.coalesce("given", F.lit(0.0))
            values = values.join(given, "id", "left").withColumn(f"x{k + 1}", following).drop("given").checkpoint()
        changes = [F.col(f"x{k + 1}") - F.col(f"x{k}") for k in range(steps)]
        products = [F.sum(a * b) for a in changes for b in changes]
        change, *products = values.agg(F.max(F.abs(changes[-1])), *products).first()
        if change is None or change <= tolerance:
            return values.select("id", F.col(f"x{steps}").alias("weight"))
        factors = np.eye(steps)[-1]
        if change < last_change:
            matrix = np.array(products).reshape(steps, steps)
            factors = np.linalg.lstsq(matrix / np.trace(matrix), np.ones(steps), rcond=1e-14)[0]
            factors /= factors.sum()
        last_change = change
        combined = sum(F.lit(float(f)) * F.col(f"x{k + 1}") for k, f in enumerate(factors))
        values = values.select("id", combined.alias("x0"))
