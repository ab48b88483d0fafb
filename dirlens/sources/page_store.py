"""A versioned store of the current capture of every page, which takes small deliveries cheaply.

A delivery writes the captures that it brings, and no HTML that the store has already. Which
capture of each page is current stands in lists of ids. Pages are dealt to buckets by a hash of
what names them, and only the lists of buckets in which a page was set or replaced are written
anew. Files are never changed, so the store stays readable as of every delivery: its pages are
the captures set up to then, without those that were replaced up to then.

    pages/version=<n>/table=clean_pages/kind=<kind>   captures that the delivery set
    pages/version=<n>/table=quarantine/kind=<kind>    what else it brought
    current/version=<n>/bucket=<b>                    the current capture of each of the bucket's pages
    buckets/version=<n>                               which version holds each bucket's list
    changes/version=<n>                               captures that the delivery set, and those they replaced
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirlens.functions.joins import broadcast_if_small
from dirlens.session import ensure_checkpoint_dir
from dirlens.site import DEFAULT_SITE, SiteProfile
from dirlens.sources.captures import CAPTURE_COLUMNS, classify, page_key

#: A delivery that changes one page writes the list of one of so many buckets anew.
BUCKETS = 64

STORED = (
    "page_id bigint, url string, html string, status int, page_num int, fetched_at timestamp_ntz, final_url string, "
    "slug string, page int, page_key string, disposition string, bucket int"
)
PARTITIONS = ["table", "kind"]
CURRENT = "page_key string, page_id bigint, fetched_at timestamp_ntz"


class PageStore:
    """The store under ``path``; a new one is empty. One delivery at a time may be written.

    ``buckets`` stays the same for a store's whole life: about one for each million pages that it will hold.
    """

    def __init__(self, spark: SparkSession, path: str, site: SiteProfile = DEFAULT_SITE, buckets: int = BUCKETS):
        self.spark, self.path, self.site, self.buckets = spark, path.rstrip("/"), site, buckets
        self.spark.createDataFrame([], "bucket int, held_by int").write.mode("append").parquet(f"{self.path}/buckets/version=0")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, version int").parquet(f"{self.path}/{name}")

    def version(self) -> int:
        """The number of deliveries that changed the store."""
        return self._table("buckets", "bucket int, held_by int").agg(F.max("version")).first()[0] or 0

    def _held(self, version: int) -> dict[int, int]:
        """The version that holds each bucket's list, as of ``version``."""
        held = self._table("buckets", "bucket int, held_by int").filter(F.col("version") == version)
        return {row["bucket"]: row["held_by"] for row in held.collect() if row["bucket"] >= 0}

    def _current(self, held: dict[int, int]) -> DataFrame:
        """The current captures of the buckets in ``held``, without their HTML."""
        if not held:
            return self.spark.createDataFrame([], f"{CURRENT}, version int, bucket int")
        paths = sorted({f"{self.path}/current/version={version}" for version in held.values()})
        rows = self.spark.read.schema(f"{CURRENT}, version int, bucket int").option("basePath", f"{self.path}/current").parquet(*paths)
        by_version: dict[int, list[int]] = {}
        for bucket, version in held.items():
            by_version.setdefault(version, []).append(bucket)
        return rows.filter(reduce(or_, [(F.col("version") == v) & F.col("bucket").isin(b) for v, b in by_version.items()]))

    def _stored(self, version: int) -> DataFrame:
        """Every capture that deliveries up to ``version`` brought, as it was judged then."""
        schema = f"{STORED}, version int, table string, kind string"
        if not version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/pages").filter(F.col("version") <= version)

    def _replaced(self, version: int) -> DataFrame:
        """page_id of the captures that deliveries up to ``version`` replaced."""
        replaced = self.changes().filter((F.col("version") <= version) & F.col("previous_page_id").isNotNull())
        return broadcast_if_small(replaced.select(F.col("previous_page_id").alias("page_id")))

    def pages(self, version: int | None = None) -> DataFrame:
        """The clean page table as of a version, by default the newest: one row for each page."""
        version = self.version() if version is None else version
        return self._stored(version).filter(F.col("table") == "clean_pages").join(self._replaced(version), "page_id", "left_anti")

    def quarantine(self) -> DataFrame:
        """Captures that deliveries brought but that aren't current, and those they displaced, with the reason."""
        version = self.version()
        stored = self._stored(version)
        displaced = stored.filter(F.col("table") == "clean_pages").join(self._replaced(version), "page_id", "left_semi")
        displaced = displaced.withColumns({"table": F.lit("quarantine"), "disposition": F.lit("superseded")})
        return stored.filter(F.col("table") == "quarantine").unionByName(displaced)

    def changes(self) -> DataFrame:
        """``delivery, page_id, url, previous_page_id, version``: each capture that a delivery set, and the one it replaced."""
        schema = "delivery string, page_id bigint, url string, previous_page_id bigint"
        if not self.version():
            return self.spark.createDataFrame([], f"{schema}, version int")
        return self._table("changes", schema)

    def deliver(self, captures: DataFrame, name: str = "") -> int:
        """Take captures in and return the store's version, a new one if anything in them counts.

        Rows with equal page_id count once. The usable capture with the greatest
        (fetched_at, page_id) is a page's current one, whenever it is delivered; captures that
        the store holds already change nothing. The HTML column is read twice: to tell which
        captures have any, and to write it.
        """
        ensure_checkpoint_dir(self.spark)
        key = F.xxhash64("page_key")
        rows = classify(captures.select(*CAPTURE_COLUMNS, F.col("page_num").alias("recorded")), self.site).withColumn("page_key", page_key())
        rows = rows.withColumn("bucket", F.pmod(key, F.lit(self.buckets)).cast("int"))
        order = F.struct(F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "page_id")
        reason = F.when(F.col("status") == 404, "rejected_404").when(F.col("html").isNull(), "rejected_empty")
        brought = rows.select("page_id", "url", "page_key", "bucket", order.alias("order"), reason.alias("reason")).dropDuplicates(["page_id"]).checkpoint()

        now = self.version()
        held = self._held(now)
        touched = {r[0] for r in brought.select("bucket").distinct().collect()}
        stored = self._current({b: v for b, v in held.items() if b in touched})
        stored = stored.select("page_key", F.struct("fetched_at", "page_id").alias("stored"))
        newest = brought.filter("reason is null").groupBy("page_key").agg(F.max(F.struct("order", "url", "bucket")).alias("new"))
        changes = newest.join(stored, "page_key", "left").filter("stored is null or new.order > stored").select(
            "page_key", "new.bucket", "new.order.page_id", "new.order.fetched_at", "new.url", F.col("stored.page_id").alias("previous_page_id")
        ).checkpoint()
        changed = {r[0] for r in changes.select("bucket").distinct().collect()}
        known = stored.select(F.col("stored.page_id").alias("page_id"))
        # Rejected captures are filed too, even if the delivery changes no page.
        judged = brought.join(changes.select("page_id", F.lit("kept").alias("kept")), "page_id", "left").join(known, "page_id", "left_anti")
        labels = judged.select("page_id", F.coalesce("kept", "reason", F.lit("superseded")).alias("disposition"))

        version = now + 1
        new = rows.withColumns({"page": F.col("page_num"), "page_num": F.col("recorded")})
        # The only shuffle of HTML: copies of a capture can lie anywhere.
        new = new.repartition("page_id").dropDuplicates(["page_id"]).join(labels, "page_id")
        new = new.withColumn("table", F.when(F.col("disposition") == "kept", "clean_pages").otherwise("quarantine"))
        typed = [F.col(c.split()[0]).cast(c.split()[1]) for c in STORED.split(", ")]
        new.select(*typed, *PARTITIONS).write.partitionBy(*PARTITIONS).parquet(f"{self.path}/pages/version={version}")
        columns = ["page_key", "page_id", "fetched_at", "bucket"]
        unchanged = self._current({b: v for b, v in held.items() if b in changed}).join(changes.select("page_key"), "page_key", "left_anti")
        current = unchanged.select(*columns).unionByName(changes.select(*columns)).hint("rebalance", "bucket")
        current.write.partitionBy("bucket").parquet(f"{self.path}/current/version={version}")
        changes.select(F.lit(name).alias("delivery"), "page_id", "url", "previous_page_id").write.parquet(f"{self.path}/changes/version={version}")
        # The delivery counts once this table is there.
        places = held | dict.fromkeys(changed, version)
        places = self.spark.createDataFrame(sorted(places.items()) or [(-1, version)], "bucket int, held_by int")
        places.coalesce(1).write.parquet(f"{self.path}/buckets/version={version}")
        return version
