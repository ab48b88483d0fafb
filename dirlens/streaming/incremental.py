"""Structured Streaming versions of the incremental jobs.

Every stream keeps its state in a checkpoint folder, so a stopped query resumes where it
left off. Sinks are written per micro-batch id with overwrite, which makes a replayed batch
(after a failure between writing and committing) change nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dirlens.operators import runs as R
from dirlens.operators.cards import card_array, card_urls, explode_cards
from dirlens.plans.directory import LISTING_KINDS, PAGE_META, Directory, facts_of
from dirlens.site import DEFAULT_SITE, SiteProfile
from dirlens.sources import sinks
from dirlens.sources.captures import classify
from dirlens.session import partitions_for
from dirlens.sources.pages import parse_pages


def stream_source_path(path: str) -> str:
    """A file stream source needs a folder or a glob; a single file becomes a one-file glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return path[:-1] + "[" + path[-1] + "]"
    return path


# Files that a stream takes in one batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def _usable_pages(captures: DataFrame, site: SiteProfile, kinds: list[str]) -> DataFrame:
    usable = captures.filter((F.col("status").isNull() | (F.col("status") != 404)) & F.col("html").isNotNull())
    return classify(usable, site).filter(F.col("kind").isin(kinds))


# -- new tool urls --------------------------------------------------------------------------


def new_urls(capture_stream: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Each tool url of any loaded listing capture, once: deduplicated in streaming state."""
    pages = _usable_pages(capture_stream, site, ["listing"]).select("page_id", "url", "final_url", "html")
    # A micro-batch can come from one large row group; spread it before parsing.
    width = 2 * capture_stream.sparkSession.sparkContext.defaultParallelism
    parsed = parse_pages(pages.repartition(width, "page_id"))
    cards = explode_cards(parsed, card_array(F.col("text"), F.col("elements"), [], site), [], [])
    return card_urls(cards, site).select("url").dropDuplicates(["url"])


def run_new_urls(spark: SparkSession, source: str, out_dir: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Run the url stream to the end of its input; rerunning with the same out_dir resumes."""
    query = (
        new_urls(read_stream(spark, source), site)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/urls")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/urls")


# -- per-key aggregates kept current --------------------------------------------------------


def _upsert_batches(updates: DataFrame, out_dir: str, trigger_once: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated rows under its batch id (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_dir}/updates/batch={batch_id}"
        )

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest update of every key."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    values = [c for c in updates.columns if c not in keys and c not in ("_batch", "batch")]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_counters_stream(events: DataFrame) -> DataFrame:
    """Run counters as a streaming aggregation; events may arrive in any ts order."""
    return events.groupBy("run_id").agg(*R.run_counters(events))


def run_run_counters(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    query = _upsert_batches(run_counters_stream(read_stream(spark, source)), out_dir)
    query.awaitTermination()
    return current_rows(spark, out_dir, ["run_id"]).select("run_id", *R.COUNTER_COLUMNS)


def fetch_outcome_state(fetch_log: DataFrame) -> DataFrame:
    """The running minimum decisive attempt and maximum attempt per (run_id, url).

    Minimum and maximum are idempotent, so a row repeated in another batch changes nothing.
    """
    within = fetch_log.filter(F.col("attempt") <= F.col("max_retries"))
    return within.groupBy("run_id", "url").agg(
        F.min(F.when(F.col("error").isNull(), F.struct("attempt", "ts", "status"))).alias("d"),
        F.max("attempt").alias("last_attempt"),
    )


def run_fetch_outcomes(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    query = _upsert_batches(fetch_outcome_state(read_stream(spark, source)), out_dir)
    query.awaitTermination()
    state = current_rows(spark, out_dir, ["run_id", "url"])
    outcome = (
        F.when(F.col("d").isNull(), F.lit("failed"))
        .when(F.col("d.status") == 404, F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )
    return state.select(
        "run_id",
        "url",
        outcome.alias("outcome"),
        F.coalesce(F.col("d.attempt"), F.col("last_attempt")).cast("int").alias("retries"),
    )


def run_timeline_stream(events: DataFrame) -> DataFrame:
    """What each run did in each clock minute; a late event counts in the minute of its own time."""
    ts = F.col("ts").cast("timestamp_ntz")
    minute = ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts))
    counters = [c for name, c in zip(R.COUNTER_COLUMNS, R.run_counters(events)) if name != "finished_slugs"]
    return events.groupBy("run_id", minute.alias("minute")).agg(*counters)


def run_run_timeline(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    query = _upsert_batches(run_timeline_stream(read_stream(spark, source)), out_dir)
    query.awaitTermination()
    return current_rows(spark, out_dir, ["run_id", "minute"])


def fetch_cells(fetch_log: DataFrame, gap: str, lateness: str | None = None) -> DataFrame:
    """What each run did with each URL in every stretch of time as long as ``gap``.

    All aggregates stay the same when a row is repeated. With a ``lateness``, rows further
    behind the newest may be ignored, and the state of stretches before that is dropped.
    """
    rows = fetch_log.withColumn("at", F.col("ts"))
    if lateness is not None:  # watermarks need a time with a zone; UTC has no gaps
        rows = rows.withColumn("at", F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp")).withWatermark("at", lateness)
    retry_due = F.col("error").isNotNull() & (F.col("attempt") < F.col("max_retries"))
    row = F.struct("ts", "attempt", "max_retries", "status", F.xxhash64("error"))
    return rows.groupBy("run_id", "url", F.window("at", gap).alias("cell")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.every(retry_due).alias("stalled"), F.collect_set(row).alias("rows")
    )


def stalled_visits(cells: DataFrame, gap: str) -> DataFrame:
    """Visits, with at most ``gap`` between neighbouring attempts, that broke off with retries left.

    Attempts in one cell always belong to one visit, so only the cells' ends are compared. A
    run has at most one cell for each URL and ``gap`` of its duration, however many rows.
    """
    in_order = Window.partitionBy("run_id", "url").orderBy("cell")
    begins = F.col("first_ts") > F.lag("last_ts").over(in_order) + F.expr(f"INTERVAL '{gap}'")
    marked = cells.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
    visits = marked.withColumn("visit", F.sum("begins").over(in_order)).groupBy("run_id", "url", "visit").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum(F.size("rows")).alias("attempts"), F.every("stalled").alias("stalled")
    )
    return visits.filter("stalled").select("run_id", "url", "first_ts", "last_ts", "attempts")


def run_stalled_fetches(
    spark: SparkSession, source: str, out_dir: str, gap: str = "2 minutes", lateness: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Run the fetch log to the end of its input; late rows correct earlier reports, and rerunning with the same out_dir resumes."""
    query = _upsert_batches(fetch_cells(read_stream(spark, source, max_files_per_trigger), gap, lateness), out_dir)
    query.awaitTermination()
    return stalled_visits(current_rows(spark, out_dir, ["run_id", "url", "cell"]), gap)


# -- the catalog, republished while pages stream in ----------------------------------------


def latest_facts(facts: DataFrame) -> DataFrame:
    """Of staged page facts, the latest capture of every page (as the batch scan keeps it)."""
    listing = F.col("kind") == "listing"
    winners = (
        facts.groupBy(
            "kind",
            F.when(listing, F.col("slug")).alias("k_slug"),
            F.when(listing, F.col("page_num")).alias("k_page"),
            F.when(~listing, F.col("url")).alias("k_url"),
        )
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("w"))
        .select(F.col("w.page_id").alias("page_id"))
    )
    return facts.join(winners, "page_id", "left_semi").dropDuplicates(["page_id"])


class CatalogPublisher:
    """foreachBatch handler: stage each batch's page facts, then publish the catalog they give.

    Every batch gives two versions: first its index and listing pages join the catalog, then,
    once they are parsed, its detail pages. A version is a small manifest with a fixed name
    that points to facts in a folder of their own, which never change. The catalog of a
    version is everything that it and earlier versions point to (``catalog_of_version``), so
    publishing costs the same however large the catalog grows. A replayed batch leaves
    versions that are already published alone and adds the missing ones.
    """

    STAGES = (LISTING_KINDS, ("detail",))

    def __init__(self, out_dir: str, site: SiteProfile = DEFAULT_SITE):
        self.out_dir = out_dir
        self.site = site

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for number, kinds in enumerate(self.STAGES):
            version = f"v{batch_id:012d}-{number}"
            if sinks.is_published(spark, f"{self.out_dir}/catalog", version):
                continue
            pages = _usable_pages(batch, self.site, list(kinds)).select(*PAGE_META, "html")
            parsed = parse_pages(pages.repartition(partitions_for(batch), "page_id"))
            # A capture delivered twice in one batch is staged once; facts are small, so the
            # copies are removed after parsing rather than shuffling the HTML for it.
            part = f"{version}-{uuid.uuid4().hex}"
            facts_of(parsed, self.site).dropDuplicates(["page_id"]).write.parquet(f"{self.out_dir}/facts/part={part}")
            sinks.publish_manifest(spark, f"{self.out_dir}/catalog", version, {"version": version, "part": part})


def published_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """(version, part) of every published version; their names sort by publication."""
    return spark.read.schema("version string, part string").json(f"{out_dir}/catalog")


def catalog_of_version(spark: SparkSession, out_dir: str, version: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """The flat catalog a published version stands for, derived from its staged parts."""
    parts = published_versions(spark, out_dir).filter(F.col("version") <= version).select("part")
    visible = spark.read.parquet(f"{out_dir}/facts").join(parts, "part", "left_semi")
    return Directory(latest_facts(visible.drop("part")), site).flat()


def read_stream_catalog(spark: SparkSession, out_dir: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """The catalog of the newest version published under ``out_dir``."""
    version = published_versions(spark, out_dir).agg(F.max("version")).first()[0]
    if version is None:
        raise FileNotFoundError(f"no catalog published under {out_dir}")
    return catalog_of_version(spark, out_dir, version, site)


def run_stream_catalog(
    spark: SparkSession,
    source: str,
    out_dir: str,
    site: SiteProfile = DEFAULT_SITE,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream captures from ``source`` and keep the published catalog under ``out_dir`` current."""
    query = (
        read_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(CatalogPublisher(out_dir, site))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_stream_catalog(spark, out_dir, site)
