"""The streaming jobs as functions of ``(spark, tables_dir)``, each run to the end of its input.

Each call starts from a new state folder under the session's checkpoint folder; to resume
a stopped stream, call the ``run_*`` function of ``incremental`` with the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dirlens.session import ensure_checkpoint_dir, ship_package, work_dir
from dirlens.streaming import incremental as I


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _prepare(spark: SparkSession) -> None:
    ensure_checkpoint_dir(spark)
    ship_package(spark)


def stream_new_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams captures and emits each tool URL once, when it first appears on a listing page."""
    _prepare(spark)
    return I.run_new_urls(spark, _table(tables_dir, "captures"), work_dir(spark, "stream-new-urls"))


def stream_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams captures and publishes the catalog: listings first, then after each detail batch."""
    _prepare(spark)
    return I.run_stream_catalog(spark, _table(tables_dir, "captures"), work_dir(spark, "stream-catalog"))


def stream_run_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams run events and keeps each run's counters current."""
    _prepare(spark)
    return I.run_run_counters(spark, _table(tables_dir, "run_events"), work_dir(spark, "stream-run-counters"))


def stream_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams fetch attempts and keeps per run and URL fetch outcomes current."""
    _prepare(spark)
    return I.run_fetch_outcomes(spark, _table(tables_dir, "fetch_log"), work_dir(spark, "stream-fetch-outcomes"))


def stream_run_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams run events and keeps a minute-by-minute timeline of each run current."""
    _prepare(spark)
    return I.run_run_timeline(spark, _table(tables_dir, "run_events"), work_dir(spark, "stream-run-timeline"))


def stream_stalled_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams fetch attempts and reports page fetches that broke off while retries were left."""
    _prepare(spark)
    return I.run_stalled_fetches(spark, _table(tables_dir, "fetch_log"), work_dir(spark, "stream-stalled-fetches"))
