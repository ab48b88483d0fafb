"""Which fetch attempt each stored capture came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirlens.operators.ranking import with_global_position


def capture_lineage(captures: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Every capture with the crawl run and attempt that fetched it, and the seconds between the two.

    An attempt that was answered within its retry budget stores the first capture of its URL
    from then on, unless a later attempt comes first. So in the order of URL and time, a
    capture belongs to the attempt right before it, if there is one. Rows are compared by
    their place in that order, so a URL with a large share of all rows needs no task of its own.
    """
    answered = fetch_log.filter(F.col("error").isNull() & (F.col("attempt") <= F.col("max_retries")))
    attempts = answered.select("url", F.col("ts").alias("at"), "run_id", "attempt").distinct()
    stored = captures.select("page_id", "url", F.col("fetched_at").alias("at")).dropDuplicates(["page_id"])
    both = attempts.withColumn("stored", F.lit(False)).unionByName(stored.withColumn("stored", F.lit(True)), allowMissingColumns=True)
    placed = with_global_position(both, [F.col(c) for c in ("url", "at", "stored", "run_id", "attempt", "page_id")])
    before = placed.filter(~F.col("stored")).select(
        (F.col("position") + 1).alias("position"), F.col("url").alias("attempt_url"), "run_id", "attempt", F.col("at").alias("attempt_ts")
    )
    own = (F.col("c.position") == F.col("a.position")) & (F.col("c.url") == F.col("a.attempt_url"))
    joined = placed.filter("stored").select("page_id", "url", "at", "position").alias("c").join(before.alias("a"), own, "left")
    seconds = F.timestamp_diff("MICROSECOND", F.col("attempt_ts"), F.col("at")) / F.lit(1e6)
    return joined.select("page_id", "url", "run_id", "attempt", "attempt_ts", seconds.alias("seconds"))


# The same result in plain SQL (DuckDB dialect), used by the tests.
CAPTURE_LINEAGE_SQL = """
WITH attempts AS (
    SELECT DISTINCT url, run_id, attempt, ts FROM fetch_log WHERE error IS NULL AND attempt <= max_retries
), stored AS (
    SELECT DISTINCT page_id, url, fetched_at FROM captures
), candidates AS (
    SELECT s.page_id, s.url, s.fetched_at, a.run_id, a.attempt, a.ts
    FROM stored s LEFT JOIN attempts a ON a.url = s.url AND a.ts <= s.fetched_at
    QUALIFY row_number() OVER (PARTITION BY s.page_id ORDER BY a.ts DESC, a.run_id DESC, a.attempt DESC) = 1
), taken AS (
    SELECT *, ts IS NOT NULL AND row_number() OVER (
        PARTITION BY url, run_id, attempt, ts ORDER BY fetched_at, page_id) = 1 AS own
    FROM candidates
)
SELECT page_id, url, CASE WHEN own THEN run_id END AS run_id, CASE WHEN own THEN attempt END AS attempt,
       CASE WHEN own THEN ts END AS attempt_ts,
       CASE WHEN own THEN date_diff('microsecond', ts, fetched_at) / 1e6 END AS seconds
FROM taken
"""
