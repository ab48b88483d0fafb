"""Join helpers: broadcast a small side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold to be broadcast; set per session with ``dirlens.broadcast.maxRows``.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for a broadcast join when it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check costs little even when the
    side turns out to be large; a large side is returned unmarked and the join shuffles
    both sides by key instead. Dimension tables of this library (categories, per-slug
    cutoffs) have one row per category slug, so they normally pass.
    """
    spark = df.sparkSession
    limit = max_rows or int(spark.conf.get("dirlens.broadcast.maxRows", str(DEFAULT_BROADCAST_ROWS)))
    rows = df.limit(limit + 1).count()
    return F.broadcast(df) if rows <= limit else df
