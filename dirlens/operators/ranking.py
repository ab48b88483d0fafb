"""Exact 0-based positions in a global order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the
rows are range-partitioned and sorted, written once to the checkpoint folder (so both
passes below see exactly the same partitions, and a lost executor recomputes nothing
upstream), then each row's position is the number of rows in earlier partitions plus its
index within its own partition. Only one small row per partition travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dirlens.session import ensure_checkpoint_dir


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: the 0-based rank of each row under ``order`` (a total order)."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order)
    stamped = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    counts = stamped.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        stamped.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + local).cast("bigint"))
        .drop("_part", "_mid", "_off")
    )
