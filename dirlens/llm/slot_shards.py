"""Shards of near equal size from fixed virtual slots and a versioned map of slots to shards.

Records are hashed into a fixed number of slots and the bytes of each slot are summed. A map
gives each slot a shard. Changing sizes or shard counts edits the map, so that only the slots
it moves are copied. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots. It bounds the map and everything that is broadcast.
SLOTS = 4096


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of each row.

    ``size`` is the text's UTF-8 bytes (null: none) plus 1. The slot comes from doc_id and
    text, so that rows which share one of them still spread.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(slotted: DataFrame) -> DataFrame:
    """Bytes and rows of each slot in use: at most one row per slot."""
    return slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def first_map(sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the map: slots, largest first, each to the shard that has the fewest bytes so far.

    Shards then differ by one slot's bytes at most. The one row that holds all slots is bounded by ``SLOTS``.
    """
    state = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("taken"))

    def put(done, slot):
        least = F.array_position(done["loads"], F.array_min(done["loads"])).cast("int")
        loads = F.transform(done["loads"], lambda x, i: F.when(i == least - 1, x + slot["bytes"]).otherwise(x))
        return F.struct(loads.alias("loads"), F.array_append(done["taken"], least - 1).alias("taken"))

    ordered = sizes.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False).alias("slots"))
    given = ordered.select("slots", F.aggregate("slots", state, put)["taken"].alias("taken"))
    pairs = given.select(F.explode(F.arrays_zip("slots", "taken")).alias("pair"))
    return pairs.select(F.lit(1).alias("version"), F.col("pair.slots.virtual_slot").alias("virtual_slot"), F.col("pair.taken").alias("shard"))


def grown_map(current: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version for one more shard than ``shards``: slots move into the new one only.

    Each shard gives the slots that fill its part of the new one, smallest first.
    """
    known = current.join(sizes, "virtual_slot", "left").fillna(0, ["bytes"])
    ahead = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot"))
    total = F.sum("bytes").over(Window.partitionBy("shard"))
    return known.select(
        (F.col("version") + 1).alias("version"), "virtual_slot",
        F.when(ahead * (shards + 1) <= total, F.lit(shards)).otherwise(F.col("shard")).alias("shard"),
    )


def save_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the map's table; earlier versions stay readable."""
    slot_map.coalesce(1).write.partitionBy("version").mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A version of the map, or the newest."""
    # An empty map has no file to take the columns from.
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0] or 0
    return versions.where(F.col("version") == F.lit(version))


def assign_shards(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard: 0, 1, 2 and so on without gaps.

    A place is the number of rows in the shard's earlier virtual slots plus the place in the
    own one, so no window spans a shard.
    """
    counts = slotted.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows")).join(F.broadcast(slot_map), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return slotted.withColumn("within", within).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("within")).alias("slot")
    )
