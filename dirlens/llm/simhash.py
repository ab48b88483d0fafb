"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirlens.llm.columns import BETWEEN_SPACES, LOWER, Words, add_columns, utf8
from dirlens.session import ensure_checkpoint_dir, ship_package

#: Words of a shingle, seed of its hash, and the most differing bits that link two documents.
SHINGLE, SEED, RADIUS = 4, 42, 4
#: Fingerprints of one bucket that are compared in one task; more are compared block by block.
BLOCK = 4096
LANES = np.uint64(0x0101010101010101)


def fingerprints_of(data: np.ndarray, rows: np.ndarray, shingle: int = SHINGLE) -> np.ndarray:
    """The 64-bit fingerprint of each text: a bit is 1 if set in over half its shingles' hashes."""
    lowered = LOWER[data]
    words = Words(lowered, rows, BETWEEN_SPACES)
    lengths = words.ends - words.starts
    # The words again, each with one space behind it, so that a shingle is one slice.
    joined = np.full(int(lengths.sum()) + len(words), 0x20, np.uint8)
    ends = np.cumsum(lengths + 1) - 1
    inside = np.ones(len(joined), bool)
    inside[ends] = False
    joined[inside] = lowered[BETWEEN_SPACES[lowered]]
    per_text = np.diff(words.first)
    counts = np.where(per_text > 0, np.maximum(1, per_text - shingle + 1), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    firsts = words.first[:-1][text] + np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    lasts = np.minimum(firsts + shingle, words.first[1:][text]) - 1
    spaced, digest = joined.tobytes(), xxhash.xxh64_intdigest
    begins = (ends - lengths)[firsts] if len(firsts) else firsts
    hashes = np.fromiter((digest(spaced[a:b], SEED) for a, b in zip(begins.tolist(), ends[lasts].tolist())), np.uint64, len(text))
    return majority(hashes, counts)


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes the bits set in over half of each; 0 for an empty group.

    Eight bits at a time are summed in the bytes of one integer, over 255 hashes at most.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    own = counts[full]
    runs = -(-own // 255)
    firsts = np.cumsum(runs) - runs
    starts = np.repeat(np.cumsum(own) - own, runs) + 255 * (np.arange(int(runs.sum())) - np.repeat(firsts, runs))
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, starts)
        totals = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), firsts, axis=0)
        ones = (2 * totals > own[:, None]).astype(np.uint8)
        out[full] |= np.ascontiguousarray(ones).view(np.uint64)[:, 0] << np.uint64(shift)
    return out


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, keep: list[str] | None = None) -> DataFrame:
    """Add ``simhash`` (64 bits as a signed long) from each whole text; null and no words give 0."""

    def make():
        return lambda batch: [pa.array(fingerprints_of(*utf8(batch.column(text)), shingle).view(np.int64))]

    return add_columns(docs, "simhash long", make, text, keep)


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks such that any two fingerprints within ``radius`` bits agree under one of them at least.

    Each bit has a nonzero vector of radius + 1 binary digits, and so has each mask. A mask
    holds the bits whose vector has an odd number of digits in common with its own. The
    vectors of ``radius`` differing bits can't span all digits, so some mask holds none of them.
    """
    size = (1 << (radius + 1)) - 1
    vectors = [1 + bit % size for bit in range(64)]
    return [sum(1 << bit for bit, v in enumerate(vectors) if (v & mask).bit_count() % 2) for mask in range(1, size + 1)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def bucket_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs of distinct ``values`` within ``radius`` bits connect.

    Each value that has been reached looks for others that have not, so each gets one link at most.
    """
    a, b, rest = [], [], values
    while len(rest) > 1:
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            for value in reached.pop():
                near = np.bitwise_count(rest ^ value) <= radius
                if near.any():
                    found, rest = rest[near], rest[~near]
                    a.append(np.full(len(found), value))
                    b.append(found)
                    reached.append(found)
    none = values[:0]
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def links_in_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket; rows come sorted by bucket, and a bucket may go on in the next batch."""
    keys = ("mask", "key", "low", "high")
    held = np.zeros((0, 5), np.int64)
    for batch in chain(batches, [None]):
        new = np.stack([batch.column(n).to_numpy() for n in (*keys, "simhash")], 1) if batch else held[:0]
        rows = np.concatenate([held, new])
        starts = np.flatnonzero(np.concatenate([[len(rows) > 0], (rows[1:, :4] != rows[:-1, :4]).any(axis=1)])) if len(rows) else np.zeros(0, int)
        ends = np.append(starts[1:], len(rows))[: len(starts)]
        if batch and len(starts):
            held, starts, ends = rows[starts[-1] :], starts[:-1], ends[:-1]
        values = np.ascontiguousarray(rows[:, 4]).view(np.uint64)
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= radius]
        found = [(values[pairs], values[pairs + 1])]
        found += [bucket_links(values[s:e], radius) for s, e in zip(starts, ends, strict=True) if e - s > 2]
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct ``simhash`` values within ``radius`` bits of each other.

    Every value goes to one bucket for each covering mask. A bucket of more than ``BLOCK``
    values is cut into blocks by a hash, and each pair of blocks is compared on its own; so no
    bucket, however large, is held in one task, and no pair is left out.
    """
    masks = F.array(*(
        F.struct(F.lit(i).cast("long").alias("mask"), F.col("simhash").bitwiseAND(F.lit(signed(m)).cast("long")).alias("key"))
        for i, m in enumerate(covering_masks(radius))
    ))
    entries = fingerprints.select("simhash", F.explode(masks).alias("bucket")).select("simhash", "bucket.*")
    sizes = entries.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").checkpoint()
    blocks = F.ceil(F.col("size") / BLOCK)
    placed = entries.join(sizes, ["mask", "key"]).withColumn("last", blocks - 1).withColumn("own", F.pmod(F.xxhash64("simhash"), blocks))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("last")), lambda i: (i != F.col("own")) | (F.col("last") == 0))
    dealt = placed.select("mask", "key", "own", "simhash", F.explode(others).alias("other")).select(
        "mask", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "simhash"
    )
    keys = ["mask", "key", "low", "high"]
    ship_package(fingerprints.sparkSession)
    found = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: links_in_buckets(batches, radius), "a long, b long"
    )
    return found.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (a, b): the smallest node that it can reach.

    Every node has a label, at first the smallest node around it. In each round a node takes
    the smallest label's label around it and passes it on to the node that its old label names;
    so whole groups move at once, and a chain of n nodes needs about log2(n) rounds whatever its
    order. Rounds go through checkpoints in the session's shared folder. Nodes with very many
    links cost one row per task in the aggregations, and skewed join partitions are split by
    adaptive execution. Self links are allowed; null nodes are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    known = links.where("a is not null and b is not null").select("a", "b")
    edges = known.union(known.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        above = labels.select(F.col("node").alias("named"), F.col("label").alias("above"))
        state = labels.join(above, F.col("label") == F.col("named")).select("node", "label", "above").checkpoint()
        around = edges.join(state, F.col("b") == F.col("node")).groupBy("a").agg(F.min("above").alias("near"))
        # A node's own offer carries its old label, to tell whether anything has changed.
        offers = F.array(
            F.struct("node", F.least("above", "near").alias("label"), F.col("label").alias("old")),
            F.struct(F.col("label").alias("node"), F.col("near").alias("label"), F.lit(None).alias("old")),
        )
        moved = state.join(around, F.col("node") == F.col("a")).select(F.inline(offers)).groupBy("node").agg(
            F.min("label").alias("label"), F.max("old").alias("old")
        ).checkpoint()
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def near_duplicates(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, text_hash, simhash, component, component_id`` for each row of ``docs`` (doc_id, text).

    ``component`` is the smallest fingerprint that chains of links lead to, ``component_id``
    the smallest doc_id there, the own one included. Rows with equal fingerprints are one node
    of the graph, so a group of copies adds one node however large it is. Rows without words
    have fingerprint 0 and are linked like others. Repeated rows each get a row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    marked = add_fingerprints(hashed, shingle=shingle, keep=["doc_id", "text_hash"]).checkpoint()
    nodes = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(link_fingerprints(nodes, radius)).withColumnRenamed("node", "simhash")
    grouped = nodes.join(parts, "simhash", "left").select("simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(lowest, "component").select("simhash", "component", "component_id").checkpoint()
    return marked.join(names, "simhash").select("doc_id", "text_hash", "simhash", "component", "component_id")


def keep_one_of_each(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest doc_id, null last, then text hash.

    All columns stay, whatever their names.
    """
    found = near_duplicates(docs.select("doc_id", "text"), radius, shingle)
    first = found.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")).alias("row"))
    chosen = first.select(F.col("row.doc_id").alias("chosen_id"), F.col("row.text_hash").alias("chosen_hash"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("kept"))
    kept = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("hash") == F.col("chosen_hash")))
    return kept.dropDuplicates(["doc_id", "hash"]).select("kept.*")
