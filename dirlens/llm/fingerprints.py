"""Quartile bucket digests: short fingerprints whose difference shows how much two texts differ."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirlens.session import ship_package

#: Buckets for byte triplets; two bits each in the digest.
BUCKETS = 256
#: The largest step that a difference in length counts.
LENGTH_STEPS = 8


def triplet_counts(text: bytes) -> np.ndarray:
    """How many byte triplets of ``text`` fall in each bucket, by a multiplicative hash."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(BUCKETS, np.int64)
    joined = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return np.bincount((joined * np.uint32(2654435761)) >> 24, minlength=BUCKETS)


def digest(text: bytes) -> str:
    """Two hexadecimal digits for the length's logarithm, then two bits for each bucket's quartile.

    Texts under three bytes have all buckets at zero.
    """
    counts = triplet_counts(text)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    length = min(255, round(8 * np.log2(1 + len(text))))
    return f"{length:02x}" + (codes << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8).tobytes().hex()


def codes(fingerprint: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(fingerprint[2:]), np.uint8)
    return ((packed[:, None] >> np.array([6, 4, 2, 0])) & 3).ravel().astype(np.int8)


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling with the quartile steps between buckets and between lengths, to 0.

    A step of three quartiles counts six, as it is unlikely within one text's versions.
    """
    steps = np.abs(codes(a) - codes(b))
    difference = int(steps.sum() + 3 * (steps == 3).sum()) + min(LENGTH_STEPS, abs(int(a[:2], 16) - int(b[:2], 16)))
    return max(0.0, 1 - difference / (1.5 * BUCKETS + LENGTH_STEPS))


def spliced(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``following``, or all."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def fingerprint_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` to each row; null counts as the empty text."""
    from dirlens.llm.columns import add_columns

    def make():
        return lambda batch: [pa.array([digest((t or "").encode()) for t in batch.column(text).to_pylist()], pa.string())]

    return add_columns(docs, "fingerprint string", make, text, keep)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version of it, and compare both and the next document.

    The next document is the one with the next smaller doc_id; after the last comes the first.
    Rows with the same doc_id are ordered by their text, null before all; a null doc_id comes
    last. The edited text is ``spliced`` with the next one. A table of one row is next to itself.

    Documents are dealt out once, by ranges of doc_id. The first row of each range travels to
    the range before it too, so that no task needs another's rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    bounds = np.unique(np.array(rows.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges), np.float64))

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, place.to_numpy(np.float64)), dtype="int32")

    ranged = rows.withColumn("range", range_of("place"))
    heads = sorted(tuple(r) for r in rows.select("place").withColumn("range", range_of("place")).groupBy("range").agg(F.max("place")).collect())
    before = {heads[i][1]: heads[i - 1][0] for i in range(len(heads))}
    if not heads:
        return spark.createDataFrame([], RESULT)
    firsts = F.create_map(*(F.lit(x).cast(t) for pair in before.items() for x, t in zip(pair, ("long", "int"), strict=True)))
    copies = F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(firsts[F.col("place")].alias("range"), F.lit(True).alias("guest")))
    dealt = ranged.select("place", "doc_id", "text", F.explode(copies).alias("to")).where("to.range is not null")
    ordered = dealt.select("to.range", "to.guest", "place", "doc_id", "text").repartition(ranges, "range").sortWithinPartitions(
        "range", "guest", F.desc("place"), "text"
    )
    return ordered.mapInArrow(_compare, RESULT)


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by range, guests last: each row's next one follows it."""
    held, done = None, None
    names = [part.split()[0] for part in RESULT.split(", ")]
    for batch in batches:
        out = []
        columns = (batch.column(n).to_pylist() for n in ("range", "guest", "doc_id", "text"))
        for place, guest, doc_id, text in zip(*columns, strict=True):
            if guest and done == place:
                continue  # more rows share the first one's doc_id
            own = digest(text.encode())
            if held:
                edited = spliced(held[1], text).encode()
                changed = digest(edited)
                out.append((held[0], len(held[1]), hashlib.sha256(edited).hexdigest(), held[2], changed, likeness(held[2], changed), likeness(held[2], own)))
            held, done = (None, place) if guest else ((doc_id, text, own), None)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=names)
