"""Language identification by rank-order profiles of n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirlens.llm.columns import add_columns

#: Ranks in a profile, of a language as of a document.
PROFILE = 400
#: Text bytes whose n-grams are sorted at once.
BLOCK = 1 << 20
#: ASCII other than letters separates words.
SPACED = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


def tally(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes, ascending, and how often each occurs."""
    if counts is None:
        codes = np.sort(codes)
        heads = np.flatnonzero(np.concatenate([[len(codes) > 0], codes[1:] != codes[:-1]]) if len(codes) else np.zeros(0, bool))
        return codes[heads], np.diff(np.append(heads, len(codes)))
    order = np.argsort(codes, kind="stable")
    distinct, sizes = tally(codes)
    return distinct, np.add.reduceat(counts[order], np.cumsum(sizes) - sizes) if len(sizes) else counts


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one to three UTF-8 bytes within lower-cased words, with their edges, and their counts.

    A run is coded as its bytes in base 256; a space marks a word's edge.
    """
    data = SPACED[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)].astype(np.uint32)
    padded, found = np.append(data, np.full(2, 0x20, np.uint32)), []
    for start in range(0, len(data), BLOCK):
        own = min(BLOCK, len(data) - start)
        a, b, c = (padded[start + k : start + k + own] for k in range(3))
        one, two, three = a != 0x20, (a != 0x20) | (b != 0x20), b != 0x20
        found.append(tally(np.concatenate([a[one], (a << 8 | b)[two], (a << 16 | b << 8 | c)[three]])))
    return found[0] if len(found) == 1 else tally(np.concatenate([x for x, _ in found]), np.concatenate([n for _, n in found]))


def top_ranks(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent codes, most frequent first, equal counts by code."""
    order = np.argsort((counts.max(initial=0) - counts).astype(np.int64) << 24 | codes)
    return codes[order[:PROFILE]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams over all rows with a language and a text.

    Counting is distributed; the caller gets ``PROFILE`` codes for each language.
    """

    def make():
        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            by_lang: dict[str, list[str]] = {}
            for name, value in zip(batch.column(lang).to_pylist(), batch.column(text).to_pylist(), strict=True):
                by_lang.setdefault(name, []).append(value)
            counted = {name: grams("\n".join(values)) for name, values in by_lang.items()}
            rows = [[{"lang": k, "code": int(c), "n": int(n)} for c, n in zip(*v, strict=True)] for k, v in counted.items()]
            blank = [[]] * (batch.num_rows - 1)
            return [pa.array([[x for r in rows for x in r], *blank], COUNTED)]

        return work

    known = labelled.select(text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counted = add_columns(known, "counted array<struct<lang:string,code:int,n:long>>", make, text, keep=[], piece_bytes=4 << 20)
    totals = counted.select(F.inline("counted")).groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["code"])
    return {k: np.array(v, np.uint32) for k, v in profiles.items()}


COUNTED = pa.list_(pa.struct([("lang", pa.string()), ("code", pa.int32()), ("n", pa.int64())]))


class Profiles:
    """Compares documents with language profiles by out-of-place distance."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        order = [np.argsort(profiles[n]) for n in self.names]
        self.sorted = [(profiles[n][o], o) for n, o in zip(self.names, order, strict=True)]

    def distance(self, ranked: np.ndarray, profile: tuple[np.ndarray, np.ndarray]) -> float:
        """Mean difference between the ranks of a document's n-grams and the profile's, 0 to 1."""
        codes, ranks = profile
        at = np.minimum(np.searchsorted(codes, ranked), len(codes) - 1)
        apart = np.where(codes[at] == ranked, np.abs(ranks[at] - np.arange(len(ranked))), PROFILE)
        return float(apart.mean()) / PROFILE

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.names or not any(map(str.isalpha, text)):
            return "und", 0.0
        ranked = top_ranks(*grams(text))
        if not len(ranked):
            return "und", 0.0
        distance, name = min((self.distance(ranked, p), n) for p, n in zip(self.sorted, self.names, strict=True))
        return name, 1 - distance


def identify_languages(
    docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (1 less the mean rank distance, 0 to 1) from each whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there
    are no profiles. Of equally near languages the first by name wins. Existing columns of
    these names are replaced.
    """

    def make():
        known = Profiles(profiles)

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [known.predict(t) for t in batch.column(text).to_pylist()]
            return [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

        return work

    return add_columns(docs, "lang_pred string, score double", make, text, keep)


def in_fold(doc_id: str, folds: int, fold: int):
    """Whether a document is in one of ``folds`` parts by the CRC-32 of its id as text; never for null."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))
