"""How the sources of a language differ in their use of words, by bitmaps of equal counts.

Each source's terms with the same count form one set of bits. Two sources' sets, ANDed and
counted, give how many terms have one count here and another there; the divergence of the two
sources is a sum over these cells, so no term is looked at on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirlens.llm.columns import LOWER, Words, byte_set, map_pieces, release_memory, spread, utf8
from dirlens.session import ensure_checkpoint_dir, partitions_for, ship_package

#: Runs of ASCII letters and of all characters beyond ASCII.
LETTERS = byte_set(lambda b: b >= 0x80 or chr(b).isalpha())
#: Documents of a language that must have a term, and terms that a source's report lists.
MIN_DOCUMENTS, TOP_TERMS = 3, 200
#: A term's share is a whole number of so many parts.
PARTS = 1_000_000_000
#: Terms are dealt to so many chunks at most, by a hash.
CHUNKS = 1024
#: Text bytes whose terms are counted together, and counts that a task adds up at once.
COUNTED_BYTES, MERGED_ROWS = 8 << 20, 2_000_000

KEYS = ["lang", "source", "term"]
BITMAPS = (
    "chunk int, lang string, terms array<string>, totals array<long>, sums array<struct<source:string,n:long>>, "
    "sets array<struct<source:string,n:long,word:int,bits:long>>"
)


def packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def count_terms(docs: DataFrame, chunks: int) -> DataFrame:
    """``chunk, counts``: packed rows (lang, source, term, n, docs) of the terms of a piece of ``docs``, for each chunk of terms."""

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = Words(*utf8(batch.column("text")), LETTERS, LOWER)
            lang, source = (batch.column(n).dictionary_encode() for n in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            by_group = np.argsort(group, kind="stable")
            kinds, groups = max(1, len(words.distinct)), np.unique(group)
            chunk = np.fromiter((xxhash.xxh32_intdigest(t) % chunks for t in words.distinct.to_pylist()), np.int64, len(words.distinct))
            # Distinct terms of each document, then of each source.
            row = np.repeat(np.arange(len(group)), np.diff(words.first))
            seen = np.sort(row * kinds + words.ids)
            starts = np.flatnonzero(np.diff(seen, prepend=-1))
            times, row, term = np.diff(starts, append=len(seen)), seen[starts] // kinds, seen[starts] % kinds
            place = np.searchsorted(groups, group)[row]
            order = np.argsort((chunk[term] * len(groups) + place) * kinds + term)
            key = ((chunk[term] * len(groups) + place) * kinds + term)[order]
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            at = order[starts]
            first = by_group[np.searchsorted(group[by_group], groups)]
            names = [x.dictionary.take(x.indices.take(pa.array(first))).take(pa.array(place[at])) for x in (lang, source)]
            n = np.add.reduceat(times[order], starts) if len(starts) else times
            found = pa.table(
                [*names, words.distinct.take(pa.array(term[at])).cast(pa.large_string()).cast(pa.string()), pa.array(n),
                 pa.array(np.diff(starts, append=len(key)))], [*KEYS, "n", "docs"],
            )
            full, begins = np.unique(chunk[term[at]], return_index=True)
            ends = np.append(begins[1:], len(at))
            rows = [packed(found.slice(b, e - b)) for b, e in zip(begins.tolist(), ends.tolist(), strict=False)]
            return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(rows, pa.binary())], names=["chunk", "counts"])

        return work

    return map_pieces(docs, "chunk int, counts binary", make, piece_bytes=COUNTED_BYTES)


def added_up(tables: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(tables).group_by(KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return total.select([*KEYS, "n_sum", "docs_sum"]).rename_columns([*KEYS, "n", "docs"])


def bitmaps_of(chunk: int, counts: pa.Table, min_documents: int) -> Iterator[pa.RecordBatch]:
    """One row for each language: its kept terms, frequent ones first, and each source's terms with equal counts as set bits.

    ``sets`` has 64 terms in each word; words without a set bit are left out.
    """
    for lang in pc.unique(counts["lang"]):
        own = counts.filter(pc.equal(counts["lang"], lang))
        terms = own.group_by("term", use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
        terms = terms.filter(pc.greater_equal(terms["docs_sum"], min_documents)).sort_by([("n_sum", "descending"), ("term", "ascending")])
        number = pc.index_in(own["term"], terms["term"].combine_chunks())
        own, number = own.filter(number.is_valid()), number.drop_null().to_numpy().astype(np.int64)
        if not len(number):
            continue
        source, n = own["source"].combine_chunks().dictionary_encode(), own["n"].to_numpy()
        order = np.lexsort((number, n, source.indices.to_numpy()))
        keys = np.stack([source.indices.to_numpy()[order], n[order], number[order] // 64])
        starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
        bits = np.bitwise_or.reduceat(np.left_shift(np.uint64(1), (number[order] % 64).astype(np.uint64)), starts).view(np.int64)
        sets = [source.dictionary.take(pa.array(keys[0][starts])), pa.array(keys[1][starts]), pa.array(keys[2][starts].astype(np.int32)), pa.array(bits)]
        sums = own.group_by("source", use_threads=False).aggregate([("n", "sum")])
        columns = [
            terms["term"].combine_chunks(), terms["n_sum"].combine_chunks(),
            pa.StructArray.from_arrays([sums["source"].combine_chunks(), sums["n_sum"].combine_chunks()], ["source", "n"]),
            pa.StructArray.from_arrays(sets, ["source", "n", "word", "bits"]),
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array([chunk], pa.int32()), pa.array([lang.as_py()], pa.string()), *(pa.ListArray.from_arrays([0, len(c)], c) for c in columns)],
            names=["chunk", "lang", "terms", "totals", "sums", "sets"],
        )


def count_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of equal term counts for each language and chunk of terms in ``docs`` (text, lang, source; none null)."""
    chunks = min(partitions_for(docs), CHUNKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                if chunk != now and held:
                    yield from bitmaps_of(now, added_up(held), min_documents)
                    held = []
                now = chunk
                held.append(pa.ipc.open_stream(counts).read_all())
                if len(held) > 1 and sum(t.num_rows for t in held[1:]) > max(MERGED_ROWS, held[0].num_rows):
                    held = [added_up(held)]
        if held:
            yield from bitmaps_of(now, added_up(held), min_documents)
        release_memory()

    return count_terms(docs, chunks).repartition(chunks, "chunk").sortWithinPartitions("chunk").mapInArrow(run, BITMAPS)


def joint_cells(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level of ``a``, level of ``b`` and how many terms have both, for all words of bits that share a term.

    Each side is (word, bits, level), sorted by word.
    """
    low, high = np.searchsorted(b[0], a[0]), np.searchsorted(b[0], a[0], side="right")
    left, right = np.repeat(np.arange(len(low)), high - low), spread(low, high - low)
    both = np.bitwise_count(a[1][left] & b[1][right]).astype(np.int64)
    some = both > 0
    return a[2][left[some]], b[2][right[some]], both[some]


def gain(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def shares(counts: np.ndarray, total: int, kinds: int) -> np.ndarray:
    """Smoothed shares of terms with such counts among ``total`` occurrences of ``kinds`` terms, in whole ``PARTS``.

    Whole numbers without a limit keep each step exact for any count.
    """
    levels, which = np.unique(counts, return_inverse=True)
    return np.array([1 + PARTS * (n + 1) // (total + kinds) for n in levels.tolist()], np.int64)[which]


def top_terms_of(sets: tuple[np.ndarray, ...], p: np.ndarray, q: np.ndarray, terms: pa.Array, top: int) -> tuple[list[str], list[int]]:
    """The ``top`` terms with the largest gain among those that a source uses more than the language."""
    word, bits, level = sets
    entry, bit = np.nonzero(np.unpackbits(np.ascontiguousarray(bits).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    number, own = word[entry].astype(np.int64) * 64 + bit, p[level[entry]]
    more = own > q[number]
    number, value = number[more], gain(own[more], q[number[more]])
    found = pa.table({"item": terms.take(pa.array(number)), "value": value})
    if len(value) > top:  # those below the last place can't be ranked, ties with it can
        found = found.filter(pa.array(value >= np.partition(value, len(value) - top)[len(value) - top]))
    found = found.sort_by([("value", "descending"), ("item", "ascending")]).slice(0, top)
    return found["item"].to_pylist(), found["value"].to_pylist()


def compare_sources(bitmaps: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """``lang, source, part, item, value`` over the terms of one chunk: divergence of each pair of sources, and each one's top terms."""
    lang, names, totals = sources["lang"][0].as_py(), sources["source"].to_pylist(), sources["n"].to_pylist()
    kinds, lang_total = sources["terms"][0].as_py(), sources["lang_n"][0].as_py()
    out: list[tuple[str, str, str, int]] = []
    if not bitmaps.num_rows:
        out = [(a, "pair", b, 0) for a in names for b in names if a != b]
    else:
        terms, column = bitmaps["terms"].combine_chunks().flatten(), bitmaps["sets"].combine_chunks().flatten()
        owner, n, word, bits = column.flatten()
        owner, n, word, bits = pc.index_in(owner, pa.array(names, pa.string())).to_numpy(), *(x.to_numpy() for x in (n, word, bits))
        q = shares(bitmaps["totals"].combine_chunks().flatten().to_numpy(), lang_total, kinds)
        order = np.lexsort((word, owner))
        ends = np.searchsorted(owner[order], np.arange(len(names) + 1))
        sets, own_shares, sizes = [], [], []
        for i, total in enumerate(totals):
            own = order[ends[i] : ends[i + 1]]
            counts, level = np.unique(n[own], return_inverse=True)
            # Level 0 is a count of zero, which has no bitmap.
            own_shares.append(shares(np.concatenate([[0], counts]), total, kinds))
            sizes.append(np.bincount(level + 1, np.bitwise_count(bits[own].view(np.uint64)), len(counts) + 1).astype(np.int64))
            sets.append((word[own], bits[own].view(np.uint64), level + 1))
            out += [(names[i], "term", t, v) for t, v in zip(*top_terms_of(sets[i], own_shares[i], q, terms, top), strict=True)]
        for i in range(len(names)):
            for j in range(i + 1, len(names)):
                a, b, both = joint_cells(sets[i], sets[j])
                only_a = sizes[i] - np.bincount(a, both, len(sizes[i])).astype(np.int64)
                only_b = sizes[j] - np.bincount(b, both, len(sizes[j])).astype(np.int64)
                neither = len(terms) - int(sizes[i].sum() + only_b.sum())
                zero_i, zero_j = own_shares[i][:1], own_shares[j][:1]
                p = np.concatenate([own_shares[i][a], own_shares[i], np.repeat(zero_i, len(only_b)), zero_i])
                q_j = np.concatenate([own_shares[j][b], np.repeat(zero_j, len(only_a)), own_shares[j], zero_j])
                times = np.concatenate([both, only_a, only_b, [neither]])
                out.append((names[i], "pair", names[j], int((gain(p, q_j) * times).sum())))
                out.append((names[j], "pair", names[i], int((gain(q_j, p) * times).sum())))
    source, part, item, value = zip(*out, strict=True) if out else ((),) * 4
    columns = [pa.array(x, pa.string()) for x in ([lang] * len(out), source, part, item)]
    return pa.table([*columns, pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of each language in ``docs`` (text, lang, source).

    Part ``pair`` ranks the language's other sources by divergence, part ``term`` the
    ``top_terms`` terms that the source uses more than the language does. Terms are runs of
    letters, A-Z lower-cased, that at least ``min_documents`` documents of the language have. With
    shares p of a term here and q there, in billionths and rounded down, a term adds
    (p - q)^2 / q, rounded down. Ties go by item. Null texts, languages and sources are empty strings, a
    repeated row counts as a document of its own, and an empty table has no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    bitmaps = count_bitmaps(docs, min_documents).checkpoint()
    langs = bitmaps.groupBy("lang").agg(
        F.sum(F.size("terms")).alias("terms"), F.sum(F.aggregate("totals", F.lit(0).cast("long"), lambda a, x: a + x)).alias("lang_n")
    )
    sums = bitmaps.select("lang", F.explode("sums").alias("sum")).groupBy("lang", "sum.source").agg(F.sum("sum.n").alias("n"))
    sources = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    # Each source meets the terms of every chunk of its language, also those that it lacks.
    chunks = bitmaps.select("lang", "chunk").union(docs.select("lang", F.lit(0)).distinct()).distinct()
    everywhere = sources.join(chunks, "lang").select(F.col("lang"), F.col("chunk").alias("of_chunk"), "source", "n", "terms", "lang_n")
    found = bitmaps.groupBy("lang", "chunk").cogroup(everywhere.groupBy("lang", "of_chunk")).applyInArrow(
        lambda sets, of: compare_sources(sets, of, top_terms), "lang string, source string, part string, item string, value long"
    ).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
