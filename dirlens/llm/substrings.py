"""Passages that repeat across documents, by a compressed FM-index for each shard of the corpus.

Two equal windows of words share their smallest gram, so the gram's hash decides the shard that
both go to: each shard indexes only passages that can repeat in it, and all documents together
are streamed once. A shard holds stretches of neighbouring windows with the same smallest gram.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirlens.llm.columns import BETWEEN_SPACES, Words, add_columns, map_pieces, release_memory, spread, utf8
from dirlens.llm.fm_index import FMIndex, suffix_array
from dirlens.session import ensure_checkpoint_dir, ship_package

#: Words of a window, and of the grams whose smallest hash decides a window's shard.
WINDOW, GRAM = 13, 2
#: Words that an index holds on average, and how many a corpus word is sent as, on average.
SHARD_WORDS, COPIES = 800_000, 2.9
#: Indexes built one after the other from what is sent to a shard; they share the words' spelling.
PARTS = 18
#: Text bytes that are packed at once. Larger pieces repeat fewer words' spelling.
PACKED_BYTES = 4 << 20
#: Grams are counted in so many classes; frequent classes are avoided where a window has others.
CLASSES = 1 << 20
#: Words of the grams that must repeat in an index for a window to repeat.
PROBE = 5
#: Words that one lane of the search goes through.
LANE = 64

PACKED = "shard int, words binary, codes array<binary>, sizes binary, parts binary, docs binary, starts binary, ids binary, crcs binary, known binary"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of a multiplicative hash)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def ahead(x: np.ndarray, k: int) -> np.ndarray:
    """``x`` moved ``k`` places to the left, with zeros behind."""
    return np.concatenate([x[k:], np.zeros(min(k, len(x)), x.dtype)])


def joined(x: np.ndarray, count: int) -> np.ndarray:
    """A hash of each value and the ``count`` - 1 after it, put together from runs of 1, 2, 4 and so on."""
    factor = np.uint64(0xD6E8FEB86659FD93)
    run, size, total, done = mixed(x), 1, None, 0
    while True:
        if count & size:
            total = run if total is None else mixed(total * factor + ahead(run, done))
            done += size
        if 2 * size > count:
            return total
        run, size = mixed(run * factor + ahead(run, size)), 2 * size


def word_hashes(words: Words) -> np.ndarray:
    digests = np.fromiter(map(xxhash.xxh64_intdigest, words.distinct.to_pylist()), np.uint64, len(words.distinct))
    return digests[words.ids] if len(words) else digests


def window_keys(words: Words, hashes: np.ndarray, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows and the hash of each one's smallest gram; grams of frequent classes count as larger."""
    grams = joined(hashes, GRAM) >> np.uint64(1)
    if frequent is not None:
        grams |= frequent[grams >> np.uint64(43)].astype(np.uint64) << np.uint64(63)
    least, span, steps = grams, 1, WINDOW - GRAM + 1
    while span < steps:
        step = min(span, steps - span)
        least = np.minimum(least, ahead(least, step))
        span += step
    sizes = np.diff(words.first)
    counts = np.maximum(0, sizes - WINDOW + 1)
    starts = spread(words.first[:-1], counts)
    return starts, least[starts]


def runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the runs of one repeated word that hold a window."""
    new = np.ones(len(words), bool)
    new[1:] = words.ids[1:] != words.ids[:-1]
    new[words.first[words.first < len(words)]] = True
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(words)))
    return starts[sizes >= WINDOW], sizes[sizes >= WINDOW]


def frequent_classes(docs: DataFrame) -> tuple[np.ndarray, int, dict[int, int]]:
    """Marks the classes of grams that would fill a good part of a shard; also the number of shards.

    Every text (place, text) is counted. Each piece reports classes that it has often, so that a
    class frequent in all of the corpus is seen; the marks decide where passages go, not the
    result. Last come the words, by hash, whose runs are as frequent, with the first place of one.
    """

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = Words(*utf8(batch.column("text")), BETWEEN_SPACES)
            hashes = word_hashes(words)
            counts = np.bincount((window_keys(words, hashes)[1] >> np.uint64(43)).astype(np.int64), minlength=CLASSES)
            often = np.flatnonzero(counts > max(16, len(words) // 20_000))
            starts, sizes = runs(words)
            repeated_words, of = np.unique(hashes[starts].view(np.int64), return_inverse=True)
            lowest = np.full(len(repeated_words), np.iinfo(np.int64).max)
            np.minimum.at(lowest, of, batch.column("place").to_numpy()[np.searchsorted(words.first, starts, side="right") - 1])
            in_runs = np.bincount(of, sizes, len(repeated_words)).astype(np.int64)
            none = np.zeros(len(often) + 1, np.int64)
            return pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([often, [-1], np.full(len(lowest), -2)]).astype(np.int32)), pa.array(np.append(none, repeated_words)),
                pa.array(np.append(none, lowest)), pa.array(np.concatenate([counts[often], [len(words)], in_runs])),
            ], names=["class", "word", "place", "n"])

        return work

    counted = map_pieces(docs, "class int, word long, place long, n long", make, piece_bytes=PACKED_BYTES)
    summed = counted.groupBy("class", "word").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
    totals = summed.where(F.col("n") > SHARD_WORDS // 64).collect()
    total = sum(r["n"] for r in totals if r["class"] == -1)
    marks = np.zeros(CLASSES, bool)
    marks[[r["class"] for r in totals if r["class"] >= 0 and r["n"] > 8 * total // CLASSES]] = True
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, round(total * COPIES / (PARTS * SHARD_WORDS)))
    return marks, shards, {r["word"]: r["place"] for r in totals if r["class"] == -2}


def squeeze(values: np.ndarray, kind: str) -> bytes:
    """Integers as compressed bytes, all lowest bytes first."""
    planes = np.ascontiguousarray(values.astype(kind)).view(np.uint8).reshape(len(values), np.dtype(kind).itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unsqueeze(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(data := zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, len(data) // np.dtype(kind).itemsize)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0].astype(np.int64)


def pack(batch: pa.RecordBatch, frequent: np.ndarray, shards: int, first_runs: dict[int, int]) -> pa.RecordBatch:
    """The stretches of a piece of documents (place, crc, text), packed for each shard.

    Of equal stretches in the piece only the first document's go on; the others are known to
    repeat, and that is passed on as it is. So are runs of the words in ``first_runs``, whose
    windows are all the same: they repeat in all documents behind the one given there.
    """
    words = Words(*utf8(batch.column("text")), BETWEEN_SPACES)
    ids, crcs = batch.column("place").to_numpy(), batch.column("crc").to_numpy()
    hashes = word_hashes(words)
    at, keys = window_keys(words, hashes, frequent)
    run_starts, run_sizes = runs(words)
    run_words = hashes[run_starts].view(np.int64).tolist()
    listed = np.array([w in first_runs for w in run_words], bool)
    run_starts, run_sizes = run_starts[listed], run_sizes[listed]
    run_firsts = np.array([first_runs[w] for w in run_words if w in first_runs], np.int64)
    if len(run_starts):
        others = np.ones(len(words), bool)
        others[spread(run_starts, run_sizes - WINDOW + 1)] = False
        at, keys = at[others[at]], keys[others[at]]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1)]) if len(at) else np.zeros(0, bool)
    heads = np.flatnonzero(new)
    starts, sizes = at[heads], np.diff(np.append(heads, len(at))) + WINDOW - 1
    doc = np.searchsorted(words.first, starts, side="right") - 1
    shard, part = np.divmod((keys[heads] % np.uint64(shards * PARTS)).astype(np.int64), PARTS)
    del keys, at, new
    # A stretch's words as digits of one number, moved up to the same place for all stretches.
    powers = np.cumprod(np.full(len(words) + 1, 0x9E3779B97F4A7C15, np.uint64))
    hashes *= powers[:-1]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, out=hashes)])
    content = (sums[starts + sizes] - sums[starts]) * powers[len(words) - starts] + sizes.astype(np.uint64)
    del powers, hashes, sums
    order = np.lexsort((ids[doc], content))
    first = np.concatenate([[True], content[order][1:] != content[order][:-1]]) if len(order) else np.zeros(0, bool)
    lowest = ids[doc][order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    repeats = np.zeros(len(order), bool)
    repeats[order] = ids[doc][order] > lowest
    run_docs = np.searchsorted(words.first, run_starts, side="right") - 1
    again = ids[run_docs] > run_firsts
    starts, sizes, doc = np.append(starts, run_starts[again]), np.append(sizes, run_sizes[again]), np.append(doc, run_docs[again])
    repeats = np.append(repeats, np.ones(int(again.sum()), bool))
    part = np.append(part, np.zeros(int(again.sum()), np.int64))

    places = starts - words.first[doc]
    spelled = words.distinct.to_pylist()
    number = np.zeros(len(spelled), np.int32)
    out = []

    def add(to: int, own: np.ndarray, known: bool) -> None:
        codes = used = ends = number[:0]
        if not known:
            ends = np.cumsum(np.bincount(part[own], sizes[own], PARTS).astype(np.int64))[:-1]
            codes = words.ids[spread(starts[own], sizes[own])]
            marks = np.zeros(len(spelled), bool)
            marks[codes] = True
            used = np.flatnonzero(marks)
            number[used] = np.arange(len(used))
        docs, local = np.unique(doc[own], return_inverse=True)
        # Stretches follow the documents' order, so most differences are 0 or 1.
        out.append({
            "shard": to, "words": zstandard.compress(b" ".join([spelled[i] for i in used.tolist()]), 3),
            "codes": [squeeze(x, "<u4") for x in np.split(number[codes], ends)], "sizes": squeeze(sizes[own], "<u4"), "parts": squeeze(part[own], "u1"),
            "docs": squeeze(np.diff(local, prepend=0), "<i4"), "starts": squeeze(places[own], "<u4"),
            "ids": squeeze(np.diff(ids[docs], prepend=0), "<i8"), "crcs": squeeze(crcs[docs], "<u4"), "known": b"1" if known else b"",
        })

    sent = np.flatnonzero(~repeats)
    sent = sent[np.argsort(shard[sent] * PARTS + part[sent], kind="stable")]
    bounds = np.searchsorted(shard[sent], np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(bounds)).tolist():
        add(k, sent[bounds[k] : bounds[k + 1]], False)
    for some in np.array_split(np.flatnonzero(repeats), max(1, min(shards, int(repeats.sum()) // 4096))):
        if len(some):
            add((int(ids[doc[some[0]]]) + int(crcs[doc[some[0]]])) % shards, some, True)
    return pa.RecordBatch.from_pylist(out, schema=PACKED_ARROW)


PACKED_ARROW = pa.schema([(f.split()[0], {"int": pa.int32(), "binary": pa.binary()}.get(f.split()[1], pa.list_(pa.binary()))) for f in PACKED.split(", ")])


def repeated(symbols: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Marks the words of stretches covered by a window that a stretch of a smaller id has too.

    ``symbols`` (from 2) are the words of all stretches. Words that stand in no run of repeated
    grams are left out first; they can't be in such a window.
    """
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(sizes)), sizes)
    grams = (joined(symbols.astype(np.uint64), PROBE) >> np.uint64(32)).astype(np.uint32)
    ordered = np.sort(grams)
    twice = np.zeros(1 << 22, bool)
    twice[ordered[1:][ordered[1:] == ordered[:-1]] >> 10] = True
    alone = np.concatenate([[0], np.cumsum(~twice[grams >> 10], dtype=np.int32)])
    del grams, ordered, twice
    n = len(symbols)
    last = np.minimum(np.arange(n) + WINDOW - PROBE + 1, n)
    possible = (np.arange(n) + WINDOW <= ends[of]) & (alone[last] == alone[:n])
    covered = np.zeros(n, bool)
    if not possible.any():
        return covered
    # Lanes: runs of neighbouring windows, cut to a length that many lanes can share.
    begins = np.flatnonzero(possible & ~np.concatenate([[False], possible[:-1] & (of[1:] == of[:-1])]))
    stops = np.flatnonzero(possible & ~np.concatenate([possible[1:] & (of[1:] == of[:-1]), [False]])) + 1
    cuts = -(-(stops - begins) // LANE)
    part = spread(np.zeros(len(cuts), np.int64), cuts)
    starts = np.repeat(begins, cuts) + part * LANE
    windows = np.minimum(np.repeat(stops, cuts) - starts, LANE)
    lengths = windows + WINDOW - 1

    places = spread(starts, lengths + 1)
    text = symbols[np.minimum(places, n - 1)]
    text[np.cumsum(lengths + 1) - 1] = 1
    whole = np.append(text, 0)
    del possible, alone, last, places
    order = suffix_array(whole, WINDOW)
    index = FMIndex(text, int(symbols.max()) + 1, order)
    # Where suffixes stop to agree in a window's words, and in one word less.
    hashed = whole.astype(np.uint64)
    shorter = joined(hashed, WINDOW - 1)[order]
    edges = np.concatenate([[True], shorter[1:] != shorter[:-1]])
    group = np.cumsum(edges, dtype=np.int32) - 1
    bounds = np.append(np.flatnonzero(edges), len(order))
    full = joined(hashed, WINDOW)[order]
    heads = np.flatnonzero(np.concatenate([[True], full[1:] != full[:-1]]))
    owner = np.append(np.repeat(ids[of[starts]], lengths + 1), np.iinfo(np.int64).max)
    lowest = np.zeros(len(order), np.int64)
    lowest[heads] = np.minimum.reduceat(owner[order], heads)

    # Matching statistics, for all lanes at once from their last word to the first. A range of
    # suffixes that agree in a whole window is widened to one word less before the next word.
    by_length = np.argsort(-lengths, kind="stable")
    offsets = np.cumsum(lengths + 1) - (lengths + 1)
    change = np.zeros(n + 1, np.int64)
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.size)
    for step in range(int(lengths.max())):
        live = by_length[: int(np.searchsorted(-lengths[by_length], -step, side="left"))]
        at = lengths[live] - 1 - step
        if step >= WINDOW:
            wide = group[low[live]]
            low[live], high[live] = bounds[wide], bounds[wide + 1]
        low[live], high[live] = index.extend(text[offsets[live] + at], low[live], high[live])
        if step >= WINDOW - 1:
            found = live[lowest[low[live]] < ids[of[starts[live]]]]
            where = starts[found] + lengths[found] - 1 - step
            np.add.at(change, where, 1)
            np.add.at(change, where + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_spans(symbols: np.ndarray, size: np.ndarray, start: np.ndarray, place: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Rows of size, start, place and crc of the repeated runs of words in stretches with these."""
    if not len(size):
        return np.zeros((4, 0), np.int64)
    gone = repeated(symbols, size, place)
    ends = np.cumsum(size)
    edge = np.zeros(len(gone) + 1, bool)
    edge[ends - size] = edge[-1] = True
    begins = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
    stops = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
    of = np.searchsorted(ends, begins, side="right")
    return np.stack([stops - begins, start[of] + begins - (ends - size)[of], place[of], crc[of]])


def search_shard(table: pa.Table) -> pa.Table:
    """Spans of repeated words (place, crc, spans) from all rows of one shard.

    Rows stay packed; each index unpacks its own stretches. Words are told apart by 64-bit hashes.
    """
    packed, spans = [], [np.zeros((4, 0), np.int64)]
    for row in (piece.to_pylist()[0] for batch in table.to_batches() for piece in map(batch.slice, range(len(batch)), repeat(1))):
        local = np.cumsum(unsqueeze(row["docs"], "<i4"))
        stretches = np.stack([
            unsqueeze(row["sizes"], "<u4"), unsqueeze(row["starts"], "<u4"), np.cumsum(unsqueeze(row["ids"], "<i8"))[local],
            unsqueeze(row["crcs"], "<u4")[local],
        ])
        if row["known"]:
            spans.append(stretches)
            continue
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, zstandard.decompress(row["words"]).split(b" ")), np.uint64)
        packed.append((row["codes"], hashes, stretches, unsqueeze(row["parts"], "u1").astype(np.uint8)))
    for part in range(PARTS if packed else 0):
        words, own = [], []
        for codes, hashes, stretches, parts in packed:
            chosen = np.flatnonzero(parts == part)
            own.append(stretches[:, chosen])
            words.append(hashes[unsqueeze(codes[part], "<u4")])
        numbers = np.unique(np.concatenate(words), return_inverse=True)[1]
        spans.append(repeated_spans(numbers + 2, *np.concatenate(own, axis=1)))
    size, start, place, crc = np.concatenate(spans, axis=1)
    order = np.lexsort((start, crc, place))
    size, start, place, crc = size[order], start[order], place[order], crc[order]
    heads = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (crc[1:] != crc[:-1])])) if len(place) else place
    pairs = np.stack([start, start + size], 1).ravel().astype(np.int32)
    lists = pa.ListArray.from_arrays(np.append(2 * heads, len(pairs)).astype(np.int32), pairs)
    packed = own = words = spans = None
    release_memory()
    return pa.table({"place": place[heads], "crc": crc[heads], "spans": lists})


def mark_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``removed_words`` to each row of ``docs`` (doc_id, text and any others).

    Words stand between white space. ``removed_words`` are the places, from 0, of words covered
    by ``WINDOW`` consecutive words that also start in a document with a smaller doc_id, as the
    texts came in. A passage thus stays in the first document that has it. Repeats within a
    document, and among rows with the same doc_id, stay. A null doc_id counts as the largest;
    null texts have no words. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    # Columns the work doesn't use get names that can't clash with its own.
    names = {c: c if c in ("doc_id", "text") else f"other_{i}" for i, c in enumerate(docs.columns) if c.lower() not in ("n_words", "removed_words")}
    docs = docs.select(*(F.col(f"`{c}`").alias(inner) for c, inner in names.items()))
    largest = F.lit(2**63 - 1)
    place, crc = F.coalesce(F.col("doc_id").cast("long"), largest), F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    frequent, shards, first_runs = frequent_classes(docs.select(place.alias("place"), "text"))
    packed = map_pieces(
        docs.select(place.alias("place"), crc.alias("crc"), "text"), PACKED, lambda: lambda batch: pack(batch, frequent, shards, first_runs),
        piece_bytes=PACKED_BYTES,
    )
    found = packed.groupBy("shard").applyInArrow(search_shard, "place long, crc long, spans array<int>")
    spans = found.groupBy(F.col("place").alias("_place"), F.col("crc").alias("_crc")).agg(F.flatten(F.collect_list("spans")).alias("_spans")).checkpoint()
    matched = docs.join(spans, (place == F.col("_place")) & (crc == F.col("_crc")), "left")

    def make():
        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            words = Words(*utf8(batch.column("text")), BETWEEN_SPACES)
            listed = batch.column("_spans")
            pairs = pc.list_flatten(listed).to_numpy().reshape(-1, 2)
            count = pc.fill_null(pc.list_value_length(listed), 0).to_numpy(zero_copy_only=False) // 2
            base = np.repeat(words.first[:-1], count)
            gone = np.zeros(len(words), bool)
            gone[spread(base + pairs[:, 0], (pairs[:, 1] - pairs[:, 0]).astype(np.int64))] = True
            return [pa.array(np.diff(words.first)), words.listed(gone)]

        return work

    return add_columns(matched, "n_words long, removed_words array<int>", make).select(
        *(F.col(inner).alias(c) for c, inner in names.items()), "n_words", "removed_words"
    )


def kept_digests(marked: DataFrame) -> DataFrame:
    """Per row of ``mark_repeats`` the SHA-256 of the words that stay, joined by one space."""
    import hashlib

    def make():
        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            out = []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("removed_words").to_pylist(), strict=True):
                words = (text or "").encode().split()
                for i in gone:
                    words[i] = None
                out.append(hashlib.sha256(b" ".join([w for w in words if w is not None])).hexdigest())
            return [pa.array(out, pa.string())]

        return work

    return add_columns(marked, "kept_sha256 string", make, keep=["doc_id", "n_words", "removed_words"])
