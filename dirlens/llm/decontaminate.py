"""Find and remove benchmark passages in documents by an FM-index of each piece of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dirlens.llm.columns import LETTERS_DIGITS, LOWER, Words, add_columns, spread, utf8
from dirlens.llm.fm_index import FMIndex
from dirlens.session import ensure_checkpoint_dir

#: Words of a window; a shorter benchmark item is one window.
WINDOW = 10
#: Benchmark text held at once, in bytes. A larger benchmark is searched for in several passes.
BLOCK_BYTES = 16 << 20
#: Text bytes that one index holds.
INDEX_BYTES = 4 << 20


@dataclass
class Windows:
    """Distinct windows of benchmark items, as words numbered from 2, and the items of each."""

    vocabulary: pa.Array
    patterns: np.ndarray
    items: list[str]
    owners: np.ndarray
    first_owner: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return (self.patterns > 0).sum(axis=1)


def windows_of(items: list[tuple[str, str]], window: int = WINDOW) -> Windows:
    """Windows of (item id, text) pairs; an item without words has none."""
    data, rows = utf8(pa.array([text for _, text in items], pa.string()))
    words = Words(data, rows, LETTERS_DIGITS, LOWER)
    sizes = np.diff(words.first)
    counts = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
    item = np.repeat(np.arange(len(items)), counts)
    starts = words.first[:-1][item] + spread(np.zeros(len(counts), np.int64), counts)
    places = starts[:, None] + np.arange(window)
    inside = places < words.first[1:][item][:, None]
    patterns = np.where(inside, words.ids[np.minimum(places, len(words) - 1)] + 2, 0) if len(starts) else np.zeros((0, window), np.int64)
    patterns, which = np.unique(patterns, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), item], 1), axis=0)
    return Windows(words.distinct, patterns.astype(np.int64), [i for i, _ in items], pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(patterns) + 1)))


def occurrences(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Where windows start among ``words``, and which: through an FM-index of the piece.

    Words that no window has are one symbol, and only runs of other words that can hold a
    window are indexed, each followed by that symbol; this leaves out no occurrence.
    """
    none = np.zeros(0, np.int64)
    if not len(words) or not len(windows.patterns):
        return none, none
    codes = pc.fill_null(pc.index_in(words.distinct, windows.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    symbols = codes[words.ids]
    known = symbols > 1
    begins, closes = known.copy(), known.copy()
    begins[1:] &= ~known[:-1]
    edges = words.first[(words.first > 0) & (words.first < len(words))]
    begins[edges] = known[edges]
    closes[:-1] = known[:-1] & (~known[1:] | begins[1:])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    long = ends - starts >= windows.lengths.min()
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return none, none
    places = spread(starts, ends - starts + 1)
    text = symbols[np.minimum(places, len(symbols) - 1)]
    text[np.cumsum(ends - starts + 1) - 1] = 1
    index = FMIndex(text, len(windows.vocabulary) + 2)
    low, high = index.search(windows.patterns)
    high = np.maximum(low, high)
    return places[index.locate(spread(low, high - low))], np.repeat(np.arange(len(low)), high - low)


def hits(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marks the words that any occurrence covers, and lists (text number, item number) pairs found."""
    at, which = occurrences(words, windows)
    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + windows.lengths[which], minlength=len(words) + 1)
    kinds, items = max(1, len(windows.patterns)), max(1, len(windows.items))
    found = np.unique((np.searchsorted(words.first, at, side="right") - 1) * kinds + which)
    text, which = found // kinds, found % kinds
    owners = windows.first_owner[which + 1] - windows.first_owner[which]
    pairs = np.unique(np.repeat(text, owners) * items + windows.owners[spread(windows.first_owner[which], owners)])
    return np.cumsum(change[:-1]) > 0, pairs // items, pairs % items


def mark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, keep: list[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``hit_items`` to each row of ``docs``.

    Words are runs of ASCII letters and digits and of other characters, with A-Z lower-cased.
    ``hit_words`` are the places, from 0, of words within any occurrence of ``window``
    consecutive words of a ``benchmark`` item (id, text); ``hit_items`` are those items' ids,
    repeated ids once. Null texts have no words, null ids are empty. Existing columns of these
    names are replaced.

    The benchmark is a set of queries: ``block_bytes`` of it are held at a time. A larger one
    takes a pass over the documents for each block, which is written to the session's shared
    checkpoint folder before the next block is read.
    """
    added = "n_words long, hit_words array<int>, hit_items array<string>"
    names = None if keep is None else [*keep, text]
    blocks = item_blocks(benchmark, block_bytes)
    found = add_columns(docs, added, _marker(windows_of(next(blocks, []), window), text, False), text, names, INDEX_BYTES)
    for block in blocks:
        ensure_checkpoint_dir(docs.sparkSession)
        found = add_columns(found.checkpoint(), added, _marker(windows_of(block, window), text, True), text, None, INDEX_BYTES)
    return found if keep is None else found.select(*(c for c in found.columns if c != text or text in keep))


def _marker(windows: Windows, text: str, merge: bool):
    """``merge``: keep what the passes before have found."""

    def make():
        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            words = Words(*utf8(batch.column(text)), LETTERS_DIGITS, LOWER)
            hit, row, item = hits(words, windows)
            names = [set() for _ in range(batch.num_rows)]
            for r, i in zip(row.tolist(), item.tolist(), strict=True):
                names[r].add(windows.items[i])
            if merge:
                known = batch.column("hit_words")
                hit[np.repeat(words.first[:-1], pc.list_value_length(known).to_numpy()) + pc.list_flatten(known).to_numpy()] = True
                names = [a.union(b) for a, b in zip(names, batch.column("hit_items").to_pylist(), strict=True)]
            return [pa.array(np.diff(words.first)), words.listed(hit), pa.array([sorted(n) for n in names], pa.list_(pa.string()))]

        return work

    return make


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """(item id as text, text) of all items with a text, in blocks of bounded size."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        if text is None:
            continue
        block.append(("" if item is None else str(item), text))
        size += len(text.encode())
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block
