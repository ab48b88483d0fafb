"""Row-wise Arrow stages: text in, added columns out, in pieces of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dirlens.session import ship_package

#: Text bytes worked on at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

Work = Callable[[pa.RecordBatch], list[pa.Array]]


def add_columns(
    df: DataFrame, added: str, make: Callable[[], Work], text: str = "text", keep: list[str] | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed by ``make()`` in each task.

    An input column whose name an added column takes (in any case) is replaced. ``keep``
    names the input columns that stay; None keeps all.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    schema = StructType([*kept, *new])
    stay, names = [f.name for f in kept], schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for piece in pieces(batch, text, piece_bytes):
                yield pa.RecordBatch.from_arrays([*(piece.column(n) for n in stay), *work(piece)], names=names)
            batch = piece = None
            release_memory()

    return df.mapInArrow(run, schema)


def map_pieces(
    df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], text: str = "text",
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """One batch of new rows (``schema``, DDL) from each piece of ``df``, by ``make()`` in each task."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for piece in pieces(batch, text, piece_bytes):
                yield work(piece)
            batch = piece = None
            release_memory()

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Give freed memory back to the system, as a worker may stand idle beside others for a while."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def pieces(batch: pa.RecordBatch, text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with at most ``limit`` bytes of text or ids, or one row."""
    if not batch.num_rows:
        return
    column = batch.column(text)
    sizes = pc.multiply(pc.list_value_length(column), 4) if pa.types.is_list(column.type) else pc.binary_length(column)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts (with the end); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    found = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return found, ends - ends[0]


def strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A string column from its bytes and row starts; the inverse of ``utf8``."""
    made = pa.Array.from_buffers(
        pa.large_string(), len(starts) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    )
    return made.cast(pa.string())


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class Words:
    """Words of a text column: runs of the bytes that ``is_word`` marks, never across rows.

    ``starts`` and ``ends`` are byte positions, ``first[i] .. first[i + 1]`` are the words of
    row i, ``ids`` number the distinct words and ``distinct`` holds them.
    """

    def __init__(self, data: np.ndarray, rows: np.ndarray, is_word: np.ndarray, fold: np.ndarray | None = None):
        inside = is_word[data]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = rows[(rows > 0) & (rows < len(data))]
        begins[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, rows)
        letters = data[inside]
        if fold is not None:
            letters = fold[letters]
        ends = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)]
        ).dictionary_encode()
        self.ids, self.distinct = coded.indices.to_numpy(), coded.dictionary

    def __len__(self) -> int:
        return len(self.starts)

    def listed(self, marks: np.ndarray) -> pa.Array:
        """For each row the places, from 0, of its words that ``marks`` has."""
        places = np.flatnonzero(marks)
        ends = np.searchsorted(places, self.first)
        return pa.ListArray.from_arrays(ends.astype(np.int32), (places - np.repeat(self.first[:-1], np.diff(ends))).astype(np.int32))


def byte_set(member: Callable[[int], bool]) -> np.ndarray:
    return np.array([member(b) for b in range(256)])


#: Words between white space: space, tab, line feed, vertical tab, form feed, carriage return.
BETWEEN_SPACES = byte_set(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words of ASCII digits and letters and of all characters beyond ASCII.
LETTERS_DIGITS = byte_set(lambda b: b >= 0x80 or chr(b).isalnum())
#: A-Z to a-z, all else unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def remove_words(df: DataFrame, places: str, is_word: np.ndarray, text: str = "text") -> DataFrame:
    """``df`` with the words at ``places`` (array of int, from 0) cut out of ``text``.

    What stands between two removed neighbours goes too; all else stays as it was. Null
    texts stay null. A null list removes nothing.
    """
    order = df.columns

    def make():
        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            column, listed = batch.column(text), batch.column(places)
            data, rows = utf8(column)
            words = Words(data, rows, is_word)
            gone = np.zeros(len(words) + 1, bool)
            lengths = pc.fill_null(pc.list_value_length(listed), 0).to_numpy(zero_copy_only=False)
            gone[np.repeat(words.first[:-1], lengths) + pc.list_flatten(listed).to_numpy()] = True
            at = np.flatnonzero(gone)
            ends = words.ends[at].copy()
            joined = gone[at + 1] & ~np.isin(at + 1, words.first)
            ends[joined] = words.starts[at[joined] + 1]
            stays = np.ones(len(data), bool)
            stays[spread(words.starts[at], ends - words.starts[at])] = False
            left = strings(data[stays], np.concatenate([[0], np.cumsum(stays)])[rows])
            return [pc.if_else(pc.is_valid(column), left, pa.scalar(None, pa.string()))]

        return work

    return add_columns(df, f"`{text}` string", make, text).select(*order)
