"""Byte-level BPE with public tokenizer files: encoders built from a file's bytes in each task."""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from dirlens.llm.columns import spread, strings, utf8

#: The split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded segments that a task remembers.
REMEMBERED = 1_000_000


def read_file(path: str) -> bytes:
    """A tokenizer file's bytes. The caller's process reads it; tasks get the bytes."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def library_tokenizer(content: bytes, plain: bool = False):
    """``plain``: special strings in a text are ordinary text."""
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(content.decode())
    made.no_truncation()
    made.no_padding()
    made.encode_special_tokens = plain
    return made


@lru_cache(maxsize=4)
def rank_encoding(content: bytes):
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def safe_places(data: np.ndarray) -> np.ndarray:
    """Marks each ASCII white space that follows a character other than white space.

    No match of the split pattern reaches across such a place, so a text cut there has the
    tokens of its parts, one after the other.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    # White space beyond ASCII is C2 85, C2 A0 or three bytes from E1, E2 or E3 on: no cut after those.
    wide = np.zeros(len(data), bool)
    wide[1:] |= data[:-1] == 0xC2
    wide[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    wide &= data >= 0x80
    safe = np.zeros(len(data), bool)
    safe[1:] = space[1:] & ~space[:-1] & ~wide[:-1]
    return safe


def safe_segments(data: np.ndarray, rows: np.ndarray) -> Segments:
    """Cut each text at all its safe places."""
    cut = safe_places(data)
    cut[rows[rows < len(data)]] = True
    return Segments(data, rows, np.flatnonzero(cut))


class Segments:
    """Consecutive segments that together are the whole texts; fields as in ``Words``."""

    def __init__(self, data: np.ndarray, rows: np.ndarray, starts: np.ndarray):
        self.starts = starts
        self.first = np.searchsorted(starts, rows)
        ends = np.append(starts, len(data)).astype(np.int64)
        coded = pa.Array.from_buffers(
            pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        self.ids, self.distinct = coded.indices.to_numpy(), coded.dictionary


class SegmentMemo:
    """What a function of a segment returned, for the segments a task meets again and again."""

    def __init__(self, compute: Callable[[list[str]], list], size: int = REMEMBERED):
        self.compute, self.size, self.known = compute, size, {}

    def __call__(self, segments: list[str]) -> list:
        new = [s for s in segments if s not in self.known]
        if len(self.known) + len(new) > self.size:
            self.known, new = {}, segments
        found = dict(zip(new, self.compute(new), strict=True)) if new else {}
        out = [found[s] if s in found else self.known[s] for s in segments]
        self.known.update((s, v) for s, v in found.items() if len(s) <= 64)
        return out


def id_sizes(content: bytes) -> np.ndarray:
    """How many bytes of text each id of a byte-level vocabulary stands for."""
    library = library_tokenizer(content)
    added = {i: len(t.content.encode()) for i, t in library.get_added_tokens_decoder().items()}
    vocabulary = library.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        sizes[i] = added.get(i, len(token))  # a letter for each byte
    return sizes


def library_ids(content: bytes, plain: bool = False) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Encode texts with the tokenizers library: their ids, and where each text's ids start.

    Special strings in a text are handled as the library does by default, or are ordinary text
    if ``plain``. Of the texts of one call each distinct segment between safe places is encoded once, many in one string; the
    bytes that each id stands for tell where a segment's ids end.
    """
    library, sizes = library_tokenizer(content, plain), id_sizes(content)

    def encode(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = safe_segments(data, rows)
        if not len(found.ids):
            return np.zeros(0, np.int32), np.zeros(len(rows), np.int64)
        joined, ends = utf8(found.distinct)
        starts = ends[:-1]
        breaks = ~safe_places(joined)[starts]
        breaks[::5000] = True
        texts = strings(joined, np.append(starts[breaks], len(joined))).to_pylist()
        ids = np.concatenate(
            [np.array(library.encode_batch_fast([t], add_special_tokens=False)[0].ids, np.int32) for t in texts]
        )
        places = np.searchsorted(np.cumsum(sizes[ids]), ends, side="right")
        places[0] = 0
        lengths = np.diff(places)[found.ids]
        return ids[spread(places[:-1][found.ids], lengths)], np.concatenate([[0], np.cumsum(lengths)])[found.first]

    return encode
