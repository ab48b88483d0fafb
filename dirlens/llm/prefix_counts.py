"""Exact token counts at every prefix of a text, by dynamic programming over BPE tokens."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dirlens.llm.columns import add_columns, utf8
from dirlens.llm.tokens import SPLIT, SegmentMemo, read_file, safe_segments

#: Matches whose prefix of two letters is two matches.
CONTRACTIONS = {"'re", "'ve", "'ll"}
#: White space that is one match where a text ends, and two before more text.
SPACE = regex.compile(r"\s{2,}")


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Counts tokens at every prefix by what the last token can be.

    The tokens of a prefix are those of a shorter prefix and one last token. A token can
    follow another if the two, joined and encoded, stay as they are, and such a last token
    is unique. So one pass over the bytes gives the count at each of them.
    """

    def __init__(self, content: bytes):
        model = json.loads(content)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.rank = {(to_bytes(a), to_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.tokens = {a + b for a, b in self.rank} | {bytes([b]) for b in range(256)}
        self.longest = max(map(len, self.tokens))
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.before, self.last, self.counts = b"", [b""], [0]
        added = sorted((t["content"] for t in model.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.pattern = regex.compile(SPLIT)

    def merged(self, piece: bytes) -> list[bytes]:
        """The tokens of a short piece, by merging the pair of lowest rank first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, 1 << 40) for pair in zip(parts, parts[1:], strict=False)]
            lowest = min(ranks)
            if lowest == 1 << 40:
                break
            best = ranks.index(lowest)
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def can_follow(self, last: bytes, token: bytes) -> bool:
        known = self.follows.get((last, token))
        if known is None:
            if len(self.follows) > 400_000:
                self.follows.clear()
            known = self.follows[last, token] = self.merged(last + token) == ([last, token] if last else [token])
        return known

    def piece(self, piece: bytes) -> list[int]:
        """Token counts of ``piece[:1]``, ``piece[:2]`` and so on, within one match of the split pattern.

        What the piece before it began with as well is known already; pieces in sorted order
        share most of their bytes.
        """
        same = 0
        for a, b in zip(piece, self.before, strict=False):
            if a != b:
                break
            same += 1
        last, counts = self.last[: same + 1], self.counts[: same + 1]
        for end in range(same + 1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in self.tokens and self.can_follow(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        self.before, self.last, self.counts = piece, last, counts
        return counts[1:]

    def segments(self, texts: list[str]) -> list[np.ndarray]:
        """``segment`` of each text, in sorted order."""
        found = {t: self.segment(t) for t in sorted(texts)}
        return [found[t] for t in texts]

    def matches(self, text: str) -> list[int]:
        """Counts at each byte of a text without special strings, match by match."""
        counts, total = [], 0
        for match in self.pattern.findall(text):
            own = [1, 2, 1] if match in CONTRACTIONS else self.piece(match.encode())
            counts += [total + c for c in own]
            total += own[-1]
        for space in SPACE.finditer(text):
            start = len(text[: space.start()].encode())
            if space.end() < len(text):
                base = counts[start - 1] if start else 0
                own = self.piece(space[0].encode())
                counts[start : start + len(own)] = [base + c for c in own]
        return counts

    def segment(self, text: str) -> np.ndarray:
        """Token counts of the prefixes of ``text``, one for each of its UTF-8 bytes.

        A prefix that ends in white space has all of that as one match. A special string is ordinary text until it is complete, and one
        token from there on. Only prefixes that end with a character are texts.
        """
        counts, total, at = [], 0, 0
        for found in self.special.finditer(text) if self.special else ():
            before = self.matches(text[at : found.start()])
            unfinished = self.matches(text[at : found.end()])[len(before) : -1]
            counts += [total + c for c in before + unfinished]
            total += (before[-1] if before else 0) + 1
            counts.append(total)
            at = found.end()
        return np.array(counts + [total + c for c in self.matches(text[at:])], np.int32)


@lru_cache(maxsize=4)
def counter(content: bytes) -> PrefixCounter:
    return PrefixCounter(content)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``limit_bytes`` to each row.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library. Counts are
    those of that library over the whole text, without added tokens. ``over_limit`` is
    n_tokens > limit. ``limit_bytes`` is the length of the longest prefix of at most ``limit``
    tokens, read from the same table, so cutting a text to a budget needs no encoding. Null
    and empty texts have 0 of everything. Existing columns of these names are replaced.
    """
    content = read_file(tokenizer)

    def make():
        tables = SegmentMemo(counter(content).segments)

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            data, rows = utf8(batch.column(text))
            found = safe_segments(data, rows)
            known = tables(found.distinct.to_pylist())
            before = np.concatenate([[0], np.cumsum(np.array([t[-1] for t in known], np.int64)[found.ids])]) if known else np.zeros(1, np.int64)
            totals = before[found.first[1:]] - before[found.first[:-1]]
            fits = np.diff(rows)
            for i in np.flatnonzero(totals > limit):
                fits[i] = fitting(data, before, found, known, i, limit) - rows[i]
            return [pa.array(np.diff(rows)), pa.array(totals), pa.array(totals > limit), pa.array(fits)]

        return work

    return add_columns(docs, "n_bytes long, n_tokens long, over_limit boolean, limit_bytes long", make, text, keep, piece_bytes=4 << 20)


def fitting(data: np.ndarray, before: np.ndarray, found, known: list[np.ndarray], row: int, limit: int) -> int:
    """Where in ``data`` the longest prefix of ``row`` with at most ``limit`` tokens ends."""
    first, last = int(found.first[row]), int(found.first[row + 1])
    room = limit - (before[first:last] - before[first])
    # A later character can complete a token and lower the count, but each segment has one token at least.
    for k in range(int(np.searchsorted(-room, 0, side="right")) - 1, -1, -1):
        start = int(found.starts[first + k])
        ends = np.flatnonzero(known[found.ids[first + k]] <= room[k]) + start + 1
        ends = ends[[e == len(data) or data[e] & 0xC0 != 0x80 for e in ends]]
        if len(ends):
            return int(ends[-1])
    return int(found.starts[first])
