"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dirlens.llm.columns import add_columns
from dirlens.llm.tokens import rank_encoding, read_file

#: Characters encoded in one call; a longer text is cut at the next safe place.
CALL_CHARS = 200_000
#: No match of the split pattern holds a character other than white space followed by white space.
SAFE = regex.compile(r"(?<=\S)(?=\s)")


def parts(text: str, limit: int = CALL_CHARS) -> list[str]:
    """``text`` cut at safe places, each part of ``limit`` characters or as few more as needed."""
    out, start = [], 0
    while len(text) - start > limit:
        place = SAFE.search(text, start + limit)
        if not place:
            break
        out.append(text[start : place.start()])
        start = place.start()
    return [*out, text[start:]]


def encode(encoding, text: str) -> np.ndarray:
    """The ids of the whole text; strings of special tokens are ordinary text."""
    return np.concatenate([np.array(encoding.encode_ordinary(x), "<u4") for x in parts(text)])


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int): the ids of each whole text by the rank file ``ranks``.

    Null and empty texts have no ids. An existing column of that name is replaced.
    """
    content = read_file(ranks)

    def make():
        encoding = rank_encoding(content)

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            ids = [encode(encoding, t or "") for t in batch.column(text).to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))]

        return work

    return add_columns(docs, "token_ids array<int>", make, text, keep)


def decode_texts(encoded: DataFrame, ranks: str, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded`` (binary): the raw bytes that each row's ids stand for.

    Ids cut off inside a character give that character's first bytes. Null ids give no bytes.
    """
    content = read_file(ranks)

    def make():
        encoding = rank_encoding(content)
        return lambda batch: [pa.array([encoding.decode_bytes(x or []) for x in batch.column(ids).to_pylist()], pa.binary())]

    return add_columns(encoded, "decoded binary", make, ids, keep)


def codec_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document the number of ids, the SHA-256 of its ids and of the bytes they decode to.

    Encodes and decodes in one stage, so that no ids travel. Repeated rows each get a row.
    """
    content = read_file(ranks)

    def make():
        encoding = rank_encoding(content)

        def digest(text: str | None) -> tuple[int, str, str]:
            ids = encode(encoding, text or "")
            back = encoding.decode_bytes(ids.tolist())
            return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(back).hexdigest()

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = [digest(t) for t in batch.column("text").to_pylist()]
            return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]

        return work

    return add_columns(
        docs.select("doc_id", "text"), "n_tokens long, ids_sha256 string, decoded_sha256 string", make, keep=["doc_id"]
    )
