"""Which tokens of two tokenizers cover the same text: links between a byte-level and a piece vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dirlens.llm.columns import pieces, release_memory, spread, utf8
from dirlens.llm.tokens import SegmentMemo, Segments, id_sizes, library_ids, read_file, safe_places
from dirlens.session import ship_package, work_dir

#: Text bytes that are aligned at once; their distinct links are counted once.
ALIGNED_BYTES = 2 << 20
#: Distinct segments whose pieces a task remembers.
REMEMBERED = 50_000

COUNTS = "n_a long, n_b long, n_groups long, n_links long"
ALIGNED = f"{COUNTS}, groups string, piece long, links array<int>, pairs array<struct<a:int,b:int,n:long>>"


@lru_cache(maxsize=2)
def piece_processor(content: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content)


def piece_bytes(content: bytes) -> list[bytes]:
    """The text bytes of each id: a byte piece is that byte, the sign for a space is a space."""
    model = piece_processor(content)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(n[1:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


def piece_ids(content: bytes) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Encode texts that start with a space by a piece vocabulary: ids, where each text's ids start, and texts it changes.

    The model puts a space before what it encodes, so a text is cut before single words' spaces
    and each distinct segment is encoded without its first space. No piece has a space behind
    another character, so none reaches across a cut.
    """
    model, known = piece_processor(content), piece_bytes(content)
    if any(b" " in k.lstrip(b" ") for k in known):
        raise ValueError("the vocabulary has pieces that go on past a space")
    space = model.piece_to_id("▁")

    def compute(segments: list[str]) -> list[tuple[list[int], bool]]:
        found = [i or [space] for i in model.encode([s[1:] for s in segments], num_threads=1)]
        return [(i, b"".join([known[x] for x in i]) == s.encode()) for i, s in zip(found, segments, strict=True)]

    memo = SegmentMemo(compute, REMEMBERED)

    def encode(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cut = safe_places(data) & (data == 0x20)
        cut[rows[rows < len(data)]] = True
        found = Segments(data, rows, np.flatnonzero(cut))
        if not len(found.ids):
            return np.zeros(0, np.int32), np.zeros(len(rows), np.int64), np.zeros(len(rows) - 1, bool)
        ids, same = zip(*memo(found.distinct.to_pylist()), strict=True)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        lengths = sizes[found.ids]
        changed = np.concatenate([[0], np.cumsum(~np.array(same)[found.ids])])[found.first]
        starts = np.concatenate([[0], np.cumsum(lengths)])[found.first]
        return flat[spread((np.cumsum(sizes) - sizes)[found.ids], lengths)], starts, np.diff(changed) > 0

    return encode


def token_ends(tokens: pa.ListArray, sizes: pa.Array, name: str) -> pa.Table:
    """``doc, end`` and the id of each token: its text, and where it ends in that text's bytes."""
    doc, ids = pc.list_parent_indices(tokens), pc.list_flatten(tokens)
    ends = pc.cumulative_sum(sizes.take(ids))
    # A sum over all texts, less what came before the own one.
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), ends]), tokens.offsets[:-1])
    return pa.table([doc, pc.subtract(ends, before.take(doc)), ids], ["doc", "end", name])


def joined_groups(ids: pa.Array, ends: pa.Array, names: pa.Array) -> pa.Array:
    """For each group the decimal ids, joined by commas; ``ends`` marks the last token of each group."""
    offsets = np.concatenate([[0], np.flatnonzero(ends.to_numpy(zero_copy_only=False)) + 1]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, names.take(ids)), ",")


def align(a: pa.ListArray, b: pa.ListArray, sizes: tuple[pa.Array, pa.Array], names: pa.Array) -> tuple[pa.Table, pa.Array, np.ndarray]:
    """Links (doc, a, b) of two token lists for each text, in text order; what groups they form, and how many.

    A full join of both tokenizers' token ends has one row for each stretch of text between two
    ends. Each link holds one such stretch: the tokens that end next on either side.
    """
    keys = ["doc", "end"]
    ends = token_ends(a, sizes[0], "a").join(token_ends(b, sizes[1], "b"), keys, join_type="full outer", use_threads=False)
    ends = ends.sort_by([(k, "ascending") for k in keys])
    doc, of_a, of_b = (ends[n].combine_chunks() for n in ("doc", "a", "b"))
    has_a, has_b = of_a.is_valid(), of_b.is_valid()
    both = pc.and_(has_a, has_b)
    parts = [joined_groups(ids.drop_null(), both.filter(has), names) for ids, has in ((of_a, has_a), (of_b, has_b))]
    groups = np.bincount(doc.filter(both).to_numpy(), minlength=len(a))
    offsets = np.concatenate([[0], np.cumsum(groups)]).astype(np.int32)
    text = pc.binary_join(pa.ListArray.from_arrays(offsets, pc.binary_join_element_wise(*parts, "|")), ";")
    return pa.table([doc, pc.fill_null_backward(of_a), pc.fill_null_backward(of_b)], ["doc", "a", "b"]), text, groups


def _align_texts(byte_vocabulary: bytes, piece_model: bytes, digests: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b = library_ids(byte_vocabulary, plain=True), piece_ids(piece_model)
        lengths = id_sizes(byte_vocabulary), np.array([len(k) for k in piece_bytes(piece_model)])
        names, sizes = pa.array([str(i) for i in range(max(map(len, lengths)))]), tuple(pa.array(x, pa.int64()) for x in lengths)
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in pieces(batch, "text", ALIGNED_BYTES):
                text = part.column("text").fill_null("")
                spaced = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))
                ids_b, starts_b, changed = encode_b(*utf8(spaced))
                if changed.any():
                    spaced = pc.if_else(pa.array(changed), "", spaced)
                    ids_b, starts_b, _ = encode_b(*utf8(spaced))
                ids_a, starts_a = encode_a(*utf8(spaced))
                a, b = (pa.ListArray.from_arrays(s.astype(np.int32), pa.array(i)) for s, i in ((starts_a, ids_a), (starts_b, ids_b)))
                links, groups, n_groups = align(a, b, sizes, names)
                if digests:
                    groups = pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups.to_pylist()], pa.string())
                numbers, pairs = count_pairs(links)
                n_links = np.bincount(links["doc"].to_numpy(), minlength=part.num_rows)
                of_text = np.concatenate([[0], np.cumsum(n_links)]).astype(np.int32)
                # The piece's pairs stand with its first text.
                first = np.full(part.num_rows + 1, len(pairs), np.int32)
                first[0] = 0
                counts = [pa.array(x.astype(np.int64)) for x in (np.diff(starts_a), np.diff(starts_b), n_groups, n_links)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("kept"), *counts, groups, pa.array(np.full(part.num_rows, piece)),
                     pa.ListArray.from_arrays(of_text, numbers), pa.ListArray.from_arrays(first, pairs)],
                    names=["kept", "n_a", "n_b", "n_groups", "n_links", "groups", "piece", "links", "pairs"],
                )
                piece += 1
                a = b = links = groups = numbers = pairs = ids_a = ids_b = text = spaced = None
                release_memory()

    return run


def count_pairs(links: pa.Table) -> tuple[pa.Array, pa.StructArray]:
    """For each link the number of its pair of ids, and for each pair ``a, b`` and how many links have it."""
    a, b = (links[n].combine_chunks().cast(pa.int64()) for n in ("a", "b"))
    coded = pc.bit_wise_or(pc.shift_left(a, 32), b).dictionary_encode()
    counted = pa.table({"pair": coded.indices}).group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
    ids = [pc.shift_right(coded.dictionary, 32), pc.bit_wise_and(coded.dictionary, (1 << 32) - 1)]
    return coded.indices, pa.StructArray.from_arrays([*(i.cast(pa.int32()) for i in ids), counted["count_all"].combine_chunks()], ["a", "b", "n"])


def _rate_links(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """``n_best`` and ``count_sum`` of each text of a piece, from the counts of the piece's pairs."""
    counts, best = np.zeros((2, pairs.num_rows + 1), np.int64)
    place = pairs["place"].to_numpy()
    counts[place], best[place] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
    links = texts["links"].combine_chunks()
    which, ends = links.flatten().to_numpy(), np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
    sums = [np.diff(np.concatenate([[0], np.cumsum(x[which])])[ends]) for x in (best, counts)]
    return texts.drop_columns(["piece", "links"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def link_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, keep: list[str] | None = None, digests: bool = False) -> DataFrame:
    """Align the tokens of two tokenizer files in each row's ``text`` and rate their links by how common they are.

    Adds ``n_a, n_b`` (tokens), ``n_groups`` (stretches between offsets where both have a token
    end), ``n_links`` (pairs of tokens that share bytes), ``n_best`` (links whose pair of ids is
    the most frequent one of its id in ``piece_model``, ties included), ``count_sum`` (over links, how many
    links of the whole table have the same ids) and ``groups`` (``a1,a2|b1;a3|b2,b3``, or with ``digests``
    its SHA-256, which takes far less room; an empty string stays empty). Texts get a leading space, special strings are plain text. Null and empty texts and texts that a
    tokenizer doesn't give back unchanged have no tokens: zeros and an empty string. Repeated rows count each. ``keep`` names the
    columns that stay (all by default); existing columns of the added names are replaced.

    Every text is encoded once. Its links refer to the pairs of ids of its piece of the table, so
    only distinct pairs of each piece meet the total counts in a join.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = {"n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"}
    stay = [c for c in docs.columns if c.lower() not in added and (keep is None or c in keep)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in stay)).alias("kept"), "text")
    schema = StructType([rows.schema["kept"], *StructType.fromDDL(ALIGNED)])
    path = f"{work_dir(spark, 'token-links')}/aligned"
    rows.mapInArrow(_align_texts(read_file(byte_vocabulary), read_file(piece_model), digests), schema).write.parquet(path)
    aligned = spark.read.schema(schema).parquet(path)

    pairs = aligned.where(F.size("pairs") > 0).select("piece", F.posexplode("pairs").alias("place", "pair")).select("piece", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    rated = totals.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    known = pairs.join(rated, ["a", "b"]).select(F.col("piece").alias("of_piece"), "place", "total", "best")

    texts = aligned.drop("pairs")
    out = StructType([*(f for f in texts.schema if f.name not in ("piece", "links")), *StructType.fromDDL("n_best long, count_sum long")])
    found = texts.groupBy("piece").cogroup(known.groupBy("of_piece")).applyInArrow(_rate_links, out)
    return found.select(*(F.col(f"kept.`{c}`") for c in stay), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")

